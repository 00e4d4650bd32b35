"""Tests for reading landing files and emission factor CSVs, and for writing reports."""

from datetime import date, datetime

import pytest

from cabcarbon.operators.normalize import MissingColumnError
from cabcarbon.sources.csv_reports import read_report, write_report
from cabcarbon.sources.factor_csv import BadFactorError, read_factors
from cabcarbon.sources.landing import LandingFolder
from cabcarbon.sources.source_folder import SourceFolder
from tests.builders import make_frame, write_parquet
from tests.comparing import collect_column, collect_rows

NOON = datetime(2020, 1, 1, 12)
TIMESTAMP_COLUMN_TYPES = {
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
}


def test_files_with_different_schemas_are_aligned_by_column_name(spark, tmp_path):
    uppercase_schema = {"TPEP_PICKUP_DATETIME": "timestamp_ntz"}
    extra_column_schema = TIMESTAMP_COLUMN_TYPES | {
        "passenger_count": "bigint",
        "y": "string",
    }
    file_specs = {
        "2015/a.parquet": ((NOON, NOON, 2, "x"), extra_column_schema),
        "2015/b.parquet": (
            (2.6, NOON, NOON),
            {"Passenger_Count": "double"} | TIMESTAMP_COLUMN_TYPES,
        ),
        "2019/c [1]+%20.parquet": ((NOON, 4), uppercase_schema | {"y": "int"}),
        "2024/d.parquet/part-0": (
            (NOON, NOON, 5),
            TIMESTAMP_COLUMN_TYPES | {"passenger_count": "int"},
        ),
    }
    for name, (row, schema) in file_specs.items():
        write_parquet(tmp_path / "yellow" / name, [row], schema)
    trips = LandingFolder(spark, str(tmp_path)).raw_trips()
    columns = ["file_name", "pickup_datetime", "dropoff_datetime", "passenger_count"]
    assert collect_rows(trips, *columns) == [
        ("a.parquet", NOON, NOON, 2),
        ("b.parquet", NOON, NOON, 3),
        ("c [1]+%20.parquet", NOON, None, None),
        ("d.parquet", NOON, NOON, 5),
    ]


def test_unmatched_files_are_ignored_and_empty_fleet_is_skipped(
    spark, tmp_path, caplog
):
    ignored_paths = [
        "2014/a.parquet",
        "2025/a.parquet",
        "2020/a.part",
        "a.parquet",
        "2020/x/a.parquet",
    ]
    for name in ignored_paths:
        write_parquet(
            tmp_path / "yellow" / name, [(NOON, NOON)], TIMESTAMP_COLUMN_TYPES
        )
    assert (
        collect_column(LandingFolder(spark, str(tmp_path)).raw_trips(), "file_name")
        == []
    )
    assert "No files for the yellow fleet" in caplog.text


def test_timestamp_column_missing_from_all_fleet_files_raises(spark, tmp_path):
    for path in ("yellow/2020/a.parquet", "yellow_tripdata.parquet"):
        write_parquet(
            tmp_path / path, [(NOON,)], {"tpep_pickup_datetime": "timestamp_ntz"}
        )
    for source_cls in (LandingFolder, SourceFolder):
        with pytest.raises(MissingColumnError, match="tpep_dropoff_datetime"):
            source_cls(spark, str(tmp_path)).raw_trips()


def test_factor_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "factors.csv"
    path.write_text(
        'co2_grams_per_mile,fuel,vehicle_type\n 380 ,petrol," a ""b"", é"\n,diesel,\n'
    )
    assert collect_rows(read_factors(spark, str(path))) == [
        (None, None),
        (' a "b", é', 380.0),
    ]


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("vehicle_type,co2_grams_per_mile\nvan,450\ncab,n/a\n", BadFactorError),
        ("vehicle_type,mpg_city\nvan,20\n", MissingColumnError),
        (None, FileNotFoundError),
    ],
)
def test_invalid_or_missing_factor_file_raises(spark, tmp_path, text, error):
    if text:
        (tmp_path / "factors.csv").write_text(text)
    with pytest.raises(error):
        read_factors(spark, str(tmp_path / "factors.csv"))


def test_report_round_trips_through_single_sorted_csv(spark, tmp_path):
    schema = {"day": "date", "at": "timestamp_ntz", "kg": "double"}
    rows = [
        (date(2020, 1, 1), NOON, 1 / 3),
        (date(2020, 1, 2), NOON.replace(microsecond=5), None),
    ]
    for _ in range(2):
        assert write_report(
            make_frame(spark, rows[::-1], schema), ["day"], str(tmp_path), "days"
        )

    assert [path.name for path in tmp_path.glob("[!.]*")] == ["days.csv"]
    assert (tmp_path / "days.csv").read_text().splitlines()[:2] == [
        "day,at,kg",
        "2020-01-01,2020-01-01 12:00:00,0.3333333333333333",
    ]
    actual = read_report(spark, str(tmp_path), "days", schema)
    assert collect_rows(actual) == [(1, *rows[0]), (2, *rows[1])]


def test_empty_report_writes_no_file(spark, tmp_path):
    assert not write_report(spark.range(0), ["id"], str(tmp_path), "nothing")
    assert list(tmp_path.iterdir()) == []


def test_folder_year_is_derived_without_per_row_path_split(spark, tmp_path, capsys):
    write_parquet(
        tmp_path / "yellow/2020/a b.parquet", [(NOON, NOON)], TIMESTAMP_COLUMN_TYPES
    )
    records = LandingFolder(spark, str(tmp_path)).raw_trips()
    records.explain("formatted")
    assert "split" not in capsys.readouterr().out.lower()
    assert collect_rows(records, "folder_year", "file_name") == [(2020, "a b.parquet")]
