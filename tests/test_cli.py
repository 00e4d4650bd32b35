"""End-to-end CLI tests, from landing files to reports."""

import pytest

from cabcarbon.cli import main
from cabcarbon.jobs.report import MAIN_REPORTS
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.store import Store
from tests.builders import trip, write_records
from tests.comparing import collect_column, collect_rows

HEADER = "vehicle_type,co2_grams_per_mile\n"


@pytest.fixture
def run(spark, tmp_path):
    write_records(
        tmp_path / "in/yellow/2020/january.parquet", "yellow", [trip("2020-01-05")] * 2
    )
    (tmp_path / "in/vehicle_emissions.csv").write_text(f"{HEADER}yellow_taxi,400\n")
    return lambda command: main(command.replace("~", str(tmp_path)).split(), spark)


@pytest.fixture
def land(tmp_path):
    return lambda path, pickup, miles: write_records(
        tmp_path / path, "yellow", [trip(pickup, miles=miles)]
    )


@pytest.fixture
def clean_miles(spark, run, tmp_path):
    """Return a function that reruns the clean stage and collects the trip distances."""

    def clean_and_collect_distances():
        assert run("clean --store ~/store") == 0
        return collect_column(
            Store(spark, str(tmp_path / "store")).clean.read(), "trip_distance"
        )

    return clean_and_collect_distances


def test_reports_reflect_merges_reissues_and_new_factors(run, tmp_path):
    def run_and_read_totals():
        assert run("run --landing ~/in --store ~/store") == 0
        return (
            (tmp_path / "store/reports/yearly_totals_co2_by_year.csv")
            .read_text()
            .split()[1:]
        )

    assert run_and_read_totals() == ["YELLOW,2020,4.0"]

    write_records(
        tmp_path / "new/yellow/2020/february.parquet", "yellow", [trip("2020-02-05")]
    )
    assert run("merge --landing ~/new --store ~/store --delivery 2") == 0
    assert run_and_read_totals() == ["YELLOW,2020,8.0"]

    corrected = [trip("2020-01-05", miles=5.0)]
    write_records(tmp_path / "fix/yellow/2020/january.parquet", "yellow", corrected)
    assert run("reissue --landing ~/fix --store ~/store") == 0
    (tmp_path / "good.csv").write_text(f"{HEADER}yellow_taxi,100\n")
    (tmp_path / "bad.csv").write_text(f"{HEADER}yellow_taxi,lots\n")
    assert (
        run("editions --store ~/store 2021-01-01=~/good.csv 2022-01-01=~/bad.csv") == 1
    )
    assert run("restate --store ~/store") == 0
    assert run_and_read_totals() == ["YELLOW,2020,1.5"]


def test_stages_run_individually(run, tmp_path):
    assert run("load --landing ~/in --store ~/store") == 0
    for command in ("clean", "staging", "quarantine", "enrich", "resume", "report"):
        assert run(f"{command} --store ~/store") == 0
    assert (tmp_path / "store/reports/largest_co2_trip.csv").exists()


def test_stage_reports_missing_input(run, caplog):
    assert run("enrich --store ~/store") == 2
    assert "clean_trips is missing or half written" in caplog.text


def test_stream_processes_available_landing_files(spark, run, tmp_path):
    assert (
        run(
            "stream enrich --feed ~/in --output ~/out --factors ~/in/vehicle_emissions.csv"
        )
        == 0
    )
    enriched_df = spark.read.parquet(str(tmp_path / "out/enriched_trips"))
    assert collect_rows(enriched_df, "trip_co2_kgs") == [(4.0,)]
    assert run("stream enrich --feed ~/in --store ~/out") == 0
    assert run("stream enrich --feed ~/in --store ~/without_factors") == 2

    assert run("report --store ~/out") == 0
    assert all((tmp_path / f"out/reports/{name}.csv").exists() for name in MAIN_REPORTS)


def test_same_filename_in_different_years_does_not_collide(run, land, clean_miles):
    assert run("run --landing ~/in --store ~/store --until clean") == 0
    land("new/yellow/2021/january.parquet", "2021-01-05", 2.0)
    assert run("merge --landing ~/new --store ~/store --delivery 2") == 0
    assert clean_miles() == [2, 10]
    land("fix/yellow/2021/january.parquet", "2021-01-05", 3.0)
    assert run("reissue --landing ~/fix --store ~/store") == 0
    assert clean_miles() == [3, 10]


def test_merge_before_first_clean_preserves_loaded_trips(spark, run, land, tmp_path):
    assert run("load --landing ~/in --store ~/store") == 0
    land("new/yellow/2021/march.parquet", "2021-03-05", 2.0)
    assert run("merge --landing ~/new --store ~/store --delivery 2") == 0
    assert run("run --landing ~/in --store ~/store --until clean") == 0
    assert Store(spark, str(tmp_path / "store")).clean.read().count() == 2


def test_full_load_supersedes_merged_and_reissued_files(run, land, clean_miles):
    assert run("run --landing ~/in --store ~/store --until clean") == 0
    land("new/yellow/2020/february.parquet", "2020-02-05", 1.0)
    land("new/yellow/2020/withdrawn.parquet", "2020-03-05", 2.0)
    land("fix/yellow/2020/january.parquet", "2020-01-05", 3.0)
    assert run("merge --landing ~/new --store ~/store --delivery 2") == 0
    assert run("reissue --landing ~/fix --store ~/store") == 0

    land("in/yellow/2020/february.parquet", "2020-02-05", 7.0)
    assert run("load --landing ~/in --store ~/store --keep-reissues") == 0
    assert clean_miles() == [3, 7]
    assert run("load --landing ~/in --store ~/store") == 0
    assert clean_miles() == [7, 10]


def test_stream_appends_to_batch_load_and_skips_loaded_files(
    spark, run, land, tmp_path
):
    assert run("load --landing ~/in --store ~/store") == 0
    land("in/yellow/2021/january.parquet", "2021-01-05", 5.0)
    land("other/yellow/2022/january.parquet", "2022-01-05", 1.0)
    for feed in ("in", "other", "in"):
        assert run(f"stream load --feed ~/{feed} --store ~/store") == 0
    assert Store(spark, str(tmp_path / "store")).raw.read().count() == 4

    assert (
        run("run --landing ~/in --store ~/store") == run("compact --store ~/store") == 0
    )
    lines = (
        (tmp_path / "store/reports/yearly_totals_co2_by_year.csv")
        .read_text()
        .split()[1:]
    )
    assert lines == ["YELLOW,2020,4.0", "YELLOW,2021,2.0", "YELLOW,2022,0.4"]


def test_store_initialized_by_stream_can_be_cleaned(run, clean_miles):
    assert run("stream load --feed ~/in --store ~/store") == 0
    assert clean_miles() == [10]


def test_multiple_streams_share_enriched_trips_table(spark, run, land, tmp_path):
    assert (
        run(
            "stream enrich --feed ~/in --store ~/store --factors ~/in/vehicle_emissions.csv"
        )
        == 0
    )
    assert run("stream monthly-totals --feed ~/in --store ~/store") == 0
    land("in/yellow/2020/late.parquet", "2020-01-05 00:10", 5.0)
    for job in ("spells", "monthly-totals"):
        assert run(f"stream {job} --feed ~/in --store ~/store") == 0
        table = KeyedTable.open(spark, str(tmp_path / "store" / job.replace("-", "_")))
        assert collect_rows(table.read(), "trips", "total_co2_kg") == [(2, 6.0)]
    assert Store(spark, str(tmp_path / "store")).enriched.read().count() == 2


def test_show_exports_streaming_totals_as_plain_parquet(spark, run, tmp_path):
    factors_option = "--factors ~/in/vehicle_emissions.csv"
    assert (
        run(f"stream monthly-totals --feed ~/in --output ~/out {factors_option}") == 0
    )
    assert run("show ~/out/monthly_totals --output ~/plain") == 0
    output_df = spark.read.parquet(str(tmp_path / "plain"))
    assert collect_rows(output_df, "taxi_type", "trips", "total_co2_kg") == [
        ("YELLOW", 1, 4.0)
    ]


def test_query_applies_cli_options(spark, run, small_dir, tmp_path):
    options = "--fleet green:lpep --years 2020 2021"
    assert (
        run(f"query monthly_co2_series --source {small_dir} --output ~/out {options}")
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_rows(output_df.groupBy("taxi_type").count()) == [("GREEN", 24)]
