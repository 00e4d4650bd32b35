"""Tests for table storage, stage markers, and the shared checkpoint directory."""

import re
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from cabcarbon import CleaningLimits, Settings
from cabcarbon.schemas import CLEAN_TRIP_SCHEMA
from cabcarbon.session import new_scratch_path, get_checkpoint_dir
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.stage import MARKER_FILE, StageNotReadyError
from cabcarbon.sources.store import Store
from cabcarbon.sources.tables import FleetMonth, MonthlyTable, Table
from tests.builders import clean_frame, make_frame, raw_frame, trip
from tests.comparing import collect_column, data_files, last_plan, collect_rows

JANUARY = FleetMonth("yellow", date(2020, 1, 1))


def test_overwriting_or_clearing_partition_preserves_other_partitions(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), CLEAN_TRIP_SCHEMA)
    trips = [trip("2020-01-05", miles=1.0), trip("2020-02-05", miles=2.0)]
    table.replace(clean_frame(spark, trips))
    february_files = {path for path in data_files(tmp_path) if "2020-02-01" in path}

    table.replace_partitions(clean_frame(spark, [trip("2020-01-09", miles=3.0)]))
    assert collect_column(table.read_months({JANUARY}), "trip_distance") == [3.0]
    table.empty_months({JANUARY})
    assert collect_column(table.read(), "trip_distance") == [2.0]
    assert february_files and february_files <= data_files(tmp_path)


def test_detects_corrupt_parquet_page_without_checksum_file(spark, tmp_path):
    table = Table(spark, str(tmp_path), {"id": "bigint"})
    table.replace(spark.range(0, 100, numPartitions=1))
    assert not list(tmp_path.glob(".*.crc"))

    # Simulate corruption by flipping one bit of the last value.
    (parquet_path,) = tmp_path.glob("*.parquet")
    column_chunk = pq.read_metadata(parquet_path).row_group(0).column(0)
    content = bytearray(parquet_path.read_bytes())
    content[column_chunk.data_page_offset + column_chunk.total_compressed_size - 1] ^= 1
    parquet_path.write_bytes(content)
    with pytest.raises(Py4JJavaError, match="CRC"):
        table.read().collect()


def test_upsert_inserts_updates_and_deletes_by_key(spark, tmp_path):
    schema = {"key": "string", "value": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.replace(make_frame(spark, [("a", 1), ("b", 2), ("c", 3)], schema))
    changes = [("b", None, False), ("c", 3, True), ("d", 4, None)]
    for _ in range(2):
        table.upsert(make_frame(spark, changes, schema | {"deleted": "boolean"}), 1)
        assert collect_rows(table.read()) == [("a", 1), ("b", None), ("d", 4)]
    assert collect_rows(table.read(before=1)) == [("a", 1), ("b", 2), ("c", 3)]

    table.replace(make_frame(spark, [("z", 0)], schema))
    assert collect_rows(table.read()) == [("z", 0)]


@pytest.mark.parametrize("markers_survive", [True, False])
def test_long_change_log_is_read_from_latest_snapshot(spark, tmp_path, markers_survive):
    schema = {"key": "int", "value": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_changes_to_merge=2)
    for change_no in range(6):
        changes = [
            (None, change_no, False),
            (change_no, 0, False),
            (change_no - 3, 0, True),
        ]
        table.upsert(
            make_frame(spark, changes, schema | {"deleted": "boolean"}), change_no
        )
    if markers_survive:
        scanned_partitions = {path.split("/")[-2] for path in table.read().inputFiles()}
        assert scanned_partitions == {"change_no=4", "change_no=5"}
    else:
        for marker in tmp_path.glob("*/_WHOLE"):
            marker.unlink()
    assert collect_rows(table.read()) == [(None, 5), (3, 0), (4, 0), (5, 0)]
    assert collect_rows(table.read(before=4)) == [(None, 3), (1, 0), (2, 0), (3, 0)]


def test_read_ignores_uncommitted_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.upsert(spark.range(3), 0)
    (tmp_path / "change_no=0" / "_SUCCESS").unlink()
    assert table.read().isEmpty()


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.raw.replace(raw_frame(spark, [trip()]))
    store.clean.replace(clean_frame(spark, []))
    return store


def test_empty_stage_is_written_with_schema(store):
    assert store.clean.stage.is_current()
    assert dict(store.clean.read().dtypes) == CLEAN_TRIP_SCHEMA


def test_failed_rebuild_leaves_stage_unfinished(spark, store):
    failing_df = raw_frame(spark, [trip()]).filter(
        "assert_true(trip_distance < 0) IS NULL"
    )
    with pytest.raises(Exception, match="is not true"):
        store.raw.replace(failing_df)
    with pytest.raises(StageNotReadyError):
        store.raw.read()


def test_stage_with_truncated_marker_is_unfinished(store, tmp_path):
    (tmp_path / "clean_trips" / MARKER_FILE).write_text('{"version": "12')
    assert not store.clean.stage.is_finished()


def test_stage_is_stale_after_input_or_settings_change(spark, store):
    strict_store = Store(
        spark, store.path, Settings(limits=CleaningLimits(max_miles=50))
    )
    assert (
        strict_store.raw.stage.is_current()
        and not strict_store.clean.stage.is_current()
    )

    store.raw.replace(raw_frame(spark, []))
    assert store.clean.stage.is_finished() and not store.clean.stage.is_current()


def test_only_original_job_can_resume_interrupted_update(store):
    stage = store.clean.stage
    with pytest.raises(InterruptedError), stage.updating("first job"):
        raise InterruptedError
    with pytest.raises(StageNotReadyError), stage.updating("second job"):
        pass
    with stage.updating("first job"):
        assert not stage.is_finished()
    assert stage.is_current()


def make_fake_cluster_session(**conf):
    """Return a SparkSession stub with a YARN master and the given config."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/cabcarbon/job-")
    assert new_scratch_path(session, "job") != new_scratch_path(session, "job")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session())


@pytest.mark.parametrize("months", [2, 12])
def test_append_writes_one_file_per_partition_sorted_only_by_day(
    spark, tmp_path, months
):
    trips = [
        trip(f"2020-{month:02}-{day}", cab_color=fleet)
        for day in (20, 10, 15)
        for month in range(1, months + 1)
        for fleet in ("yellow", "green")
    ]
    MonthlyTable(spark, str(tmp_path), CLEAN_TRIP_SCHEMA).append(
        clean_frame(spark, trips).coalesce(1)
    )
    assert set(re.findall(r"(\w+)#\d+ ASC", last_plan(spark))) == {"pickup_day"}
    days_per_file = [
        pq.ParquetFile(path).read()["pickup_day"].to_pylist()
        for path in data_files(tmp_path)
    ]
    assert [[day.day for day in days] for days in days_per_file] == [
        [10, 15, 20]
    ] * 2 * months
