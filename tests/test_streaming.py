"""Tests for streaming jobs: late and duplicate trips, restarts, and batch replay."""

from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from cabcarbon.jobs.compact import compact
from cabcarbon.jobs.merge import merge_delivery
from cabcarbon.jobs.reissue import apply_reissues
from cabcarbon.operators import reports
from cabcarbon.plans.trip_data import TripData
from cabcarbon.schemas import ENRICHED_TRIP_SCHEMA
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.landing import LandingFolder
from cabcarbon.sources.store import Store
from cabcarbon.sources.tables import MonthlyTable, RecordTable
from cabcarbon.streaming import ingest, monitors, totals, zones
from cabcarbon.streaming.feed import TripFeed
from tests.awkward_tables import generate_edge_case_trips
from tests.builders import (
    FLEETS,
    lookup_frame,
    raw_frame,
    reissued_frame,
    trip,
    write_parquet,
    write_records,
)
from tests.comparing import (
    assert_same_rows,
    data_files,
    collect_rows,
    expected_stage_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that runs a job after landing each delivery, then replays the last batch."""

    def run(job, *deliveries, lookup=None):
        feed = TripFeed(spark, str(tmp_path / "feed"), own_file_ids=True)
        job_args = [
            feed,
            *([] if lookup is None else [lookup]),
            str(tmp_path / "output"),
        ]
        for index, trips in enumerate(deliveries):
            for fleet in FLEETS:
                write_records(
                    tmp_path / f"feed/{fleet}/2020/{index}.parquet", fleet, trips
                )
            job(*job_args)
        # Delete the last commit log entry to simulate a crash just after the batch was written.
        (commits_dir,) = (tmp_path / "output").glob("*/_feeds/*/commits")
        for commit_file in commits_dir.glob(f"*{len(deliveries) - 1}*"):
            commit_file.unlink()
        return job(*job_args).read().drop("kept_in")

    return run


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return TripData(spark, awkward_dir)


@pytest.fixture(scope="module")
def thirds():
    """Split the edge-case trips into three deliveries, each spanning all years."""
    trips = generate_edge_case_trips(1200)
    return [trips[2::3], trips[0::3], trips[1::3]]


def test_records_are_loaded_exactly_once(deliver, data, thirds):
    actual = deliver(ingest.load_arriving_trips, *thirds)
    assert_same_rows(actual.select(*data.raw().columns), data.raw())


def test_enriched_trips_match_batch_result(deliver, data, thirds):
    actual = deliver(ingest.enrich_arriving_trips, *thirds, lookup=data.factors())
    assert_same_rows(actual.select(*ENRICHED_TRIP_SCHEMA), data.enriched())


@pytest.mark.parametrize(
    "kind, method, table",
    [
        (MonthlyTable, "append", "clean_trips"),
        (MonthlyTable, "append", "enriched_trips"),
        (RecordTable, "replace_partitions", "raw_trips"),
        (KeyedTable, "upsert", "monthly_totals"),
    ],
)
def test_restart_completes_partially_written_batch(
    spark, tmp_path, monkeypatch, kind, method, table
):
    job_args = (
        TripFeed(spark, str(tmp_path / "feed")),
        lookup_frame(spark),
        str(tmp_path / "store"),
    )
    totals.track_monthly_totals(*job_args)
    write_records(
        tmp_path / "feed/yellow/2020/a.parquet",
        "yellow",
        [trip("2020-01-05"), trip("2020-02-05")],
    )
    original_write = getattr(kind, method)

    def fail_after_partial_write(self, rows, *args):
        if not self.path.endswith(table):
            return original_write(self, rows, *args)
        original_write(self, rows.limit(1), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(kind, method, fail_after_partial_write)
        totals.track_monthly_totals(*job_args)
    assert (
        collect_rows(
            totals.track_monthly_totals(*job_args).read(), "trips", "total_co2_kg"
        )
        == [(1, 4.0)] * 2
    )
    store = Store(spark, str(tmp_path / "store"))
    assert [
        stage.read().count() for stage in (store.raw, store.clean, store.enriched)
    ] == [2, 2, 2]
    assert store.enriched.stage.is_current()


def test_stream_reads_same_files_and_rows_as_batch_load(spark, tmp_path):
    feed_dir = tmp_path / "the feed"
    for miles, dtype in enumerate(("int", "bigint", "double"), 1):
        write_records(
            feed_dir / f"yellow/2020/{dtype}.parquet",
            "yellow",
            [trip(miles=miles)],
            passenger_count=dtype,
        )
    write_parquet(
        feed_dir / "yellow/2021/no times+.parquet",
        [(4.0,)],
        {"Trip_Distance": "double"},
    )
    write_records(
        feed_dir / "yellow/2021/large.parquet/part-0", "yellow", [trip(miles=5.0)]
    )
    for ignored_path in (
        "2020/int.parquet.part",
        "2020/half.part/part-0.parquet",
        "2014/old.parquet",
        "loose.parquet",
    ):
        write_records(feed_dir / "yellow" / ignored_path, "yellow", [trip()])

    streamed_df = ingest.load_arriving_trips(
        TripFeed(spark, str(feed_dir)), str(tmp_path / "store")
    ).read()
    batch_df = LandingFolder(spark, str(feed_dir)).raw_trips()
    assert_same_rows(streamed_df.select(*batch_df.columns), batch_df)
    assert collect_rows(streamed_df, "trip_distance") == [(1,), (2,), (3,), (4,), (5,)]


def test_totals_stay_in_sync_after_merge_compaction_and_reissue(
    spark, deliver, tmp_path
):
    def refresh_totals():
        feed = TripFeed(spark, str(tmp_path / "feed"))
        return totals.track_monthly_totals(feed, None, store.path)

    deliver(
        totals.track_monthly_totals, [trip("2020-01-05")], lookup=lookup_frame(spark)
    )
    store = Store(spark, str(tmp_path / "output"))
    files_before = data_files(refresh_totals().path)
    merge_delivery(store, raw_frame(spark, [trip("2020-01-06", file_id=2)]), 2)
    assert compact(store.enriched)
    assert collect_rows(refresh_totals().read(), "trips", "total_co2_kg") == [(2, 8.0)]
    assert files_before < data_files(refresh_totals().path)

    apply_reissues(store, reissued_frame(spark, [trip("2020-01-05", miles=1.0)]))
    assert collect_rows(refresh_totals().read(), "trips", "total_co2_kg") == [(2, 4.4)]


def test_files_without_id_are_identified_by_path(spark, tmp_path):
    for name, row_count in [("2020/a", 1), ("2020/b", 2), ("2021/a", 3)]:
        write_records(
            tmp_path / f"feed/yellow/{name}.parquet", "yellow", [trip()] * row_count, ()
        )
    feed = TripFeed(spark, str(tmp_path / "feed"), files_per_batch=1)
    quality_table = monitors.track_file_quality(feed, str(tmp_path / "output"))
    assert collect_rows(quality_table.read(), "n_rows") == [(1,), (2,), (3,)]


def test_bucket_means_match_batch_result(deliver, data, thirds):
    cells = reports.calendar_cells(data.reportable())
    expected = reports.bucket_means(reports.bucket_totals(cells))
    actual = deliver(totals.track_bucket_means, *thirds, lookup=data.factors())
    assert_same_rows(actual.drop("total_co2_kg"), expected)


def test_monthly_totals_include_late_trips_and_ignore_duplicates(spark, deliver):
    first_batch = [trip("2015-01-05"), trip("2024-01-05"), trip("2041-01-01")]
    late_batch = [
        trip("2015-01-05", payment_type=2),
        trip("2015-01-06", miles=5.0),
        trip(None),
    ]
    invalid_batch = [trip(miles=0.0)]
    job = totals.track_monthly_totals
    assert collect_rows(
        deliver(job, first_batch, invalid_batch, late_batch, lookup=lookup_frame(spark))
    ) == [
        ("YELLOW", date(2015, 1, 1), 2, 6.0),
        ("YELLOW", date(2024, 1, 1), 1, 4.0),
    ]


def test_largest_trip_breaks_ties_by_event_time_not_arrival_order(spark, deliver):
    first_batch = [trip("2020-06-01", miles=100.0), trip("2021-06-01", miles=50.0)]
    second_batch = [
        trip("2020-02-01", miles=100.0),
        trip("2021-01-01"),
        trip("2021-01-01", miles=101.0),
    ]
    actual = deliver(
        monitors.track_largest_trips,
        first_batch,
        second_batch,
        lookup=lookup_frame(spark),
    )
    assert collect_rows(actual, "pickup_year", "pickup_ts", "trip_co2_kgs") == [
        (2020, datetime(2020, 2, 1), 40.0),
        (2021, datetime(2021, 6, 1), 20.0),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_file_quality_is_aggregated_across_batches(deliver):
    first_batch = [trip(miles=0.0), trip(passenger_count=0, miles=101.0, file_id=2)]
    actual = deliver(monitors.track_file_quality, first_batch, [trip()] * 9)
    assert collect_rows(actual) == [
        ("yellow", 1, 10, 0, 1, 0, 0, 1, False),
        ("yellow", 2, 1, 1, 0, 1, 0, 1, True),
    ]


def test_late_trip_creates_hotspot_across_fleets_and_months(spark, deliver):
    first_batch = [
        trip("2020-01-31 23:30", miles=15.0),
        trip("2020-01-31 23:30", route=(None, 1)),
    ]
    late_batch = [trip("2020-02-01 00:14:59", miles=20.0, cab_color="green")]
    assert collect_rows(
        deliver(
            zones.track_hotspots, first_batch, late_batch, lookup=lookup_frame(spark)
        )
    ) == [
        (10, datetime(2020, 1, 31, 23, 15), datetime(2020, 2, 1, 0, 15), 2, 10.0),
        (10, datetime(2020, 1, 31, 23, 30), datetime(2020, 2, 1, 0, 30), 2, 10.0),
    ]


def test_late_trip_merges_two_sessions(spark, deliver):
    def make_trips_at(*times):
        return [trip(f"2020-01-01 {time}") for time in times]

    first_batch = make_trips_at("10:00", "10:15", "10:45", "11:00", "11:15:00.000001")
    sessions = deliver(
        zones.track_spells,
        first_batch,
        make_trips_at("10:30", "09:50"),
        lookup=lookup_frame(spark),
    )
    assert sessions.count() == 2
    assert collect_rows(zones.filter_busy_sessions(sessions)) == [
        ("YELLOW", 10, datetime(2020, 1, 1, 9, 50), datetime(2020, 1, 1, 11), 6, 24.0)
    ]


def test_session_extends_across_month_boundary_without_affecting_others(spark, deliver):
    first_batch = [
        trip("2020-01-10"),
        trip("2020-01-31 23:40"),
        trip("2020-01-31 23:45"),
    ]
    later_batches = [[trip("2020-02-01")], [trip("2020-02-01 00:15")]]
    sessions = deliver(
        zones.track_spells, first_batch, *later_batches, lookup=lookup_frame(spark)
    )
    assert collect_rows(sessions, "last_pickup", "trips") == [
        (datetime(2020, 1, 10), 1),
        (datetime(2020, 2, 1, 0, 15), 4),
    ]


def test_sessions_match_batch_sessionization(deliver, data, thirds, awkward_dir):
    trips = expected_stage_rows("trips", awkward_dir).dropna(subset="pu_location_id")
    trips = trips.sort_values([*zones.FLEET_ZONE_KEY, "pickup_datetime"])
    within_gap = trips.groupby(
        zones.FLEET_ZONE_KEY
    ).pickup_datetime.diff() <= pd.Timedelta(seconds=900)
    sessions = trips.groupby(
        [*zones.FLEET_ZONE_KEY, (~within_gap).cumsum().rename("number")]
    ).pickup_datetime
    expected = sessions.agg(["min", "max", "size"]).reset_index(zones.FLEET_ZONE_KEY)

    actual = deliver(zones.track_spells, *thirds, lookup=data.factors())
    assert collect_rows(actual.drop("total_co2_kg")) == list(
        expected.itertuples(index=False)
    )


def test_micro_batch_is_neither_cached_nor_checkpointed(spark, deliver, monkeypatch):
    lookup = lookup_frame(spark)
    for method in ("persist", "checkpoint"):
        monkeypatch.setattr(type(lookup), method, None)
    means = deliver(
        totals.track_bucket_means, [trip()], [trip(), trip(miles=5.0)], lookup=lookup
    )
    assert collect_rows(means, "trips", "avg_co2") == [(2, 3.0)] * 4


@pytest.fixture
def upsert_partitions(spark, monkeypatch):
    """Record the shuffle partition count of each upsert, with task input limited to 1 KiB."""
    partition_counts = []
    original_upsert = KeyedTable.upsert

    def upsert_spy(*args):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        original_upsert(*args)

    monkeypatch.setattr("cabcarbon.sizing.TASK_BYTES", 1024)
    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    return partition_counts


def test_session_upsert_partitions_scale_with_input_size(
    spark, deliver, upsert_partitions
):
    sessions = deliver(
        zones.track_spells, [trip(), trip(miles=5.0)], lookup=lookup_frame(spark)
    )
    assert collect_rows(sessions, "trips", "total_co2_kg") == [(2, 6.0)]
    assert upsert_partitions[1] > upsert_partitions[0]


def test_hotspot_upsert_partitions_scale_with_input_size(
    spark, deliver, upsert_partitions
):
    hotspots = deliver(
        zones.track_hotspots, [trip(miles=30.0)], lookup=lookup_frame(spark)
    )
    assert collect_rows(hotspots, "trips", "total_co2_kg") == [(1, 12.0)] * 4
    assert upsert_partitions[1] > upsert_partitions[0]
