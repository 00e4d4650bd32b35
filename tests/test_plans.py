"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cabcarbon import Settings
from cabcarbon.jobs.clean import run_cleaning
from cabcarbon.jobs.merge import merge_delivery
from cabcarbon.jobs.reissue import apply_reissues
from cabcarbon.operators.enrichment import enrich
from cabcarbon.plans.catalog import QUERIES
from cabcarbon.plans.trip_data import TripData
from cabcarbon.session import session_setting
from cabcarbon.sources.additions import Additions
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.store import Store
from cabcarbon.sources.tables import FleetMonth, in_months
from cabcarbon.streaming.zones import trips_near
from tests.builders import lookup_frame, raw_frame, reissued_frame, trip
from tests.comparing import measure_shuffles

FEBRUARY = FleetMonth("yellow", date(2020, 2, 1))

# Queries in these modules are lazy, so the returned plan covers all of their work.
SINGLE_PLAN_MODULES = ("reports", "quality", "time_patterns", "trip_patterns")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def store(spark, small_dir):
    return TripData(spark, small_dir).stored("factors", "raw", "clean", "enriched")


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, small_dir, plan_of):
    plan = plan_of(TripData(spark, small_dir).clean())
    assert count_shuffles(plan) == 1
    assert "GreaterThan(trip_distance,0.0)" in plan
    assert "meter_note" not in plan and "payment_type" not in plan


def test_enrichment_does_not_shuffle(store, plan_of):
    plan = plan_of(enrich(store.clean.read(), store.factors.read()))
    assert count_shuffles(plan) == 0 and "BroadcastHashJoin" in plan


def test_store_query_skips_source_and_prunes_columns(store, small_dir, plan_of):
    settings = Settings(store_dir=store.path)
    plan = plan_of(QUERIES["monthly_co2_totals"](store.spark, small_dir, settings))
    assert count_shuffles(plan) == 1
    assert "tripdata" not in plan and "total_amount" not in plan


def test_read_months_prunes_partitions(store, plan_of):
    month_df = store.enriched.table.read_months({FEBRUARY})
    assert all(
        "cab_color=yellow/pickup_year=2020/" in path for path in month_df.inputFiles()
    )
    assert re.search(
        r"PartitionFilters: .*month_start#\d+ = 2020-02-01", plan_of(month_df)
    )


def test_month_filter_is_pushed_down_to_raw_scan(store, plan_of):
    plan = plan_of(store.current_raw().filter(in_months({FEBRUARY})))
    assert "EqualTo(month_start,2020-02-01)" in plan


def test_cleaning_job_checks_for_duplicates_without_shuffling_full_rows(
    spark, medium_dir
):
    store = TripData(spark, medium_dir).stored("raw")
    shuffles = measure_shuffles(spark, lambda: run_cleaning(store))
    trip_count = store.clean.read().count()
    hash_bytes, *full_row_bytes = sorted(
        shuffle.bytes for shuffle in shuffles if shuffle.rows >= trip_count
    )
    assert len(full_row_bytes) == 1 and hash_bytes < full_row_bytes[0] / 2


@pytest.mark.parametrize(
    "name",
    ["cleaning_checks", "stage_row_counts", "route_detour_co2", "score_suspect_trips"],
)
def test_query_deduplicates_only_once(spark, medium_dir, name):
    def run(df):
        df.write.format("noop").mode("overwrite").save()

    dedup_bytes = max(
        measure_shuffles(spark, lambda: run(TripData(spark, medium_dir).clean()))
    ).bytes
    shuffles = measure_shuffles(spark, lambda: run(QUERIES[name](spark, medium_dir)))
    assert sum(shuffle.bytes > 0.8 * dedup_bytes for shuffle in shuffles) == 1


def test_small_batch_cost_is_independent_of_partition_size(spark, tmp_path, plan_of):
    def make_trips_every_minute(count):
        pickups = (
            datetime(2020, 2, 1) + timedelta(minutes=minute) for minute in range(count)
        )
        return [trip(pickup) for pickup in pickups]

    batch = raw_frame(
        spark,
        make_trips_every_minute(5) + [trip("2020-02-01", miles=n) for n in range(1, 6)],
    )
    shuffled_rows, nearby_counts = [], []
    for stored_count in (200, 40_000):
        store = Store(spark, str(tmp_path / str(stored_count)))
        store.factors.replace(lookup_frame(spark))
        store.clean.replace(raw_frame(spark, make_trips_every_minute(stored_count)))
        store.enriched.replace(enrich(store.clean.read(), store.factors.read()))
        shuffles = measure_shuffles(spark, lambda: merge_delivery(store, batch, 2))
        assert store.enriched.read().count() == stored_count + 5

        additions = Additions.of_versions(
            store.enriched.table, [store.enriched.stage.note("version")]
        )
        nearby_trips = trips_near(additions, store.settings)
        assert re.search(
            r"PartitionFilters: .*month_start.*\nPushedFilters: .*pickup_day",
            plan_of(nearby_trips),
        )
        shuffled_rows.append(sum(shuffle.rows for shuffle in shuffles))
        nearby_counts.append(nearby_trips.count())
    assert shuffled_rows[0] == shuffled_rows[1] < 60 and nearby_counts == [125, 125]


def test_keyed_table_partitions_are_read_and_compacted_independently(spark, tmp_path):
    columns = {"id": "bigint", "month": "string"}
    table = KeyedTable(
        spark, str(tmp_path), columns, columns, max_changes_to_merge=2, section="month"
    )
    for change_no, month in enumerate(["may", "june", "june", "june"]):
        table.upsert(
            spark.range(change_no, change_no + 1).withColumn("month", F.lit(month)),
            change_no,
        )

    def get_partition_dirs(df):
        return {"/".join(path.split("/")[-3:-1]) for path in df.inputFiles()}

    assert get_partition_dirs(table.read(sections={"june"})) == {
        "change_no=3/month=june"
    }
    assert get_partition_dirs(table.read(sections={"may"})) == {"change_no=0/month=may"}
    assert KeyedTable.open(spark, str(tmp_path)).read().count() == 4


@pytest.mark.parametrize("name", ["peak_concurrent_trips", "stratified_trip_sample"])
def test_two_pass_query_scans_trips_once(spark, small_dir, plan_of, name):
    with session_setting(spark, "spark.sql.adaptive.enabled", False):
        plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("yellow_tripdata") == 1


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith(SINGLE_PLAN_MODULES)
    ],
)
def test_query_has_no_cross_join_single_partition_or_python_udf(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def count_shuffled_rows(spark, action):
    return sum(shuffle.rows for shuffle in measure_shuffles(spark, action))


def test_merge_into_enriched_table_shuffles_new_trips_once(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.factors.replace(lookup_frame(spark))
    store.clean.replace(raw_frame(spark, [trip()]))
    store.enriched.replace(enrich(store.clean.read(), store.factors.read()))
    batch = raw_frame(spark, [trip(miles=n / 100) for n in range(1, 2001)])
    # Each trip also adds a word to the Bloom filter.
    assert (
        count_shuffled_rows(spark, lambda: merge_delivery(store, batch, 2))
        < 2 * 2000 + 50
    )
    assert store.enriched.read().count() == 2000


def test_reissue_shuffles_affected_months_once(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.factors.replace(lookup_frame(spark))
    store.raw.replace(raw_frame(spark, [trip(miles=n / 100) for n in range(1, 2001)]))
    store.enriched.replace(enrich(store.raw.read(), store.factors.read()))
    reissued = reissued_frame(spark, [trip(miles=50.0, file_id=2)])
    assert count_shuffled_rows(spark, lambda: apply_reissues(store, reissued)) < 2100
    assert store.enriched.read().count() == 2001


def test_enrichment_query_shuffles_trips_once(spark, medium_dir):
    raw_count = TripData(spark, medium_dir).raw().count()
    assert (
        count_shuffled_rows(spark, lambda: QUERIES["enrich_trips"](spark, medium_dir))
        < 1.3 * raw_count
    )
