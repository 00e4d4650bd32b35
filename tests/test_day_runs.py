"""Check that deduplicating and partitioning by month in one shuffle matches plain cleaning."""

import pytest
from pyspark.sql import functions as F

from cabcarbon.jobs import merge
from cabcarbon.operators import day_runs
from cabcarbon.operators.cleaning import clean
from cabcarbon.sources.store import Store
from tests.builders import raw_frame, trip
from tests.comparing import collect_column, collect_rows

TYPICAL_TRIPS = [
    trip(f"2020-01-{day}", miles=miles)
    for day in range(10, 30)
    for miles in (1, 2, 2, 3)
]
EDGE_CASE_TRIPS = [
    trip(None),
    trip("1969-12-31 23:59"),
    trip(cab_color=None),
    trip(route=(None, None)),
] * 2
REPEATED_TRIPS = [trip("2020-01-15", miles=7.0)] * 50


def test_large_month_is_split_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(day_runs, "MAX_RUN_ROWS", 8)
    trips = clean(raw_frame(spark, TYPICAL_TRIPS), by_month=True)
    assert (
        collect_column(trips.groupBy(F.spark_partition_id()).count(), "count")
        == [6] * 10
    )


@pytest.mark.parametrize(
    "records", [TYPICAL_TRIPS + EDGE_CASE_TRIPS + REPEATED_TRIPS, REPEATED_TRIPS, []]
)
def test_oversized_days_do_not_drop_or_duplicate_rows(spark, monkeypatch, records):
    monkeypatch.setattr(day_runs, "MAX_RUN_ROWS", 8)
    raw_df = raw_frame(spark, records)
    assert collect_rows(clean(raw_df, by_month=True)) == collect_rows(clean(raw_df))


def test_merge_deduplicates_against_stored_trips_on_high_and_low_volume_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(day_runs, "MAX_RUN_ROWS", 20)
    monkeypatch.setattr(merge, "FILTERED_TRIPS", (12, 12))
    store = Store(spark, str(tmp_path))
    records = (
        TYPICAL_TRIPS
        + REPEATED_TRIPS
        + [row | {"cab_color": "green"} for row in TYPICAL_TRIPS[::9]]
    )
    for delivery_id, delivery in enumerate([records[::3], records]):
        merge.merge_delivery(store, raw_frame(spark, delivery), delivery_id)
    assert collect_rows(store.clean.read()) == collect_rows(
        clean(raw_frame(spark, records))
    )
