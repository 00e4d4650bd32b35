"""Test that a skewed month or key is distributed across partitions without losing rows."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators.cleaning import rejected_records
from cabcarbon.operators.joins import join_lookup
from cabcarbon.session import cached, session_setting
from cabcarbon.sources.tables import rebalance_by_month
from tests.builders import trip

ROW_COUNT = 400_000

# Lower the AQE target partition size and disable automatic broadcast joins.
SMALL_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with ExitStack() as stack:
        for name, value in SMALL_PARTITION_CONF.items():
            stack.enter_context(session_setting(spark, name, value))
        yield


@pytest.fixture
def stuck_meter(spark):
    """Return ROW_COUNT identical trip records in eight partitions."""
    columns = {name: F.lit(value) for name, value in trip(None).items()}
    for name in ("pickup_datetime", "dropoff_datetime"):
        columns[name] = F.expr("timestamp_ntz'2020-01-01 12:00'")
    return spark.range(ROW_COUNT, numPartitions=8).withColumns(columns).drop("id")


def assert_complete_and_balanced(df, expected_count):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) <= 0.6 * expected_count


def test_skewed_month_is_split_even_when_cached(stuck_meter):
    with cached(rebalance_by_month(stuck_meter)) as trips_df:
        assert_complete_and_balanced(trips_df, ROW_COUNT)


def test_skewed_join_is_balanced_when_lookup_is_too_large_to_broadcast(
    spark, stuck_meter
):
    with cached(stuck_meter) as trips_df:
        lookup_df = spark.range(100).toDF("pu_location_id")
        joined_df = join_lookup(
            trips_df, lookup_df, ["pu_location_id"], max_broadcast_rows=1
        )
        assert_complete_and_balanced(joined_df, ROW_COUNT)


def test_quarantined_duplicates_are_distributed_across_partitions(stuck_meter):
    assert_complete_and_balanced(rejected_records(stuck_meter), ROW_COUNT - 1)
