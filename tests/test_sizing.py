"""Tests that task count scales with input size, regardless of the session's shuffle partitions."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cabcarbon import sizing
from cabcarbon.analysis import pooling
from cabcarbon.session import session_setting, snapshot
from tests.builders import reportable_frame, trip
from tests.comparing import collect_column


def test_rows_per_task_stay_bounded_as_input_grows(spark, monkeypatch):
    max_task_rows = []

    def snapshot_spy(df):
        snapshot_df = snapshot(df)
        max_task_rows[-1] = max(
            max_task_rows[-1],
            *collect_column(snapshot_df.groupBy(task_file).count(), "count"),
        )
        return snapshot_df

    task_file = F.col("_metadata.file_name")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(pooling, "snapshot", snapshot_spy)
    monkeypatch.setattr(sizing, "TASK_BYTES", 48 << 10)
    for count in (5_000, 20_000):
        pickups = (datetime(2020, 1, 1) + timedelta(minutes=n) for n in range(count))
        trips = snapshot(reportable_frame(spark, map(trip, pickups)))
        max_task_rows.append(0)
        with session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", 16
        ):
            assert collect_column(
                pooling.summarize_poolable_by_month(trips), "poolable_trips"
            ) == [count]
    assert max_task_rows[1] < 2 * max_task_rows[0]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
