"""Merge duplicate trips and partition them by fleet and month in a single shuffle.

Duplicates share a fleet and pickup day, so a task holding a run (a range of whole days) can merge
them and write its months directly. Runs are split by row count, so task size stays bounded.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.trips import pickup_day
from cabcarbon.sources.tables import rebalance_by_month

MAX_RUN_ROWS = 1_000_000


class Day(NamedTuple):
    """A fleet's pickup date (``number``) and month start (``month``), in days since the epoch."""

    cab_color: str
    month: int
    number: int


def count_rows_by_day(trips: DataFrame) -> Counter[Day]:
    """Count rows per fleet and pickup day. The collected result is bounded by the number of days."""
    days = trips.groupBy("cab_color", pickup_day()).count().dropna()
    month = F.unix_date(F.trunc("pickup_day", "month"))
    epoch_day = F.unix_date("pickup_day")
    rows = days.select("cab_color", month, epoch_day, "count").collect()
    return Counter({Day(*day): count for *day, count in rows})


def on_days(days: Collection[Day]) -> Column:
    """Build a predicate matching trips whose fleet and pickup day are in ``days``."""
    condition = F.lit(False)
    for fleet in sorted({day.cab_color for day in days}):
        epoch_days = ", ".join(
            str(day.number) for day in sorted(days) if day.cab_color == fleet
        )
        is_listed = F.expr(
            f"unix_date(CAST(pickup_datetime AS date)) IN ({epoch_days})"
        )
        condition |= (F.col("cab_color") == fleet) & is_listed
    return condition


def merge_by_month(
    trips: DataFrame,
    day_counts: Mapping[Day, int],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge trips and partition them for a monthly table, given each day's rows in ``day_counts``.

    ``merge`` must also group by the ``run`` column added here. Skewed days too large for one task
    (e.g. from a stuck meter) are merged across all tasks, then rebalanced in a second shuffle.
    """
    spark = trips.sparkSession
    skewed_days = {day for day, count in day_counts.items() if count > MAX_RUN_ROWS}
    regular_counts = {
        day: count for day, count in day_counts.items() if day not in skewed_days
    }
    run_by_day = _assign_days_to_runs(
        regular_counts, spark.sparkContext.defaultParallelism
    )

    def merge_and_rebalance(df: DataFrame) -> DataFrame:
        return rebalance_by_month(merge(df)).drop("month_start")

    if not run_by_day:
        return merge_and_rebalance(trips)
    fleets, _, epoch_days = zip(*run_by_day)
    run_lookup = pa.table(
        {"cab_color": fleets, "day": epoch_days, "run": list(run_by_day.values())}
    )
    run_lookup = spark.createDataFrame(run_lookup, "cab_color string, day int, run int")
    is_skewed = on_days(skewed_days).eqNullSafe(True)
    partitioned = (
        trips.filter(~is_skewed)
        .withColumn("day", F.unix_date(pickup_day()))
        .join(F.broadcast(run_lookup), ["cab_color", "day"], "left")
        .select(*trips.columns, F.zeroifnull("run").alias("run"))
        .repartitionById(max(run_by_day.values()) + 1, "run")
    )
    merged = merge(partitioned).drop("run")
    return (
        merged.unionByName(merge_and_rebalance(trips.filter(is_skewed)))
        if skewed_days
        else merged
    )


def _assign_days_to_runs(
    day_counts: Mapping[Day, int], parallelism: int
) -> dict[Day, int]:
    """Map each day to a run ID. Runs split mid-month only when full, to limit the file count."""
    target_rows = min(MAX_RUN_ROWS / 4, sum(day_counts.values()) / parallelism)
    run_by_day = {}
    run_id = 0
    run_rows = 0
    fleet_month = None
    for day in sorted(day_counts):
        if run_rows and run_rows + day_counts[day] > (
            MAX_RUN_ROWS if day[:2] == fleet_month else target_rows
        ):
            run_id, run_rows = run_id + 1, 0
        run_by_day[day], run_rows, fleet_month = (
            run_id,
            run_rows + day_counts[day],
            day[:2],
        )
    return run_by_day
