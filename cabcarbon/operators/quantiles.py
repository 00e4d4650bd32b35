"""Exact ranks and percentiles for groups that are too large for a single task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts
the values, bins the counts by magnitude, and uses cumulative counts to find the bins containing the
target ranks. Only those bins are sorted. If they contain too many values, they are first narrowed
down with finer bins.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.operators.joins import has_at_most_rows
from cabcarbon.session import materialize

MAX_VALUES_TO_SORT = 500_000

# A coarse bin spans about 0.1% of a value's magnitude, so under 1.5 million bins cover all doubles.
# Each has about a million fine bins, and a fine bin above 1 covers a few million doubles.
_BINS_PER_UNIT = {"coarse_bin": 2**10, "fine_bin": 2**30}
_BEYOND_FINITE = 711.0


def _bin_columns(value: Column) -> dict[str, Column]:
    """Return bin indices that are non-decreasing in value. Infinities and NaN get the end bins."""
    magnitude = F.least(F.log1p(F.abs(value)), F.lit(_BEYOND_FINITE))
    signed = F.when(value < 0, -magnitude).otherwise(magnitude)
    return {
        name: F.zeroifnull(F.floor(signed * scale))
        for name, scale in _BINS_PER_UNIT.items()
    }


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    rank_predicate: Callable[[Column, Column, Column], Column],
    weight: Column | None = None,
) -> DataFrame:
    """Return each group's distinct values at the target ranks, ranking in ascending order.

    Args:
        df: The input DataFrame. Keys and values must be non-null.
        keys: The grouping columns.
        value: The numeric expression to rank by.
        rank_predicate: Takes ``start``, ``end`` and the group size, and returns whether any rank
            from ``start + 1`` to ``end`` inclusive is a target rank.
        weight: The number of rows that each input row represents. Defaults to one.

    Returns:
        The keys, ``value``, its count (``value_rows``), the count and sum of all lower values
        (``rows_before``, ``sum_before``), and the group totals (``group_rows``, ``group_sum``).
    """
    # The explicit not-null filter lets both consumers of the counts reuse the same shuffle.
    counts = (
        df.filter(F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys)))
        .groupBy(*keys, value.cast("double").alias("value"))
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("value_rows"))
        .withColumns(
            _bin_columns(F.col("value"))
            | {"value_sum": F.col("value") * F.col("value_rows")}
        )
    )
    start = F.col("rows_before")
    has_target_rank = rank_predicate(
        start, start + F.col("value_rows"), F.col("group_rows")
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("value_rows", "value_sum")]

    def filter_by_rank(
        histogram: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        """Update the running totals and keep the bins or values that contain a target rank."""
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        running_totals = {
            "rows_before": start + F.zeroifnull(F.sum("value_rows").over(preceding)),
            "sum_before": F.col("sum_before")
            + F.zeroifnull(F.sum("value_sum").over(preceding)),
        }
        return histogram.withColumns(running_totals).filter(has_target_rank)

    group_window = Window.partitionBy(*keys)
    rank_cols = {
        "rows_before": F.lit(0),
        "sum_before": F.lit(0.0),
        "group_rows": F.sum("value_rows").over(group_window),
        "group_sum": F.sum("value_sum").over(group_window),
    }
    candidates, parent_keys = counts, keys
    for bin_col in _BINS_PER_UNIT:
        if candidates is counts:
            bins = counts.groupBy(*keys, bin_col).agg(*sum_aggs).withColumns(rank_cols)
        else:
            bins = candidates.groupBy(*parent_keys, bin_col, *rank_cols).agg(*sum_aggs)
        target_bins = filter_by_rank(bins, parent_keys, bin_col).select(
            *keys, bin_col, *rank_cols
        )
        parent_keys = [*keys, bin_col]
        candidates = materialize(
            candidates.drop(*rank_cols).join(target_bins, parent_keys)
        )
        if has_at_most_rows(candidates, MAX_VALUES_TO_SORT):
            break
    return filter_by_rank(candidates, parent_keys, "value").select(
        *keys, "value", "value_rows", *rank_cols
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
    weight: Column | None = None,
) -> DataFrame:
    """Return each group's ``group_rows`` and one percentile column per entry in ``fractions``.

    For ``n`` values in ascending order, percentile ``p`` is the value at zero-based position
    ``p * (n - 1)``, linearly interpolated between adjacent values.
    """

    def contains_percentile_bound(
        start: Column, end: Column, group_size: Column
    ) -> Column:
        positions = [(group_size - 1) * fraction for fraction in fractions.values()]
        return reduce(
            or_, [(start <= F.ceil(pos)) & (F.floor(pos) < end) for pos in positions]
        )

    def interpolate_percentile(fraction: float) -> Column:
        position = (F.col("group_rows") - 1) * fraction
        low = F.max(F.when(F.col("rows_before") <= F.floor(position), F.col("value")))
        high = F.max(F.when(F.col("rows_before") <= F.ceil(position), F.col("value")))
        return F.when(low == high, low).otherwise(low + (high - low) * (position % 1))

    bounds = values_at_ranks(df, keys, value, contains_percentile_bound, weight)
    return bounds.groupBy(*keys, "group_rows").agg(
        *[
            interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ]
    )
