"""Helpers for building small DataFrames from settings, unioning DataFrames and repeating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import Period, Settings
from cabcarbon.schemas import Schema

COPIES_PER_CHUNK = 100_000


def _one_row(spark: SparkSession) -> DataFrame:
    return spark.range(0, 1, numPartitions=1)


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    ]
    return _one_row(spark).selectExpr(*null_exprs).limit(0)


def values_frame(
    spark: SparkSession, name: str, values: Iterable, dtype: str
) -> DataFrame:
    """Create a one-column DataFrame of a few literals without ``createDataFrame``'s Python task."""
    literals = F.lit(list(values)).cast(f"array<{dtype}>")
    return _one_row(spark).select(F.explode(literals).alias(name))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_fleets(settings: Settings) -> Column:
    """Generate one ``cab_color`` row for each configured fleet."""
    return F.explode(F.lit(settings.fleet_names)).alias("cab_color")


def explode_months(period: Period) -> Column:
    """Generate one ``month_start`` row for each month of the period."""
    months = F.sequence(
        F.lit(period.start), F.lit(period.last_day), F.expr("INTERVAL 1 MONTH")
    )
    return F.explode(months).alias("month_start")


def explode_days(period: Period) -> Column:
    """Generate one ``pickup_day`` row for each day of the period."""
    return F.explode(F.sequence(F.lit(period.start), F.lit(period.last_day))).alias(
        "pickup_day"
    )


def fleet_frame(spark: SparkSession, settings: Settings) -> DataFrame:
    return values_frame(spark, "cab_color", settings.fleet_names, "string")


def fill_missing_fleets(
    df: DataFrame, settings: Settings, count_cols: Sequence[str]
) -> DataFrame:
    """Add missing fleets to a per-fleet DataFrame, with 0 in ``count_cols`` and null elsewhere."""
    fleets = fleet_frame(df.sparkSession, settings)
    return fleets.join(F.broadcast(df), "cab_color", "left").fillna(0, list(count_cols))


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks and repartitioned across the cluster, so no single task has
    to generate all copies of a row.
    """
    num_copies = F.col(count_col)
    chunk_start = F.col("_first_copy")
    chunks = df.filter(num_copies > 0).withColumn(
        "_first_copy", F.explode(F.sequence(F.lit(1), num_copies, F.lit(chunk)))
    )
    copy_ids = F.sequence(chunk_start, F.least(chunk_start + (chunk - 1), num_copies))
    shuffled = chunks.repartition(*chunks.columns)
    return shuffled.withColumn("_copy", F.explode(copy_ids)).drop(
        count_col, "_first_copy", "_copy"
    )
