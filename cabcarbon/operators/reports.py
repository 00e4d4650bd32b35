"""Standard reports: the largest trip, CO2 by calendar bucket, and monthly and yearly totals.

``reportable`` prepares any trip table for reporting. The other functions take its output or an
aggregate of it, so several reports can share one scan.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.clock import CALENDAR_PARTS
from cabcarbon.functions.emissions import (
    co2_per_trip,
    trip_co2_rollup_aggs,
    sum_kg,
    trip_co2_aggs,
)
from cabcarbon.functions.numeric import round_half_away
from cabcarbon.functions.trips import is_pickup_in_period, pickup_month, taxi_type
from cabcarbon.operators.enrichment import trip_features
from cabcarbon.operators.frames import explode_months, fleet_frame
from cabcarbon.operators.normalize import MissingColumnError

log = logging.getLogger(__name__)

# Means that agree to this many decimals are tied, and the lower bucket ranks first.
MEAN_DECIMALS = 9


def reportable(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the trips to include in reports, with ``taxi_type`` and all derived columns.

    Existing columns are used as is, and missing ones are derived. Trips outside the period or with
    null CO2 are filtered out, so the result is empty if the table has no CO2 column.
    """
    existing_cols = {name.lower() for name in trips.columns}
    aliases = {
        "pickup_datetime": [fleet.pickup_column for fleet in settings.fleets],
        "dropoff_datetime": [fleet.dropoff_column for fleet in settings.fleets],
    }
    for name in aliases.keys() - existing_cols:
        source_cols = [alias for alias in aliases[name] if alias in existing_cols]
        if not source_cols:
            raise MissingColumnError(
                f"The trips have neither {name} nor one of {aliases[name]}"
            )
        trips = trips.withColumn(name, F.coalesce(*source_cols))
    if "trip_co2_kgs" not in existing_cols:
        log.warning(
            "The trips have no trip_co2_kgs, so there is nothing to report on them"
        )
        trips = trips.withColumn("trip_co2_kgs", F.lit(None).cast("double"))

    derived = {"taxi_type": taxi_type()} | trip_features()
    enriched = trips.withColumns(
        {name: derived[name] for name in derived if name not in existing_cols}
    )
    return enriched.filter(
        F.isnotnull("trip_co2_kgs") & is_pickup_in_period(settings.period)
    )


def largest_trip(trips: DataFrame, by: Sequence[str] = ("taxi_type",)) -> DataFrame:
    """Return the trip with the highest CO2 emissions in each group.

    Ties are common at the distance limit. They are broken by earliest pickup, then earliest
    dropoff, fewest passengers and shortest distance.
    """
    sort_key = F.struct(
        (-F.nanvl("trip_co2_kgs", F.lit(float("inf")))).alias("heaviest_first"),
        F.col("pickup_datetime").alias("pickup_ts"),
        F.isnull("dropoff_datetime").alias("no_dropoff"),
        F.col("dropoff_datetime").alias("dropoff_ts"),
        F.isnull("passenger_count").alias("no_passenger_count"),
        F.zeroifnull("passenger_count").alias("passenger_count"),
        "trip_distance",
        "trip_co2_kgs",
        "avg_mph",
    )
    top_trips = (
        trips.groupBy(*by).agg(F.min(sort_key).alias("trip")).select(*by, "trip.*")
    )
    return top_trips.select(
        *by,
        "pickup_ts",
        "dropoff_ts",
        "trip_distance",
        "passenger_count",
        "trip_co2_kgs",
        "avg_mph",
    )


def calendar_cells(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and CO2 by fleet and calendar parts (about 11,000 rows per fleet)."""
    return trips.groupBy("taxi_type", *CALENDAR_PARTS).agg(*trip_co2_aggs())


def bucket_totals(cells: DataFrame) -> DataFrame:
    """Roll up ``calendar_cells`` to trip counts and CO2 per fleet, ``dimension`` and ``bucket``."""
    return (
        cells.unpivot(
            ["taxi_type", "trips", "total_co2_kg"],
            list(CALENDAR_PARTS),
            "dimension",
            "bucket",
        )
        .groupBy("taxi_type", "dimension", F.col("bucket").cast("int").alias("bucket"))
        .agg(*trip_co2_rollup_aggs())
    )


def bucket_means(totals: DataFrame) -> DataFrame:
    """Compute the mean CO2 per trip for each row of ``bucket_totals``."""
    return totals.select("taxi_type", "dimension", "bucket", co2_per_trip(), "trips")


def order_by_mean_co2_desc() -> list[Column]:
    """Return the sort order for ranking buckets: rounded mean CO2 descending, then bucket."""
    return [round_half_away(F.col("avg_co2"), MEAN_DECIMALS).desc(), F.asc("bucket")]


def ranked_buckets(trips: DataFrame, dimension: str) -> DataFrame:
    """Rank each fleet's buckets in one calendar dimension by mean CO2 per trip across all years."""
    rank = F.row_number().over(
        Window.partitionBy("taxi_type").orderBy(*order_by_mean_co2_desc())
    )
    return (
        trips.groupBy("taxi_type", F.col(dimension).alias("bucket"))
        .agg(*trip_co2_aggs())
        .select("taxi_type", "bucket", co2_per_trip(), "trips")
        .withColumn("bucket_rank", rank)
    )


def bucket_extremes(means: DataFrame) -> DataFrame:
    """Return the buckets with the highest and lowest mean CO2 for each fleet and dimension.

    If there is only one bucket, it is returned as both.
    """
    window = Window.partitionBy("taxi_type", "dimension")
    rank = F.row_number().over(window.orderBy(*order_by_mean_co2_desc()))
    extreme_flags = {
        "heaviest": rank == 1,
        "lightest": rank == F.count("*").over(window),
    }
    return (
        means.withColumns(extreme_flags)
        .unpivot(means.columns, list(extreme_flags), "extreme", "applies")
        .filter("applies")
        .select("taxi_type", "dimension", "extreme", "bucket", "avg_co2", "trips")
    )


def monthly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and CO2 by fleet and pickup month. Months without trips are omitted."""
    return trips.groupBy("taxi_type", pickup_month()).agg(*trip_co2_aggs())


def monthly_series(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return CO2 totals for every fleet and month of the period, filling gaps with 0.0."""
    fleets = fleet_frame(totals.sparkSession, settings)
    month_spine = fleets.select(taxi_type(), explode_months(settings.period))
    return month_spine.join(
        F.broadcast(totals), ["taxi_type", "month_start"], "left"
    ).select(
        "taxi_type", "month_start", F.zeroifnull("total_co2_kg").alias("total_co2_kg")
    )


def yearly_totals(totals: DataFrame) -> DataFrame:
    """Roll up monthly CO2 totals by fleet and calendar year."""
    return totals.groupBy("taxi_type", F.year("month_start").alias("year")).agg(
        sum_kg("total_co2_kg").alias("total_co2_kg")
    )
