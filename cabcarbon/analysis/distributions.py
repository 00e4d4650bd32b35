"""CO2 distributions by occupancy, distance and per-trip emissions, and speed percentiles."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.clock import is_weekend
from cabcarbon.functions.emissions import sum_kg, trip_co2_aggs
from cabcarbon.functions.numeric import safe_divide, sum_where
from cabcarbon.functions.trips import pickup_year, taxi_type
from cabcarbon.operators.checks import PLAUSIBLE_PASSENGERS
from cabcarbon.operators.frames import fleet_frame
from cabcarbon.operators.quantiles import exact_percentiles, values_at_ranks

BAND_EDGES = (0, 1, 2, 5, 10, 20, 50, 100)
SPEED_PERCENTILES = {"p10_mph": 0.1, "p50_mph": 0.5, "p90_mph": 0.9}


def compute_occupancy_metrics(trips: DataFrame) -> DataFrame:
    """Compute CO2 per passenger mile and the single-passenger CO2 share, per fleet and year."""
    passengers = F.col("passenger_count")
    miles = F.col("trip_distance")
    passenger_miles = F.sum(passengers * miles)
    solo_co2 = sum_where(passengers == 1, F.col("trip_co2_kgs"))
    return (
        trips.filter(passengers.between(1, max(PLAUSIBLE_PASSENGERS)))
        .groupBy("taxi_type", pickup_year())
        .agg(
            F.count("*").alias("trips"),
            passenger_miles.alias("passenger_miles"),
            safe_divide(passenger_miles, F.sum(miles)).alias("mean_occupancy"),
            safe_divide(1000 * sum_kg(), passenger_miles).alias(
                "grams_per_passenger_mile"
            ),
            safe_divide(solo_co2, sum_kg()).alias("solo_co2_share"),
        )
    )


def aggregate_by_distance_band(
    trips: DataFrame, settings: Settings = DEFAULTS, edges: Sequence[int] = BAND_EDGES
) -> DataFrame:
    """Aggregate trips and CO2 for every fleet and distance band. Upper bounds are inclusive."""
    miles = F.col("trip_distance")
    band = F.coalesce(
        *[F.when((miles > low) & (miles <= high), low) for low, high in pairwise(edges)]
    )
    totals = trips.groupBy("taxi_type", band.alias("from_miles")).agg(*trip_co2_aggs())

    bands = F.map_from_arrays(F.lit(list(edges[:-1])), F.lit(list(edges[1:])))
    fleet_window = Window.partitionBy("taxi_type")
    co2_sum = F.sum("total_co2_kg")
    share = safe_divide(
        co2_sum.over(fleet_window.orderBy("from_miles")), co2_sum.over(fleet_window)
    )
    return (
        fleet_frame(trips.sparkSession, settings)
        .select(taxi_type(), F.explode(bands).alias("from_miles", "to_miles"))
        .join(F.broadcast(totals), ["taxi_type", "from_miles"], "left")
        .withColumns({name: F.zeroifnull(name) for name in ("trips", "total_co2_kg")})
        .withColumn("cumulative_co2_share", share)
    )


def compute_co2_concentration(trips: DataFrame) -> DataFrame:
    """Compute exact CO2 totals for each fleet's top 1% to 100% of trips, rounding counts up."""

    def floor_percent(row_count: Column, group_size: Column) -> Column:
        return F.call_function("div", row_count * 100, group_size)

    def crosses_percent_boundary(
        rows_before: Column, last_rank: Column, group_size: Column
    ) -> Column:
        return floor_percent(last_rank, group_size) > floor_percent(
            rows_before, group_size
        )

    # Ranking is ascending, so negate CO2 to put the highest-emitting trips first.
    cutoffs = values_at_ranks(
        trips, ["taxi_type"], -F.col("trip_co2_kgs"), crosses_percent_boundary
    )
    rows_before = F.col("rows_before")
    group_size = F.col("group_rows")
    percents = F.sequence(
        floor_percent(rows_before, group_size) + 1,
        floor_percent(rows_before + F.col("value_rows"), group_size),
    )
    top_count = F.call_function("div", group_size * F.col("percent") + 99, F.lit(100))
    negated_total = F.col("sum_before") + (top_count - rows_before) * F.col("value")
    return cutoffs.withColumn("percent", F.explode(percents)).select(
        "taxi_type",
        F.col("percent").cast("int").alias("top_percent"),
        top_count.alias("trips"),
        (0 - F.col("value")).alias("cutoff_co2_kg"),
        (0 - negated_total).alias("total_co2_kg"),
        safe_divide(negated_total, "group_sum").alias("co2_share"),
    )


def compute_speed_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact speed percentiles per fleet and hour, separately for weekdays and weekends."""
    trips_with_speed = trips.filter(F.isnotnull("avg_mph"))
    percentiles = exact_percentiles(
        trips_with_speed.withColumn("is_weekend", is_weekend(F.col("pickup_datetime"))),
        ["taxi_type", "is_weekend", "hour_of_day"],
        F.col("avg_mph"),
        SPEED_PERCENTILES,
    )
    return percentiles.withColumnRenamed("group_rows", "trips")
