"""CO2 emissions by pickup zone, borough pair and route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.emissions import (
    CO2_DECIMALS,
    trip_co2_rollup_aggs,
    trip_co2_aggs,
)
from cabcarbon.functions.numeric import safe_divide, round_half_away
from cabcarbon.functions.trips import ROUTE_KEY, has_route, pickup_year
from cabcarbon.operators.joins import join_lookup
from cabcarbon.operators.quantiles import exact_percentiles
from cabcarbon.schemas import TRIP_KEY
from cabcarbon.session import materialize, snapshot

UNKNOWN_BOROUGH = "(unknown)"


def _co2_desc_order() -> Column:
    return round_half_away(F.col("total_co2_kg"), CO2_DECIMALS).desc()


def rank_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank each fleet's pickup zones by CO2. Trips with a null zone form a separate group."""
    zone_names = zones.select(
        F.col("location_id").alias("pu_location_id"), "borough", "zone_name"
    )
    fleet_window = Window.partitionBy("taxi_type")
    rank_window = fleet_window.orderBy(
        _co2_desc_order(), F.asc_nulls_last("pu_location_id")
    )
    return (
        trips.groupBy("taxi_type", "pu_location_id")
        .agg(*trip_co2_aggs())
        .join(zone_names, "pu_location_id", "left")
        .select("taxi_type", *zone_names.columns, "trips", "total_co2_kg")
        .withColumn(
            "co2_share",
            safe_divide("total_co2_kg", F.sum("total_co2_kg").over(fleet_window)),
        )
        .withColumn("zone_rank", F.row_number().over(rank_window))
    )


def rollup_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, miles and CO2 by borough pair, with origin, fleet and grand totals.

    Trips are pre-aggregated by route before the borough joins and the rollup.
    """
    route_totals = trips.groupBy("taxi_type", *ROUTE_KEY).agg(
        F.sum("trip_distance").alias("total_miles"), *trip_co2_aggs()
    )
    for prefix in ("pu", "do"):
        join_key = f"{prefix}_location_id"
        boroughs = zones.select("location_id", "borough").toDF(
            join_key, f"{prefix}_borough"
        )
        route_totals = route_totals.join(boroughs, join_key, "left")
    grain = (
        F.when(F.grouping("taxi_type") == 1, "all")
        .when(F.grouping("pu_borough") == 1, "fleet")
        .when(F.grouping("do_borough") == 1, "origin")
        .otherwise("pair")
    )
    group_columns = ["taxi_type", "pu_borough", "do_borough"]
    return (
        route_totals.fillna(UNKNOWN_BOROUGH, ["pu_borough", "do_borough"])
        .rollup(*group_columns)
        .agg(
            grain.alias("grain"),
            F.sum("total_miles").alias("miles"),
            *trip_co2_rollup_aggs(),
        )
        .select(
            "grain",
            *group_columns,
            "trips",
            F.col("miles").alias("total_miles"),
            "total_co2_kg",
        )
    )


def get_top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top routes by CO2 for each fleet and year, breaking ties by lowest zone IDs."""
    rank_window = Window.partitionBy("taxi_type", "pickup_year").orderBy(
        _co2_desc_order(), *ROUTE_KEY
    )
    return (
        trips.filter(has_route())
        .groupBy("taxi_type", pickup_year(), *ROUTE_KEY)
        .agg(*trip_co2_aggs())
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .select(
            "taxi_type",
            "pickup_year",
            "route_rank",
            *ROUTE_KEY,
            "trips",
            "total_co2_kg",
        )
    )


def compute_median_route_miles(clean_trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute the exact median distance (``usual_miles``) per route with ``min_trips`` or more."""
    medians = exact_percentiles(
        clean_trips, ROUTE_KEY, F.col("trip_distance"), {"usual_miles": 0.5}
    )
    return medians.filter(F.col("group_rows") >= min_trips).drop("group_rows")


def find_detours(
    trips: DataFrame, min_trips: int = 5, ratio_threshold: float = 2.0
) -> DataFrame:
    """Return trips over ``ratio_threshold`` times their route's median distance, with excess CO2."""
    trips = snapshot(trips.select(*TRIP_KEY, "trip_co2_kgs"))
    route_medians = materialize(compute_median_route_miles(trips, min_trips))
    miles = F.col("trip_distance")
    median_miles = F.col("usual_miles")
    return (
        join_lookup(trips, route_medians, ROUTE_KEY)
        .filter(round_half_away(miles / median_miles, 6) > ratio_threshold)
        .select(*TRIP_KEY, "trip_co2_kgs", "usual_miles")
        .withColumn("excess_co2_kg", F.col("trip_co2_kgs") * (1 - median_miles / miles))
    )
