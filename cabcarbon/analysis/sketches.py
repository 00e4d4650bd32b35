"""Approximate aggregations in bounded memory, using sketches that can be stored and merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Period, Settings
from cabcarbon.functions.trips import ROUTE_KEY, has_route, pickup_month, taxi_type
from cabcarbon.operators.checks import plausible_records
from cabcarbon.operators.frames import fill_missing_fleets

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 5_000
# A KLL sketch of this size takes under 50 KB and has a rank error of about 0.15%.
KLL_SIZE = 2_000
# HyperLogLog with 2^14 registers takes 16 KB and has a standard error of 0.8%.
HLL_PRECISION = 14
# With this many counters, the error in a route's count is under 0.025% of the fleet's trips.
ROUTE_COUNTERS = 10_000


def compute_approximate_profile(
    raw: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile plausible raw records per fleet in one pass. Only the medians are approximate."""

    def approx_median(column: str):
        return F.percentile_approx(column, 0.5, MEDIAN_ACCURACY).cast("double")

    by_fleet = plausible_records(raw, settings).groupBy("cab_color")
    fleet_stats = by_fleet.agg(
        F.count("*").alias("n_rows"),
        F.min("trip_distance").alias("min_miles"),
        F.max("trip_distance").alias("max_miles"),
        approx_median("passenger_count").alias("med_pax"),
        approx_median("trip_distance").alias("med_miles"),
    )
    return fill_missing_fleets(fleet_stats, settings, ["n_rows"])


def build_monthly_co2_sketches(trips: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of CO2 per trip for each fleet and month."""
    return trips.groupBy("cab_color", pickup_month()).agg(
        F.count("*").alias("trips"),
        F.kll_sketch_agg_double("trip_co2_kgs", KLL_SIZE).alias("sketch"),
    )


def estimate_co2_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of CO2 per trip by fleet and year. A null year covers all years."""
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(pct / 100))
        for pct in percentiles
    ]
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), F.array(*estimates))
    return (
        sketches.withColumn(
            "pickup_year", F.explode(F.array(F.year("month_start"), F.lit(None)))
        )
        .groupBy(taxi_type(), "pickup_year")
        .agg(
            F.sum("trips").alias("trips"),
            F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .select("*", F.explode(percentile_map).alias("pct", "co2_kg"))
        .select("taxi_type", "pickup_year", "pct", "trips", "co2_kg")
    )


def build_monthly_route_sketches(clean_trips: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct routes for each fleet and month."""
    by_fleet_month = clean_trips.filter(has_route()).groupBy(
        "cab_color", pickup_month()
    )
    return by_fleet_month.agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_routes(
    sketches: DataFrame, period: Period = DEFAULTS.period
) -> DataFrame:
    """Estimate each fleet's distinct route count per month, per year and overall."""
    start_by_grain = {
        "month": F.col("month_start"),
        "year": F.trunc("month_start", "year"),
        "all": F.lit(period.start),
    }
    return (
        sketches.withColumns(start_by_grain)
        .unpivot(
            ["cab_color", "trips", "sketch"],
            list(start_by_grain),
            "grain",
            "period_start",
        )
        .groupBy("cab_color", "grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_routes"),
        )
    )


def estimate_frequent_routes(
    clean_trips: DataFrame, min_share: float = 0.003
) -> DataFrame:
    """Return the routes whose estimated share of their fleet's trips is at least ``min_share``.

    Each task keeps a fixed number of counters, regardless of route cardinality.
    """
    max_routes = int(1 / min_share) + 1
    top_routes = F.call_function(
        "approx_top_k",
        F.concat_ws(" ", *ROUTE_KEY),
        F.lit(2 * max_routes),
        F.lit(ROUTE_COUNTERS),
    )
    zone_ids = F.split("item", " ").cast("array<bigint>")
    return (
        clean_trips.filter(has_route())
        .groupBy("cab_color")
        .agg(F.count("*").alias("fleet_trips"), top_routes.alias("routes"))
        .select("cab_color", "fleet_trips", F.inline("routes"))
        .filter(F.col("count") >= min_share * F.col("fleet_trips"))
        .withColumns({name: zone_ids[index] for index, name in enumerate(ROUTE_KEY)})
        .select(
            "cab_color", *ROUTE_KEY, "fleet_trips", F.col("count").alias("approx_trips")
        )
    )
