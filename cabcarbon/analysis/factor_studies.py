"""Sensitivity of CO2 totals to the emission factor edition and the factor selection policy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.emissions import PLAUSIBLE_MPH, sum_kg, trip_co2_aggs
from cabcarbon.functions.numeric import clamp, safe_divide
from cabcarbon.functions.trips import pickup_day, pickup_month, taxi_type
from cabcarbon.operators.enrichment import trip_co2, trip_features
from cabcarbon.operators.factors import (
    GRAMS,
    mean_factors,
    factor_or_default,
    fleet_lookup_rows,
)
from cabcarbon.operators.frames import stack
from cabcarbon.operators.joins import join_lookup
from cabcarbon.session import materialize

EDITION_FLEET_KEY = ["edition_date", "cab_color"]

# Mean speeds of the US fuel economy test cycles, and the city cycle's weight in a combined rating.
CITY_MPH = 21.2
HIGHWAY_MPH = 48.3
CITY_SHARE = 0.55


def compare_policies(
    clean_trips: DataFrame, editions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare total CO2 under exact and pattern matching, per fleet and accepted edition.

    A trip's CO2 depends only on its distance and factor, so trips are counted by distance once
    and each factor is applied to those counts instead of to individual trips.
    """
    edition_rows = materialize(editions)
    pattern_factors = mean_factors(edition_rows, settings, by=["edition_date"])
    exact_factors = pattern_factors.select(*EDITION_FLEET_KEY).join(
        fleet_lookup_rows(edition_rows, settings), EDITION_FLEET_KEY, "left"
    )
    factors = materialize(
        stack(
            [
                pattern_factors,
                exact_factors.withColumns(
                    {GRAMS: factor_or_default(settings), "is_exact": F.lit(True)}
                ),
            ]
        )
    )

    counts_by_distance = clean_trips.groupBy("cab_color", "trip_distance").count()
    counts_with_factors = join_lookup(counts_by_distance, factors, ["cab_color"])
    is_exact = F.isnotnull("is_exact")
    trip_count = F.col("count")
    # Union in the factor rows with null trip counts to retain fleets that have no trips.
    return (
        stack([counts_with_factors.withColumn("co2", trip_co2() * trip_count), factors])
        .groupBy(*EDITION_FLEET_KEY)
        .agg(
            F.zeroifnull(F.sum(F.when(~is_exact, trip_count))).alias("source_trips"),
            F.count(F.when(trip_count.isNull(), F.col("line_no"))).alias(
                "exact_matches"
            ),
            F.zeroifnull(F.sum(F.when(is_exact, trip_count))).alias("exact_rows"),
            F.sum(F.when(is_exact, F.col("co2"))).alias("exact_co2_kg"),
            F.max("fleet_gpm").alias("fleet_gpm"),
            F.max("default_gpm").alias("default_gpm"),
            F.sum(F.when(~is_exact, F.col("co2"))).alias("pattern_co2_kg"),
        )
    )


def build_daily_factors(
    editions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each fleet's effective factor for every ``pickup_day`` in the period that has one.

    An edition applies until a later one provides a factor for the fleet. Exploding these ranges by
    day turns an as-of join into an equi-join whose small side has at most one row per fleet and day.
    """
    period = settings.period
    next_edition_date = F.lead("edition_date").over(
        Window.partitionBy("cab_color").orderBy(EDITION_FLEET_KEY[0])
    )
    effective_range = {
        "first_day": F.greatest("edition_date", F.lit(period.start)),
        "last_day": F.least(F.date_sub(next_edition_date, 1), F.lit(period.last_day)),
    }
    return (
        fleet_lookup_rows(editions, settings)
        .filter(F.isnotnull(GRAMS))
        .groupBy(*EDITION_FLEET_KEY)
        .agg(F.max_by(GRAMS, "line_no").alias(GRAMS))
        .withColumns(effective_range)
        .filter("first_day <= last_day")
        .select(
            *EDITION_FLEET_KEY,
            GRAMS,
            F.explode(F.sequence("first_day", "last_day")).alias("pickup_day")
        )
    )


def compute_totals_with_dated_factors(
    clean_trips: DataFrame, editions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly trips and CO2 per edition, using the factor effective on each pickup day."""
    factors = F.broadcast(build_daily_factors(editions, settings))
    return (
        clean_trips.select("*", pickup_day())
        .join(factors, ["cab_color", "pickup_day"], "left")
        .withColumn(GRAMS, factor_or_default(settings))
        .withColumn("trip_co2_kgs", trip_co2())
        .groupBy("cab_color", pickup_month(), "edition_date", GRAMS)
        .agg(*trip_co2_aggs())
    )


def compute_totals_with_speed_factors(
    clean_trips: DataFrame, vehicles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute CO2 per fleet and hour of day using both flat and speed-adjusted factors.

    The flat factor is assumed to be the vehicle's combined rating. Fuel consumption uses the city
    rate up to ``CITY_MPH``, the highway rate from ``HIGHWAY_MPH``, and linear interpolation in
    between. Trips use the flat factor if their speed is null or implausible, or a rating is missing.

    Args:
        clean_trips: Cleaned trips for the period.
        vehicles: Vehicle lookup table with ``mpg_city`` and ``mpg_highway``.
        settings: Provides the fleets and the default factor.
    """
    city_rate, highway_rate = (
        F.when(F.col(mpg) > 0, 1 / F.col(mpg)) for mpg in ("mpg_city", "mpg_highway")
    )
    combined_rate = CITY_SHARE * city_rate + (1 - CITY_SHARE) * highway_rate
    ratings = fleet_lookup_rows(vehicles, settings).select(
        "cab_color",
        GRAMS,
        (city_rate / combined_rate).alias("slow"),
        (highway_rate / combined_rate).alias("fast"),
    )
    mph = F.col("avg_mph")
    city_ratio = F.col("slow")
    highway_ratio = F.col("fast")
    flat_co2 = F.col("trip_co2_kgs")
    weight = clamp((mph - CITY_MPH) / (HIGHWAY_MPH - CITY_MPH), 0, 1)
    multiplier = F.when(
        mph.between(*PLAUSIBLE_MPH), city_ratio + weight * (highway_ratio - city_ratio)
    )
    return (
        join_lookup(
            clean_trips.withColumns(trip_features()), ratings, ["cab_color"], "left"
        )
        .withColumn(GRAMS, factor_or_default(settings))
        .withColumn("trip_co2_kgs", trip_co2())
        .groupBy(taxi_type(), "hour_of_day")
        .agg(
            F.count("*").alias("trips"),
            sum_kg(flat_co2).alias("flat_co2_kg"),
            F.sum(F.coalesce(flat_co2 * multiplier, flat_co2)).alias("adjusted_co2_kg"),
        )
        .withColumn("adjustment_ratio", safe_divide("adjusted_co2_kg", "flat_co2_kg"))
    )
