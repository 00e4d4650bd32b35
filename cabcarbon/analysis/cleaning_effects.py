"""Impact of the cleaning rules on emission totals, and anomalies the rules do not catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, CleaningLimits, Settings
from cabcarbon.functions.emissions import (
    PLAUSIBLE_MPH,
    trip_co2_rollup_aggs,
    sum_kg,
    trip_co2_aggs,
)
from cabcarbon.functions.numeric import safe_divide, round_half_away, sum_where
from cabcarbon.functions.trips import is_pickup_in_period, pickup_year, taxi_type
from cabcarbon.operators.cleaning import (
    DUPLICATE,
    clean,
    has_valid_distance,
    is_valid,
    metered_seconds,
    rejection_reason,
)
from cabcarbon.operators.enrichment import with_co2
from cabcarbon.operators.frames import fleet_frame, stack
from cabcarbon.schemas import TRIP_KEY

MILE_LIMITS = (50, 100, 200)
SECOND_LIMITS = (10_800, 86_400, 172_800)

# Columns that identify a ride regardless of the amount billed.
RIDE_KEY = [name for name in TRIP_KEY if name != "total_amount"]


def summarize_losses_by_rule(
    raw: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the records and usable miles kept, or dropped by each rule, per fleet and year."""
    reason = F.col("reason")
    record_count = F.col("count")
    outcome_counts = F.when(
        reason.isNull(),
        F.create_map(F.lit("kept"), F.lit(1), F.lit(DUPLICATE), record_count - 1),
    ).otherwise(F.create_map(reason, record_count))
    miles = F.col("trip_distance") * F.col("n_rows")
    yearly_row_count = F.sum("n_rows").over(
        Window.partitionBy("cab_color", "pickup_year")
    )
    return (
        raw.groupBy(*TRIP_KEY)
        .count()
        .withColumn("reason", rejection_reason(settings))
        .select("*", F.explode(outcome_counts).alias("outcome", "n_rows"))
        .filter(F.col("n_rows") > 0)
        .groupBy("cab_color", pickup_year(), "outcome")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_where(has_valid_distance(settings.limits), miles).alias("usable_miles"),
        )
        .withColumn("row_share", F.col("n_rows") / yearly_row_count)
        .select(
            "cab_color", "pickup_year", "outcome", "n_rows", "row_share", "usable_miles"
        )
    )


def compute_limit_sensitivity(
    raw: DataFrame,
    lookup: DataFrame,
    settings: Settings = DEFAULTS,
    mile_limits: Sequence[int] = MILE_LIMITS,
    second_limits: Sequence[int] = SECOND_LIMITS,
) -> DataFrame:
    """Compute trip counts and CO2 per fleet for every combination of distance and duration limit.

    Trips are cleaned once with the loosest limits and pre-aggregated by the strictest limits they
    pass. Only those aggregates are then exploded across the looser limits.
    """
    loosest_limits = CleaningLimits(max(mile_limits), max(second_limits))
    trips = with_co2(
        clean(raw, loosest_limits).filter(is_pickup_in_period(settings.period)),
        lookup,
        settings,
    )
    totals_by_limit = trips.groupBy(
        "cab_color",
        _smallest_passing_limit(F.col("trip_distance"), mile_limits).alias("miles"),
        _smallest_passing_limit(metered_seconds(), second_limits).alias("seconds"),
    ).agg(*trip_co2_aggs())
    # A zero-filled row per fleet passes every limit, so all combinations appear in the output.
    padded_totals = stack([totals_by_limit, fleet_frame(raw.sparkSession, settings)])
    return (
        padded_totals.withColumns(
            {name: F.zeroifnull(name) for name in padded_totals.columns[1:]}
        )
        .withColumn("max_miles", F.explode(F.lit(list(mile_limits))))
        .withColumn("max_seconds", F.explode(F.lit(list(second_limits))))
        .filter("miles <= max_miles AND seconds <= max_seconds")
        .groupBy(taxi_type(), "max_miles", "max_seconds")
        .agg(*trip_co2_rollup_aggs())
    )


def _smallest_passing_limit(value: Column, limits: Sequence[int]) -> Column:
    return F.coalesce(*[F.when(value <= limit, limit) for limit in sorted(limits)])


def aggregate_co2_by_speed_class(trips: DataFrame) -> DataFrame:
    """Aggregate CO2 by fleet, year and speed class (unknown, crawling, impossible or plausible)."""
    min_mph, max_mph = PLAUSIBLE_MPH
    mph = F.col("mph")
    speed_class = (
        F.when(mph.isNull(), "unknown")
        .when(mph < min_mph, "crawling")
        .when(mph > max_mph, "impossible")
        .otherwise("plausible")
    )
    yearly_co2 = F.sum("total_co2_kg").over(
        Window.partitionBy("taxi_type", "pickup_year")
    )
    return (
        trips.withColumn("mph", round_half_away(F.col("avg_mph"), 6))
        .groupBy("taxi_type", pickup_year(), speed_class.alias("speed_class"))
        .agg(*trip_co2_aggs())
        .withColumn("co2_share", safe_divide("total_co2_kg", yearly_co2))
    )


def summarize_rebilled_rides(
    raw: DataFrame, lookup: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize rides billed more than once and their double-counted CO2, per fleet and year.

    Reversed or rebilled fares have different amounts, so cleaning keeps every bill.
    Grouping valid records by absolute amount deduplicates them and pairs each bill with
    its reversal in a single shuffle.
    """
    amount = F.col("total_amount")
    bill_count = F.col("bills")
    rides = (
        raw.filter(is_valid(settings.limits) & is_pickup_in_period(settings.period))
        .groupBy(*RIDE_KEY, F.abs(amount))
        .agg(((F.min(amount) < 0) & (F.max(amount) > 0)).alias("reversed"))
        .groupBy(*RIDE_KEY)
        .agg(
            (F.count("*") + F.count_if("reversed")).alias("bills"),
            F.bool_or("reversed").alias("reversed"),
        )
    )
    counts_by_distance = rides.groupBy("cab_color", pickup_year(), "trip_distance").agg(
        F.count("*").alias("rides"),
        F.count_if(bill_count > 1).alias("rebilled_rides"),
        F.count_if("reversed").alias("reversed_rides"),
        F.sum(bill_count).alias("bills"),
    )
    # Duplicate lookup keys fan out the join. This multiplies CO2 per bill, but not the ride counts.
    co2_per_bill = F.col("bill_co2_kg")
    return (
        with_co2(counts_by_distance, lookup, settings)
        .groupBy(*counts_by_distance.columns)
        .agg(sum_kg().alias("bill_co2_kg"))
        .groupBy(taxi_type(), "pickup_year")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("rides", "rebilled_rides", "reversed_rides")
            ],
            F.sum(co2_per_bill * bill_count).alias("total_co2_kg"),
            F.sum(co2_per_bill * (bill_count - F.col("rides"))).alias("surplus_co2_kg"),
        )
    )
