"""Validate and deduplicate raw trip records, and report rejection reasons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, CleaningLimits, Settings
from cabcarbon.functions.clock import whole_seconds_between
from cabcarbon.functions.trips import is_pickup_in_period
from cabcarbon.operators.day_runs import merge_by_month, count_rows_by_day
from cabcarbon.operators.frames import repeat_rows
from cabcarbon.schemas import RAW_TRIP_SCHEMA, TRIP_KEY

DUPLICATE = "duplicate"


def metered_seconds() -> Column:
    """Return the duration used for validation, with both timestamps first truncated to seconds."""
    return whole_seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def has_passengers() -> Column:
    """Check for a non-zero passenger count. Negatives are data-entry errors, not empty cabs."""
    return F.col("passenger_count") != 0


def has_valid_distance(limits: CleaningLimits) -> Column:
    miles = F.col("trip_distance")
    return (miles > 0) & (miles <= limits.max_miles)


def has_valid_duration(limits: CleaningLimits) -> Column:
    """Check the upper bound only. Zero and negative durations are clock errors on real trips."""
    return metered_seconds() <= limits.max_seconds


def is_valid(limits: CleaningLimits) -> Column:
    """Return true if a record passes all rules; false or null if it fails one or lacks a value."""
    return has_valid_distance(limits) & has_passengers() & has_valid_duration(limits)


def is_invalid(limits: CleaningLimits) -> Column:
    """Return whether a record fails validation. Never null."""
    return ~is_valid(limits).eqNullSafe(True)


def clean(
    raw: DataFrame, limits: CleaningLimits = DEFAULTS.limits, by_month: bool = False
) -> DataFrame:
    """Filter raw records to valid trips and deduplicate them.

    Filters run during the scan and duplicates are dropped map-side before the shuffle, so a stuck
    meter that repeats one record a billion times shuffles only one row per task.

    With ``by_month``, the output is also partitioned for a monthly table. This counts rows per day
    first, and only very large days are deduplicated before the shuffle.
    """
    valid = raw.filter(is_valid(limits)).select(*TRIP_KEY)
    if by_month:
        return merge_by_month(
            valid, count_rows_by_day(raw), lambda trips: trips.distinct()
        )
    return valid.distinct()


def rule_violations(limits: CleaningLimits) -> dict[str, Column]:
    """Return row-level violation conditions by check name. Names reflect the default limits."""
    miles = F.col("trip_distance")
    return {
        "zero_passengers": F.col("passenger_count") == 0,
        "zero_miles": miles == 0,
        "over_100_miles": miles > limits.max_miles,
        "over_24_hours": metered_seconds() > limits.max_seconds,
    }


def rejection_reason(settings: Settings) -> Column:
    """Return the first rule that excludes a record from enrichment, or null. No duplicate check."""
    miles = F.col("trip_distance")
    violations = rule_violations(settings.limits)
    return (
        F.when(
            F.isnull("pickup_datetime") | F.isnull("dropoff_datetime"), "missing_time"
        )
        .when(F.isnull("passenger_count"), "missing_passengers")
        .when(violations["zero_passengers"], "zero_passengers")
        .when(miles.isNull() | F.isnan(miles), "missing_distance")
        .when(miles <= 0, "no_distance")
        .when(violations["over_100_miles"], "over_100_miles")
        .when(violations["over_24_hours"], "over_24_hours")
        .when(~is_pickup_in_period(settings.period), "outside_period")
    )


def rejected_records(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return every raw record excluded from enrichment, with its rejection ``reason``.

    Among duplicates of a valid trip, one row with the lowest payment type is accepted. Duplicates
    are counted first and expanded afterwards, so the window sees only one row per payment type.
    """
    with_reason = raw.select(
        *RAW_TRIP_SCHEMA, rejection_reason(settings).alias("reason")
    )
    dedup_window = Window.partitionBy(*TRIP_KEY).orderBy(
        F.asc_nulls_last("payment_type")
    )
    accepted_count = (F.row_number().over(dedup_window) == 1).cast("int")
    duplicate_counts = (
        with_reason.filter(F.isnull("reason"))
        .groupBy(*RAW_TRIP_SCHEMA)
        .count()
        .withColumn("count", F.col("count") - accepted_count)
    )
    duplicates = repeat_rows(duplicate_counts, "count").withColumn(
        "reason", F.lit(DUPLICATE)
    )
    return with_reason.filter(F.isnotnull("reason")).unionByName(duplicates)
