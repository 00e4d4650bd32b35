"""Row counts, data profiles and data-quality checks, each reported as a small DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.numeric import sum_where
from cabcarbon.functions.trips import is_pickup_in_period
from cabcarbon.operators import quantiles
from cabcarbon.operators.cleaning import is_valid, rule_violations
from cabcarbon.operators.factors import with_factor
from cabcarbon.operators.frames import fleet_frame, fill_missing_fleets, stack
from cabcarbon.operators.joins import has_at_most_rows, join_lookup
from cabcarbon.schemas import TRIP_KEY
from cabcarbon.session import materialize

# Inclusive bounds a raw record must satisfy to be profiled.
PLAUSIBLE_MILES = (0, 200)
PLAUSIBLE_PASSENGERS = (0, 8)

REQUIRED_COLUMNS = ("pickup_datetime", "trip_co2_kgs")
DUPLICATES_CHECK = "duplicates_remaining"


def stage_counts(
    stages: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per fleet with its row count at each stage, defaulting to 0."""
    counts = [
        df.groupBy("cab_color").agg(F.count("*").alias(name))
        for name, df in stages.items()
    ]
    fleets = stack([fleet_frame(counts[0].sparkSession, settings), *counts]).groupBy(
        "cab_color"
    )
    return fleets.agg(*[F.zeroifnull(F.max(name)).alias(name) for name in stages])


def expected_stage_counts(
    raw: DataFrame, lookup: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each fleet's raw row count and expected clean and enriched counts in one pass."""
    valid = is_valid(settings.limits)
    # Null out invalid records' keys so they collapse to one group per fleet before the shuffle.
    masked_keys = {
        name: F.when(valid, F.col(name)) for name in TRIP_KEY if name != "cab_color"
    }
    per_fleet = (
        raw.withColumns(masked_keys)
        .groupBy(*TRIP_KEY)
        .count()
        .groupBy("cab_color")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.count_if(valid).alias("clean_rows"),
            F.count_if(is_pickup_in_period(settings.period)).alias("in_period"),
        )
    )
    grouped = with_factor(per_fleet, lookup, settings).groupBy(
        "cab_color", "raw_rows", "clean_rows"
    )
    counts = grouped.agg(F.sum("in_period").alias("enriched_rows"))
    return fill_missing_fleets(counts, settings, counts.columns[1:])


def plausible_records(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter raw records for profiling, excluding outliers that would distort the means."""
    return raw.filter(
        is_pickup_in_period(settings.period)
        & F.col("trip_distance").between(*PLAUSIBLE_MILES)
        & F.col("passenger_count").between(*PLAUSIBLE_PASSENGERS)
    )


def profile(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise row count, passengers, miles and time range of each fleet's plausible raw records."""
    passengers = F.col("passenger_count")
    miles = F.col("trip_distance")
    n_rows = F.col("n_rows")
    counts = materialize(
        plausible_records(raw, settings)
        .groupBy("cab_color", passengers, miles)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    # Spark's median holds all distinct values in one task. Passenger count has at most nine.
    if has_at_most_rows(counts, quantiles.MAX_VALUES_TO_SORT):
        median_miles = F.percentile(miles, 0.5, n_rows)
    else:
        medians = quantiles.exact_percentiles(
            counts, ["cab_color"], miles, {"median": 0.5}, n_rows
        )
        counts = counts.join(F.broadcast(medians), "cab_color")
        median_miles = F.max("median")
    per_fleet = counts.groupBy("cab_color").agg(
        F.sum(n_rows).alias("n_rows"),
        (F.sum(passengers * n_rows) / F.sum(n_rows)).alias("avg_pax"),
        F.percentile(passengers, 0.5, n_rows).alias("med_pax"),
        (F.sum(miles * n_rows) / F.sum(n_rows)).alias("avg_miles"),
        median_miles.alias("med_miles"),
        F.min(miles).alias("min_miles"),
        F.max(miles).alias("max_miles"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )
    return fill_missing_fleets(per_fleet, settings, ["n_rows"])


def check_cleaning(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the five cleaning checks on cleaned trips and return pass/fail results per fleet.

    ``duplicates_remaining`` counts duplicate groups; the other checks count rows. All five share one
    scan that shuffles only a hash of each trip. Full trip keys are compared where hashes repeat.
    """
    rules = rule_violations(settings.limits)
    row_count = F.col("count")
    hashed = trips.withColumns(rules | {"trip_hash": F.xxhash64(*TRIP_KEY)})
    hash_counts = hashed.groupBy("cab_color", "trip_hash").agg(
        F.count("*").alias("count"), *[F.count_if(name).alias(name) for name in rules]
    )
    per_fleet = materialize(
        hash_counts.groupBy("cab_color").agg(
            F.count_if(row_count > 1).alias(DUPLICATES_CHECK),
            *[F.sum(name).alias(name) for name in rules],
        )
    )
    if not per_fleet.filter(F.col(DUPLICATES_CHECK) > 0).isEmpty():
        duplicate_hashes = materialize(
            hash_counts.filter(row_count > 1).select("trip_hash")
        )
        key_counts = (
            join_lookup(hashed, duplicate_hashes, ["trip_hash"], "left_semi")
            .groupBy(*TRIP_KEY)
            .count()
        )
        duplicate_counts = key_counts.groupBy("cab_color").agg(
            F.count_if(row_count > 1).alias(DUPLICATES_CHECK)
        )
        per_fleet = per_fleet.drop(DUPLICATES_CHECK).join(
            duplicate_counts, "cab_color", "left"
        )
    return _to_check_results(
        fill_missing_fleets(per_fleet, settings, [DUPLICATES_CHECK, *rules]),
        ["cab_color"],
    )


def check_before_and_after(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ``check_cleaning`` results before and after cleaning, labelled by ``stage``.

    Cleaning keeps one row per valid trip key, so both stages are derived from one aggregation.
    """
    row_counts_by_stage = {
        "raw": F.col("count"),
        "clean": F.when(is_valid(settings.limits), 1).otherwise(0),
    }
    rules = rule_violations(settings.limits)

    def count_violations(row_count: Column) -> dict[str, Column]:
        return {DUPLICATES_CHECK: F.count_if(row_count > 1)} | {
            name: sum_where(rules[name], row_count) for name in rules
        }

    counts = {
        stage: count_violations(row_count)
        for stage, row_count in row_counts_by_stage.items()
    }
    per_fleet = (
        raw.groupBy(*TRIP_KEY)
        .count()
        .groupBy("cab_color")
        .agg(
            *[
                count.alias(f"{stage}_{name}")
                for stage in counts
                for name, count in counts[stage].items()
            ]
        )
    )
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            *[F.col(f"{stage}_{name}").alias(name) for name in names],
        )
        for stage, names in counts.items()
    ]
    all_fleets = fill_missing_fleets(per_fleet, settings, per_fleet.columns[1:])
    return _to_check_results(
        all_fleets.select("cab_color", F.inline(F.array(*stage_structs))),
        ["stage", "cab_color"],
    )


def _to_check_results(violations: DataFrame, keys: list[str]) -> DataFrame:
    return (
        violations.unpivot(keys, None, "check_name", "violations")
        .withColumn("passed", F.col("violations") == 0)
        .withColumn("all_passed", F.bool_and("passed").over(Window.partitionBy(*keys)))
    )


def check_not_null(
    trips: DataFrame,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Count nulls per fleet and column, alongside the total ``checked_rows``."""
    per_fleet = trips.groupBy("cab_color").agg(
        F.count("*").alias("checked_rows"),
        *[F.count_if(F.isnull(name)).alias(name) for name in columns],
    )
    return (
        fill_missing_fleets(per_fleet, settings, ["checked_rows", *columns])
        .unpivot(
            ["cab_color", "checked_rows"], list(columns), "column_name", "violations"
        )
        .select("cab_color", "column_name", "checked_rows", "violations")
        .withColumn("passed", F.col("violations") == 0)
    )
