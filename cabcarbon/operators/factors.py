"""Validate and parse emission factors, and resolve each fleet's factor from the lookup table."""

from collections.abc import Sequence
from enum import Enum
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.operators.frames import explode_fleets, fleet_frame
from cabcarbon.operators.joins import join_lookup
from cabcarbon.schemas import FACTOR_SCHEMA

GRAMS = "co2_grams_per_mile"

# A decimal number in ASCII digits, with optional sign and exponent.
_DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


class FactorPolicy(Enum):
    """Strategy for resolving a fleet's emission factor (grams per mile) from the lookup.

    ``EXACT`` joins on the fleet's vehicle type, so a type listed twice duplicates the trips; a null
    or missing factor falls back to the default. ``PATTERN`` averages all types that contain the
    fleet's name, falling back to the mean of the whole lookup and then to null.
    """

    EXACT = "exact"
    PATTERN = "pattern"


def is_invalid_factor(text: Column) -> Column:
    """Flag factor strings that are neither blank nor numeric. A cast would accept ``NaN``."""
    trimmed = F.trim(text)
    return F.coalesce((trimmed != "") & ~trimmed.rlike(_DECIMAL_NUMBER), F.lit(False))


def parse_factors(lines: DataFrame) -> DataFrame:
    """Cast validated factors to double. Blank factors and empty vehicle types become null."""
    return lines.withColumns(
        {
            "vehicle_type": F.nullif("vehicle_type", F.lit("")),
            GRAMS: F.trim(GRAMS).try_cast("double"),
        }
    )


def rejected_editions(lines: DataFrame) -> DataFrame:
    """Return the ``edition_date`` of each edition that contains an invalid factor."""
    return (
        lines.filter(is_invalid_factor(F.col(GRAMS))).select("edition_date").distinct()
    )


def accepted_editions(lines: DataFrame) -> DataFrame:
    """Return the parsed lines of all editions with no invalid factors."""
    accepted = lines.join(rejected_editions(lines), "edition_date", "left_anti")
    return parse_factors(accepted.select("edition_date", "line_no", *FACTOR_SCHEMA))


def fleet_lookup_rows(lookup: DataFrame, settings: Settings) -> DataFrame:
    """Return lookup rows matching a fleet's vehicle type, replacing the type with ``cab_color``."""
    pairs = chain.from_iterable(
        (fleet.vehicle_type, fleet.name) for fleet in settings.fleets
    )
    fleet_by_type = F.create_map(*map(F.lit, pairs))
    return (
        lookup.withColumn(
            "cab_color", F.try_element_at(fleet_by_type, F.lower("vehicle_type"))
        )
        .filter(F.isnotnull("cab_color"))
        .drop("vehicle_type")
    )


def mean_factors(
    lookup: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return each fleet's mean factor over matching types, overall mean and effective factor."""
    contains_fleet_name = F.lower("vehicle_type").contains(F.col("cab_color"))
    return (
        lookup.select("*", explode_fleets(settings))
        .groupBy(*by, "cab_color")
        .agg(
            F.avg(F.when(contains_fleet_name, F.col(GRAMS))).alias("fleet_gpm"),
            F.avg(GRAMS).alias("default_gpm"),
        )
        .withColumn(GRAMS, F.coalesce("fleet_gpm", "default_gpm"))
    )


def factor_or_default(settings: Settings) -> Column:
    """Return the row's emission factor, or the configured default if it is null."""
    return F.coalesce(GRAMS, F.lit(float(settings.default_grams_per_mile)))


def with_factor(
    trips: DataFrame,
    lookup: DataFrame,
    settings: Settings = DEFAULTS,
    policy: FactorPolicy = FactorPolicy.EXACT,
) -> DataFrame:
    """Add ``co2_grams_per_mile`` to rows that have a ``cab_color``."""
    if policy is FactorPolicy.PATTERN:
        fleet_means = mean_factors(lookup, settings).select("cab_color", GRAMS)
        return trips.join(F.broadcast(fleet_means), "cab_color", "left")
    fleet_factors = fleet_lookup_rows(lookup, settings).select("cab_color", GRAMS)
    joined = join_lookup(trips, fleet_factors, ["cab_color"], "left")
    return joined.withColumn(GRAMS, factor_or_default(settings))


def total_factors(lookup: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each fleet's total reported grams per mile, summed over its matching lookup rows."""
    factors = with_factor(fleet_frame(lookup.sparkSession, settings), lookup, settings)
    return factors.groupBy("cab_color").agg(F.sum(GRAMS).alias(GRAMS))


def upsert_latest_edition(lookup: DataFrame, editions: DataFrame) -> DataFrame:
    """Upsert the latest accepted edition into the lookup, keyed by vehicle type.

    Types match case-insensitively. For duplicates, the last line with a non-null factor is used.
    """
    latest_date = editions.agg(F.max("edition_date").alias("edition_date"))
    updates = (
        editions.join(F.broadcast(latest_date), "edition_date")
        .filter(F.isnotnull("vehicle_type") & F.isnotnull(GRAMS))
        .groupBy(F.lower("vehicle_type").alias("type_key"))
        .agg(*[F.max_by(name, "line_no").alias(name) for name in FACTOR_SCHEMA])
    )
    target = lookup.withColumn("type_key", F.lower("vehicle_type"))
    return (
        target.join(updates, "type_key", "left_anti")
        .unionByName(updates)
        .select(*FACTOR_SCHEMA)
    )


def fleets_with_changed_factors(
    old: DataFrame, new: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``cab_color`` of each fleet whose resolved factors differ between two lookups."""
    fleets = fleet_frame(old.sparkSession, settings)
    before = with_factor(fleets, old, settings).withColumn("side", F.lit(-1))
    after = with_factor(fleets, new, settings).withColumn("side", F.lit(1))
    diff = (
        before.unionByName(after)
        .groupBy("cab_color", GRAMS)
        .agg(F.sum("side").alias("net"))
    )
    return diff.filter(F.col("net") != 0).select("cab_color").distinct()
