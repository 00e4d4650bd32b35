"""Column expressions for trip CO2, average speed and CO2 aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.functions.clock import elapsed_seconds
from cabcarbon.functions.numeric import round_half_away

CO2_DECIMALS = 6
MILLIGRAMS_PER_KG = 10.0**CO2_DECIMALS

# Inclusive range of plausible average trip speeds.
PLAUSIBLE_MPH = (1, 80)


def co2_kg(miles: Column, grams_per_mile: Column) -> Column:
    """Compute a trip's CO2 in kilograms, rounded to the milligram before any aggregation."""
    return round_half_away(miles * grams_per_mile / 1000.0, CO2_DECIMALS)


def average_mph(miles: Column, pickup: Column, dropoff: Column) -> Column:
    """Compute miles per hour without rounding or capping. Null unless the duration is positive."""
    hours = F.greatest(elapsed_seconds(pickup, dropoff), F.lit(0.0)) / 3600.0
    return F.try_divide(miles, hours)


def sum_kg(kilograms: Column | str = "trip_co2_kgs") -> Column:
    """Sum CO2 so that the result does not depend on row order.

    Plain sums of doubles differ in their last digits from run to run, enough to swap two ranks
    or to flag an unmodified month as changed. Whole milligrams sum exactly up to nine million
    tonnes, and beyond that only lose precision where an integer would overflow. Sub-milligram
    remainders are summed separately, so unrounded inputs keep their precision.
    """
    value = F.col(kilograms) if isinstance(kilograms, str) else kilograms
    return combine_kg(*map(F.sum, split_kg(value)))


def split_kg(kilograms: Column) -> tuple[Column, Column]:
    """Split a value into whole milligrams and a remainder in kilograms, as used by ``sum_kg``."""
    milligrams = F.rint(kilograms * MILLIGRAMS_PER_KG)
    return milligrams, F.nanvl(kilograms - milligrams / MILLIGRAMS_PER_KG, F.lit(0.0))


def combine_kg(milligrams: Column, remainder: Column) -> Column:
    """Recombine the output of ``split_kg`` into kilograms."""
    return milligrams / MILLIGRAMS_PER_KG + remainder


def trip_co2_aggs() -> list[Column]:
    """Return the ``trips`` and ``total_co2_kg`` aggregate expressions for enriched trips."""
    return [F.count("*").alias("trips"), sum_kg().alias("total_co2_kg")]


def trip_co2_rollup_aggs() -> list[Column]:
    """Return expressions that roll up pre-aggregated ``trips`` and ``total_co2_kg``."""
    return [F.sum("trips").alias("trips"), sum_kg("total_co2_kg").alias("total_co2_kg")]


def co2_per_trip() -> Column:
    """Compute ``avg_co2`` from ``total_co2_kg`` and ``trips`` to avoid averaging averages."""
    return (F.col("total_co2_kg") / F.col("trips")).alias("avg_co2")
