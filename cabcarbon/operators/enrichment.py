"""Enrich clean trips with CO2 emissions, average speed and calendar features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.clock import CALENDAR_PARTS
from cabcarbon.functions.emissions import average_mph, co2_kg
from cabcarbon.functions.trips import is_pickup_in_period
from cabcarbon.operators.factors import GRAMS, FactorPolicy, with_factor
from cabcarbon.schemas import ENRICHED_TRIP_SCHEMA


def trip_co2() -> Column:
    """Return a trip's CO2 in kg, computed from its distance and emission factor."""
    return co2_kg(F.col("trip_distance"), F.col(GRAMS))


def trip_features() -> dict[str, Column]:
    """Return the derived columns that need no lookup: average speed and pickup calendar parts."""
    pickup = F.col("pickup_datetime")
    speed = average_mph(F.col("trip_distance"), pickup, F.col("dropoff_datetime"))
    return {"avg_mph": speed} | {
        name: extract(pickup) for name, extract in CALENDAR_PARTS.items()
    }


def with_co2(
    trips: DataFrame,
    lookup: DataFrame,
    settings: Settings = DEFAULTS,
    policy: FactorPolicy = FactorPolicy.EXACT,
) -> DataFrame:
    """Add ``trip_co2_kgs`` to any DataFrame with ``cab_color`` and ``trip_distance`` columns."""
    trips_with_factor = with_factor(trips, lookup, settings, policy)
    return trips_with_factor.select(*trips.columns, trip_co2().alias("trip_co2_kgs"))


def enrich(
    clean_trips: DataFrame,
    lookup: DataFrame,
    settings: Settings = DEFAULTS,
    policy: FactorPolicy = FactorPolicy.EXACT,
) -> DataFrame:
    """Enrich the clean trips picked up in the configured period, without shuffling them."""
    in_period = clean_trips.filter(is_pickup_in_period(settings.period))
    trips_with_co2 = with_co2(in_period, lookup, settings, policy)
    return trips_with_co2.withColumns(trip_features()).select(*ENRICHED_TRIP_SCHEMA)
