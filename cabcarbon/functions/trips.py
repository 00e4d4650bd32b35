"""Labels and grouping columns derived from the standard columns of a trip."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.config import Period, Settings
from cabcarbon.functions.clock import (
    day_of,
    elapsed_seconds,
    month_start,
    wall_clock_literal,
)

ROUTE_KEY = ["pu_location_id", "do_location_id"]


def taxi_type() -> Column:
    """Return the upper-case fleet label used in reports."""
    return F.upper("cab_color").alias("taxi_type")


def fleet_order(settings: Settings) -> Column:
    """Return a sort key that puts report rows in the configured fleet order."""
    return F.array_position(F.lit(settings.fleet_names), F.lower("taxi_type"))


def pickup_year() -> Column:
    return F.year(pickup_day()).alias("pickup_year")


def pickup_month() -> Column:
    return month_start(F.col("pickup_datetime")).alias("month_start")


def pickup_day() -> Column:
    return day_of(F.col("pickup_datetime")).alias("pickup_day")


def trip_seconds() -> Column:
    return elapsed_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def is_pickup_in_period(period: Period) -> Column:
    pickup = F.col("pickup_datetime")
    return (pickup >= wall_clock_literal(period.start)) & (
        pickup < wall_clock_literal(period.end)
    )


def has_route() -> Column:
    """Check that the pickup and dropoff zones are both non-null."""
    return F.isnotnull("pu_location_id") & F.isnotnull("do_location_id")
