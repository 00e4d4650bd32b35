"""Rounding and casting helpers with semantics that differ from Spark's defaults."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places, with ties rounded away from zero.

    Spark's ``round`` builds a ``BigDecimal`` for every value. This stays in floating point, which
    is several times faster, and passes NaN and infinities through.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest = F.rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    return F.when(is_tie, scaled + F.signum(scaled) * 0.5).otherwise(nearest) / scale


def cast_or_fail(value: Column, data_type: str, label: str) -> Column:
    """Cast a value and raise an error if the cast fails, regardless of ANSI mode."""
    message = F.concat(
        F.lit(f"{label} does not fit {data_type}: "), value.cast("string")
    )
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(data_type), F.raise_error(message))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``low`` to ``high``, preserving nulls."""
    # Spark evaluates the value once here. A CASE expression would re-evaluate it in each branch.
    clamped = F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
    return clamped * F.when(value.isNotNull(), 1.0)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))
