"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

Taxi meters record local time without a time zone. Spark's ``date_trunc`` and ``timestamp_diff``
convert such values through the session time zone and so gain or lose an hour at DST transitions.
The expressions here give the same result in every session time zone.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH = date(1970, 1, 1)


def wall_clock_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return F.expr(f"timestamp_ntz'{value.isoformat()}'")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return _exact_seconds(start, end).cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    epoch = wall_clock_literal(EPOCH)
    # unix_timestamp is several times cheaper, but rounds up for timestamps before 1970.
    return F.when(timestamp >= epoch, F.unix_timestamp(timestamp)).otherwise(
        F.floor(_exact_seconds(epoch, timestamp)).cast("bigint")
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating each to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def epoch_micros(timestamp: Column) -> Column:
    """Return integer microseconds since the Unix epoch, for cheap binning and comparison."""
    # Casting an interval to bigint gives its whole seconds. A decimal cast takes twice as long.
    elapsed = timestamp - wall_clock_literal(EPOCH)
    seconds = elapsed.cast("bigint")
    fraction = elapsed - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert the output of ``epoch_micros`` back to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, wall_clock_literal(EPOCH))


def slot_index(ticks: Column, width: int) -> Column:
    """Return the index of the fixed-width slot containing ``ticks``, using exact floor division."""
    return F.call_function("div", ticks - F.pmod(ticks, F.lit(width)), F.lit(width))


def day_of(timestamp: Column) -> Column:
    """Extract the date, using division to avoid the calendar objects a cast allocates per row."""
    timestamp = timestamp.cast("timestamp_ntz")
    epoch_days = F.call_function(
        "div", F.unix_timestamp(timestamp), F.lit(86_400)
    ).cast("int")
    fast_path = F.when(
        timestamp >= wall_clock_literal(EPOCH), F.date_from_unix_date(epoch_days)
    )
    return fast_path.otherwise(timestamp.cast("date"))


def hour_of_day(timestamp: Column) -> Column:
    seconds = F.pmod(epoch_seconds(timestamp.cast("timestamp_ntz")), 86_400)
    return F.call_function("div", seconds, F.lit(3600)).cast("int")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp), "month")


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.pmod(F.unix_date(day_of(timestamp)) + EPOCH.isoweekday(), 7)


def is_weekend(timestamp: Column) -> Column:
    return F.weekday(timestamp) >= 5


# Cyclic calendar buckets used in reports. Weeks are ISO weeks, 1 to 53.
CALENDAR_PARTS: dict[str, Callable[[Column], Column]] = {
    "hour_of_day": hour_of_day,
    "day_of_week": day_of_week,
    "week_of_year": lambda timestamp: F.weekofyear(day_of(timestamp)),
    "month_of_year": lambda timestamp: F.month(day_of(timestamp)),
}
