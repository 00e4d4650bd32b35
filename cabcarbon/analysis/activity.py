"""Time interval analysis of trips: hourly emissions and peak concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
    from_epoch_micros,
    slot_index,
)


def _with_time_span(trips: DataFrame) -> DataFrame:
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    return trips.withColumns(
        {"start": epoch_micros(pickup), "end": epoch_micros(dropoff)}
    )


def _explode_time_slots(width: int) -> Column:
    """Generate one row per time slot that overlaps the half-open interval ``[start, end)``."""
    return F.explode(
        F.sequence(
            slot_index(F.col("start"), width), slot_index(F.col("end") - 1, width)
        )
    )


def compute_hourly_emissions(trips: DataFrame) -> DataFrame:
    """Compute CO2 per fleet and clock hour, prorating each trip by its overlap with the hour.

    Trips with a zero or negative duration are allocated entirely to their pickup hour.
    """
    start = F.col("start")
    end = F.col("end")
    hour_start = F.col("hour") * MICROS_PER_HOUR
    overlap = F.least(end, hour_start + MICROS_PER_HOUR) - F.greatest(start, hour_start)
    return (
        _with_time_span(trips)
        .withColumn("end", F.greatest(end, start + 1))
        .withColumn("hour", _explode_time_slots(MICROS_PER_HOUR))
        .groupBy("taxi_type", "hour")
        .agg(
            from_epoch_micros(hour_start).alias("hour_start"),
            F.count("*").alias("active_trips"),
            F.sum(F.col("trip_co2_kgs") * (overlap / (end - start))).alias("co2_kg"),
        )
        .drop("hour")
    )


def compute_daily_peak_concurrency(clean_trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per fleet and day, and when it first occurs.

    Uses a running sum over start (+1) and end (-1) events. Sub-second events are pre-aggregated
    per second, so a daily window partition has at most 172,800 rows regardless of trip volume.
    """
    deltas = _compute_concurrency_deltas(clean_trips)
    whole_second_deltas = deltas.filter("NOT has_fraction").withColumn(
        "level", F.col("change")
    )
    second_window = Window.partitionBy("second", "cab_color").orderBy("at")
    subsecond_deltas = (
        deltas.filter("has_fraction")
        .withColumn("level", F.sum("change").over(second_window))
        .groupBy("second", "cab_color", "has_fraction")
        .agg(F.sum("change").alias("change"), *_first_peak_aggs(F.col("at")))
    )

    day_window = Window.partitionBy("day", "cab_color").orderBy("at")
    previous_level = F.sum("change").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    peak_at = from_epoch_micros(F.col("at"))
    return (
        whole_second_deltas.unionByName(subsecond_deltas)
        .withColumn("day", slot_index(F.col("at"), MICROS_PER_DAY))
        .withColumn("level", F.zeroifnull(previous_level) + F.col("level"))
        .groupBy("day", "cab_color")
        .agg(*_first_peak_aggs(2 * F.col("second") + F.col("has_fraction").cast("int")))
        .select(
            "cab_color",
            day_of(peak_at).alias("service_day"),
            F.col("level").alias("peak_trips"),
            peak_at.alias("peak_at"),
        )
    )


def _compute_concurrency_deltas(clean_trips: DataFrame) -> DataFrame:
    """Compute the net ``change`` in active trips per fleet and event time (``at``).

    Trips that cross midnight restart on the new day, so days can be processed independently.
    """
    event_time = F.col("at")
    midnight = F.col("day") * MICROS_PER_DAY
    events = F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
    )
    # An aggregate blocks predicate pushdown, so whole-second and sub-second branches share a shuffle.
    has_fraction = F.bool_or(event_time % MICROS_PER_SECOND != 0).alias("has_fraction")
    return (
        _with_time_span(clean_trips.filter("dropoff_datetime > pickup_datetime"))
        .withColumn("day", _explode_time_slots(MICROS_PER_DAY))
        .select("cab_color", "day", F.inline(events))
        .filter(event_time < midnight + MICROS_PER_DAY)
        .groupBy("cab_color", "at")
        .agg(F.sum("change").alias("change"), has_fraction)
        .withColumn("second", slot_index(event_time, MICROS_PER_SECOND))
    )


def _first_peak_aggs(order_key: Column) -> list[Column]:
    """Return aggregates for the maximum ``level`` and its ``at``, breaking ties by lowest key.

    The ``order_key`` values within a group must differ by less than one million.
    """
    first_peak_at = F.max_by("at", F.col("level") * 1_000_000 - order_key)
    return [first_peak_at.alias("at"), F.max("level").alias("level")]
