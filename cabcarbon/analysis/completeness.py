"""Completeness of published monthly totals: late-arriving data and missing days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.clock import month_start
from cabcarbon.functions.emissions import sum_kg
from cabcarbon.functions.numeric import safe_divide, sum_where
from cabcarbon.functions.trips import is_pickup_in_period, pickup_month, taxi_type
from cabcarbon.operators.cleaning import is_valid
from cabcarbon.operators.enrichment import with_co2
from cabcarbon.operators.joins import join_lookup
from cabcarbon.operators.reissues import FILE_KEY
from cabcarbon.schemas import TRIP_KEY


def compute_totals_by_arrival(
    raw: DataFrame,
    trip_files: DataFrame,
    lookup: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute incremental and cumulative CO2 per fleet and pickup month, by arrival month.

    A trip's arrival month is that of the earliest file containing it. Trips found only in files
    missing from ``trip_files`` have a null ``arrival_month`` and sort last.
    """
    arrivals = trip_files.select(
        *FILE_KEY, month_start(F.col("arrived_at")).alias("arrival_month")
    )
    valid_trips = raw.filter(
        is_valid(settings.limits) & is_pickup_in_period(settings.period)
    )
    trips = (
        join_lookup(
            valid_trips.select(*TRIP_KEY, "file_id"), arrivals, FILE_KEY, "left"
        )
        .groupBy(*TRIP_KEY)
        .agg(F.min("arrival_month").alias("arrival_month"))
    )
    month_window = Window.partitionBy("taxi_type", "month_start")
    co2_sum = F.sum("added_co2_kg")
    return (
        with_co2(trips, lookup, settings)
        .groupBy(taxi_type(), pickup_month(), "arrival_month")
        .agg(F.count("*").alias("added_trips"), sum_kg().alias("added_co2_kg"))
        .withColumn(
            "known_co2_kg",
            co2_sum.over(month_window.orderBy(F.asc_nulls_last("arrival_month"))),
        )
        .withColumn(
            "known_share", safe_divide("known_co2_kg", co2_sum.over(month_window))
        )
    )


def interpolate_missing_days(daily_totals: DataFrame) -> DataFrame:
    """Compute monthly CO2 both as reported and with imputed values for days without trips.

    Each missing day is linearly interpolated between the nearest earlier and later days that have
    trips and fall on the same weekday. If only one of them exists, its value is used.

    Args:
        daily_totals: Trips and CO2 for every fleet and day, from ``trends.compute_daily_totals``.
    """
    day = F.col("pickup_day")
    co2 = F.col("total_co2_kg")
    is_empty = F.col("trips") == 0
    weekday_window = Window.partitionBy("taxi_type", F.weekday(day))
    last_observed = F.last(
        F.when(~is_empty, F.struct(day.alias("day"), co2.alias("co2"))), True
    )
    before, after = F.col("before"), F.col("after")
    weight = safe_divide(F.datediff(day, before.day), F.datediff(after.day, before.day))
    interpolated = before.co2 + weight * (after.co2 - before.co2)
    estimate = F.coalesce(interpolated, before.co2, after.co2, F.lit(0.0))
    return (
        daily_totals.withColumn(
            "before", last_observed.over(weekday_window.orderBy(day))
        )
        .withColumn("after", last_observed.over(weekday_window.orderBy(day.desc())))
        .groupBy("taxi_type", month_start(day).alias("month_start"))
        .agg(
            F.count_if(is_empty).alias("empty_days"),
            sum_kg(co2).alias("reported_co2_kg"),
            sum_where(is_empty, estimate).alias("missing_co2_kg"),
        )
        .withColumn(
            "completed_co2_kg", F.col("reported_co2_kg") + F.col("missing_co2_kg")
        )
    )
