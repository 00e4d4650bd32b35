"""CO2 trends. Trips are pre-aggregated, so window functions run over daily or zone totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.emissions import (
    co2_per_trip,
    trip_co2_rollup_aggs,
    trip_co2_aggs,
)
from cabcarbon.functions.numeric import safe_divide, round_half_away
from cabcarbon.functions.trips import pickup_day, pickup_year, taxi_type
from cabcarbon.operators.frames import explode_days, fleet_frame

FLEET_YEAR_KEY = ["taxi_type", "pickup_year"]


def compute_year_over_year(monthly_totals: DataFrame) -> DataFrame:
    """Add year-over-year ratios of each month's CO2, trip count and CO2 per trip."""
    month_window = Window.partitionBy("taxi_type", F.month("month_start"))
    prior_year_window = month_window.orderBy(F.year("month_start")).rangeBetween(-1, -1)

    def yoy_ratio(value: Column) -> Column:
        return safe_divide(value, F.max(value).over(prior_year_window))

    co2, trips = F.col("total_co2_kg"), F.col("trips")
    measures = {"co2_ratio": co2, "trips_ratio": trips, "per_trip_ratio": co2 / trips}
    return monthly_totals.withColumns(
        {name: yoy_ratio(value) for name, value in measures.items()}
    )


def compute_daily_totals(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate trips and CO2 for every fleet and day of the period, zero-filling missing days."""
    totals = trips.groupBy("taxi_type", pickup_day()).agg(*trip_co2_aggs())
    fleets = fleet_frame(trips.sparkSession, settings)
    return (
        fleets.select(taxi_type(), explode_days(settings.period))
        .join(F.broadcast(totals), ["taxi_type", "pickup_day"], "left")
        .withColumns({name: F.zeroifnull(name) for name in ("trips", "total_co2_kg")})
    )


def with_rolling_metrics(daily_totals: DataFrame) -> DataFrame:
    """Add 7-day and 28-day means and the year-to-date total to ``compute_daily_totals`` output."""
    daily_window = Window.partitionBy("taxi_type").orderBy("pickup_day")
    ytd_window = Window.partitionBy("taxi_type", F.year("pickup_day")).orderBy(
        "pickup_day"
    )
    return daily_totals.withColumns(
        {
            "mean_7d_kg": F.avg("total_co2_kg").over(daily_window.rowsBetween(-6, 0)),
            "mean_28d_kg": F.avg("total_co2_kg").over(daily_window.rowsBetween(-27, 0)),
            "year_to_date_kg": F.sum("total_co2_kg").over(ytd_window),
        }
    )


def find_anomalous_days(
    daily_totals: DataFrame, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Return the days whose total CO2 is more than ``factor`` times above or below the baseline.

    The baseline is the median of the same weekday in the ``weeks`` before and after, which tracks
    seasonality and trend and is robust to a single outlier.
    """
    daily_window = Window.partitionBy("taxi_type").orderBy("pickup_day")
    offsets = [7 * week for week in range(-weeks, weeks + 1) if week]
    neighbours = F.array(
        *[F.lag("total_co2_kg", offset).over(daily_window) for offset in offsets]
    )
    mid_index = (F.size("neighbours") - 1) / 2
    low, high = (
        F.get("neighbours", round_fn(mid_index).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    rounded_ratio = round_half_away(F.col("co2_ratio"), 6)
    direction = F.when(rounded_ratio > factor, "high").when(
        rounded_ratio < 1 / factor, "low"
    )
    return (
        daily_totals.withColumn("neighbours", F.sort_array(F.array_compact(neighbours)))
        .select(
            "taxi_type",
            "pickup_day",
            "total_co2_kg",
            ((low + high) / 2).alias("usual_co2_kg"),
        )
        .withColumn("co2_ratio", safe_divide("total_co2_kg", "usual_co2_kg"))
        .withColumn("direction", direction)
        .filter((F.col("usual_co2_kg") > 0) & F.isnotnull("direction"))
    )


def build_weekday_hour_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trips and CO2 by fleet, weekday and hour. Subtotals have a null weekday or hour."""
    fleet = "taxi_type"
    weekday = "day_of_week"
    hour = "hour_of_day"
    grouping_sets = [[fleet, weekday, hour], [fleet, weekday], [fleet, hour], [fleet]]
    return (
        trips.groupBy(fleet, weekday, hour)
        .agg(*trip_co2_aggs())
        .groupingSets(grouping_sets, fleet, weekday, hour)
        .agg(*trip_co2_rollup_aggs())
        .select("*", co2_per_trip())
    )


def decompose_yearly_change(trips: DataFrame) -> DataFrame:
    """Decompose each fleet's year-over-year CO2 change into three additive effects.

    ``volume_effect_kg`` is attributed to the trip count, ``zone_mix_effect_kg`` to trips shifting
    between pickup zones, and ``per_trip_effect_kg`` to the CO2 per trip within each zone. Each
    change is weighted by the mean of both years. A zone with trips in only one of the years
    contributes to the mix effect but not to the per-trip effect.
    """
    n = F.col("trips")
    co2 = F.col("total_co2_kg")
    is_current = F.col("years_on") == 0
    zone_totals = trips.groupBy("taxi_type", pickup_year(), "pu_location_id").agg(
        *trip_co2_aggs()
    )
    measures = {"trips": n, "share": F.col("share"), "per_trip": co2 / n}
    # Duplicate each year so it can be compared with both the previous and the next year.
    year_pairs = (
        zone_totals.withColumn(
            "share", n / F.sum(n).over(Window.partitionBy(*FLEET_YEAR_KEY))
        )
        .withColumn("years_on", F.explode(F.lit([0, 1])))
        .withColumn("pickup_year", F.col("pickup_year") + F.col("years_on"))
        .groupBy(*FLEET_YEAR_KEY, "pu_location_id")
        .agg(
            *[
                F.max(F.when(~is_current, measures[name])).alias(f"old_{name}")
                for name in measures
            ],
            *[
                F.max(F.when(is_current, measures[name])).alias(f"new_{name}")
                for name in measures
            ],
        )
    )
    old_trips = F.sum("old_trips")
    new_trips = F.sum("new_trips")
    old_share = F.zeroifnull("old_share")
    new_share = F.zeroifnull("new_share")
    old_kg = F.coalesce("old_per_trip", "new_per_trip")
    new_kg = F.coalesce("new_per_trip", "old_per_trip")
    old_mean = F.sum(old_share * old_kg)
    new_mean = F.sum(new_share * new_kg)
    mix_effect = F.sum((new_share - old_share) * (old_kg + new_kg) / 2)
    within_zone_effect = F.sum((new_kg - old_kg) * (old_share + new_share) / 2)
    return (
        year_pairs.groupBy(*FLEET_YEAR_KEY)
        .agg(
            (new_trips * new_mean - old_trips * old_mean).alias("change_kg"),
            ((new_trips - old_trips) * (old_mean + new_mean) / 2).alias(
                "volume_effect_kg"
            ),
            (mix_effect * (old_trips + new_trips) / 2).alias("zone_mix_effect_kg"),
            (within_zone_effect * (old_trips + new_trips) / 2).alias(
                "per_trip_effect_kg"
            ),
        )
        .filter(F.isnotnull("change_kg"))
    )
