"""Forecast one year of monthly CO2 for each fleet and pickup zone.

Most zones have too few trips to estimate their own seasonality or trend, so the forecast is
top-down: fleet level * fleet seasonal factor * the zone's share of the fleet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.emissions import sum_kg
from cabcarbon.functions.numeric import clamp, is_finite, safe_divide, sum_where
from cabcarbon.session import materialize

MONTHS = range(1, 13)

# Half-life, in years, of a month's weight when computing a zone's share.
SHARE_HALF_LIFE = 2.0
# Growth is measured over TREND_YEARS, clamped to GROWTH_RANGE and then damped.
TREND_YEARS = 2
GROWTH_RANGE = (0.7, 1.4)
TREND_DAMPING = 0.9


def forecast_year(trips: DataFrame, year: int) -> DataFrame:
    """Return actual, prior-year and forecast CO2 for each fleet, zone and month of ``year``.

    The forecast uses only trips before ``year``. Zones with no earlier trips are omitted.
    """
    age = (year - F.year("pickup_datetime")).alias("age")
    history = materialize(
        trips.groupBy("taxi_type", "pu_location_id", age, "month_of_year").agg(
            sum_kg().alias("co2")
        )
    )
    age, co2 = F.col("age"), F.col("co2")
    weighted_co2 = sum_where(age > 0, co2 * 0.5 ** (age / SHARE_HALF_LIFE))

    def sum_monthly_co2(years_ago: int) -> Column:
        return F.array(
            *[sum_where((age == years_ago) & _is_month(month), co2) for month in MONTHS]
        )

    zones = (
        history.groupBy("taxi_type", "pu_location_id")
        .agg(
            F.max(age).alias("oldest"),
            weighted_co2.alias("zone_weight"),
            sum_monthly_co2(0).alias("actual"),
            sum_monthly_co2(1).alias("last_year"),
        )
        .filter(F.col("oldest") > 0)
    )
    fleet_months = history.filter(age > 0).groupBy("taxi_type", "age", "month_of_year")
    fleet_forecasts = _forecast_fleets(
        fleet_months.agg(sum_kg(co2).alias("co2"), weighted_co2.alias("weight"))
    )

    month = F.col("month")
    forecast = (
        F.col("level")
        * F.get("season", month)
        * safe_divide("zone_weight", "fleet_weight")
    )
    return (
        zones.join(F.broadcast(fleet_forecasts), "taxi_type")
        .select("*", F.posexplode("actual").alias("month", "actual_co2_kg"))
        .select(
            "taxi_type",
            "pu_location_id",
            F.make_date(F.lit(year), month + 1, F.lit(1)).alias("month_start"),
            "actual_co2_kg",
            F.get("last_year", month).alias("last_year_co2_kg"),
            F.greatest(F.when(is_finite(forecast), forecast), F.lit(0.0)).alias(
                "forecast_co2_kg"
            ),
        )
    )


def _is_month(month: int) -> Column:
    return F.col("month_of_year") == month


def _forecast_fleets(monthly_totals: DataFrame) -> DataFrame:
    """Forecast each fleet's mean monthly ``level`` and twelve ``season`` factors for next year.

    Medians are used throughout for robustness to months with missing or incomplete files.
    """
    co2, factor = F.col("co2"), F.col("factor")
    seasonal_ratio = safe_divide(
        co2, F.median(co2).over(Window.partitionBy("taxi_type", "age"))
    )
    month_window = Window.partitionBy("taxi_type", "month_of_year")

    def get_level(years_ago: int) -> Column:
        return F.median(F.when(F.col("age") == years_ago, safe_divide(co2, factor)))

    growth = clamp(
        safe_divide(get_level(1), get_level(1 + TREND_YEARS)) ** (1 / TREND_YEARS),
        *GROWTH_RANGE
    )
    seasonal_factors = [
        F.coalesce(F.max(F.when(_is_month(month), factor)), F.lit(1.0))
        for month in MONTHS
    ]
    return (
        monthly_totals.withColumn("of_year", seasonal_ratio)
        .withColumn("factor", F.median("of_year").over(month_window))
        .groupBy("taxi_type")
        .agg(
            (get_level(1) * F.coalesce(growth**TREND_DAMPING, F.lit(1.0))).alias(
                "level"
            ),
            F.array(*seasonal_factors).alias("season"),
            F.sum("weight").alias("fleet_weight"),
        )
    )
