"""Queries on yearly, daily and hourly patterns in CO2 emissions."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.analysis import activity, completeness, distributions, trends
from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.plans.trip_data import STAGES_SQL, TripData


def co2_year_over_year(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly year-over-year ratios for total CO2, trip count and CO2 per trip."""
    return trends.compute_year_over_year(
        TripData(spark, source_dir, settings).monthly_totals()
    )


CO2_YEAR_OVER_YEAR_SQL = f"""{STAGES_SQL},
totals AS (
    SELECT taxi_type, month_start, count(*) AS n, sum(trip_co2_kgs) AS co2 FROM trips GROUP BY ALL
)
SELECT this.taxi_type, this.month_start, this.n AS trips, this.co2 AS total_co2_kg,
    this.co2 / nullif(past.co2, 0) AS co2_ratio, this.n / past.n AS trips_ratio,
    (this.co2 / this.n) / nullif(past.co2 / past.n, 0) AS per_trip_ratio
FROM totals this LEFT JOIN totals past
    ON past.taxi_type = this.taxi_type AND past.month_start + INTERVAL 1 YEAR = this.month_start"""


def co2_change_decomposition(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each year's CO2 change into trip volume, zone mix and per-trip effects."""
    return trends.decompose_yearly_change(
        TripData(spark, source_dir, settings).reportable()
    )


CO2_CHANGE_DECOMPOSITION_SQL = f"""{STAGES_SQL},
zones AS (
    SELECT taxi_type, pickup_year, [pu_location_id] AS zone, count(*) AS n, avg(trip_co2_kgs) AS kg
    FROM trips GROUP BY ALL
),
pairs AS (
    SELECT taxi_type, pickup_year, coalesce(n0, 0) AS n0, coalesce(n, 0) AS n1,
        coalesce(kg0, kg) AS kg0, coalesce(kg, kg0) AS kg1,
        sum(n0) OVER fleet AS all0, sum(n) OVER fleet AS all1
    FROM zones FULL JOIN (
        SELECT taxi_type, pickup_year + 1 AS pickup_year, zone, n AS n0, kg AS kg0 FROM zones
    ) USING (taxi_type, pickup_year, zone)
    WINDOW fleet AS (PARTITION BY taxi_type, pickup_year)
)
SELECT taxi_type, pickup_year, sum(n1 * kg1 - n0 * kg0) AS change_kg,
    sum((all1 - all0) * (n0 / all0 * kg0 + n1 / all1 * kg1)) / 2 AS volume_effect_kg,
    sum((all0 + all1) * (n1 / all1 - n0 / all0) * (kg0 + kg1)) / 4 AS zone_mix_effect_kg,
    sum((all0 + all1) * (n1 / all1 + n0 / all0) * (kg1 - kg0)) / 4 AS per_trip_effect_kg
FROM pairs WHERE all0 > 0 AND all1 > 0 GROUP BY ALL"""


def daily_co2_trend(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily CO2 per fleet, with trailing averages and a year-to-date total."""
    trips = TripData(spark, source_dir, settings).reportable()
    return trends.with_rolling_metrics(trends.compute_daily_totals(trips, settings))


_DAILY_SQL = """
daily AS (
    SELECT taxi_type, pickup_day, count(trip_co2_kgs) AS trips,
        coalesce(sum(trip_co2_kgs), 0) AS total_co2_kg
    FROM fleets CROSS JOIN days LEFT JOIN trips USING (taxi_type, pickup_day) GROUP BY ALL
)"""

DAILY_CO2_TREND_SQL = f"""{STAGES_SQL}, {_DAILY_SQL}
SELECT *, avg(total_co2_kg) OVER (fleet ROWS 6 PRECEDING) AS mean_7d_kg,
    avg(total_co2_kg) OVER (fleet ROWS 27 PRECEDING) AS mean_28d_kg,
    sum(total_co2_kg) OVER (PARTITION BY taxi_type, year(pickup_day) ORDER BY pickup_day)
        AS year_to_date_kg
FROM daily WINDOW fleet AS (PARTITION BY taxi_type ORDER BY pickup_day)"""


def unusual_co2_days(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days with CO2 over twice or under half the same-weekday median of nearby weeks."""
    trips = TripData(spark, source_dir, settings).reportable()
    return trends.find_anomalous_days(trends.compute_daily_totals(trips, settings))


UNUSUAL_CO2_DAYS_SQL = f"""{STAGES_SQL}, {_DAILY_SQL},
usual AS (
    SELECT taxi_type, pickup_day + apart AS pickup_day, median(total_co2_kg) AS usual_co2_kg
    FROM daily, unnest([-28, -21, -14, -7, 7, 14, 21, 28]) gaps(apart) GROUP BY ALL
)
SELECT taxi_type, pickup_day, total_co2_kg, usual_co2_kg, total_co2_kg / usual_co2_kg AS co2_ratio,
    CASE WHEN co2_ratio > 1 THEN 'high' ELSE 'low' END AS direction
FROM daily JOIN usual USING (taxi_type, pickup_day)
WHERE usual_co2_kg > 0 AND round(co2_ratio, 6) NOT BETWEEN 0.5 AND 2"""


def gap_filled_co2_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly CO2 both as reported and with interpolation for days with no valid trips."""
    trips = TripData(spark, source_dir, settings).reportable()
    return completeness.interpolate_missing_days(
        trends.compute_daily_totals(trips, settings)
    )


GAP_FILLED_CO2_TOTALS_SQL = f"""{STAGES_SQL}, {_DAILY_SQL},
covered AS (
    SELECT taxi_type AS fleet, pickup_day AS day, total_co2_kg AS kg FROM daily WHERE trips > 0
),
estimated AS (
    SELECT daily.*, if(trips > 0, 0, coalesce(
        (a.kg * (b.day - pickup_day) + b.kg * (pickup_day - a.day)) / (b.day - a.day), a.kg, b.kg, 0
    )) AS missing
    FROM daily
    ASOF LEFT JOIN covered a
        ON a.fleet = taxi_type AND isodow(a.day) = isodow(pickup_day) AND pickup_day > a.day
    ASOF LEFT JOIN covered b
        ON b.fleet = taxi_type AND isodow(b.day) = isodow(pickup_day) AND pickup_day < b.day
)
SELECT taxi_type, date_trunc('month', pickup_day)::DATE AS month_start,
    count(*) FILTER (trips = 0) AS empty_days, sum(total_co2_kg) AS reported_co2_kg,
    sum(missing) AS missing_co2_kg, sum(total_co2_kg + missing) AS completed_co2_kg
FROM estimated GROUP BY ALL"""


def co2_weekday_hour_grid(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each fleet's CO2 by weekday and hour, with subtotals and a grand total."""
    return trends.build_weekday_hour_cube(
        TripData(spark, source_dir, settings).reportable()
    )


CO2_WEEKDAY_HOUR_GRID_SQL = f"""{STAGES_SQL}
SELECT taxi_type, day_of_week, hour_of_day, count(*) AS trips, sum(trip_co2_kgs) AS total_co2_kg,
    avg(trip_co2_kgs) AS avg_co2
FROM trips GROUP BY taxi_type, CUBE (day_of_week, hour_of_day)"""


def co2_by_driving_hour(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hourly emissions by prorating each trip's CO2 across the hours it spans."""
    return activity.compute_hourly_emissions(
        TripData(spark, source_dir, settings).reportable()
    )


CO2_BY_DRIVING_HOUR_SQL = f"""{STAGES_SQL},
shares AS (
    SELECT taxi_type, hour_start, trip_co2_kgs
        * (epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(pickup_datetime, hour_start)))
        / (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) AS co2
    FROM (
        SELECT *, unnest(
            range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)
        ) AS hour_start
        FROM trips WHERE dropoff_datetime > pickup_datetime
    )
    UNION ALL
    SELECT taxi_type, date_trunc('hour', pickup_datetime), trip_co2_kgs
    FROM trips WHERE dropoff_datetime <= pickup_datetime
)
SELECT taxi_type, hour_start, count(*) AS active_trips, sum(co2) AS co2_kg
FROM shares GROUP BY ALL"""


def peak_concurrent_trips(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily peak number of concurrent trips, a lower bound on fleet size."""
    return activity.compute_daily_peak_concurrency(
        TripData(spark, source_dir, settings).clean_in_period()
    )


PEAK_CONCURRENT_TRIPS_SQL = f"""{STAGES_SQL},
spans AS (SELECT * FROM in_period WHERE dropoff_datetime > pickup_datetime),
changes AS (
    SELECT cab_color, pickup_datetime AS instant, 1 AS change FROM spans
    UNION ALL SELECT cab_color, dropoff_datetime, -1 FROM spans
    UNION ALL SELECT cab_color, (pickup_day + 1)::TIMESTAMP, 0 FROM fleets, days
),
levels AS (
    SELECT cab_color, instant, instant::DATE AS service_day,
        sum(change) OVER (PARTITION BY cab_color ORDER BY instant)::BIGINT AS under_way
    FROM changes
)
SELECT DISTINCT ON (cab_color, service_day) cab_color, service_day, under_way AS peak_trips,
    instant AS peak_at
FROM levels WHERE under_way > 0 ORDER BY under_way DESC, instant"""


def speed_percentiles_by_hour(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact hourly speed percentiles for weekdays and weekends to measure congestion."""
    return distributions.compute_speed_percentiles(
        TripData(spark, source_dir, settings).reportable()
    )


SPEED_PERCENTILES_BY_HOUR_SQL = f"""{STAGES_SQL}
SELECT taxi_type, day_of_week IN (0, 6) AS is_weekend, hour_of_day, count(*) AS trips,
    quantile_cont(avg_mph, 0.1) AS p10_mph, quantile_cont(avg_mph, 0.5) AS p50_mph,
    quantile_cont(avg_mph, 0.9) AS p90_mph
FROM trips WHERE avg_mph IS NOT NULL GROUP BY ALL"""
