"""Queries for the standard emissions reports."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.jobs.report import YEARLY_TOTALS, Report, publish_reports
from cabcarbon.operators import reports
from cabcarbon.plans.trip_data import STAGES_SQL, TripData
from cabcarbon.schemas import MONTHLY_TOTAL_SCHEMA
from cabcarbon.session import materialize


def largest_co2_trip(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the highest-emitting trip for each fleet."""
    return reports.largest_trip(TripData(spark, source_dir, settings).reportable())


LARGEST_SQL = "trip_co2_kgs DESC, pickup_datetime, dropoff_datetime, passenger_count, trip_distance"

LARGEST_CO2_TRIP_SQL = f"""{STAGES_SQL}
SELECT DISTINCT ON (taxi_type) taxi_type, pickup_datetime AS pickup_ts,
    dropoff_datetime AS dropoff_ts, trip_distance, passenger_count, trip_co2_kgs, avg_mph
FROM trips ORDER BY taxi_type, {LARGEST_SQL}"""


def co2_by_hour(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank pickup hours (0-23) by mean CO2 per trip for each fleet."""
    trips = TripData(spark, source_dir, settings).reportable()
    return reports.ranked_buckets(trips, "hour_of_day")


def co2_by_weekday(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank days of the week (Sunday=0 to Saturday=6) by mean CO2 per trip for each fleet."""
    trips = TripData(spark, source_dir, settings).reportable()
    return reports.ranked_buckets(trips, "day_of_week")


def co2_by_week(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank ISO weeks (1-53) by mean CO2 per trip for each fleet."""
    trips = TripData(spark, source_dir, settings).reportable()
    return reports.ranked_buckets(trips, "week_of_year")


def co2_by_month_of_year(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank months of the year (1-12) by mean CO2 per trip for each fleet."""
    trips = TripData(spark, source_dir, settings).reportable()
    return reports.ranked_buckets(trips, "month_of_year")


BUCKETS_SQL = """
buckets AS (
    SELECT taxi_type, dimension, bucket, avg(trip_co2_kgs) AS avg_co2, count(*) AS trips,
        row_number() OVER (
            PARTITION BY taxi_type, dimension ORDER BY round(avg(trip_co2_kgs), 9) DESC, bucket
        )::INTEGER AS bucket_rank
    FROM trips
    UNPIVOT (bucket FOR dimension IN (hour_of_day, day_of_week, week_of_year, month_of_year))
    GROUP BY taxi_type, dimension, bucket
)"""

_RANKED_SQL = f"{STAGES_SQL}, {BUCKETS_SQL} SELECT * EXCLUDE (dimension) FROM buckets"
CO2_BY_HOUR_SQL = f"{_RANKED_SQL} WHERE dimension = 'hour_of_day'"
CO2_BY_WEEKDAY_SQL = f"{_RANKED_SQL} WHERE dimension = 'day_of_week'"
CO2_BY_WEEK_SQL = f"{_RANKED_SQL} WHERE dimension = 'week_of_year'"
CO2_BY_MONTH_OF_YEAR_SQL = f"{_RANKED_SQL} WHERE dimension = 'month_of_year'"


def heaviest_and_lightest_buckets(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each fleet's hour, weekday, week and month with the highest and lowest CO2 per trip."""
    calendar_totals = reports.calendar_cells(
        TripData(spark, source_dir, settings).reportable()
    )
    return reports.bucket_extremes(
        reports.bucket_means(reports.bucket_totals(calendar_totals))
    )


HEAVIEST_AND_LIGHTEST_BUCKETS_SQL = f"""{STAGES_SQL}, {BUCKETS_SQL}
SELECT taxi_type, dimension, 'heaviest' AS extreme, bucket, avg_co2, trips
FROM buckets WHERE bucket_rank = 1
UNION ALL
SELECT taxi_type, dimension, 'lightest', bucket, avg_co2, trips
FROM buckets QUALIFY bucket_rank = max(bucket_rank) OVER (PARTITION BY taxi_type, dimension)"""


def monthly_co2_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total CO2 per fleet and calendar month, omitting months with no trips."""
    return (
        TripData(spark, source_dir, settings)
        .monthly_totals()
        .select(*MONTHLY_TOTAL_SCHEMA)
    )


MONTHLY_CO2_TOTALS_SQL = f"""{STAGES_SQL}
SELECT taxi_type, month_start, sum(trip_co2_kgs) AS total_co2_kg FROM trips GROUP BY ALL"""


def monthly_co2_series(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each fleet's monthly CO2 series for charting, with missing months zero-filled."""
    return reports.monthly_series(
        TripData(spark, source_dir, settings).monthly_totals(), settings
    )


MONTHLY_CO2_SERIES_SQL = f"""{STAGES_SQL},
axis AS (SELECT taxi_type, pickup_day AS month_start FROM fleets, days WHERE day(pickup_day) = 1)
SELECT taxi_type, month_start, coalesce(sum(trip_co2_kgs), 0) AS total_co2_kg
FROM axis LEFT JOIN trips USING (taxi_type, month_start) GROUP BY ALL"""


def yearly_co2_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total CO2 per fleet and calendar year, and write it as a CSV report."""
    data = TripData(spark, source_dir, settings)
    totals = materialize(reports.yearly_totals(data.monthly_totals()))
    publish_reports(data.store, {YEARLY_TOTALS: Report(totals, ["year"])})
    return totals


YEARLY_CO2_TOTALS_SQL = f"""{STAGES_SQL}
SELECT taxi_type, pickup_year AS year, sum(trip_co2_kgs) AS total_co2_kg FROM trips GROUP BY ALL"""
