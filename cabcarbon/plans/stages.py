"""Query wrappers that run the main pipeline jobs and return their stored output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.trips import pickup_month
from cabcarbon.jobs.clean import run_cleaning, run_quarantine
from cabcarbon.jobs.enrich import run_enrichment, run_staging
from cabcarbon.jobs.load import run_load
from cabcarbon.jobs.report import MAIN_REPORTS, read_report_lines, run_reports
from cabcarbon.jobs.stages import reconcile_stages, run_stages
from cabcarbon.operators.checks import expected_stage_counts
from cabcarbon.plans.reports import BUCKETS_SQL, LARGEST_SQL
from cabcarbon.plans.trip_data import (
    IN_PERIOD_SQL,
    SECONDS_SQL,
    STAGES_SQL,
    TRIP_KEY_SQL,
    TripData,
)
from cabcarbon.schemas import ENRICHED_TRIP_SCHEMA, RAW_TRIP_SCHEMA
from cabcarbon.sources.store import Store
from cabcarbon.sources.tables import FleetMonth


def load_trips(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all fleets' unfiltered records into a common schema and store the emission factors."""
    data = TripData(spark, source_dir, settings)
    run_load(data.source, data.store)
    return data.store.raw.read().select(*RAW_TRIP_SCHEMA)


LOAD_TRIPS_SQL = f"{STAGES_SQL} SELECT * EXCLUDE (file_id) FROM raw"


def clean_trips(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write valid, deduplicated trips and verify the output table."""
    store = TripData(spark, source_dir, settings).stored("raw")
    run_cleaning(store)
    return store.clean.read()


CLEAN_TRIPS_SQL = f"{STAGES_SQL} SELECT * FROM clean"


def enrich_trips(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write in-period trips with CO2, speed and date parts, using each fleet's emission factor."""
    store = TripData(spark, source_dir, settings).stored("factors", "clean")
    run_enrichment(store)
    return store.enriched.read()


ENRICH_TRIPS_SQL = f"{STAGES_SQL} SELECT * FROM enriched"


def enrich_trips_by_pattern(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and validate staging trips.

    Each fleet's emission factor is the mean over all vehicle types containing the fleet name.
    """
    store = TripData(spark, source_dir, settings).stored("factors", "clean")
    run_staging(store)
    return store.staging.read()


ENRICH_TRIPS_BY_PATTERN_SQL = f"{STAGES_SQL} SELECT * FROM staging"


def emissions_report(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the CSV reports, then read back and return the rows of the six main reports."""
    store = TripData(spark, source_dir, settings).stored("enriched")
    report_names = run_reports(store).written
    return read_report_lines(
        store, [name for name in report_names if name in MAIN_REPORTS]
    )


EMISSIONS_REPORT_SQL = f"""{STAGES_SQL}, {BUCKETS_SQL},
lines AS (
    (SELECT DISTINCT ON (taxi_type) 'largest_co2_trip' AS report, taxi_type,
        pickup_datetime AS pickup_ts, trip_co2_kgs AS co2_kg
    FROM trips ORDER BY taxi_type, {LARGEST_SQL})
    UNION ALL BY NAME
    SELECT 'buckets_' || dimension AS report, taxi_type, bucket, avg_co2 AS co2_kg, trips,
        bucket_rank
    FROM buckets
    UNION ALL BY NAME
    SELECT 'monthly_totals_co2_by_month' AS report, taxi_type, month_start,
        sum(trip_co2_kgs) AS co2_kg
    FROM trips GROUP BY ALL
)
SELECT report,
    row_number() OVER (PARTITION BY report ORDER BY taxi_type DESC, bucket_rank, month_start)
        ::INTEGER AS line_no,
    taxi_type, bucket, month_start, pickup_ts, co2_kg, trips
FROM lines"""


def run_all_stages(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Execute the full pipeline in two runs and reconcile row counts across stages.

    The first run stops after cleaning. The second resumes using only the stored tables.
    """
    data = TripData(spark, source_dir, settings)
    run_stages(data.source, data.store, until="clean")
    reopened_store = Store(spark, data.store.path, settings)
    run_stages(data.source, reopened_store)
    return reconcile_stages(reopened_store)


RUN_ALL_STAGES_SQL = f"""{STAGES_SQL}
SELECT cab_color,
    (SELECT count(*) FROM lookup) AS lookup_rows,
    (SELECT count(*) FROM raw WHERE cab_color = f.cab_color) AS raw_rows,
    (SELECT count(*) FROM clean WHERE cab_color = f.cab_color) AS clean_rows,
    (SELECT count(*) FROM in_period WHERE cab_color = f.cab_color) AS in_period_rows,
    (SELECT count(*) FROM enriched WHERE cab_color = f.cab_color) AS enriched_rows,
    true AS checks_passed,
    (SELECT coalesce(sum(trip_co2_kgs), 0) FROM enriched WHERE cab_color = f.cab_color)
        AS total_co2_kg
FROM fleets f"""


def quarantine_rejected_trips(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine raw records dropped before enrichment, with the first matching reason."""
    store = TripData(spark, source_dir, settings).stored("raw")
    run_quarantine(store)
    return store.quarantine.read()


JUDGED_SQL = f"""
judged AS (
    SELECT * EXCLUDE (file_id), CASE
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
        WHEN passenger_count IS NULL THEN 'missing_passengers'
        WHEN passenger_count = 0 THEN 'zero_passengers'
        WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'missing_distance'
        WHEN trip_distance <= 0 THEN 'no_distance'
        WHEN trip_distance > 100 THEN 'over_100_miles'
        WHEN {SECONDS_SQL} > 86400 THEN 'over_24_hours'
        WHEN NOT {IN_PERIOD_SQL} THEN 'outside_period'
        WHEN row_number() OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY payment_type NULLS LAST) > 1
            THEN 'duplicate'
    END AS reason
    FROM raw
)"""

QUARANTINE_REJECTED_TRIPS_SQL = f"""{STAGES_SQL}, {JUDGED_SQL}
SELECT * FROM judged WHERE reason IS NOT NULL"""


def read_month_slice(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    year: int = 2020,
    month: int = 2,
) -> DataFrame:
    """Read one calendar month of enriched trips, scanning only that month's partitions."""
    store = TripData(spark, source_dir, settings).stored("enriched")
    partitions = {
        FleetMonth(fleet, date(year, month, 1)) for fleet in settings.fleet_names
    }
    return store.enriched.table.read_months(partitions).select(*ENRICHED_TRIP_SCHEMA)


READ_MONTH_SLICE_SQL = f"""{STAGES_SQL}
SELECT * FROM enriched WHERE date_trunc('month', pickup_datetime) = DATE '2020-02-01'"""


def monthly_trip_counts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the clean trips passed to enrichment, per fleet and month."""
    trips = TripData(spark, source_dir, settings).clean_in_period()
    return trips.groupBy("cab_color", pickup_month()).agg(
        F.count("*").alias("source_rows")
    )


MONTHLY_TRIP_COUNTS_SQL = f"""{STAGES_SQL}
SELECT cab_color, date_trunc('month', pickup_datetime)::DATE AS month_start, count(*) AS source_rows
FROM in_period GROUP BY ALL"""


def stage_row_counts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each fleet's raw, clean and enriched rows without writing any tables."""
    data = TripData(spark, source_dir, settings)
    return expected_stage_counts(data.raw(), data.factors(), settings)


STAGE_ROW_COUNTS_SQL = f"""
SELECT cab_color, raw_rows, clean_rows, enriched_rows FROM ({RUN_ALL_STAGES_SQL})"""
