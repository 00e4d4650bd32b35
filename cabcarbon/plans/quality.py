"""Queries on source data quality and the impact of cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.analysis import cleaning_effects, completeness, deliveries
from cabcarbon.analysis.near_duplicates import find_near_duplicate_trips
from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.operators import checks
from cabcarbon.operators.cleaning import is_valid
from cabcarbon.operators.enrichment import with_co2
from cabcarbon.operators.factors import FactorPolicy
from cabcarbon.operators.frames import stack
from cabcarbon.plans.stages import JUDGED_SQL
from cabcarbon.plans.trip_data import (
    IN_PERIOD_SQL,
    IS_VALID_SQL,
    SECONDS_SQL,
    STAGES_SQL,
    TRIP_KEY_SQL,
    TripData,
)


def _union_by_stage(**stage_dfs: DataFrame) -> DataFrame:
    return stack(
        df.select(F.lit(stage).alias("stage"), "*") for stage, df in stage_dfs.items()
    )


def raw_trip_profile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each fleet's plausible raw records: row count, passengers, miles and time range."""
    return checks.profile(TripData(spark, source_dir, settings).raw(), settings)


RAW_TRIP_PROFILE_SQL = f"""{STAGES_SQL},
plausible AS (
    SELECT cab_color, pickup_datetime AS pickup, passenger_count AS pax, trip_distance AS miles
    FROM raw WHERE {IN_PERIOD_SQL} AND miles BETWEEN 0 AND 200 AND pax BETWEEN 0 AND 8
)
SELECT cab_color, count(pickup) AS n_rows, avg(pax) AS avg_pax, median(pax) AS med_pax,
    avg(miles) AS avg_miles, median(miles) AS med_miles, min(miles) AS min_miles,
    max(miles) AS max_miles, min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM fleets LEFT JOIN plausible USING (cab_color) GROUP BY ALL"""


def cleaning_checks(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the five quality checks before and after cleaning, reporting pass/fail per fleet."""
    return checks.check_before_and_after(
        TripData(spark, source_dir, settings).raw(), settings
    )


CLEANING_CHECKS_SQL = f"""{STAGES_SQL},
checked AS (
    SELECT *, row_number() OVER (PARTITION BY stage, {TRIP_KEY_SQL}) AS copy_no
    FROM (SELECT 'raw' AS stage, {TRIP_KEY_SQL} FROM raw UNION ALL SELECT 'clean', * FROM clean)
),
counts AS (
    SELECT stage, cab_color,
        count(*) FILTER (copy_no = 2) AS duplicates_remaining,
        count(*) FILTER (passenger_count = 0) AS zero_passengers,
        count(*) FILTER (trip_distance = 0) AS zero_miles,
        count(*) FILTER (trip_distance > 100) AS over_100_miles,
        count(*) FILTER ({SECONDS_SQL} > 86400) AS over_24_hours
    FROM (SELECT cab_color, unnest(['raw', 'clean']) AS stage FROM fleets)
    LEFT JOIN checked USING (stage, cab_color) GROUP BY ALL
)
SELECT *, violations = 0 AS passed,
    max(violations) OVER (PARTITION BY stage, cab_color) = 0 AS all_passed
FROM counts UNPIVOT (violations FOR check_name IN (
    duplicates_remaining, zero_passengers, zero_miles, over_100_miles, over_24_hours))"""


def not_null_checks(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count null pickup times and CO2 values in the staging trips and the uncleaned raw trips."""
    data = TripData(spark, source_dir, settings)
    factors = data.factors()

    def check_nulls(trips: DataFrame) -> DataFrame:
        trips_with_co2 = with_co2(trips, factors, settings, FactorPolicy.PATTERN)
        return checks.check_not_null(trips_with_co2, settings)

    return _union_by_stage(
        raw=check_nulls(data.raw()), staging=check_nulls(data.clean_in_period())
    )


NOT_NULL_CHECKS_SQL = f"""{STAGES_SQL},
checked AS (
    SELECT 'staging' AS stage, cab_color, pickup_datetime AS pickup, trip_co2_kgs AS co2, 1 AS one
    FROM staging
    UNION ALL
    SELECT 'raw', cab_color, pickup_datetime, trip_distance * grams, 1
    FROM raw JOIN pattern_factors USING (cab_color)
),
counts AS (
    SELECT stage, cab_color, count(one) AS checked_rows,
        count(one) - count(pickup) AS pickup_datetime, count(one) - count(co2) AS trip_co2_kgs
    FROM (SELECT cab_color, unnest(['raw', 'staging']) AS stage FROM fleets)
    LEFT JOIN checked USING (stage, cab_color) GROUP BY ALL
)
SELECT stage, cab_color, column_name, checked_rows, violations, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR column_name IN (pickup_datetime, trip_co2_kgs))"""


def duplicate_trip_groups(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate trips and count the source files and payment types in each group."""
    return deliveries.find_duplicate_groups(TripData(spark, source_dir, settings).raw())


DUPLICATE_TRIP_GROUPS_SQL = f"""{STAGES_SQL}
SELECT {TRIP_KEY_SQL}, count(*) AS copies, count(DISTINCT file_id) AS source_files,
    min(file_id) AS lowest_file_id, count(DISTINCT payment_type) AS payment_types
FROM raw GROUP BY ALL HAVING copies > 1"""


def near_duplicate_clusters(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster clean trips that differ only by clock drift and flag one to keep per cluster."""
    raw = TripData(spark, source_dir, settings).raw()
    return find_near_duplicate_trips(raw.filter(is_valid(settings.limits)))


NEAR_DUPLICATE_CLUSTERS_SQL = f"""{STAGES_SQL},
points AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {TRIP_KEY_SQL}) AS id,
        dense_rank() OVER (ORDER BY cab_color, passenger_count, trip_distance, pu_location_id,
            do_location_id, total_amount) AS signature
    FROM clean
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM points a JOIN points b USING (signature)
    WHERE a.id <> b.id
        AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 60000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 60000000
),
reached(id, other) AS (
    SELECT * FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
clusters AS (SELECT id, count(*) AS cluster_size, min(other) AS kept_id FROM reached GROUP BY id)
SELECT own.* EXCLUDE (id, signature), cluster_size, kept.pickup_datetime AS kept_pickup,
    kept.dropoff_datetime AS kept_dropoff, own.id = kept_id AS is_kept
FROM clusters JOIN points own ON own.id = clusters.id JOIN points kept ON kept.id = kept_id"""


def source_file_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the out-of-month, invalid and redelivered records in each source file."""
    data = TripData(spark, source_dir, settings)
    return deliveries.audit_files(data.raw(), data.source.trip_files(), settings.limits)


SOURCE_FILE_AUDIT_SQL = f"""{STAGES_SQL},
records AS (
    SELECT raw.*,
        rank() OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY arrived_at NULLS LAST, file_id) AS turn
    FROM raw LEFT JOIN trip_files USING (cab_color, file_id)
)
SELECT cab_color, file_id, file_name, file_month, count(turn) AS n_rows,
    count(turn) FILTER (pickup_datetime IS NULL) AS null_pickups,
    count(turn) FILTER (pickup_datetime < file_month) AS late_rows,
    count(turn) FILTER (date_diff('month', file_month, pickup_datetime) > 0) AS early_rows,
    count(turn) FILTER (NOT {IS_VALID_SQL}) AS invalid_rows,
    count(turn) FILTER (turn > 1) AS resent_rows
FROM trip_files FULL JOIN records USING (cab_color, file_id) GROUP BY ALL"""


def schema_drift_report(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report drift in each source column's name, type and presence, with file and row counts."""
    data = TripData(spark, source_dir, settings)
    return deliveries.find_column_variants(data.raw(), data.source.trip_files())


SCHEMA_DRIFT_REPORT_SQL = f"""{STAGES_SQL},
entries AS (
    SELECT DISTINCT ON (file_id, source_column) cab_color, file_id,
        lower(entry.column_name) AS source_column, entry.column_name AS spelled_as,
        entry.column_type AS stored_type
    FROM (
        SELECT *, unnest(file_columns) AS entry, generate_subscripts(file_columns, 1) AS place
        FROM trip_files
    )
    ORDER BY place
),
sizes AS (SELECT cab_color, file_id, count(*) AS size FROM raw GROUP BY ALL)
SELECT cab_color, source_column, spelled_as, stored_type, count(*) AS n_files,
    coalesce(sum(size), 0)::BIGINT AS n_rows, min(file_month) AS first_month,
    max(file_month) AS last_month
FROM trip_files
JOIN (SELECT DISTINCT cab_color, source_column FROM entries) USING (cab_color)
LEFT JOIN entries USING (cab_color, file_id, source_column)
LEFT JOIN sizes USING (cab_color, file_id)
GROUP BY ALL"""


def coverage_gaps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find date ranges with no valid trips, which cause a fleet's totals to be understated."""
    return deliveries.find_coverage_gaps(
        TripData(spark, source_dir, settings).raw(), settings
    )


COVERAGE_GAPS_SQL = f"""{STAGES_SQL},
covered AS (SELECT DISTINCT cab_color, pickup_datetime::DATE AS pickup_day, 1 AS one FROM clean),
records AS (
    SELECT cab_color, pickup_datetime::DATE AS pickup_day, count(*) AS n FROM raw GROUP BY ALL
),
calendar AS (
    SELECT *, count(one) OVER (PARTITION BY cab_color ORDER BY pickup_day) AS covered_so_far
    FROM fleets CROSS JOIN days
    LEFT JOIN covered USING (cab_color, pickup_day) LEFT JOIN records USING (cab_color, pickup_day)
)
SELECT cab_color, min(pickup_day) AS first_day, max(pickup_day) AS last_day,
    count(*)::INTEGER AS n_days, coalesce(sum(n), 0)::BIGINT AS raw_rows
FROM calendar WHERE one IS NULL GROUP BY cab_color, covered_so_far"""


def monthly_co2_revisions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track how late-arriving files revise monthly CO2 totals, to help decide when to publish."""
    data = TripData(spark, source_dir, settings)
    files = data.source.trip_files()
    return completeness.compute_totals_by_arrival(
        data.raw(), files, data.factors(), settings
    )


MONTHLY_CO2_REVISIONS_SQL = f"""{STAGES_SQL},
first_seen AS (
    SELECT {TRIP_KEY_SQL}, date_trunc('month', min(arrived_at))::DATE AS arrival_month
    FROM raw LEFT JOIN trip_files USING (cab_color, file_id)
    WHERE {IS_VALID_SQL} AND {IN_PERIOD_SQL} GROUP BY ALL
),
added AS (
    SELECT upper(cab_color) AS taxi_type, date_trunc('month', pickup_datetime)::DATE AS month_start,
        arrival_month, count(*) AS added_trips,
        sum(round(trip_distance * grams / 1000, 6)) AS added_co2_kg
    FROM first_seen JOIN exact_factors USING (cab_color) GROUP BY ALL
)
SELECT *, sum(added_co2_kg) OVER (whole ORDER BY arrival_month NULLS LAST) AS known_co2_kg,
    known_co2_kg / nullif(sum(added_co2_kg) OVER whole, 0) AS known_share
FROM added WINDOW whole AS (PARTITION BY taxi_type, month_start)"""


def cleaning_losses(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the records and miles dropped by each cleaning rule, per fleet and year."""
    return cleaning_effects.summarize_losses_by_rule(
        TripData(spark, source_dir, settings).raw(), settings
    )


CLEANING_LOSSES_SQL = f"""{STAGES_SQL}, {JUDGED_SQL}
SELECT cab_color, year(pickup_datetime)::INTEGER AS pickup_year,
    coalesce(reason, 'kept') AS outcome, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY cab_color, pickup_year) AS row_share,
    coalesce(sum(trip_distance) FILTER (trip_distance > 0 AND trip_distance <= 100), 0)
        AS usable_miles
FROM judged GROUP BY cab_color, pickup_year, outcome"""


def cleaning_limit_sensitivity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each fleet's trip count and CO2 under different distance and duration limits."""
    data = TripData(spark, source_dir, settings)
    return cleaning_effects.compute_limit_sensitivity(
        data.raw(), data.factors(), settings
    )


CLEANING_LIMIT_SENSITIVITY_SQL = f"""{STAGES_SQL},
candidates AS (
    SELECT cab_color AS fleet, trip_distance AS miles, {SECONDS_SQL} AS duration,
        round(trip_distance * grams / 1000, 6) AS co2
    FROM (SELECT DISTINCT {TRIP_KEY_SQL} FROM raw) JOIN exact_factors USING (cab_color)
    WHERE passenger_count <> 0 AND trip_distance > 0 AND {IN_PERIOD_SQL}
)
SELECT taxi_type, max_miles, max_seconds, count(fleet) AS trips,
    coalesce(sum(co2), 0) AS total_co2_kg
FROM fleets
CROSS JOIN (VALUES (50), (100), (200)) m(max_miles)
CROSS JOIN (VALUES (10800), (86400), (172800)) s(max_seconds)
LEFT JOIN candidates ON fleet = cab_color AND miles <= max_miles AND duration <= max_seconds
GROUP BY ALL"""


def implausible_speed_co2(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate reported CO2 by speed class, including impossible and unknown speeds."""
    return cleaning_effects.aggregate_co2_by_speed_class(
        TripData(spark, source_dir, settings).reportable()
    )


IMPLAUSIBLE_SPEED_CO2_SQL = f"""{STAGES_SQL}
SELECT *, total_co2_kg / nullif(sum(total_co2_kg) OVER (PARTITION BY taxi_type, pickup_year), 0)
    AS co2_share
FROM (
    SELECT taxi_type, pickup_year, CASE
        WHEN avg_mph IS NULL THEN 'unknown'
        WHEN round(avg_mph, 6) < 1 THEN 'crawling'
        WHEN round(avg_mph, 6) > 80 THEN 'impossible'
        ELSE 'plausible'
    END AS speed_class, count(*) AS trips, sum(trip_co2_kgs) AS total_co2_kg
    FROM trips GROUP BY ALL
)"""


def rebilled_trip_co2(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the CO2 double-counted because cleaning retains reversed or rebilled fares."""
    data = TripData(spark, source_dir, settings)
    return cleaning_effects.summarize_rebilled_rides(
        data.raw(), data.factors(), settings
    )


REBILLED_TRIP_CO2_SQL = f"""{STAGES_SQL},
billed AS (
    SELECT taxi_type, pickup_year, list(DISTINCT total_amount) AS bills, sum(trip_co2_kgs) AS co2
    FROM trips
    GROUP BY taxi_type, pickup_year, pickup_datetime, dropoff_datetime, passenger_count,
        trip_distance, pu_location_id, do_location_id
)
SELECT taxi_type, pickup_year, count(*) AS rides,
    count(*) FILTER (len(bills) > 1) AS rebilled_rides,
    count(*) FILTER (list_has_any(bills, [-bill FOR bill IN bills IF bill < 0])) AS reversed_rides,
    sum(co2) AS total_co2_kg, sum(co2 * (len(bills) - 1) / len(bills)) AS surplus_co2_kg
FROM billed GROUP BY ALL"""
