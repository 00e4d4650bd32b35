"""Queries on corrected files and new emission factors."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.analysis import factor_studies
from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.jobs.reissue import apply_reissues, compare_totals
from cabcarbon.jobs.restate import restate_emissions
from cabcarbon.operators.reissues import revision_changes
from cabcarbon.plans.reports import MONTHLY_CO2_TOTALS_SQL
from cabcarbon.plans.trip_data import (
    ACCEPTED_EDITIONS_SQL,
    DERIVED_SQL,
    IS_VALID_SQL,
    REISSUED_SQL,
    SOURCES_SQL,
    STAGES_SQL,
    TRIP_KEY_SQL,
    TripData,
)


def apply_reissued_files(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace original files with their corrected versions and return the stored enriched trips."""
    data = TripData(spark, source_dir, settings)
    store = data.stored("factors", "raw", "enriched")
    apply_reissues(store, data.source.reissued_trips())
    return store.enriched.read()


CORRECTED_RECORDS_SQL = """
SELECT * FROM delivered ANTI JOIN reissued USING (cab_color, file_id)
UNION ALL
SELECT * EXCLUDE (revision) FROM reissued
QUALIFY revision = max(revision) OVER (PARTITION BY cab_color, file_id)"""

_CORRECTED_STAGES_SQL = f"""WITH {SOURCES_SQL}, {REISSUED_SQL},
raw AS ({CORRECTED_RECORDS_SQL}),
lookup AS (SELECT * FROM vehicle_emissions),{DERIVED_SQL}"""

APPLY_REISSUED_FILES_SQL = f"{_CORRECTED_STAGES_SQL} SELECT * FROM enriched"


def upsert_monthly_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the stored monthly totals for corrected files and return the old and new values."""
    data = TripData(spark, source_dir, settings)
    store = data.stored("factors", "raw", "monthly_totals")
    old_totals = store.monthly_totals.read()
    apply_reissues(store, data.source.reissued_trips())
    return compare_totals(old_totals, store.monthly_totals.read())


UPSERT_MONTHLY_TOTALS_SQL = f"""
SELECT taxi_type, month_start, total_co2_kg AS old_co2_kg, new_co2_kg, CASE
    WHEN old_co2_kg IS NULL THEN 'inserted'
    WHEN new_co2_kg IS NULL THEN 'deleted'
    WHEN round(old_co2_kg, 6) = round(new_co2_kg, 6) THEN 'unchanged'
    ELSE 'updated'
END AS change_kind
FROM ({MONTHLY_CO2_TOTALS_SQL})
FULL JOIN (
    {_CORRECTED_STAGES_SQL}
    SELECT taxi_type, month_start, sum(trip_co2_kgs) AS new_co2_kg FROM trips GROUP BY ALL
) USING (taxi_type, month_start)"""


def reissue_trip_changes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each file revision's kept, added and removed trip counts and its mileage changes."""
    source = TripData(spark, source_dir, settings).source
    return revision_changes(
        source.raw_trips(), source.reissued_trips(), settings.limits
    )


REISSUE_TRIP_CHANGES_SQL = f"""{STAGES_SQL}, {REISSUED_SQL},
steps AS (
    SELECT *, lag(revision) OVER (PARTITION BY cab_color, file_id ORDER BY revision) AS previous
    FROM (SELECT DISTINCT cab_color, file_id, revision FROM reissued)
),
content AS (
    SELECT DISTINCT {TRIP_KEY_SQL}, file_id, revision AS version
    FROM (SELECT * FROM reissued UNION ALL BY NAME SELECT * FROM raw) WHERE {IS_VALID_SQL}
),
sides AS (
    SELECT {TRIP_KEY_SQL}, file_id, revision,
        bool_or(version IS NOT DISTINCT FROM previous) AS was,
        bool_or(version IS NOT DISTINCT FROM revision) AS now
    FROM steps JOIN content USING (cab_color, file_id) GROUP BY ALL
)
SELECT cab_color, file_id, revision,
    count(*) FILTER (was AND now) AS kept_trips,
    count(*) FILTER (now AND NOT was) AS added_trips,
    count(*) FILTER (was AND NOT now) AS removed_trips,
    coalesce(sum(trip_distance) FILTER (now AND NOT was), 0) AS added_miles,
    coalesce(sum(trip_distance) FILTER (was AND NOT now), 0) AS removed_miles
FROM steps LEFT JOIN sides USING (cab_color, file_id, revision) GROUP BY ALL"""


def restate_with_new_factors(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restate stored trips with the latest valid edition and return the old and new yearly CO2."""
    data = TripData(spark, source_dir, settings)
    return restate_emissions(
        data.stored("factors", "clean", "enriched"), data.editions()
    )


RESTATE_WITH_NEW_FACTORS_SQL = f"""
SELECT taxi_type, pickup_year, trips, old_co2_kg, new_co2_kg
FROM (
    {STAGES_SQL}
    SELECT taxi_type, pickup_year, sum(trip_co2_kgs) AS old_co2_kg FROM trips GROUP BY ALL
) JOIN (
    WITH {SOURCES_SQL}, {ACCEPTED_EDITIONS_SQL},
    raw AS (SELECT * FROM delivered),
    updates AS (
        SELECT lower(vehicle_type) AS vehicle_type,
            arg_max(co2_grams_per_mile, line_no) AS co2_grams_per_mile
        FROM editions
        WHERE edition_date = (SELECT max(edition_date) FROM editions)
            AND editions.vehicle_type IS NOT NULL AND editions.co2_grams_per_mile IS NOT NULL
        GROUP BY 1
    ),
    lookup AS (
        SELECT * FROM updates
        UNION ALL
        SELECT vehicle_type, co2_grams_per_mile FROM vehicle_emissions kept
        WHERE NOT EXISTS (FROM updates WHERE updates.vehicle_type = lower(kept.vehicle_type))
    ),{DERIVED_SQL}
    SELECT taxi_type, pickup_year, count(*) AS trips, sum(trip_co2_kgs) AS new_co2_kg
    FROM trips GROUP BY ALL
) USING (taxi_type, pickup_year)"""


def factor_policy_comparison(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each fleet's total CO2 under the exact and pattern policies, per factor edition."""
    data = TripData(spark, source_dir, settings)
    return factor_studies.compare_policies(
        data.clean_in_period(), data.editions(), settings
    )


FACTOR_POLICY_COMPARISON_SQL = f"""{STAGES_SQL}, {ACCEPTED_EDITIONS_SQL},
cases AS (
    SELECT edition_date, cab_color,
        count(*) FILTER (lower(vehicle_type) = cab_color || '_taxi') AS exact_matches,
        avg(co2_grams_per_mile ORDER BY line_no) FILTER (contains(lower(vehicle_type), cab_color))
            AS fleet_gpm,
        avg(co2_grams_per_mile ORDER BY line_no) AS default_gpm
    FROM editions, fleets GROUP BY ALL
),
by_exact AS (
    SELECT cases.edition_date, cab_color, count(trip_distance) AS exact_rows,
        sum(round(trip_distance * coalesce(co2_grams_per_mile, 300) / 1000, 6)) AS exact_co2_kg
    FROM cases
    LEFT JOIN editions
        ON editions.edition_date = cases.edition_date AND lower(vehicle_type) = cab_color || '_taxi'
    LEFT JOIN in_period USING (cab_color) GROUP BY ALL
)
SELECT edition_date, cab_color, count(trip_distance) AS source_trips, exact_matches, exact_rows,
    exact_co2_kg, fleet_gpm, default_gpm,
    sum(round(trip_distance * coalesce(fleet_gpm, default_gpm) / 1000, 6)) AS pattern_co2_kg
FROM cases JOIN by_exact USING (edition_date, cab_color) LEFT JOIN in_period USING (cab_color)
GROUP BY ALL"""


def co2_with_dated_factors(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly CO2 using the emission factor in effect on each trip's pickup date."""
    data = TripData(spark, source_dir, settings)
    trips = data.clean_in_period()
    return factor_studies.compute_totals_with_dated_factors(
        trips, data.editions(), settings
    )


CO2_WITH_DATED_FACTORS_SQL = f"""{STAGES_SQL}, {ACCEPTED_EDITIONS_SQL},
usable AS (
    SELECT cab_color AS fleet, edition_date, arg_max(co2_grams_per_mile, line_no) AS grams
    FROM editions JOIN fleets ON lower(vehicle_type) = cab_color || '_taxi'
    WHERE co2_grams_per_mile IS NOT NULL GROUP BY ALL
)
SELECT cab_color, date_trunc('month', pickup_datetime)::DATE AS month_start, edition_date,
    coalesce(grams, 300) AS co2_grams_per_mile, count(*) AS trips,
    sum(round(trip_distance * coalesce(grams, 300) / 1000, 6)) AS total_co2_kg
FROM in_period ASOF LEFT JOIN usable ON cab_color = fleet AND pickup_datetime >= edition_date
GROUP BY ALL"""


def speed_adjusted_co2(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare flat-factor and speed-adjusted CO2 by hour, since slow traffic burns more fuel."""
    data = TripData(spark, source_dir, settings)
    trips = data.clean_in_period()
    return factor_studies.compute_totals_with_speed_factors(
        trips, data.source.vehicles(), settings
    )


SPEED_ADJUSTED_CO2_SQL = f"""{STAGES_SQL},
rated AS (
    SELECT upper(cab_color) AS taxi_type, hour_of_day,
        round(trip_distance * coalesce(co2_grams_per_mile, 300) / 1000, 6) AS flat,
        least(greatest((avg_mph - 21.2) / (48.3 - 21.2), 0), 1) AS pace,
        if(avg_mph BETWEEN 1 AND 80 AND mpg_city > 0 AND mpg_highway > 0,
            ((1 - pace) / mpg_city + pace / mpg_highway) / (0.55 / mpg_city + 0.45 / mpg_highway),
            1) AS thirst
    FROM staging LEFT JOIN lookup ON lower(vehicle_type) = cab_color || '_taxi'
)
SELECT taxi_type, hour_of_day, count(*) AS trips, sum(flat) AS flat_co2_kg,
    sum(flat * thirst) AS adjusted_co2_kg,
    adjusted_co2_kg / nullif(flat_co2_kg, 0) AS adjustment_ratio
FROM rated GROUP BY taxi_type, hour_of_day"""
