"""Trip data for each pipeline stage, read from the store if available or computed from source."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.trips import is_pickup_in_period
from cabcarbon.operators import reports
from cabcarbon.operators.cleaning import clean
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.factors import accepted_editions
from cabcarbon.sources.source_folder import SourceFolder
from cabcarbon.sources.store import Store


class TripData:
    """Provide the input DataFrames for a query.

    When ``Settings.store_dir`` is set, up-to-date stages are read from that store, so the
    deduplication shuffle runs once rather than for every query.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.source = SourceFolder(spark, source_dir, settings)
        self.settings = settings
        self._uses_store = settings.store_dir is not None

    @cached_property
    def store(self) -> Store:
        self._uses_store = True
        return Store.open(self.source.spark, self.settings)

    def factors(self) -> DataFrame:
        return (
            self.store.factors.read() if self._has("factors") else self.source.factors()
        )

    def editions(self) -> DataFrame:
        """Return the parsed rows of the accepted emission factor editions."""
        return accepted_editions(self.source.factor_editions())

    def raw(self) -> DataFrame:
        return self.store.current_raw() if self._has("raw") else self.source.raw_trips()

    def clean(self, by_month: bool = False) -> DataFrame:
        if self._has("clean"):
            return self.store.clean.read()
        return clean(self.raw(), self.settings.limits, by_month)

    def clean_in_period(self) -> DataFrame:
        return self.clean().filter(is_pickup_in_period(self.settings.period))

    def enriched(self, by_month: bool = False) -> DataFrame:
        if self._has("enriched"):
            return self.store.enriched.read()
        return enrich(self.clean(by_month), self.factors(), self.settings)

    def reportable(self) -> DataFrame:
        return reports.reportable(self.enriched(), self.settings)

    def monthly_totals(self) -> DataFrame:
        return reports.monthly_totals(self.reportable())

    def stored(self, *stages: str) -> Store:
        """Materialize the given stages for a downstream job and return the store.

        A missing or stale stage is computed directly, without writing its upstream stages.
        """
        for name in stages:
            table = getattr(self.store, name)
            if table.stage.is_current():
                continue
            compute = getattr(self, name)
            table.replace(
                compute(by_month=True) if name in ("clean", "enriched") else compute()
            )
        return self.store

    def _has(self, stage: str) -> bool:
        return self._uses_store and getattr(self.store, stage).stage.is_current()


TRIP_KEY_SQL = """cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pu_location_id, do_location_id, total_amount"""

SECONDS_SQL = """date_diff(
    'second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime))"""

IS_VALID_SQL = f"""coalesce(passenger_count <> 0 AND trip_distance > 0 AND trip_distance <= 100
    AND {SECONDS_SQL} <= 86400, false)"""

IN_PERIOD_SQL = "year(pickup_datetime) BETWEEN 2015 AND 2024"

_CONVERTED_SQL = """round_even(passenger_count, 0)::INTEGER AS passenger_count, trip_distance,
    pulocationid AS pu_location_id, dolocationid AS do_location_id,
    payment_type::INTEGER AS payment_type, total_amount, file_id"""

_FEATURES_SQL = """CASE WHEN dropoff_datetime > pickup_datetime THEN trip_distance
        / ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 / 3600) END AS avg_mph,
    hour(pickup_datetime)::INTEGER AS hour_of_day,
    dayofweek(pickup_datetime)::INTEGER AS day_of_week,
    weekofyear(pickup_datetime)::INTEGER AS week_of_year,
    month(pickup_datetime)::INTEGER AS month_of_year"""

# CTEs that depend only on the source tables.
SOURCES_SQL = f"""
fleets(cab_color, taxi_type) AS (VALUES ('yellow', 'YELLOW'), ('green', 'GREEN')),
days AS (
    SELECT range::DATE AS pickup_day
    FROM range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
),
delivered AS (
    SELECT 'yellow' AS cab_color, tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime, {_CONVERTED_SQL}
    FROM yellow_tripdata
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, {_CONVERTED_SQL}
    FROM green_tripdata
)"""

# CTEs for the derived stages. These require tables named raw and lookup.
DERIVED_SQL = f"""
clean AS (SELECT DISTINCT {TRIP_KEY_SQL} FROM raw WHERE {IS_VALID_SQL}),
in_period AS (SELECT * FROM clean WHERE {IN_PERIOD_SQL}),
exact_factors AS (
    SELECT cab_color, coalesce(co2_grams_per_mile, 300) AS grams
    FROM fleets LEFT JOIN lookup ON lower(vehicle_type) = cab_color || '_taxi'
),
pattern_factors AS (
    SELECT cab_color, coalesce(
        (SELECT avg(co2_grams_per_mile) FROM lookup WHERE contains(lower(vehicle_type), cab_color)),
        (SELECT avg(co2_grams_per_mile) FROM lookup)) AS grams
    FROM fleets
),
enriched AS (
    SELECT {TRIP_KEY_SQL}, round(trip_distance * grams / 1000, 6) AS trip_co2_kgs, {_FEATURES_SQL}
    FROM in_period JOIN exact_factors USING (cab_color)
),
staging AS (
    SELECT {TRIP_KEY_SQL}, round(trip_distance * grams / 1000, 6) AS trip_co2_kgs, {_FEATURES_SQL}
    FROM in_period JOIN pattern_factors USING (cab_color)
),
trips AS (
    SELECT *, upper(cab_color) AS taxi_type, year(pickup_datetime)::INTEGER AS pickup_year,
        date_trunc('month', pickup_datetime)::DATE AS month_start,
        pickup_datetime::DATE AS pickup_day
    FROM enriched
)"""

# WITH clause shared by most queries: builds all stages from the source files and active lookup.
STAGES_SQL = f"""WITH RECURSIVE {SOURCES_SQL},
raw AS (SELECT * FROM delivered),
lookup AS (SELECT * FROM vehicle_emissions),{DERIVED_SQL}"""

REISSUED_SQL = f"""
reissued AS (
    SELECT 'yellow' AS cab_color, tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime, {_CONVERTED_SQL}, revision
    FROM yellow_reissued
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, {_CONVERTED_SQL}, revision
    FROM green_reissued
)"""

ACCEPTED_EDITIONS_SQL = r"""
editions AS (
    SELECT edition_date, line_no, nullif(vehicle_type, '') AS vehicle_type,
        try_cast(trim(co2_grams_per_mile, ' ') AS DOUBLE) AS co2_grams_per_mile
    FROM factor_editions
    WHERE edition_date NOT IN (
        SELECT edition_date FROM factor_editions
        WHERE NOT regexp_full_match(
            co2_grams_per_mile, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)? *')
    )
)"""
