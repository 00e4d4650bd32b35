"""Tables persisted between job runs, and the dependencies between them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.operators.reissues import latest_revisions, replace_files
from cabcarbon.schemas import (
    CLEAN_TRIP_SCHEMA,
    CLEANING_CHECK_SCHEMA,
    EDITION_LINE_SCHEMA,
    ENRICHED_TRIP_SCHEMA,
    FACTOR_SCHEMA,
    LOADED_TRIP_SCHEMA,
    MONTHLY_TOTAL_SCHEMA,
    RAW_TRIP_SCHEMA,
    Schema,
)
from cabcarbon.session import materialize, new_scratch_path
from cabcarbon.sources.filesystem import FileSystem
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.stage import Stage
from cabcarbon.sources.tables import MonthlyTable, RecordTable, Table

AnyTable = TypeVar("AnyTable", Table, RecordTable, MonthlyTable, KeyedTable)

MONTHLY_SKETCH_SCHEMA: Schema = {
    "cab_color": "string",
    "month_start": "date",
    "trips": "bigint",
    "sketch": "binary",
}


@dataclass(frozen=True)
class StageTable(Generic[AnyTable]):
    """A table paired with the stage marker that tracks its completeness and freshness.

    ``read`` returns the ``columns`` used downstream. The underlying ``table`` may also have
    partition columns and audit columns that identify the run that wrote each row.
    """

    table: AnyTable
    stage: Stage
    columns: Sequence[str]

    def read(self) -> DataFrame:
        self.stage.require_finished()
        return self.table.read().selectExpr(*self.columns)

    def replace(self, df: DataFrame, fleets: Sequence[str] | None = None) -> None:
        """Overwrite the table and mark it complete for the given fleets (all fleets by default)."""
        with self.stage.rebuilding(fleets):
            self.table.replace(df)


class Store:
    """All pipeline tables under one root directory.

    The main flow is ``raw`` -> ``clean`` -> ``enriched`` -> ``reports``. Files that arrive or are
    corrected after the initial load are stored in ``later_files`` and supersede their originals.
    Streamed raw trips record their micro-batch in ``batch``. Appended clean and enriched trips
    record the stage version in ``added_in``.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.settings = settings
        self._storage = FileSystem(spark, self.path)
        limits, period = settings.limits, settings.period
        clean_recipe = f"{limits.max_miles:g} miles, {limits.max_seconds} seconds"
        enrich_recipe = (
            f"{period.start} to {period.end}, {settings.default_grams_per_mile:g} grams"
        )

        self.factors = self._plain("emission_factors", FACTOR_SCHEMA)
        self.editions = Table(
            spark, self._at("factor_editions"), EDITION_LINE_SCHEMA, ["edition_date"]
        )
        self.raw = self._records(
            "raw_trips",
            LOADED_TRIP_SCHEMA | {"batch": "string"},
            ["cab_color", "batch"],
        )
        self.later_files = self._records(
            "later_files",
            LOADED_TRIP_SCHEMA | {"revision": "bigint"},
            ["cab_color", "file_id"],
        )

        raw_tables = [self.raw, self.later_files]
        self.clean = self._monthly(
            "clean_trips",
            CLEAN_TRIP_SCHEMA,
            raw_tables,
            clean_recipe,
            first_delivery="int",
            added_in="string",
        )
        check_deps = [*raw_tables, self.clean]
        self.checks = self._plain(
            "cleaning_checks", CLEANING_CHECK_SCHEMA, [], check_deps, clean_recipe
        )

        full_recipe = f"{clean_recipe}, {enrich_recipe}"
        self.accepted = self._plain(
            "accepted_trips", CLEAN_TRIP_SCHEMA, [], raw_tables, full_recipe
        )
        self.quarantine = self._plain(
            "quarantined_trips",
            RAW_TRIP_SCHEMA | {"reason": "string"},
            ["reason"],
            raw_tables,
            full_recipe,
        )

        enrich_deps = [*check_deps, self.factors]
        self.staging = self._monthly(
            "staging_trips", ENRICHED_TRIP_SCHEMA, enrich_deps, full_recipe
        )
        self.enriched = self._monthly(
            "enriched_trips",
            ENRICHED_TRIP_SCHEMA,
            enrich_deps,
            full_recipe,
            run_no="int",
            added_in="string",
        )

        report_deps = [*enrich_deps, self.enriched]
        self.reports = self._stage("reports", report_deps, full_recipe)
        self.co2_sketches = self._plain(
            "co2_sketches", MONTHLY_SKETCH_SCHEMA, [], report_deps, full_recipe
        )
        self.route_sketches = self._plain(
            "route_sketches", MONTHLY_SKETCH_SCHEMA, [], report_deps, full_recipe
        )
        self.monthly_totals = StageTable(
            KeyedTable(
                spark,
                self._at("published_totals"),
                MONTHLY_TOTAL_SCHEMA,
                ["taxi_type", "month_start"],
            ),
            self._stage("published_totals", report_deps, full_recipe),
            list(MONTHLY_TOTAL_SCHEMA),
        )

    @classmethod
    def open(cls, spark: SparkSession, settings: Settings = DEFAULTS) -> "Store":
        """Open the configured store, or a new one in the shared scratch directory if none is set."""
        return cls(
            spark, settings.store_dir or new_scratch_path(spark, "store"), settings
        )

    def current_raw(self) -> DataFrame:
        """Return raw trips, with late files added and reissued files replacing their originals."""
        raw_df = self.raw.read()
        if not self.later_files.stage.exists():
            return raw_df
        late_df = self.later_files.table.read()
        return replace_files(raw_df, late_df, materialize(latest_revisions(late_df)))

    def _at(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _stage(self, name: str, upstream: Sequence[StageTable], recipe: str) -> Stage:
        stages = [table.stage for table in upstream]
        return Stage(
            self._storage, self._at(name), self.settings.fleet_names, stages, recipe
        )

    def _plain(
        self,
        name: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        upstream: Sequence[StageTable] = (),
        recipe: str = "",
    ) -> StageTable[Table]:
        table = Table(self.spark, self._at(name), schema, partition_by)
        return StageTable(table, self._stage(name, upstream, recipe), list(schema))

    def _records(
        self, name: str, schema: Schema, partition_by: Sequence[str]
    ) -> StageTable[RecordTable]:
        table = RecordTable(self.spark, self._at(name), schema, partition_by)
        return StageTable(table, self._stage(name, (), ""), list(table.schema))

    def _monthly(
        self,
        name: str,
        schema: Schema,
        upstream: Sequence[StageTable],
        recipe: str,
        **audit_columns: str,
    ) -> StageTable[MonthlyTable]:
        table = MonthlyTable(self.spark, self._at(name), schema | audit_columns)
        return StageTable(table, self._stage(name, upstream, recipe), list(schema))
