"""Reissue job: apply corrected files and recompute only the affected months."""

import logging
from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.emissions import CO2_DECIMALS
from cabcarbon.functions.numeric import round_half_away
from cabcarbon.operators import reports
from cabcarbon.operators.cleaning import clean, is_valid
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.frames import stack
from cabcarbon.operators.joins import join_lookup, prune_by_join_key
from cabcarbon.operators.reissues import (
    FILE_KEY,
    VERSION_KEY,
    newer_revisions,
    replace_files,
)
from cabcarbon.session import materialize
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.store import StageTable, Store
from cabcarbon.sources.tables import (
    FleetMonth,
    in_months,
    count_rows_by_month,
    with_month,
)

log = logging.getLogger(__name__)

JOB = "reissue"


def apply_reissues(store: Store, reissued: DataFrame) -> set[FleetMonth]:
    """Replace each reissued file's stored records with its latest revision.

    Months containing old or new trips from those files are rebuilt from all files, since another
    file may contain the same trip. The clean, enriched and monthly totals tables are each updated
    if they exist. The revisions are recorded last, so a rerun repeats the work after an
    interruption and is a no-op after a successful run.

    Returns:
        The months that were rebuilt.
    """
    new_revisions = materialize(
        newer_revisions(reissued, store.later_files.table.read())
    )
    derived_stages = [
        store.monthly_totals.stage,
        store.enriched.stage,
        store.clean.stage,
    ]
    existing_stages = [stage for stage in derived_stages if stage.exists()]
    if new_revisions.isEmpty() and all(
        stage.is_finished() for stage in existing_stages
    ):
        log.info("No file has a revision that is not applied yet")
        return set()

    raw = store.current_raw()
    reissued = with_month(reissued)
    file_keys = new_revisions.select(*FILE_KEY)
    old_records = join_lookup(
        prune_by_join_key(raw, file_keys, "file_id"), file_keys, FILE_KEY, "left_semi"
    )
    new_records = join_lookup(reissued, new_revisions, VERSION_KEY, "left_semi")
    affected_records = stack([old_records, new_records]).filter(
        is_valid(store.settings.limits)
    )
    months = set(count_rows_by_month(affected_records))
    with ExitStack() as updates:
        for stage in [*existing_stages, store.later_files.stage]:
            updates.enter_context(stage.updating(JOB))
        _rebuild_months(store, replace_files(raw, reissued, new_revisions), months)
        store.later_files.table.replace_partitions(
            new_records.hint("rebalance", *FILE_KEY)
        )
    log.info("Rebuilt %d months for reissued files", len(months))
    return months


def _rebuild_months(store: Store, raw: DataFrame, months: set[FleetMonth]) -> None:
    settings = store.settings
    lookup = store.factors.read()
    records = raw.filter(in_months(months))
    empty_months = (
        months - count_rows_by_month(records.filter(is_valid(settings.limits))).keys()
    )

    def write_and_reload(stage_table: StageTable, trips: DataFrame) -> DataFrame:
        """Write the trips and read them back for the next stage, if this stage exists."""
        if not stage_table.stage.exists():
            return trips
        stage_table.table.replace_partitions(trips)
        stage_table.table.empty_months(empty_months)
        return stage_table.table.read_months(months).select(*stage_table.columns)

    clean_trips = write_and_reload(
        store.clean, clean(records, settings.limits, by_month=True)
    )
    enriched_trips = write_and_reload(
        store.enriched, enrich(clean_trips, lookup, settings)
    )
    if store.monthly_totals.stage.exists():
        totals = reports.monthly_totals(reports.reportable(enriched_trips, settings))
        upsert_totals(store.monthly_totals.table, totals, months)


def upsert_totals(
    table: KeyedTable, totals: DataFrame, months: Collection[FleetMonth]
) -> None:
    """Insert, update and delete stored totals so that the given months match ``totals``."""
    existing_totals = table.read().withColumn("cab_color", F.lower("taxi_type"))
    diff = compare_totals(existing_totals.filter(in_months(months)), totals)
    change_kind = F.col("change_kind")
    changes = diff.filter(change_kind != "unchanged").withColumns(
        {"total_co2_kg": F.col("new_co2_kg"), "deleted": change_kind == "deleted"}
    )
    table.upsert(changes, table.next_change_no())


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of the monthly totals, labeling each month with its ``change_kind``."""
    join_keys = ["taxi_type", "month_start"]
    old_co2 = F.col("old_co2_kg")
    new_co2 = F.col("new_co2_kg")
    is_unchanged = round_half_away(old_co2, CO2_DECIMALS) == round_half_away(
        new_co2, CO2_DECIMALS
    )
    change_kind = (
        F.when(old_co2.isNull(), "inserted")
        .when(new_co2.isNull(), "deleted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        before.select(*join_keys, F.col("total_co2_kg").alias("old_co2_kg"))
        .join(
            after.select(*join_keys, F.col("total_co2_kg").alias("new_co2_kg")),
            join_keys,
            "full",
        )
        .withColumn("change_kind", change_kind)
    )
