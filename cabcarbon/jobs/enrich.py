"""Enrichment job: store clean trips with their CO2, as a full refresh or incrementally by month."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabcarbon.functions.emissions import sum_kg
from cabcarbon.jobs.findings import log_all_findings, log_rows
from cabcarbon.operators import checks
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.factors import FactorPolicy, with_factor
from cabcarbon.sources.store import Store
from cabcarbon.sources.tables import FleetMonth

log = logging.getLogger(__name__)

MONTH_KEY = list(FleetMonth._fields)


@dataclass(frozen=True)
class EnrichmentSummary:
    source_rows: dict[FleetMonth, int]
    clean_rows: dict[str, int]
    enriched_rows: dict[str, int]


def run_enrichment(store: Store) -> EnrichmentSummary:
    """Overwrite the enriched table, using each fleet's own entry in the factor lookup.

    Clean trips are already partitioned by month, so this is a single pass with no shuffle.
    """
    settings = store.settings
    store.enriched.replace(
        enrich(clean_in_period(store), store.factors.read(), settings)
    )

    stages = {"clean_rows": store.clean.read(), "enriched_rows": store.enriched.read()}
    month_counts, fleet_counts = log_all_findings(
        log,
        {
            "Read": _count_source_rows(store),
            "Enriched": checks.stage_counts(stages, settings),
        },
    )
    summary = EnrichmentSummary(
        source_rows={
            FleetMonth(row.cab_color, row.month_start): row.source_rows
            for row in month_counts
        },
        clean_rows={row.cab_color: row.clean_rows for row in fleet_counts},
        enriched_rows={row.cab_color: row.enriched_rows for row in fleet_counts},
    )
    for fleet, enriched_count in summary.enriched_rows.items():
        source_count = sum(
            row.source_rows for row in month_counts if row.cab_color == fleet
        )
        if enriched_count != source_count:
            log.warning(
                "%d %s trips became %d: the lookup repeats their type",
                source_count,
                fleet,
                enriched_count,
            )
    return summary


def run_staging(store: Store) -> list[Row]:
    """Overwrite the staging table using mean factors, and return its not-null check results."""
    settings = store.settings
    trips = enrich(
        clean_in_period(store), store.factors.read(), settings, FactorPolicy.PATTERN
    )
    store.staging.replace(trips)

    results = log_rows(
        log, "Check", checks.check_not_null(store.staging.read(), settings)
    )
    for failure in (result for result in results if not result.passed):
        log.error(
            "Staging %s trips have a null %s", failure.cab_color, failure.column_name
        )
    return results


def enrich_unfinished_months(
    store: Store, before: date | None = None
) -> set[FleetMonth]:
    """Enrich missing or incomplete month partitions, leaving the others untouched.

    A month is complete when its row count matches the count expected from its clean trips and the
    lookup. Progress is derived from the table itself, so the job can resume after any failure. If
    the clean trips, lookup or settings have changed since the last run, all months are rebuilt.

    Args:
        store: The store containing the clean trips and the factor lookup.
        before: Exclusive cutoff on the month start, used to split a long backfill across runs.

    Returns:
        The months written by this run.
    """
    lookup = store.factors.read()
    enriched = store.enriched
    if enriched.stage.exists() and not enriched.stage.has_same_inputs():
        log.warning("The stored enriched trips are outdated; starting again")
        enriched.table.empty()

    expected = with_factor(_count_source_rows(store), lookup, store.settings).groupBy(
        *MONTH_KEY
    )
    progress = (
        expected.agg(F.sum("source_rows").alias("expected_rows"))
        .join(_summarize_written_rows(store), MONTH_KEY, "left")
        .select(
            *MONTH_KEY,
            F.equal_null("expected_rows", "written_rows").alias("complete"),
            "run_no"
        )
        .collect()
    )
    incomplete_months = {FleetMonth(*row[:2]) for row in progress if not row.complete}
    months_to_write = {
        month
        for month in incomplete_months
        if before is None or month.month_start < before
    }
    # A run with no months to write leaves no rows, so the stage marker also tracks the run count.
    run_no = 1 + max(
        [enriched.stage.note("runs") or 0, *(row.run_no or 0 for row in progress)]
    )
    log.info(
        "Run %d: %d of %d months are to be written",
        run_no,
        len(months_to_write),
        len(progress),
    )

    if incomplete_months:
        enriched.stage.begin("enrichment by month", runs=run_no)
    if months_to_write:
        trips = enrich(
            store.clean.table.read_months(months_to_write), lookup, store.settings
        )
        enriched.table.replace_partitions(trips.withColumn("run_no", F.lit(run_no)))
    if months_to_write == incomplete_months and not enriched.stage.is_finished():
        enriched.stage.finish()
    return months_to_write


def reconcile_months(store: Store) -> DataFrame:
    """Return source and written row counts, CO2 and run number for each month with clean trips."""
    return (
        _count_source_rows(store)
        .join(_summarize_written_rows(store), MONTH_KEY, "left")
        .fillna(0, ["written_rows"])
        .withColumnRenamed("run_no", "written_by_run")
    )


def clean_in_period(store: Store) -> DataFrame:
    """Read the clean trips in the configured period, pruning the partitions of other years."""
    period = store.settings.period
    store.clean.stage.require_finished()
    in_period = F.col("pickup_year").between(period.first_year, period.last_year)
    return store.clean.table.read().filter(in_period)


def _count_source_rows(store: Store) -> DataFrame:
    return (
        clean_in_period(store)
        .groupBy(*MONTH_KEY)
        .agg(F.count("*").alias("source_rows"))
    )


def _summarize_written_rows(store: Store) -> DataFrame:
    trips_by_month = store.enriched.table.read().groupBy(*MONTH_KEY)
    return trips_by_month.agg(
        F.count("*").alias("written_rows"),
        sum_kg().alias("total_co2_kg"),
        F.coalesce(F.max("run_no"), F.lit(1)).alias("run_no"),
    )
