"""Cleaning job: store deduplicated valid trips, verify them and quarantine rejects for audit."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from cabcarbon.functions.trips import is_pickup_in_period
from cabcarbon.jobs.findings import log_rows
from cabcarbon.operators.checks import check_cleaning, stage_counts
from cabcarbon.operators.cleaning import clean, rejected_records
from cabcarbon.session import parallel_map, run_concurrently
from cabcarbon.sources.store import StageTable, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningSummary:
    raw_rows: dict[str, int]
    clean_rows: dict[str, int]
    checks: list[Row]

    @property
    def passed(self) -> dict[str, bool]:
        """Whether each fleet passed all data quality checks."""
        return {check.cab_color: check.all_passed for check in self.checks}


def run_cleaning(store: Store) -> CleaningSummary:
    """Overwrite the clean table, then run the five data quality checks on the written data."""
    raw = store.current_raw()
    store.clean.replace(clean(raw, store.settings.limits, by_month=True))

    counts = stage_counts(
        {"raw_rows": raw, "clean_rows": store.clean.read()}, store.settings
    )
    fleet_counts, checks = run_concurrently(
        store.spark,
        lambda: log_rows(log, "Cleaned", counts),
        lambda: log_rows(log, "Check", verify_clean_trips(store)),
    )
    summary = CleaningSummary(
        raw_rows={row.cab_color: row.raw_rows for row in fleet_counts},
        clean_rows={row.cab_color: row.clean_rows for row in fleet_counts},
        checks=checks,
    )
    for fleet, passed in summary.passed.items():
        level, status = (
            (logging.INFO, "passed") if passed else (logging.ERROR, "FAILED")
        )
        log.log(level, "The clean %s trips %s their checks", fleet, status)
    return summary


def verify_clean_trips(store: Store) -> DataFrame:
    """Return the results of the five data quality checks on the clean table.

    The duplicate check shuffles a hash of every trip, so results are stored and reused until the
    trips change.
    """
    if not store.checks.stage.is_current():
        store.checks.replace(check_cleaning(store.clean.read(), store.settings))
    return store.checks.read()


def run_quarantine(store: Store) -> None:
    """Split raw trips into an accepted table and a quarantine table partitioned by reason."""
    settings = store.settings
    raw = store.current_raw()
    accepted = clean(raw, settings.limits).filter(is_pickup_in_period(settings.period))
    rejected = rejected_records(raw, settings).hint("rebalance", "reason")
    writes = [(store.accepted, accepted), (store.quarantine, rejected)]
    parallel_map(store.spark, lambda write: StageTable.replace(*write), writes)
    log_rows(log, "Quarantined", store.quarantine.read().groupBy("reason").count())
