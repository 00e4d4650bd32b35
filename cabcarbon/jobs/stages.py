"""Orchestrate the load, clean, enrich and report stages as a resumable pipeline."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.emissions import sum_kg
from cabcarbon.functions.trips import pickup_month
from cabcarbon.jobs.clean import run_cleaning, verify_clean_trips
from cabcarbon.jobs.enrich import clean_in_period, run_enrichment
from cabcarbon.jobs.load import TripSource, run_load
from cabcarbon.jobs.report import MONTHLY_TOTALS, read_report_lines, run_reports
from cabcarbon.operators.checks import stage_counts
from cabcarbon.operators.frames import stack
from cabcarbon.session import materialize
from cabcarbon.sources.store import Store

log = logging.getLogger(__name__)

STAGES = ("load", "clean", "enrich", "report")


def run_stages(
    source: TripSource, store: Store, until: str = "report", refresh: bool = False
) -> list[str]:
    """Run the stages up to and including ``until``, each reading the previous stage's output.

    A stage is skipped if it is complete and nothing upstream has changed, so repeating the call
    resumes an interrupted run. Source changes are not detected; pass ``refresh`` to reload.

    Returns:
        The names of the stages that were run.
    """
    steps = {
        "load": (
            [store.factors.stage, store.raw.stage],
            lambda: run_load(source, store),
        ),
        "clean": ([store.clean.stage], lambda: run_cleaning(store)),
        "enrich": ([store.enriched.stage], lambda: run_enrichment(store)),
        "report": ([store.reports], lambda: run_reports(store)),
    }
    executed_stages = []
    for name in STAGES[: STAGES.index(until) + 1]:
        outputs, run = steps[name]
        if not refresh and all(output.is_current() for output in outputs):
            log.info("Stage %s is up to date", name)
            continue
        log.info("Running stage %s", name)
        run()
        executed_stages.append(name)
    return executed_stages


def refresh_store(source: TripSource, store: Store) -> DataFrame:
    """Run a full refresh of all stages, equivalent to building a new store from the source.

    Returns:
        The previous clean trip count and the new row counts and CO2 per fleet and pickup month.
    """

    def aggregate_by_month(
        trips: DataFrame, count_column: str, *extra_aggs: Column
    ) -> DataFrame:
        return trips.groupBy("cab_color", pickup_month()).agg(
            F.count("*").alias(count_column), *extra_aggs
        )

    previous_counts = materialize(
        aggregate_by_month(store.clean.table.read(), "clean_before")
    )
    run_stages(source, store, refresh=True)
    counts = stack(
        [
            previous_counts,
            aggregate_by_month(store.current_raw(), "raw_rows"),
            aggregate_by_month(store.clean.read(), "clean_rows"),
            aggregate_by_month(
                store.enriched.read(), "enriched_rows", sum_kg().alias("total_co2_kg")
            ),
        ]
    )
    metric_aggs = [F.zeroifnull(F.max(name)).alias(name) for name in counts.columns[2:]]
    return counts.groupBy("cab_color", "month_start").agg(*metric_aggs)


def reconcile_stages(store: Store) -> DataFrame:
    """Return one row per fleet reconciling its trips from the load through the monthly report.

    ``in_period_rows`` and ``enriched_rows`` differ only if the lookup has duplicate entries for
    the fleet's vehicle type.
    """
    store.reports.require_finished()
    enriched = store.enriched.read()
    stages = {
        "raw_rows": store.current_raw(),
        "clean_rows": store.clean.read(),
        "in_period_rows": clean_in_period(store),
        "enriched_rows": enriched,
    }
    checks_by_fleet = verify_clean_trips(store).groupBy("cab_color")
    check_results = checks_by_fleet.agg(F.bool_and("passed").alias("checks_passed"))
    report_lines = read_report_lines(
        store, [] if enriched.isEmpty() else [MONTHLY_TOTALS]
    )
    lines_by_fleet = report_lines.groupBy(F.lower("taxi_type").alias("cab_color"))
    totals = lines_by_fleet.agg(sum_kg("co2_kg").alias("total_co2_kg"))
    return (
        stage_counts(stages, store.settings)
        .join(F.broadcast(check_results), "cab_color")
        .join(F.broadcast(totals), "cab_color", "left")
        .select(
            "cab_color",
            F.lit(store.factors.read().count()).cast("bigint").alias("lookup_rows"),
            *stages,
            "checks_passed",
            F.zeroifnull("total_co2_kg").alias("total_co2_kg"),
        )
    )
