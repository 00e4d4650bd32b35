"""Reporting job: generate CSV reports showing when each fleet's emissions are highest."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabcarbon.functions.clock import CALENDAR_PARTS
from cabcarbon.functions.emissions import trip_co2_rollup_aggs, sum_kg, trip_co2_aggs
from cabcarbon.functions.trips import fleet_order, pickup_month, taxi_type
from cabcarbon.jobs.findings import log_rows
from cabcarbon.operators import reports
from cabcarbon.operators.frames import empty_frame, fill_missing_fleets, stack
from cabcarbon.schemas import ENRICHED_TRIP_SCHEMA, MONTHLY_TOTAL_SCHEMA, Schema
from cabcarbon.session import parallel_map, materialize
from cabcarbon.sources.csv_reports import read_report, write_report
from cabcarbon.sources.store import Store

log = logging.getLogger(__name__)

LARGEST_TRIP = "largest_co2_trip"
BUCKETS = {f"buckets_{dimension}": dimension for dimension in CALENDAR_PARTS}
MONTHLY_TOTALS = "monthly_totals_co2_by_month"
YEARLY_TOTALS = "yearly_totals_co2_by_year"
CHART_SERIES = "monthly_co2_series"

YEARLY_TOTAL_SCHEMA: Schema = {
    "taxi_type": "string",
    "year": "int",
    "total_co2_kg": "double",
}

# The CO2 column of each of the six main reports, followed by their common row schema.
MAIN_REPORTS = {
    LARGEST_TRIP: "trip_co2_kgs",
    **dict.fromkeys(BUCKETS, "avg_co2"),
    MONTHLY_TOTALS: "total_co2_kg",
}
REPORT_LINE_SCHEMA: Schema = {
    "report": "string",
    "line_no": "int",
    "taxi_type": "string",
    "bucket": "int",
    "month_start": "date",
    "pickup_ts": "timestamp_ntz",
    "co2_kg": "double",
    "trips": "bigint",
}


class Report(NamedTuple):
    """A report's rows and their sort order within each fleet."""

    rows: DataFrame
    order: list[Column | str]


@dataclass(frozen=True)
class ReportSummary:
    written: list[str]
    extremes: list[Row]


def run_reports(store: Store) -> ReportSummary:
    """Write the reports and chart data, and log the buckets with the highest and lowest mean CO2.

    Trips are scanned twice: once for the highest-emission trip and once to pre-aggregate by month
    and calendar dimensions. That aggregate has at most one row per fleet and clock hour, and all
    other reports are derived from it.
    """
    trips = reports.reportable(
        read_latest_stage_trips(store, get_latest_stages(store)), store.settings
    )
    calendar_totals = materialize(
        trips.groupBy("taxi_type", pickup_month(), *CALENDAR_PARTS).agg(
            *trip_co2_aggs()
        )
    )
    bucket_means = materialize(
        reports.bucket_means(reports.bucket_totals(calendar_totals))
    )
    monthly_totals = calendar_totals.groupBy("taxi_type", "month_start").agg(
        *trip_co2_rollup_aggs()
    )

    reports_by_name = {LARGEST_TRIP: Report(reports.largest_trip(trips), [])}
    for name, dimension in BUCKETS.items():
        buckets = bucket_means.filter(F.col("dimension") == dimension).drop("dimension")
        reports_by_name[name] = Report(buckets, reports.order_by_mean_co2_desc())
    reports_by_name[MONTHLY_TOTALS] = Report(
        monthly_totals.select(*MONTHLY_TOTAL_SCHEMA), ["month_start"]
    )
    reports_by_name[YEARLY_TOTALS] = Report(
        reports.yearly_totals(monthly_totals), ["year"]
    )
    if not bucket_means.isEmpty():
        reports_by_name[CHART_SERIES] = Report(
            reports.monthly_series(monthly_totals, store.settings), ["month_start"]
        )

    with store.reports.rebuilding():
        written = publish_reports(store, reports_by_name)
    return ReportSummary(
        written, log_rows(log, "Bucket", reports.bucket_extremes(bucket_means))
    )


def publish_reports(store: Store, reports_by_name: Mapping[str, Report]) -> list[str]:
    """Write reports concurrently, sorted by fleet, and return the names of the non-empty ones."""

    def publish(name: str) -> bool:
        sort_order = [fleet_order(store.settings), *reports_by_name[name].order]
        return write_report(
            reports_by_name[name].rows, sort_order, store.reports.path, name
        )

    results = parallel_map(store.spark, publish, reports_by_name)
    return [name for name, was_written in zip(reports_by_name, results) if was_written]


def read_report_lines(store: Store, names: Iterable[str]) -> DataFrame:
    """Read the data rows of the given main reports into a single DataFrame."""
    common_schema = {
        column: REPORT_LINE_SCHEMA[column] for column in list(REPORT_LINE_SCHEMA)[2:]
    }

    def read_lines(name: str) -> DataFrame:
        co2_column = MAIN_REPORTS[name]
        lines = read_report(
            store.spark,
            store.reports.path,
            name,
            common_schema | {co2_column: "double"},
        )
        return lines.withColumns(
            {"report": F.lit(name), "co2_kg": F.col(co2_column)}
        ).drop(co2_column)

    return stack(
        [
            empty_frame(store.spark, REPORT_LINE_SCHEMA),
            *parallel_map(store.spark, read_lines, names),
        ]
    )


def get_latest_stages(store: Store) -> dict[str, str]:
    """Return the latest stage available for each fleet: ``enriched``, ``clean`` or ``none``."""
    stages = {}
    for fleet in store.settings.fleet_names:
        if store.enriched.stage.holds(fleet):
            stages[fleet] = "enriched"
        elif store.clean.stage.holds(fleet):
            stages[fleet] = "clean"
            log.warning(
                "The %s trips in %s have no CO2 yet; skipping them", fleet, store.path
            )
        else:
            stages[fleet] = "none"
            log.warning(
                "No %s trips are stored in %s; skipping them", fleet, store.path
            )
    return stages


def read_latest_stage_trips(store: Store, stages: Mapping[str, str]) -> DataFrame:
    """Read each fleet's trips from its given stage. CO2 is null for trips from the clean stage."""
    dfs = [empty_frame(store.spark, ENRICHED_TRIP_SCHEMA)]
    for stage, table in {"enriched": store.enriched, "clean": store.clean}.items():
        if fleets := [fleet for fleet in stages if stages[fleet] == stage]:
            dfs.append(table.read().filter(F.col("cab_color").isin(fleets)))
    return stack(dfs)


def summarize_report_sources(store: Store) -> DataFrame:
    """Return each fleet's source stage, row count, reportable trip count and total CO2."""
    stages = get_latest_stages(store)
    fleet_totals = (
        read_latest_stage_trips(store, stages)
        .groupBy("cab_color")
        .agg(
            F.count("*").alias("source_rows"),
            F.count("trip_co2_kgs").alias("reported_trips"),
            sum_kg().alias("total_co2_kg"),
        )
    )
    stage = F.coalesce(
        *[F.when(F.col("cab_color") == fleet, stages[fleet]) for fleet in stages]
    )
    return fill_missing_fleets(
        fleet_totals, store.settings, ["source_rows", "reported_trips"]
    ).select(
        taxi_type(),
        stage.alias("source_stage"),
        "source_rows",
        "reported_trips",
        "total_co2_kg",
    )
