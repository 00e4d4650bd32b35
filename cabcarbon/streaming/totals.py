"""Running totals of trips and CO2. Late trips count toward their event-time month or bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.emissions import co2_per_trip, trip_co2_rollup_aggs
from cabcarbon.operators import reports
from cabcarbon.operators.frames import stack
from cabcarbon.schemas import Schema
from cabcarbon.sources.additions import Additions
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.streaming.feed import TripFeed
from cabcarbon.streaming.ingest import sync_with_enriched_trips

TOTALS_SCHEMA: Schema = {"trips": "bigint", "total_co2_kg": "double"}


def track_monthly_totals(
    feed: TripFeed, lookup: DataFrame | None, store_dir: str
) -> KeyedTable:
    """Maintain a table of trip counts and total CO2 per fleet and month."""
    keys = {"taxi_type": "string", "month_start": "date"}
    table = KeyedTable(
        feed.spark, f"{store_dir}/monthly_totals", keys | TOTALS_SCHEMA, keys
    )

    def compute_changes(additions: Additions, change_no: int) -> DataFrame:
        trips = reports.reportable(additions.new_trips(), feed.settings)
        return _updated_totals(table, change_no, reports.monthly_totals(trips))

    return sync_with_enriched_trips(feed, lookup, store_dir, table, compute_changes)


def track_bucket_means(
    feed: TripFeed, lookup: DataFrame | None, store_dir: str
) -> KeyedTable:
    """Maintain a table of mean CO2 per trip by hour, weekday, week and month of the year.

    Totals are stored alongside the mean, so trips are weighted equally across batches.
    """
    keys = {"taxi_type": "string", "dimension": "string", "bucket": "int"}
    schema = keys | {"avg_co2": "double"} | TOTALS_SCHEMA
    table = KeyedTable(feed.spark, f"{store_dir}/bucket_means", schema, keys)

    def compute_changes(additions: Additions, change_no: int) -> DataFrame:
        cells_df = reports.calendar_cells(
            reports.reportable(additions.new_trips(), feed.settings)
        )
        totals_df = _updated_totals(table, change_no, reports.bucket_totals(cells_df))
        return totals_df.select("*", co2_per_trip())

    return sync_with_enriched_trips(feed, lookup, store_dir, table, compute_changes)


def _updated_totals(
    table: KeyedTable, change_no: int, increments_df: DataFrame
) -> DataFrame:
    """Return new totals for affected keys, using the prior snapshot so replays are idempotent."""
    previous_df = table.read(before=change_no).select(*increments_df.columns)
    return (
        stack([previous_df, increments_df.withColumn("changed", F.lit(True))])
        .groupBy(*table.keys)
        .agg(*trip_co2_rollup_aggs(), F.max("changed").alias("changed"))
        .filter("changed")
    )
