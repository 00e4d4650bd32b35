"""Streaming jobs that maintain a small running aggregate and need no per-trip state."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.trips import pickup_year
from cabcarbon.operators import reports
from cabcarbon.operators.cleaning import is_invalid, is_valid, rule_violations
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.reissues import FILE_KEY
from cabcarbon.session import cached
from cabcarbon.sources.filesystem import FileSystem
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.landing import Delivery
from cabcarbon.sources.stage import StageNotReadyError
from cabcarbon.sources.store import Store
from cabcarbon.streaming.feed import TripFeed

# A file is flagged if its fraction of invalid records exceeds 1 / TOLERATED_ONE_IN.
TOLERATED_ONE_IN = 10


def track_largest_trips(
    feed: TripFeed, lookup: DataFrame | None, store_dir: str
) -> KeyedTable:
    """Maintain a table of the feed's highest-emitting trip per fleet and year.

    Duplicates do not affect the maximum, so no deduplication is needed.
    """
    settings = feed.settings
    keys = ["taxi_type", "pickup_year"]
    if lookup is None:
        lookup = Store(feed.spark, store_dir, settings).factors.read()

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        enriched_df = enrich(
            batch_df.filter(is_valid(settings.limits)), lookup, settings
        )
        trips = reports.reportable(enriched_df, settings).withColumn(
            "pickup_year", pickup_year()
        )
        return reports.largest_trip(trips, keys)

    def merge_aggs(candidates_df: DataFrame) -> DataFrame:
        column_mapping = {
            "pickup_ts": "pickup_datetime",
            "dropoff_ts": "dropoff_datetime",
        }
        return reports.largest_trip(
            candidates_df.withColumnsRenamed(column_mapping), keys
        )

    return _aggregate_stream(
        feed, f"{store_dir}/largest_trips", keys, aggregate_batch, merge_aggs
    )


def track_file_quality(feed: TripFeed, store_dir: str) -> KeyedTable:
    """Maintain row and violation counts per file, and flag files with too many invalid rows."""
    limits = feed.settings.limits
    metrics = {
        "n_rows": F.lit(True),
        **rule_violations(limits),
        "invalid_rows": is_invalid(limits),
    }

    def merge_aggs(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy(*FILE_KEY).agg(
            *[F.sum(name).alias(name) for name in metrics]
        )
        return totals_df.withColumn(
            "flagged", F.col("invalid_rows") * TOLERATED_ONE_IN > F.col("n_rows")
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        indicators = {
            name: F.when(condition, 1).otherwise(0)
            for name, condition in metrics.items()
        }
        return merge_aggs(batch_df.withColumns(indicators))

    return _aggregate_stream(
        feed, f"{store_dir}/file_quality", FILE_KEY, aggregate_batch, merge_aggs
    )


def _aggregate_stream(
    feed: TripFeed,
    path: str,
    keys: list[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_aggs: Callable[[DataFrame], DataFrame],
) -> KeyedTable:
    """Aggregate each micro-batch by key, merge with those keys' previous aggregates, and upsert."""
    table = KeyedTable(
        feed.spark, path, dict(aggregate_batch(feed.raw_trips([])).dtypes), keys
    )
    # Batch IDs serve as change numbers, so a second feed would overwrite the first feed's changes.
    if table.next_change_no() and not FileSystem(feed.spark, path).exists(
        feed.progress_in(path)
    ):
        raise StageNotReadyError(f"{path} follows another folder than {feed.path}")

    def upsert_batch(deliveries: list[Delivery], batch_id: int) -> None:
        with cached(aggregate_batch(feed.raw_trips(deliveries))) as batch_agg_df:
            previous_df = table.read(before=batch_id).join(
                batch_agg_df, keys, "left_semi"
            )
            table.upsert(merge_aggs(previous_df.unionByName(batch_agg_df)), batch_id)

    feed.run(upsert_batch, path)
    return table
