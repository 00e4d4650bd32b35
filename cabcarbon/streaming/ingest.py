"""Streaming ingestion into a store, and incremental sync of tables derived from enriched trips."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.jobs.enrich import clean_in_period
from cabcarbon.jobs.merge import extending_stages, exclude_reissued_files
from cabcarbon.operators.cleaning import clean
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.frames import empty_frame, values_frame
from cabcarbon.schemas import FACTOR_SCHEMA, LOADED_TRIP_SCHEMA
from cabcarbon.sizing import batches_by_rows, bounded_tasks
from cabcarbon.sources.additions import Additions
from cabcarbon.sources.filesystem import FileSystem
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.landing import Delivery, file_id
from cabcarbon.sources.stage import StageNotReadyError, appends_between
from cabcarbon.sources.store import StageTable, Store
from cabcarbon.sources.tables import LOAD_BATCH
from cabcarbon.streaming.feed import TripFeed


def load_arriving_trips(
    feed: TripFeed,
    store_dir: str,
    after_batch: Callable[[Store], None] = lambda store: None,
) -> StageTable:
    """Append incoming records to a store's raw trips, skipping files ingested by the batch load.

    Each micro-batch overwrites its own partition, so replays are idempotent. The clean and enriched
    tables are also appended to if they are current. A duplicate can arrive years after its
    original, so trips are deduplicated against those tables and the stream is stateless.
    ``after_batch`` is also called once at startup.
    """
    store = Store(feed.spark, store_dir, feed.settings)
    job = f"stream {feed.name}"
    raw = store.raw

    def write_batch(deliveries: list[Delivery], batch_id: int) -> None:
        if not (deliveries := _pending_deliveries(store, deliveries)):
            return
        # Re-reading the source files is much cheaper than caching their records.
        batch_df = feed.raw_trips(deliveries)
        with ExitStack() as exit_stack:
            if store.clean.stage.can_be_updated_by(job):
                non_reissued_df = exclude_reissued_files(store, batch_df)
                exit_stack.enter_context(extending_stages(store, non_reissued_df, job))
            with raw.stage.updating(job):
                raw.table.replace_partitions(
                    batch_df.withColumn("batch", F.lit(f"{feed.name}-{batch_id}"))
                )
        after_batch(store)

    if not raw.stage.exists():
        if store.clean.stage.exists():
            raise StageNotReadyError(
                f"{store.path} has trips without raw records; load it first"
            )
        raw.replace(empty_frame(feed.spark, LOADED_TRIP_SCHEMA))
    stages = [raw.stage, store.clean.stage, store.enriched.stage]
    # An interrupted batch must complete before anything reads its stages.
    if not any(
        stage.note("job") == job and stage.can_be_updated_by(job) for stage in stages
    ):
        raw.stage.require_finished()
        after_batch(store)
    feed.run(write_batch, raw.table.path)
    return raw


def enrich_arriving_trips(
    feed: TripFeed,
    lookup: DataFrame | None,
    store_dir: str,
    after_batch: Callable[[Store], None] = lambda store: None,
) -> StageTable:
    """Like ``load_arriving_trips``, but first rebuild the clean and enriched tables if stale.

    ``lookup`` overwrites the stored emission factors if it differs. It is required for a new store.
    """
    store = Store(feed.spark, store_dir, feed.settings)
    if lookup is not None and not _has_same_rows(
        store.factors, lookup.select(*FACTOR_SCHEMA)
    ):
        store.factors.replace(lookup)
    store.factors.stage.require_finished()

    def rebuild_stale_stages(store: Store) -> None:
        if not store.clean.stage.is_current():
            store.clean.replace(
                clean(store.current_raw(), feed.settings.limits, by_month=True)
            )
        if not store.enriched.stage.is_current():
            store.enriched.replace(
                enrich(clean_in_period(store), store.factors.read(), feed.settings)
            )
        after_batch(store)

    load_arriving_trips(feed, store_dir, rebuild_stale_stages)
    return store.enriched


def sync_with_enriched_trips(
    feed: TripFeed,
    lookup: DataFrame | None,
    store_dir: str,
    table: KeyedTable,
    compute_changes: Callable[[Additions, int], DataFrame],
    recipe: str = "",
) -> KeyedTable:
    """Incrementally sync a table with the enriched trips as they arrive.

    ``compute_changes`` returns the rows to upsert for new trips, based on the table snapshot before
    the given change number. The table keeps a bookmark, so it also picks up trips appended by other
    streams and merges. It is rebuilt from scratch if stored trips were rewritten or the ``recipe``
    (the job's config fingerprint) has changed.
    """
    storage = FileSystem(feed.spark, table.path)
    bookmark_path = f"{table.path}/_position.json"

    def sync_table(store: Store) -> None:
        version = store.enriched.stage.note("version")
        bookmark = storage.read_note(bookmark_path)
        recipe_matches = bookmark.get("recipe") == recipe
        new_versions = (
            appends_between(bookmark["version"], version) if recipe_matches else None
        )
        if new_versions is None:
            table.empty()
            additions = Additions.whole(store.enriched.table)
            change_no = 0
        elif new_versions:
            additions = Additions.of_versions(store.enriched.table, new_versions)
            change_no = bookmark["change"] + 1
        else:
            return
        changes_df = compute_changes(additions, change_no)
        with bounded_tasks(changes_df), batches_by_rows(feed.spark):
            table.upsert(changes_df, change_no)
        storage.write_note(
            bookmark_path, {"version": version, "change": change_no, "recipe": recipe}
        )

    enrich_arriving_trips(feed, lookup, store_dir, sync_table)
    return table


def _pending_deliveries(store: Store, deliveries: Sequence[Delivery]) -> list[Delivery]:
    names_df = values_frame(
        store.spark, "name", [delivery.name for delivery in deliveries], "string"
    )
    ids_by_name = dict(names_df.select("name", file_id(F.col("name"))).collect())
    is_loaded = (F.col("batch") == LOAD_BATCH) & F.col("file_id").isin(
        *ids_by_name.values()
    )
    loaded_ids = {
        loaded_id
        for (loaded_id,) in store.raw.table.read()
        .filter(is_loaded)
        .select("file_id")
        .distinct()
        .collect()
    }
    return [
        delivery
        for delivery in deliveries
        if ids_by_name[delivery.name] not in loaded_ids
    ]


def _has_same_rows(table: StageTable, df: DataFrame) -> bool:
    if not table.stage.is_finished():
        return False
    return table.read().exceptAll(df).union(df.exceptAll(table.read())).isEmpty()
