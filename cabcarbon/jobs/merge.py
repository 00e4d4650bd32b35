"""Merge job: incrementally add newly delivered files to the clean table."""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.clock import EPOCH
from cabcarbon.operators.cleaning import is_valid
from cabcarbon.operators.day_runs import Day, merge_by_month, on_days, count_rows_by_day
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.frames import stack
from cabcarbon.operators.joins import BLOOM_WORDS, join_lookup, apply_bloom_filter
from cabcarbon.operators.reissues import FILE_KEY, ORIGINAL_REVISION
from cabcarbon.schemas import TRIP_KEY
from cabcarbon.session import materialize
from cabcarbon.sources.additions import record_addition
from cabcarbon.sources.store import Store
from cabcarbon.sources.tables import FleetDay, MonthlyTable

log = logging.getLogger(__name__)

# The Bloom filter's capacity is 10% of the incoming trips, clamped to these (min, max) bounds.
FILTERED_TRIPS = (100_000, 4 * BLOOM_WORDS)


def merge_delivery(store: Store, delivery: DataFrame, delivery_no: int) -> None:
    """Clean a delivery (the raw records of complete files) and append the trips not yet stored.

    Only the days the delivery covers are read, regardless of age, and no existing file is
    rewritten. The merge is idempotent, so rerunning it completes an interrupted run. If the
    enriched table is up to date, the new trips are appended there too. If the store retains raw
    trips, the delivered files are also saved so that a later cleaning run includes them.
    """
    job = f"merge of delivery {delivery_no}"
    has_raw_stage = store.raw.stage.exists()
    records = exclude_reissued_files(store, delivery)
    with ExitStack() as updates:
        # A clean table created here would be missing any raw trips that were never cleaned.
        if store.clean.stage.exists() or not has_raw_stage:
            updates.enter_context(extending_stages(store, records, job, delivery_no))
        if has_raw_stage:
            versioned_records = records.withColumn(
                "revision", F.lit(ORIGINAL_REVISION).cast("bigint")
            )
            with store.later_files.stage.updating(job):
                store.later_files.table.replace_partitions(
                    versioned_records.hint("rebalance", *FILE_KEY)
                )


@contextmanager
def extending_stages(
    store: Store, records: DataFrame, job: str, delivery_no: int | None = None
) -> Iterator[None]:
    """Append new trips from raw records to the clean table, and to the enriched table if current.

    Write the raw records inside the ``with`` block. Both stages are up to date again on exit.
    """
    valid_records = records.filter(is_valid(store.settings.limits))
    daily_counts = count_rows_by_day(valid_records)
    days = _to_fleet_days(daily_counts)

    clean, enriched = store.clean, store.enriched
    in_sync = enriched.stage.is_current()
    enriched_version = None
    with ExitStack() as updates:
        if in_sync or enriched.stage.can_be_updated_by(job):
            enriched_version = updates.enter_context(
                enriched.stage.updating(job, only_appending=True)
            )
        clean_version = updates.enter_context(clean.stage.updating(job))

        audit_columns = {
            "first_delivery": F.lit(delivery_no).cast("int"),
            "added_in": F.lit(clean_version),
        }
        clean.table.append(
            find_new_trips(valid_records, daily_counts, clean.table).withColumns(
                audit_columns
            )
        )
        if enriched_version:
            # Both tables need the same trips, unless an earlier run failed between the two writes.
            if in_sync:
                new_trips = clean.table.read_days(days).filter(
                    F.col("added_in") == clean_version
                )
            else:
                new_trips = find_new_trips(valid_records, daily_counts, enriched.table)
            enriched_trips = enrich(new_trips, store.factors.read(), store.settings)
            enriched.table.append(
                enriched_trips.withColumn("added_in", F.lit(enriched_version))
            )
            record_addition(enriched.table, enriched_version, days)
        yield
    log.info("The %s had trips on %d days of the fleets", job, len(days))


def exclude_reissued_files(store: Store, delivery: DataFrame) -> DataFrame:
    """Drop records of already corrected files, so a redelivery cannot restore stale trips."""
    if not store.later_files.stage.exists():
        return delivery
    corrected = store.later_files.table.read().filter(
        F.col("revision") > ORIGINAL_REVISION
    )
    return join_lookup(
        delivery,
        materialize(corrected.select(*FILE_KEY).distinct()),
        FILE_KEY,
        "left_anti",
    )


def find_new_trips(
    incoming: DataFrame, daily_counts: Counter[Day], table: MonthlyTable
) -> DataFrame:
    """Return the validated incoming trips not in ``table``, deduplicated and clustered by month.

    A single shuffle handles deduplication, the anti-join and clustering. For low-volume days in
    ``daily_counts``, a Bloom filter limits the stored trips in that shuffle to likely matches.
    High-volume days are compared in full, since their trips would saturate the filter.
    """
    low_volume_days = _select_low_volume_days(daily_counts)
    existing_dfs = []
    if high_volume_days := daily_counts.keys() - low_volume_days:
        existing_dfs.append(table.read_days(_to_fleet_days(high_volume_days)))
        daily_counts = daily_counts + count_rows_by_day(existing_dfs[0])
    low_volume_trips = (
        incoming.filter(on_days(low_volume_days)) if high_volume_days else incoming
    )
    existing_dfs.append(
        apply_bloom_filter(
            table.read_days(_to_fleet_days(low_volume_days)), low_volume_trips, TRIP_KEY
        )
    )

    def select_distinct_new_trips(trips: DataFrame) -> DataFrame:
        grouped = trips.groupBy(*trips.drop("known").columns)
        return (
            grouped.agg(F.bool_or("known").alias("known"))
            .filter("NOT known")
            .drop("known")
        )

    sources = [(incoming, False), (stack(existing_dfs), True)]
    combined = stack(
        trips.select(*TRIP_KEY, F.lit(is_stored).alias("known"))
        for trips, is_stored in sources
    )
    return merge_by_month(combined, daily_counts, select_distinct_new_trips)


def _select_low_volume_days(daily_counts: Counter[Day]) -> set[Day]:
    min_capacity, max_capacity = FILTERED_TRIPS
    capacity = min(max(daily_counts.total() // 10, min_capacity), max_capacity)
    days = sorted(daily_counts, key=lambda day: (daily_counts[day], day))
    return {
        day
        for day, running_total in zip(days, accumulate(map(daily_counts.get, days)))
        if running_total <= capacity
    }


def _to_fleet_days(days: Iterable[Day]) -> set[FleetDay]:
    return {FleetDay(day.cab_color, EPOCH + timedelta(days=day.number)) for day in days}
