"""Pickup zone monitoring: sliding-window emission hotspots and gap-based pickup sessions."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import Settings
from cabcarbon.functions.clock import (
    MICROS_PER_SECOND,
    elapsed_seconds,
    epoch_seconds,
    from_epoch_micros,
    month_start,
    slot_index,
)
from cabcarbon.functions.emissions import (
    CO2_DECIMALS,
    MILLIGRAMS_PER_KG,
    combine_kg,
    split_kg,
    trip_co2_aggs,
)
from cabcarbon.functions.numeric import round_half_away
from cabcarbon.functions.trips import taxi_type
from cabcarbon.operators.frames import stack
from cabcarbon.operators.joins import apply_bloom_filter
from cabcarbon.operators.sliding_sums import sliding_sums
from cabcarbon.sources.additions import Additions
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.tables import FleetDay
from cabcarbon.streaming.feed import TripFeed
from cabcarbon.streaming.ingest import sync_with_enriched_trips
from cabcarbon.streaming.totals import TOTALS_SCHEMA

SLIDE_SECONDS = 900
WINDOWS_PER_TRIP = 4

FLEET_ZONE_KEY = ["taxi_type", "pu_location_id"]

# Table section for sessions that trips from more than one month could extend.
CROSS_MONTH_SECTION = "between"


def track_hotspots(
    feed: TripFeed, lookup: DataFrame | None, store_dir: str, min_co2_kg: float = 10.0
) -> KeyedTable:
    """Maintain a table of one-hour sliding windows where a zone's pickups reach ``min_co2_kg``.

    Only hotspots are stored. Windows affected by a batch are recomputed from the stored trips, so
    a late-arriving trip can turn a past window into a hotspot.
    """
    keys = {"pu_location_id": "bigint", "window_start": "timestamp_ntz"}
    schema = (
        keys | {"window_end": "timestamp_ntz"} | TOTALS_SCHEMA | {"kept_in": "string"}
    )
    path = f"{store_dir}/hotspots"
    table = KeyedTable(feed.spark, path, schema, [*keys, "kept_in"], section="kept_in")

    def compute_changes(additions: Additions, change_no: int) -> DataFrame:
        hotspots = updated_hotspots(trips_near(additions, feed.settings), min_co2_kg)
        return hotspots.withColumn(
            "kept_in", month_start(F.col("window_start")).cast("string")
        )

    return sync_with_enriched_trips(
        feed, lookup, store_dir, table, compute_changes, f"{min_co2_kg:g} kg"
    )


def trips_near(additions: Additions, settings: Settings) -> DataFrame:
    """Return trips of any fleet picked up in a new trip's zone in the same or an adjacent hour.

    The result may include other trips. Days with few existing trips are read in full, since their
    Bloom filter would be built from more rows than it could remove.
    """

    def pad_days(days: Iterable[date]) -> set[date]:
        return {day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)}

    def read_trips(days: set[date]) -> DataFrame:
        fleet_days = {
            FleetDay(fleet, day) for day in days for fleet in settings.fleet_names
        }
        return additions.table.read_days(fleet_days).withColumn(
            "is_new", additions.is_new.eqNullSafe(True)
        )

    days = pad_days(
        day for _, day in additions.days if day.year in settings.period.years
    )
    count_rows = read_trips(days).groupBy("pickup_day", "is_new").count().collect()
    counts = Counter({(day, is_new): count for day, is_new, count in count_rows})
    days_to_filter = {
        day
        for day in days
        if counts[day, False] > sum(counts[d, True] for d in pad_days([day]))
    }

    hour = slot_index(epoch_seconds(F.col("pickup_datetime")), 3600)
    new_trips = read_trips(pad_days(days_to_filter) & days).filter(additions.is_new)
    affected_df = new_trips.withColumn(
        "hour", F.explode(F.array(hour - 1, hour, hour + 1))
    )
    filtered_df = apply_bloom_filter(
        read_trips(days_to_filter).withColumn("hour", hour),
        affected_df,
        ["pu_location_id", "hour"],
    )
    return stack([read_trips(days - days_to_filter), filtered_df.drop("hour")])


def updated_hotspots(trips: DataFrame, min_co2_kg: float) -> DataFrame:
    """Return hotspots containing an ``is_new`` trip, marking former hotspots as ``deleted``.

    Trips are pre-aggregated into 15-minute slots, and each slot is expanded to its four windows.
    The expansion runs after partitioning by zone, so the four copies are not shuffled.
    """

    def meets_threshold(column_name: str) -> Column:
        return round_half_away(F.col(column_name), CO2_DECIMALS) >= min_co2_kg

    def slot_to_timestamp(slot: Column) -> Column:
        return from_epoch_micros(slot * SLIDE_SECONDS * MICROS_PER_SECOND)

    is_new, (milligrams, remainder) = F.col("is_new"), split_kg(F.col("trip_co2_kgs"))
    measures_df = trips.dropna(subset=["pu_location_id", "pickup_datetime"]).select(
        F.col("pu_location_id").cast("bigint").alias("key"),
        slot_index(epoch_seconds(F.col("pickup_datetime")), SLIDE_SECONDS).alias(
            "slot"
        ),
        F.lit(1).cast("bigint").alias("trips"),
        is_new.cast("bigint").alias("new_trips"),
        milligrams.alias("milligrams"),
        remainder.alias("remainder"),
        F.when(~is_new, milligrams).alias("earlier_milligrams"),
        F.when(~is_new, remainder).alias("earlier_remainder"),
        # Sums to an upper bound on a window's current and previous totals, even with negative factors.
        (F.greatest(milligrams, F.lit(0.0)) + 1).alias("ceiling"),
    )
    return (
        sliding_sums(
            measures_df, WINDOWS_PER_TRIP, "ceiling", min_co2_kg * MILLIGRAMS_PER_KG - 1
        )
        .select(
            F.col("key").alias("pu_location_id"),
            slot_to_timestamp(F.col("slot")).alias("window_start"),
            "trips",
            combine_kg(F.col("milligrams"), F.col("remainder")).alias("total_co2_kg"),
            combine_kg(F.col("earlier_milligrams"), F.col("earlier_remainder")).alias(
                "earlier_co2"
            ),
            (F.col("new_trips") > 0).alias("is_new"),
            slot_to_timestamp(F.col("slot") + WINDOWS_PER_TRIP).alias("window_end"),
        )
        .filter(
            is_new & (meets_threshold("total_co2_kg") | meets_threshold("earlier_co2"))
        )
        .withColumn("deleted", ~meets_threshold("total_co2_kg"))
    )


def track_spells(
    feed: TripFeed, lookup: DataFrame | None, store_dir: str, max_gap_seconds: int = 900
) -> KeyedTable:
    """Maintain pickup sessions per fleet and zone, split at gaps over ``max_gap_seconds``.

    Short sessions are stored too, since late trips can still extend or merge them. Use
    ``filter_busy_sessions`` to select those worth reporting. Sessions are partitioned by month
    (``kept_in``), so a batch reads only its own months and the few cross-month sessions.
    """
    keys = {
        "taxi_type": "string",
        "pu_location_id": "bigint",
        "first_pickup": "timestamp_ntz",
    }
    schema = (
        keys | {"last_pickup": "timestamp_ntz"} | TOTALS_SCHEMA | {"kept_in": "string"}
    )
    path = f"{store_dir}/spells"
    table = KeyedTable(feed.spark, path, schema, [*keys, "kept_in"], section="kept_in")

    def compute_changes(additions: Additions, change_no: int) -> DataFrame:
        months = {str(day.month.month_start) for day in additions.days}
        trips = additions.new_trips().withColumn("taxi_type", taxi_type())
        sessions = apply_bloom_filter(
            table.read(change_no, {CROSS_MONTH_SECTION, *months}), trips, FLEET_ZONE_KEY
        )
        return _assign_sections(
            updated_sessions(sessions, trips, max_gap_seconds), max_gap_seconds
        )

    return sync_with_enriched_trips(
        feed, lookup, store_dir, table, compute_changes, f"{max_gap_seconds} s"
    )


def _assign_sections(sessions: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Set each updated session's ``kept_in`` section, with a tombstone for any section it leaves."""
    gap = F.make_dt_interval(secs=F.lit(max_gap_seconds))
    first_month = month_start(F.col("first_pickup") - gap)
    last_month = month_start(F.col("last_pickup") + gap)
    section = F.when(first_month == last_month, first_month.cast("string")).otherwise(
        CROSS_MONTH_SECTION
    )
    return (
        sessions.withColumn("due", F.when(~F.col("deleted"), section))
        .withColumn(
            "kept_in",
            F.explode(F.array_distinct(F.array_compact(F.array("kept_in", "due")))),
        )
        .withColumn("deleted", ~F.equal_null("kept_in", "due"))
    )


def filter_busy_sessions(sessions: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return sessions with at least ``min_trips`` trips."""
    return sessions.filter(F.col("trips") >= min_trips)


def updated_sessions(
    existing_sessions: DataFrame, new_trips: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return sessions containing a new trip, marking existing ones merged into them as ``deleted``.

    Pickups in the same ``max_gap_seconds`` slot always share a session, so new trips are
    pre-aggregated per slot. Each fleet and zone then has at most one new and one existing row per
    slot in the period, which bounds the window partition size regardless of trip volume.
    """
    slot = slot_index(epoch_seconds(F.col("pickup_datetime")), max_gap_seconds).alias(
        "slot"
    )
    partial_sessions = (
        new_trips.filter(F.isnotnull("pu_location_id"))
        .groupBy(taxi_type(), "pu_location_id", slot)
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            *trip_co2_aggs(),
        )
    )
    first_pickup = F.col("first_pickup")
    is_new = F.isnotnull("slot")
    # On equal start times, sort the existing session first so the merged session keeps its key.
    zone_window = Window.partitionBy(*FLEET_ZONE_KEY).orderBy(
        first_pickup, F.asc_nulls_first("slot")
    )
    previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        elapsed_seconds(previous_end, first_pickup) <= max_gap_seconds
    ).eqNullSafe(True)
    session_window = Window.partitionBy(*FLEET_ZONE_KEY, "spell_no")
    return (
        stack([existing_sessions, partial_sessions])
        .withColumn("deleted", is_within_gap)
        .withColumn("spell_no", F.count_if(~F.col("deleted")).over(zone_window))
        .withColumns(
            {
                "last_pickup": F.max("last_pickup").over(session_window),
                "trips": F.sum("trips").over(session_window),
                "total_co2_kg": round_half_away(
                    F.sum("total_co2_kg").over(session_window), CO2_DECIMALS
                ),
                "is_changed": F.bool_or(is_new).over(session_window),
            }
        )
        .filter(F.col("is_changed") & ~(is_new & F.col("deleted")))
    )
