"""Match cabs to fares for shifts that fit in one task, running all rounds after a single shuffle."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.clock import epoch_seconds
from cabcarbon.functions.trips import ROUTE_KEY
from cabcarbon.operators.joins import join_lookup
from cabcarbon.session import register_pickle_by_value

register_pickle_by_value(__name__)

TRIP_COLUMNS = ["pickup_datetime", "dropoff_datetime", *ROUTE_KEY, "trip_distance"]
MATCHING_ROUNDS = ("zone", "borough", "city")
SHIFT_KEY = ["cab_color", "shift"]

# Ties within a second are broken by hash bucket, which spreads a hot key over this many tasks.
NUM_BUCKETS = 64

_TRIPS_PER_TASK = 500_000
_BUNDLES_PER_TASK = 16
_ZONE_COLUMN_BY_ROLE = {"cab": "do_location_id", "fare": "pu_location_id"}


def pair_within_shifts(
    trips: DataFrame,
    row_count: int,
    hubs: DataFrame,
    max_idle_seconds: int,
    transit_mph: float,
) -> DataFrame:
    """Return the ``before`` and ``after`` trips and ``miles_by_hub`` for each empty leg.

    ``trips`` must have a ``shift`` column, and ``row_count`` is its approximate size. Small shifts
    are hashed into bundles and processed together.
    """
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(row_count / _TRIPS_PER_TASK))
    bundle = F.pmod(F.xxhash64(*SHIFT_KEY), F.lit(num_partitions * _BUNDLES_PER_TASK))
    partitioned = trips.withColumn("bundle", bundle).repartition(
        num_partitions, "bundle"
    )
    for role, zone_col in _ZONE_COLUMN_BY_ROLE.items():
        pivot_exprs = [
            F.max(F.when(F.col("round") == round_name, F.col(field))).alias(
                f"{role}_{round_name}_{field}"
            )
            for round_name in MATCHING_ROUNDS
            for field in ("hub", "hub_miles")
        ]
        hub_lookup = hubs.groupBy(F.col("zone").alias(zone_col)).agg(*pivot_exprs)
        partitioned = join_lookup(partitioned, hub_lookup, [zone_col], "left")

    trip_struct = F.struct(*TRIP_COLUMNS)
    ordering_cols = {
        "cab_second": epoch_seconds(F.col("dropoff_datetime")) + 1,
        "fare_second": epoch_seconds(F.col("pickup_datetime")),
        "lot": F.pmod(F.xxhash64(trip_struct), F.lit(NUM_BUCKETS)),
    }
    [(_, trip_dtype)] = trips.select(trip_struct).dtypes
    return (
        partitioned.withColumns(ordering_cols)
        .groupBy("bundle")
        .applyInArrow(
            lambda table: _run_matching_rounds(table, max_idle_seconds, transit_mph),
            f"cab_color string, before {trip_dtype}, after {trip_dtype}, miles_by_hub double",
        )
    )


def _run_matching_rounds(
    trips: pa.Table, max_idle_seconds: int, transit_mph: float
) -> pa.Table:
    """Match one bundle. Arrays list all trips as cabs, then again as fares, in tie-break order."""
    sort_keys = [(name, "ascending") for name in ("lot", *TRIP_COLUMNS)]
    trips, num_trips = trips.sort_by(sort_keys, null_placement="at_start"), len(trips)

    def concat_roles(suffix: str) -> pa.Array:
        return pa.concat_arrays(
            [
                trips[f"{role}_{suffix}"].combine_chunks()
                for role in _ZONE_COLUMN_BY_ROLE
            ]
        )

    def label_encode(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)

    fleet_codes, shift_codes = (
        label_encode(trips[name].combine_chunks()) for name in SHIFT_KEY
    )
    shift_ids = np.tile(fleet_codes * num_trips + shift_codes, 2)
    seconds = concat_roles("second").to_numpy()
    is_unmatched = np.ones(2 * num_trips, bool)
    legs = []
    for round_name in MATCHING_ROUNDS:
        hubs = concat_roles(f"{round_name}_hub")
        miles = concat_roles(f"{round_name}_hub_miles").to_numpy(zero_copy_only=False)
        candidates = np.flatnonzero(
            is_unmatched & hubs.is_valid().to_numpy(zero_copy_only=False)
        )
        pool_ids, _ = pd.factorize(
            (shift_ids * len(hubs) + label_encode(hubs))[candidates]
        )
        is_fare = candidates >= num_trips
        drive_seconds = np.ceil(miles[candidates] * 3600 / transit_mph).astype(np.int64)
        hub_times = seconds[candidates] + np.where(
            is_fare, -drive_seconds, drive_seconds
        )
        cabs, fares = candidates[
            _lifo_pair_indices(pool_ids, hub_times, is_fare, max_idle_seconds)
        ]
        is_unmatched[cabs] = is_unmatched[fares] = False
        legs.append((cabs, fares - num_trips, miles[cabs] + miles[fares]))

    before_idx, after_idx, miles_by_hub = map(np.concatenate, zip(*legs))
    trip_structs = trips.select(TRIP_COLUMNS).to_struct_array()
    return pa.table(
        {
            "cab_color": trips["cab_color"].take(after_idx),
            "before": trip_structs.take(before_idx),
            "after": trip_structs.take(after_idx),
            "miles_by_hub": miles_by_hub,
        }
    )


def _lifo_pair_indices(
    pool_ids: np.ndarray,
    seconds: np.ndarray,
    is_fare: np.ndarray,
    max_idle_seconds: int,
) -> np.ndarray:
    """Return indices of cabs and the next fare at the same pool and depth, within the idle limit."""
    time_order = np.lexsort((seconds, pool_ids))
    depths = np.empty_like(time_order)
    depths[time_order] = (
        np.cumsum(np.where(is_fare[time_order], -1, 1)) + is_fare[time_order]
    )
    depth_order = time_order[np.argsort(depths[time_order], kind="stable")]
    pair_starts = np.flatnonzero(~is_fare[depth_order[:-1]] & is_fare[depth_order[1:]])
    cabs, fares = pairs = np.stack(
        [depth_order[pair_starts], depth_order[pair_starts + 1]]
    )
    same_pool_and_depth = (pool_ids[cabs] == pool_ids[fares]) & (
        depths[cabs] == depths[fares]
    )
    return pairs[
        :, same_pool_and_depth & (seconds[fares] - seconds[cabs] <= max_idle_seconds)
    ]
