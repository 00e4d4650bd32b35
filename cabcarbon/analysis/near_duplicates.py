"""Detection of near-duplicate trips caused by clock drift, which exact deduplication misses.

Trips that match on all key columns except timestamps are treated as points (pickup, dropoff). Two
points are linked if they are within the tolerance on both axes. On a grid with the tolerance as its
cell size, all trips in a cell are linked and any other link must lead to an adjacent cell.
Clustering therefore runs on cells and avoids pairwise comparison of trips.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabcarbon.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_seconds,
    slot_index,
)
from cabcarbon.operators.components import connected_components
from cabcarbon.operators.joins import apply_bloom_filter
from cabcarbon.schemas import TRIP_KEY
from cabcarbon.session import materialize, snapshot
from cabcarbon.sizing import bounded_tasks

TIMESTAMP_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
SIGNATURE_COLUMNS = [name for name in TRIP_KEY if name not in TIMESTAMP_COLUMNS]
CELL_KEY = ["cell", "signature"]
CELL_PAIR_KEY = ["earlier", "later", "signature"]

# Offsets to the four of a cell's eight neighbours that sort after it.
FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]

# Window partition width, in cells along the pickup axis, for merging runs of linked cells.
STRETCH = 1440

# Dense cells are sorted in strips of this width, which bounds the distinct pickup times per sort.
STRIP_MICROS = 100_000

# Candidate search slot width, in multiples of the tolerance. Wide enough that few trips span two.
TOLERANCES_PER_SLOT = 8


def find_near_duplicate_trips(
    valid_trips: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Return each trip in a cluster of two or more, with the cluster's size and earliest trip.

    The input may contain exact duplicates. Only the small set of candidate trips is deduplicated,
    which avoids shuffling the rest.
    """
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    pickup, dropoff = (epoch_micros(F.col(name)) for name in TIMESTAMP_COLUMNS)
    with bounded_tasks(valid_trips):
        points = materialize(
            _filter_candidate_trips(valid_trips.select(*TRIP_KEY), tolerance_seconds)
            .distinct()
            .withColumns(
                {"signature": F.struct(*SIGNATURE_COLUMNS), "x": pickup, "y": dropoff}
            )
            .withColumn(
                "cell",
                _point_struct(
                    slot_index(F.col("x"), tolerance_micros),
                    slot_index(F.col("y"), tolerance_micros),
                ),
            )
        )
    cells = points.groupBy(*CELL_KEY).agg(
        F.count("*").alias("trips"), F.min(F.struct(*TIMESTAMP_COLUMNS)).alias("kept")
    )
    clustered_cells = _cluster_cells(
        cells.join(_link_earlier_cells(points, tolerance_micros), CELL_KEY, "left")
    )
    clusters = (
        clustered_cells.groupBy("cluster")
        .agg(F.sum("trips").alias("cluster_size"), F.min("kept").alias("kept"))
        .filter(F.col("cluster_size") > 1)
    )
    return points.join(
        clustered_cells.select(*CELL_KEY, "cluster").join(clusters, "cluster"), CELL_KEY
    ).select(
        *TRIP_KEY,
        "cluster_size",
        F.col("kept.pickup_datetime").alias("kept_pickup"),
        F.col("kept.dropoff_datetime").alias("kept_dropoff"),
        (F.struct(*TIMESTAMP_COLUMNS) == F.col("kept")).alias("is_kept"),
    )


def _point_struct(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _filter_candidate_trips(trips: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return trips that share a blocking key (signature, slot) with a trip whose timestamps differ.

    Only the hashed keys are shuffled, followed by the trips that pass a Bloom filter. Collisions
    can cause false positives but never false negatives. A trip may be returned twice.
    """
    pickup_seconds = epoch_seconds(F.col("pickup_datetime"))
    width = TOLERANCES_PER_SLOT * tolerance_seconds
    slots = F.sequence(
        slot_index(pickup_seconds, width),
        slot_index(pickup_seconds + tolerance_seconds, width),
    )
    # Adding zero normalizes -0.0 to 0.0, so equal amounts have the same hash.
    blocking_key = F.xxhash64(
        *SIGNATURE_COLUMNS[:-1], F.col("total_amount") + 0.0, "slot"
    )
    keyed_trips = trips.withColumn("slot", F.explode(slots)).withColumn(
        "hash", blocking_key
    )
    timestamps_differ = [F.min(name) != F.max(name) for name in TIMESTAMP_COLUMNS]
    blocks = keyed_trips.groupBy("hash").agg(
        F.greatest(*timestamps_differ).alias("crowded")
    )
    candidate_keys = snapshot(blocks.filter("crowded").select("hash"))
    candidates = apply_bloom_filter(keyed_trips, candidate_keys, ["hash"])
    return candidates.join(candidate_keys, "hash", "left_semi").select(*TRIP_KEY)


def _link_earlier_cells(points: DataFrame, tolerance_micros: int) -> DataFrame:
    """Collect each cell's ``links``: earlier adjacent cells with a trip linked to one of its own."""
    candidate_pairs = materialize(_find_candidate_cell_pairs(points, tolerance_micros))
    verified_pairs = _verify_diagonal_cell_pairs(
        points, candidate_pairs.filter(~F.col("certain")), tolerance_micros
    )
    linked_pairs = (
        candidate_pairs.filter("certain").select(*CELL_PAIR_KEY).union(verified_pairs)
    )
    later_cells = linked_pairs.groupBy(F.col("later").alias("cell"), "signature")
    return later_cells.agg(F.collect_set("earlier").alias("links"))


def _find_candidate_cell_pairs(points: DataFrame, tolerance_micros: int) -> DataFrame:
    """Find pairs of adjacent cells whose bounding boxes are within the tolerance of each other.

    A link is ``certain`` if all their points are within the tolerance on one axis. Only diagonal
    pairs involving a cell with multiple points can need further verification.
    """
    low = _point_struct(F.min("x"), F.min("y"))
    high = _point_struct(F.max("x"), F.max("y"))
    boxes = points.groupBy("signature", "cell").agg(
        F.struct(low.alias("low"), high.alias("high"))
    )
    a = F.col("a")
    b = F.col("b")
    earlier = F.col("earlier")
    neighbours = F.array(
        *[
            _point_struct(earlier.x + dx, earlier.y + dy)
            for dx, dy in FORWARD_NEIGHBOUR_OFFSETS
        ]
    )
    gaps = [
        F.greatest(b.low[axis] - a.high[axis], a.low[axis] - b.high[axis])
        for axis in "xy"
    ]
    spans = [
        F.greatest(b.high[axis] - a.low[axis], a.high[axis] - b.low[axis])
        for axis in "xy"
    ]
    return (
        boxes.toDF("signature", "earlier", "a")
        .withColumn("later", F.explode(neighbours))
        .join(boxes.toDF("signature", "later", "b"), ["later", "signature"])
        .filter(F.greatest(*gaps) <= tolerance_micros)
        .select(*CELL_PAIR_KEY, (F.least(*spans) <= tolerance_micros).alias("certain"))
    )


def _verify_diagonal_cell_pairs(
    points: DataFrame, diagonal_pairs: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Return the diagonal cell pairs that are connected by at least one pair of linked points.

    An earlier point ``a`` and a later point ``b`` are linked if ``a.x >= b.x - tolerance_micros``
    and the same holds for ``y``, oriented towards the later cell. A sweep over descending ``x`` with
    a running maximum of ``y`` detects such a pair. It runs within narrow strips first and then over
    the per-strip aggregates, so no task sorts an entire cell.
    """
    is_later = F.col("cell") == F.col("later")
    sweep_x = F.col("x") - F.when(is_later, tolerance_micros).otherwise(0)
    oriented_y = F.col("y") * (F.col("later.y") - F.col("earlier.y"))
    y_bounds = {
        "offered": F.when(~is_later, oriented_y),
        "needed": F.when(is_later, oriented_y - tolerance_micros),
    }
    bound_aggs = [F.max("offered").alias("offered"), F.min("needed").alias("needed")]

    def has_match(window: WindowSpec, frame_end: int) -> Column:
        running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.max("offered").over(running_window) >= F.col("needed")

    strip_window = Window.partitionBy("strip", *CELL_PAIR_KEY).orderBy(F.desc("at"))
    cell_pair_window = Window.partitionBy(*CELL_PAIR_KEY).orderBy(F.desc("strip"))
    return (
        points.join(
            diagonal_pairs.withColumn("cell", F.explode(F.array("earlier", "later"))),
            CELL_KEY,
        )
        .withColumns(
            y_bounds | {"at": sweep_x, "strip": slot_index(sweep_x, STRIP_MICROS)}
        )
        .groupBy("strip", *CELL_PAIR_KEY, "at")
        .agg(*bound_aggs)
        .withColumn("met", has_match(strip_window, Window.currentRow))
        .groupBy("strip", *CELL_PAIR_KEY)
        .agg(*bound_aggs, F.bool_or("met").alias("met"))
        .withColumn("met", F.col("met") | has_match(cell_pair_window, -1))
        .filter("met")
        .select(*CELL_PAIR_KEY)
    )


def _cluster_cells(cells: DataFrame) -> DataFrame:
    """Assign a ``cluster`` to each cell.

    Clock drift produces runs of cells, each linked to the previous one. A single window merges these
    runs, so only edges between runs need the iterative connected components algorithm.
    """
    segment_window = Window.partitionBy(
        "signature", slot_index(F.col("cell.x"), STRETCH)
    ).orderBy("cell")
    continues_run = F.array_contains(
        "links", F.lag("cell").over(segment_window)
    ).eqNullSafe(True)
    runs = materialize(
        cells.withColumn(
            "head", F.when(~continues_run, F.struct(*CELL_KEY))
        ).withColumn("node", F.last("head", ignorenulls=True).over(segment_window))
    )
    node = F.col("node")
    outgoing_links = runs.select(
        F.explode("links").alias("cell"), "signature", node.alias("src")
    )
    edges = outgoing_links.join(runs.select(*CELL_KEY, node.alias("dst")), CELL_KEY)
    return runs.join(connected_components(edges), "node", "left").withColumn(
        "cluster", F.coalesce("component", "node")
    )
