"""Trip-weighted PageRank: the long-run distribution of each fleet's cabs across zones.

Two optimizations make the random walk cheaper without changing its result. Teleports go through
one hub node per fleet, so each iteration is a single join with no aggregate over all zones.
Self-loops (trips within a zone) become a longer dwell time, which saves up to two thirds of the
iterations.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.numeric import safe_divide, sum_where
from cabcarbon.functions.trips import ROUTE_KEY, has_route
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.session import cached, snapshot

DAMPING = 0.85
CHECKPOINT_INTERVAL = 8
TRANSITIONS_PER_TASK = 10_000

NODE_KEY = ["cab_color", "location_id"]


def compute_flow_rank(clean_trips: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """Return departures, arrivals and the PageRank score for each fleet and zone.

    Iteration stops once a step changes no zone's probability by more than ``tolerance``.
    """
    route_counts = (
        clean_trips.filter(has_route()).groupBy("cab_color", *ROUTE_KEY).count()
    )
    routes = snapshot(route_counts.toDF(*NODE_KEY, "next_zone", "trips"))
    zones = snapshot(_compute_zone_stats(routes))
    visits = _compute_stationary_distribution(
        snapshot(_build_transitions(routes, zones)), zones.count(), tolerance
    )

    time_in_zone = F.col("visits") * F.col("stay")
    zone_visits = zones.join(visits.select("node.*", "visits"), NODE_KEY)
    fleet_totals = zone_visits.groupBy("cab_color").agg(
        F.sum(time_in_zone).alias("fleet_time")
    )
    return zone_visits.join(F.broadcast(fleet_totals), "cab_color").select(
        *NODE_KEY,
        "departures",
        "arrivals",
        (time_in_zone / F.col("fleet_time")).alias("flow_rank"),
    )


def _compute_zone_stats(routes: DataFrame) -> DataFrame:
    """Return each zone's trip counts and expected dwell time in steps (``stay``)."""
    trips = F.col("trips")
    is_departure = F.col("end") == 0
    intra_zone_trips = sum_where(
        is_departure & (F.col("zone") == F.col("next_zone")), trips
    )
    departures = sum_where(is_departure, trips)
    return (
        routes.select(
            "*", F.posexplode(F.array("location_id", "next_zone")).alias("end", "zone")
        )
        .groupBy("cab_color", F.col("zone").alias("location_id"))
        .agg(
            departures.alias("departures"),
            sum_where(~is_departure, trips).alias("arrivals"),
            (
                1
                / (
                    1
                    - DAMPING * F.zeroifnull(safe_divide(intra_zone_trips, departures))
                )
            ).alias("stay"),
        )
    )


def _build_transitions(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the transition probability (``chance``) from each ``node`` to its ``next_node``.

    Hub nodes have a null ``location_id``.
    """

    def make_node(zone: Column) -> Column:
        return F.struct("cab_color", zone.cast("bigint").alias("location_id"))

    src = make_node(F.col("location_id"))
    dst = make_node(F.col("next_zone"))
    hub = make_node(F.lit(None))
    dwell_time = F.col("stay")
    departures = F.col("departures")
    zone_counts = zones.groupBy("cab_color").count()
    trip_edges = (
        routes.filter("location_id != next_zone")
        .join(zones, NODE_KEY)
        .select(src, dst, DAMPING * dwell_time * F.col("trips") / departures)
    )
    to_hub = zones.select(
        src, hub, F.when(departures > 0, (1 - DAMPING) * dwell_time).otherwise(1.0)
    )
    from_hub = zones.join(zone_counts, "cab_color").select(
        hub, src, DAMPING / F.col("count")
    )
    hub_loops = zone_counts.select(hub, hub, F.lit(1 - DAMPING))
    return (
        trip_edges.union(to_hub)
        .union(from_hub)
        .union(hub_loops)
        .toDF("node", "next_node", "chance")
    )


def _compute_stationary_distribution(
    transitions: DataFrame, zone_count: int, tolerance: float
) -> DataFrame:
    """Run power iteration from the hubs until each node's probability (``visits``) converges.

    The previous iteration's values are carried in ``earlier``, so the convergence check needs no
    extra join. Transitions are partitioned by destination, so an iteration needs no shuffle when
    the ranks are broadcast.
    """
    probability = F.col("chance")
    rank_aggs = [
        F.sum(probability * F.col(name)).alias(name) for name in ("visits", "earlier")
    ]
    exceeds_tolerance = F.abs(F.col("visits") - F.col("earlier")) > tolerance
    ranks = transitions.filter(F.isnull("node.location_id")).select(
        F.col("next_node").alias("node"),
        probability.alias("visits"),
        F.isnull("next_node.location_id").cast("double").alias("earlier"),
    )
    parallelism = transitions.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(1 + transitions.count() // TRANSITIONS_PER_TASK, parallelism)
    with cached(transitions.repartition(num_partitions, "next_node")) as transitions:
        # Spark only knows a cached DataFrame's partitioning once it is materialized.
        transitions.count()
        # The delta shrinks by at least the damping factor per iteration, so this bound is enough.
        for _ in range(0, math.ceil(math.log(tolerance, DAMPING)), CHECKPOINT_INTERVAL):
            for _ in range(CHECKPOINT_INTERVAL):
                contributions = transitions.join(
                    broadcast_if_small(ranks, zone_count), "node"
                )
                ranks = contributions.groupBy(F.col("next_node").alias("node")).agg(
                    *rank_aggs
                )
            ranks = snapshot(ranks)
            if ranks.filter(exceeds_tolerance).isEmpty():
                break
    return ranks
