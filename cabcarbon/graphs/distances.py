"""Shortest-path driving distances between zones, over observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.analysis.geography import compute_median_route_miles
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.session import snapshot

ORIGIN, TARGET = PAIR = ["from_location_id", "to_location_id"]


def build_distance_edges(
    clean_trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Return the median distance, ``direct_miles``, between distinct zones with enough trips.

    Zones with a null ``service_zone`` represent unknown locations. They are excluded because a
    path through one would connect two unrelated trips.
    """
    inter_zone_trips = clean_trips.filter("pu_location_id != do_location_id")
    edges = compute_median_route_miles(inter_zone_trips, min_trips).toDF(
        *PAIR, "direct_miles"
    )
    known_zones = zones.filter(F.isnotnull("service_zone")).select("location_id")
    for endpoint in PAIR:
        edges = edges.join(known_zones.toDF(endpoint), endpoint, "left_semi")
    return edges.select(*PAIR, "direct_miles")


def compute_shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest-path and direct miles for every reachable pair of zones.

    Runs Bellman-Ford from all zones at once, extending only newly improved paths. These are
    repartitioned by origin, so each task reduces its candidates to the best before the shuffle.
    """
    edges = snapshot(edges)
    next_hops = broadcast_if_small(
        edges.toDF(TARGET, "next_zone", "leg_miles"), edges.count()
    )
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    miles = F.col("shortest_miles")
    is_new = F.col("is_new")
    min_miles = F.min(miles).alias("shortest_miles")
    is_improved = (~F.min(miles).eqNullSafe(F.min(F.when(~is_new, miles)))).alias(
        "is_new"
    )

    paths = edges.toDF(*PAIR, "shortest_miles").withColumn("is_new", F.lit(True))
    while not (frontier := paths.filter(is_new)).isEmpty():
        extended_paths = (
            frontier.repartition(num_partitions, ORIGIN)
            .join(next_hops, TARGET)
            .filter(F.col(ORIGIN) != F.col("next_zone"))
            .select(ORIGIN, "next_zone", miles + F.col("leg_miles"), is_new)
        )
        candidates = paths.withColumn("is_new", F.lit(False)).union(extended_paths)
        paths = snapshot(candidates.groupBy(*PAIR).agg(min_miles, is_improved))
    return paths.drop("is_new").join(edges.toDF(*edges.columns), PAIR, "left")
