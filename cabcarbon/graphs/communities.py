"""Community detection: find connected groups of zones (districts) with high modularity.

This is a parallel variant of the Louvain method (Blondel et al., 2008). It alternates between
moving every zone to its best district and merging districts that are each other's best match.
Simultaneous moves can conflict, so they are accepted only if modularity increases. Ties are broken
by the higher id, which makes the result deterministic.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.numeric import sum_where
from cabcarbon.functions.trips import ROUTE_KEY
from cabcarbon.operators.components import connected_components
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.session import snapshot

# Convergence threshold: stop when a move-and-merge iteration gains less modularity than this.
MIN_MODULARITY_GAIN = 0.001


class CommunityAssignment(NamedTuple):
    """Each ``zone`` with its ``trip_ends`` and ``district``, plus the overall modularity."""

    members: DataFrame
    modularity: float


class ZoneGraph:
    """An undirected graph of trips between distinct zones, with edges stored in both directions."""

    def __init__(self, clean_trips: DataFrame) -> None:
        routes = (
            clean_trips.filter("pu_location_id != do_location_id")
            .groupBy(*ROUTE_KEY)
            .count()
        )
        bidirectional = routes.union(routes.select(*reversed(ROUTE_KEY), "count"))
        self.edges = snapshot(
            bidirectional.groupBy(*ROUTE_KEY).sum("count").toDF("src", "dst", "trips")
        )
        self.zones = snapshot(
            self.edges.groupBy("src").sum("trips").toDF("zone", "trip_ends")
        )
        self.size, self.trip_ends = self.zones.agg(
            F.count("*"), F.sum("trip_ends")
        ).first()

    def rate(self, members: DataFrame) -> CommunityAssignment:
        members = snapshot(members.select("zone", "trip_ends", "district"))
        trips = F.col("trips")
        is_internal = F.col("src_district") == F.col("dst_district")
        excess_trips = (
            sum_where(is_internal, trips) - F.sum(trips) ** 2 / self.trip_ends
        )
        contributions = (
            self.placed(members)
            .groupBy("src_district")
            .agg(excess_trips.alias("trips"))
        )
        [modularity] = contributions.agg(
            F.zeroifnull(F.sum(trips) / self.trip_ends)
        ).first()
        return CommunityAssignment(members, round(modularity, 12))

    def placed(self, members: DataFrame) -> DataFrame:
        """Return the edges with the ``src_district`` and ``dst_district`` of their endpoints."""
        edges = self.edges
        for endpoint in ("src", "dst"):
            assignments = members.select("zone", "district").toDF(
                endpoint, f"{endpoint}_district"
            )
            edges = edges.join(self._per_zone(assignments), endpoint)
        return edges

    def move_zones(self, members: DataFrame, one_in_n: int) -> DataFrame:
        """Let about one in ``one_in_n`` zones move to the highest-gain neighbouring district."""
        zone_degree = F.col("trip_ends")
        is_current = F.col("dst_district") == F.col("district")
        degree_without_zone = F.col("dst_ends") - F.when(
            is_current, zone_degree
        ).otherwise(0)
        gain = F.col("trips") - zone_degree * (degree_without_zone / self.trip_ends)
        is_sampled = F.pmod(F.xxhash64("src", F.lit(one_in_n)), F.lit(one_in_n)) == 0
        return (
            self.placed(members)
            .filter(is_sampled)
            .select(F.col("src").alias("zone"), "dst_district", "trips")
            .union(members.select("zone", "district", F.lit(0)))
            .groupBy("zone", "dst_district")
            .agg(F.sum("trips").alias("trips"))
            .join(self._per_zone(members), "zone")
            .join(self._district_ends(members, "dst"), "dst_district")
            .groupBy("zone", "trip_ends")
            .agg(
                F.max(F.struct(gain, is_current, "dst_district")).dst_district.alias(
                    "district"
                )
            )
        )

    def unite_pairs(self, members: DataFrame) -> DataFrame:
        """Merge pairs of districts that are each other's best match by size-normalized gain."""
        expected_trips = F.col("src_ends") * (F.col("dst_ends") / self.trip_ends)
        affinity = (F.col("trips") - expected_trips) / F.sqrt(expected_trips)
        pair_key = ["src_district", "dst_district"]
        mutual_matches = (
            self.placed(members)
            .filter("src_district != dst_district")
            .groupBy(*pair_key)
            .agg(F.sum("trips").alias("trips"))
            .join(self._district_ends(members, "src"), "src_district")
            .join(self._district_ends(members, "dst"), "dst_district")
            .filter(affinity > 0)
            .groupBy("src_district")
            .agg(
                F.max(F.struct(affinity, "dst_district")).dst_district.alias(
                    "dst_district"
                )
            )
            .groupBy(
                F.greatest(*pair_key).alias("district"),
                F.least(*pair_key).alias("united"),
            )
            .count()
            .filter("count = 2")
        )
        joined = members.join(self._per_zone(mutual_matches), "district", "left")
        return joined.withColumn("district", F.coalesce("united", "district"))

    def _district_ends(self, members: DataFrame, endpoint: str) -> DataFrame:
        totals = members.groupBy("district").sum("trip_ends")
        return self._per_zone(totals.toDF(f"{endpoint}_district", f"{endpoint}_ends"))

    def _per_zone(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, self.size)


def detect_communities(clean_trips: DataFrame) -> DataFrame:
    """Return each zone's ``trip_ends`` and ``community_id``, the lowest zone id in its district."""
    graph = ZoneGraph(clean_trips)
    # Splitting a district into its connected components can only increase modularity.
    internal_edges = graph.placed(_maximize_modularity(graph).members).filter(
        "src_district = dst_district"
    )
    components = connected_components(internal_edges).toDF("zone", "part")
    members = graph.zones.join(components, "zone", "left").withColumn(
        "part", F.coalesce("part", "zone")
    )
    community_ids = members.groupBy("part").agg(F.min("zone").alias("community_id"))
    return members.join(community_ids, "part").select(
        F.col("zone").alias("location_id"), "trip_ends", "community_id"
    )


def _maximize_modularity(graph: ZoneGraph) -> CommunityAssignment:
    best = graph.rate(graph.zones.withColumn("district", F.col("zone")))
    one_in_n = 1
    while True:
        previous_modularity = best.modularity
        candidate = graph.rate(graph.move_zones(best.members, one_in_n))
        accepted = candidate if candidate.modularity > previous_modularity else best
        best = graph.rate(graph.unite_pairs(accepted.members))
        if candidate.modularity < previous_modularity - MIN_MODULARITY_GAIN:
            one_in_n *= 2
        elif best.modularity < previous_modularity + MIN_MODULARITY_GAIN:
            return best
