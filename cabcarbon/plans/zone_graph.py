"""Graph queries with zones as vertices and routes as edges."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.graphs.communities import detect_communities
from cabcarbon.graphs.distances import build_distance_edges, compute_shortest_distances
from cabcarbon.graphs.flow_rank import compute_flow_rank
from cabcarbon.plans.trip_data import TripData


def zone_flow_rank(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank zones by each fleet's steady-state trip flow to identify candidate charging sites."""
    return compute_flow_rank(TripData(spark, source_dir, settings).clean_in_period())


def zone_distance_matrix(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute all-pairs shortest driving distances in miles, so rare routes are covered too."""
    data = TripData(spark, source_dir, settings)
    return compute_shortest_distances(
        build_distance_edges(data.clean_in_period(), data.source.zones())
    )


def zone_communities(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect zone communities with mostly internal trips, as candidate areas for emission rules."""
    data = TripData(spark, source_dir, settings)
    communities = detect_communities(data.clean_in_period()).join(
        data.source.zones(), "location_id", "left"
    )
    return communities.select("location_id", "borough", "trip_ends", "community_id")
