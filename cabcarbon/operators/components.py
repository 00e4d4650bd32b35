"""Connected components of a graph of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node is merged into its neighbour with the lowest hash. Components shrink by
a constant factor per iteration, so even a path graph converges in O(log n) iterations.
The first iterations use the lowest node ID instead, which contracts star graphs immediately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.session import materialize, snapshot

ORDERED_STEPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by a ``src``/``dst`` edge.

    Edges are undirected. Nodes may be of any orderable type, including structs. Each component is
    labelled with one of its nodes, chosen deterministically.
    """
    mappings = []
    remaining = materialize(edges.select("src", "dst").filter("src != dst"))
    while not remaining.isEmpty():
        mappings.append(materialize(_select_leaders(remaining, len(mappings))))
        remaining = snapshot(
            relabel_nodes(remaining, mappings[-1]).filter("src != dst").distinct()
        )

    components = mappings.pop() if mappings else remaining.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def relabel_nodes(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``component``. Unmapped nodes are unchanged."""
    for endpoint in ("src", "dst"):
        joined = edges.join(
            components.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        edges = joined.withColumn(endpoint, F.coalesce("component", endpoint)).select(
            *edges.columns
        )
    return edges


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(node_col: str):
        priority = (
            F.lit(0)
            if iteration < ORDERED_STEPS
            else F.xxhash64(node_col, F.lit(iteration))
        )
        return F.struct(priority.alias("lot"), F.col(node_col).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.least(build_sort_key("src"), build_sort_key("dst")).alias("winner"),
    )
    return endpoints.groupBy("node").agg(F.min("winner")["node"].alias("component"))
