"""Cluster pickup zones by their hourly CO2 profile using k-means.

Profiles stay distributed and only the centroids are collected to the driver. MLlib's k-means
initialises from a partition-dependent sample and may leave clusters empty. This implementation uses
deterministic seeding and fixed-point sums, so the same trips always produce the same clusters.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.emissions import sum_kg
from cabcarbon.session import materialize

HOURS = range(24)

# Fixed-point scale factor used to sum shares as integers.
SHARE_UNITS = 2**40

Centre = list[float]


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return total CO2 and a ``profile`` of 24 hourly shares for each pickup zone with emissions."""
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour_of_day", "co2")))
    shares = F.transform(
        F.sequence(F.lit(HOURS[0]), F.lit(HOURS[-1])),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0.0))
        / F.col("total_co2_kg"),
    )
    return (
        trips.filter(F.isnotnull("pu_location_id"))
        .groupBy("pu_location_id", "hour_of_day")
        .agg(sum_kg().alias("co2"))
        .groupBy("pu_location_id")
        .agg(sum_kg("co2").alias("total_co2_kg"), by_hour.alias("by_hour"))
        .filter(F.col("total_co2_kg") > 0)
        .select("pu_location_id", "total_co2_kg", shares.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each zone's ``cluster_no`` and ``squared_distance`` to the nearest centroid.

    Clusters are numbered from 1 in order of their lowest zone ID. Fewer than ``num_clusters`` are
    returned only if there are too few distinct profiles.
    """
    profiles = materialize(profiles)
    centroids: list[Centre] = []
    visited = []
    while centroids not in visited:
        visited.append(centroids)
        centroids = _means(profiles, _seed_centres(profiles, centroids, num_clusters))

    cluster_no = F.col("centre").cast("int").alias("cluster_no")
    return _assign_clusters(profiles, centroids).select(
        "pu_location_id", "total_co2_kg", cluster_no, "squared_distance"
    )


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centre]) -> DataFrame:
    """Add each profile's nearest centroid index (``centre``) and ``squared_distance`` to it."""
    distances: Column = F.expr("""transform(centres, centre -> aggregate(
            zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, part) -> sum + part
        ))""")
    centroids_lit = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return (
        profiles.withColumn("centres", centroids_lit)
        .withColumn("distances", distances)
        .selectExpr(
            *profiles.columns,
            "array_min(distances) AS squared_distance",
            "array_position(distances, array_min(distances)) AS centre",
        )
    )


def _seed_centres(
    profiles: DataFrame, centroids: Sequence[Centre], num_clusters: int
) -> list[Centre]:
    """Seed each missing centroid from the zone with the largest CO2-weighted squared distance."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        distance = F.coalesce("squared_distance", F.lit(1.0))
        candidates = _assign_clusters(profiles, centroids).filter(distance > 0)
        weighted_distance = distance * F.col("total_co2_kg")
        seed = candidates.orderBy(weighted_distance.desc(), "pu_location_id").first()
        if seed is None:
            break
        centroids.append(seed.profile)
    return centroids


def _means(profiles: DataFrame, centroids: Sequence[Centre]) -> list[Centre]:
    """Return the mean profile of each non-empty cluster, ordered by its lowest zone ID."""
    sums_sql = ", ".join(
        f"sum(bigint(rint(profile[{hour}] * {SHARE_UNITS})))" for hour in HOURS
    )
    groups = _assign_clusters(profiles, centroids).groupBy("centre")
    cluster_totals = groups.agg(
        F.min("pu_location_id"), F.count("*"), F.expr(f"array({sums_sql})")
    )
    return [
        [scaled_sum / (num_zones * SHARE_UNITS) for scaled_sum in totals]
        for _, num_zones, totals in sorted(cluster_totals.drop("centre").collect())
    ]
