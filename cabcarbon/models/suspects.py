"""Anomaly scoring for clean trips whose distance, duration, fare and route are inconsistent."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.emissions import co2_kg
from cabcarbon.models.distance import (
    ESTIMATORS,
    DistanceWitnesses,
    median_of_three,
    with_log_features,
)
from cabcarbon.operators.factors import GRAMS, total_factors
from cabcarbon.schemas import TRIP_KEY
from cabcarbon.session import snapshot

# A trip is flagged if the absolute z-score for any distance estimator exceeds this value.
THRESHOLD = 5.0


def score_trips(
    clean_trips: DataFrame,
    lookup: DataFrame,
    settings: Settings = DEFAULTS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each trip with an anomaly score, its most likely faulty field and the CO2 impact.

    The estimators are fitted on the input trips. Added columns:

    * ``fare_z``, ``duration_z``, ``route_z``: recorded minus estimated log distance, divided by the
      estimator's spread. Null if the estimator has no usable input.
    * ``suspect_score``: the largest absolute z-score. An amount or duration too implausible to
      produce an estimate scores twice the threshold.
    * ``likely_fault``: null up to the threshold. Above it, ``distance`` if most estimators
      disagree with the distance in the same direction, otherwise the highest-scoring estimator.
    * ``expected_miles``: the consensus distance estimate.
    * ``reported_co2_kg``: the trip's contribution to reported CO2.
    * ``excess_co2_kg``: the portion caused by a faulty distance; negative if it is under-recorded.
    """
    features = snapshot(with_log_features(clean_trips, F.lit(True)))
    model = DistanceWitnesses.learn(features, settings)

    z_scores = {
        f"{name}_z": (F.col("log_miles") - F.col(name)) / F.col(f"{name}_spread")
        for name in ESTIMATORS
    }
    was_recorded = {"fare": F.isnotnull("total_amount"), "duration": F.lit(True)}
    estimator_scores = {
        name: F.coalesce(
            F.abs(f"{name}_z"),
            F.when(was_recorded.get(name, F.lit(False)), 2 * threshold),
        )
        for name in ESTIMATORS
    }
    max_score = F.col("suspect_score")
    num_estimates = sum(F.isnotnull(name).cast("int") for name in ESTIMATORS)
    # Agreement between two independent estimators justifies a lower threshold than one alone.
    majority_disagrees = F.abs(
        median_of_three(*map(F.col, z_scores))
    ) > threshold / math.sqrt(2)
    fault = F.when((num_estimates > 1) & majority_disagrees, "distance").otherwise(
        F.coalesce(
            *[
                F.when(score == max_score, name)
                for name, score in estimator_scores.items()
            ]
        )
    )
    residual_miles = F.col("trip_distance") - F.col("expected_miles")
    excess_miles = F.when(
        F.col("likely_fault") == "distance", residual_miles
    ).otherwise(0.0)
    return (
        model.consult(features)
        .join(F.broadcast(total_factors(lookup, settings)), "cab_color", "left")
        .withColumns(z_scores | {"expected_miles": F.exp("consensus")})
        .withColumn("suspect_score", F.greatest(*estimator_scores.values()))
        .withColumn("likely_fault", F.when(max_score > threshold, fault))
        .select(
            *TRIP_KEY,
            *z_scores,
            "suspect_score",
            "likely_fault",
            "expected_miles",
            co2_kg(F.col("trip_distance"), F.col(GRAMS)).alias("reported_co2_kg"),
            co2_kg(excess_miles, F.col(GRAMS)).alias("excess_co2_kg"),
        )
    )
