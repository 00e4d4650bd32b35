"""Predict trip duration from distance, pickup time and route."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.numeric import clamp, safe_divide
from cabcarbon.functions.trips import ROUTE_KEY, has_route, trip_seconds
from cabcarbon.models.additive import Formula, Term, fit
from cabcarbon.models.features import (
    VALID_SECONDS_RANGE,
    fleet_term,
    is_held_out,
    report_errors,
    traffic_terms,
    year_term,
)
from cabcarbon.operators.joins import join_lookup
from cabcarbon.schemas import TRIP_KEY
from cabcarbon.session import cached, materialize

# Trip count at which a route's effect is shrunk to half of its mean residual.
ROUTE_PRIOR_TRIPS = 30


def predict_durations(
    clean_trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``actual_seconds`` and ``predicted_seconds`` for holdout trips with a valid duration.

    Log duration is modeled as a curve in distance plus hour, weekday, year and fleet effects,
    fitted with the last year held out. Each route then adds its mean residual, shrunk towards zero
    for routes with few trips. The error is logged against a constant-speed baseline.
    """
    seconds = F.col("actual_seconds")
    miles = F.col("trip_distance")
    labeled = clean_trips.withColumn("actual_seconds", trip_seconds())
    distance = Term(
        F.log(miles), math.log(0.01), math.log(settings.limits.max_miles), knots=28
    )
    terms = [distance, *traffic_terms(), year_term(settings), fleet_term(settings)]

    with cached(labeled.filter(seconds.between(*VALID_SECONDS_RANGE))) as trips:
        training = trips.filter(~is_held_out(settings))
        [log_prediction] = fit(training, [Formula(F.log(seconds), terms)])
        residual_sum = F.sum(clamp(F.col("residual"), -1, 1))
        route_effects = materialize(
            training.filter(has_route())
            .withColumn("residual", F.log(seconds) - log_prediction)
            .groupBy(*ROUTE_KEY)
            .agg(
                (residual_sum / (F.count("*") + ROUTE_PRIOR_TRIPS)).alias(
                    "route_effect"
                )
            )
        )
        predictions = materialize(
            join_lookup(
                trips.filter(is_held_out(settings)), route_effects, ROUTE_KEY, "left"
            )
            .withColumn(
                "estimate", F.exp(log_prediction + F.zeroifnull("route_effect"))
            )
            .withColumn(
                "predicted_seconds", clamp(F.col("estimate"), *VALID_SECONDS_RANGE)
            )
            .select(*TRIP_KEY, seconds, "predicted_seconds")
        )
        [seconds_per_mile] = training.agg(
            safe_divide(F.sum(seconds), F.sum(miles))
        ).first()
    report_errors(
        predictions, "actual_seconds", "predicted_seconds", miles * seconds_per_mile
    )
    return predictions
