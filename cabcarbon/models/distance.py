"""Estimate trip distance with an ensemble of three estimators: fare, duration and route.

CO2 is computed from the recorded distance alone, so a bad distance either gets the trip dropped in
cleaning or distorts its CO2. Each estimator predicts log miles from its own columns only, so the
other two still agree when one is missing or wrong.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.numeric import clamp
from cabcarbon.functions.trips import (
    ROUTE_KEY,
    has_route,
    is_pickup_in_period,
    trip_seconds,
)
from cabcarbon.models.additive import Formula, Term, fit
from cabcarbon.models.features import (
    VALID_SECONDS_RANGE,
    fleet_term,
    is_held_out,
    report_errors,
    traffic_terms,
    year_term,
)
from cabcarbon.operators.cleaning import (
    has_passengers,
    has_valid_distance,
    has_valid_duration,
)
from cabcarbon.operators.joins import join_lookup
from cabcarbon.operators.quantiles import exact_percentiles
from cabcarbon.schemas import TRIP_KEY
from cabcarbon.session import cached, materialize

ESTIMATORS = ("fare", "duration", "route")

# Amounts in this range are predictive of distance. Reversed fares use their absolute value.
VALID_AMOUNT_RANGE = (2, 1_000)
MIN_ESTIMATED_MILES = 0.01

# Bounds on an estimator's spread, in log miles. The lower bound caps its weight, and the upper
# bound is the default when no errors have been observed.
SPREAD_RANGE = (0.02, 1.0)

# Trip count at which a route's own errors get the same weight as the zone-level prior.
ROUTE_PRIOR_TRIPS = 10


@dataclass(frozen=True)
class DistanceWitnesses:
    """The fitted estimators and their ``spreads`` (error standard deviations) by column name."""

    by_fare: Column
    by_duration: Column
    routes: DataFrame
    spreads: dict[str, Column]

    @classmethod
    def learn(
        cls, features: DataFrame, settings: Settings = DEFAULTS
    ) -> "DistanceWitnesses":
        """Fit on ``with_log_features`` rows that have ``log_miles``. Cache or store them first."""
        labeled = features.filter(F.isnotnull("log_miles"))
        target = F.col("log_miles")
        fleet = fleet_term(settings)
        amount = Term(F.col("log_amount"), *map(math.log, VALID_AMOUNT_RANGE), knots=24)
        seconds = Term(
            F.col("log_seconds"), *map(math.log, VALID_SECONDS_RANGE), knots=16
        )
        by_fare, by_duration = fit(
            labeled,
            [
                Formula(target, [amount, year_term(settings), fleet]),
                Formula(target, [seconds, *traffic_terms(), fleet]),
            ],
        )
        routes = labeled.filter(has_route()).groupBy(*ROUTE_KEY)
        routes = routes.agg(
            F.sum(target).alias("route_sum"), F.count("*").alias("route_trips")
        )
        unweighted_model = cls(by_fare, by_duration, materialize(routes), {})
        estimates = unweighted_model._testify(labeled)
        spreads = _fit_spreads(estimates)
        routes = materialize(_with_route_errors(estimates, spreads["route_spread"]))
        spreads["route_spread"] = _smoothed_route_spread(spreads["route_spread"])
        return cls(by_fare, by_duration, routes, spreads)

    def _testify(self, features: DataFrame) -> DataFrame:
        # Use the leave-one-out route mean to avoid target leakage.
        by_route = F.try_divide(
            F.col("route_sum") - F.zeroifnull("log_miles"), _leave_one_out_count()
        )
        estimate_cols = dict(
            zip(ESTIMATORS, [self.by_fare, self.by_duration, by_route])
        )
        return join_lookup(features, self.routes, ROUTE_KEY, "left").withColumns(
            estimate_cols
        )

    def consult(self, features: DataFrame) -> DataFrame:
        """Add each estimator's prediction and spread, and their ``consensus``, all in log miles.

        The consensus is the precision-weighted mean of the predictions, each clipped to within two
        of its spreads from the median. It is null if all predictions are null.
        """
        median = F.col("middle")
        weighted_deviations = []
        weights = []
        for name in ESTIMATORS:
            spread = F.col(f"{name}_spread")
            deviation = F.greatest(
                F.least(F.col(name) - median, 2 * spread), -2 * spread
            )
            weights.append(F.zeroifnull(spread**-2))
            weighted_deviations.append(F.zeroifnull(deviation) * weights[-1])
        return (
            self._testify(features)
            .withColumns(self.spreads)
            .withColumn("middle", median_of_three(*map(F.col, ESTIMATORS)))
            .withColumn(
                "consensus",
                median + F.try_divide(sum(weighted_deviations), sum(weights)),
            )
        )


def _fit_spreads(estimates: DataFrame) -> dict[str, Column]:
    """Fit each estimator's ``<name>_spread`` as a function of its prediction, propagating nulls.

    Short trips have larger relative errors, since the base fare or a single red light matters more.
    Errors are capped so that bad records do not inflate the spread.
    """
    min_spread, max_spread = SPREAD_RANGE

    def summarize_errors(name: str) -> Column:
        abs_error = clamp(F.abs(F.col(name) - F.col("log_miles")), 0, max_spread)
        return F.struct(F.avg(abs_error), F.regr_slope(abs_error, name), F.avg(name))

    spreads = {}
    for name, (mae, slope, mean) in zip(
        ESTIMATORS, estimates.agg(*map(summarize_errors, ESTIMATORS)).first()
    ):
        # Convert the mean absolute error to a standard deviation, assuming normal errors.
        base_spread = max_spread if mae is None else mae * math.sqrt(math.pi / 2)
        growth_rate = slope / mae if slope and mae > min_spread else 0.0
        spread = base_spread * F.exp(growth_rate * (F.col(name) - (mean or 0.0)))
        spreads[f"{name}_spread"] = clamp(
            spread, max(min_spread, base_spread / 2), max_spread
        )
    return spreads


def _leave_one_out_count() -> Column:
    return F.col("route_trips") - F.isnotnull("log_miles").cast("int")


def _scaled_route_error(base_spread: Column) -> Column:
    """Return a trip's route estimate error relative to the typical error for that route length."""
    abs_error = clamp(F.abs(F.col("route") - F.col("log_miles")), 0, SPREAD_RANGE[1])
    return abs_error * math.sqrt(math.pi / 2) / base_spread


def _with_route_errors(estimates: DataFrame, base_spread: Column) -> DataFrame:
    """Return each route with its total error and the larger of its zones' smoothed mean errors.

    This exposes placeholder zones for unknown locations, since none of their routes is predictive.
    """
    error = _scaled_route_error(base_spread)
    routes = (
        estimates.filter(has_route())
        .groupBy(*ROUTE_KEY, "route_sum", "route_trips")
        .agg(
            F.zeroifnull(F.sum(error)).alias("route_misses"),
            F.count(error).alias("judged"),
        )
    )
    zone_errors = [
        (F.sum("route_misses").over(zone_window) + ROUTE_PRIOR_TRIPS)
        / (F.sum("judged").over(zone_window) + ROUTE_PRIOR_TRIPS)
        for zone_window in map(Window.partitionBy, ROUTE_KEY)
    ]
    return routes.withColumn("zone_miss", F.greatest(*zone_errors)).drop("judged")


def _smoothed_route_spread(base_spread: Column) -> Column:
    """Return the leave-one-out route spread, shrunk towards the zone prior for sparse routes.

    The spread is widened further to reflect the uncertainty of a small-sample mean.
    """
    error_sum = F.col("route_misses") - F.zeroifnull(_scaled_route_error(base_spread))
    scale = (error_sum + ROUTE_PRIOR_TRIPS * F.col("zone_miss")) / (
        _leave_one_out_count() + ROUTE_PRIOR_TRIPS
    )
    uncertainty = F.sqrt(1 + F.try_divide(F.lit(1), _leave_one_out_count()))
    return clamp(base_spread * scale * uncertainty, *SPREAD_RANGE)


def median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three values, ignoring nulls."""
    min_plus_max = F.least(first, second, third) + F.greatest(first, second, third)
    return F.coalesce(first + second + third - min_plus_max, min_plus_max / 2)


def with_log_features(trips: DataFrame, is_training: Column) -> DataFrame:
    """Add the log-transformed features, and the ``log_miles`` label for training rows only."""
    amount = F.abs("total_amount")
    seconds = trip_seconds()
    return trips.withColumns(
        {
            "log_amount": F.when(amount.between(*VALID_AMOUNT_RANGE), F.log(amount)),
            "log_seconds": F.when(
                seconds.between(*VALID_SECONDS_RANGE), F.log(seconds)
            ),
            "log_miles": F.when(is_training, F.log("trip_distance")),
        }
    )


def estimate_distances(
    raw_trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute ``estimated_miles`` for trips that cleaning drops only for an invalid distance.

    Their ``trip_role`` is ``missing``. Valid trips from the last year are also scored, as
    ``holdout``, and their error is logged against a median-distance baseline.
    """
    limits = settings.limits
    in_scope = (
        is_pickup_in_period(settings.period)
        & has_passengers()
        & has_valid_duration(limits)
    )
    is_valid = has_valid_distance(limits).eqNullSafe(True)
    role = (
        F.when(~is_valid, "missing")
        .when(is_held_out(settings), "holdout")
        .otherwise("training")
    )
    trips = (
        raw_trips.filter(in_scope)
        .select(*TRIP_KEY)
        .distinct()
        .withColumn("trip_role", role)
    )
    is_training = F.col("trip_role") == "training"

    with cached(with_log_features(trips, is_training)) as features:
        model = DistanceWitnesses.learn(features, settings)
        median_row = exact_percentiles(
            features.filter(is_training),
            ["trip_role"],
            F.col("trip_distance"),
            {"miles": 0.5},
        ).first()
        median = F.lit(median_row and median_row.miles).cast("double")
        miles = clamp(
            F.coalesce(F.exp("consensus"), median),
            MIN_ESTIMATED_MILES,
            limits.max_miles,
        )
        scored = model.consult(features.filter(~is_training))
        estimates = materialize(
            scored.select(*TRIP_KEY, "trip_role", miles.alias("estimated_miles"))
        )
    holdout = estimates.filter(F.col("trip_role") == "holdout")
    report_errors(holdout, "trip_distance", "estimated_miles", median)
    return estimates
