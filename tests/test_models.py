"""Tests for the models: holdout accuracy, data leakage and detection of injected faults."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabcarbon.models.additive import Formula, Term, fit
from cabcarbon.models.calendar_effects import DIMENSIONS
from cabcarbon.models.distance import estimate_distances
from cabcarbon.models.duration import predict_durations
from cabcarbon.models.forecast import forecast_year
from cabcarbon.models.suspects import score_trips
from cabcarbon.models.zone_clusters import cluster_profiles, hourly_profiles
from cabcarbon.plans import estimates
from cabcarbon.plans.trip_data import TripData
from tests.builders import (
    clean_frame,
    make_frame,
    lookup_frame,
    raw_frame,
    reportable_frame,
    trip,
)
from tests.comparing import (
    assert_same_rows,
    collect_column,
    collect_rows,
    expected_stage_rows,
)


def replace_in_last_year(column, replacement):
    return F.when(F.year("pickup_datetime") == 2024, replacement).otherwise(
        F.col(column)
    )


def mean_absolute_error(predicted, actual):
    return (predicted - actual).abs().mean()


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return TripData(spark, small_dir)


def test_additive_fit_recovers_curves_despite_outliers(spark):
    rng = random.Random(6)
    points = [(rng.uniform(0, 6), rng.randrange(3)) for _ in range(6000)]
    rows = [
        (x, kind, math.sin(x) + kind, 5.0 * (n % 50 == 0))
        for n, (x, kind) in enumerate(points)
    ]
    schema = {"x": "double", "kind": "int", "truth": "double", "fault": "double"}
    df = make_frame(spark, [*rows, (None, 1, 9.0, 0.0)], schema)
    terms = [Term(F.col("x"), 0, 6, knots=25), Term.categories(F.col("kind"), 3)]
    [predicted] = fit(df, [Formula(F.col("truth") + F.col("fault"), terms)])
    abs_errors = collect_column(
        df.select(F.abs(predicted - F.col("truth")).alias("miss")), "miss"
    )
    assert abs_errors[0] is None and abs_errors[-1] < 0.03


def test_distance_model_beats_median_baseline_without_target_leakage(data, small_dir):
    predictions_df = estimate_distances(data.raw())
    trips = predictions_df.toPandas()
    holdout = trips[trips.trip_role == "holdout"]
    clean_trips = expected_stage_rows("in_period", small_dir)
    is_training = clean_trips.pickup_datetime.dt.year < 2024
    baseline_mae = mean_absolute_error(
        clean_trips[is_training].trip_distance.median(), holdout.trip_distance
    )
    assert len(holdout) == (~is_training).sum() and (trips.trip_role == "missing").any()
    assert (
        mean_absolute_error(holdout.estimated_miles, holdout.trip_distance)
        < 0.3 * baseline_mae
    )
    assert trips.estimated_miles.between(0, 100, inclusive="right").all()

    miles = F.col("trip_distance")
    halved_miles = replace_in_last_year(
        "trip_distance", F.when(miles <= 100, miles / 2).otherwise(miles)
    )
    rerun_df = estimate_distances(data.raw().withColumn("trip_distance", halved_miles))
    assert_same_rows(
        rerun_df.drop("trip_distance"), predictions_df.drop("trip_distance")
    )


def test_distance_model_handles_missing_features_but_requires_training_data(spark):
    incomplete_trip = trip(
        seconds=0, miles=None, route=(None, 999), total_amount=float("nan")
    )
    predictions_df = estimate_distances(
        raw_frame(spark, [incomplete_trip, trip("2020-01-01", miles=3.0)])
    )
    assert collect_column(predictions_df, "estimated_miles") == [pytest.approx(3.0)]
    assert collect_column(
        estimate_distances(raw_frame(spark, [incomplete_trip])), "estimated_miles"
    ) == [None]


def test_duration_model_beats_constant_speed_baseline_without_target_leakage(
    data, small_dir
):
    predictions_df = predict_durations(data.clean_in_period())
    trips = predictions_df.toPandas()
    clean_trips = expected_stage_rows("in_period", small_dir)
    seconds = (
        clean_trips.dropoff_datetime - clean_trips.pickup_datetime
    ).dt.total_seconds()
    is_training = seconds.between(60, 10_800) & (
        clean_trips.pickup_datetime.dt.year < 2024
    )
    seconds_per_mile = (
        seconds[is_training].sum() / clean_trips.trip_distance[is_training].sum()
    )
    baseline_mae = mean_absolute_error(
        trips.trip_distance * seconds_per_mile, trips.actual_seconds
    )
    assert len(trips) == seconds.between(60, 10_800).sum() - is_training.sum()
    assert (
        mean_absolute_error(trips.predicted_seconds, trips.actual_seconds)
        < 0.6 * baseline_mae
    )
    assert (trips.predicted_seconds > 0).all()

    leakage_cols = ["dropoff_datetime", "total_amount", "actual_seconds"]
    ten_minutes_later = F.expr("pickup_datetime + INTERVAL 10 MINUTES")
    perturbed_df = predictions_df.withColumns(
        {leakage_cols[0]: ten_minutes_later, leakage_cols[1]: F.lit(1.0)}
    )
    training_df = data.clean_in_period().where("year(pickup_datetime) < 2024")
    rerun_df = predict_durations(
        training_df.union(perturbed_df.select(*training_df.columns))
    )
    assert_same_rows(rerun_df.drop(*leakage_cols), predictions_df.drop(*leakage_cols))


def test_predicted_duration_is_null_without_training_data(spark):
    assert collect_column(
        predict_durations(clean_frame(spark, [trip()])), "predicted_seconds"
    ) == [None]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, folder):
    forecasts = estimates.forecast_monthly_co2(
        spark, request.getfixturevalue(folder)
    ).toPandas()

    def mean_squared_error(predicted):
        return ((predicted - forecasts.actual_co2_kg) ** 2).mean()

    assert mean_squared_error(forecasts.forecast_co2_kg) < mean_squared_error(
        forecasts.last_year_co2_kg
    )
    assert forecasts.forecast_co2_kg.between(0, 1e9).all()


def test_forecast_reproduces_stable_seasonality_and_ignores_target_year(spark):
    history = [
        trip(datetime(year, month, 1), miles=month, route=(zone, 1))
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
        for zone in (None, 5)
    ]
    target_year_trips = [
        trip("2024-02-01", miles=50.0, route=(5, 1)),
        trip("2024-02-01", route=(6, 1)),
    ]
    forecasts = forecast_year(
        reportable_frame(spark, history + target_year_trips), 2024
    ).collect()
    assert len(forecasts) == 24
    for row in forecasts:
        assert row.last_year_co2_kg == pytest.approx(0.4 * row.month_start.month)
        assert row.forecast_co2_kg == pytest.approx(row.last_year_co2_kg)
        assert row.actual_co2_kg == 20 * (
            (row.pu_location_id, row.month_start.month) == (5, 2)
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_calendar_effects_match_trip_level_ridge_regression(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    actual = estimates.calendar_effects_on_co2(spark, source_dir).toPandas()
    actual.index = actual.dimension + "_" + actual.bucket.astype(str)
    for fleet, trips in expected_stage_rows("trips", source_dir).groupby("taxi_type"):
        one_hot = pd.get_dummies(trips[DIMENSIONS].astype(str), dtype=float)
        design = np.column_stack([np.ones(len(trips)), one_hot])
        penalty = np.eye(design.shape[1])[1:]
        target = np.concatenate([trips.trip_co2_kgs, np.zeros(len(penalty))])
        intercept, *effects = np.linalg.lstsq(np.vstack([design, penalty]), target)[0]

        fleet_rows = actual[actual.taxi_type == fleet]
        assert sorted(fleet_rows.index) == sorted(one_hot.columns)
        fleet_rows = fleet_rows.loc[one_hot.columns]
        assert list(fleet_rows.trips) == list(one_hot.sum())
        np.testing.assert_allclose(
            fleet_rows.avg_co2, one_hot.T @ trips.trip_co2_kgs / one_hot.sum()
        )
        np.testing.assert_allclose(
            fleet_rows.adjusted_co2, intercept + np.array(effects), rtol=1e-9
        )


def test_zones_are_assigned_to_nearest_centroid(spark, data, small_dir):
    clusters_df = estimates.cluster_zones_by_hourly_co2(spark, small_dir)
    actual = clusters_df.toPandas().set_index("pu_location_id").sort_index()
    totals = expected_stage_rows("trips", small_dir).pivot_table(
        "trip_co2_kgs", "pu_location_id", "hour_of_day", "sum", fill_value=0
    )
    profiles = totals.div(totals.sum(axis=1), axis=0)
    centroids = profiles.groupby(actual.cluster_no.to_numpy()).mean().to_numpy()
    squared_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    assert list(actual.cluster_no.unique()) == [1, 2, 3, 4]
    np.testing.assert_allclose(actual.total_co2_kg, totals.sum(axis=1))
    np.testing.assert_array_equal(
        actual.cluster_no, squared_distances.argmin(axis=1) + 1
    )
    np.testing.assert_allclose(
        actual.squared_distance, squared_distances.min(axis=1), atol=1e-10
    )
    assert_same_rows(
        cluster_profiles(hourly_profiles(data.reportable()).repartition(7)), clusters_df
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hour_by_zone = {9: "08", 3: "17", 5: "08", None: "01"}
    trips = [
        trip(f"2020-01-01 {hour}:00", route=(zone, 1))
        for zone, hour in hour_by_zone.items()
    ]
    clusters_df = cluster_profiles(hourly_profiles(reportable_frame(spark, trips)))
    assert collect_rows(clusters_df.drop("total_co2_kg")) == [
        (3, 1, 0.0),
        (5, 2, 0.0),
        (9, 2, 0.0),
    ]


def test_injected_faults_are_flagged_and_classified(spark):
    rng = random.Random(7)

    def make_random_trip(zone, **overrides):
        miles = zone * rng.lognormvariate(0, 0.08)
        defaults = {"miles": miles, "seconds": 240 * miles * rng.lognormvariate(0, 0.1)}
        defaults["total_amount"] = (3 + 3 * miles) * rng.lognormvariate(0, 0.05)
        pickup = datetime(2020, 1, 1) + timedelta(minutes=rng.randrange(500_000))
        return trip(pickup, **defaults | {"route": (zone, 1)} | overrides)

    faulty_trips = [
        ("distance", make_random_trip(3, miles=60.0)),
        ("distance", make_random_trip(8, miles=0.01)),
        ("duration", make_random_trip(2, seconds=9000)),
        ("duration", make_random_trip(2, seconds=-5)),
        ("fare", make_random_trip(2, total_amount=400.0)),
        ("route", make_random_trip(9, route=(1, 1))),
    ]
    normal_trips = [make_random_trip(rng.randrange(1, 11)) for _ in range(1500)]
    normal_trips.append(make_random_trip(4, total_amount=None, route=(None, None)))
    trips_df = clean_frame(spark, normal_trips + [record for _, record in faulty_trips])
    scored = (
        score_trips(trips_df, lookup_frame(spark))
        .toPandas()
        .set_index("pickup_datetime")
    )

    assert (
        len(scored) == len(normal_trips) + len(faulty_trips)
        and scored.suspect_score.notna().all()
    )
    expected_faults = {
        record["pickup_datetime"]: fault for fault, record in faulty_trips
    }
    assert scored.likely_fault.dropna().to_dict() == expected_faults
    assert scored.excess_co2_kg.max() == pytest.approx((60 - 3) * 0.4, rel=0.02)
    assert scored.excess_co2_kg.min() == pytest.approx(-8 * 0.4, rel=0.25)


def test_faults_are_detected_without_overflagging_unknown_zones(spark, medium_dir):
    data = TripData(spark, medium_dir)
    unknown_zone_ids = collect_column(
        data.source.zones().where("service_zone IS NULL"), "location_id"
    )
    is_injected = F.pmod(F.xxhash64("pickup_datetime"), F.lit(100)) == 0
    miles = F.col("trip_distance") * F.when(is_injected, 5).otherwise(1)
    scored_df = score_trips(
        data.clean_in_period().withColumn("trip_distance", miles), data.factors()
    )

    is_unknown = F.col("pu_location_id").isin(unknown_zone_ids) | F.col(
        "do_location_id"
    ).isin(unknown_zone_ids)
    group = (
        F.when(is_injected, "planted").when(is_unknown, "unknown").otherwise("known")
    )
    flag_rates = dict(
        scored_df.groupBy(group)
        .agg(F.avg(F.isnotnull("likely_fault").cast("int")))
        .collect()
    )
    assert flag_rates["planted"] > 0.95 and flag_rates["known"] < 0.06
    assert flag_rates["unknown"] < 1.5 * flag_rates["known"]
