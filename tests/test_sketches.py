"""Tests that approximate results match the exact results within their error bounds."""

import pytest
from pyspark.sql import functions as F

from cabcarbon import Settings
from cabcarbon.analysis import sketches
from cabcarbon.analysis.sampling import draw_stratified_sample
from cabcarbon.functions.trips import ROUTE_KEY
from cabcarbon.plans import estimates
from cabcarbon.plans.trip_data import TripData
from cabcarbon.schemas import TRIP_KEY
from tests.builders import clean_frame, trip
from tests.comparing import assert_same_rows, collect_rows, expected_stage_rows


def assert_near_rank(values, estimate, quantile, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approximate_medians(spark, medium_dir):
    raw = expected_stage_rows("raw", medium_dir).query(
        "0 <= trip_distance <= 200 and 0 <= passenger_count <= 8"
        " and '2015-01-01' <= pickup_datetime < '2025-01-01'"
    )
    for profile in estimates.approx_raw_profile(spark, medium_dir).collect():
        group = raw[raw.cab_color == profile.cab_color]
        assert profile[1:4] == (
            len(group),
            group.trip_distance.min(),
            group.trip_distance.max(),
        )
        assert_near_rank(group.trip_distance, profile.med_miles, 0.5, 0.001)
        assert_near_rank(group.passenger_count, profile.med_pax, 0.5, 0.001)


def test_co2_quantiles_use_only_stored_sketches(spark, medium_dir, tmp_path):
    settings = Settings(store_dir=str(tmp_path))
    estimates.approx_co2_quantiles(spark, medium_dir, settings)
    actual = estimates.approx_co2_quantiles(
        spark, "no source is needed now", settings
    ).collect()

    trips = expected_stage_rows("trips", medium_dir)
    assert len(actual) == 2 * 11 * 3
    for row in actual:
        group = trips[trips.taxi_type == row.taxi_type]
        group = (
            group[group.pickup_year == row.pickup_year] if row.pickup_year else group
        )
        assert row.trips == len(group)
        assert_near_rank(group.trip_co2_kgs, row.co2_kg, row.pct / 100, 0.005)


def test_distinct_routes(spark, medium_dir):
    trips = expected_stage_rows("in_period", medium_dir).dropna(subset=ROUTE_KEY)
    formats = {"month": "%Y-%m-01", "year": "%Y-01-01", "all": "2015-01-01"}
    expected = {
        (fleet, grain, start): (len(group), len(group[ROUTE_KEY].drop_duplicates()))
        for grain, date_format in formats.items()
        for (fleet, start), group in trips.groupby(
            ["cab_color", trips.pickup_datetime.dt.strftime(date_format)]
        )
    }
    actual = estimates.approx_distinct_routes(spark, medium_dir).collect()
    assert len(actual) == len(expected)
    for fleet, grain, start, count, routes in actual:
        exact_count, exact_routes = expected[fleet, grain, str(start)]
        assert count == exact_count
        assert routes == pytest.approx(exact_routes, rel=0.05, abs=2)


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    origin = F.when(row_id < 50_000, F.floor(F.log2(row_id + 1)) - 20).otherwise(row_id)
    trips = (
        spark.range(200_000)
        .select(F.lit("yellow"), origin, F.lit(1))
        .toDF("cab_color", *ROUTE_KEY)
    )
    exact_counts = dict(
        collect_rows(trips.groupBy(ROUTE_KEY[0]).count().filter("count >= 400"))
    )

    actual = sketches.estimate_frequent_routes(trips.repartition(3)).collect()
    frequent_zones = {zone for zone, count in exact_counts.items() if count >= 800}
    assert frequent_zones <= {row[1] for row in actual}
    for route in actual:
        assert route.fleet_trips == 200_000
        assert route.approx_trips == pytest.approx(
            exact_counts[route.pu_location_id], abs=200
        )


def test_stratified_sample_has_exact_size_and_ignores_row_order(spark):
    stratum_sizes = {
        "2020-01-01": 1,
        "2020-02-01": 100,
        "2020-03-01": 101,
        "2020-04-01": 30_001,
    }
    rows = [
        trip(day, total_amount=n or None)
        for day, size in stratum_sizes.items()
        for n in range(size)
    ]
    trips = clean_frame(spark, rows)
    sample = draw_stratified_sample(trips)
    assert collect_rows(sample.groupBy("stratum_trips", "sample_weight").count()) == [
        (1, 1.0, 1),
        (100, 100.0, 1),
        (101, 50.5, 2),
        (30_001, 30_001 / 301, 301),
    ]
    assert sample.select(*TRIP_KEY).exceptAll(trips).isEmpty()
    assert_same_rows(
        draw_stratified_sample(clean_frame(spark, rows[::-1]).repartition(5)), sample
    )


def test_weighted_sample_estimates_total_miles(spark, medium_dir):
    trips = TripData(spark, medium_dir).clean_in_period()
    [exact_miles] = trips.agg(F.sum("trip_distance")).first()
    sample = draw_stratified_sample(trips, 20)
    [estimate] = sample.selectExpr("sum(trip_distance * sample_weight)").first()
    assert estimate == pytest.approx(exact_miles, rel=0.1)
