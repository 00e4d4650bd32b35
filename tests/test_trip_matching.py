"""Tests for trip-matching analyses, checked against brute-force pairwise implementations."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from cabcarbon.analysis.activity import (
    compute_daily_peak_concurrency,
    compute_hourly_emissions,
)
from cabcarbon.analysis.near_duplicates import find_near_duplicate_trips
from cabcarbon.analysis.pooling import summarize_poolable_by_month
from tests.builders import clean_frame, reportable_frame, trip
from tests.comparing import collect_column, collect_rows, measure_shuffles

MIDNIGHT = datetime(2020, 3, 1)


def after(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def scattered_points(rng):
    return {(rng.randrange(-80, 80) * 10, rng.randrange(150) * 10) for _ in range(190)}


def points_across_corners(rng):
    """Generate pairs of (pickup, dropoff) clusters 60s apart on both axes, with sub-second jitter."""
    return {
        (
            600 * pair + 30 + dx + rng.randrange(8) / 32,
            900 + 30 + dy + rng.randrange(8) / 32,
        )
        for pair in range(60)
        for dx, dy in [(0, 0), (60, rng.choice([-60, 60]))] * 2
    }


@pytest.mark.parametrize("make_points", [scattered_points, points_across_corners])
def test_near_duplicate_clusters_match_brute_force(spark, make_points):
    points = sorted(make_points(random.Random(3)))
    cluster_by_point = {point: {point} for point in points}
    for a, b in combinations(points, 2):
        if abs(a[0] - b[0]) <= 60 and abs(a[1] - b[1]) <= 60:
            merged = cluster_by_point[a] | cluster_by_point[b]
            cluster_by_point.update(dict.fromkeys(merged, merged))
    expected = [
        (
            after(x),
            after(y),
            len(cluster),
            *map(after, min(cluster)),
            (x, y) == min(cluster),
        )
        for (x, y), cluster in cluster_by_point.items()
        if len(cluster) > 1
    ]

    trips = [
        trip(after(x), y - x, route=(None, 2), total_amount=None) for x, y in points
    ]
    result_df = find_near_duplicate_trips(clean_frame(spark, trips * 2))
    assert (
        collect_rows(
            result_df, "pickup_datetime", "dropoff_datetime", *result_df.columns[-4:]
        )
        == expected
    )


def test_transitive_matches_across_days_form_one_cluster(spark):
    chained_trips = [trip(after(60 * i)) for i in range(4000)]
    unmatched_trips = [trip(after(-60.000001)), trip(after(30), cab_color="green")]
    unmatched_trips.append(trip(after(30), miles=9.0))
    result_df = find_near_duplicate_trips(
        clean_frame(spark, chained_trips + unmatched_trips)
    )
    assert collect_rows(result_df.groupBy("cluster_size", "kept_pickup").count()) == [
        (4000, MIDNIGHT, 4000)
    ]


def test_pooling_requires_distinct_rides_within_time_and_capacity_limits(spark):
    def make_pair(zone, passengers, other_passengers, gap, **overrides):
        first = trip(after(-100), route=(zone, 1), passenger_count=passengers)
        second = trip(
            after(gap - 100),
            route=(zone, 1),
            passenger_count=other_passengers,
            **overrides,
        )
        return [first, second]

    poolable = make_pair(1, 1, 3, 300, cab_color="green") + make_pair(
        2, 2, 2, 0, miles=5.0
    )
    unpoolable = (
        make_pair(3, 1, 1, 300.000001) + make_pair(4, 2, 3, 1) + make_pair(5, 1, -1, 1)
    )
    unpoolable += make_pair(6, 1, 2, 0) + make_pair(None, 1, 1, 1)
    monthly_df = summarize_poolable_by_month(
        reportable_frame(spark, poolable + unpoolable)
    )
    assert sum(collect_column(monthly_df, "trips")) == 14
    assert sum(collect_column(monthly_df, "poolable_trips")) == 4
    assert sum(collect_column(monthly_df, "poolable_co2_kg")) == 4 + 2 + 4 + 2


def test_poolable_trip_count_matches_brute_force(spark):
    rng = random.Random(9)
    rides = {
        (
            rng.randrange(40),
            rng.randrange(-1200, 1200, 25) + rng.choice([0, 0, 0.5]),
            passengers,
        )
        for passengers in rng.choices([1, 2, 2, 3, 3, 4], k=500)
    }
    expected = sum(
        any(
            z == zone and 0 < abs(t - pickup) <= 300 and p + passengers <= 4
            for z, t, p in rides
        )
        for zone, pickup, passengers in rides
    )
    trips = [
        trip(after(pickup), route=(zone, 1), passenger_count=passengers)
        for zone, pickup, passengers in rides
    ]
    monthly_df = summarize_poolable_by_month(reportable_frame(spark, trips))
    assert sum(collect_column(monthly_df, "poolable_trips")) == expected


@pytest.mark.parametrize("step", [300, 1 / 64])
def test_daily_peak_concurrency_matches_brute_force(spark, step):
    rng = random.Random(4)
    starts = [rng.randrange(-300, 300) * step for _ in range(150)]
    intervals = {
        (start, start + step * rng.choice([1, 3, 24, 288])) for start in starts
    }
    peaks = {}
    for instant in sorted({*starts, *range(-2 * 86_400, 3 * 86_400, 86_400)}):
        active_count = sum(start <= instant < end for start, end in intervals)
        if active_count > peaks.get(after(instant).date(), (0,))[0]:
            peaks[after(instant).date()] = (active_count, after(instant))

    trips = [trip(after(start), end - start) for start, end in intervals] + [
        trip(seconds=0)
    ]
    expected = [("yellow", day, *peak) for day, peak in peaks.items()]
    assert (
        collect_rows(compute_daily_peak_concurrency(clean_frame(spark, trips)))
        == expected
    )


def test_co2_is_prorated_across_trip_hours(spark):
    trips = [trip(after(-900), 900 + 3600, miles=12.5), trip(after(7200), -60)]
    assert collect_rows(
        compute_hourly_emissions(reportable_frame(spark, trips)).drop("taxi_type")
    ) == [
        (after(-3600), 1, 1.0),
        (MIDNIGHT, 1, 4.0),
        (after(7200), 1, 4.0),
    ]


def test_isolated_trips_shuffle_about_once_and_near_duplicates_match_across_buckets(
    spark,
):
    isolated_trips = [trip(after(1201 * i)) for i in range(4000)]
    shuffles = measure_shuffles(
        spark,
        lambda: find_near_duplicate_trips(clean_frame(spark, isolated_trips)).collect(),
    )
    assert sum(shuffle.rows for shuffle in shuffles) < 1.25 * len(isolated_trips)

    near_duplicates = [trip(after(1201 * i + 60)) for i in range(500)]
    result_df = find_near_duplicate_trips(
        clean_frame(spark, isolated_trips + near_duplicates)
    )
    assert collect_column(result_df, "cluster_size") == [2] * 1000
