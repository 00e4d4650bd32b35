"""Tests for the trend, completeness and speed analyses on small, hand-computed cases."""

from datetime import date, datetime

import pytest

from cabcarbon import Period, Settings
from cabcarbon.analysis import completeness, trends
from cabcarbon.analysis.factor_studies import compute_totals_with_speed_factors
from cabcarbon.schemas import FACTOR_SCHEMA
from tests.builders import (
    clean_frame,
    make_frame,
    lookup_frame,
    raw_frame,
    reportable_frame,
    trip,
)
from tests.comparing import collect_rows


@pytest.mark.parametrize(
    ("next_year", "effects"),
    [
        ([(1, 5.0), (1, 5.0), (None, 15.0), (None, 15.0)], (8, 0, 0)),
        ([(None, 15.0), (None, 15.0)], (0, 4, 0)),
        ([(1, 10.0), (None, 15.0)], (0, 0, 2)),
    ],
)
def test_decomposition_attributes_single_cause_to_one_effect(spark, next_year, effects):
    trips_by_day = {"2019-06-01": [(1, 5.0), (None, 15.0)], "2020-06-01": next_year}
    trips = [
        trip(day, miles=miles, route=(zone, 1))
        for day in trips_by_day
        for zone, miles in trips_by_day[day]
    ]
    [(_, year, *actual)] = collect_rows(
        trends.decompose_yearly_change(reportable_frame(spark, trips))
    )
    assert year == 2020 and actual == pytest.approx([sum(effects), *effects])


def test_missing_days_are_interpolated_from_same_weekday(spark):
    monday_trips = [trip("2024-01-08", miles=10.0), trip("2024-01-29", miles=40.0)]
    settings = Settings(period=Period(2024, 2024))
    daily_totals = trends.compute_daily_totals(
        reportable_frame(spark, monday_trips), settings
    )
    january = completeness.interpolate_missing_days(daily_totals).filter(
        "month_start = '2024-01-01'"
    )
    green, yellow = collect_rows(january.drop("month_start"))
    assert green == ("GREEN", 31, 0, 0, 0)
    assert yellow[1:] == pytest.approx((29, 4 + 16, 4 + 8 + 12, 44))


def test_trip_is_attributed_to_earliest_arriving_file(spark):
    on_time = trip("2020-01-05")
    late = trip("2020-01-06", miles=5.0, file_id=2)
    unmatched = trip("2020-01-07", miles=5.0, file_id=9)
    duplicates = [on_time | {"file_id": 2}, late | {"file_id": 9}]
    raw = raw_frame(spark, [on_time, late, unmatched, *duplicates])
    files = make_frame(
        spark,
        [("yellow", 1, datetime(2020, 2, 9)), ("yellow", 2, datetime(2020, 5, 9))],
        {"cab_color": "string", "file_id": "bigint", "arrived_at": "timestamp_ntz"},
    )
    actual = completeness.compute_totals_by_arrival(raw, files, lookup_frame(spark))
    assert collect_rows(actual, "known_share", "added_trips", "arrival_month") == [
        (0.5, 1, date(2020, 2, 1)),
        (0.75, 1, date(2020, 5, 1)),
        (1.0, 1, None),
    ]


def test_speed_factors_increase_slow_trip_and_reduce_fast_trip_emissions(spark):
    mph_by_hour = {1: 10.0, 2: 60.0, 3: 100.0}
    trips = [
        trip(datetime(2020, 1, 1, hour), 3600, mph) for hour, mph in mph_by_hour.items()
    ]
    vehicle_schema = FACTOR_SCHEMA | {"mpg_city": "int", "mpg_highway": "int"}
    vehicles = make_frame(spark, [("yellow_taxi", 400.0, 20, 40)], vehicle_schema)
    actual = compute_totals_with_speed_factors(clean_frame(spark, trips), vehicles)
    ratios = dict(collect_rows(actual, "hour_of_day", "adjustment_ratio"))
    assert ratios == pytest.approx({1: 1 / 0.775, 2: 0.5 / 0.775, 3: 1})
