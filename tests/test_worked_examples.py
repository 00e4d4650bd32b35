"""End-to-end query tests on small datasets with hand-calculated expected results.

The default test emission factors are 1 kg of CO2 per mile for yellow cabs and 0.5 kg for green.
"""

from datetime import date, datetime

import pytest

from cabcarbon.plans.catalog import QUERIES
from tests.awkward_tables import write_tables
from tests.builders import trip
from tests.comparing import collect_rows

LOOKUP = [("yellow_taxi", 1000.0), ("green_taxi", 500.0)]
ZONES = [
    (1, "North", "Park", "core"),
    (2, "North", "Park", "core"),
    (3, None, "Nowhere", None),
]
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


def green_trip(*args, **overrides):
    return trip(*args, cab_color="green", **overrides)


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, *trips, lookup=LOOKUP, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, trips, lookup=lookup, zones=ZONES, **tables)
        )

    return run_query


def test_co2_by_weekday_uses_pickup_day_and_ranks_sunday_first_on_ties(query):
    overnight_trip = trip("2024-01-06 23:50", miles=3.0)
    sunday_trips = [trip("2024-01-07", miles=2.0), trip("2015-01-04", miles=4.0)]
    assert collect_rows(
        query(
            "co2_by_weekday",
            overnight_trip,
            *sunday_trips,
            trip("2024-01-08", miles=5.0),
        )
    ) == [
        ("YELLOW", 0, 3.0, 2, 2),
        ("YELLOW", 1, 5.0, 1, 1),
        ("YELLOW", 6, 3.0, 1, 3),
    ]


def test_co2_by_week_uses_iso_weeks_at_year_boundaries(query):
    miles_by_day = {
        "2021-01-03": 1.0,
        "2017-01-01": 2.0,
        "2024-12-30": 3.0,
        "2021-01-04": 5.0,
        "2025-01-01": 9.0,
    }
    assert collect_rows(
        query(
            "co2_by_week",
            *[trip(day, miles=miles) for day, miles in miles_by_day.items()],
        )
    ) == [
        ("YELLOW", 1, 4.0, 2, 1),
        ("YELLOW", 52, 2.0, 1, 2),
        ("YELLOW", 53, 1.0, 1, 3),
    ]


def test_month_of_year_mean_weights_trips_equally_across_years(query):
    march_trips = [
        trip("2015-03-01", miles=1.0),
        trip("2015-03-02", miles=1.0),
        trip("2020-03-01", miles=7.0),
    ]
    assert collect_rows(
        query("co2_by_month_of_year", *march_trips, green_trip("2020-12-31 23:59"))
    ) == [
        ("GREEN", 12, 5.0, 1, 1),
        ("YELLOW", 3, 3.0, 3, 1),
    ]


def test_bucket_ties_break_by_number_and_single_bucket_is_both_min_and_max(query):
    assert collect_rows(
        query(
            "heaviest_and_lightest_buckets",
            trip("2021-01-03 08:00"),
            trip("2021-01-03 21:00"),
        )
    ) == [
        ("YELLOW", "day_of_week", "heaviest", 0, 10.0, 2),
        ("YELLOW", "day_of_week", "lightest", 0, 10.0, 2),
        ("YELLOW", "hour_of_day", "heaviest", 8, 10.0, 1),
        ("YELLOW", "hour_of_day", "lightest", 21, 10.0, 1),
        ("YELLOW", "month_of_year", "heaviest", 1, 10.0, 2),
        ("YELLOW", "month_of_year", "lightest", 1, 10.0, 2),
        ("YELLOW", "week_of_year", "heaviest", 53, 10.0, 2),
        ("YELLOW", "week_of_year", "lightest", 53, 10.0, 2),
    ]


def test_revision_is_compared_with_previous_available_revision(query):
    unchanged = trip(route=(None, None))
    revised = [
        unchanged,
        unchanged,
        trip(miles=3.0),
        trip(miles=0.0, revision=4),
        green_trip(file_id=9),
    ]
    assert collect_rows(
        query("reissue_trip_changes", unchanged, trip(miles=2.0), revised=revised)
    ) == [
        ("green", 9, 1, 0, 1, 0, 10.0, 0.0),
        ("yellow", 1, 1, 1, 1, 1, 3.0, 2.0),
        ("yellow", 1, 4, 0, 0, 2, 0.0, 13.0),
    ]


def test_factor_policies_use_different_fallbacks(query):
    factor_rows = [("Yellow_Taxi", "100"), ("yellow_taxi", ""), ("van", "700")]
    editions = [(JANUARY, n, *row) for n, row in enumerate(factor_rows)] + [
        (FEBRUARY, 1, "van", "n/a")
    ]
    assert collect_rows(
        query("factor_policy_comparison", trip(), green_trip(), editions=editions)
    ) == [
        (JANUARY, "green", 1, 0, 1, 3.0, None, 400.0, 4.0),
        (JANUARY, "yellow", 1, 2, 2, 4.0, 100.0, 400.0, 1.0),
    ]


def test_dated_factor_applies_from_effective_date_and_uses_last_valid_row(query):
    effective_date = date(2020, 1, 15)
    factor_rows = [
        ("yellow_taxi", "100"),
        ("YELLOW_TAXI", "200"),
        ("yellow_taxi", ""),
        ("yellow_taxi ", "9"),
    ]
    editions = [
        (effective_date, line_no, *row) for line_no, row in enumerate(factor_rows)
    ]
    assert collect_rows(
        query(
            "co2_with_dated_factors",
            trip("2020-01-14 23:59"),
            trip("2020-01-15"),
            editions=editions,
        )
    ) == [
        ("yellow", JANUARY, None, 300.0, 1, 3.0),
        ("yellow", JANUARY, effective_date, 200.0, 1, 2.0),
    ]


def test_duplicate_groups_include_invalid_records_with_nulls(query):
    duplicates = [
        trip(None, file_id=file_id, payment_type=payment_type)
        for file_id, payment_type in [(7, 1), (7, None), (4, 2)]
    ]
    groups_df = query("duplicate_trip_groups", *duplicates, trip(), green_trip())
    assert collect_rows(groups_df) == [
        ("yellow", None, None, 1, 10.0, 10, 20, 15.0, 3, 2, 4, 2)
    ]


def test_files_are_audited_in_arrival_order_with_unlisted_files_last(query):
    files = [
        (1, "yellow", 2020, "late", FEBRUARY, datetime(2021, 1, 1), []),
        (2, "yellow", 2020, "first", JANUARY, datetime(2020, 2, 1), []),
        (3, "green", 2020, "empty", JANUARY, datetime(2020, 2, 1), []),
    ]
    trips = [
        *(trip("2020-01-31", file_id=file_id) for file_id in (0, 1, 2, 2)),
        trip("2020-03-01"),
        trip(None),
    ]
    assert collect_rows(query("source_file_audit", *trips, files=files)) == [
        ("green", 3, "empty", JANUARY, 0, 0, 0, 0, 0, 0),
        ("yellow", 0, None, None, 1, 0, 0, 0, 0, 1),
        ("yellow", 1, "late", FEBRUARY, 3, 1, 1, 1, 1, 1),
        ("yellow", 2, "first", JANUARY, 2, 0, 0, 0, 0, 0),
    ]


def test_schema_drift_reports_missing_columns_and_uses_first_case_variant(query):
    arrived_at = datetime(2021, 1, 1)
    files = [
        (
            1,
            "yellow",
            2020,
            "a",
            JANUARY,
            arrived_at,
            [("Tip", "int"), ("TIP", "double"), ("toll", "int")],
        ),
        (2, "yellow", 2020, "b", FEBRUARY, arrived_at, [("Tip", "int")]),
    ]
    assert collect_rows(query("schema_drift_report", trip(), trip(), files=files)) == [
        ("yellow", "tip", "Tip", "int", 2, 2, JANUARY, FEBRUARY),
        ("yellow", "toll", None, None, 1, 0, FEBRUARY, FEBRUARY),
        ("yellow", "toll", "toll", "int", 1, 2, JANUARY, JANUARY),
    ]


def test_coverage_gaps_extend_to_period_bounds_and_count_rejected_records(query):
    trips = [
        trip("2015-01-02"),
        trip("2024-12-29"),
        *[trip("2020-01-01", miles=0.0)] * 2,
    ]
    assert collect_rows(query("coverage_gaps", *trips)) == [
        ("green", date(2015, 1, 1), date(2024, 12, 31), 3653, 0),
        ("yellow", date(2015, 1, 1), date(2015, 1, 1), 1, 0),
        ("yellow", date(2015, 1, 3), date(2024, 12, 28), 3648, 2),
        ("yellow", date(2024, 12, 30), date(2024, 12, 31), 2, 0),
    ]


def test_dropped_records_are_counted_under_first_rejection_reason(query):
    trips = [
        trip(),
        trip(),
        trip(passenger_count=0, miles=101.0),
        trip(seconds=86_401, miles=100.0),
    ]
    assert collect_rows(
        query("cleaning_losses", *trips, trip(None), trip("2041-01-01"))
    ) == [
        ("yellow", None, "missing_time", 1, 1.0, 10.0),
        ("yellow", 2024, "duplicate", 1, 0.25, 10.0),
        ("yellow", 2024, "kept", 1, 0.25, 10.0),
        ("yellow", 2024, "over_24_hours", 1, 0.25, 100.0),
        ("yellow", 2024, "zero_passengers", 1, 0.25, 0.0),
        ("yellow", 2041, "outside_period", 1, 1.0, 10.0),
    ]


def test_alternative_cleaning_limits_are_inclusive(query):
    sensitivity_df = query(
        "cleaning_limit_sensitivity",
        trip(miles=50.0, seconds=10_801),
        trip(miles=200.0, seconds=172_800),
    )
    assert sensitivity_df.count() == 18
    assert collect_rows(
        sensitivity_df.filter("trips > 0 OR total_co2_kg IS DISTINCT FROM 0")
    ) == [
        ("YELLOW", 50, 86_400, 1, 50.0),
        ("YELLOW", 50, 172_800, 1, 50.0),
        ("YELLOW", 100, 86_400, 1, 50.0),
        ("YELLOW", 100, 172_800, 1, 50.0),
        ("YELLOW", 200, 86_400, 1, 50.0),
        ("YELLOW", 200, 172_800, 2, 250.0),
    ]


def test_speeds_of_exactly_1_and_80_mph_are_plausible(query):
    trip_specs = [(3600, 1.0), (3600, 80.0), (7200, 1.0), (60, 8.0), (0, 10.0)]
    assert collect_rows(
        query(
            "implausible_speed_co2", *[trip(seconds=s, miles=m) for s, m in trip_specs]
        )
    ) == [
        ("YELLOW", 2024, "crawling", 1, 1.0, 0.01),
        ("YELLOW", 2024, "impossible", 1, 8.0, 0.08),
        ("YELLOW", 2024, "plausible", 2, 81.0, 0.81),
        ("YELLOW", 2024, "unknown", 1, 10.0, 0.1),
    ]


def test_null_amount_counts_as_rebill_but_not_reversal(query):
    reversed_trips = [
        trip(miles=1.0, total_amount=amount) for amount in (15.0, -15.0, 16.0)
    ]
    rebilled_trips = [trip(miles=2.0, total_amount=amount) for amount in (0.0, None)]
    assert collect_rows(
        query("rebilled_trip_co2", *reversed_trips, *rebilled_trips, trip())
    ) == [("YELLOW", 2024, 3, 2, 1, 17.0, 4.0)]


def test_year_over_year_compares_only_same_month_of_previous_year(query):
    miles_by_day = {
        "2017-01-09": 4.0,
        "2019-01-09": 2.0,
        "2020-01-09": 1.0,
        "2020-01-10": 5.0,
    }
    assert collect_rows(
        query(
            "co2_year_over_year",
            *[trip(day, miles=miles) for day, miles in miles_by_day.items()],
        )
    ) == [
        ("YELLOW", date(2017, 1, 1), 1, 4.0, None, None, None),
        ("YELLOW", date(2019, 1, 1), 1, 2.0, None, None, None),
        ("YELLOW", JANUARY, 2, 6.0, 3.0, 2.0, 1.5),
    ]


def test_rolling_means_include_empty_days_only_within_period(query):
    trend_df = query(
        "daily_co2_trend", trip("2015-01-01", miles=8.0), trip("2015-12-31", miles=28.0)
    )
    assert trend_df.count() == 7306
    predicate = "taxi_type = 'YELLOW' AND pickup_day IN ('2015-01-02', '2015-01-08', '2016-01-01')"
    assert collect_rows(trend_df.filter(predicate).drop("taxi_type")) == [
        (date(2015, 1, 2), 0, 0.0, 4.0, 4.0, 8.0),
        (date(2015, 1, 8), 0, 0.0, 0.0, 1.0, 8.0),
        (date(2016, 1, 1), 0, 0.0, 4.0, 1.0, 0.0),
    ]


def test_day_at_exactly_twice_baseline_is_not_an_outlier(query):
    miles_by_thursday = {"01-01": 8.0, "01-08": 9.0, "01-15": 1.0}
    miles_by_thursday |= dict.fromkeys(
        ["01-22", "01-29", "02-05", "02-12", "02-19", "02-26"], 4.0
    )
    trips = [
        trip(f"2015-{day}", miles=miles) for day, miles in miles_by_thursday.items()
    ]
    assert collect_rows(query("unusual_co2_days", *trips)) == [
        ("YELLOW", date(2015, 1, 8), 9.0, 4.0, 2.25, "high"),
        ("YELLOW", date(2015, 1, 15), 1.0, 4.0, 0.25, "low"),
        ("YELLOW", date(2015, 3, 5), 0.0, 2.0, 0.0, "low"),
    ]


def test_weekday_hour_subtotals_use_trip_weighted_means(query):
    trips = [trip(miles=1.0), trip(miles=3.0), trip("2024-01-07 09:00", miles=8.0)]
    assert collect_rows(query("co2_weekday_hour_grid", *trips)) == [
        ("YELLOW", None, None, 3, 12.0, 4.0),
        ("YELLOW", None, 8, 2, 4.0, 2.0),
        ("YELLOW", None, 9, 1, 8.0, 8.0),
        ("YELLOW", 0, None, 3, 12.0, 4.0),
        ("YELLOW", 0, 8, 2, 4.0, 2.0),
        ("YELLOW", 0, 9, 1, 8.0, 8.0),
    ]


def test_pickup_zones_group_by_id_and_null_ranks_last_on_ties(query):
    assert collect_rows(
        query(
            "co2_by_pickup_zone", *[trip(route=(zone, 1)) for zone in (None, 1, 2, 9)]
        )
    ) == [
        ("YELLOW", None, None, None, 1, 10.0, 0.25, 4),
        ("YELLOW", 1, "North", "Park", 1, 10.0, 0.25, 1),
        ("YELLOW", 2, "North", "Park", 1, 10.0, 0.25, 2),
        ("YELLOW", 9, None, None, 1, 10.0, 0.25, 3),
    ]


def test_null_zones_unmatched_zones_and_null_boroughs_roll_up_to_unknown(query):
    trips = [trip(route=(1, zone)) for zone in (None, 3, 9)] + [
        green_trip(route=(3, 2))
    ]
    assert collect_rows(query("borough_co2_rollup", *trips)) == [
        ("all", None, None, None, 4, 40.0, 35.0),
        ("fleet", "GREEN", None, None, 1, 10.0, 5.0),
        ("fleet", "YELLOW", None, None, 3, 30.0, 30.0),
        ("origin", "GREEN", "(unknown)", None, 1, 10.0, 5.0),
        ("origin", "YELLOW", "North", None, 3, 30.0, 30.0),
        ("pair", "GREEN", "(unknown)", "North", 1, 10.0, 5.0),
        ("pair", "YELLOW", "North", "(unknown)", 3, 30.0, 30.0),
    ]


def test_top_routes_break_ties_by_zone_id_and_are_limited_to_ten(query):
    tied_trips = [
        trip(route=(origin, destination))
        for origin in (1, 2)
        for destination in range(1, 7)
    ]
    routes_df = query(
        "top_routes_by_co2",
        *tied_trips,
        trip(route=(9, 9), miles=11.0),
        trip(route=(None, 1), miles=99.0),
    )
    assert collect_rows(
        routes_df, "route_rank", "pu_location_id", "do_location_id"
    ) == [
        (1, 9, 9),
        (2, 1, 1),
        (3, 1, 2),
        (4, 1, 3),
        (5, 1, 4),
        (6, 1, 5),
        (7, 1, 6),
        (8, 2, 1),
        (9, 2, 2),
        (10, 2, 3),
    ]


def test_occupancy_is_ratio_of_sums_for_one_to_eight_passengers(query):
    miles_by_occupancy = {1: 2.0, 8: 6.0, 9: 5.0, -1: 5.0}
    trips = [
        trip(passenger_count=passengers, miles=miles)
        for passengers, miles in miles_by_occupancy.items()
    ]
    assert collect_rows(query("co2_by_occupancy", *trips)) == [
        ("YELLOW", 2024, 2, 50.0, 6.25, 160.0, 0.25)
    ]


def test_distance_band_upper_bound_is_inclusive(query):
    bands_df = query(
        "co2_by_distance_band", *[trip(miles=miles) for miles in (1.0, 4.0, 5.0)]
    )
    assert bands_df.count() == 14
    assert collect_rows(bands_df.filter("to_miles <= 5")) == [
        ("GREEN", 0, 1, 0, 0.0, None),
        ("GREEN", 1, 2, 0, 0.0, None),
        ("GREEN", 2, 5, 0, 0.0, None),
        ("YELLOW", 0, 1, 1, 1.0, 0.1),
        ("YELLOW", 1, 2, 0, 0.0, 0.1),
        ("YELLOW", 2, 5, 2, 9.0, 1.0),
    ]


def test_co2_concentration_excludes_ties_beyond_cutoff(query):
    trips = [
        trip(miles=miles, seconds=n) for n, miles in enumerate((5.0, 2.0, 2.0, 1.0))
    ]
    assert collect_rows(
        query("co2_concentration", *trips).filter("top_percent IN (1, 25, 26, 100)")
    ) == [
        ("YELLOW", 1, 1, 5.0, 5.0, 0.5),
        ("YELLOW", 25, 1, 5.0, 5.0, 0.5),
        ("YELLOW", 26, 2, 2.0, 7.0, 0.7),
        ("YELLOW", 100, 4, 1.0, 10.0, 1.0),
    ]


def test_detour_exceeds_twice_median_on_route_with_at_least_five_trips(query):
    high_volume_trips = [
        trip(miles=miles, seconds=n)
        for n, miles in enumerate((1.0, 1.0, 1.0, 3.0, 4.0))
    ]
    low_volume_trips = [
        trip(miles=miles, route=(20, 10)) for miles in (1.0, 1.1, 1.2, 50.0)
    ]
    detours_df = query(
        "route_detour_co2", *high_volume_trips, green_trip(miles=8.0), *low_volume_trips
    )
    assert collect_rows(
        detours_df, "cab_color", "trip_co2_kgs", "usual_miles", "excess_co2_kg"
    ) == [("green", 4.0, 2.0, 3.0)]


def test_speed_percentiles_are_interpolated_and_skip_unknown_speeds(query):
    weekend_trips = [
        trip("2024-01-06 08:00", miles=5.0),
        trip(miles=55.0),
        trip(seconds=0),
    ]
    assert collect_rows(
        query("speed_percentiles_by_hour", *weekend_trips, trip("2024-01-05 08:59"))
    ) == [
        ("YELLOW", False, 8, 1, 20.0, 20.0, 20.0),
        ("YELLOW", True, 8, 2, 20.0, 60.0, 100.0),
    ]
