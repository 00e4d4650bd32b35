"""Tests for normalization, cleaning, factors and enrichment against hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabcarbon import DEFAULTS, CleaningLimits, Fleet, Period, Settings
from cabcarbon.operators import checks, reports
from cabcarbon.operators.cleaning import clean, rejected_records
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.factors import (
    GRAMS,
    FactorPolicy,
    is_invalid_factor,
    with_factor,
)
from cabcarbon.operators.normalize import MissingColumnError, normalize_trips
from cabcarbon.schemas import RAW_TRIP_SCHEMA
from tests.builders import (
    FLEETS,
    clean_frame,
    make_frame,
    lookup_frame,
    raw_frame,
    trip,
)
from tests.comparing import assert_same_rows, collect_column, collect_rows

YELLOW = FLEETS["yellow"]

# (record, rejection reason) pairs. The reason is None for records that get enriched.
EDGE_CASES = [
    (trip(), None),
    (trip(), "duplicate"),
    (trip(payment_type=None), "duplicate"),
    (trip(total_amount=16.0), None),
    (trip(cab_color="green"), None),
    (trip(route=(None, 20)), None),
    (trip(route=(None, 20), payment_type=2), "duplicate"),
    (trip(passenger_count=0, miles=0.0), "zero_passengers"),
    (trip(passenger_count=None), "missing_passengers"),
    (trip(passenger_count=-1), None),
    (trip(miles=0.0), "no_distance"),
    (trip(miles=-1.0), "no_distance"),
    (trip(miles=float("nan")), "missing_distance"),
    (trip(miles=100.0), None),
    (trip(miles=100.01), "over_100_miles"),
    (trip(seconds=86_400), None),
    (trip(seconds=86_401), "over_24_hours"),
    (trip("2024-01-07 08:00:00.9", seconds=86_400.2), "over_24_hours"),
    (trip(seconds=0), None),
    (trip(seconds=-3600), None),
    (trip(seconds=None), "missing_time"),
    (trip("2014-12-31 23:59:59"), "outside_period"),
    (trip("2015-01-01 00:00:00", miles=100.0), None),
    (trip("2025-01-01 00:00:00"), "outside_period"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frame(spark, [record for record, _ in EDGE_CASES])


def test_passenger_count_rounds_half_to_even(spark):
    records = make_frame(
        spark, [(0.5,), (0.6,), (2.5,), (3.5,), (None,)], {"PASSENGER_count": "double"}
    )
    assert collect_column(normalize_trips(records, YELLOW), "passenger_count") == [
        None,
        0,
        1,
        2,
        4,
    ]


def test_missing_columns_become_typed_nulls(spark):
    trips = normalize_trips(make_frame(spark, [(7,)], {"PULocationID": "int"}), YELLOW)
    assert dict(trips.dtypes) == RAW_TRIP_SCHEMA
    assert collect_rows(trips) == [
        ("yellow", None, None, None, None, 7, None, None, None)
    ]


def test_utc_timestamps_keep_wall_clock_time(spark):
    records = spark.sql(
        "SELECT timestamp'2024-11-03 01:30:00Z' AS tpep_pickup_datetime"
    )
    pickups = collect_column(normalize_trips(records, YELLOW), "pickup_datetime")
    assert pickups == [datetime(2024, 11, 3, 1, 30)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "value",
    [
        "double('NaN') AS passenger_count",
        "3e9 AS passenger_count",
        "3000000000 payment_type",
    ],
)
def test_int_cast_raises_on_overflow_or_nan(spark, value, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="does not fit int"):
        normalize_trips(session.sql(f"SELECT {value}"), YELLOW).collect()


def test_cleaning_deduplicates_and_keeps_valid_trips_from_any_year(spark, raw):
    valid_records = [
        record for record, reason in EDGE_CASES if reason in (None, "outside_period")
    ]
    assert_same_rows(clean(raw), clean_frame(spark, valid_records))
    assert_same_rows(clean(clean(raw)), clean(raw))


def test_cleaning_limits_are_configurable(raw):
    assert collect_column(clean(raw, CleaningLimits(10, -1)), "trip_distance") == [10.0]


def test_rejected_records_report_first_failed_rule(spark, raw):
    expected = [record | {"reason": reason} for record, reason in EDGE_CASES if reason]
    assert_same_rows(
        rejected_records(raw),
        make_frame(spark, expected, RAW_TRIP_SCHEMA | {"reason": "string"}),
    )


def test_checks_fail_before_cleaning_and_pass_after(raw):
    raw_checks = checks.check_cleaning(raw)
    assert dict(
        collect_rows(
            raw_checks.filter("cab_color = 'yellow'"), "check_name", "violations"
        )
    ) == {
        "duplicates_remaining": 2,
        "zero_passengers": 1,
        "zero_miles": 2,
        "over_100_miles": 2,
        "over_24_hours": 2,
    }
    assert set(collect_rows(raw_checks, "cab_color", "all_passed")) == {
        ("yellow", False),
        ("green", True),
    }
    assert set(collect_column(checks.check_cleaning(clean(raw)), "all_passed")) == {
        True
    }


@pytest.mark.parametrize(
    ("lookup", "exact", "pattern"),
    [
        ([("yellow_taxi", 380), ("green_taxi", 350)], [380], 380),
        ([("YELLOW_TAXI", 380)], [380], 380),
        ([("yellow_taxi ", 380)], [300], 380),
        ([("yellow_taxi", 380), ("yellow_hybrid", 200)], [380], 290),
        ([("yellow_taxi", 380), ("Yellow_Taxi", 400)], [380, 400], 390),
        ([("green_taxi", 350), (None, 450)], [300], 400),
        ([("yellow_taxi", None), ("van", 450)], [300], 450),
        ([], [300], None),
    ],
)
def test_factor_policies(spark, lookup, exact, pattern):
    def resolve_factors(policy):
        trips = clean_frame(spark, [trip()])
        return collect_column(
            with_factor(trips, lookup_frame(spark, lookup), policy=policy), GRAMS
        )

    assert resolve_factors(FactorPolicy.EXACT) == exact
    assert resolve_factors(FactorPolicy.PATTERN) == [pattern]


def test_is_invalid_factor_flags_malformed_numbers(spark):
    valid = [None, "", "  ", "380", " +3.8e2 ", "-.5", "7."]
    invalid = [
        "341,5",
        "12 g",
        "NaN",
        "Infinity",
        "1e",
        ".",
        "1d",
        "0x10",
        "٣",
        "1\n",
        "\t1",
    ]
    df = make_frame(spark, [(text,) for text in valid + invalid], {"text": "string"})
    assert collect_column(
        df.filter(is_invalid_factor(F.col("text"))), "text"
    ) == sorted(invalid)


def test_fleets_years_and_default_factor_are_configurable(spark):
    settings = Settings(
        (Fleet("blue", "bpep"),), Period(2030, 2030), default_grams_per_mile=50
    )
    trips = clean_frame(
        spark, [trip(cab_color="blue"), trip("2030-05-01", cab_color="blue")]
    )
    reportable_trips = reports.reportable(
        enrich(trips, lookup_frame(spark), settings), settings
    )
    series = collect_rows(
        reports.monthly_series(reports.monthly_totals(reportable_trips), settings)
    )
    assert len(series) == 12
    assert [row for row in series if row[2]] == [("BLUE", date(2030, 5, 1), 0.5)]


def test_largest_trip_breaks_ties_by_earliest_pickup(spark, raw):
    trips = reports.reportable(enrich(clean(raw), lookup_frame(spark)))
    assert collect_rows(
        reports.largest_trip(trips), "taxi_type", "pickup_ts", "trip_co2_kgs"
    ) == [
        ("GREEN", datetime(2024, 1, 7, 8), 2.0),
        ("YELLOW", datetime(2015, 1, 1), 40.0),
    ]


def test_reports_use_stored_columns_and_derive_missing_ones(spark):
    df = spark.sql(
        """SELECT 'GREEN' taxi_type, timestamp_ntz'2024-01-07 08:00' lpep_pickup_datetime,
        timestamp_ntz'2024-01-07 08:30' lpep_dropoff_datetime, 5D trip_distance,
        int(NULL) passenger_count, 1.5D trip_co2_kgs, 99 Hour_Of_Day"""
    )
    trips = reports.reportable(df)
    assert collect_rows(trips, "hour_of_day", "day_of_week", "avg_mph") == [
        (99, 0, 10.0)
    ]
    assert collect_column(reports.largest_trip(trips), "passenger_count") == [0]
    with pytest.raises(MissingColumnError):
        reports.reportable(df.drop("lpep_pickup_datetime"))


def test_trips_without_co2_produce_empty_reports(raw, caplog):
    assert reports.monthly_totals(reports.reportable(clean(raw), DEFAULTS)).isEmpty()
    assert "nothing to report" in caplog.text
