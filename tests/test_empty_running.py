"""Chaining trips into shifts."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from cabcarbon.models import empty_running
from cabcarbon.models.empty_running import (
    TRIP_COLUMNS,
    NUM_BUCKETS,
    ChainingRules,
    chain_trips,
    empty_running_by_month,
)
from tests.builders import clean_frame, make_frame, lookup_frame, trip
from tests.comparing import collect_rows, measure_shuffles


@pytest.fixture(scope="module")
def zones(spark):
    rows = [
        (1, "North", "core"),
        (2, "North", "core"),
        (3, "South", "outer"),
        (4, None, None),
    ]
    schema = {"location_id": "bigint", "borough": "string", "service_zone": "string"}
    return make_frame(spark, rows, schema)


def test_reconstructs_known_shift(spark, zones):
    shift_trips = [
        trip("2020-01-01 10:00", 600, miles=1.0, route=(1, 2)),
        trip("2020-01-01 10:25", 600, miles=3.0, route=(2, 1)),
        trip("2020-01-01 10:47", 600, miles=4.0, route=(2, 3)),
    ]
    unrelated_trips = [
        trip("2020-01-01 10:20", 60, route=(3, 4)),
        trip("2020-01-01 10:35", 60, route=(4, None)),
        trip("2020-01-01 10:20", 60, route=(2, 1), cab_color="green"),
    ]
    trips = clean_frame(spark, shift_trips + unrelated_trips)
    legs = chain_trips(trips, zones)
    # Empty legs: 15 minutes cruising in zone 2, then the typical distance (1 mile) from zone 1 to 2.
    assert collect_rows(
        legs, "before.trip_distance", "after.trip_distance", "empty_miles"
    ) == [
        (1.0, 3.0, 1.0),
        (3.0, 4.0, 1.0),
    ]
    assert collect_rows(empty_running_by_month(trips, zones, lookup_frame(spark))) == [
        ("GREEN", date(2020, 1, 1), 1, 1, 0, 10.0, 0.0, 2.0, 0.0, 0.0),
        ("YELLOW", date(2020, 1, 1), 5, 3, 2, 28.0, 2.0, 11.2, 0.8, 2 / 30),
    ]


def test_chains_do_not_cross_shift_boundaries(spark, zones):
    pickups = ["2020-01-01 16:40", "2020-01-01 17:20"]
    trips = clean_frame(spark, [trip(pickup, route=(1, 1)) for pickup in pickups])
    assert chain_trips(trips, zones).isEmpty()
    assert chain_trips(trips, zones, ChainingRules(handover_hour=6)).count() == 1


def test_pickups_match_idle_cabs_in_lifo_order(spark, zones):
    def make_inbound_trip(pickup, miles):
        return trip(f"2020-01-01 {pickup}", 1, miles=miles, route=(4, 1))

    def make_outbound_trip(pickup, miles):
        return trip(f"2020-01-01 {pickup}", miles=miles, route=(1, 4))

    inbound_trips = [
        make_inbound_trip("08:00", 1.0),
        make_inbound_trip("09:45", 2.0),
        make_inbound_trip("10:01", 3.0),
    ]
    outbound_trips = [
        make_outbound_trip("10:04", 4.0),
        make_outbound_trip("10:29", 5.0),
        make_outbound_trip("10:30", 6.0),
    ]
    legs = chain_trips(clean_frame(spark, inbound_trips + outbound_trips), zones)
    assert collect_rows(legs, "before.trip_distance", "after.trip_distance") == [
        (2.0, 5.0),
        (3.0, 4.0),
    ]


def test_cab_skips_unreachable_pickup_and_matches_later_one(spark, zones):
    distance_reference_trip = trip("2019-01-01", miles=5.0, route=(1, 2))
    inbound_trip = trip("2020-01-01 10:00", 60, miles=1.0, route=(4, 1))
    outbound_trips = [
        trip(f"2020-01-01 10:{minute}", miles=minute, route=(2, 4))
        for minute in (12, 14)
    ]
    legs = chain_trips(
        clean_frame(spark, [distance_reference_trip, inbound_trip, *outbound_trips]),
        zones,
    )
    assert collect_rows(legs, "after.trip_distance", "empty_miles") == [(14.0, 5.0)]


def match_sequentially(bucket_by_trip, rules):
    """Return expected trip pairs by simulating each round in time order with one stack per hub."""
    miles_by_route = defaultdict(list)
    for trip_row in bucket_by_trip:
        miles_by_route[trip_row.pu_location_id, trip_row.do_location_id].append(
            trip_row.trip_distance
        )
    pickup_counts = Counter(trip_row.pu_location_id for trip_row in bucket_by_trip)
    unmatched = {
        (trip_row, is_pickup)
        for trip_row in bucket_by_trip
        for is_pickup in (False, True)
    }
    pairs = []
    for areas in ([[1], [2], [3]], [[1, 2], [3]], [[1, 2, 3]]):
        hub_by_zone = {
            zone: max(area, key=pickup_counts.get) for area in areas for zone in area
        }
        events = []
        for trip_row, is_pickup in unmatched:
            event_time, zone = trip_row[0:3:2] if is_pickup else trip_row[1:4:2]
            hub = hub_by_zone[zone]
            event_seconds = (event_time - datetime(2020, 1, 1)).total_seconds()
            hub_miles = (
                0
                if zone == hub
                else mean(
                    [
                        median(miles_by_route[zone, hub]),
                        median(miles_by_route[hub, zone]),
                    ]
                )
            )
            transit_seconds = math.ceil(hub_miles * 3600 / rules.transit_mph)
            events.append(
                (
                    (
                        event_seconds - transit_seconds
                        if is_pickup
                        else event_seconds + 1 + transit_seconds
                    ),
                    is_pickup,
                    bucket_by_trip[trip_row],
                    trip_row,
                    hub,
                )
            )
        idle_cabs = defaultdict(list)
        for event_seconds, is_pickup, _, trip_row, hub in sorted(events):
            if not is_pickup:
                idle_cabs[hub].append((event_seconds, trip_row))
            elif (
                idle_cabs[hub]
                and event_seconds - idle_cabs[hub][-1][0] <= rules.max_idle_seconds
            ):
                pairs.append((idle_cabs[hub].pop()[1], trip_row))
                unmatched -= {(pairs[-1][0], False), (trip_row, True)}
    return sorted(pairs)


def test_legs_match_sequential_reference_with_simultaneous_pickups(spark, zones):
    rng = random.Random(8)
    rules = ChainingRules(max_idle_seconds=600)
    records = [
        trip(
            datetime(2020, 1, 1)
            + timedelta(seconds=rng.randrange(7200) if i % 3 else 3000),
            rng.choice([-60, 0, 300, 900, 1200]),
            miles=rng.random(),
            route=(rng.choice([1, 1, 2, 3]), rng.choice([1, 2, 2, 3])),
        )
        for i in range(900)
    ]
    trips = clean_frame(spark, records)
    trip_struct = F.struct(*TRIP_COLUMNS)
    trip_buckets = trips.filter("dropoff_datetime > pickup_datetime").select(
        trip_struct, F.pmod(F.xxhash64(trip_struct), NUM_BUCKETS)
    )
    legs = collect_rows(
        chain_trips(trips, zones, rules),
        "before",
        "after",
        "wait_seconds",
        "empty_miles",
    )

    assert [leg[:2] for leg in legs] == match_sequentially(
        dict(trip_buckets.collect()), rules
    )
    assert (
        len({leg[0] for leg in legs})
        == len({leg[1] for leg in legs})
        == len(legs)
        > 300
    )
    for before, after, wait_seconds, empty_miles in legs:
        assert (
            after.pickup_datetime - before.dropoff_datetime
        ).total_seconds() == wait_seconds
        assert 0 < empty_miles <= wait_seconds / 3600 * rules.transit_mph


@pytest.fixture(scope="module")
def uneven_shifts(spark):
    rng = random.Random(2)
    location_ids = [1, 1, 2, 3, 4, None]
    records = [
        trip(
            datetime(2020, 1, 1)
            + timedelta(minutes=rng.randrange(rng.choice([200, 3000]))),
            rng.choice([300, 900.5]),
            miles=rng.choice([1.0, 2.5]),
            route=(rng.choice(location_ids), rng.choice(location_ids)),
            cab_color=rng.choice(["yellow", "yellow", "green"]),
        )
        for _ in range(2000)
    ]
    return clean_frame(spark, records)


def test_trips_are_shuffled_once_across_all_rounds(spark, zones, uneven_shifts):
    shuffles = measure_shuffles(
        spark, lambda: chain_trips(uneven_shifts, zones).collect()
    )
    assert sum(shuffle.rows for shuffle in shuffles) < 1.5 * uneven_shifts.count()


def test_oversized_shifts_produce_same_legs(zones, uneven_shifts, monkeypatch):
    expected = Counter(chain_trips(uneven_shifts, zones).collect())
    monkeypatch.setattr(empty_running, "MAX_SHIFT_TRIPS", 150)
    assert Counter(chain_trips(uneven_shifts, zones).collect()) == expected
