"""Test that hotspot updates shuffle few rows and still include each window's existing trips."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cabcarbon import DEFAULTS
from cabcarbon.schemas import ENRICHED_TRIP_SCHEMA
from cabcarbon.sources.additions import Additions
from cabcarbon.sources.tables import MonthlyTable, pickup_days
from cabcarbon.streaming.zones import updated_hotspots, trips_near
from tests.builders import make_frame, reportable_frame, trip
from tests.comparing import collect_rows, measure_shuffles


def make_table_additions(spark, path, trips, is_new):
    table = MonthlyTable(spark, str(path), ENRICHED_TRIP_SCHEMA)
    table.replace(reportable_frame(spark, trips))
    return Additions(table, pickup_days(table.read().filter(is_new)), is_new)


def test_trips_are_not_shuffled_once_per_sliding_window(spark, tmp_path):
    trips = [trip(miles=30.0, route=(zone, 1)) for zone in range(500)]
    additions = make_table_additions(spark, tmp_path, trips, F.lit(True))

    def run_update():
        assert len(
            updated_hotspots(trips_near(additions, DEFAULTS), 10).collect()
        ) == 4 * len(trips)

    assert sum(stage.rows for stage in measure_shuffles(spark, run_update)) < 2.5 * len(
        trips
    )


@pytest.mark.parametrize("earlier", [1, 5])
def test_windows_spanning_midnight_count_existing_trips_once(spark, tmp_path, earlier):
    trips = [trip("2020-01-31 23:50", miles=20.0)] * earlier + [
        trip("2020-02-01 00:05")
    ]
    additions = make_table_additions(
        spark, tmp_path, trips, F.col("month_of_year") == 2
    )
    window_starts = [
        datetime(2020, 2, 1) - timedelta(minutes=offset) for offset in (45, 30, 15, 0)
    ]
    hotspots_df = updated_hotspots(trips_near(additions, DEFAULTS), 1)
    assert collect_rows(hotspots_df, "window_start", "trips") == [
        *zip(window_starts, [earlier + 1] * 3 + [1])
    ]


def test_quarter_hour_slots_are_batched_in_a_single_shuffle(spark, tmp_path):
    trips = [trip(miles=30.0, route=(zone, 1)) for zone in range(500)]
    nearby_df = trips_near(
        make_table_additions(spark, tmp_path, trips, F.lit(True)), DEFAULTS
    )
    shuffle_counts = [
        stage.rows
        for stage in measure_shuffles(spark, updated_hotspots(nearby_df, 10).collect)
    ]
    assert sum(map(bool, shuffle_counts)) == 1 and sum(shuffle_counts) < len(trips) / 10


@pytest.mark.parametrize("least, splits", [(10, 0), (10, 100), (-1, 0)])
def test_updated_windows_match_reference_sums(spark, monkeypatch, least, splits):
    monkeypatch.setattr("cabcarbon.operators.sliding_sums.SLOTS_PER_BLOCK", 16)
    monkeypatch.setattr("cabcarbon.operators.sliding_sums.splits_of", lambda df: splits)
    rng = random.Random(1)
    epoch = datetime(1970, 1, 1)
    trips = []
    windows = defaultdict(list)
    for _ in range(600):
        zone = rng.choice([None, -7, 1, 2, 2**62])
        minute = rng.randrange(-1500, 1500)
        kg, is_new = rng.choice([None, -6.0, 0.0, 2.5, 5.0, 10.0]), rng.random() < 0.4
        trips.append((zone, epoch + timedelta(minutes=minute), kg, is_new))
        for offset in range(4 * (zone is not None)):
            start = epoch + timedelta(minutes=15 * (minute // 15 - offset))
            windows[zone, start].append((kg, is_new))

    expected = []
    for (zone, start), window_trips in sorted(windows.items()):
        current_kgs = [kg for kg, _ in window_trips if kg is not None]
        previous_kgs = [
            kg for kg, is_new in window_trips if kg is not None and not is_new
        ]
        is_hotspot, was_hotspot = (
            bool(kgs) and sum(kgs) >= least for kgs in (current_kgs, previous_kgs)
        )
        if any(is_new for _, is_new in window_trips) and (is_hotspot or was_hotspot):
            end = start + timedelta(hours=1)
            expected.append(
                (zone, start, len(window_trips), sum(current_kgs), end, not is_hotspot)
            )

    column_names = ("pu_location_id", "pickup_datetime", "trip_co2_kgs")
    schema = {name: ENRICHED_TRIP_SCHEMA[name] for name in column_names} | {
        "is_new": "boolean"
    }
    hotspots_df = updated_hotspots(
        make_frame(spark, [*trips, (1, None, 50.0, True)], schema), least
    )
    assert collect_rows(hotspots_df.drop("earlier_co2", "is_new")) == expected
