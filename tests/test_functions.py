"""Tests for column expressions on edge cases where engines and time zones tend to differ."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabcarbon.functions import clock
from cabcarbon.functions.emissions import average_mph, co2_kg, sum_kg
from cabcarbon.functions.numeric import clamp, round_half_away
from tests.builders import make_frame
from tests.comparing import collect_rows


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


def wall_clock_at(iso_timestamp):
    return clock.wall_clock_literal(datetime.fromisoformat(iso_timestamp))


@pytest.mark.parametrize(
    ("start", "end", "elapsed", "whole"),
    [
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00", 7200, 7200),
        ("2024-03-10 02:30:00", "2024-03-10 03:00:00", 1800, 1800),
        ("2024-11-03 00:30:00", "2024-11-03 02:30:00", 7200, 7200),
        ("2024-01-07 08:00:00.9", "2024-01-08 08:00:01.1", 86_400.2, 86_401),
        ("2024-01-07 08:00:00.1", "2024-01-08 08:00:00.9", 86_400.8, 86_400),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.25", 0.75, 1),
        ("2024-01-07 08:00:00", "2024-01-07 07:00:00", -3600, -3600),
    ],
)
def test_durations_use_wall_clock_time(spark, start, end, elapsed, whole):
    assert (
        evaluate(spark, clock.elapsed_seconds(wall_clock_at(start), wall_clock_at(end)))
        == elapsed
    )
    assert (
        evaluate(
            spark, clock.whole_seconds_between(wall_clock_at(start), wall_clock_at(end))
        )
        == whole
    )


@pytest.mark.parametrize(
    "text", ["2024-03-10 02:30:00.000001", "1969-07-20 20:17:40.5"]
)
def test_epoch_micros_round_trip(spark, text):
    round_tripped = clock.from_epoch_micros(clock.epoch_micros(wall_clock_at(text)))
    assert evaluate(spark, round_tripped) == datetime.fromisoformat(text)


@pytest.mark.parametrize("ticks", [-61, -60, -1, 0, 59, 60, 2**60 + 59])
def test_slot_index_uses_floor_division(spark, ticks):
    assert evaluate(spark, clock.slot_index(F.lit(ticks), 60)) == ticks // 60


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("2024-01-07 08:00:00", [8, 0, 1, 1]),
        ("2021-01-01 23:00:00", [23, 5, 53, 1]),
        ("2024-12-30 12:00:00", [12, 1, 1, 12]),
        ("2024-03-10 02:30:00", [2, 0, 10, 3]),
    ],
)
def test_calendar_parts(spark, text, parts):
    assert [
        evaluate(spark, part(wall_clock_at(text)))
        for part in clock.CALENDAR_PARTS.values()
    ] == parts


@pytest.mark.parametrize(
    ("value", "rounded"),
    [
        (0.5, 1),
        (2.5, 3),
        (-2.5, -3),
        (0.49999999999999994, 0),
        (1e300, 1e300),
        (math.inf, math.inf),
    ],
)
def test_rounds_half_away_from_zero(spark, value, rounded):
    assert evaluate(spark, round_half_away(F.lit(value), 0)) == rounded


def test_clamp_preserves_null(spark):
    values = [
        evaluate(spark, clamp(F.lit(value), 1, 3)) for value in (0.0, 2.0, 9.0, None)
    ]
    assert values == [1, 2, 3, None]


@pytest.mark.parametrize(
    ("pickup", "dropoff", "miles", "grams", "kg", "mph"),
    [
        (
            "2015-01-25 01:39:43",
            "2015-01-25 02:04:48",
            100.0,
            380,
            38.0,
            239.20265780730895,
        ),
        (
            "2015-07-14 14:20:32",
            "2015-07-14 16:39:22",
            99.97,
            350,
            34.9895,
            43.204321728691475,
        ),
        ("2024-01-07 08:00:00", "2024-01-07 08:00:00", 1.23456789, 300, 0.37037, None),
        ("2024-01-07 08:00:00", "2024-01-07 07:00:00", 10.0, 380, 3.8, None),
    ],
)
def test_co2_and_speed_match_exact_values(
    spark, pickup, dropoff, miles, grams, kg, mph
):
    assert evaluate(spark, co2_kg(F.lit(miles), F.lit(grams))) == kg
    assert (
        evaluate(
            spark,
            average_mph(F.lit(miles), wall_clock_at(pickup), wall_clock_at(dropoff)),
        )
        == mph
    )


def test_co2_totals_are_exact_regardless_of_partitioning(spark):
    milligrams = [n * 7919 % 1_000_003 for n in range(5000)]
    df = make_frame(spark, [(value / 1e6,) for value in milligrams], {"kg": "double"})
    totals = {
        df.repartition(num_partitions).agg(sum_kg("kg")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {sum(milligrams) / 1e6}


def test_co2_totals_preserve_sub_milligram_precision(spark):
    df = make_frame(spark, [(4e-7,)] * 10, {"kg": "double"})
    assert df.agg(sum_kg("kg")).first()[0] == pytest.approx(4e-6)


def test_nested_clamps_evaluate_input_once(spark, capsys):
    df = spark.range(3).select(clamp(2 * clamp(F.exp("id"), 2, 5), 0, 9))
    df.explain("codegen")
    assert capsys.readouterr().out.count("Math.exp") == 1
    assert [value for (value,) in df.collect()] == pytest.approx([4, 2 * math.e, 9])


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date"])
def test_dates_and_calendar_parts_match_spark_builtins(spark, kind):
    days = [
        "0001-01-02",
        "1969-12-31",
        "1970-01-01",
        "2021-01-03",
        "2024-03-10",
        "9999-12-30",
    ]
    rows = [
        (f"{day} {time}",)
        for day in days
        for time in ("00:00", "02:30", "23:59:59.999999")
    ]
    df = make_frame(spark, [*rows, (None,)], {"text": "string"}).repartition(1)
    time_col = F.col("text").cast(kind)
    custom_cols = [
        clock.day_of(time_col),
        *(part(time_col) for part in clock.CALENDAR_PARTS.values()),
    ]
    builtin_cols = [
        F.hour(time_col),
        F.dayofweek(time_col) - 1,
        F.weekofyear(time_col),
        F.month(time_col),
    ]
    assert collect_rows(df, "text", *custom_cols) == collect_rows(
        df, "text", time_col.cast("date"), *builtin_cols
    )
