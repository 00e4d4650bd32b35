"""Synthetic source tables in which nearly every row is an edge case.

Values are sampled from short lists, so duplicates, ties and chained trips are common. Pickups
cluster around reporting period, month and day boundaries, and around both DST transitions.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa

from tests.builders import FLEETS, trip, write_parquet, write_records

NAN = float("nan")

BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59),
    datetime(2015, 1, 1),
    datetime(2019, 3, 1),
    datetime(2020, 1, 20),
    datetime(2020, 3, 1),
    datetime(2020, 3, 8, 2),
    datetime(2020, 11, 1, 1),
    datetime(2021, 1, 3),
    datetime(2025, 1, 1),
]
OFFSETS = [
    -1800,
    -900,
    -301,
    -300,
    -60,
    -0.5,
    0,
    0,
    0.9,
    59,
    60,
    61,
    120,
    300,
    900,
    1800.25,
]
SECONDS = [
    None,
    -60,
    0,
    0.25,
    600,
    600,
    600,
    660,
    661,
    3600,
    86_400,
    86_400.2,
    86_401,
    172_800,
]
MILES = [
    None,
    NAN,
    -1.0,
    0.0,
    1.0,
    1.0,
    1.0,
    2.0,
    2.37,
    4.123456789,
    50.0,
    100.0,
    100.01,
    200.0,
]
PASSENGERS = [None, -1, 0.5, 1, 1, 1, 1, 1.5, 2.5, 3, 4, 9]
ZONES = [None, 1, 1, 1, 2, 2, 3, 4, 77]
AMOUNTS = [None, NAN, -0.0, 0.0, 12.5, 12.5, 12.5, -12.5]

# Yellow has two rows with a factor and one without; green only appears as a substring of other types.
LOOKUP = [
    ("yellow_taxi", 400.0, 20, 28),
    ("YELLOW_Taxi", 353.75, 0, 30),
    ("Yellow_taxi", None, 50, 45),
    ("green_taxi ", 100.0, 60, None),
    ("evergreen_bus", 650.5, 9, 12),
    (None, 480.0, None, None),
]

EDITIONS = [
    (date(2010, 1, 1), 1, "green_taxi", " 3.5e2 "),
    (date(2020, 3, 1), 1, "yellow_taxi", "+410."),
    (date(2020, 3, 1), 2, "Yellow_Taxi", ".5"),
    (date(2020, 3, 1), 3, ' van "maxi",\n9 seats \\ é ', "0"),
    (date(2020, 3, 1), 4, "", ""),
    (date(2020, 6, 1), 1, "yellow_taxi", "NaN"),
    (date(2020, 7, 1), 1, "yellow_taxi", "380\n"),
    (date(2020, 8, 1), 1, None, None),
    (date(2030, 1, 1), 1, "GREEN_TAXI", "-20"),
    (date(2030, 1, 1), 2, "green_taxi", "  "),
    (date(2031, 1, 1), 1, "green_taxi", "341,5"),
]

ZONE_ROWS = [
    (1, "North", "Quay", "core"),
    (2, "North", "Quay", "outer"),
    (3, None, None, None),
    (4, "(unknown)", "Field", "airport"),
    (5, "South", "Marsh", "outer"),
]

_FILE_COLUMNS_TYPE = pa.list_(
    pa.struct([("column_name", pa.string()), ("column_type", pa.string())])
)


def generate_edge_case_trips(count, seed=0):
    choice = random.Random(seed).choice
    trips = []
    for _ in range(count):
        pickup = (
            choice(BASE_TIMESTAMPS) + timedelta(seconds=choice(OFFSETS))
            if choice(range(40))
            else None
        )
        record = trip(
            pickup, choice(SECONDS), choice(MILES), (choice(ZONES), choice(ZONES))
        )
        record |= {
            "cab_color": choice(list(FLEETS)),
            "passenger_count": choice(PASSENGERS),
        }
        record["total_amount"] = choice(AMOUNTS)
        if trips and choice(range(2)):
            timestamp_columns = ["pickup_datetime", "dropoff_datetime"]
            record = choice(trips) | {
                name: record[name] for name in choice([[], [], ["total_amount"]])
            }
            time_shift = timedelta(seconds=choice([0, 0, 45, 60]))
            record |= {
                name: record[name] and record[name] + time_shift
                for name in timestamp_columns
            }
        lineage = {"file_id": choice(range(1, 6)), "revision": choice([1, 3])}
        trips.append(record | lineage | {"payment_type": choice([None, 1, 2])})
    return trips


def _file_rows():
    def build_schema(prefix, **extra_columns):
        timestamp_columns = {
            f"{prefix}_{event}_datetime": "timestamp_ntz"
            for event in ("pickup", "dropoff")
        }
        return list((timestamp_columns | extra_columns).items())

    base_schema = build_schema(
        "tpep", passenger_count="double", trip_distance="double", extra="string"
    )
    mixed_case_schema = build_schema(
        "TPEP", PASSENGER_COUNT="bigint", PULocationID="int"
    )
    return [
        (
            1,
            "yellow",
            2020,
            "a.parquet",
            date(2020, 2, 1),
            datetime(2024, 1, 1),
            base_schema,
        ),
        (
            2,
            "yellow",
            2020,
            "b [1]+%20.parquet",
            date(2020, 3, 1),
            datetime(2019, 12, 31),
            mixed_case_schema,
        ),
        (
            3,
            "green",
            2015,
            "c.parquet",
            date(2015, 1, 1),
            datetime(2020, 1, 1),
            build_schema("lpep"),
        ),
        (
            8,
            "yellow",
            2021,
            "empty.parquet",
            date(2021, 1, 1),
            datetime(2021, 2, 1),
            base_schema[1:],
        ),
    ]


def write_edge_case_tables(output_dir, records):
    """Write all source tables with about ``records`` trip records and return the directory."""
    original_trips = generate_edge_case_trips(records)
    revised = [row for row in original_trips[::2] if row["file_id"] == 2]
    revised += [
        row | {"file_id": row["file_id"] * 2}
        for row in generate_edge_case_trips(records // 10, 1)
    ]
    return write_tables(
        output_dir, original_trips, revised, LOOKUP, EDITIONS, ZONE_ROWS, _file_rows()
    )


def write_tables(
    output_dir, original_trips, revised=(), lookup=(), editions=(), zones=(), files=()
):
    """Write all source tables from the given rows and return the directory."""
    for fleet in FLEETS:
        write_records(output_dir / f"{fleet}_tripdata.parquet", fleet, original_trips)
        write_records(
            output_dir / f"{fleet}_reissued.parquet",
            fleet,
            revised,
            ["file_id", "revision"],
        )

    def write_table(name, rows, **schema):
        write_parquet(output_dir / f"{name}.parquet", rows, schema)

    write_table(
        "vehicle_emissions",
        lookup,
        vehicle_type="string",
        co2_grams_per_mile="double",
        mpg_city="int",
        mpg_highway="int",
    )
    write_table(
        "factor_editions",
        editions,
        edition_date="date",
        line_no="int",
        vehicle_type="string",
        co2_grams_per_mile="string",
    )
    write_table(
        "taxi_zones",
        zones,
        location_id="bigint",
        borough="string",
        zone_name="string",
        service_zone="string",
    )
    write_table(
        "trip_files",
        files,
        file_id="bigint",
        cab_color="string",
        folder_year="int",
        file_name="string",
        file_month="date",
        arrived_at="timestamp_ntz",
        file_columns=_FILE_COLUMNS_TYPE,
    )
    return str(output_dir)
