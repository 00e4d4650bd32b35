"""Builders for small test inputs. All trips and emission factors are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabcarbon import DEFAULTS
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.normalize import source_columns
from cabcarbon.operators.reports import reportable
from cabcarbon.schemas import CLEAN_TRIP_SCHEMA, FACTOR_SCHEMA, RAW_TRIP_SCHEMA, to_ddl

FLEETS = {fleet.name: fleet for fleet in DEFAULTS.fleets}

SOURCE_TYPES = RAW_TRIP_SCHEMA | {"passenger_count": "double", "payment_type": "bigint"}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(
    pickup="2024-01-07 08:00:00", seconds=1800, miles=10.0, route=(10, 20), **columns
):
    """Build a raw record, by default a valid yellow trip. ``seconds=None`` gives a null dropoff."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = (
        None if start is None or seconds is None else start + timedelta(seconds=seconds)
    )
    return {
        "cab_color": "yellow",
        "pickup_datetime": start,
        "dropoff_datetime": end,
        "passenger_count": 1,
        "trip_distance": miles,
        "pu_location_id": route[0],
        "do_location_id": route[1],
        "payment_type": 1,
        "total_amount": 15.0,
        "file_id": 1,
        "revision": 1,
    } | columns


def arrow_table(rows, schema):
    """Build an Arrow table from dicts or from tuples in schema order."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, ARROW_TYPES.get(dtype, dtype)) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_frame(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), to_ddl(schema))


def raw_frame(spark, trips):
    return make_frame(spark, trips, RAW_TRIP_SCHEMA | {"file_id": "bigint"})


def reissued_frame(spark, trips):
    return make_frame(
        spark, trips, RAW_TRIP_SCHEMA | {"file_id": "bigint", "revision": "bigint"}
    )


def clean_frame(spark, trips):
    return make_frame(spark, trips, CLEAN_TRIP_SCHEMA)


def lookup_frame(spark, rows=(("yellow_taxi", 400.0), ("green_taxi", 200.0))):
    return make_frame(spark, rows, FACTOR_SCHEMA)


def reportable_frame(spark, trips):
    return reportable(enrich(clean_frame(spark, trips), lookup_frame(spark)))


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def write_records(path, fleet, trips, lineage_columns=("file_id",), **type_overrides):
    """Write one fleet's trips using its source column names, with optional type overrides."""
    column_map = source_columns(FLEETS[fleet]) | {
        name: name for name in lineage_columns
    }
    schema = {
        source: (SOURCE_TYPES | type_overrides).get(name, "bigint")
        for name, source in column_map.items()
    }
    fleet_rows = [
        tuple(row[name] for name in column_map)
        for row in trips
        if row["cab_color"] == fleet
    ]
    write_parquet(path, fleet_rows, schema)


class InMemorySource:
    """A source for the load job, backed by in-memory trips and lookup rows."""

    def __init__(self, spark, trips, *lookup):
        self.raw_trips = lambda: raw_frame(spark, trips)
        self.factors = lambda: lookup_frame(spark, *lookup)
