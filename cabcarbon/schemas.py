"""Schemas of the tables passed between pipeline stages, as ``{name: Spark SQL type}``."""

Schema = dict[str, str]

RAW_TRIP_SCHEMA: Schema = {
    "cab_color": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "payment_type": "int",
    "total_amount": "double",
}

LOADED_TRIP_SCHEMA: Schema = RAW_TRIP_SCHEMA | {
    "file_id": "bigint",
    "file_name": "string",
    "folder_year": "int",
}

CLEAN_TRIP_SCHEMA: Schema = {
    name: dtype for name, dtype in RAW_TRIP_SCHEMA.items() if name != "payment_type"
}

# Trips have no ID, so these columns form the composite key used for deduplication.
TRIP_KEY = list(CLEAN_TRIP_SCHEMA)

ENRICHED_TRIP_SCHEMA: Schema = CLEAN_TRIP_SCHEMA | {
    "trip_co2_kgs": "double",
    "avg_mph": "double",
    "hour_of_day": "int",
    "day_of_week": "int",
    "week_of_year": "int",
    "month_of_year": "int",
}

FACTOR_SCHEMA: Schema = {"vehicle_type": "string", "co2_grams_per_mile": "double"}

EDITION_LINE_SCHEMA: Schema = {"edition_date": "date", "line_no": "int"} | FACTOR_SCHEMA

CLEANING_CHECK_SCHEMA: Schema = {
    "cab_color": "string",
    "check_name": "string",
    "violations": "bigint",
    "passed": "boolean",
    "all_passed": "boolean",
}

MONTHLY_TOTAL_SCHEMA: Schema = {
    "taxi_type": "string",
    "month_start": "date",
    "total_co2_kg": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
