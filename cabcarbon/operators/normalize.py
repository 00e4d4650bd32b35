"""Normalize the column names and types of a fleet's source records to the raw trip schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, TimestampType

from cabcarbon.config import Fleet
from cabcarbon.functions.clock import from_epoch_micros
from cabcarbon.functions.numeric import cast_or_fail
from cabcarbon.schemas import RAW_TRIP_SCHEMA


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""


def source_columns(fleet: Fleet) -> dict[str, str]:
    """Map each raw trip column to its lowercase name in the fleet's source files."""
    return {
        "pickup_datetime": fleet.pickup_column,
        "dropoff_datetime": fleet.dropoff_column,
        "passenger_count": "passenger_count",
        "trip_distance": "trip_distance",
        "pu_location_id": "pulocationid",
        "do_location_id": "dolocationid",
        "payment_type": "payment_type",
        "total_amount": "total_amount",
    }


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError`` unless the source has every required column, ignoring case."""
    missing = sorted(set(required) - {name.lower() for name in columns})
    if missing:
        raise MissingColumnError(f"No column {' or '.join(missing)} in {source}")


def require_trip_times(columns: Iterable[str], fleet: Fleet) -> None:
    """Raise ``MissingColumnError`` if a fleet's source lacks its pickup or dropoff column."""
    required = [fleet.pickup_column, fleet.dropoff_column]
    require_columns(columns, required, f"the source of the {fleet.name} fleet")


def normalize_trips(
    records: DataFrame, fleet: Fleet, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert source records to the raw trip columns, followed by ``extra_cols``.

    Column names match case-insensitively, and missing source columns become typed nulls.
    No rows are dropped.
    """
    fields = {field.name.lower(): field for field in reversed(records.schema.fields)}
    raw_cols = [
        _raw_column(name, fields.get(source))
        for name, source in source_columns(fleet).items()
    ]
    return records.select(F.lit(fleet.name).alias("cab_color"), *raw_cols, *extra_cols)


def _raw_column(name: str, field: StructField | None) -> Column:
    target_type = RAW_TRIP_SCHEMA[name]
    # A redundant alias would prevent shuffle reuse between the two sides of a union.
    if field and (field.name, field.dataType.simpleString()) == (name, target_type):
        return F.col(name)
    return _convert(field, target_type).alias(name)


def _convert(field: StructField | None, target_type: str) -> Column:
    if field is None:
        return F.lit(None).cast(target_type)
    value = F.col(field.name)
    if field.dataType.simpleString() == target_type:
        return value
    if isinstance(field.dataType, TimestampType):
        # Some writers label wall-clock times as UTC; a cast would shift them to the session's zone.
        return from_epoch_micros(F.unix_micros(value))
    if target_type in ("int", "bigint") and not isinstance(
        field.dataType, IntegralType
    ):
        value = F.rint(value)
    return cast_or_fail(value, target_type, field.name)
