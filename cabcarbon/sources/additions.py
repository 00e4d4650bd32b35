"""Tracking of rows appended to a trip table by version, for downstream incremental jobs."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.sources.filesystem import FileSystem
from cabcarbon.sources.tables import FleetDay, MonthlyTable, pickup_days


@dataclass(frozen=True)
class Additions:
    """The rows of ``table`` matching the ``is_new`` predicate, all of which fall on ``days``."""

    table: MonthlyTable
    days: set[FleetDay]
    is_new: Column

    @classmethod
    def whole(cls, table: MonthlyTable) -> "Additions":
        return cls(table, pickup_days(table.read()), F.lit(True))

    @classmethod
    def of_versions(cls, table: MonthlyTable, versions: list[str]) -> "Additions":
        fs = FileSystem(table.spark, table.path)
        entries = [
            fs.read_note(_addition_log_path(table, version)) for version in versions
        ]
        days = {
            FleetDay(fleet, date.fromisoformat(day))
            for entry in entries
            for fleet, day in entry["days"]
        }
        return cls(table, days, F.col("added_in").isin(versions))

    def new_trips(self) -> DataFrame:
        return self.table.read_days(self.days).filter(self.is_new)


def record_addition(
    table: MonthlyTable, version: str, days: Collection[FleetDay]
) -> None:
    """Log the days that contain rows whose ``added_in`` equals ``version``."""
    entry = {"days": sorted((fleet, day.isoformat()) for fleet, day in days)}
    FileSystem(table.spark, table.path).write_note(
        _addition_log_path(table, version), entry
    )


def _addition_log_path(table: MonthlyTable, version: str) -> str:
    return f"{table.path}/_additions/{version}.json"
