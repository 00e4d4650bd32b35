"""Readers for source tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.operators.factors import GRAMS
from cabcarbon.operators.frames import stack
from cabcarbon.operators.normalize import normalize_trips, require_trip_times


@dataclass(frozen=True)
class SourceFolder:
    """A source directory with every fleet's trip records and the related lookup tables."""

    spark: SparkSession
    path: str
    settings: Settings = DEFAULTS

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    def raw_trips(self) -> DataFrame:
        """Read each ``<fleet>_tripdata`` table as raw trips, with the source ``file_id``."""
        return self._trips("tripdata", ["file_id"])

    def reissued_trips(self) -> DataFrame:
        """Read each ``<fleet>_reissued`` table as raw trips, with ``file_id`` and ``revision``."""
        return self._trips("reissued", ["file_id", "revision"])

    def factors(self) -> DataFrame:
        """Read the current emission factor lookup table."""
        return self.vehicles().select("vehicle_type", F.col(GRAMS).cast("double"))

    def vehicles(self) -> DataFrame:
        """Read the full vehicle emissions table, including fuel and miles per gallon."""
        return self.table("vehicle_emissions")

    def factor_editions(self) -> DataFrame:
        """Read all dated editions of the factor lookup table as unvalidated strings."""
        return self.table("factor_editions")

    def trip_files(self) -> DataFrame:
        """Read the file manifest: each delivered file's name, month, arrival time and columns."""
        return self.table("trip_files")

    def zones(self) -> DataFrame:
        """Read the zone lookup table: borough, name and service type for each ``location_id``."""
        return self.table("taxi_zones")

    def _trips(self, table_suffix: str, lineage_columns: Sequence[str]) -> DataFrame:
        fleet_dfs = []
        for fleet in self.settings.fleets:
            df = self.table(f"{fleet.name}_{table_suffix}")
            require_trip_times(df.columns, fleet)
            available_columns = {name.lower() for name in df.columns}
            passthrough_columns = [
                name for name in lineage_columns if name in available_columns
            ]
            fleet_dfs.append(normalize_trips(df, fleet, passthrough_columns))
        return stack(fleet_dfs)
