"""Parquet tables with an explicit schema, and the two storage layouts used for trips."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions.trips import pickup_day, pickup_month, pickup_year
from cabcarbon.operators.frames import empty_frame
from cabcarbon.schemas import Schema, to_ddl
from cabcarbon.session import session_setting
from cabcarbon.sizing import small_splits
from cabcarbon.sources.filesystem import FileSystem, escape_glob

MONTH_PARTITION_SCHEMA: Schema = {
    "cab_color": "string",
    "pickup_year": "int",
    "month_start": "date",
}

# The ``batch`` value for raw records that were not ingested by a stream.
LOAD_BATCH = "load"

# On a local or mounted disk Hadoop writes a checksum file per data file, which is slow with one
# file per month. Parquet pages have their own checksums, and readers verify those instead.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
VERIFY_PAGES = {"parquet.page.verify-checksum.enabled": "true"}

# For these high-cardinality columns, Parquet would build a dictionary per file only to discard it.
NO_DICTIONARIES = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("pickup_datetime", "dropoff_datetime", "avg_mph")
}

# Maximum concurrent partition writers per task. Above this, Spark falls back to sorting by partition.
MAX_OPEN_FILES = 16


class FleetMonth(NamedTuple):
    cab_color: str
    month_start: date


class FleetDay(NamedTuple):
    cab_color: str
    day: date

    @property
    def month(self) -> FleetMonth:
        return FleetMonth(self.cab_color, self.day.replace(day=1))


def pickup_days(trips: DataFrame) -> set[FleetDay]:
    """Collect each fleet's distinct pickup days. The date range bounds the result size."""
    days_df = trips.select("cab_color", pickup_day()).dropna().distinct()
    return {FleetDay(*row) for row in days_df.collect()}


def with_month(trips: DataFrame) -> DataFrame:
    """Add the ``month_start`` of each pickup."""
    return trips.withColumn("month_start", pickup_month())


def count_rows_by_month(trips: DataFrame) -> dict[FleetMonth, int]:
    """Count trips per fleet and pickup month. The date range bounds the result size."""
    counts_df = trips.groupBy("cab_color", pickup_month()).count().dropna()
    return {
        FleetMonth(fleet, month_start): count
        for fleet, month_start, count in counts_df.collect()
    }


def in_months(months: Collection[FleetMonth]) -> Column:
    """Build a predicate matching rows whose ``cab_color`` and ``month_start`` are in ``months``."""
    condition = F.lit(False)
    for fleet in sorted({month.cab_color for month in months}):
        date_literals = ", ".join(
            f"date'{day}'" for color, day in sorted(months) if color == fleet
        )
        condition |= (F.col("cab_color") == fleet) & F.expr(
            f"month_start IN ({date_literals})"
        )
    return condition


def rebalance_by_month(trips: DataFrame) -> DataFrame:
    """Rebalance trips by fleet and month before writing them to a ``MonthlyTable``.

    Otherwise every task writes a small file to every month partition. Spark splits months too
    large for one task and coalesces small ones. Trips read from a monthly table do not need this.
    """
    return with_month(trips).hint("rebalance", "cab_color", "month_start")


class Table:
    """A Parquet directory with an explicit schema that applies even when the table is empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return self._read_folders([self.path])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Columns missing from ``df`` read back as null."""
        self._save(self._writer(df, "static"), "overwrite")

    def replace_partitions(self, df: DataFrame, max_records_per_file: int = 0) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = self._writer(df, "dynamic").option(
            "maxRecordsPerFile", max_records_per_file
        )
        self._save(writer, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows. A task writes one file per partition, so that file's rows land atomically."""
        writer = self._writer(df, "static").option("maxRecordsPerFile", 0)
        self._save(writer, "append")

    def empty(self) -> None:
        """Truncate the table."""
        self.replace(empty_frame(self.spark, self.schema))

    def empty_partition(self, *values: str | int | date) -> None:
        """Truncate one partition, which ``replace_partitions`` cannot do."""
        if len(values) != len(self.partition_by):
            raise ValueError(
                f"A partition of {self.path} is named by {self.partition_by}"
            )
        data_schema = {
            name: self.schema[name]
            for name in self.schema
            if name not in self.partition_by
        }
        Table(self.spark, self._folder(*values), data_schema).empty()

    def _folder(self, *values: str | int | date) -> str:
        segments = [f"{name}={value}" for name, value in zip(self.partition_by, values)]
        return "/".join([self.path, *segments])

    def _read_folders(self, paths: Collection[str]) -> DataFrame:
        existing_paths = sorted(filter(FileSystem(self.spark, self.path).exists, paths))
        if not existing_paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema))
        reader = reader.options(basePath=self.path, **VERIFY_PAGES)
        return reader.parquet(*map(escape_glob, existing_paths)).selectExpr(
            *self.schema
        )

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        projected_df = df.selectExpr(
            *[name for name in self.schema if name in df.columns]
        )
        writer = projected_df.write.partitionBy(*self.partition_by)
        return writer.options(
            partitionOverwriteMode=overwrite_mode, **NO_CHECKSUM_FILES
        )

    def _save(self, writer: DataFrameWriter, mode: str) -> None:
        writer.parquet(self.path, mode=mode)


class TripTable(Table):
    """A table whose rows are sorted within each file.

    Fleet is not a sort key: nearly all rows in a task would tie on that leading key, and Spark
    would have to fetch both rows for every comparison.
    """

    def _save(self, writer: DataFrameWriter, mode: str) -> None:
        # A default-sized input split has too many trips to sort in memory.
        with (
            small_splits(self.spark),
            session_setting(
                self.spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
            ),
        ):
            super()._save(writer.options(**NO_DICTIONARIES), mode)


class RecordTable(TripTable):
    """Raw records, stored as delivered to avoid a shuffle during the load.

    Each task sorts its records by file and pickup month, so readers that filter on ``file_id`` or
    ``month_start`` can use Parquet statistics to skip non-matching pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema | {"month_start": "date"}, partition_by)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        if "batch" in self.schema and "batch" not in df.columns:
            df = df.withColumn("batch", F.lit(LOAD_BATCH))
        sort_columns = ["file_id"] if "file_id" in df.columns else []
        sorted_df = with_month(df).sortWithinPartitions(*sort_columns, "month_start")
        return super()._writer(sorted_df, overwrite_mode)


class MonthlyTable(TripTable):
    """Trips partitioned by fleet and pickup month, so months can be read or overwritten separately.

    Months are nested under years, which keeps directories small enough to list without a Spark job.
    Files are sorted by ``pickup_day``, so readers that filter by day skip non-matching pages.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        full_schema = schema | {"pickup_day": "date"} | MONTH_PARTITION_SCHEMA
        super().__init__(spark, path, full_schema, list(MONTH_PARTITION_SCHEMA))

    def read_days(self, days: Collection[FleetDay]) -> DataFrame:
        """Read the given days. Fleets requested for the same month also get each other's days."""
        date_literals = ", ".join(sorted({f"date'{day}'" for _, day in days})) or "NULL"
        return self.read_months({day.month for day in days}).filter(
            f"pickup_day IN ({date_literals})"
        )

    def read_months(self, months: Collection[FleetMonth]) -> DataFrame:
        """Read the given months. Other months are pruned, and other years are not listed."""
        year_paths = {
            self._folder(fleet, month_start.year) for fleet, month_start in months
        }
        return self._read_folders(year_paths).filter(in_months(months))

    def empty_months(self, months: Collection[FleetMonth]) -> None:
        for fleet, month_start in months:
            self.empty_partition(fleet, month_start.year, month_start)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        with_dates_df = df.withColumns(
            {
                "pickup_year": pickup_year(),
                "month_start": pickup_month(),
                "pickup_day": pickup_day(),
            }
        )
        sorted_df = with_dates_df.sortWithinPartitions("pickup_day")
        return super()._writer(sorted_df, overwrite_mode)
