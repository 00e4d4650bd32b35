"""Compaction job: combine the small files that merges and streaming writes leave in trip tables."""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.operators.joins import join_lookup
from cabcarbon.session import materialize, session_setting
from cabcarbon.sizing import splits_of
from cabcarbon.sources.filesystem import FileSystem, escape_glob
from cabcarbon.sources.store import StageTable
from cabcarbon.sources.tables import FleetMonth, MonthlyTable, Table, TripTable

log = logging.getLogger(__name__)

MAX_FILE_ROWS = 1_000_000
MONTH_KEY = list(FleetMonth._fields)

# Each task has its own scan, so months are written back in batches (waves) to keep plans small.
TASKS_PER_WAVE = 128


def compact(
    stage_table: StageTable[MonthlyTable], max_file_rows: int = MAX_FILE_ROWS
) -> set[FleetMonth]:
    """Rewrite each month partition into the fewest files of at most ``max_file_rows`` rows.

    The data is unchanged, so downstream tables stay up to date. Partitions are copied to a
    temporary table before being overwritten, and the next run uses that copy to recover from an
    interruption. The copy has one directory per write task, which avoids shuffling the rows.

    Returns:
        The months this run selected for compaction. Other months are left untouched.
    """
    table = stage_table.table
    partition_schema = {"wave": "bigint", "task": "bigint"}
    temp_table = TripTable(
        table.spark,
        f"{table.path}/_compacting/rows",
        table.schema | partition_schema,
        list(partition_schema),
    )

    def write_back() -> None:
        # Spark would otherwise run a union of single partitions as one task.
        union_partitioning_disabled = session_setting(
            table.spark, "spark.sql.unionOutputPartitioning", False
        )
        with stage_table.stage.rearranging(), union_partitioning_disabled:
            for batch in _iter_month_batches(temp_table):
                table.replace_partitions(batch, max_file_rows)
        temp_table.empty()

    if stage_table.stage.is_half_rearranged():
        write_back()
    stage_table.stage.require_finished()
    file_row_counts = materialize(
        _with_file_position(table.read()).groupBy(*MONTH_KEY, "file").count()
    )
    month_stats = file_row_counts.groupBy(*MONTH_KEY).agg(
        F.sum("count").alias("trips"), F.max("count").alias("largest")
    )
    min_files = F.ceil(F.col("trips") / max_file_rows)
    needs_compaction = (F.col("files") > min_files) | (F.col("largest") > max_file_rows)
    candidates = (
        month_stats.join(count_data_files(table), MONTH_KEY)
        .filter(needs_compaction)
        .select(*MONTH_KEY, "trips")
    )
    trip_counts = {
        FleetMonth(*month): count for *month, count in sorted(candidates.collect())
    }
    if months_to_compact := set(trip_counts):
        trips = _with_file_position(table.read_months(months_to_compact))
        num_tasks = max(splits_of(trips), table.spark.sparkContext.defaultParallelism)
        rows_per_task = math.ceil(sum(trip_counts.values()) / num_tasks)
        # Derive row numbers within each month from per-file row counts to avoid sorting the rows.
        file_offset = F.sum("count").over(
            Window.partitionBy(*MONTH_KEY).orderBy("file")
        ) - F.col("count")
        offsets = file_row_counts.join(
            F.broadcast(_compute_month_offsets(table.spark, trip_counts)), MONTH_KEY
        )
        offsets = offsets.select("file", "first_row", file_offset.alias("earlier"))
        # A month is never split across waves, and an output file is never split across tasks.
        file_start = (
            f"first_row + (earlier + place) DIV {max_file_rows} * {max_file_rows}"
        )
        assigned_trips = join_lookup(trips, offsets, ["file"]).selectExpr(
            "*",
            f"first_row DIV {rows_per_task * TASKS_PER_WAVE} AS wave",
            f"({file_start}) DIV {rows_per_task} AS task",
        )
        with session_setting(
            table.spark, "spark.sql.parquet.compression.codec", "zstd"
        ):
            temp_table.replace(assigned_trips)
        write_back()
    log.info("Compacted %d months of %s", len(months_to_compact), table.path)
    return months_to_compact


def count_data_files(table: MonthlyTable) -> DataFrame:
    """Count the data ``files`` in each month partition, including empty ones."""
    files = table.spark.read.format("binaryFile").load(escape_glob(table.path))
    fleet, month = (
        F.regexp_extract("path", f".*/{name}=([^/]+)/", 1) for name in MONTH_KEY
    )
    file_partitions = files.select(fleet, month.cast("date")).toDF(*MONTH_KEY)
    return file_partitions.groupBy(*MONTH_KEY).agg(F.count("*").alias("files"))


def _compute_month_offsets(
    spark: SparkSession, trip_counts: Mapping[FleetMonth, int]
) -> DataFrame:
    """Return each month's global row offset (``first_row``) from the cumulative trip counts."""
    *offsets, _ = accumulate(trip_counts.values(), initial=0)
    return spark.createDataFrame(
        pa.table([*zip(*trip_counts), offsets], [*MONTH_KEY, "first_row"])
    )


def _iter_month_batches(temp_table: Table) -> Iterator[DataFrame]:
    """Yield the temporary table in batches of whole months, with one partition per task."""
    fs = FileSystem(temp_table.spark, temp_table.path)

    def read_task_dirs(task_dirs: Sequence[str]) -> DataFrame:
        if mid := len(task_dirs) // 2:
            return read_task_dirs(task_dirs[:mid]).union(
                read_task_dirs(task_dirs[mid:])
            )
        return (
            Table(temp_table.spark, task_dirs[0], temp_table.schema).read().coalesce(1)
        )

    wave_dirs = fs.folders(temp_table.path, "wave=*")
    for wave_dir in wave_dirs:
        yield read_task_dirs(fs.folders(wave_dir, "task=*"))
    if not wave_dirs:
        # Backward compatibility: an earlier version wrote this table without wave directories.
        yield temp_table.read().repartition(*MONTH_KEY)


def _with_file_position(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS place"
    )
