"""Partition sizing that scales the task count with the input to keep task size bounded."""

import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from statistics import mean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.session import session_setting
from cabcarbon.sources.filesystem import FileSystem

# Parquet bytes per task. Trips are about ten times larger once decoded for a sort or aggregation.
TASK_BYTES = 16 << 20

_FILES_TO_WEIGH = 32
_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def small_splits(spark: SparkSession, fan_out: int = 1) -> Iterator[None]:
    """Temporarily limit each input split to ``TASK_BYTES``, or one row group if that is larger.

    The limit is divided by ``fan_out``, the number of output rows per input row.
    """
    with (
        _cap_setting(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES // fan_out),
        _cap_setting(spark, "spark.sql.files.openCostInBytes", TASK_BYTES // 32),
    ):
        yield


@contextmanager
def bounded_tasks(source: DataFrame, fan_out: int = 1) -> Iterator[None]:
    """Apply ``small_splits`` and scale shuffle partitions with the input size of ``source``.

    AQE coalesces the small partitions of an aggregation but never splits a large one.
    """
    spark = source.sparkSession
    min_partitions = math.ceil(4 * _estimate_file_bytes(source) / TASK_BYTES)
    with (
        small_splits(spark, fan_out),
        _cap_setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            TASK_BYTES // fan_out,
        ),
        session_setting(
            spark, _PARTITIONS, lambda current: max(int(current), min_partitions)
        ),
    ):
        yield


def batches_by_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches of narrow rows by row count only, avoiding a size check per row."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1
    )


def splits_of(df: DataFrame) -> int:
    """Estimate the number of ``TASK_BYTES`` splits in a DataFrame's input files."""
    return math.ceil(_estimate_file_bytes(df) / TASK_BYTES)


def _estimate_file_bytes(df: DataFrame) -> float:
    """Estimate the total size of a DataFrame's input files from an evenly spaced sample."""
    files = sorted(map(unquote, df.inputFiles()))
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _FILES_TO_WEIGH)]
    return len(files) * mean(
        FileSystem(df.sparkSession, path).size(path) for path in sampled_files
    )


def _cap_setting(
    spark: SparkSession, name: str, max_bytes: int
) -> AbstractContextManager[None]:
    def apply_cap(current: str) -> int:
        number, unit = re.match(r"\s*(\d+)([kmgtp]?)", current.lower()).groups()
        return min(int(number) * 1024 ** "bkmgtp".index(unit or "b"), max_bytes)

    return session_setting(spark, name, apply_cap)
