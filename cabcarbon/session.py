"""Spark session helpers and reliable checkpointing that survives executor loss."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARALLEL_ACTIONS = 8

_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTINGS_LOCK = threading.RLock()

# These do not affect results, so the library also works with an externally created session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One pipeline run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under ``spark-submit``, omit ``master`` so the launcher sets it."""
    builder = SparkSession.builder.appName("cabcarbon")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder: on a cluster, other
    machines could not read it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabcarbon-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/cabcarbon/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def snapshot(df: DataFrame) -> DataFrame:
    """Truncate lineage through a scratch Parquet table. Prefer this to ``materialize`` in loops.

    A checkpoint inherits its plan's size estimate. Joins multiply these estimates, which grow
    large enough to stall the planner after tens of iterations. Parquet reports its actual size.
    """
    path = new_scratch_path(df.sparkSession, "snapshot")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: str | int | bool | Callable[[str], int]
) -> Iterator[None]:
    """Temporarily override a Spark setting, for operations that capture the config at startup.

    A callable ``value`` maps the current value to the new one. Overrides from other threads
    block until the context exits.
    """
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(name)
        spark.conf.set(name, value(original_value) if callable(value) else value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost cache blocks are recomputed."""
    # By default, AQE neither splits nor coalesces the partitions of a cached plan.
    with session_setting(df.sparkSession, _ADAPT_CACHED_PLANS, True):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using ``parallel_map``."""
    return parallel_map(spark, lambda action: action(), actions)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that they are serialized with their tasks.

    Executors then need only NumPy and pandas, and not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
