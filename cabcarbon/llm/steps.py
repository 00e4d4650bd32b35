"""Shared operator helpers: materialized tables, size-checked broadcasts and row packing."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.operators.joins import (
    MAX_BROADCAST_ROWS,
    has_at_most_rows,
    split_by_bloom_filter,
)
from cabcarbon.session import new_scratch_path, session_setting, get_checkpoint_dir
from cabcarbon.sources.filesystem import FileSystem

Store = Callable[[DataFrame], DataFrame]

# Shuffle files can be cleaned up once a step is written. The checksums make Spark rerun all
# downstream tasks if a retried task partitions its rows differently.
_WHILE_WRITING = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage so it survives executor loss.

    Adaptive query execution can split skewed keys in a join between two materialized tables, but
    not when one side comes directly from an aggregation.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "corpus")
    with ExitStack() as stack:
        for config_key in _WHILE_WRITING:
            stack.enter_context(session_setting(spark, config_key, True))
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of ``stored`` whose tables are deleted when the context exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    step_ids = count()
    with FileSystem(spark, checkpoint_dir).staging_folder(
        checkpoint_dir
    ) as staging_dir:
        yield lambda df: stored(df, f"{staging_dir}/step-{next(step_ids)}")


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit."""
    return (
        F.broadcast(narrow) if has_at_most_rows(narrow, MAX_BROADCAST_ROWS) else narrow
    )


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    key: str,
    how: str,
    small: bool | None = None,
) -> DataFrame:
    """Join documents to a materialized table of sparse annotations, minimizing shuffled text.

    The annotations are broadcast if ``small`` is true, which defaults to a row count check.
    Otherwise only documents that pass a Bloom filter on the join key are shuffled, and the rest
    bypass the join. Both strategies give the same result. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    if small is None:
        small = has_at_most_rows(annotations, MAX_BROADCAST_ROWS)
    if small:
        return docs.join(F.broadcast(annotations), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(docs, annotations, [key])
    joined_df = candidates_df.join(annotations, key, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space. Single spaces need no change and are skipped."""
    return F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add ``columns`` beside it, avoiding name clashes."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Reverse ``pack_rows``. The given columns replace fields of the same name or are appended."""
    fields = [
        columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*fields, *(column.alias(name) for name, column in columns.items()))


def assign_fold(doc_id: str, n_folds: int) -> Column:
    """Assign each id to a fold using the CRC-32 of its decimal string modulo ``n_folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n_folds
