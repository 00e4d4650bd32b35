"""Exact deduplication that avoids skew by keeping heavy hitters out of the shuffle.

A Misra-Gries summary finds candidate frequent digests. Their exact counts and canonical ids are
broadcast so that their duplicates are resolved map-side. Every other digest accounts for at most
1 / (num_counters + 1) of the rows and goes through a regular shuffle.

Texts are compared after collapsing each whitespace run to one space. Null is treated as empty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.steps import (
    normalize_whitespace,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
    working_tables,
)

DEFAULT_NUM_COUNTERS = 4096
SUMMARIES_PER_MERGE = 128


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalized ``text`` column."""
    return F.unhex(F.sha2(normalize_whitespace(text_or_empty()), 256))


def find_exact_duplicate_groups(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``keep_id`` is the smallest id among equal texts, and is null only if all their ids are null.
    Duplicate rows all count toward ``group_size``, and are all ``kept`` if their id is the smallest.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest")))
    heavy_hitters = F.broadcast(stored(find_heavy_hitters(digests, num_counters)))
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    duplicate_groups = _aggregate_digest_groups(infrequent).filter("group_size > 1")
    annotated = digests.join(heavy_hitters, "digest").unionByName(
        infrequent.join(duplicate_groups, "digest", "left")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return annotated.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest ``doc_id`` per text.

    All columns are preserved. Null ids sort last.
    """
    rows = pack_rows(docs, doc_id=F.col("doc_id"), digest=text_digest())
    with working_tables(docs.sparkSession) as store:
        heavy_hitters = stored(
            find_heavy_hitters(store(rows.drop("row")), num_counters)
        )
    is_candidate = F.col("keep_id").isNull() | (F.col("keep_id") == F.col("doc_id"))
    candidates = rows.join(F.broadcast(heavy_hitters), "digest", "left").filter(
        is_candidate
    )
    row_num = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    )
    return unpack_rows(candidates.withColumn("place", row_num).filter("place = 1"))


def find_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of each frequent ``digest``.

    A digest is frequent if it is duplicated and accounts for more than 1 / (num_counters + 1) of
    the rows, so there are at most ``num_counters`` of them.
    """
    num_rows = digests.count()
    candidates = misra_gries(
        digests.select(F.xxhash64("digest").alias("item")), num_counters, num_rows
    )
    matched = digests.join(
        F.broadcast(candidates), F.xxhash64("digest") == F.col("item"), "left_semi"
    )
    return _aggregate_digest_groups(matched).filter(
        F.col("group_size") > max(1, num_rows // (num_counters + 1))
    )


def misra_gries(items: DataFrame, num_counters: int, num_rows: int) -> DataFrame:
    """Return up to ``num_counters`` values of ``item``, with estimated counts in ``weight``.

    Weights never overcount, and undercount by at most num_rows / (num_counters + 1). Blocks of
    consecutive rows are summarized independently and the summaries are merged in a tree, which
    preserves that bound (Agarwal et al., "Mergeable summaries", 2012). ``num_rows`` is the row
    count of ``items``.
    """
    rows_per_block = num_counters * SUMMARIES_PER_MERGE
    num_blocks = num_rows // rows_per_block + SUMMARIES_PER_MERGE
    chunk_hash = F.xxhash64(F.floor(F.monotonically_increasing_id() / num_counters))
    summary = items.select(
        F.pmod(chunk_hash, F.lit(num_blocks)).alias("block"),
        "item",
        F.lit(1).alias("weight"),
    )
    summary = _merge_and_prune_counters(summary, num_counters)
    while num_blocks > 1:
        num_blocks = -(-num_blocks // SUMMARIES_PER_MERGE)
        summary = _merge_and_prune_counters(
            summary.withColumn("block", F.col("block") % num_blocks), num_counters
        )
    return summary.drop("block")


def _merge_and_prune_counters(
    weighted_items: DataFrame, num_counters: int
) -> DataFrame:
    """Sum each block's counters, then decrement them all until at most ``num_counters`` remain."""
    totals = weighted_items.groupBy("block", "item").agg(
        F.sum("weight").alias("weight")
    )
    window = Window.partitionBy("block").orderBy(F.desc("weight"), "item")
    top_items = totals.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= num_counters + 1
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.max(
        F.when(F.col("place") > num_counters, F.col("weight")).otherwise(0)
    ).over(full_window)
    return top_items.select(
        "block", "item", (F.col("weight") - decrement).alias("weight")
    ).filter("weight > 0")


def _aggregate_digest_groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
