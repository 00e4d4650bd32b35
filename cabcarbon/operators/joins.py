"""Join helpers for data with skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups are projected to a few narrow columns first, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
MAX_LITERALS = 500
SALTS = 32
BLOOM_WORDS = 1 << 20


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Check whether a DataFrame has at most ``max_rows`` rows without running a full count."""
    return df.select().offset(max_rows).isEmpty()


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count bound is within the threshold."""
    return F.broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large fact table to a lookup that is expected, but not guaranteed, to be small.

    The lookup is broadcast if it has at most ``max_broadcast_rows`` rows. Otherwise a salted join
    spreads each key's facts over several tasks and replicates the lookup for each salt. The size
    check executes the lookup's plan, so materialize expensive lookups first. ``how`` must be
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if has_at_most_rows(lookup, max_broadcast_rows):
        return facts.join(F.broadcast(lookup), list(on), how)
    # Salting by partition ID also spreads duplicate rows, and is stable across task retries.
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % SALTS)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def apply_bloom_filter(
    facts: DataFrame, lookup: DataFrame, on: Sequence[Column | str]
) -> DataFrame:
    """Return all facts with a null-safe key match in ``lookup``, plus a few false positives."""
    return split_by_bloom_filter(facts, lookup, on)[0]


def split_by_bloom_filter(
    facts: DataFrame, lookup: DataFrame, on: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches and definite non-matches of the keys in ``lookup``.

    The facts are not shuffled. The Bloom filter is a table of at most ``BLOOM_WORDS`` words
    regardless of the lookup's size, so its false positive rate rises with the number of keys.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(key_hash, F.lit(BLOOM_WORDS))
    bit_offsets = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, bit) for bit in bit_offsets],
    )
    words = lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    bloom = F.broadcast(words)
    return facts.join(bloom, might_match, "left_semi"), facts.join(
        bloom, might_match, "left_anti"
    )


def prune_by_join_key(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Pre-filter facts to the lookup's join keys if it has only a few distinct keys.

    Unlike the join itself, an IN predicate is pushed down to the scan, which can skip row groups.
    """
    keys = [row[key] for row in lookup.select(key).distinct().take(MAX_LITERALS + 1)]
    return facts.filter(F.col(key).isin(keys)) if len(keys) <= MAX_LITERALS else facts
