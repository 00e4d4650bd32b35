"""Find the few duplicate hashes in a corpus with one or more hashes per word.

Shuffling one row per entry would move several times the size of the corpus. Entries are instead
packed into lists, one per batch and bucket, and only matching entries are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cabcarbon.llm.text import to_list_array, run_starts, mix64

Batches = Iterator[pa.RecordBatch]

ENTRIES_PER_BUCKET = 500_000
HOT_KEY_THRESHOLD = 32

_HALF_HASH_BITS = np.uint64(32)
_ROUTING_FIELDS = {
    "home": pa.int32(),
    "tag": pa.int32(),
    "anchor": pa.bool_(),
    "crowded": pa.bool_(),
}
_COUNT_FIELDS = {"n_entries": pa.int32(), "n_anchors": pa.int32()}


def find_matching_entries(
    source: DataFrame,
    extract_entries: Callable[[Batches], Iterator[dict[str, np.ndarray]]],
    payload: dict[str, pa.DataType],
    expected_entries: int,
) -> DataFrame:
    """Return entries that share a key with another entry, where at least one is an anchor.

    ``extract_entries`` converts batches of ``source`` into columns: ``key`` (a 64-bit hash), the
    ``payload`` columns, and optionally ``anchor`` (true by default). Entries are deduplicated on
    all of these columns. ``expected_entries`` is only used to size the buckets.

    The result has ``anchor``, the payload, a truncated ``key``, and the key's ``n_entries`` and
    ``n_anchors``. There are no false negatives, but truncation makes about one entry in 10,000 a
    false positive. A hot key is flagged ``crowded`` as soon as it is detected in any batch. One
    entry propagates the flag to the key's bucket, and the rest are spread across all buckets to
    avoid skew, so the counts are not valid for hot keys.
    """
    n_partitions = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(2 * n_partitions, expected_entries // ENTRIES_PER_BUCKET)
    entry_schema = pa.schema({**_ROUTING_FIELDS, **payload})
    packed_schema = pa.schema(
        {"bucket": pa.int32(), **{f.name: pa.list_(f.type) for f in entry_schema}}
    )
    match_schema = pa.schema({**_ROUTING_FIELDS, **payload, **_COUNT_FIELDS})

    def pack_entries(batches: Batches) -> Batches:
        for columns in extract_entries(batches):
            if len(keys := columns["key"]):
                routing = {
                    "home": (
                        (keys >> _HALF_HASH_BITS) * np.uint64(n_buckets)
                        >> _HALF_HASH_BITS
                    ).astype(np.int32),
                    "tag": keys.astype(np.int32),
                    "anchor": np.ones(len(keys), bool),
                    "crowded": np.zeros(len(keys), bool),
                }
                yield _pack_by_bucket(
                    pa.record_batch(routing | columns, schema=entry_schema), n_buckets
                )

    def match_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = pa.RecordBatch.from_pylist([], schema=match_schema)
        for batch in batches:
            unpacked = pa.record_batch(
                [batch[name].flatten() for name in entry_schema.names], entry_schema
            )
            pending, is_overflow, _ = _count_entries(
                pa.concat_batches([pending.select(entry_schema.names), unpacked])
            )
            yield pending.filter(is_overflow)
            pending = pending.filter(~is_overflow)
        has_match = (_column_to_numpy(pending, "n_entries") > 1) & (
            _column_to_numpy(pending, "n_anchors") > 0
        )
        yield pending.filter(has_match | _column_to_numpy(pending, "crowded"))

    packed = source.mapInArrow(pack_entries, from_arrow_schema(packed_schema))
    matches = packed.groupBy("bucket").applyInArrow(
        match_bucket, from_arrow_schema(match_schema)
    )
    return matches.selectExpr(
        "shiftleft(bigint(home), 32) + tag AS key", *match_schema.names[2:]
    )


def _column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _count_entries(
    entries: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the deduplicated entries with per-key counts, an overflow mask and the entry hashes.

    The mask selects hot-key entries that are not needed to propagate their key's ``crowded`` flag.
    """
    hashes = np.zeros(len(entries), np.uint64)
    for ordinal, name in enumerate(entries.schema.names, 1):
        if name != "crowded":
            hashes += _column_to_numpy(entries, name).astype(np.uint64) * (
                mix64(np.array([ordinal])) | 1
            )
    hashes = mix64(hashes)
    tags = _column_to_numpy(entries, "tag")
    order = np.argsort(
        tags.astype(np.uint64) << _HALF_HASH_BITS | hashes >> _HALF_HASH_BITS
    )
    known_hot_tags = np.unique(tags[_column_to_numpy(entries, "crowded")])
    order = order[run_starts(hashes[order])]
    entries = entries.take(order)

    tags = _column_to_numpy(entries, "tag")
    is_new_tag = run_starts(tags)
    starts = np.flatnonzero(is_new_tag)
    sizes = np.diff(starts, append=len(tags)).astype(np.int32)
    anchor_counts = np.add.reduceat(
        _column_to_numpy(entries, "anchor"), starts, dtype=np.int32
    )
    is_hot = sizes >= HOT_KEY_THRESHOLD
    is_hot[
        np.searchsorted(tags[starts].view(np.uint32), known_hot_tags.view(np.uint32))
    ] = True
    key_stats = {"crowded": is_hot, "n_entries": sizes, "n_anchors": anchor_counts}
    entry_stats = {name: np.repeat(values, sizes) for name, values in key_stats.items()}
    counted = pa.record_batch(
        dict(zip(entries.schema.names, entries.columns)) | entry_stats
    )
    is_overflow = entry_stats["crowded"] & ~(
        is_new_tag | run_starts(_column_to_numpy(entries, "home"))
    )
    return counted, is_overflow, hashes[order]


def _pack_by_bucket(entries: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    counted, is_overflow, hashes = _count_entries(entries)
    bucket_ids = _column_to_numpy(counted, "home").astype(np.min_scalar_type(n_buckets))
    bucket_ids[is_overflow] = hashes[is_overflow] % np.uint64(n_buckets)
    sorted_entries = counted.select(entries.schema.names).take(
        np.argsort(bucket_ids, kind="stable")
    )
    used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    list_columns = {
        name: to_list_array(sorted_entries[name], sizes)
        for name in sorted_entries.schema.names
    }
    return pa.record_batch({"bucket": used_buckets.astype(np.int32), **list_columns})
