"""Near-duplicate grouping using an exact Jaccard similarity join on word shingle sets.

Shingles are hashed into segments, whose number depends on a set's size band. By the pigeonhole
principle, sets that differ in at most ``H`` shingles must be equal in a segment given one probe
unit, or within one deletion in a segment given two, however ``H + 1`` units are allocated.
Each set allocates its units to the shortest posting lists (Deng, Li, Wen and Feng, "An efficient
partition based method for exact set similarity joins", 2015).

1. Deduplicate identical sets. Prune sets with ``H + 1`` unshared segments, which cannot match.
2. Index the remaining sets by their segments and one-deletion neighborhoods, and allocate probes.
3. Merge probed posting lists with the same smallest node into a candidate group, and verify it in
   tiles. Pairs are materialized only within a tile, which returns a spanning forest of its edges.
4. For a large group, verify one block of probes first. Members of the resulting largest component
   are not compared with each other again, so a large cluster of near duplicates takes linear time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.matching import ENTRIES_PER_BUCKET, Batches, find_matching_entries
from cabcarbon.llm.shingles import (
    POSTING_FIELDS,
    SetPartitioner,
    ShingleSets,
    allocate_probes,
    spanning_links,
)
from cabcarbon.llm.steps import (
    Store,
    broadcast_if_small,
    join_annotations,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
    working_tables,
)
from cabcarbon.llm.text import slices_by_size, split_batches
from cabcarbon.operators.components import connected_components

SHINGLES_PER_BLOCK = 1 << 18
SETS_PER_BLOCK = 1 << 10


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` for every row.

    A document's shingles are its distinct n-grams of ``shingle_size`` words, ASCII-lowercased.
    Shorter documents form a single shingle. Shingles are identified by 64-bit hashes.
    Documents match if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component, and is null only if all its
    ids are null. Null texts and texts without words never match. Rows that share an id match only
    on their texts, and ``text_hash`` distinguishes them. ``block_shingles`` bounds memory per task
    and does not affect the result.
    """
    partitioner = SetPartitioner(percent)
    texts = docs.select(_row_key().alias("row_key"), text_or_empty().alias("text"))
    sets = _build_shingle_sets(texts, shingle_size, with_shingles=False)
    rows = stored(sets)
    with working_tables(docs.sparkSession) as store:
        sort_key = F.struct(F.col("row_key.doc_id").isNull(), "row_key")
        distinct_sets = store(
            rows.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min(sort_key)["row_key"].alias("row_key"))
        )
        candidate_keys = store(
            _find_sets_with_shared_segments(
                texts, distinct_sets, shingle_size, partitioner
            )
        )
        candidate_texts = join_annotations(
            texts, candidate_keys, "row_key", "left_semi"
        )
        sets = _build_shingle_sets(candidate_texts, shingle_size, with_shingles=True)
        sets = store(sets.withColumn("node", F.monotonically_increasing_id()))

        members = store(_build_candidate_groups(sets, partitioner, store))
        components = _find_components(
            members, _JaccardVerifier(sets, percent, block_shingles, store), store
        )
        matched = store(
            components.join(sets, "node").select(
                "component", "digest", "row_key.doc_id"
            )
        )
        component_ids = store(
            matched.groupBy("component").agg(F.min("doc_id").alias("doc_id"))
        )
        propagated_ids = (
            matched.drop("doc_id").join(component_ids, "component").drop("component")
        )
        ids = distinct_sets.select("digest", "row_key.doc_id").unionByName(
            propagated_ids
        )
        canonical_ids = stored(
            ids.groupBy("digest").agg(F.min("doc_id").alias("component_id"))
        )
    return rows.join(canonical_ids, "digest", "left").select(
        "row_key.doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "row_key.doc_id").alias("component_id"),
        "row_key.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, preserving all columns.

    Texts without words are always kept, as are all rows tied for a group's smallest id.
    """
    groups = find_near_duplicate_groups(docs, shingle_size, percent)
    duplicates = groups.filter("NOT doc_id <=> component_id")
    duplicate_keys = stored(
        duplicates.select(F.struct("doc_id", "text_hash").alias("row_key")).distinct()
    )
    rows = pack_rows(docs, row_key=_row_key())
    return unpack_rows(join_annotations(rows, duplicate_keys, "row_key", "left_anti"))


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def _sum_set_sizes(sets: DataFrame) -> int:
    return sets.agg(F.sum("size")).first()[0] or 0


def _build_shingle_sets(
    texts: DataFrame, shingle_size: int, with_shingles: bool
) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets = ShingleSets.of_texts(batch["text"], shingle_size)
            columns = {
                "row_key": batch["row_key"],
                "size": sets.sizes.astype(np.int32),
                "digest": sets.digests(),
            }
            yield pa.record_batch(
                columns | ({"shingles": sets.to_arrow()} if with_shingles else {})
            )

    schema = (
        "row_key struct<doc_id: long, text_hash: long>, size int, "
        "digest struct<high: long, low: long>"
    )
    return texts.mapInArrow(
        shingle_batches, schema + ", shingles array<long>" * with_shingles
    )


def _find_sets_with_shared_segments(
    texts: DataFrame,
    distinct_sets: DataFrame,
    shingle_size: int,
    partitioner: SetPartitioner,
) -> DataFrame:
    """Return the ``row_key`` of each distinct set that shares too many segments to be pruned."""

    def generate_segments(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
        for batch in split_batches(batches):
            yield partitioner.whole_segments(
                ShingleSets.of_texts(batch["text"], shingle_size)
            )

    payload = {"owner": pa.int64(), "needed": pa.int32()}
    shared = find_matching_entries(
        texts.select("text"),
        generate_segments,
        payload,
        _sum_set_sizes(distinct_sets) * 2 // 3,
    )
    candidates = shared.groupBy("owner", "needed").count().filter("count >= needed")
    return distinct_sets.join(
        candidates, F.col("digest.high") == F.col("owner"), "left_semi"
    ).select("row_key")


def _build_candidate_groups(
    sets: DataFrame, partitioner: SetPartitioner, store: Store
) -> DataFrame:
    """Return ``group``, ``node``, ``size``, ``probes`` and ``indexed`` for each group member.

    Every matching pair shares a group with one set on the probe side and one on the index side.
    """

    def generate_postings(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for rows in slices_by_size(batch["size"].to_numpy(), SHINGLES_PER_BLOCK):
                block_sets = ShingleSets.from_arrow(batch["shingles"][rows])
                yield partitioner.postings(block_sets, batch["node"][rows].to_numpy())

    num_shingles = _sum_set_sizes(sets)
    postings = store(
        find_matching_entries(
            sets.select("node", "size", "shingles"),
            generate_postings,
            POSTING_FIELDS,
            2 * num_shingles,
        )
    )
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(
        F.xxhash64("node"),
        F.lit(max(2 * num_partitions, num_shingles // ENTRIES_PER_BUCKET)),
    )
    bucketed_postings = postings.filter("is_home").groupBy(bucket)
    probes = store(
        bucketed_postings.applyInArrow(
            lambda table: allocate_probes(table, partitioner),
            "key long, anchor boolean, node long, size int",
        )
    )
    entries = postings.select(*probes.columns, F.lit(False).alias("probes")).union(
        probes.withColumn("probes", F.lit(True))
    )
    posting_lists = entries.groupBy("key", "anchor").agg(
        F.min("node").alias("group"), F.max("probes").alias("probed")
    )
    probed_lists = store(posting_lists.filter("probed").drop("probed"))
    return (
        entries.join(probed_lists, ["key", "anchor"])
        .groupBy("group", "node", "size")
        .agg(F.max("probes").alias("probes"), F.max(~F.col("probes")).alias("indexed"))
    )


class _JaccardVerifier:
    """Verifies candidate groups in tiles, each comparing one probe block with one index block."""

    def __init__(
        self, sets: DataFrame, percent: int, block_shingles: int, store: Store
    ) -> None:
        self._sets = sets.select("node", "shingles")
        self._verify = partial(spanning_links, percent=percent)
        self._block_shingles = block_shingles
        self._store = store

    def with_blocks(self, members: DataFrame) -> DataFrame:
        """Add each group's number of probe blocks (``rows``) and index blocks (``columns``)."""
        block_fraction = F.least(
            F.greatest(F.col("size") / self._block_shingles, F.lit(1 / SETS_PER_BLOCK)),
            F.lit(1),
        )
        block_counts = members.groupBy("group").agg(
            F.ceil(F.sum(F.when(F.col("probes"), block_fraction))).alias("rows"),
            F.ceil(F.sum(F.when(F.col("indexed"), block_fraction))).alias("columns"),
        )
        return members.join(
            broadcast_if_small(self._store(block_counts.dropna())), "group"
        )

    def links(self, members: DataFrame, first_row_only: bool = False) -> DataFrame:
        """Return the ``src``, ``dst`` edges of a spanning forest of each tile's matches."""
        last_row = F.lit(0).cast("long") if first_row_only else F.col("rows") - 1
        tile_row, tile_column = (
            F.pmod(F.xxhash64("node"), count) for count in ("rows", "columns")
        )
        probe_side = members.filter(F.col("probes") & (tile_row <= last_row)).select(
            "group",
            "node",
            tile_row.alias("row"),
            F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
            F.lit(True).alias("probes"),
        )
        index_side = members.filter("indexed").select(
            "group",
            "node",
            F.explode(F.sequence(F.lit(0), last_row)).alias("row"),
            tile_column.alias("column"),
            F.lit(False).alias("probes"),
        )
        tile_members = (
            probe_side.union(index_side)
            .groupBy("group", "row", "column", "node")
            .agg(
                F.max("probes").alias("probes"),
                F.max(~F.col("probes")).alias("indexed"),
            )
        )
        verify = self._verify
        tiles = tile_members.join(self._sets, "node").groupBy("group", "row", "column")
        return self._store(
            tiles.applyInArrow(lambda tile: verify(tile), "src long, dst long")
        )


def _find_components(
    members: DataFrame, verifier: _JaccardVerifier, store: Store
) -> DataFrame:
    """Return ``node`` and ``component`` for every set with at least one match."""
    members = verifier.with_blocks(members)
    components = store(
        connected_components(verifier.links(members, first_row_only=True))
    )
    pending = members.filter("rows > 1")
    if pending.isEmpty():
        return components

    labeled = pending.join(components, "node", "left")
    labeled = store(labeled.withColumn("component", F.coalesce("component", "node")))
    size_window = Window.partitionBy("group").orderBy(F.desc("count"), "component")
    component_sizes = (
        labeled.groupBy("group", "component")
        .count()
        .withColumn("place", F.row_number().over(size_window))
    )
    largest = store(
        component_sizes.filter("place = 1").select(
            "group", F.col("component").alias("main")
        )
    )
    in_largest = F.col("component") == F.col("main")
    is_probe = F.col("probes")
    is_indexed = F.col("indexed")
    # Nodes outside the largest component probe all indexed nodes; those inside skip each other.
    subgroup_roles = F.array(
        F.struct((is_probe & ~in_largest).alias("probes"), is_indexed.alias("indexed")),
        F.struct(
            (is_probe & in_largest).alias("probes"),
            (is_indexed & ~in_largest).alias("indexed"),
        ),
    )
    exploded = labeled.join(broadcast_if_small(largest), "group").select(
        "group", "node", "size", F.posexplode(subgroup_roles)
    )
    subgroups = exploded.select(
        F.struct("group", "pos").alias("group"), "node", "size", "col.*"
    )
    edges = verifier.links(verifier.with_blocks(subgroups))
    return connected_components(edges.union(components.select("node", "component")))
