"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Unit vectors are randomly rotated so that any small subset of dimensions estimates the full
distance. Inverted lists store them in column blocks. After each block, a hypothesis test prunes
candidates whose partial distance is already too large (Gao and Long, "High-dimensional approximate
nearest neighbor search: with reliable and efficient distance comparison operations", 2023).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.steps import stored
from cabcarbon.llm.text import enumerate_groups, to_list_array, run_starts
from cabcarbon.operators.joins import join_lookup

BLOCK_COLUMNS = 16
SAMPLE_ROWS_PER_LIST = 16
VALUES_PER_TASK = 1 << 19
PAIRS_PER_STEP = 1 << 18
KMEANS_ROUNDS = 10

# Tolerance that exceeds the rounding error of a single-precision squared distance.
_ROUNDING = 1e-4


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of all valid rows, in ``segments`` of bounded size. Each task scans one shard.

    Inverted list ``n`` has ``sizes[n]`` rows, in shards ``first_shard[n]`` to ``last_shard[n]``.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray
    first_shard: np.ndarray
    last_shard: np.ndarray
    segments: DataFrame


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    sample_rows: int = 32_768,
    n_tuning_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs must have ``vec_id`` and ``embedding``. The search is approximate, but the score is
    the exact cosine similarity in double precision. Ties go to the smaller id, and a query never
    matches its own id. Matches are deduplicated by id, keeping the best score. Rows are ignored if
    their id is null, or their vector is null, zero, not of the most common length, or contains a
    null or non-finite value.

    A brute-force search on ``n_tuning_queries`` sampled queries determines how many lists to probe
    to reach ``target_recall``. The centroids are fitted on at most ``sample_rows`` other rows,
    because a row used to fit a centroid needs fewer probes than a typical query.
    """
    vectors = _filter_valid_vectors(vectors)
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    length, n_rows = length_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    vectors, queries = (
        df.filter(F.size("embedding") == length)
        for df in (vectors, _filter_valid_vectors(queries))
    )
    if not n_rows or not (n_queries := queries.count()):
        return _select_top_k(
            vectors.limit(0).selectExpr("vec_id AS query_id", "vec_id", "0e0 AS score"),
            k,
        )
    tuning_queries = _sample_vectors(queries, n_tuning_queries, n_queries, seed + 1)
    sample = _sample_vectors(vectors, sample_rows + len(tuning_queries), n_rows, seed)
    training_rows = sample.filter(
        pc.invert(pc.is_in(sample["vec_id"], tuning_queries["vec_id"]))
    )
    # If every row is a tuning query, use one row to build a single list that all queries scan.
    sample = training_rows[:sample_rows] if len(training_rows) else sample[:1]
    index = build_index(
        vectors, _to_scaled_matrix(sample["embedding"], length), n_rows, seed
    )
    probes = estimate_probes_for_recall(
        index, vectors, tuning_queries, k, target_recall
    )
    return search(index, queries, k, probes)


def build_index(
    vectors: DataFrame, sample: np.ndarray, n_rows: int, seed: int = 0
) -> VectorIndex:
    """Fit about ``sqrt(n_rows)`` centroids on a sample and assign each vector to the nearest."""
    length = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(length, length)))[
        0
    ]
    n_lists = max(1, min(math.isqrt(n_rows), len(sample) // SAMPLE_ROWS_PER_LIST))
    centroids = _spherical_kmeans(_normalize_and_rotate(sample, rotation), n_lists)

    @F.arrow_udf("int")
    def assign_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(
                _normalize_and_rotate(_to_scaled_matrix(embeddings, length), rotation),
                centroids,
                1,
            )[:, 0]
        )

    def build_segment(group: pa.Table) -> pa.Table:
        originals = _to_scaled_matrix(group["embedding"], length)
        return pa.table(
            {
                "shard": group["shard"][:1],
                "list": group["list"][:1],
                "ids": [group["vec_id"].to_numpy()],
                "blocks": [
                    _to_column_blocks(
                        _normalize_and_rotate(originals, rotation)
                    ).tobytes()
                ],
                "originals": [originals.tobytes()],
            }
        )

    assigned = stored(vectors.withColumn("list", assign_list("embedding")))
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in assigned.groupBy("list").count().collect():
        sizes[list_id] = size
    # Concatenate the lists and split them into shards, so a large list spans several shards.
    shard_rows = max(1, VALUES_PER_TASK // length)
    starts = np.cumsum(sizes) - sizes
    start, size = (F.lit(values.tolist())[F.col("list")] for values in (starts, sizes))
    position = start + F.pmod(F.xxhash64("vec_id", "embedding"), size)
    sharded = assigned.withColumn("shard", F.floor(position / shard_rows)).distinct()
    segments = sharded.groupBy("shard", "list").applyInArrow(
        build_segment,
        "shard long, list int, ids array<long>, blocks binary, originals binary",
    )
    first_shard = starts // shard_rows
    last_shard = (starts + np.maximum(sizes, 1) - 1) // shard_rows
    return VectorIndex(
        rotation, centroids, sizes, first_shard, last_shard, stored(segments)
    )


def estimate_probes_for_recall(
    index: VectorIndex, vectors: DataFrame, queries: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many lists to probe to reach ``recall``, using brute force as ground truth."""
    rotation = index.rotation
    centroids = index.centroids
    length = len(index.rotation)
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _normalize_and_rotate(
        _to_scaled_matrix(queries["embedding"], length), rotation
    )
    probe_ranks = (
        np.argsort(_find_nearest_centroids(query_vectors, centroids, len(centroids)))
        + 1
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = _normalize_and_rotate(
                _to_scaled_matrix(batch["embedding"], length), rotation
            )
            scores = query_vectors @ candidates.T
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            top_k = np.argpartition(-scores, min(k, len(batch)) - 1)[:, :k]
            query_idx = np.repeat(np.arange(len(top_k)), top_k.shape[1])
            row_idx = top_k.ravel()
            probes = probe_ranks[
                query_idx,
                _find_nearest_centroids(candidates[row_idx], centroids, 1)[:, 0],
            ]
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "score": scores[query_idx, row_idx],
                    "probes": probes,
                }
            )

    matches = vectors.mapInArrow(
        search_brute_force, "trial long, score float, probes long"
    )
    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "probes")
    )
    nearest = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    return math.ceil(nearest.agg(F.percentile("probes", recall)).first()[0])


def search(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, margin: float = 2.1
) -> DataFrame:
    """Scan the ``probes`` nearest lists for each query. A larger ``margin`` prunes fewer rows."""
    rotation = index.rotation
    centroids = index.centroids
    length = len(index.rotation)
    # Probe enough lists that even the smallest ones contain more than k rows in total.
    probes = max(
        probes, int(np.count_nonzero(np.cumsum(np.sort(index.sizes)) <= k)) + 1
    )
    first_shard = index.first_shard
    shards_per_list = index.last_shard - index.first_shard + 1

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(
            1,
            VALUES_PER_TASK // (length * int(np.sort(shards_per_list)[-probes:].sum())),
        )
        for batch in (
            b[i : i + chunk_size] for b in batches for i in range(0, len(b), chunk_size)
        ):
            rotated = _normalize_and_rotate(
                _to_scaled_matrix(batch["embedding"], length), rotation
            )
            list_ids = _find_nearest_centroids(rotated, centroids, probes)
            probe_idx, shard_offset = enumerate_groups(
                shards_per_list[list_ids.ravel()]
            )
            query_idx = probe_idx // list_ids.shape[1]
            list_ids = list_ids.ravel()[probe_idx]
            routing_keys = (first_shard[list_ids] + shard_offset) * len(
                batch
            ) + query_idx
            unique_keys, sizes = np.unique(routing_keys, return_counts=True)
            routed = batch.take(unique_keys % len(batch)).append_column(
                "shard", pa.array(unique_keys // len(batch))
            )
            yield routed.append_column(
                "lists", to_list_array(list_ids[np.argsort(routing_keys)], sizes)
            )

    def scan(shard_queries: pa.Table, segments: pa.Table) -> pa.Table:
        return _scan_shard(shard_queries, segments, rotation, k, margin)

    routed = queries.mapInArrow(
        route_queries,
        "vec_id long, embedding array<double>, shard long, lists array<int>",
    )
    # Replicate hot shards and salt their queries so that each replica handles only a subset.
    n_replicas = F.ceil(F.count("*") * length / VALUES_PER_TASK).alias("copies")
    replica_counts = stored(routed.groupBy("shard").agg(n_replicas))
    salt = F.pmod(F.xxhash64("vec_id"), "copies")
    salted_queries = (
        join_lookup(routed, replica_counts, ["shard"])
        .withColumn("copy", salt)
        .drop("copies")
    )
    segments = join_lookup(index.segments, replica_counts, ["shard"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    shards = salted_queries.groupBy("shard", "copy").cogroup(
        segments.groupBy("shard", "copy")
    )
    return _select_top_k(
        shards.applyInArrow(scan, "query_id long, vec_id long, score double"), k
    )


def adaptive_scan(
    queries: np.ndarray,
    candidates: np.ndarray,
    radii: np.ndarray,
    length: int,
    margin: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and squared distance of each unpruned pair.

    Both inputs are in column blocks. ``radii`` holds each query's squared distance threshold.
    Blocks use dense matrix multiplication while many pairs remain active. After that, distances
    are updated only for the active pairs.
    """
    dims_scanned = np.minimum(np.arange(1, len(queries) + 1) * BLOCK_COLUMNS, length)
    scale = np.minimum(
        dims_scanned / length * (1 + margin / np.sqrt(dims_scanned)) ** 2, 1
    )
    thresholds = (scale[:, None] * radii + _ROUNDING).astype(np.float32)
    blocks = zip(queries, candidates, thresholds)

    sq_dists = np.zeros((queries.shape[1], candidates.shape[1]), np.float32)
    for query_block, candidate_block, threshold in blocks:
        sq_dists += (
            (query_block**2).sum(1)[:, None]
            + (candidate_block**2).sum(1)
            - 2 * query_block @ candidate_block.T
        )
        active = sq_dists <= threshold[:, None]
        if np.count_nonzero(active) * BLOCK_COLUMNS < active.size:
            break
    (query_idx, candidate_idx), sq_dists = np.nonzero(active), sq_dists[active]
    for query_block, candidate_block, threshold in blocks:
        sq_dists += (
            (query_block[query_idx] - candidate_block[candidate_idx]) ** 2
        ).sum(1)
        active = sq_dists <= threshold[query_idx]
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        sq_dists = sq_dists[active]
    return query_idx, candidate_idx, sq_dists


def _scan_shard(
    queries: pa.Table, segments: pa.Table, rotation: np.ndarray, k: int, margin: float
) -> pa.Table:
    length = len(rotation)
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries["embedding"], length)
    query_blocks = _to_column_blocks(_normalize_and_rotate(query_vectors, rotation))
    lists = queries["lists"].combine_chunks()
    probe_list_ids = lists.flatten().to_numpy()
    probe_query_idx = lists.value_parent_indices().to_numpy()
    top_k = _TopKBuffer(len(query_ids), k)

    for segment in segments.sort_by("list").to_pylist():
        ids = np.array(segment["ids"], np.int64)
        candidates = np.frombuffer(segment["blocks"], np.float32).reshape(
            -1, len(ids), BLOCK_COLUMNS
        )
        segment_vectors = np.frombuffer(segment["originals"]).reshape(-1, length)
        segment_queries = probe_query_idx[probe_list_ids == segment["list"]]
        chunk_size = max(1, PAIRS_PER_STEP // len(ids))
        for chunk in (
            segment_queries[i : i + chunk_size]
            for i in range(0, len(segment_queries), chunk_size)
        ):
            radii = 2 - 2 * top_k.scores[chunk, -1]
            query_idx, row_idx, _ = adaptive_scan(
                query_blocks[:, chunk], candidates, radii, length, margin
            )
            not_self = query_ids[chunk[query_idx]] != ids[row_idx]
            query_idx = chunk[query_idx[not_self]]
            row_idx = row_idx[not_self]
            top_k.offer(
                query_idx,
                ids[row_idx],
                _cosine_similarities(
                    query_vectors, query_idx, segment_vectors, row_idx
                ),
            )

    query_idx, rank = np.nonzero(top_k.scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": top_k.ids[query_idx, rank],
            "score": top_k.scores[query_idx, rank],
        }
    )


class _TopKBuffer:
    """The running top ``k`` distinct ids for each query, sorted by descending score."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full((n_queries, k), -np.inf)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.ids.shape[1]
        affected = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(affected, k)])
        ids = np.concatenate([ids, self.ids[affected].ravel()])
        scores = np.concatenate([scores, self.scores[affected].ravel()])
        order = np.lexsort((-scores, ids, query_idx))
        order = order[run_starts(query_idx[order]) | run_starts(ids[order])]
        order = order[np.lexsort((-scores[order], query_idx[order]))]
        _, rank = enumerate_groups(np.unique(query_idx[order], return_counts=True)[1])
        order, rank = order[rank < k], rank[rank < k]
        self.ids[query_idx[order], rank] = ids[order]
        self.scores[query_idx[order], rank] = scores[order]


def _cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each row pair's cosine similarity independently, so equal vectors tie exactly."""
    cosines = np.empty(len(left_idx))
    chunk_size = max(1, VALUES_PER_TASK // left.shape[1])
    for i in range(0, len(left_idx), chunk_size):
        a = left[left_idx[i : i + chunk_size]]
        b = right[right_idx[i : i + chunk_size]]
        cosines[i : i + chunk_size] = (a * b).sum(1) / (
            np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1))
        )
    return cosines


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return typed.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, n_rows: int, seed: int
) -> pa.Table:
    """Sample up to ``sample_size`` rows in a seeded order that is independent of partitioning."""
    sampling_key = F.xxhash64(F.lit(seed), "vec_id", "embedding") / 2.0**64 + 0.5
    return (
        vectors.filter(sampling_key <= (2 * sample_size + 100) / n_rows)
        .orderBy(sampling_key)
        .limit(sample_size)
        .toArrow()
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, length: int
) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two so squares don't over- or underflow."""
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(-1, length)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_and_rotate(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation).astype(
        np.float32
    )


def _to_column_blocks(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into a (block, row, column) array, zero-padding the last block."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % BLOCK_COLUMNS)))
    return np.stack(np.hsplit(padded, padded.shape[1] // BLOCK_COLUMNS))


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    nearest = []
    for chunk in np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // PAIRS_PER_STEP
    ):
        scores = chunk @ centroids.T
        nearest.append(
            scores.argmax(1)[:, None]
            if count == 1
            else np.argsort(-scores, kind="stable")[:, :count]
        )
    return np.concatenate(nearest).astype(np.int32)


def _spherical_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    centroids = sample[:n_clusters]
    for _ in range(KMEANS_ROUNDS):
        sums = centroids * np.float32(_ROUNDING)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids
