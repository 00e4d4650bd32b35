"""Tests for approximate nearest neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabcarbon.llm import neighbours
from cabcarbon.llm.neighbours import (
    BLOCK_COLUMNS,
    adaptive_scan,
    find_nearest_neighbours,
)
from tests.builders import arrow_table
from tests.comparing import collect_rows

VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": pa.list_(pa.float64())}


def vectors_frame(spark, rows):
    return spark.createDataFrame(arrow_table(rows, VECTOR_SCHEMA))


def test_recall_on_unclustered_vectors_with_one_third_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_TASK", 40 * 200)
    points = (
        np.random.default_rng(1).normal(size=(3000, 40)) * np.arange(1, 3001)[:, None]
    )
    points[::3] = points[0]
    vectors_df = vectors_frame(spark, enumerate(points.tolist())).selectExpr(
        "*", "'mine' AS list", "1 AS score"
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 10 = 0")
    ).toPandas()
    result = result.sort_values(["query_id", "rank"])

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    expected_ids = np.argsort(-similarities[::10].round(12), kind="stable")[:, :5]
    actual_ids = result.vec_id.to_numpy().reshape(300, 5)
    hits = np.array(
        [
            len(set(actual) & set(expected))
            for actual, expected in zip(actual_ids, expected_ids)
        ]
    )
    assert np.delete(hits, slice(0, None, 3)).mean() / 5 >= 0.9
    assert (actual_ids[::3] == expected_ids[::3]).all()
    assert np.allclose(
        result.score, similarities[result.query_id, result.vec_id], rtol=0, atol=1e-14
    )


def recall_at_5(result_df, points, query_ids):
    """Return the fraction of the true top-5 neighbours of ``query_ids`` found in ``result_df``."""
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors[query_ids] @ unit_vectors.T
    similarities[np.arange(len(query_ids)), query_ids] = -2
    expected_ids = np.argpartition(-similarities, 5)[:, :5]
    true_pairs = {
        (query_id, vec_id)
        for query_id, vec_ids in zip(query_ids, expected_ids)
        for vec_id in vec_ids
    }
    return len(true_pairs & set(collect_rows(result_df, "query_id", "vec_id"))) / len(
        true_pairs
    )


def test_recall_with_256_inverted_lists_trained_on_16_rows_each(spark, tmp_path):
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(4096, 32)), 16, axis=0)
    points += rng.normal(size=points.shape) / 2
    pq.write_table(
        arrow_table(enumerate(points.tolist()), VECTOR_SCHEMA),
        tmp_path / "points.parquet",
    )
    vectors_df = spark.read.parquet(str(tmp_path))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 100 = 0"), sample_rows=256 * 16
    )
    assert recall_at_5(result_df, points, np.arange(0, len(points), 100)) >= 0.9


def test_returns_empty_result_without_valid_queries(spark):
    vectors_df = vectors_frame(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    assert find_nearest_neighbours(
        vectors_df, vectors_frame(spark, [(3, None), (4, [1.0])])
    ).isEmpty()


def test_adaptive_scan_prunes_distant_candidates_early():
    points = (
        np.random.default_rng(2)
        .normal(size=(500, 8 * BLOCK_COLUMNS))
        .astype(np.float32)
    )
    points[1] = points[0] + 0.1 * points[1]
    blocks = np.stack(
        np.hsplit(points / np.linalg.norm(points, axis=1, keepdims=True), 8)
    )
    # These candidates would be well within the radius if their remaining blocks were scanned.
    blocks[1:, 2:] = blocks[1:, :1]
    squared_distances = ((blocks - blocks[:, :1]) ** 2).sum(axis=(0, 2))
    _, candidate_ids, _ = adaptive_scan(
        blocks[:, :1], blocks, np.array([0.4]), points.shape[1], 2.1
    )
    assert (
        {0, 1} <= set(candidate_ids)
        and len(candidate_ids) < 50
        and (squared_distances < 0.4).sum() > 400
    )


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
        (3, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0] * 3,
    ]
    vectors_df = vectors_frame(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)]
    )
    assert collect_rows(
        find_nearest_neighbours(vectors_df, vectors_df.where("vec_id NOT IN (2, 3)"))
    ) == [
        (1, 1, 2, pytest.approx(0.6)),
        (1, 2, 3, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_returns_empty_result_without_valid_candidates(spark, rows):
    result_df = find_nearest_neighbours(
        vectors_frame(spark, rows), vectors_frame(spark, rows)
    )
    assert result_df.isEmpty()
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
