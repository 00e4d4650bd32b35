"""Compare the generic operators with Python or NumPy reference implementations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import quantiles
from cabcarbon.operators.components import connected_components
from cabcarbon.operators.frames import repeat_rows
from cabcarbon.operators.joins import (
    MAX_LITERALS,
    has_at_most_rows,
    join_lookup,
    prune_by_join_key,
    split_by_bloom_filter,
)
from cabcarbon.operators.quantiles import exact_percentiles
from tests.builders import make_frame
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("limit", [quantiles.MAX_VALUES_TO_SORT, 0])
def test_percentiles_match_numpy(spark, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "MAX_VALUES_TO_SORT", limit)
    rng = np.random.default_rng(1)
    groups = {
        "single": [3.0],
        "pair": [1.0, 1e9],
        "ties": [2.0] * 50 + [3.0] * 50,
        "wide": rng.standard_cauchy(501) ** 3,
        "narrow": 7 + rng.random(400) * 1e-9,
        "crowded": 7 + rng.random(400) * 1e-8,
        "signed zeros": [-1.0, -0.0, 0.0, 0.0, 5e-324],
    }
    fractions = {"low": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "high": 1.0}
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    values = make_frame(spark, rows, {"name": "string", "x": "double"})
    actual = exact_percentiles(values, ["name"], F.col("x"), fractions).collect()
    assert len(actual) == len(groups)
    for name, size, *percentiles in actual:
        assert size == len(groups[name])
        expected = np.quantile(groups[name], list(fractions.values()))
        np.testing.assert_allclose(percentiles, expected, rtol=1e-13)


def test_percentiles_treat_infinities_as_min_and_max(spark):
    rows = [(1, value) for value in (math.inf, 2.0, -math.inf, 1e308, -1e308)]
    values = make_frame(spark, rows, {"key": "int", "x": "double"})
    actual = exact_percentiles(
        values, ["key"], F.col("x"), {"a": 0.0, "b": 0.5, "c": 1.0}
    )
    assert collect_rows(actual) == [(1, 5, -math.inf, 2.0, math.inf)]


def test_has_at_most_rows_is_exact_at_boundary(spark):
    assert [has_at_most_rows(spark.range(5), limit) for limit in (4, 5)] == [
        False,
        True,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_limit_matches_plain_join(spark, how):
    facts = spark.range(300).select(
        "id", F.nullif(F.col("id") % 5, F.lit(4)).alias("key")
    )
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    lookup = make_frame(spark, lookup_rows, {"key": "bigint", "v": "string"})
    salted_df = join_lookup(facts, lookup, ["key"], how, max_broadcast_rows=1)
    assert_same_rows(salted_df, facts.join(lookup, "key", how))


@pytest.mark.parametrize(("keys", "kept"), [(0, 0), (3, 3), (MAX_LITERALS + 1, 1000)])
def test_prunes_facts_only_within_literal_limit(spark, keys, kept):
    assert prune_by_join_key(spark.range(1000), spark.range(keys), "id").count() == kept


def test_rows_are_repeated_across_chunks(spark):
    rows = [("a", 0), ("b", 1), ("c", 3), ("d", 10)]
    counts = make_frame(spark, rows, {"key": "string", "n": "bigint"})
    repeated_df = repeat_rows(counts, "n", chunk=3)
    assert collect_rows(repeated_df.groupBy("key").count()) == [
        ("b", 1),
        ("c", 3),
        ("d", 10),
    ]


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]
    edges += [(node, node + 1) for node in range(100, 300)] + [(500, 500)]
    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        disjoint_groups = [group for group in expected if not group & edge]
        expected = [
            *disjoint_groups,
            edge.union(*[group for group in expected if group & edge]),
        ]

    components = connected_components(
        make_frame(spark, edges, {"src": "int", "dst": "int"})
    )
    actual = components.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))
    assert all(component_id in nodes for component_id, nodes in actual)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    facts = spark.range(20_000)
    lookup = spark.range(0, 20_000, 20)
    candidate_ids, unmatched_ids = (
        {row.id for row in df.collect()}
        for df in split_by_bloom_filter(facts, lookup, ["id"])
    )
    assert set(range(0, 20_000, 20)) <= candidate_ids and len(candidate_ids) < 1010
    assert unmatched_ids == set(range(20_000)) - candidate_ids
