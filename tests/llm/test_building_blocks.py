"""Tests for word hashing, duplicate hash detection, and joining annotations to documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabcarbon.llm.matching import find_matching_entries
from cabcarbon.llm.steps import join_annotations, working_tables
from cabcarbon.llm.text import ngram_hashes, mix64, tokenize_words
from cabcarbon.operators import joins
from cabcarbon.session import session_setting
from cabcarbon.sources.filesystem import FileSystem
from tests.builders import make_frame
from tests.llm.corpus import documents_frame, words

PIECES = st.sampled_from([*"aAbé\x00\x1c\x85 \t\r", "a" * 7, "a" * 31])
TEXTS = st.lists(st.none() | st.lists(PIECES).map("".join), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans(), st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, lower, ngram_size):
    tokenized = tokenize_words(pa.array(["left out", *texts], pa.string())[1:], lower)
    assert tokenized.per_text.tolist() == [len(words(text)) for text in texts]
    tokens = [word for text in texts for word in words(text, lower)]
    ngrams = [tuple(tokens[i : i + ngram_size]) for i in range(len(tokens))]
    hashes = ngram_hashes(tokenized.hashes(), ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_finds_all_matches_and_splits_hot_key_across_tasks(spark):
    def compute_keys(owners):
        # A third of the entries share a hot key, as does one entry in a distant partition.
        return np.where((owners < 10_000) | (owners == 29_999), -1, owners * 2 // 3)

    def generate_entries(batches):
        for batch in batches:
            owners = np.tile(batch["id"].to_numpy(), 2)
            yield {"key": mix64(compute_keys(owners)), "owner": owners}

    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        matches_df = find_matching_entries(
            spark.range(0, 30_000, 1, 5), generate_entries, {"owner": pa.int64()}, 10**8
        )
        result = matches_df.withColumn("task", F.spark_partition_id()).toPandas()
    keys = compute_keys(np.arange(30_000)).tolist()
    counts = Counter(keys)
    assert sorted(result.owner) == [
        owner for owner, key in enumerate(keys) if counts[key] > 1
    ]
    assert (
        result[result.crowded].task.value_counts().max()
        < 5000
        < result.crowded.sum()
        == 10_001
    )
    assert set(result[~result.crowded].n_entries) == {2}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "named", [[], [None, 4, *range(0, 120, 4)]], ids=["none", "some"]
)
def test_saturated_bloom_filter_does_not_change_join_results(
    spark, monkeypatch, how, named
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", 1)
    docs = documents_frame(
        spark, [(doc_id, f"text {doc_id}") for doc_id in (None, 4, 5, *range(100))]
    )
    annotations_df = make_frame(
        spark, [(n, "found") for n in named], {"doc_id": "bigint", "note": "string"}
    )
    joined_df = join_annotations(docs, annotations_df, "doc_id", how, small=False)
    assert Counter(joined_df.collect()) == Counter(
        docs.join(annotations_df, "doc_id", how).collect()
    )


def test_working_tables_are_removed_after_use(spark):
    with working_tables(spark) as materialize:
        path = materialize(spark.range(3)).inputFiles()[0]
        assert FileSystem(spark, path).exists(path)
    assert not FileSystem(spark, path).exists(path)
