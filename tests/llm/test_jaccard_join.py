"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from cabcarbon.llm import steps
from cabcarbon.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    apply_random_edits,
    random_words,
    with_clashing_columns,
    words,
)


def brute_force_clusters(texts, shingle_size, percent):
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size, 0) + 1)
            if tokens
        }
        for tokens in (words(text, lower=True) for text in texts)
    ]
    labels = list(range(len(shingle_sets)))
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if (
            labels[left_id] != labels[right_id]
            and left_set
            and 100 * len(left_set & right_set) >= percent * len(left_set | right_set)
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def test_small_blocks_handle_chains_dense_clusters_and_shared_passages(spark):
    rng, texts = random.Random(4), []
    for length in (4, 9, 20, 36, 68, 132, 260, 5000):
        texts.append(random_words(rng, length))
        texts += [
            apply_random_edits(rng, texts[-1], 1 + length // 40) for _ in range(3)
        ]
        for _ in range(6):
            texts.append(apply_random_edits(rng, texts[-1], 1 + length // 30))
    template = random_words(rng, 130)
    shared_passage = random_words(rng, 60)
    texts += [apply_random_edits(rng, template, rng.randint(1, 9)) for _ in range(200)]
    texts += [
        shared_passage + random_words(rng, rng.randint(1, 30)) for _ in range(100)
    ]
    rng.shuffle(texts)
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "a " * 9, "a " * 5, "a " * 4]
    )

    groups_df = find_near_duplicate_groups(
        documents_frame(spark, texts), block_shingles=2000
    )
    assert collect_rows(groups_df.drop("text_hash")) == brute_force_clusters(
        texts, 5, 80
    )


@pytest.mark.parametrize("percent, vocabulary", [(80, 18), (40, 90)])
def test_deletion_neighbourhoods_match_sets_without_unique_words(
    spark, percent, vocabulary
):
    rng = random.Random(percent)
    texts = [
        " ".join(random_words(rng, rng.randint(1, 14), vocabulary)) for _ in range(700)
    ]
    expected = brute_force_clusters(texts, 1, percent)
    assert 200 < len({label for *_, label in expected}) < 680
    assert (
        collect_rows(
            find_near_duplicate_groups(documents_frame(spark, texts), 1, percent).drop(
                "text_hash"
            )
        )
        == expected
    )


@pytest.mark.parametrize("limit", [steps.MAX_BROADCAST_ROWS, 0])
def test_keeps_smallest_id_and_jaccard_threshold_is_inclusive(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", limit)
    base_text = "a b c d e f g h"
    near_duplicate = "A B c d e f g h i"
    rows = [
        (2, base_text),
        (2, base_text),
        (3, near_duplicate),
        (None, near_duplicate),
        (3, "its id is taken"),
        (None, "nameless"),
    ]
    docs = with_clashing_columns(
        documents_frame(spark, [*rows, (4, "a b c d e f g"), (5, None), (6, "")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (None, "nameless"),
        (2, base_text),
        (2, base_text),
        (3, "its id is taken"),
        (4, "a b c d e f g"),
        (5, None),
        (6, ""),
    ]
