"""Tests for hierarchical token budget allocation and document sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabcarbon.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_documents
from tests.builders import make_frame
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    with_clashing_columns,
    words,
)


@pytest.mark.parametrize(
    "tokens, expected",
    [
        (41, [11, 10, 20]),
        (200, [80, 20, 100]),
        (400, [100, 20, 280]),
        (9000, [100, 20, 2000]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_first(spark, tokens, expected):
    rows = [
        ("books", "en", 50),
        ("books", "fr", 10),
        ("web", "en", 1000),
        ("spam", "en", 1000),
    ]
    leaves_df = make_frame(
        spark, rows, {"domain": "string", "lang": "string", "supply": "bigint"}
    )
    levels = {
        "domain": MixtureLevel("domain", {"spam": 0}),
        "lang": MixtureLevel("lang"),
    }
    budgets = collect_rows(
        allocate_leaf_budgets(leaves_df, levels, tokens, max_epochs=2)
    )
    assert [budget for *_, budget in budgets] == expected


def test_each_leaf_fills_budget_from_shuffled_epochs_in_order(spark):
    rng = random.Random(1)
    sources = ["hot"] * 3000 + ["small"] * 40
    docs = documents_frame(
        spark,
        [
            (n, "w " * rng.randint(1, 30), "en", source)
            for n, source in enumerate(sources)
        ],
    )
    mixed_df = mix_documents(
        docs,
        [MixtureLevel("lang"), MixtureLevel("source", {"hot": 9})],
        15_000,
        max_epochs=4,
        seed=7,
    )

    expected = []
    for source, budget in {"hot": 13_500, "small": 1500}.items():
        for epoch in range(4):
            sort_key = F.xxhash64(
                F.xxhash64(F.lit(7), "doc_id", "text"), F.lit(epoch).cast("long")
            )
            for _, doc_id, text in (
                collect_rows(
                    docs.filter(F.col("source") == source), sort_key, "doc_id", "text"
                )
                if budget > 0
                else []
            ):
                if 2 * budget >= (n_tokens := len(words(text))):
                    expected.append((doc_id, epoch, n_tokens))
                budget -= n_tokens
    assert collect_rows(mixed_df, "doc_id", "epoch", "n_tokens") == sorted(expected)
    assert Counter(epoch for _, epoch, _ in expected).keys() == {0, 1, 2}


def test_null_labels_form_a_leaf_and_blank_texts_are_dropped(spark):
    docs = with_clashing_columns(
        documents_frame(
            spark, [*EDGE_CASE_TEXTS, (3, "one"), (None, "a b", "en", "web")]
        )
    )
    mixed_df = mix_documents(
        docs.withColumn("epoch", F.lit("old")),
        [MixtureLevel("lang"), MixtureLevel("source")],
    )
    assert mixed_df.columns == [*docs.columns, "epoch", "n_tokens"]
    assert collect_rows(mixed_df, "doc_id", "epoch", "n_tokens") == [
        (None, 0, 2),
        (3, 0, 1),
        (3, 0, 1),
        (4, 0, 2),
        (5, 0, 3),
        (6, 0, 1),
    ]


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})
