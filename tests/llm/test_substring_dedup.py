"""Compare substring deduplication with a brute-force sliding-window implementation."""

import random

import pytest

from cabcarbon.llm import steps, substring_dedup
from cabcarbon.llm.substring_dedup import remove_repeated_spans
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    apply_random_edits,
    random_words,
    with_clashing_columns,
    words,
)


def deduplicate_brute_force(texts, window):
    seen = set()
    for doc_words in map(words, texts):
        removed = set()
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield len(doc_words), len(removed), [
            word for i, word in enumerate(doc_words) if i not in removed
        ]


@pytest.mark.parametrize("window, broadcasts", [(2, True), (9, False), (20, True)])
def test_matches_brute_force_with_branches_cycles_and_skew(
    spark, monkeypatch, window, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_SPANS", 0)
    rng = random.Random(window)
    passage = random_words(rng, 60)
    long_doc = random_words(rng, 40_000)
    texts = [
        random_words(rng, rng.randrange(4))
        + apply_random_edits(rng, passage, rng.randrange(3))
        for _ in range(120)
    ]
    texts += [random_words(rng, rng.randrange(300), vocabulary=2) for _ in range(100)]
    texts += [
        random_words(rng, rng.randint(1, 30)) * rng.randint(1, 9) for _ in range(100)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 2),
        passage[:window],
        passage[: window - 1],
        ["x"] * 500,
    ] * 2
    rng.shuffle(texts)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(text) for text in texts
    ] + EDGE_CASE_TEXTS * 2

    actual = collect_rows(
        remove_repeated_spans(documents_frame(spark, texts), window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert [(*counts, words(text)) for _, *counts, text in actual] == list(
        deduplicate_brute_force(texts, window)
    )


def test_null_ids_rank_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "x\n a b  c\ty "),
        (5, "a b c"),
        (5, "a b c"),
        (6, "a b c"),
        (5, "d e f"),
        (-1, None),
    ]
    deduped_df = remove_repeated_spans(
        with_clashing_columns(documents_frame(spark, rows)), 3
    )
    assert collect_rows(deduped_df, "doc_id", "text", "removed", "spans") == [
        (None, "x\n y ", [(1, 4)], "mine"),
        (-1, "", [], "mine"),
        (5, "a b c", [], "mine"),
        (5, "a b c", [], "mine"),
        (5, "d e f", [], "mine"),
        (6, "", [(0, 3)], "mine"),
    ]
