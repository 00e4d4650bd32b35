"""Tests for the GRU language model: gradients, probabilities, and gains over a unigram baseline."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.llm import gru, language_model
from cabcarbon.llm.language_model import (
    NetworkShape,
    fit_language_model,
    score_documents,
)
from cabcarbon.llm.steps import stored
from cabcarbon.llm.word_tree import WordTree
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    random_words,
    with_clashing_columns,
    words,
)
from tests.llm.gradients import assert_gradients_match


@pytest.fixture
def weights():
    rng = np.random.default_rng(5)
    initial_weights = gru.init_weights(np.ones((3, 4)), hidden=5, seed=0)
    return {
        name: values + rng.normal(size=values.shape) / 2
        for name, values in initial_weights.items()
    }


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(6)
    window = (
        *rng.integers(12, size=(2, 7, 3)),
        rng.random((7, 3)),
        rng.normal(size=(5, 3)),
    )
    gradients = gru.compute_window_gradients(weights, *window)[1]
    assert gradients.keys() == weights.keys()
    assert_gradients_match(
        lambda perturbed: gru.compute_window_gradients(perturbed, *window)[0],
        weights,
        gradients,
    )


def test_continuation_probabilities_sum_to_prefix_probability(weights):
    def probability(*symbols):
        return np.exp(
            gru.log_likelihoods(weights, np.array(symbols), np.array([len(symbols)]))
        )

    assert sum(probability(3, 7, symbol) for symbol in range(12)) == pytest.approx(
        probability(3, 7)
    )


def test_scores_are_independent_of_window_size_and_batching(weights, monkeypatch):
    rng = np.random.default_rng(7)
    texts = [
        np.append(rng.integers(1, 12, length), gru.END)
        for length in (0, 300, 17, 5, 17)
    ]
    expected = [
        gru.log_likelihoods(weights, text, np.array([len(text)]))[0] for text in texts
    ]
    monkeypatch.setattr(gru, "SYMBOLS_PER_WINDOW", 8)
    monkeypatch.setattr(gru, "MAX_LANES", 3)
    lengths = np.array([len(text) for text in texts])
    assert gru.log_likelihoods(
        weights, np.concatenate(texts), lengths
    ) == pytest.approx(expected)


def test_counts_are_exact_for_words_outside_broadcast_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    rng = random.Random(8)
    train_texts = [
        " ".join(random_words(rng, 40, 300)) for _ in range(30)
    ] + EDGE_CASE_TEXTS * 2
    eval_rows = [
        *enumerate(train_texts),
        (100, "W1 unseen " * 5000),
        (100, "w2"),
        (None, "ONE"),
    ]
    model = fit_language_model(
        documents_frame(spark, train_texts), NetworkShape(classes=4)
    )
    scores_df = score_documents(
        with_clashing_columns(documents_frame(spark, eval_rows)), model
    )

    counts = Counter(
        token for text in train_texts for token in [*words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def expected_stats(text):
        token_counts = [counts[token] for token in [*words(text, lower=True), None]]
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(
                sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
            ),
        )

    sorted_rows = [eval_rows[-1], *eval_rows[:-3], eval_rows[-2], eval_rows[-3]]
    assert collect_rows(scores_df.drop("score")) == [
        (doc_id, *expected_stats(text)) for doc_id, text in sorted_rows
    ]
    assert model.tokens == counts.total() and all(
        -1e6 < score < 0 for (score,) in collect_rows(scores_df, "score")
    )


def test_model_learns_word_order_and_beats_baseline_on_held_out_text(spark):
    rng = random.Random(9)

    def make_cyclic_sequence():
        start = rng.randrange(30)
        return [f"w{(start + step) % 30}" for step in range(200)]

    model = fit_language_model(
        documents_frame(
            spark, [" ".join(make_cyclic_sequence() + [str(n)]) for n in range(300)]
        )
    )
    texts = [
        " ".join(make_cyclic_sequence()),
        " ".join(rng.sample(make_cyclic_sequence(), 200)),
    ]
    (_, base_score, ordered_score), (_, _, shuffled_score) = collect_rows(
        score_documents(documents_frame(spark, texts), model),
        "doc_id",
        "base_score",
        "score",
    )
    assert shuffled_score < base_score < 4 * ordered_score


def test_rare_words_with_same_affixes_are_distinguished_as_targets_and_inputs(
    spark, monkeypatch
):
    # Only the end token and one word are broadcast and assigned dedicated symbols.
    monkeypatch.setattr(language_model, "COMMON_WORDS", 2)
    rng = random.Random(10)
    phrases = ["a station .", "b stubborn .", "the station x .", "the stubborn y ."]
    train_texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(300)]
    model = fit_language_model(documents_frame(spark, train_texts))
    pairs = [
        ("a station", "a stubborn"),
        ("b stubborn", "b station"),
        ("the station x", "the stubborn x"),
        ("the stubborn y", "the station y"),
    ]
    docs = documents_frame(
        spark, [f"{text} . a station ." for pair in pairs for text in pair]
    )
    scores = np.array(collect_rows(score_documents(docs, model), "doc_id", "score"))[
        :, 1
    ]
    assert min(scores[::2] - scores[1::2]) > 0.5


@pytest.fixture
def word_network():
    """Return weights and word tree codes for 30 words grouped under four symbols."""
    runs = [
        (0, 9, 1),
        (1, 50, 1),
        (2, 7, 2),
        (2, 1, 20),
        (2, 0, 1),
        (3, 2, 4),
        (3, 0, 1),
    ]
    tree = WordTree(*np.array(runs).T, smoothing=0.1)
    rng = np.random.default_rng(11)
    initial_weights = gru.init_weights(
        np.ones((2, 2)), 5, 0, tree.digit_rows, tree.fork_rows
    )
    perturbed = {
        name: values + rng.normal(size=values.shape) / 2
        for name, values in initial_weights.items()
    }
    return perturbed, tree.codes(np.arange(30))


def test_next_word_probabilities_sum_to_one(word_network):
    weights, codes = word_network

    def probability(*word_ids):
        return np.exp(
            gru.log_likelihoods(
                weights, np.array(word_ids), np.array([len(word_ids)]), codes
            )
        )

    assert sum(probability(3, 17, word_id) for word_id in range(30)) == pytest.approx(
        probability(3, 17)
    )


def test_word_tree_gradients_match_finite_differences(word_network):
    (weights, codes), rng = word_network, np.random.default_rng(12)
    window = (
        *rng.integers(30, size=(2, 7, 3)),
        rng.random((7, 3)),
        rng.normal(size=(5, 3)),
    )
    gradients = gru.compute_window_gradients(weights, *window, codes)[1]
    rows, values = gradients["fork"]
    gradients["fork"] = np.zeros_like(weights["fork"])
    gradients["fork"][rows] = values
    assert_gradients_match(
        lambda perturbed: gru.compute_window_gradients(perturbed, *window, codes)[0],
        weights,
        gradients,
    )


def test_word_tree_encoding_has_bounded_memory_overhead():
    tree = WordTree(np.arange(4), np.ones(4, int), np.full(4, 50_000), smoothing=0.1)
    tracemalloc.start()
    try:
        codes = tree.codes(np.arange(200_000))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.7 * sum(values.nbytes for values in codes)
    for word_id in (0, 8191, 8192, 199_999):
        word_codes, path = tree.codes(np.array([word_id])), slice(
            *codes.bounds[word_id : word_id + 2]
        )
        assert all(
            np.array_equal(single, batched[path])
            for single, batched in zip(word_codes[3:], codes[3:])
        )


def test_large_batch_is_chunked_without_changing_scores(spark, monkeypatch):
    def checked_log_likelihoods(weights, symbols, lengths, codes):
        assert len(symbols) - lengths.max() <= 200
        return gru.log_likelihoods(weights, symbols, lengths, codes)

    rng = random.Random(13)
    texts = [
        " ".join(random_words(rng, length, 300)) for length in (*range(1, 80), 500)
    ]
    docs = documents_frame(spark, texts + EDGE_CASE_TEXTS).coalesce(1)
    model = fit_language_model(docs, NetworkShape(classes=4))
    expected = np.array(collect_rows(score_documents(docs, model)))
    monkeypatch.setattr(language_model, "_SCORING_TOKENS", 200, raising=False)
    monkeypatch.setattr(language_model, "log_likelihoods", checked_log_likelihoods)
    assert np.array(collect_rows(score_documents(docs, model))) == pytest.approx(
        expected
    )


def test_corpus_with_held_out_rows_is_encoded_once_without_changing_scores(
    spark, monkeypatch
):
    rng = random.Random(14)
    original_encode = language_model._encode
    encoded_row_counts = []
    texts = [" ".join(random_words(rng, 40, 300)) for _ in range(30)] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (1, "w1 w2"), (None, "w1 unseen")]
    docs = stored(documents_frame(spark, rows).coalesce(1))
    held_out = F.col("doc_id") % 5 == 0
    shape = NetworkShape(classes=4)
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    expected = collect_rows(
        score_documents(docs, fit_language_model(docs.filter(~held_out), shape))
    )

    def encode_spy(texts, *args):
        encoded_row_counts.append(texts.count())
        return original_encode(texts, *args)

    monkeypatch.setattr(language_model, "_encode", encode_spy)
    model = fit_language_model(docs, shape, held_out=held_out)
    assert collect_rows(score_documents(docs, model)) == expected
    assert encoded_row_counts == [len(expected)]
    assert collect_rows(
        score_documents(documents_frame(spark, ["w1 new"]), model), "n_tokens"
    ) == [(3,)]
