"""The quality classifier: gradients, attention, and accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cabcarbon.llm import quality
from cabcarbon.llm.quality import (
    PASSAGE_WORDS,
    encode_passages,
    fit_quality_model,
    forward,
    quality_score,
)
from cabcarbon.llm.queries import quality_scores
from cabcarbon.llm.recipe import read_table
from tests.builders import make_frame
from tests.comparing import collect_column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    random_words,
    with_clashing_columns,
)
from tests.llm.gradients import assert_gradients_match


def make_text_with_spam_passage(rng, spam_index):
    """Return a text of ten random passages, with spam at ``spam_index`` unless it is None."""
    words = random_words(rng, 10 * PASSAGE_WORDS)
    if spam_index is not None:
        words[spam_index * PASSAGE_WORDS : (spam_index + 1) * PASSAGE_WORDS] = [
            "BUY!!!"
        ] * PASSAGE_WORDS
    return " ".join(words)


def test_gradients_match_finite_differences():
    bags = encode_passages(
        pa.array([make_text_with_spam_passage(random.Random(1), 3), "a b", None])
    )
    labels = np.array([0, 1, 0.5])
    model = {
        name: values.astype(float)
        for name, values in quality.train(bags, labels, 0, 0).items()
    }

    def loss(perturbed_model):
        scores = forward(perturbed_model, bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    assert_gradients_match(loss, model, quality.compute_gradients(model, bags, labels))


def test_attention_locates_spam_passage_from_document_labels():
    rng = random.Random(2)
    spam_indices = [rng.choice([None, rng.randrange(9)]) for _ in range(80)]
    bags = encode_passages(
        pa.array([make_text_with_spam_passage(rng, index) for index in spam_indices])
    )
    model = quality.train(
        bags, np.array([index is None for index in spam_indices], float), 200, 0
    )
    output = forward(
        model,
        encode_passages(
            pa.array(
                [
                    make_text_with_spam_passage(rng, 9),
                    make_text_with_spam_passage(rng, None),
                ]
            )
        ),
    )
    assert (
        output.scores[0] < 0.1 and output.scores[1] > 0.9 and output.attention[9] > 0.5
    )


def test_passage_encoding_is_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a b c d " * 40, "a b c d", "", "a b c d e"]
    unbatched = [
        encode_passages(pa.array([text], pa.string())).passages for text in texts
    ]
    assert np.array_equal(
        encode_passages(pa.array(texts)).passages, np.concatenate(unbatched)
    )


def test_held_out_predictions_match_labels(spark, medium_dir):
    predictions = quality_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.98


@pytest.mark.parametrize(
    "labels",
    [[(0, 0), (0, 1), (1, None), (None, 1), (3, 1), (6, 0), (99, 0)], [(1, None)]],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    docs = with_clashing_columns(
        documents_frame(
            spark, [*EDGE_CASE_TEXTS, (3, "one"), (None, "word " * 200_000)]
        )
    )
    labels_df = make_frame(spark, labels, {"doc_id": "bigint", "label": "int"})
    model = fit_quality_model(docs, labels_df, max_bytes=1000, steps=20)
    scores = collect_column(docs.withColumn("score", quality_score(model)), "score")
    assert len(scores) == 9 and 0 <= scores[0] <= scores[-1] <= 1
    assert (scores[0] == 1) == (model is None) == (len(labels) == 1)
