"""A multiple-instance quality classifier trained on document-level labels.

Each document is a bag of passages. The network encodes each passage, pools the encodings with gated
attention and scores the result (Ilse, Tomczak and Welling, "Attention-based deep multiple instance
learning", 2018), so one bad passage can outweigh many good ones. Features use only the text.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.learning import Adam, Weights, init_weight_matrix, sigmoid
from cabcarbon.llm.matching import Batches
from cabcarbon.llm.steps import text_or_empty, working_tables
from cabcarbon.llm.text import (
    enumerate_groups,
    ngram_hashes,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    split_batches,
    text_slices,
    tokenize_words,
)

PASSAGE_WORDS = 64
ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_STEP = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 2e-4

# ASCII character classes whose frequencies are passage features. Other bytes form two more classes.
CHARACTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "'\"`",
    "()[]{}",
    "<>=/\\",
    "-_~+^",
    "|",
    "#$%&*@",
)
WORD_LENGTH_BINS = 16
WORD_BUCKETS = 64
NUM_FEATURES = len(CHARACTER_CLASSES) + 2 + WORD_LENGTH_BINS + WORD_BUCKETS + 4


class Bags(NamedTuple):
    """Passage features for a batch of documents, with the passage count of each document."""

    passages: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        bag_idx, positions = enumerate_groups(self.sizes[indices])
        return Bags(
            self.passages[sizes_to_offsets(self.sizes)[indices][bag_idx] + positions],
            self.sizes[indices],
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 64 << 20,
    steps: int = 800,
    seed: int = 0,
) -> Weights | None:
    """Fit the classifier on a seeded sample of documents with a ``label`` of 0 or 1 in ``labels``.

    The sample is capped at ``max_documents`` IDs and ``max_bytes`` of text; no text is truncated.
    Labels that are null or have no ``doc_id`` are ignored, and multiple labels for the same ID are
    averaged. Returns None if there are no labelled documents.
    """
    valid_labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.avg("label").alias("label"))
    doc_labels_df = (
        doc_labels_df.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("lot")
        .limit(max_documents)
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            bags = encode_passages(batch["text"])
            passages = to_list_array(bags.passages.ravel(), bags.sizes * NUM_FEATURES)
            yield batch.drop_columns("text").append_column("passages", passages)

    with working_tables(docs.sparkSession) as materialize:
        texts_df = docs.select("doc_id", text_or_empty().alias("text"))
        sample_df = materialize(
            texts_df.join(F.broadcast(doc_labels_df), "doc_id")
            .select("lot", "label", "text")
            .distinct()
        )
        sizes = (
            sample_df.groupBy("lot")
            .agg(F.sum(F.octet_length("text") + PASSAGE_WORDS))
            .collect()
        )
        over_budget_hashes = []
        for id_hash, size in sorted(sizes):
            if size <= max_bytes:
                max_bytes -= size
            else:
                over_budget_hashes.append(id_hash)
        train_df = sample_df.filter(~F.col("lot").isin(over_budget_hashes))
        encoded = train_df.mapInArrow(
            encode_batches, "lot long, label double, passages array<float>"
        ).toArrow()
    if not len(encoded):
        return None
    passages = pc.list_flatten(encoded["passages"]).to_numpy().reshape(-1, NUM_FEATURES)
    bags = Bags(
        passages, pc.list_value_length(encoded["passages"]).to_numpy() // NUM_FEATURES
    )
    order = np.argsort(encoded["lot"].to_numpy(), kind="stable")
    return train(bags.take(order), encoded["label"].to_numpy()[order], steps, seed)


def quality_score(model: Weights | None) -> Column:
    """Return the predicted probability of label 1 for the ``text`` column, using all its passages.

    Text that is null or has no words is treated as one empty passage. If ``model`` is None, no
    document is penalized and every score is 1.
    """
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield pa.array(
                    forward(model, encode_passages(texts[rows])).scores, pa.float64()
                )

    return score(text_or_empty())


def encode_passages(texts: pa.Array) -> Bags:
    """Split texts evenly into passages of at most ``PASSAGE_WORDS`` words and extract features.

    The features are the relative frequencies of character classes, word lengths and hashed words,
    the repetition rates within the passage and its document, and the lengths of both.
    """
    words = tokenize_words(texts)
    sizes = np.maximum(-(-words.per_text // PASSAGE_WORDS), 1)
    text_idx, positions = enumerate_groups(sizes)
    first_word = (
        sizes_to_offsets(words.per_text)[text_idx]
        + positions * words.per_text[text_idx] // sizes[text_idx]
    )
    word_counts = np.diff(first_word, append=len(words.starts))
    first_byte = np.where(
        positions == 0, words.bounds[text_idx], np.append(words.starts, 0)[first_word]
    )
    byte_counts = np.diff(first_byte, append=len(words.data))

    def sqrt_frequencies(
        bin_ids: np.ndarray, num_bins: int, counts: np.ndarray
    ) -> np.ndarray:
        flat_idx = np.repeat(np.arange(len(text_idx)) * num_bins, counts)
        flat_idx += bin_ids
        histogram = np.bincount(flat_idx, minlength=len(text_idx) * num_bins).reshape(
            -1, num_bins
        )
        return np.sqrt(histogram / np.maximum(counts, 1)[:, None])

    hashes = words.hashes()
    passage_idx = np.repeat(np.arange(len(text_idx), dtype=np.uint64), word_counts)
    seen_in_passage = ~run_starts(
        np.sort(passage_idx << np.uint64(32) | hashes >> np.uint64(32))
    )
    features = [
        sqrt_frequencies(
            _build_character_class_table().take(words.data),
            len(CHARACTER_CLASSES) + 2,
            byte_counts,
        ),
        sqrt_frequencies(
            np.minimum(words.lengths, WORD_LENGTH_BINS) - 1,
            WORD_LENGTH_BINS,
            word_counts,
        ),
        sqrt_frequencies(
            hashes.astype(np.uint8) % WORD_BUCKETS, WORD_BUCKETS, word_counts
        ),
        sqrt_frequencies(seen_in_passage, 2, word_counts)[:, 1],
        sqrt_frequencies(
            _starts_repeated_ngram(hashes, words.per_text), 2, word_counts
        )[:, 1],
        word_counts / PASSAGE_WORDS,
        np.log1p(np.minimum(words.per_text, 4 * PASSAGE_WORDS))[text_idx] / 2,
    ]
    return Bags(np.column_stack(features).astype(np.float32), sizes)


def _build_character_class_table() -> np.ndarray:
    class_ids = (np.arange(256) >= 128).astype(np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 2):
        class_ids[list(characters.encode())] = class_id
    return class_ids


def _starts_repeated_ngram(
    hashes: np.ndarray, word_counts: np.ndarray, n: int = 4
) -> np.ndarray:
    """Return a mask of the words that start an n-gram occurring more than once in the same text."""
    text_idx, positions = enumerate_groups(word_counts)
    starts = np.flatnonzero(positions + n <= word_counts[text_idx])
    ngram_keys = (ngram_hashes(hashes, n) + text_idx.view(np.uint64))[starts]
    order = np.argsort(ngram_keys)
    duplicate_idx = np.flatnonzero(~run_starts(ngram_keys[order]))
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[order[duplicate_idx]]] = is_repeated[
        starts[order[duplicate_idx - 1]]
    ] = True
    return is_repeated


class Activations(NamedTuple):
    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    summaries: np.ndarray
    scores: np.ndarray


def forward(model: Weights, bags: Bags) -> Activations:
    """Run the forward pass. ``attention`` is each passage's weight in its document's score."""
    starts = sizes_to_offsets(bags.sizes)[:-1]
    inputs = (bags.passages - model["mean"]) / model["spread"]
    encodings = np.tanh(inputs @ model["encoder"] + model["encoder_bias"])
    content = np.tanh(encodings @ model["content"])
    gate = sigmoid(encodings @ model["gate"])
    logits = (content * gate) @ model["relevance"]
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, starts), bags.sizes)
    )
    attention = exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), bags.sizes)
    summaries = np.add.reduceat(attention[:, None] * encodings, starts)
    scores = sigmoid(summaries @ model["output"] + model["output_bias"])
    return Activations(inputs, encodings, content, gate, attention, summaries, scores)


def compute_gradients(model: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    acts = forward(model, bags)
    errors = ((acts.scores - labels) / len(labels)).astype(acts.scores.dtype)
    weighted_errors = np.repeat(errors, bags.sizes) * acts.attention
    d_logits = weighted_errors * (
        acts.encodings @ model["output"]
        - np.repeat(acts.summaries @ model["output"], bags.sizes)
    )
    d_gated = np.outer(d_logits, model["relevance"]) * acts.gate
    d_content = d_gated * (1 - acts.content**2)
    d_gate = d_gated * acts.content * (1 - acts.gate)
    d_encodings = (
        np.outer(weighted_errors, model["output"])
        + d_content @ model["content"].T
        + d_gate @ model["gate"].T
    )
    d_encodings *= 1 - acts.encodings**2
    return {
        "encoder": acts.inputs.T @ d_encodings,
        "encoder_bias": d_encodings.sum(axis=0),
        "content": acts.encodings.T @ d_content,
        "gate": acts.encodings.T @ d_gate,
        "relevance": d_logits @ (acts.content * acts.gate),
        "output": errors @ acts.summaries,
        "output_bias": errors.sum(keepdims=True),
    }


def train(bags: Bags, labels: np.ndarray, steps: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    model = {
        "mean": bags.passages.mean(axis=0),
        # The offset avoids amplifying features that have near-zero variance in a small sample.
        "spread": bags.passages.std(axis=0) + np.float32(0.2),
        "encoder": init_weight_matrix(
            rng, NUM_FEATURES, ENCODING_SIZE, inputs=NUM_FEATURES
        ),
        "encoder_bias": np.zeros(ENCODING_SIZE, np.float32),
        "content": init_weight_matrix(
            rng, ENCODING_SIZE, ATTENTION_SIZE, inputs=ENCODING_SIZE
        ),
        "gate": init_weight_matrix(
            rng, ENCODING_SIZE, ATTENTION_SIZE, inputs=ENCODING_SIZE
        ),
        "relevance": init_weight_matrix(rng, ATTENTION_SIZE, inputs=ATTENTION_SIZE),
        "output": init_weight_matrix(rng, ENCODING_SIZE, inputs=ENCODING_SIZE),
        "output_bias": np.zeros(1, np.float32),
    }
    optimizer = Adam(model, epsilon=1e-5)
    for step in range(steps):
        batch_idx = rng.choice(
            len(labels), min(BAGS_PER_STEP, len(labels)), replace=False
        )
        gradients = compute_gradients(model, bags.take(batch_idx), labels[batch_idx])
        for name in ("encoder", "output"):
            gradients[name] += WEIGHT_DECAY * model[name]
        optimizer.step(gradients, LEARNING_RATE * (1 - step / steps))
    return model
