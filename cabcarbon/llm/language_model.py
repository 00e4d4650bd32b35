"""Score documents with a recurrent language model trained on the corpus.

Each text is tokenized into ASCII-lowercased words, identified by 64-bit hashes, plus an end token.
The most frequent words each get a dedicated symbol. For other words, the network first predicts a
symbol shared by words with the same prefix and suffix, then the word itself through a binary tree
(hierarchical softmax). Every training word is therefore distinct in both input and output. The
vocabulary stays in a DataFrame: only the most frequent words are broadcast, and the rest are
looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.gru import (
    END,
    Trainer,
    unique_with_inverse,
    init_weights,
    log_likelihoods,
)
from cabcarbon.llm.learning import Weights
from cabcarbon.llm.matching import Batches
from cabcarbon.llm.steps import Store, stored, text_or_empty, working_tables
from cabcarbon.llm.text import (
    to_list_array,
    sizes_to_offsets,
    mix64,
    slices_by_size,
    split_batches,
    text_slices,
    tokenize_words,
)
from cabcarbon.llm.word_tree import WordTree

SMOOTHING = 0.1
COMMON_WORDS = 250_000

# Cumulative fraction of documents trained on after each round. Early rounds are short so that
# tasks settle on a shared hidden representation before their weights diverge.
ROUNDS = (1 / 16, 1 / 4, 1.0)

_END_HASH = 0
_COUNTING_BYTES = 8 << 20
_HASHING_BYTES = 256 << 10
_SCORING_TOKENS = 1 << 20
_FIXED_POINT = 2**20
_TOKENS_PER_VOTE = 1024
_WEIGHTS_PER_BLOCK = 512
_WEIGHTS_PER_BATCH = 256 * _WEIGHTS_PER_BLOCK


@dataclass(frozen=True)
class NetworkShape:
    """Network hyperparameters.

    There are ``classes`` squared symbols, half of them dedicated to individual words. ``window``
    is the truncation length for backpropagation through time.
    """

    hidden: int = 16
    classes: int = 32
    window: int = 16
    learning_rate: float = 0.03

    @property
    def word_symbols(self) -> int:
        return self.classes**2 // 2

    @property
    def shared_symbols(self) -> int:
        return self.classes**2 - self.word_symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its vocabulary.

    ``vocabulary`` maps each ``word`` with a shared symbol to its word id (``number``). A model
    fitted on a subset of ``corpus`` keeps the entire encoded corpus in ``encoded``.
    """

    shape: NetworkShape
    weights: Weights
    vocabulary: DataFrame
    common_words: Broadcast
    tree: WordTree
    tokens: int
    distinct_tokens: int
    corpus: DataFrame | None = None
    encoded: DataFrame | None = None


def fit_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    seed: int = 0,
    held_out: Column | None = None,
) -> LanguageModel:
    """Build the vocabulary and train for one epoch on ``text``, without deduplicating rows.

    In each round, every task trains on its own partition, and the results are averaged, weighted
    by token count. Training is deterministic given the same rows and partitioning.

    If ``held_out`` is given, only rows where it is false are used for the vocabulary and training.
    All rows are then encoded in one pass, and ``score_documents`` reuses that encoding for the
    same ``docs``. This requires a ``doc_id`` column.
    """
    is_training = F.lit(True) if held_out is None else ~held_out
    texts = docs.where(is_training).select(text_or_empty().alias("text"))
    spelling_window = Window.partitionBy("spelling").orderBy(*_frequency_order())
    word_counts = stored(
        _count_words(texts, shape).withColumn(
            "place", F.row_number().over(spelling_window) - 1
        )
    )
    n_tokens, n_distinct = word_counts.agg(F.sum("count"), F.count("*")).first()
    tree, vocabulary, common = _build_vocabulary(word_counts, shape)
    common_words = docs.sparkSession.sparkContext.broadcast(common)
    masses = tree.symbol_masses.reshape(shape.classes, -1)
    weights = init_weights(masses, shape.hidden, seed, tree.digit_rows, tree.fork_rows)
    model = LanguageModel(
        shape, weights, vocabulary, common_words, tree, n_tokens or 0, n_distinct
    )

    text = text_or_empty().alias("text")
    sampling_key = F.pmod(F.xxhash64(F.lit(seed), text_or_empty()), F.lit(1 << 20)) / (
        1 << 20
    )
    sampling_key = F.when(is_training, sampling_key).alias("lot")
    with working_tables(docs.sparkSession) as store:
        if held_out is None:
            encoded = store(_encode(docs.select(text, sampling_key), model, store))
        else:
            texts = docs.select(F.col("doc_id").cast("long"), text, sampling_key)
            encoded = stored(_encode(texts, model, store))
            model = replace(model, corpus=docs, encoded=encoded.drop("lot"))
        for low, high in pairwise((0.0, *ROUNDS)):
            round_docs = encoded.where((F.col("lot") >= low) & (F.col("lot") < high))
            model = replace(model, weights=_train_round(round_docs, model, store))
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text under the model. ``base_score`` is the
    equivalent under a unigram model with the same smoothing. ``n_known`` counts the tokens seen in
    training. A null or empty text consists of just the end token. Ids may be null or duplicated.
    """
    weights = model.weights
    tree = model.tree
    common_words = model.common_words
    total_mass = model.tokens + SMOOTHING * (model.distinct_tokens + 1)

    def score_batches(batches: Batches) -> Batches:
        for batch in _rebatch_by_length(batches):
            stream, word_ids = _build_token_stream(batch, common_words.value)
            lengths = batch["n_tokens"].to_numpy()
            counts = tree.counts(word_ids)
            starts = sizes_to_offsets(lengths)[:-1]
            unigram_scores = np.log10((counts + SMOOTHING) / total_mass)
            scores = log_likelihoods(weights, stream, lengths, tree.codes(word_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(
                        (counts > 0)[stream], starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(unigram_scores[stream], starts),
                    "score": scores / np.log(10),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    encoded = model.encoded if docs is model.corpus else _encode(texts, model, stored)
    return encoded.mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )


class _Tokens(NamedTuple):
    """A tokenized batch of texts. ``spellings`` hashes each token's first two and last bytes."""

    hashes: np.ndarray
    spellings: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shape: NetworkShape) -> "_Tokens":
        chunks = [
            cls._of_few(texts[rows], shape)
            for rows in text_slices(texts, _HASHING_BYTES)
        ]
        return cls(*map(np.concatenate, zip(*chunks)))

    @classmethod
    def _of_few(cls, texts: pa.Array, shape: NetworkShape) -> "_Tokens":
        words = tokenize_words(texts, lower=True)
        last_idx = words.starts + words.lengths - 1
        affixes = words.data[words.starts].astype(np.uint32) << 16
        affixes |= (
            words.data[np.minimum(words.starts + 1, last_idx)].astype(np.uint32) << 8
            | words.data[last_idx]
        )
        spellings = (mix64(affixes).astype(np.uint32) % shape.shared_symbols).astype(
            np.int32
        )
        ends = sizes_to_offsets(words.per_text)[1:]
        hashes = np.insert(words.hashes().view(np.int64), ends, _END_HASH)
        return cls(hashes, np.insert(spellings, ends, 0), words.per_text + 1)


class _CommonWords(NamedTuple):
    """Hashes and ids of the common words, in descending order of frequency.

    ``numbers`` holds their word ids, followed by the out-of-vocabulary id of each spelling bucket.
    """

    hashes: np.ndarray
    numbers: np.ndarray


def _encode(texts: DataFrame, model: LanguageModel, store: Store) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``ranks`` and the ids of known rare words (``found``)."""
    shape = model.shape
    common_words = model.common_words
    passthrough_schema = texts.drop("text").schema

    def encode_batches(batches: Batches) -> Batches:
        common_index = pd.Index(common_words.value.hashes)
        for batch in split_batches(batches):
            tokens = _Tokens.of(batch["text"], shape)
            ranks, offsets = common_index.get_indexer(tokens.hashes), sizes_to_offsets(
                tokens.per_text
            )
            is_rare = ranks < 0
            ranks = np.where(
                is_rare, len(common_index) + tokens.spellings, ranks
            ).astype("<i4")
            rare_per_text = np.add.reduceat(is_rare, offsets[:-1], dtype=np.int64)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_schema.names},
                    "n_tokens": tokens.per_text,
                    "ranks": [
                        ranks[start:end].tobytes() for start, end in pairwise(offsets)
                    ],
                    "rare": to_list_array(tokens.hashes[is_rare], rare_per_text),
                }
            )

    schema = (
        f"{passthrough_schema.toDDL()}, n_tokens long, ranks binary, rare array<long>"
    )
    rows = store(
        texts.mapInArrow(encode_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    matched_words = rows.select("row", F.posexplode("rare").alias("at", "word")).join(
        model.vocabulary, "word"
    )
    rare_ids = matched_words.groupBy("row").agg(
        F.collect_list(F.struct("at", "number")).alias("found")
    )
    return (
        rows.join(rare_ids, "row", "left")
        .sortWithinPartitions("row")
        .drop("row", "rare")
    )


def _rebatch_by_length(encoded: Batches) -> Batches:
    """Split rows into batches of about ``_SCORING_TOKENS`` tokens, grouped by similar length."""
    for batch in encoded:
        lengths = batch["n_tokens"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        for rows in slices_by_size(lengths[order], _SCORING_TOKENS):
            yield batch.take(np.sort(order[rows]))


def _build_token_stream(
    encoded: pa.RecordBatch, common: _CommonWords
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the tokens as (indices, sorted word ids). The end token's id is first."""
    ranks = np.frombuffer(
        b"".join(text_ranks.as_buffer() for text_ranks in encoded["ranks"]), "<i4"
    )
    rare_idx = np.flatnonzero(ranks >= len(common.hashes))
    rare_offsets = np.searchsorted(
        rare_idx, sizes_to_offsets(encoded["n_tokens"].to_numpy())
    )
    text_idx = encoded["found"].value_parent_indices().to_numpy()
    positions, rare_ids = (
        field.to_numpy() for field in encoded["found"].flatten().flatten()
    )
    ranks, stream = unique_with_inverse(ranks, len(common.numbers))
    word_ids, inverse = np.unique(
        np.append(common.numbers[ranks], rare_ids), return_inverse=True
    )
    stream = inverse.astype(np.int32)[stream]
    stream[rare_idx[rare_offsets[text_idx] + positions]] = inverse[len(ranks) :]
    return stream, word_ids


def _count_words(texts: DataFrame, shape: NetworkShape) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in split_batches(batches, _COUNTING_BYTES):
            tokens = _Tokens.of(batch["text"], shape)
            codes, words = pd.factorize(tokens.hashes)
            spellings = np.empty(len(words), np.int32)
            spellings[codes] = tokens.spellings
            yield pa.record_batch(
                {"word": words, "spelling": spellings, "count": np.bincount(codes)}
            )

    partial_counts = texts.mapInArrow(
        count_per_batch, "word long, spelling int, count long"
    )
    return partial_counts.groupBy("word", "spelling").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    word_counts: DataFrame, shape: NetworkShape
) -> tuple[WordTree, DataFrame, _CommonWords]:
    """Return the word tree, the id table for words that share a symbol, and the common words."""
    hashes, counts, spellings, positions = _collect_common_words(word_counts)
    first_shared = shape.word_symbols
    n_dedicated = min(len(hashes), shape.word_symbols)
    dedicated_counts = np.bincount(
        spellings[:n_dedicated][counts[:n_dedicated] > 0],
        minlength=shape.shared_symbols,
    )
    shared_words = word_counts.where(
        F.col("place") >= F.lit(dedicated_counts)[F.col("spelling")]
    )
    runs = (
        shared_words.groupBy("spelling", "count")
        .agg(F.count("*").alias("size"))
        .toArrow()
    )

    # Add one word per symbol: its dedicated word, or its bucket's out-of-vocabulary placeholder.
    symbols = np.append(
        np.arange(shape.classes**2), first_shared + runs["spelling"].to_numpy()
    )
    counts = np.append(
        np.pad(counts[:n_dedicated], (0, shape.classes**2 - n_dedicated)),
        runs["count"].to_numpy(),
    )
    sizes = np.append(np.ones(shape.classes**2, np.int64), runs["size"].to_numpy())
    order = np.lexsort((-counts, symbols))
    tree = WordTree(symbols[order], counts[order], sizes[order], SMOOTHING)

    offsets = tree.first_word[first_shared:-1] - dedicated_counts
    oov_ids = tree.first_word[first_shared + 1 :] - 1
    word_ids = np.concatenate(
        [
            np.arange(n_dedicated),
            (offsets[spellings] + positions)[n_dedicated:],
            oov_ids,
        ]
    )
    word_id = F.lit(offsets)[F.col("spelling")] + F.col("place")
    return (
        tree,
        shared_words.select("word", word_id.alias("number")),
        _CommonWords(hashes, word_ids),
    )


def _frequency_order() -> list[Column]:
    return [(F.col("word") == _END_HASH).desc(), F.desc("count"), F.asc("word")]


def _collect_common_words(vocabulary: DataFrame) -> Iterator[np.ndarray]:
    """Collect the common words' hashes, counts, spellings and in-bucket ranks, end token first."""
    histogram = (
        vocabulary.groupBy(F.floor(F.log2("count")).alias("bits")).count().collect()
    )
    min_count, n_selected = 0, 0
    for bits, n_words in sorted(histogram, reverse=True):
        if n_selected < COMMON_WORDS:
            min_count = 2**bits
            n_selected = n_selected + n_words
    is_end = F.col("word") == _END_HASH
    frequent = vocabulary.where(is_end | (F.col("count") >= min_count))
    ranked = frequent.orderBy(*_frequency_order()).limit(COMMON_WORDS).toArrow()
    return (
        ranked[name].to_numpy() if len(ranked) else np.array([END])
        for name in ("word", "count", "spelling", "place")
    )


def _train_round(encoded: DataFrame, model: LanguageModel, store: Store) -> Weights:
    """Train on each partition and apply the weighted average of the updates.

    Updates are summed as fixed-point integers, so the result is independent of summation order.
    """
    shape = model.shape
    weights = model.weights
    tree = model.tree
    common_words = model.common_words

    def train_partition(batches: Batches) -> Batches:
        trainer = Trainer(weights, shape.window, shape.learning_rate)
        n_tokens = 0
        for batch in batches:
            stream, word_ids = _build_token_stream(batch, common_words.value)
            trainer.learn(stream, tree.codes(word_ids))
            n_tokens += len(stream)
        if partition_weight := -(-n_tokens // _TOKENS_PER_VOTE):
            deltas = (
                (trainer.weights[name] - values).ravel()
                for name, values in weights.items()
            )
            yield from _iter_weighted_blocks(
                np.concatenate([*deltas, [1]], dtype=np.float32), partition_weight
            )

    def sum_blocks(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for block_id, values in zip(batch["block"].to_pylist(), batch["values"]):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                    values.as_py(), "<i8"
                )
        if sums:
            yield _blocks_to_batch(sums)

    schema = "block long, values binary"
    blocks = store(
        encoded.mapInArrow(train_partition, schema)
        .repartition("block")
        .mapInArrow(sum_blocks, schema)
    )
    sums = np.frombuffer(
        b"".join(blocks.toArrow().sort_by("block")["values"].to_pylist()), "<i8"
    )
    if not len(sums):
        return weights
    bounds = pairwise(sizes_to_offsets([values.size for values in weights.values()]))
    mean_delta = (sums / sums[-1]).astype(np.float32)
    return {
        name: values + mean_delta[start:end].reshape(values.shape)
        for (name, values), (start, end) in zip(weights.items(), bounds)
    }


def _iter_weighted_blocks(deltas: np.ndarray, partition_weight: int) -> Batches:
    for start in range(0, len(deltas), _WEIGHTS_PER_BATCH):
        chunk = deltas[start : start + _WEIGHTS_PER_BATCH]
        weighted = np.rint(chunk * _FIXED_POINT).astype(np.int64) * partition_weight
        blocks = np.split(
            weighted, range(_WEIGHTS_PER_BLOCK, len(chunk), _WEIGHTS_PER_BLOCK)
        )
        yield _blocks_to_batch(dict(enumerate(blocks, start // _WEIGHTS_PER_BLOCK)))


def _blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = [block.astype("<i8").tobytes() for block in blocks.values()]
    return pa.record_batch({"block": list(blocks), "values": values})
