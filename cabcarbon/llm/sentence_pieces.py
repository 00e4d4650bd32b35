"""SentencePiece encoding and decoding, with large documents encoded in parallel across tasks.

A large text is split into chunks at fixed offsets, even mid-word. The state at a boundary is the
piece that covers it. Each chunk yields a transfer matrix of scores from each entry state to each
exit state. The matrices are combined with the associative max-plus product to find the best state
at every boundary, and each chunk then encodes its own segment of the path.

For a unigram model the best path is the Viterbi path. For a BPE model, a transition scores negative
infinity unless merging preserves both boundary pieces, and only the correct encoding has no such
transition (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabcarbon.llm.steps import pack_rows, stored, unpack_rows, text_or_empty
from cabcarbon.llm.text import to_list_array, slices_by_size, utf8_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 16_384
SLICE_VALUES = 2 << 20
CACHE_BYTES = 32 << 20

# SentencePiece's space marker, and the start of a word including its leading spaces.
SPACE_MARKER = "▁"
_WORD_START = re.compile(f"(?<=[^{SPACE_MARKER}]){SPACE_MARKER}")

# Appending these protobuf fields to a model disables its character map, dummy prefix and
# whitespace trimming, so substrings of already normalized text are encoded as is.
_NO_NORMALIZATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


def read_model(path: str | None = None) -> bytes:
    """Read a model from a local file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode_documents(
    docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``lossless``.

    The ids match a single-pass encoding regardless of ``chunk_chars``, and exclude BOS and EOS
    tokens. A text that fits in one chunk has a single state at each end and needs no shuffle.
    Null text is treated as empty and yields no ids. ``lossless`` indicates whether the text
    survives a round trip, which fails only if normalization changes it or it contains the space
    marker. The model must have byte fallback enabled.
    """
    if chunk_chars < 2 * (max_piece_len := Tokenizer(model).longest_piece):
        raise ValueError(
            f"Chunks must have at least {2 * max_piece_len} characters for this model"
        )
    # The placeholder avoids an empty struct when text is the only input column.
    packed_df = pack_rows(docs.withColumn("token_ids", F.lit(0)), text=text_or_empty())
    packed_df = packed_df.withColumn("row", F.col("row").dropFields("text"))
    is_large = F.octet_length("text") > chunk_chars
    encode_udf = _make_tokenizer_udf(
        model, Tokenizer.encode_and_check, "token_ids array<int>, lossless boolean"
    )
    small_df = (
        packed_df.filter(~is_large)
        .select("row", encode_udf("text").alias("encoded"))
        .select("row", "encoded.*")
    )
    encoded_df = small_df.unionByName(
        _encode_in_chunks(packed_df.filter(is_large), model, chunk_chars)
    )
    return unpack_rows(
        encoded_df, token_ids=F.col("token_ids"), lossless=F.col("lossless")
    )


def decoded_text(token_ids: Column | str, model: bytes) -> Column:
    """Decode a column of token ids, returning null for a null array or any null or unknown id."""
    return _make_tokenizer_udf(model, Tokenizer.decode, "string")(token_ids)


def _encode_in_chunks(
    packed_df: DataFrame, model: bytes, chunk_chars: int
) -> DataFrame:
    split_udf = _make_tokenizer_udf(
        model,
        lambda tokenizer, texts: tokenizer.chunks(texts, chunk_chars),
        "array<struct<text: string, start: int, end: int>>",
    )
    transfer_udf = _make_tokenizer_udf(
        model,
        Tokenizer.transfers,
        "entries array<int>, exits array<int>, scores array<double>",
    )
    encode_udf = _make_tokenizer_udf(model, Tokenizer.encode_normalized, "array<int>")

    chunked_docs = packed_df.select(
        F.monotonically_increasing_id().alias("document"),
        F.struct("row", F.sha2("text", 256).alias("digest")).alias("source"),
        split_udf("text").alias("chunks"),
    )
    exploded_df = chunked_docs.select(
        "document", "source", F.posexplode_outer("chunks").alias("number", "chunk")
    )
    chunks = stored(
        exploded_df.withColumn("source", F.when(F.col("number") == 0, F.col("source")))
    )

    transfers_df = chunks.select(
        "document", "number", transfer_udf("chunk").alias("transfer")
    )
    bounds_df = transfers_df.groupBy("document").applyInArrow(
        _find_chunk_path_bounds, "document long, number int, start int, end int"
    )
    segment_text = F.substring(
        "chunk.text", F.col("start") + 1, F.col("end") - F.col("start")
    )
    encoded_chunks = chunks.join(bounds_df, ["document", "number"]).select(
        "document",
        F.struct("number", encode_udf(segment_text).alias("ids")).alias("part"),
    )
    ids_df = encoded_chunks.groupBy("document").agg(
        F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("token_ids")
    )
    return ids_df.join(
        chunks.filter("number = 0").select("document", "source.*"), "document"
    ).select(
        "row",
        "token_ids",
        (F.sha2(decoded_text("token_ids", model), 256) == F.col("digest")).alias(
            "lossless"
        ),
    )


def _find_chunk_path_bounds(chunks: pa.Table) -> pa.Table:
    """Return the start and end offsets of a document's best path within each chunk."""
    chunks = chunks.sort_by("number")
    transfers = chunks["transfer"].combine_chunks()
    entries = transfers.field("entries").to_pylist()
    exits = transfers.field("exits").to_pylist()
    matrices = [
        flat_scores.values.to_numpy().reshape(len(entry_offsets), -1)
        for flat_scores, entry_offsets in zip(transfers.field("scores"), entries)
    ]
    states = find_viterbi_path(matrices)
    start = pa.array(
        [offsets[state] for offsets, state in zip(entries, states)], pa.int32()
    )
    end = pa.array(
        [offsets[state] for offsets, state in zip(exits, states[1:])], pa.int32()
    )
    return (
        chunks.drop_columns("transfer")
        .append_column("start", start)
        .append_column("end", end)
    )


def max_plus_product(left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
    """Return the max-plus product of two score matrices, or ``left`` if ``right`` is None."""
    return left if right is None else (left[:, :, None] + right).max(axis=1)


def find_viterbi_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best state sequence through a chain of matrices, from state 0 to state 0.

    Adjacent matrices are multiplied in a binary tree reduction. A top-down pass then uses each
    product's entry and exit states to select the state between its two factors.
    """
    levels = [matrices]
    while len(top := levels[-1]) > 1:
        levels.append(
            [max_plus_product(*top[i : i + 2]) for i in range(0, len(top), 2)]
        )
    if top[0][0, 0] == -np.inf:
        raise ValueError("No path leads through all chunks")
    states = [0, 0]
    for level in reversed(levels[:-1]):
        level_states = []
        for i, (first, last) in zip(range(0, len(level), 2), pairwise(states)):
            level_states.append(first)
            if i + 1 < len(level):
                level_states.append(
                    int(np.argmax(level[i][first] + level[i + 1][:, last]))
                )
        states = [*level_states, 0]
    return states


def _make_tokenizer_udf(
    model: bytes, method: Callable[["Tokenizer", pa.Array], pa.Array], return_type: str
):
    """Wrap a ``Tokenizer`` method in an Arrow UDF that loads the model once per task."""

    @F.arrow_udf(return_type)
    def apply_tokenizer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or Tokenizer(model)
            payload = batch.field("text") if pa.types.is_struct(batch.type) else batch
            sizes = (
                pc.list_value_length(payload)
                if pa.types.is_list(payload.type)
                else pc.binary_length(payload)
            )
            for row_slice in slices_by_size(
                sizes.fill_null(0).to_numpy(), SLICE_VALUES
            ):
                yield method(tokenizer, batch[row_slice])

    return apply_tokenizer


class Tokenizer:
    """Task-local SentencePiece tokenizer. Caches token ids per word, since most words repeat."""

    def __init__(self, model: bytes) -> None:
        self._whole = SentencePieceProcessor(model_proto=model)
        self._bare = sp = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        if not sp.is_byte(sp.piece_to_id("<0x00>")):
            raise ValueError("The model must fall back to bytes for unknown characters")
        ids = list(range(sp.get_piece_size()))
        is_special = np.any(
            [sp.is_byte(ids), sp.is_control(ids), sp.is_unknown(ids)], axis=0
        )
        regular_ids = np.flatnonzero(~is_special).tolist()
        self._pieces = dict(zip(sp.id_to_piece(regular_ids), regular_ids))
        self._scores = np.array(sp.get_score(ids))
        self.longest_piece = max(map(len, self._pieces))
        self._keeps_words_apart = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._pieces
        )
        self._merges = not _supports_nbest(sp)
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode_and_check(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode_normalized(
            pa.array(map(self._whole.normalize, texts.to_pylist()), pa.string())
        )
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode(ids), texts)], ["token_ids", "lossless"]
        )

    def encode_normalized(self, texts: pa.Array) -> pa.ListArray:
        if not self._keeps_words_apart:
            return self._encode_each(texts)
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.flatten(), np.diff(ids.offsets.to_numpy()[text_offsets])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.values.fill_null(-1).to_numpy()
        rows = [flat_ids[start:end] for start, end in pairwise(ids.offsets.to_pylist())]
        texts = [
            (
                self._whole.decode(row.tolist())
                if is_valid
                and 0 <= row.min(initial=0)
                and row.max(initial=0) < len(self._scores)
                else None
            )
            for row, is_valid in zip(rows, ids.is_valid().to_pylist())
        ]
        return pa.array(texts, pa.string())

    def chunks(self, texts: pa.Array, chunk_chars: int) -> pa.ListArray:
        """Normalize and chunk each text. Characters outside ``text[start:end]`` are overlap."""
        overlap, chunked_texts = self.longest_piece, []
        for text in map(self._whole.normalize, texts.to_pylist()):
            starts = range(0, max(len(text), 1), chunk_chars)
            extents = (
                (pos, min(pos, overlap), min(chunk_chars, len(text) - pos))
                for pos in starts
            )
            chunked_texts.append(
                [
                    (
                        text[pos - prefix_len : pos + size + overlap],
                        prefix_len,
                        prefix_len + size,
                    )
                    for pos, prefix_len, size in extents
                ]
            )
        return pa.array(
            chunked_texts,
            pa.list_(
                pa.struct({"text": pa.string(), "start": pa.int32(), "end": pa.int32()})
            ),
        )

    def transfers(self, chunks: pa.StructArray) -> pa.StructArray:
        """Return each chunk's entry and exit piece start offsets and row-major transfer matrix."""
        offsets_type = pa.list_(pa.int32())
        scores_type = pa.list_(pa.float64())
        transfers = [self._transfer(**chunk) for chunk in chunks.to_pylist()]
        return pa.array(
            transfers,
            pa.struct(
                {"entries": offsets_type, "exits": offsets_type, "scores": scores_type}
            ),
        )

    def _transfer(
        self, text: str, start: int, end: int
    ) -> tuple[list[int], list[int], list[float]]:
        entries = self._states(text, start)
        exits = self._states(text, end)
        # Skip complete interior words, since they add the same score to every path.
        interior = self._whole_words(
            text, start + self.longest_piece, end - self.longest_piece
        )

        @cache
        def encode_and_score(span_start: int, span_end: int) -> tuple[list[int], float]:
            ids = self._bare.encode(
                text[span_start : interior.start] + text[interior.stop : span_end]
                if interior
                else text[span_start:span_end]
            )
            return ids, self._scores[ids].sum()

        scores = []
        for entry_start, _, head in entries:
            for exit_start, exit_end, tail in exits:
                if self._merges:
                    ids, score = encode_and_score(entry_start, exit_end)
                    is_valid = (
                        ids[: len(head)] == head and ids[len(ids) - len(tail) :] == tail
                    )
                    scores.append(
                        score - self._scores[tail].sum() if is_valid else -np.inf
                    )
                else:
                    scores.append(encode_and_score(entry_start, exit_start)[1])
        return [state[0] for state in entries], [state[0] for state in exits], scores

    def _states(self, text: str, boundary: int) -> list[tuple[int, int, list[int]]]:
        """Return ``(start, end, ids)`` for each piece that can cover ``text[boundary]``."""
        if boundary in (0, len(text)):
            return [(boundary, boundary, [])]
        states = [(boundary, boundary + 1, self._bare.encode(text[boundary]))]
        for start in range(boundary - self.longest_piece + 1, boundary + 1):
            for end in range(
                max(boundary + 1, start + 2),
                min(start + self.longest_piece, len(text)) + 1,
            ):
                if text[start:end] in self._pieces:
                    states.append((start, end, [self._pieces[text[start:end]]]))
        return states

    def _whole_words(self, text: str, start: int, end: int) -> range:
        """Return the longest range within the bounds whose endpoints no piece can cross."""
        first_word = self._keeps_words_apart and _WORD_START.search(
            text, start, max(start, end)
        )
        return (
            range(
                first_word.start(),
                len(text[: text.rfind(SPACE_MARKER, 0, end)].rstrip(SPACE_MARKER)),
            )
            if first_word
            else range(0)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        return pa.array(self._bare.encode(strings, num_threads=1), pa.list_(pa.int32()))

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the batch's words, which are far fewer than the cached words.
        matches = (
            pc.index_in(self._known_words, value_set=words)
            .fill_null(len(words))
            .to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[matches] = np.arange(len(matches))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(matches) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(words.take(cache_misses))]
        )
        if ids.nbytes + self._known_words.nbytes < CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(cache_indices[:-1])


def _supports_nbest(model: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts before each run of spaces. Return the words and per-text offsets."""
    data, bounds = utf8_bytes(texts)
    marker = SPACE_MARKER.encode()
    is_space = np.zeros(len(data) + 1, bool)
    is_space[: max(len(data) - 2, 0)] = (
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    is_word_start = is_space.copy()
    is_word_start[len(marker) :] &= ~is_space[: -len(marker)]
    is_word_start[bounds] = True
    offsets = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, bounds)
