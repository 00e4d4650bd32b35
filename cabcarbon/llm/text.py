"""Vectorized word tokenization and hashing over Arrow batches of text.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null texts are treated as empty strings.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Slices of this size keep the intermediate arrays within tens of megabytes.
SLICE_BYTES = 2 << 20

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, stored in order as byte ranges of ``data``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, vectorized across words in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix64(self.lengths)
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            chunk_sizes = np.minimum(self.lengths[pending] - offset, 8)
            chunks = (
                uint64_view[self.starts[pending] + offset] & _BYTE_MASKS[chunk_sizes]
            )
            hashes[pending] = mix64(hashes[pending] + chunks)
            pending = np.flatnonzero(self.lengths > offset + 8)
        for word_idx in pending:
            word_bytes = self.data[self.starts[word_idx] :][: self.lengths[word_idx]]
            hashes[word_idx] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes


def tokenize_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split texts into words. ``lower`` lowercases ASCII letters only."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts) if lower else texts)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte > continues_word[1:]) + 1 - starts
    return TokenizedTexts(
        data, offsets, starts, lengths, np.diff(np.searchsorted(starts, offsets))
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``target_size`` by at most one row."""
    starts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and index within its group, given contiguous group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding the end of the input."""
    ngrams = np.concatenate([hashes, np.zeros(ngram_size - 1, np.uint64)])
    span = 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        ngrams = mix64(ngrams[:-step] + np.uint64(span)) + ngrams[step:]
        span += step
    return ngrams
