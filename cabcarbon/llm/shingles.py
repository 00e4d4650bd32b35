"""Task-local operations on word shingle sets: segmentation, probe allocation and intersection."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabcarbon.llm.text import (
    enumerate_groups,
    ngram_hashes,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    mix64,
    tokenize_words,
)

# ``is_home`` marks a set's own size band, and ``length`` counts the shingles hashed into the key.
POSTING_FIELDS = {
    "node": pa.int64(),
    "size": pa.int32(),
    "is_home": pa.bool_(),
    "segment": pa.int32(),
    "length": pa.int8(),
}

# Extra segments above the required minimum let a set skip empty segments and hot keys.
SPARE_SEGMENT_RATIO = 0.35
COLUMNS_PER_PRODUCT = 2048

_LONG_SEGMENT = 8
_HOT_KEY_COST = 2.0**20


class ShingleSets(NamedTuple):
    """A batch of shingle sets, stored as the concatenation of each set's sorted hashes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = tokenize_words(texts, lower=True)
        # Zero-pad short, non-empty texts so they produce one shingle.
        padding = np.where(words.per_text > 0, np.maximum(width - words.per_text, 0), 0)
        hashes = np.insert(
            words.hashes(), np.repeat(sizes_to_offsets(words.per_text)[1:], padding), 0
        )
        ngrams = ngram_hashes(hashes, width)
        bounds = pairwise(sizes_to_offsets(words.per_text + padding).tolist())
        sorted_ngrams = [
            np.sort(ngrams[start : max(start, end - width + 1)])
            for start, end in bounds
        ]
        sets = [shingles[run_starts(shingles)] for shingles in sorted_ngrams]
        return cls(np.concatenate(sets), np.array([len(shingles) for shingles in sets]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        return cls(pc.list_flatten(lists).to_numpy().view(np.uint64), sizes)

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(self.hashes.view(np.int64), self.sizes)

    def digests(self) -> pa.StructArray:
        """Return a 128-bit digest of each set."""
        bounds = pairwise(sizes_to_offsets(self.sizes).tolist())
        buffer = b"".join(
            xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in bounds
        )
        return pa.StructArray.from_arrays(
            np.frombuffer(buffer, "<i8").reshape(-1, 2).T, ["high", "low"]
        )


class _Segments(NamedTuple):
    """Segments of a batch of sets, one band per set, with their source rows and hash sums."""

    row: np.ndarray
    number: np.ndarray
    lengths: np.ndarray
    sums: np.ndarray
    hashes: np.ndarray
    bands: np.ndarray


@dataclass(frozen=True)
class SetPartitioner:
    """Partitions sets into segments to find pairs with Jaccard similarity of at least ``percent``.

    Band ``b`` holds set sizes up to ``2**b``. A pair is matched in the band of its larger set.
    """

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")

    def band(self, sizes: np.ndarray) -> np.ndarray:
        return np.frexp(np.maximum(sizes, 8) - 1)[1].astype(np.int64)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self.percent

    def max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for matching sets of up to these sizes."""
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def segment_count(self, bands: np.ndarray) -> np.ndarray:
        return (
            self.max_difference(2**bands, 2**bands) * (1 + SPARE_SEGMENT_RATIO)
        ).astype(np.int64) + 3

    def whole_segments(self, sets: ShingleSets) -> dict[str, np.ndarray]:
        """Return each segment's ``key``, ``owner`` and equal-segment count ``needed`` to match."""
        owners = sets.digests().field("high").to_numpy()
        parts = []
        for segments in self._segments(sets):
            max_sizes = np.minimum(self.largest_partner(sets.sizes), 2**segments.bands)
            min_matches = self.segment_count(segments.bands) - self.max_difference(
                sets.sizes, max_sizes
            )
            parts.append(
                {
                    "key": mix64(segments.sums),
                    "owner": owners[segments.row],
                    "needed": min_matches[segments.row],
                }
            )
        return _concatenate(parts)

    def postings(self, sets: ShingleSets, nodes: np.ndarray) -> dict[str, np.ndarray]:
        """Build postings for each full segment (``anchor``) and its single-shingle deletions."""
        parts = []
        for band_offset, segments in enumerate(self._segments(sets)):
            deletion_idx = np.repeat(np.arange(len(segments.row)), segments.lengths)
            segment_idx = np.concatenate([np.arange(len(segments.row)), deletion_idx])
            is_anchor = np.arange(len(segment_idx)) < len(segments.row)
            parts.append(
                {
                    "key": mix64(
                        np.concatenate(
                            [
                                segments.sums,
                                segments.sums[deletion_idx] - segments.hashes,
                            ]
                        )
                    ),
                    "anchor": is_anchor,
                    "node": nodes[segments.row][segment_idx],
                    "size": sets.sizes[segments.row][segment_idx],
                    "is_home": np.full(len(segment_idx), band_offset == 0),
                    "segment": segments.number[segment_idx],
                    "length": np.minimum(
                        segments.lengths[segment_idx] - ~is_anchor, _LONG_SEGMENT
                    ),
                }
            )
        return _concatenate(parts)

    def _segments(self, sets: ShingleSets) -> Iterator[_Segments]:
        """Yield segments for each set's own band, then each higher band that may hold a match."""
        bands = self.band(sets.sizes)
        max_bands = self.band(self.largest_partner(sets.sizes))
        for band_offset in range((max_bands - bands).max() + 1):
            is_active = (bands + band_offset <= max_bands) & (sets.sizes > 0)
            counts = self.segment_count(bands + band_offset) * is_active
            sizes = sets.sizes * is_active
            hashes = sets.hashes[np.repeat(is_active, sets.sizes)]
            # Segments are hash ranges, so each segment's shingles are contiguous.
            segment_idx = (hashes >> np.uint64(32)).view(np.int64) * np.repeat(
                counts, sizes
            ) >> 32
            lengths = np.bincount(
                segment_idx + np.repeat(sizes_to_offsets(counts)[:-1], sizes),
                minlength=counts.sum(),
            )
            prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
            row, segment_number = enumerate_groups(counts)
            sums = np.diff(prefix_sums[sizes_to_offsets(lengths)]) + mix64(
                segment_number * 64 + (bands + band_offset)[row]
            )
            yield _Segments(
                row, segment_number, lengths, sums, hashes, bands + band_offset
            )


def _concatenate(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def allocate_probes(postings: pa.Table, partitioner: SetPartitioner) -> pa.Table:
    """Select the posting lists each set must probe, given its matched postings in its own band.

    A posting list is identified by ``key`` and ``anchor``. Each segment has two probe units, whose
    cost is the length of the lists they scan. Units with no matched posting cost nothing, and each
    set skips as many of its most expensive units as the similarity threshold allows.
    """
    postings = postings.sort_by([("node", "ascending"), ("segment", "ascending")])
    cols = {name: postings[name].to_numpy() for name in postings.schema.names}
    is_anchor = cols["anchor"]
    is_hot = cols["crowded"]
    # Hot keys are not counted, so estimate their cost: keys with fewer shingles occur in more sets.
    hot_cost = _HOT_KEY_COST * 4.0 ** (_LONG_SEGMENT - cols["length"])
    anchor_cost = np.where(is_hot, hot_cost, cols["n_anchors"] - is_anchor)
    deletion_cost = (
        np.where(is_hot, hot_cost, cols["n_entries"] - cols["n_anchors"]) * is_anchor
    )

    is_segment_start = run_starts(cols["node"]) | run_starts(cols["segment"])
    segment_idx = np.cumsum(is_segment_start) - 1
    first_cost = np.bincount(segment_idx, anchor_cost * is_anchor)
    second_cost = np.bincount(segment_idx, anchor_cost * ~is_anchor + deletion_cost)
    # The second unit requires the first, so average their costs when the second is cheaper.
    mean_cost = (first_cost + second_cost) / 2
    costs = np.stack(
        [np.minimum(first_cost, mean_cost), np.maximum(second_cost, mean_cost)], axis=1
    ).ravel()
    nodes, sizes = (
        np.repeat(cols[name][is_segment_start], 2).astype(np.int64)
        for name in ("node", "size")
    )
    by_cost_desc = np.lexsort((-np.arange(len(costs)), -costs, nodes))
    _, rank = enumerate_groups(np.unique(nodes, return_counts=True)[1])
    max_skipped = (
        2 * partitioner.segment_count(partitioner.band(sizes))
        - partitioner.max_difference(sizes, sizes)
        - 1
    )
    units = np.bincount(
        by_cost_desc[rank >= max_skipped] // 2, minlength=len(first_cost)
    )[segment_idx]

    anchor_probes = np.flatnonzero((anchor_cost > 0) & (units >= 2 - is_anchor))
    rows = np.concatenate(
        [anchor_probes, np.flatnonzero((deletion_cost > 0) & (units == 2))]
    )
    return (
        postings.select(["key", "node", "size"])
        .take(rows)
        .append_column("anchor", pa.array(np.arange(len(rows)) < len(anchor_probes)))
    )


def spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    """Match probe sets to indexed sets and link each node to its connected component's minimum."""
    tile = tile.sort_by("node")
    sets = ShingleSets.from_arrow(tile["shingles"])
    nodes = tile["node"].to_numpy()
    is_probe = tile["probes"].to_numpy()
    is_indexed = tile["indexed"].to_numpy()
    overlaps = _compute_intersection_sizes(sets, is_probe, is_indexed)
    is_match = (100 + percent) * overlaps >= percent * (
        sets.sizes[is_probe, None] + sets.sizes[is_indexed]
    )
    endpoints = [
        np.flatnonzero(mask)[idx]
        for mask, idx in zip((is_probe, is_indexed), np.nonzero(is_match))
    ]

    roots = np.arange(len(nodes))
    while len(endpoints[0]):
        np.minimum.at(roots, np.maximum(*endpoints), np.minimum(*endpoints))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[endpoints[0]] != roots[endpoints[1]]
        endpoints = [roots[endpoint[is_unmerged]] for endpoint in endpoints]
    non_roots = np.flatnonzero(nodes != nodes[roots])
    return pa.table({"src": nodes[non_roots], "dst": nodes[roots[non_roots]]})


def _compute_intersection_sizes(
    sets: ShingleSets, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices."""
    order = np.argsort(sets.hashes)
    row = np.repeat(np.arange(len(sets.sizes)), sets.sizes)[order]
    shingle_ids = np.cumsum(run_starts(sets.hashes[order])) - 1
    counts, left_counts, right_counts = (
        np.bincount(shingle_ids, weights)
        for weights in (None, left_mask[row], right_mask[row])
    )
    is_shared = (counts > 1) & (left_counts > 0) & (right_counts > 0)
    row, col = (
        row[is_shared[shingle_ids]],
        (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]],
    )

    overlaps = np.zeros((left_mask.sum(), right_mask.sum()))
    n_cols = is_shared.sum()
    for start_col in range(0, n_cols, COLUMNS_PER_PRODUCT):
        cells = slice(
            *np.searchsorted(col, [start_col, start_col + COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sets.sizes), min(COLUMNS_PER_PRODUCT, n_cols - start_col)), np.float32
        )
        incidence[row[cells], col[cells] - start_col] = 1
        overlaps += incidence[left_mask] @ incidence[right_mask].T
    return overlaps
