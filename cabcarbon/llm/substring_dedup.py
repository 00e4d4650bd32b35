"""Substring deduplication using a compacted De Bruijn graph of word windows.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. Repeated
edges are compacted into paths that no occurrence enters or leaves midway. A path is identified by
its first and last edges: where the distance between their offsets matches its length, a document
contains the whole path. Every such span except the first is removed.

Two lossless filters keep the graph small. Identical texts are deduplicated to their first
occurrence, and a window is a candidate only if its minimizer (its lowest-hash n-gram) repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.matching import Batches, find_matching_entries
from cabcarbon.llm.steps import (
    broadcast_if_small,
    join_annotations,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
    working_tables,
)
from cabcarbon.llm.text import (
    TokenizedTexts,
    enumerate_groups,
    ngram_hashes,
    to_list_array,
    sizes_to_offsets,
    mix64,
    split_batches,
    text_slices,
    tokenize_words,
)

MINIMIZER_WORDS = 8
MAX_BROADCAST_SPANS = 1_000_000

_ALL_WORDS = 2**31 - 1
_BYTES_PER_MINIMIZER = 40
_COORDINATE_BITS_PER_PARTITION = 44

# Paths are also split at multiples of this, so endpoints can be paired within each offset bucket.
_COORDINATES_PER_STRETCH = 1 << 14


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove all words covered by a repeated window from ``text``, keeping every row.

    A window of ``window`` words is repeated if the same words start earlier, either in a document
    with a smaller ``doc_id`` or in the same document. Windows are evaluated on the original input
    and compared by 128-bit hash. Each word is removed along with its trailing whitespace.

    ``n_words`` is the input word count, ``n_removed`` is the number of words removed, and
    ``removed`` lists them as ``[start, end)`` ranges. Null text becomes empty. Null ids sort last,
    and ties on id are broken by text hash. Rows with the same id and text are treated as one
    document and all get the same result.
    """
    if window < 2:
        raise ValueError("A window must have at least two words")
    packed_df = pack_rows(docs, doc=_document_key(), text=text_or_empty())
    texts = packed_df.drop("row")
    with working_tables(docs.sparkSession) as store:
        doc_sizes = store(
            texts.select("doc", F.octet_length("text").alias("bytes")).distinct()
        )
        originals = store(_with_corpus_offsets(doc_sizes))
        candidates = store(_find_candidate_windows(texts, originals, window))
        occurrences = _build_window_edges(
            _with_spans(texts, candidates, "inner"), window
        )
        endpoints = store(_path_endpoints(store(_repeated_edges(occurrences))))
        repeated_spans = _merge_spans(
            _duplicate_spans(occurrences, endpoints, window), "origin"
        )
        duplicate_docs = doc_sizes.join(originals, "doc", "left_anti").select(
            "doc", F.array(_span(F.lit(0), F.lit(_ALL_WORDS))).alias("spans")
        )
        spans = stored(
            repeated_spans.join(originals, "origin")
            .select("doc", "spans")
            .union(duplicate_docs)
        )

    @F.arrow_udf(
        "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
    )
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in text_slices(texts):
                yield _remove_spans(texts[row_slice], spans[row_slice], window)

    deduped_df = _with_spans(packed_df, spans, "left").withColumn(
        "cut", remove_spans("text", "spans")
    )
    return unpack_rows(
        deduped_df,
        **{name: F.col("cut")[name] for name in remove_spans.returnType.names},
    )


def _document_key() -> Column:
    """Build the struct key used to identify and sort documents."""
    text = text_or_empty()
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text).alias("high"),
        F.xxhash64(F.lit(1), text).alias("low"),
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    n_spans = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    return join_annotations(
        docs, spans, "doc", how, small=n_spans <= MAX_BROADCAST_SPANS
    )


def _with_corpus_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Keep the first ``doc`` per distinct text and add its starting corpus offset as ``origin``.

    Offsets are integers that increase in corpus order, with gaps between documents.
    """
    unique_docs = doc_sizes.groupBy("doc.high", "doc.low", "bytes").agg(
        F.min("doc").alias("doc")
    )
    partitioned_df = unique_docs.repartitionByRange("doc").withColumn(
        "part", F.spark_partition_id().cast("long")
    )
    local_offset = F.sum(F.col("bytes") + 1).over(
        Window.partitionBy("part").orderBy("doc")
    ) - F.col("bytes")
    origin = F.shiftleft("part", _COORDINATE_BITS_PER_PARTITION) + local_offset
    return partitioned_df.select("doc", "bytes", origin.alias("origin"))


def _merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``spans`` array for each key."""
    window_spec = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs_df = flagged_df.withColumn("run", F.count_if("opens").over(window_spec))
    merged_df = runs_df.groupBy(key, "run").agg(
        _span(F.min("start"), F.max("end")).alias("span")
    )
    return merged_df.groupBy(key).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _find_candidate_windows(
    texts: DataFrame, originals: DataFrame, window: int
) -> DataFrame:
    """Return ``doc``, ``origin`` and candidate ``spans`` covering every repeated window's start."""
    ngram_size = min(MINIMIZER_WORDS, window)
    ngrams_per_window = window - ngram_size + 1

    def extract_minimizers(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
        for batch in split_batches(batches):
            words = tokenize_words(batch["text"])
            ngrams = ngram_hashes(words.hashes(), ngram_size)
            positions = np.flatnonzero(is_window_minimum(ngrams, ngrams_per_window))
            offsets = sizes_to_offsets(words.per_text)
            row = np.searchsorted(offsets, positions, side="right") - 1
            in_bounds = positions + ngram_size <= offsets[row + 1]
            positions = positions[in_bounds]
            row = row[in_bounds]
            yield {
                "key": mix64(ngrams[positions]),
                "high": batch["high"].to_numpy()[row],
                "place": positions - offsets[row],
            }

    n_bytes = originals.agg(F.sum("bytes")).first()[0] or 0
    payload = {"high": pa.int64(), "place": pa.int32()}
    repeated_minimizers = find_matching_entries(
        texts.select("doc.high", "text"),
        extract_minimizers,
        payload,
        n_bytes // _BYTES_PER_MINIMIZER,
    )
    start_ranges = repeated_minimizers.selectExpr(
        "high",
        f"greatest(place - {ngrams_per_window - 1}, 0) AS start",
        "place + 1 AS end",
    )
    return originals.join(
        _merge_spans(start_ranges, "high"), F.col("doc.high") == F.col("high")
    ).select("doc", "origin", "spans")


def is_window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Flag values that are the minimum of any sliding window of size ``width``, including ties."""
    if len(values) < width:
        return np.zeros(len(values), bool)
    minima = _sliding_extreme(np.minimum, values, width)
    return values == _sliding_extreme(np.maximum, np.pad(minima, width - 1), width)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each span."""
    flat_spans = spans.flatten()
    row = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return row, flat_spans.field("start").to_numpy(), flat_spans.field("end").to_numpy()


def _build_window_edges(candidates: DataFrame, window: int) -> DataFrame:
    """Build a ``src`` to ``dst`` edge for each candidate window, with its corpus offset in ``at``.

    ``before`` and ``after`` are hashes of the adjacent words, or 0 at a document boundary.
    """

    def generate_edges(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = tokenize_words(batch["text"])
            row, start, end = _flatten_spans(batch["spans"])
            end = np.minimum(end, words.per_text[row] - window + 1)
            span_idx, span_offset = enumerate_groups(np.maximum(end - start, 0))
            row = row[span_idx]
            pos = start[span_idx] + span_offset
            word_idx = sizes_to_offsets(words.per_text)[row] + pos
            origin = batch["origin"].to_numpy()[row]
            hashes = words.hashes()
            nodes = ngram_hashes(hashes, window - 1).view(np.int64)
            fingerprints = np.append(hashes.astype(np.int32) | 1, np.int32(0))
            yield pa.record_batch(
                {
                    "src": nodes[word_idx],
                    "dst": nodes[word_idx + 1],
                    "origin": origin,
                    "at": origin + pos,
                    "before": fingerprints[word_idx - 1] * (pos > 0),
                    "after": fingerprints[word_idx + window]
                    * (pos + window < words.per_text[row]),
                }
            )

    schema = "src long, dst long, origin long, at long, before int, after int"
    return candidates.select("origin", "spans", "text").mapInArrow(
        generate_edges, schema
    )


def _repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return repeated edges with their ``first`` offset and unique predecessor/successor flags."""

    def has_unique_neighbor(col_name: str) -> Column:
        return (F.min(col_name) == F.max(col_name)) & (F.min(col_name) != 0)

    edges = occurrences.groupBy("src", "dst").agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        has_unique_neighbor("before").alias("one_way_in"),
        has_unique_neighbor("after").alias("one_way_out"),
    )
    return edges.filter("first < last").drop("last")


def _path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the first and last edge of each non-branching path.

    Two edges are consecutive if they share a node and their first offsets are adjacent. ``path``
    is the path's first offset, ``length`` is its edge count, and ``step`` is the edge's index
    within it. A single-edge path produces one row.
    """
    in_edges = edges.selectExpr(
        "dst AS node", "first + 1 AS at", "struct(src, dst) AS tail", "one_way_out"
    )
    out_edges = edges.selectExpr(
        "src AS node", "first AS at", "struct(src, dst) AS head", "one_way_in"
    )
    continues_path = (
        f"one_way_out AND one_way_in AND at % {_COORDINATES_PER_STRETCH} != 0"
    )
    boundaries = in_edges.join(out_edges, ["node", "at"], "full").filter(
        f"({continues_path}) IS NOT TRUE"
    )
    boundary_edges = F.array(
        F.struct(
            F.col("head").alias("edge"),
            F.col("at").alias("first"),
            F.lit(False).alias("closes"),
        ),
        F.struct(
            F.col("tail").alias("edge"),
            (F.col("at") - 1).alias("first"),
            F.lit(True).alias("closes"),
        ),
    )
    endpoints = boundaries.select(F.inline(boundary_edges)).filter("edge IS NOT NULL")
    # First occurrences of paths never overlap, so heads and tails alternate when sorted by offset.
    bucket_window = Window.partitionBy(
        F.expr(f"first DIV {_COORDINATES_PER_STRETCH}")
    ).orderBy("first", "closes")
    other_offset = F.when(
        F.col("closes"), F.lag("first").over(bucket_window)
    ).otherwise(F.lead("first").over(bucket_window))
    paired_df = endpoints.withColumn("other", other_offset).filter(
        "NOT (closes AND other = first)"
    )
    return paired_df.selectExpr(
        "edge.*",
        "least(first, other) AS path",
        "greatest(first - other, 0) AS step",
        "abs(first - other) + 1 AS length",
    )


def _duplicate_spans(
    occurrences: DataFrame, endpoints: DataFrame, window: int
) -> DataFrame:
    """Return ``origin`` and the ``[start, end)`` word range of each non-first path occurrence."""
    matches = occurrences.join(broadcast_if_small(endpoints), ["src", "dst"])
    duplicates = matches.withColumn("begins", F.col("at") - F.col("step")).filter(
        "begins > path"
    )
    spans = duplicates.groupBy("origin", "begins", "path", "length").agg(
        (F.max("at") - F.min("at")).alias("apart")
    )
    return spans.filter("apart = length - 1").selectExpr(
        "origin",
        "begins - origin AS start",
        f"begins - origin + apart + {window} AS end",
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray, window: int) -> pa.StructArray:
    words = tokenize_words(texts)
    row, start, end = _flatten_spans(spans)
    end = np.minimum(end, words.per_text[row]).astype(np.int32)
    row, start, end = (values[end - start >= window] for values in (row, start, end))
    removed_spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    columns = {
        "text": _remove_word_ranges(words, row, start, end),
        "n_words": words.per_text,
        "n_removed": np.bincount(row, end - start, len(texts)).astype(np.int64),
        "removed": to_list_array(removed_spans, np.bincount(row, minlength=len(texts))),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _remove_word_ranges(
    words: TokenizedTexts, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    first_word = sizes_to_offsets(words.per_text)[row]
    start_byte = words.starts[first_word + start]
    end_byte = np.minimum(
        np.append(words.starts, len(words.data))[first_word + end],
        words.bounds[row + 1],
    )
    run_lengths = np.diff(
        np.stack([start_byte, end_byte], axis=1).ravel(),
        prepend=0,
        append=len(words.data),
    )
    output_data = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    bytes_removed = np.bincount(row, end_byte - start_byte, len(words.per_text)).astype(
        np.int64
    )
    offsets = (words.bounds - sizes_to_offsets(bytes_removed)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(bytes_removed), pa.py_buffer(offsets), pa.py_buffer(output_data)
    )
