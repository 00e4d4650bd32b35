"""Finding and redacting personal data, with built-in functions only and without a shuffle.

Strict patterns with a check find plain email addresses, IPv4 addresses, card numbers and
international phone numbers. Loose patterns propose many more spans: spelled-out addresses, IPv6,
national phone and id numbers, bank accounts and secrets. Boosted trees judge each of those by its
format and context, and a calibrated threshold for each kind selects it.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.boosting import BoostedTrees, find_threshold_for_precision
from cabcarbon.llm.pii_candidates import (
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    find_candidate_spans,
    features,
    is_valid,
    let,
    prefix_scan,
)
from cabcarbon.llm.steps import pack_rows, unpack_rows, text_or_empty

CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Trees that judge loose matches, and the probability that each generator's must reach."""

    trees: BoostedTrees
    thresholds: list[float]


def fit_span_model(
    annotated: DataFrame, precision: float = 0.95, max_candidates: int = 20_000
) -> SpanModel:
    """Learn from each ``text`` and its true ``spans``, with their ``start``, ``end`` and ``kind``.

    A loose match is right if a true span of its kind covers it. At most ``max_candidates`` matches
    are drawn. Those of a quarter of the texts are held out, to calibrate the probabilities and to
    set the thresholds for ``precision``. A kind without a right match there is never selected.
    """
    texts = annotated.select(text_or_empty().alias("text"), "spans")
    text, match = F.col("text"), F.col("match")
    proposed = texts.withColumn(
        "match",
        F.explode(find_candidate_spans(text, text.rlike("[0-9]"), LOOSE_GENERATORS)),
    )
    is_right = F.exists(
        "spans",
        lambda span: (span["kind"] == match["kind"])
        & (span["start"] <= match["start"])
        & (match["end"] <= span["end"]),
    )
    described = proposed.select(
        F.xxhash64(text).alias("lot"),
        "match.start",
        "match.generator",
        F.coalesce(is_right, F.lit(False)).alias("label"),
        features(match).alias("features"),
    )
    rows = described.orderBy("lot", "start", "generator").take(max_candidates)
    if not rows:
        raise ValueError("The annotated texts hold no candidate to learn from")
    lots, _, generators, labels, samples = map(np.array, zip(*rows))

    held_out = lots % CALIBRATION_FOLDS == 0
    trees = BoostedTrees.fit(samples[~held_out], labels[~held_out])
    trees = trees.calibrated(samples[held_out], labels[held_out])
    of_generator = (
        held_out & (generators == number) for number in range(len(LOOSE_GENERATORS))
    )
    return SpanModel(
        trees,
        [
            find_threshold_for_precision(
                trees.probabilities(samples[own]), labels[own], precision
            )
            for own in of_generator
        ],
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Every row, with the ``strict_spans`` of its ``text`` and with all its ``spans``.

    A span has a ``start``, an ``end`` and a ``kind``. Both arrays are ordered by start, and then
    as the generators are listed. ``spans`` holds all strict ones, and each selected loose one that
    does not lie within another. A null text has no spans, and each row is judged on its own.
    """
    rows = pack_rows(
        docs, text=text_or_empty(), has_digit=text_or_empty().rlike("[0-9]")
    )
    text = F.col("text")
    has_digit = F.col("has_digit")

    def is_selected(match: Column) -> Column:
        return (
            let(features(match), model.trees.probability)
            >= F.lit(model.thresholds)[match["generator"]]
        )

    strict = _to_sortable_spans(
        F.filter(find_candidate_spans(text, has_digit, STRICT_GENERATORS), is_valid), 0
    )
    loose = _to_sortable_spans(
        F.filter(find_candidate_spans(text, has_digit, LOOSE_GENERATORS), is_selected),
        len(STRICT_GENERATORS),
    )
    # Behind a generator, the arrays are computed once however often later steps read them.
    found = rows.select(
        "row", F.inline(F.array(F.struct(strict.alias("strict"), loose.alias("loose"))))
    )
    spans = _drop_covered_spans(F.concat("strict", "loose"))
    return unpack_rows(
        found, strict_spans=_sort_spans(F.col("strict")), spans=_sort_spans(spans)
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Like ``find_personal_data``, with each span of the text replaced by its kind: ``[EMAIL]``.

    Overlapping spans become one mark, of the first one's kind. A null text stays null.
    """
    spans = F.col("spans")

    def rewrite(characters: Column, reaches: Column) -> Column:
        def up_to_mark(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reaches, at - 1), F.lit(0))
            between = F.array_join(
                F.slice(characters, done + 1, span["start"] - done), ""
            )
            return F.when(
                span["start"] >= done,
                F.concat(between, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        rest = F.substr("text", F.element_at(reaches, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, up_to_mark), ""), rest)

    redacted = let(
        F.split("text", ""),
        lambda characters: let(
            prefix_scan(spans["end"], F.greatest),
            lambda reaches: rewrite(characters, reaches),
        ),
    )
    found = find_personal_data(docs, model)
    return found.withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    )


def _to_sortable_spans(matches: Column, first_rank: int) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            (-match["end"]).alias("longest_first"),
            (match["generator"] + first_rank).alias("rank"),
            match["kind"].alias("kind"),
        ),
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop the loose spans that end no later than a span before them."""

    def uncovered(ordered: Column) -> Column:
        def keep(farthest: Column) -> Column:
            return F.filter(
                ordered,
                lambda span, at: (span["rank"] < len(STRICT_GENERATORS))
                | (at == 0)
                | (span["longest_first"] < F.get(farthest, at - 1)),
            )

        return let(prefix_scan(ordered["longest_first"], F.least), keep)

    return let(F.sort_array(spans), uncovered)


def _sort_spans(spans: Column) -> Column:
    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            span["rank"].alias("rank"),
            (-span["longest_first"]).alias("end"),
            span["kind"].alias("kind"),
        ),
    )
    return F.transform(F.sort_array(keyed), lambda span: span.dropFields("rank"))
