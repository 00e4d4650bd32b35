"""PII detection and redaction. All addresses, numbers and secrets here are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cabcarbon.llm.pii import find_personal_data, fit_span_model, redact
from cabcarbon.llm.pii_examples import generate_synthetic_examples
from cabcarbon.llm.recipe import read_table
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents_frame, with_clashing_columns


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


# Unoptimized versions of the strict patterns, each paired with its validator.
REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    return read_table(spark, small_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_span_model(generate_synthetic_examples(corpus))


def test_strict_spans_match_reference_detectors(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a_@. -+(\n😀٣",
        "a@b.c",
        "1.2.",
        "0255.",
        "256",
        "4111 1111 1111 1111",
        "+1 555",
        "0100",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    actual = collect_rows(
        find_personal_data(documents_frame(spark, texts), model),
        "doc_id",
        "strict_spans",
        "spans",
    )
    assert [strict for _, strict, _ in actual] == [
        reference_spans(text) for text in texts
    ]
    assert all(
        [span for span in spans if span in strict] == strict
        for _, strict, spans in actual
    )
    assert {span.kind for _, strict, _ in actual for span in strict} == set(
        REFERENCE_DETECTORS
    )


def test_redaction_depends_on_context(spark, model):
    digest = "3f7a9c01d2e4b6a8" * 2 + "0c1d2e3f"
    cases = {
        "😀 jo@example.com, jo [at] example [dot] org": "😀 [EMAIL], [EMAIL]",
        f'token = "{digest}" ends': 'token = "[SECRET]" ends',
        "call (212) 555-0142 or 10.0.0.1": "call [PHONE] or [IP]",
        "ssn 078-05-1120": "ssn [NATIONAL_ID]",
        "card number 4111111111111112.": "card number [CARD].",
        "both 4111111111111111@example.com.": "both [EMAIL].",
    }
    non_pii_texts = [
        f"see commit {digest} here",
        "order 4111111111111112 left at 12:30:45",
        "License, Version 2.0.",
    ]
    cases |= {text: text for text in [*non_pii_texts, *EDGE_CASE_TEXTS]}
    docs = with_clashing_columns(
        documents_frame(spark, [*cases, (None, "a@b.c"), (None, "a@b.c")])
    )
    assert [
        text for _, text in collect_rows(redact(docs, model), "doc_id", "text")
    ] == ["[EMAIL]"] * 2 + list(cases.values())


def test_precision_and_recall_on_held_out_examples(corpus, model):
    examples = generate_synthetic_examples(
        corpus, passages=100, seed=1
    ).withColumnRenamed("spans", "true_spans")
    predictions = find_personal_data(examples, model).filter(
        F.size("strict_spans") == 0
    )
    outcomes = (
        predictions.groupBy(F.size("true_spans") > 0, F.size("spans") > 0)
        .count()
        .collect()
    )
    confusion_matrix = {
        (has_pii, is_detected): count for has_pii, is_detected, count in outcomes
    }
    assert (
        max(
            confusion_matrix.get((True, False), 0),
            confusion_matrix.get((False, True), 0),
        )
        < 0.05 * confusion_matrix[True, True]
    )


def test_handles_long_inputs_and_many_spans_without_stack_overflow(spark, model):
    texts = [
        "a" * 500_000 + " @ x@y.z",
        "1-" * 50_000,
        "a@" + "b." * 200_000,
        "a@b.c " * 20_000,
    ]
    redacted_df = redact(documents_frame(spark, texts), model)
    assert collect_rows(redacted_df, "doc_id", F.size("strict_spans")) == [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 20_000),
    ]
    assert redacted_df.filter("doc_id = 3").first().text == "[EMAIL] " * 20_000
