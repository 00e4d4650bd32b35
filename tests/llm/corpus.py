"""Builders for small test corpora. All texts are synthetic."""

import re

from tests.builders import make_frame

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that collide with the operators' temporary columns.
CLASHING_COLUMNS = (
    "row",
    "digest",
    "doc",
    "row_key",
    "lot",
    "spans",
    "identity",
    "prefix",
    "cut",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\x0b a\x0cb\r",
    "é\u00a0😀 \x00 İ\u2003x\x1f",
    "x" * 70_000,
]


def documents_frame(spark, rows):
    """Build a three-partition DataFrame from ``(doc_id, text, ...)`` tuples or texts (IDs from 0)."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_frame(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS])


def words(text, lower=False):
    matches = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    return [(word.lower() if lower else word).decode() for word in matches]


def random_words(rng, length, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng, tokens, num_edits):
    """Return a copy of ``tokens`` with random substitutions, deletions and insertions."""
    edited = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return edited
