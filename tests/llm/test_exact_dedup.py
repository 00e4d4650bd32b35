"""Tests for exact deduplication, covering both the broadcast and shuffle paths."""

import hashlib
import random
from collections import Counter

import pytest

from cabcarbon.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    misra_gries,
)
from tests.builders import make_frame
from tests.comparing import collect_rows
from tests.llm.corpus import documents_frame, with_clashing_columns

LONG_TEXT = "word " * 300_000
ROWS = [
    *[(doc_id, "hot\t\n text") for doc_id in range(100, 110)],
    *[(7, "hot text")] * 2,
    (None, "hot text"),
    (1, None),
    (2, ""),
    (3, " hot text"),
    (4, "Hot\u00a0text"),
    (5, LONG_TEXT),
    (6, LONG_TEXT + "."),
    (None, "nameless"),
]


@pytest.mark.parametrize("counters", [1, 4096])
def test_duplicate_groups_are_independent_of_broadcast_size(spark, counters):
    docs = with_clashing_columns(documents_frame(spark, ROWS))
    groups = collect_rows(find_exact_duplicate_groups(docs, counters))
    assert [row[:4] for row in groups] == [
        (None, None, 1, True),
        (None, 7, 13, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        *[(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6)],
        *[(7, 7, 13, True)] * 2,
        *[(doc_id, 7, 13, False) for doc_id in range(100, 110)],
    ]
    assert groups[-1][4] == hashlib.sha256(b"hot text").hexdigest()

    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    assert collect_rows(deduped_df, "doc_id", "digest") == [
        (n, "mine") for n in (None, 1, 3, 4, 5, 6, 7)
    ]


def test_misra_gries_counts_are_within_error_bound(spark):
    rng = random.Random(1)
    items = sorted(int(rng.paretovariate(0.5)) for _ in range(10_000)) + list(
        range(10_000)
    )
    summary = dict(
        misra_gries(
            make_frame(spark, zip(items), {"item": "bigint"}), 20, len(items)
        ).collect()
    )
    assert 0 < len(summary) <= 20
    assert all(
        0 <= count - summary.get(item, 0) <= len(items) / 21
        for item, count in Counter(items).items()
    )
