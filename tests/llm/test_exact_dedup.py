"""Tests for exact deduplication against a pure-Python reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from flightlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table

LONG_TEXT = generate_text(1, 100_000)

DOCUMENTS = [
    *EDGE_CASE_ROWS,
    *((doc_id, "frequent" if doc_id % 3 else "FREQUENT") for doc_id in range(60)),
    (100, LONG_TEXT),
    (101, LONG_TEXT),
    (102, LONG_TEXT[:-1] + "!"),
    (None, "one"),
]


def reference_groups():
    groups = defaultdict(list)
    for doc_id, text in DOCUMENTS:
        groups[text or ""].append((doc_id, text))
    return [
        (group, max(group, key=lambda row: (row[0] is not None, row[0] or 0)))
        for group in groups.values()
    ]


@pytest.mark.parametrize(
    "digest", [sha256, length], ids=["strong digest", "colliding digest"]
)
def test_duplicate_groups_match_reference(spark, digest):
    result_df = find_exact_duplicates(table(spark, DOCUMENTS), digest, frequent_rows=5)
    expected = [
        (row[0], canonical[0], len(group), row[0] == canonical[0])
        for group, canonical in reference_groups()
        for row in group
    ]
    assert_same_rows(result_df.drop("digest"), expected)


def test_keeps_one_complete_row_per_text(spark):
    documents_df = table(spark, DOCUMENTS)
    result_df = drop_exact_duplicates(documents_df, length, frequent_rows=5)
    assert result_df.dtypes == documents_df.dtypes
    assert_same_rows(
        result_df.select("doc_id", "text", "digest"),
        [(*canonical, "extra") for _, canonical in reference_groups()],
    )
    assert "Python" not in get_physical_plan(result_df)


def test_preserves_null_text_in_retained_row(spark):
    assert_same_rows(
        drop_exact_duplicates(table(spark, [(1, ""), (2, None)])).select(
            "doc_id", "text"
        ),
        [(2, None)],
    )


def test_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()
    assert drop_exact_duplicates(table(spark, [])).isEmpty()
