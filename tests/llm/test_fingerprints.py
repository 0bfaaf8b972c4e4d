"""Tests for Order MinHash using a reference implementation and edited texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from flightlake.llm.fingerprints import (
    fingerprint_documents,
    signature_similarity,
    order_minhash,
    search_sorted,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, edited, generate_text, table


def estimate_similarities(spark, pairs, **minhash_kwargs):
    signatures_df = table(spark, pairs, "a string, b string").select(
        *(order_minhash(column, **minhash_kwargs).alias(column) for column in "ab")
    )
    return [
        value
        for (value,) in signatures_df.select(signature_similarity("a", "b")).collect()
    ]


def test_signature_hashes_lowest_ranked_kmers_in_text_order(spark):
    tokens = generate_text(1, 60, vocabulary=4).split()
    num_components = 8
    tuple_size = 3
    kmer_counts, kmer_occurrences = Counter(), []
    for kmer in zip(tokens, tokens[1:]):
        kmer_occurrences.append((list(kmer), kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    assert max(kmer_counts.values()) > 3

    high_bits = xxhash64("kmer").bitwiseAND(-(1 << 32))
    rank = when(col("occurrence") == 0, high_bits).otherwise(
        xxhash64(high_bits, "occurrence")
    )
    kmers_df = table(spark, kmer_occurrences, "kmer array<string>, occurrence int")
    hashes, ranks = zip(
        *kmers_df.select(xxhash64("kmer"), shiftright(rank, 32) + (1 << 31)).collect()
    )
    hash_tuples = []
    for component in range(num_components):
        rank_offset = (component << 32) // num_components
        min_indices = sorted(
            range(len(ranks)), key=lambda i: (ranks[i] - rank_offset) % (1 << 32)
        )[:tuple_size]
        hash_tuples.append(([hashes[i] for i in sorted(min_indices)],))
    expected = [
        value
        for (value,) in table(spark, hash_tuples, "chosen array<long>")
        .select(F.hash("chosen"))
        .collect()
    ]

    documents_df = table(spark, [(1, " ".join(tokens))])
    result_df = fingerprint_documents(
        documents_df, kmer_words=2, tuple_size=tuple_size, components=num_components
    )
    assert result_df.first().signature == expected


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(2, 1000)
    pairs = [(text, edited(text, 3, num_edits)) for num_edits in (0, 10, 40, 150)] + [
        (text, generate_text(4, 1000))
    ]
    similarities = estimate_similarities(spark, pairs, components=256)
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    first, second = (" ".join(f"{prefix}{i}" for i in range(300)) for prefix in "ab")
    pairs = [
        (f"{first} {second}", f"{second} {first}"),
        (first, f"{first} {first} {first}"),
    ]
    swapped_similarity, repeated_similarity = estimate_similarities(
        spark, pairs, kmer_words=1, components=256
    )
    assert swapped_similarity == pytest.approx(0.5, abs=0.15)
    assert repeated_similarity < 0.3


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(5, 60_000)
    (similarity,) = estimate_similarities(
        spark,
        [(f"{prefix} {'again ' * 20_000}", f"{prefix} {generate_text(6, 20_000)}")],
    )
    assert 0.15 < similarity < 0.6


def test_edge_case_rows(spark):
    result_df = fingerprint_documents(table(spark, EDGE_CASE_ROWS))
    actual = result_df.collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(
        row.fingerprint == "".join(f"{value % 2**32:08x}" for value in row.signature)
        for row in actual
    )
    assert sorted(Counter(row.fingerprint for row in actual).values()) == [
        1,
        1,
        1,
        1,
        1,
        2,
        3,
    ]
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Exchange")
    )
    assert fingerprint_documents(table(spark, [])).isEmpty()


def test_binary_search(spark):
    (indices,) = (
        spark.range(1)
        .select(search_sorted(lit([2, 4, 4, 9]), lit([1, 2, 3, 4, 5, 9, 10])))
        .first()
    )
    assert indices == [0, 0, 1, 1, 3, 3, 4]
