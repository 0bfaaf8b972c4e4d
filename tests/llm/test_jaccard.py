"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from flightlake.llm import jaccard
from flightlake.llm.jaccard import JaccardJoin
from flightlake.llm.parity import JaccardSimilarity
from flightlake.operators.graphs import connected_components
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS, edited, generate_text, table, words


def generate_near_duplicates():
    """Generate texts of varying length with edited, truncated and repeatedly edited copies near the threshold."""
    texts = []
    for length in (3, 6, 9, 12, 18, 34, 36, 66, 130, 258):
        text = variant = generate_text(length, length)
        texts += [
            text,
            text,
            text.upper(),
            *(edited(text, seed, 1 + seed * length // 200) for seed in range(5)),
        ]
        texts += [
            text.rsplit(" ", num_dropped)[0]
            for num_dropped in {1, 2, length // 10, length // 5}
        ]
        for seed in range(4):
            texts.append(variant := edited(variant, 100 + seed, 1))
    boilerplate = generate_text(0, 60)
    return texts + [
        f"{boilerplate} {generate_text(seed, seed % 20)}" for seed in range(1000, 1030)
    ]


LONG_TEXT = generate_text(7, 30_000)
DOCUMENTS = [
    *enumerate(generate_near_duplicates()),
    (5000, LONG_TEXT),
    (5001, edited(LONG_TEXT, 1, 100)),
    *EDGE_CASE_ROWS,
]


def shingles(text, size):
    tokens = words(text)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def reference_edges(texts, similarity):
    shingle_sets = {text: shingles(text, similarity.shingle_words) for text in texts}
    for left, right in itertools.combinations(
        filter(shingle_sets.get, shingle_sets), 2
    ):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if 100 * intersection_size >= similarity.percent * union_size:
            yield left, right, intersection_size, union_size


def reference_components(similarity, documents=DOCUMENTS):
    components = {text: {text} for _, text in documents}
    for left, right, *_ in reference_edges(components, similarity):
        components |= dict.fromkeys(
            components[left] | components[right], components[left] | components[right]
        )
    for doc_id, text in documents:
        num_shingles = len(shingles(text, similarity.shingle_words))
        member_ids = [
            other_id
            for other_id, other_text in documents
            if other_text in components[text] and other_id is not None
        ]
        yield doc_id, num_shingles, (
            min(member_ids, default=None) if num_shingles else doc_id
        )


@pytest.mark.parametrize(
    "shingle_words, percent", [(1, 30), (1, 50), (2, 75), (3, 90), (5, 80), (2, 100)]
)
def test_similar_pairs_share_more_keys_than_band_slack(shingle_words, percent):
    similarity = JaccardSimilarity(shingle_words, percent)
    rng = random.Random(percent)
    texts = list(
        {
            *generate_near_duplicates(),
            *(
                generate_text(seed, rng.randint(0, 14), vocabulary=9)
                for seed in range(200)
            ),
        }
    )
    sketches = dict(zip(texts, similarity.sketches(pa.array(texts))))
    assert all(
        size == len(shingles(text, shingle_words))
        for text, (size, _, _) in sketches.items()
    )
    edges = list(reference_edges(texts, similarity))
    assert edges
    for left, right, *_ in edges:
        blocking_keys = (
            {
                (band, slack, key)
                for band, slack, keys in sketches[text][2]
                for key in keys
            }
            for text in (left, right)
        )
        shared_key_counts = Counter(
            entry[:2] for entry in set.intersection(*blocking_keys)
        )
        assert any(count > slack for (_, slack), count in shared_key_counts.items())


def test_components_match_reference(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 3)
    monkeypatch.setattr(jaccard, "FEW_COMPARISONS", 0)
    monkeypatch.setattr(jaccard, "TEXTS_PER_SAMPLED", 3)
    similarity = JaccardSimilarity(3, 90)
    assert_same_rows(
        JaccardJoin(table(spark, DOCUMENTS), similarity).components(),
        list(reference_components(similarity)),
    )


def test_second_pass_adds_edges_without_recomputing_components(spark, monkeypatch):
    labels_per_pass = []

    def connected_components_spy(edges_df):
        labels_df = connected_components(edges_df)
        labels_per_pass.append(dict(rows(labels_df)))
        return labels_df

    monkeypatch.setattr(jaccard, "connected_components", connected_components_spy)
    # Variants of one text match only if they differ in exactly one of seven positions, so pivots miss most edges.
    segments = [generate_text(seed, 13) for seed in range(7)]
    similarity = JaccardSimilarity(3, 90)
    variants = [
        (
            bitmask,
            " ".join(
                f"{segment} choice{bitmask >> i & 1}"
                for i, segment in enumerate(segments)
            )
            + " the end",
        )
        for bitmask in random.Random(1).sample(range(128), 40)
    ]
    components_df = JaccardJoin(table(spark, variants), similarity).components()
    assert_same_rows(components_df, list(reference_components(similarity, variants)))
    first_labels, second_labels = labels_per_pass
    assert first_labels and second_labels
    assert all(first_labels.get(node, node) == node for node in second_labels)


def test_edges_and_deduplicated_rows_match_reference(spark):
    documents_df = table(spark, DOCUMENTS)
    join = JaccardJoin(documents_df)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(DOCUMENTS)}
    expected_edges = [
        (*sorted([first_id_by_text[a], first_id_by_text[b]]), *sizes)
        for a, b, *sizes in reference_edges(first_id_by_text, JaccardSimilarity())
    ]
    assert any(
        5 * intersection_size == 4 * union_size
        for *_, intersection_size, union_size in expected_edges
    )
    assert_same_rows(join.links(), expected_edges)

    deduplicated_df = join.drop_near_copies()
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected_rows = [
        (doc_id, "extra")
        for doc_id, _, component in reference_components(JaccardSimilarity())
        if doc_id == component
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "node"), expected_rows)


def test_empty_input(spark):
    assert JaccardJoin(table(spark, [])).components().isEmpty()
