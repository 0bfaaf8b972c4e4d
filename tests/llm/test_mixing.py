"""Tests for source mixing, covering hand-computed targets and dependent rounding guarantees."""

import random
from collections import Counter, defaultdict

import pytest

from flightlake.llm.mixing import (
    _pivotal_sample,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS, table, words

SCHEMA = "doc_id long, text string, source string"

DOCUMENTS = [
    *((doc_id, "w " * (1 + doc_id % 19), "hot") for doc_id in range(5000)),
    *((doc_id, "w " * 50, "middle") for doc_id in range(5000, 5400)),
    (6000, "w " * 30_000, "long"),
    (6001, None, "wordless"),
    (6002, "w w", "unweighted"),
    *((*row, None) for row in EDGE_CASE_ROWS),
]
WEIGHTS = [
    ("hot", 1.0),
    ("middle", 2.0),
    ("long", 1.0),
    ("wordless", 5.0),
    (None, 5.0),
    ("absent", 9.0),
]


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(WEIGHTS, "source string, weight double")


@pytest.fixture(scope="module")
def plan(spark, weights):
    return plan_mix(table(spark, DOCUMENTS, SCHEMA), weights).collect()


def test_targets_are_capped_and_excess_is_redistributed(plan):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words(row[1]))) for row in DOCUMENTS
    )
    source_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
    assert all(row.source_size == source_sizes[row.source] for row in plan)
    target_per_weight = (source_sizes.total() - 3 * source_sizes[None]) / 4
    expected = {
        "hot": target_per_weight,
        "middle": 2 * target_per_weight,
        "long": target_per_weight,
        "wordless": 0,
        "unweighted": 0,
        None: 3 * source_sizes[None],
    }
    assert {row.source: row.target for row in plan} == pytest.approx(expected)


def test_each_source_is_within_half_a_document_of_its_target(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
    for source_rows in rows_by_source.values():
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, weights, plan):
    documents_df = table(spark, DOCUMENTS[::-1], SCHEMA).repartition(5)
    mixed_df = mix_documents(documents_df, weights)
    assert mixed_df.dtypes == documents_df.dtypes
    expected = [(row.doc_id, "extra") for row in plan for _ in range(row.copies)]
    assert_same_rows(mixed_df.select("doc_id", "copies"), expected)


def test_pivotal_sampling_preserves_inclusion_probabilities():
    rng = random.Random(1)
    expected = [(1, 0.2), (30, 0.5), (4, 0.9), (9, 0.0), (7, 0.35)]
    inclusion_rates = Counter()
    for _ in range(5000):
        units = [
            {"mass": mass, "chance": probability, "draw": rng.random()}
            for mass, probability in expected
        ]
        rounded = list(_pivotal_sample(units))
        assert sum(0 < unit["chance"] < 1 for unit in rounded) <= 1
        assert sum(unit["mass"] * unit["chance"] for unit in rounded) == pytest.approx(
            21.25
        )
        inclusion_rates.update(
            {unit["mass"]: unit["chance"] / 5000 for unit in rounded}
        )
    assert dict(inclusion_rates) == pytest.approx(dict(expected), abs=0.025)


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sources_df = table(
        spark, list(zip(["b", None, "é", "B", "a", "b", "a10", "a2"])), "source string"
    )
    expected = {"B": 5, "a": 2, "a10": 1, "a2": 5, "b": 2, "é": 1, None: 5}
    assert dict(rows(assign_cyclic_weights(sources_df, (5, 2, 1)))) == expected


def test_empty_input(spark):
    empty_df = table(spark, [], SCHEMA)
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, (1,))).isEmpty()
