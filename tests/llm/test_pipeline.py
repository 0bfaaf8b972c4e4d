"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import random
from collections import Counter

import corpus_pipeline
from flightlake.llm.tables import stored
from tests.llm.corpora import edited, table

SCHEMA = "doc_id long, text string, lang string, source string"


def generate_language_text(lang: str, seed: int, num_words: int = 200) -> str:
    rng = random.Random(seed)
    alphabet = {"xx": "abcdefg", "yy": "tuvwxyz"}[lang]
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def make_corpus() -> list[tuple]:
    clean_docs = [
        (n, generate_language_text(lang, n), lang, ["a", "b", None][n % 3])
        for n in range(60)
        for lang in [["xx", "yy"][n % 2]]
    ]
    non_alpha_docs = [
        (100, None, None, None),
        (101, "", "xx", "a"),
        (102, "1 2 3", "yy", "b"),
    ]
    duplicates = [
        (200, *clean_docs[0][1:]),
        clean_docs[5],
        (201, edited(clean_docs[1][1], 1, 2), None, "a"),
    ]
    return [
        *clean_docs,
        *non_alpha_docs,
        *duplicates,
        (None, generate_language_text("xx", 300), "xx", "a"),
        (301, generate_language_text("yy", 1), "yy", "a"),
    ]


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    long_doc = (400, generate_language_text("xx", 400, 30_000), "xx", "a")
    docs_df = table(spark, [*make_corpus(), long_doc], SCHEMA)
    id_counts = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        per_doc_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        id_counts[name] = Counter(
            row.doc_id for row in per_doc_df.select("doc_id").collect()
        )

    assert id_counts["language_id"] == Counter(
        [*range(60), 200, 5, 201, None, 301, 400]
    )
    assert id_counts["exact_dedup"] == id_counts["language_id"] - Counter([0, 1, 5])
    assert id_counts["near_dedup"] == id_counts["exact_dedup"] - Counter([301])
    assert (
        set(id_counts["mixing"]) < set(id_counts["near_dedup"])
        and 1 < max(id_counts["mixing"].values()) <= 3
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
