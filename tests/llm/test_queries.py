"""Tests for the corpus queries, run against the sample tables."""

import base64
import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from flightlake.llm import queries
from flightlake.llm.parity import JaccardSimilarity
from flightlake.llm.tokenizing import default_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import words
from tests.llm.test_jaccard import reference_components
from tests.llm.test_pii import reference_spans


@pytest.fixture(scope="module")
def documents(sample_dir):
    return pd.read_parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture
def beside_documents(spark, sample_dir, documents):
    """Return a function that runs a query and joins its result one-to-one with the documents on doc_id."""

    def run_and_join(query):
        result = (
            query(spark, sample_dir)
            .toArrow()
            .to_pandas()
            .merge(documents, on="doc_id", validate="1:1")
        )
        assert len(result) == len(documents)
        return result

    return run_and_join


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        doc_ids = [
            str(doc_id)
            for (doc_id,) in conn.sql("SELECT doc_id FROM documents").fetchall()
        ]
        checksums = {doc_id: zlib.crc32(doc_id.encode()) for doc_id in doc_ids}
        conn.execute(f"CREATE MACRO crc32(id) AS (MAP {checksums})[id]")
        return conn.sql(query).to_arrow_table()


def test_pii_spans_match_reference(beside_documents):
    result = beside_documents(queries.personal_data_spans)
    for row in result.itertuples():
        expected = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(row.text)
        )
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
    for kind in ("email", "ip", "card", "phone"):
        assert (
            result[f"n_{kind}"].any()
            and (result[f"n_{kind}"] == result.spans.str.count(kind)).all()
        )


def test_exact_duplicate_groups_match_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicate_groups(spark, sample_dir),
        run_sql(queries.EXACT_DUPLICATE_GROUPS_SQL, sample_dir),
    )


def test_language_id_accuracy_on_held_out_documents(beside_documents):
    result = beside_documents(queries.predicted_languages)
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98
    assert result.ambiguous.mean() < 0.02 and result.score.between(0, 1).all()


def test_backoff_model_outperforms_unigram_on_held_out_documents(spark, sample_dir):
    result = queries.language_model_scores(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop(["score"]), run_sql(queries.UNIGRAM_SCORES_SQL, sample_dir)
    )
    held_out = result.to_pandas().query("held_out")
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_near_duplicate_components_match_reference(spark, tiny_dir):
    documents = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    expected = reference_components(
        JaccardSimilarity(3, 90), list(zip(documents.doc_id, documents.text))
    )
    assert_same_rows(queries.near_duplicate_components(spark, tiny_dir), list(expected))


def test_detects_licenses_only_where_stated(beside_documents):
    result = beside_documents(queries.stated_licenses)
    assert (
        (result.n_licenses > 0)
        == result.text.str.contains("license|rights reserved", case=False)
    ).all()
    assert {"MIT", "Apache-2.0", "GPL-3.0-only", "CC-BY-NC-4.0"} < set(result.licenses)


def test_all_pages_round_trip_through_archive(spark, sample_dir):
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet")
    payloads = zip(pages.page_id, pages.html.str.encode("utf-8"))
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        for page_id, html in payloads
    ]
    assert_same_rows(
        queries.archived_pages(spark, sample_dir).drop("record_type", "refers_to"),
        expected,
    )


def test_source_mix_is_within_tolerance_of_targets(beside_documents):
    result = beside_documents(queries.source_mix)
    assert list(result["size"]) == [len(words(text)) for text in result.text]
    assert (result.taken <= 3 * result["size"]).all()
    sources = result.groupby("source").agg(
        {"size": "max", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert sources.target.sum() == pytest.approx(result["size"].sum())
    weights = np.resize(queries.SOURCE_WEIGHTS, len(sources))
    scale = (sources.target / weights).max()
    assert list(sources.target) == pytest.approx(
        list(np.minimum(scale * weights, 3 * sources.source_size))
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_packed_chunks_match_tokenizer_output(spark, sample_dir, documents):
    encodings = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        list(documents.text), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(documents.doc_id, encodings)
    }
    chunks = queries.packed_pieces(spark, sample_dir).toArrow().to_pandas()
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    assert (chunks.groupby("sequence_id").length.sum().iloc[:-1] == 1024).all()
