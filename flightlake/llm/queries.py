"""Queries with the signature `(spark, data_dir)` that run the corpus operators on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from flightlake.llm import pii
from flightlake.llm.exact_dedup import find_exact_duplicates
from flightlake.llm.jaccard import JaccardJoin
from flightlake.llm.katz import KatzModel
from flightlake.llm.language import train_language_classifier
from flightlake.llm.licenses import scan_licenses
from flightlake.llm.mixing import assign_cyclic_weights, plan_mix
from flightlake.llm.packing import pack_documents
from flightlake.llm.parity import JaccardSimilarity
from flightlake.llm.tables import read_documents, read_pages, stored
from flightlake.llm.warc import WarcArchive
from flightlake.storage import new_workspace_path

SOURCE_WEIGHTS = (5, 2, 1)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's unobfuscated PII spans, and list all spans, including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(plain_spans, kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that exact deduplication keeps from its group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, and predict the language of every document."""
    documents = read_documents(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    predictions = train_language_classifier(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Katz backoff model on 90% of the documents, and score every document with it and a unigram baseline."""
    documents = read_documents(spark, data_dir)
    is_held_out = _assign_fold(10) == 0
    model = KatzModel.fit(documents.filter(~is_held_out))
    unigram_scores = stored(model.score_unigrams(documents), "unigram-scores")
    return unigram_scores.join(model.score(documents), "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


# Omits `score`, which needs the full backoff model. Requires a `crc32` UDF to be registered in DuckDB.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM (SELECT *, crc32(CAST(doc_id AS VARCHAR)) % 10 = 0 AS held_out,
                 translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
          FROM documents)),
counts AS (SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY 1),
totals AS (SELECT CAST(sum(times) AS BIGINT) AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
       sum(log10((coalesce(times, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% Jaccard similarity on three-word shingles."""
    return JaccardJoin(
        read_documents(spark, data_dir), JaccardSimilarity(shingle_words=3, percent=90)
    ).components()


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document, with their offsets."""
    spans = transform(
        "findings",
        lambda finding: concat_ws(":", finding.license, finding.start, finding.end),
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        array_join(spans, ",").alias("findings"),
        array_join("unmatched", ",").alias("unmatched"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look up every URL in the capture index, and return metadata for the records read back."""
    pages = read_pages(spark, data_dir)
    archive = WarcArchive(spark, new_workspace_path(spark, "web-archive"))
    archive.write(pages)
    records = archive.read(archive.index.captures_of(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    documents = read_documents(spark, data_dir)
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and list the chunks with a checksum of their token ids."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold. A null id is hashed as an empty string."""
    return crc32(concat_ws("", "doc_id")) % num_folds
