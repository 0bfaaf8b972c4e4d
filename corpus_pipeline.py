"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function `(spark, docs, sf_dir)` applied to the full output of the previous stage. All stages
except the last preserve the input columns, regardless of their names. Texts are never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from flightlake.llm.exact_dedup import drop_exact_duplicates
from flightlake.llm.jaccard import JaccardJoin
from flightlake.llm.language import train_language_classifier
from flightlake.llm.mixing import assign_cyclic_weights, mix_documents
from flightlake.llm.packing import pack_documents
from flightlake.llm.parity import JaccardSimilarity
from flightlake.llm.queries import SOURCE_WEIGHTS
from flightlake.llm.tables import read_documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot classify.

    Null texts, texts without letters and ties between two languages are dropped. A null `lang` only excludes a row
    from training; if all labels are null, nothing is classified. Ids are ignored and duplicate rows are kept.
    """
    return train_language_classifier(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest id.

    Null and empty texts are treated as equal. Non-null ids take precedence, and duplicates or ties yield one row.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by 80% Jaccard similarity on five-word shingles.

    Null texts and texts without words are not clustered and are always kept. Non-null ids take precedence, and all
    rows tied for the smallest id are kept.
    """
    return JaccardJoin(
        docs, JaccardSimilarity(shingle_words=5, percent=80)
    ).drop_near_copies()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep the original document id.

    Null is treated as a separate source and sorts last. Null and empty texts count as zero words, and duplicate
    rows get the same number of copies.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and split them into segments of full-length sequences.

    A null or empty text yields only its end token. All rows are packed, including those with null or duplicate ids.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
