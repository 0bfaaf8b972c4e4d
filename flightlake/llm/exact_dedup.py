"""Skew-tolerant exact deduplication that handles billions of copies of a text, using only DataFrame functions.

Duplicates are aggregated in three stages. Each groups by the full text, never by its digest alone:

1. Each task reduces its rows to one per text through map-side partial aggregation.
2. The partial results are aggregated by digest and salt.
3. The per-salt results are merged into one row per text.

Only hot digests are salted. All others effectively have a single salt and need no final merge, so
most of the corpus is shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from flightlake.llm.tables import stored, text_or_empty

NUM_SALT_BUCKETS = 64

# A digest is a hot key if its row count exceeds both this threshold and 1 / MAX_HOT_KEYS of all rows.
HOT_KEY_THRESHOLD = 256
MAX_HOT_KEYS = 100_000

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame,
    digest_fn: DigestFunction = sha256,
    frequent_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the id of the retained duplicate), `group_size`, `kept` and `digest` for each row.

    Texts of any length are compared verbatim, except that null is treated as empty. The largest id in each group
    is retained, with null ranking lowest. Rows tied for the largest id are all marked as kept, and repeated
    rows count as duplicates. Empty input gives empty output. Digest collisions never merge different texts.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", digest_fn(col("text"))
    )
    doc_digests = stored(texts.drop("text"), "digests")
    hot_digests = _find_hot_digests(doc_digests, frequent_rows)
    groups_with_text = _aggregate_duplicate_groups(
        texts.withColumnRenamed("doc_id", "keep_id"), hot_digests
    )
    groups = stored(groups_with_text.drop("text"), "copy-groups")

    collisions = stored(
        groups.groupBy("digest").count().filter("count > 1").select("digest"),
        "collisions",
    )
    if collisions.isEmpty():
        members = _join_by_digest(doc_digests, groups, hot_digests)
    else:
        collision_free = (
            df.join(collisions, "digest", "left_anti") for df in (doc_digests, groups)
        )
        joined_by_text = texts.join(collisions, "digest", "left_semi").join(
            groups_with_text, ["digest", "text"]
        )
        members = _join_by_digest(*collision_free, hot_digests).unionByName(
            joined_by_text.drop("text")
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    digest_fn: DigestFunction = xxhash64,
    frequent_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all of its columns.

    Texts are compared as in `find_exact_duplicates`. If rows tie for the largest id, exactly one is kept.
    """
    # The text is already shuffled as a grouping key, so the struct holds an empty or null placeholder until the end.
    row = struct("*").withField("text", substring("text", 1, 0))
    texts = documents.select(
        col("doc_id").alias("keep_id"), text_or_empty().alias("text"), row.alias("row")
    )
    texts = texts.withColumn("digest", digest_fn(col("text")))
    hot_digests = _find_hot_digests(
        stored(texts.select("digest"), "digests"), frequent_rows
    )
    deduplicated = _aggregate_duplicate_groups(
        texts, hot_digests, max_by("row", struct("keep_id")).alias("row")
    )
    return deduplicated.select(
        col("row").withField("text", concat("row.text", "text")).alias("row")
    ).select("row.*")


def _find_hot_digests(doc_digests: DataFrame, frequent_rows: int) -> DataFrame:
    """Return the hot digests. The threshold admits fewer than MAX_HOT_KEYS, so they are safe to broadcast."""
    threshold = max(frequent_rows, doc_digests.count() / MAX_HOT_KEYS)
    counts = doc_digests.groupBy("digest").count()
    return broadcast(
        stored(
            counts.filter(col("count") > threshold).select("digest"), "frequent-digests"
        )
    )


def _aggregate_duplicate_groups(
    texts: DataFrame, hot_digests: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute the largest `keep_id`, the `group_size` and any `extra_aggs` for each `digest` and `text`."""

    def aggregate(df: DataFrame, *salt_cols: str) -> DataFrame:
        base_aggs = F.max("keep_id").alias("keep_id"), F.sum("group_size").alias(
            "group_size"
        )
        return df.groupBy("digest", *salt_cols, "text").agg(*base_aggs, *extra_aggs)

    texts = texts.withColumn("group_size", lit(1))
    # Salt by partition id so a task's duplicates pre-aggregate to one row. Results don't depend on the salt value.
    salted = texts.join(hot_digests, "digest", "left_semi").withColumn(
        "salt", spark_partition_id() % NUM_SALT_BUCKETS
    )
    return aggregate(texts.join(hot_digests, "digest", "left_anti")).unionByName(
        aggregate(aggregate(salted, "salt"))
    )


def _join_by_digest(
    doc_digests: DataFrame, groups: DataFrame, hot_digests: DataFrame
) -> DataFrame:
    """Join each row to its digest's single group, using a broadcast join to avoid shuffling rows with hot digests."""
    hot_rows = doc_digests.join(
        broadcast(groups.join(hot_digests, "digest", "left_semi")), "digest"
    )
    return hot_rows.unionByName(
        doc_digests.join(hot_digests, "digest", "left_anti").join(groups, "digest")
    )
