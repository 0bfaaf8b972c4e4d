"""Helpers for reading the corpus tables of a data directory and materializing intermediate tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from flightlake.session import SHUFFLE_PARTITIONS, session_settings
from flightlake.sources.tables import table_path
from flightlake.storage import Folder, new_workspace_path

# Spark doesn't divide files into input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A soft limit: Spark ends a batch after the row that reaches this size, so longer texts aren't truncated.
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: doc_id, text, lang, source and n_chars."""
    return _read_with_min_parallelism(
        spark, table_path(data_dir, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `pages` table: page_id, url and html."""
    return _read_with_min_parallelism(spark, table_path(data_dir, "pages"), "page_id")


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and any `extra_cols`."""
    return documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a new table in shared storage, so that it survives executor loss."""
    return write_and_read_parquet(df, new_workspace_path(df.sparkSession, label))


def materialize_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` like `stored`, using small Arrow batches for text processing in Python.

    By default a batch of texts can reach 64 MB, and both the JVM and the Python worker hold off-heap copies of it.
    """
    with session_settings(df.sparkSession, _SMALL_ARROW_BATCH_SETTINGS):
        return stored(df, label)


def write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        # Rows can be megabytes wide, so the writer has to check its buffer sizes often and keep row groups small.
        df.write.options(
            **{"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def with_partition_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Add `partition_offset`: the sum of `amount` over all rows with a smaller `partition`.

    `df` must be materialized, with the writing task's partition id in `partition`. Only one total
    per partition is collected and broadcast.
    """
    totals = (
        df.groupBy("partition")
        .agg(F.sum(amount).alias("total"))
        .toArrow()
        .sort_by("partition")
    )
    amounts = totals["total"].to_numpy()
    offsets = pa.table(
        {
            "partition": totals["partition"],
            "partition_offset": np.cumsum(amounts) - amounts,
        }
    )
    return df.join(
        broadcast(df.sparkSession.createDataFrame(offsets.combine_chunks())),
        "partition",
    )


def _read_with_min_parallelism(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a Parquet table, repartitioning by `key` only if it is too small for one input split per core."""
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if Folder(spark, path).size() < parallelism * _MIN_SPLIT_BYTES
        else df
    )
