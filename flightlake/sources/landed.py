"""Readers for the raw bucket: JSON Lines files with one state vector per line, and full API responses."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace

from flightlake.sources.tables import BATCH_BYTES

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each line of the matching files as `line_text`, along with its `file_path`."""
    lines_df = spark.read.text(pattern, lineSep="\n")
    return lines_df.select(
        _normalize_file_path("_metadata.file_path"), col("value").alias("line_text")
    )


def list_input_files(lines_df: DataFrame) -> DataFrame:
    """Return the `file_path` of each file that Spark listed for `read_lines`, including empty files."""
    paths_table = pa.table({"name": pa.array(lines_df.inputFiles(), pa.string())})
    return lines_df.sparkSession.createDataFrame(paths_table).select(
        _normalize_file_path("name")
    )


def stream_responses(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream API responses, one per matching file, each with its `file_path`.

    The snapshot_id is parsed from file names like `17.json`. Files don't record the HTTP status, so 200 is assumed.
    """
    # By default Spark ignores files that are more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFileAge="100000d", maxBytesPerTrigger=BATCH_BYTES
    )
    return reader.load(pattern, "binaryFile", _BINARY_FILE_SCHEMA).select(
        regexp_extract("path", r"(-?\d+)[^/\d]*$", 1)
        .try_cast("bigint")
        .alias("snapshot_id"),
        col("modificationTime").alias("received_at"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("body"),
        _normalize_file_path("path"),
    )


def _normalize_file_path(uri_col: str) -> Column:
    """Normalize `scheme:///` to `scheme:/`, since Spark reports local file URIs in both forms."""
    return regexp_replace(uri_col, "^([a-z]+):///", "$1:/").alias("file_path")
