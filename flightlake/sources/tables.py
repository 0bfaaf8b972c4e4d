"""Readers for Parquet tables with declared schemas.

A *data directory* contains a `<name>.parquet` file or directory for each name in `TABLES`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightlake import schema
from flightlake.storage import Folder

TABLES = {
    "api_snapshots": schema.API_RESPONSE_SCHEMA,
    "state_vectors": schema.ARCHIVE_ROW_SCHEMA,
    "flights_raw": schema.WAREHOUSE_ROW_SCHEMA,
    "processed_snapshot": schema.SNAPSHOT_ROW_SCHEMA,
    "landed_lines": schema.LANDED_LINE_SCHEMA,
    "watch_boxes": schema.WATCH_BOX_SCHEMA,
    "flight_messages": schema.TOPIC_RECORD_SCHEMA,
    "map_messages": schema.TOPIC_RECORD_SCHEMA,
    "flight_changes": schema.TOPIC_RECORD_SCHEMA,
    "statistics_changes": schema.TOPIC_RECORD_SCHEMA,
}

# Maximum bytes that one micro-batch reads from a backlog of files.
BATCH_BYTES = 256 << 30

# Minimum bytes of compressed JSON per task. Below this, task startup takes longer than decoding.
MIN_DECODING_BYTES = 192 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_for_decoding(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON payloads, repartitioning it if its input splits would leave cores idle.

    Decoding costs far more than reading. A table with at least one split per core is never shuffled.
    """
    return _repartition_if_needed(read_table(spark, data_dir, name), data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as an unordered stream, for stateless jobs."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_for_decoding(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table with the same repartitioning as `read_for_decoding`."""
    return _repartition_if_needed(stream_table(spark, data_dir, name), data_dir, name)


def read_parquet(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if nothing has been written yet."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, columns)
    return spark.read.schema(columns).parquet(path).select(*columns.names)


def stream_parquet(
    spark: SparkSession, path: str, columns: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet file or directory, including files added later."""
    reader = spark.readStream.schema(columns).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    if Folder(spark, path).is_file():
        # The streaming file source accepts a single file only if its path is a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path).select(*columns.names)


def read_archive(spark: SparkSession, pattern: str) -> DataFrame:
    """Read archived state vectors from the Parquet files or directories that match `pattern`."""
    return (
        spark.read.schema(schema.ARCHIVE_ROW_SCHEMA)
        .parquet(pattern)
        .select(*schema.ARCHIVE_ROW_SCHEMA.names)
    )


def create_empty_df(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in columns
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _repartition_if_needed(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    spark = rows.sparkSession
    num_splits = read_table(spark, data_dir, name).rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    if num_splits >= num_cores:
        return rows
    num_partitions = min(
        num_cores,
        Folder(spark, table_path(data_dir, name)).size() // MIN_DECODING_BYTES,
    )
    return rows.repartition(num_partitions) if num_partitions > num_splits else rows
