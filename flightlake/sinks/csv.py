"""CSV export and import that round-trips state vectors losslessly.

Null is an empty field and an empty string is "", as in PostgreSQL. `sensors` is written as JSON.
"""

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, lit, to_json, unix_seconds

from flightlake.schema import ARCHIVE_ROW_SCHEMA
from flightlake.session import session_settings, clone_session
from flightlake.sources.tables import create_empty_df
from flightlake.storage import Folder

_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
}

# Each file gets its own parser, by default with a 2 MB buffer and capacity for 20,480 columns.
_CSV_PARSER_OPTIONS = {
    "inputBufferSize": 16 << 10,
    "maxColumns": 512,
    # Defaults to U+0000, which is then dropped from quoted strings that contain a quote or span two buffers.
    "charToEscapeQuoteEscaping": '"',
}


def write_snapshots(states: DataFrame, folder: str) -> None:
    """Write one partition `snapshot_time=<epoch seconds>` per fetch_time, overwriting it if it exists."""
    csv_rows = states.select(*ARCHIVE_ROW_SCHEMA.names).withColumns(
        {"sensors": to_json("sensors"), "snapshot_time": unix_seconds("fetch_time")}
    )
    # Overwrite mode costs an extra rename per partition, which the first export can skip.
    mode = "overwrite" if Folder(states.sparkSession, folder).exists() else "append"
    writer = csv_rows.write.mode(mode).partitionBy("snapshot_time")
    # File creation dominates the runtime, so don't coalesce tasks with few bytes but many snapshots.
    with session_settings(
        states.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        writer.options(partitionOverwriteMode="dynamic", **_CSV_WRITE_OPTIONS).csv(
            folder
        )


def truncate_snapshots(snapshots: DataFrame, folder: str) -> None:
    """Overwrite any existing partition for these fetch_times with a header-only file."""
    spark = snapshots.sparkSession
    exported = spark.createDataFrame(
        pa.table({"name": pa.array(Folder(spark, folder).children(), pa.string())})
    )
    times = snapshots.select(unix_seconds("fetch_time").alias("snapshot_time"))
    to_truncate = times.join(
        exported,
        col("name") == concat(lit("snapshot_time="), "snapshot_time"),
        "left_semi",
    )
    writer = to_truncate.select(
        "snapshot_time", lit(",".join(ARCHIVE_ROW_SCHEMA.names))
    ).write.partitionBy("snapshot_time")
    writer.mode("overwrite").options(partitionOverwriteMode="dynamic", sep="\t").csv(
        folder
    )


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the state vectors of all exported snapshots."""
    if not Folder(spark, folder).exists():
        return create_empty_df(spark, ARCHIVE_ROW_SCHEMA)
    schema_ddl = ", ".join(
        f"{field.name} {'string' if field.name == 'sensors' else field.dataType.simpleString()}"
        for field in ARCHIVE_ROW_SCHEMA
    )
    small_file_settings = {
        # By default Spark would start one listing task per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # The default adds 4 MB to each file's size, so a task gets only a few files. `coalesce` would cost
        # memory: a task keeps a parser for each of its splits until it finishes.
        "spark.sql.files.openCostInBytes": "128k",
    }
    reader = (
        clone_session(spark, small_file_settings)
        .read.schema(schema_ddl)
        .option("recursiveFileLookup", True)
    )
    # Spark also reads any string equal to nullValue as null, so use a sentinel that can't occur in the data.
    rows = reader.options(
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        **_CSV_WRITE_OPTIONS,
        **_CSV_PARSER_OPTIONS,
    ).csv(folder)
    states = rows.withColumn(
        "sensors", from_json("sensors", ARCHIVE_ROW_SCHEMA["sensors"].dataType)
    )
    # A union inherits the session of its left side, which binds the result to the caller's session.
    return create_empty_df(spark, ARCHIVE_ROW_SCHEMA).union(states)
