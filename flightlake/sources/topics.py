"""A common interface for message topics backed by Kafka or a directory of Parquet files.

Both return records with `schema.TOPIC_RECORD_SCHEMA`, so jobs are independent of the backend.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Literal
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_trunc,
    lit,
    posexplode,
    unix_micros,
)
from pyspark.sql.types import DataType

from flightlake.schema import TOPIC_RECORD_SCHEMA, build_struct_type
from flightlake.sinks.tables import AppendTable
from flightlake.sources.tables import BATCH_BYTES, stream_parquet
from flightlake.storage import Folder

StartingOffsets = Literal["earliest", "latest"]

# Estimated compressed record size. Files are read whole, so FolderTopic converts its batch size to bytes.
BYTES_PER_RECORD = 50


class Topic(ABC):
    """A log of records that supports batch reads, streaming reads and publishing."""

    spark: SparkSession
    name: str

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    @abstractmethod
    def stream(
        self,
        starting_offsets: StartingOffsets = "earliest",
        batch_size: int | None = None,
        bookmark: str | None = None,
    ) -> DataFrame:
        """Stream the topic in micro-batches of about `batch_size` records.

        `starting_offsets` applies only to a job's first run; later runs resume from the checkpoint. `bookmark`
        is a job-specific directory where the topic may persist the offsets that "latest" resolved to.
        """

    @abstractmethod
    def publish(self, messages_df: DataFrame, batch: str) -> bool:
        """Publish a batch of messages, or return False if the batch is known to be published already."""

    def send(self, values: Sequence[str]) -> None:
        """Publish a few strings as keyless messages, for manually testing a pipeline."""
        indexed_df = self.spark.range(1).select(posexplode(lit(list(values))))
        messages_df = indexed_df.select(
            lit(0).alias("msg_partition"),
            (unix_micros(current_timestamp()) + col("pos")).alias("msg_offset"),
            lit(None).cast("binary").alias("msg_key"),
            col("col").cast("binary").alias("msg_value"),
            date_trunc("millisecond", current_timestamp()).alias("msg_time"),
        )
        self.publish(messages_df, uuid.uuid4().hex)


class KafkaTopic(Topic):
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        self.servers = bootstrap_servers
        self.name = name

    def source_options(
        self,
        starting_offsets: StartingOffsets = "earliest",
        batch_size: int | None = None,
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # Allow a skewed Kafka partition to be split across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return options

    @staticmethod
    def as_records(kafka_df: DataFrame) -> DataFrame:
        records_df = kafka_df.select(
            "topic", "partition", "offset", "key", "value", "timestamp"
        )
        return records_df.toDF(*TOPIC_RECORD_SCHEMA.names)

    def read(self) -> DataFrame:
        return self.as_records(
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )

    def stream(
        self,
        starting_offsets: StartingOffsets = "earliest",
        batch_size: int | None = None,
        bookmark: str | None = None,
    ) -> DataFrame:
        options = self.source_options(starting_offsets, batch_size)
        return self.as_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages_df: DataFrame, batch: str) -> bool:
        writer = messages_df.selectExpr(
            "msg_key AS key", "msg_value AS value"
        ).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()
        return True


class FolderTopic(Topic):
    """A topic backed by a Parquet file or directory. Republishing a batch is a no-op.

    `headers` declares extra columns that published messages carry and that are stored with them.
    """

    def __init__(self, spark: SparkSession, path: str, **headers: DataType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2].removesuffix(".parquet")
        self._table = AppendTable(
            spark, self.path, build_struct_type(TOPIC_RECORD_SCHEMA, **headers)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(
        self,
        starting_offsets: StartingOffsets = "earliest",
        batch_size: int | None = None,
        bookmark: str | None = None,
    ) -> DataFrame:
        folder = Folder(self.spark, self.path)
        if not folder.exists():
            folder.create()
        batch_bytes = batch_size * BYTES_PER_RECORD if batch_size else BATCH_BYTES
        records_df = stream_parquet(
            self.spark, self.path, TOPIC_RECORD_SCHEMA, batch_bytes
        )
        return (
            records_df
            if starting_offsets == "earliest"
            else self._after_bookmark(records_df, bookmark)
        )

    def publish(self, messages_df: DataFrame, batch: str) -> bool:
        return self._table.append(
            messages_df.withColumn("topic", lit(self.name)), batch
        )

    def _after_bookmark(self, records_df: DataFrame, bookmark: str | None) -> DataFrame:
        """Return the records after each partition's end offset as of the job's first run."""
        if bookmark is None:
            raise ValueError(
                "starting a folder topic at its latest offsets needs a bookmark folder"
            )
        end_offsets_df = (
            self.read()
            .groupBy("msg_partition")
            .agg(F.max("msg_offset").alias("end_offset"))
        )
        bookmark_table = AppendTable(self.spark, bookmark, end_offsets_df.schema)
        bookmark_table.append(end_offsets_df, "first-run")
        return (
            records_df.join(bookmark_table.read(), "msg_partition", "left")
            .filter(
                col("end_offset").isNull() | (col("msg_offset") > col("end_offset"))
            )
            .select(*TOPIC_RECORD_SCHEMA.names)
        )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a KafkaTopic for `kafka://host:port[,host:port]/name`, or a FolderTopic for any other path."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.strip("/"))
    return FolderTopic(spark, uri)
