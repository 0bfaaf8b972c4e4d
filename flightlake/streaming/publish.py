"""Streaming jobs that publish to a topic or display one on the map or console."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, to_json, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from flightlake.analytics.topics import decode_records
from flightlake.functions.clock import HOUR, period_start
from flightlake.functions.geo import WIDE_BOX, BoundingBox
from flightlake.jobs.snapshots import collect
from flightlake.records.markers import (
    REFRESH_SECONDS,
    feature_fields,
    map_messages,
    markers,
)
from flightlake.records.states import to_json_messages
from flightlake.schema import TOPIC_RECORD_SCHEMA
from flightlake.sinks.geojson import GeoJsonSink
from flightlake.sources.tables import create_empty_df
from flightlake.sources.topics import Topic
from flightlake.streaming.ingest import ValidatingJob
from flightlake.streaming.job import AppendJob, StreamJob, foreach_batch


class Collector(StreamJob):
    """Publishes state vectors inside `box` as API responses arrive, optionally limited to `first` per response."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        box: BoundingBox = WIDE_BOX,
        first: int | None = None,
    ):
        super().__init__(spark, folder)
        self.topic = topic
        self.box = box
        self.first = first

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        return foreach_batch(responses, self._publish)

    def read(self) -> DataFrame:
        return self.topic.read()

    def _publish(self, responses: DataFrame, batch: str) -> None:
        self.counts.update(collect(responses, self.topic, batch, self.box, self.first))


class ProcessedPublisher(ValidatingJob):
    """Publishes every valid message, cleaned and with all 17 JSON fields, to the processed topic."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self.topic = topic

    def store(self, flights: DataFrame, batch: str) -> None:
        self.topic.publish(to_json_messages(flights), batch)

    def read(self) -> DataFrame:
        return self.topic.read()


class MapPublisher(StreamJob):
    """Publishes a compact record to the map topic for every raw message that can be plotted."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self.topic = topic

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return foreach_batch(map_messages(records), self.topic.publish)

    def read(self) -> DataFrame:
        return self.topic.read()


class LiveMap(AppendJob):
    """Stores live map markers partitioned by hour and reports the flight count of each micro-batch."""

    columns = (
        "msg_partition int, msg_offset bigint, refresh_start timestamp, lat double, lon double, speed double, "
        "alt double, callsign string, color string, popup string, refresh_hour bigint"
    )
    partition_by = ("refresh_hour",)

    def __init__(self, spark: SparkSession, folder: str, keep_zero: bool = False):
        super().__init__(spark, folder)
        self.keep_zero = keep_zero

    def rows(self, records: DataFrame) -> DataFrame:
        markers_df = markers(records, self.keep_zero).observe(
            "markers", count("*").alias("flights_found")
        )
        return markers_df.withColumn(
            "refresh_hour", unix_seconds(period_start("refresh_start", HOUR))
        )

    def read(self) -> DataFrame:
        return super().read().drop("refresh_hour")

    def refresh(self, timestamp: datetime) -> DataFrame:
        """Return the markers for the refresh interval containing `timestamp`, reading only that hour's partition."""
        in_hour = col("refresh_hour") == unix_seconds(
            period_start(lit(timestamp), HOUR)
        )
        in_refresh = col("refresh_start") == period_start(
            lit(timestamp), REFRESH_SECONDS
        )
        return super().read().filter(in_hour & in_refresh).drop("refresh_hour")


class MapFiles(StreamJob):
    """Maintains one GeoJSON file per live map refresh interval and reports the flight count of each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, keep_zero: bool = False):
        super().__init__(spark, folder)
        self.keep_zero = keep_zero
        self.files = GeoJsonSink(spark, folder)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        markers_df = markers(records, self.keep_zero).observe(
            "markers", count("*").alias("flights_found")
        )
        features = markers_df.select(
            "refresh_start", to_json(struct(*feature_fields())).alias("feature")
        )
        return foreach_batch(features, lambda batch_df, _: self.files.add(batch_df))

    def read(self) -> DataFrame:
        return self.files.read()


class TopicConsole(StreamJob):
    """Prints each micro-batch's decoded records and their metadata. Only the checkpoint is persisted."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            decode_records(records)
            .writeStream.format("console")
            .option("truncate", False)
        )

    def read(self) -> DataFrame:
        return create_empty_df(self.spark, TOPIC_RECORD_SCHEMA)
