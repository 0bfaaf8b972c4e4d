"""Incremental ingestion of API responses landed as plain JSON files."""

import logging
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StringType, TimestampType

from flightlake.functions.clock import is_valid_epoch
from flightlake.records.snapshots import (
    is_valid_snapshot,
    parse_responses,
    explode_snapshot_states,
)
from flightlake.schema import API_RESPONSE_SCHEMA, ARCHIVE_ROW_SCHEMA, build_struct_type
from flightlake.sinks.tables import AppendTable
from flightlake.sources.landed import stream_responses
from flightlake.storage import cached
from flightlake.streaming.job import StreamJob, foreach_batch

log = logging.getLogger(__name__)


class ResponseArchiver(StreamJob):
    """Loads each file once into the `responses` table, and its state vectors into the Parquet `archive`.

    The collector and the CSV export read `responses`; the batch analysis reads `archive`. The checkpoint tracks
    which files have been loaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        response_schema = build_struct_type(
            API_RESPONSE_SCHEMA,
            file_path=StringType(),
            usable=BooleanType(),
            fetch_time=TimestampType(),
        )
        self.responses = AppendTable(spark, f"{folder}/responses", response_schema)
        self.archive = AppendTable(
            spark,
            f"{folder}/archive",
            build_struct_type(ARCHIVE_ROW_SCHEMA, file_path=StringType()),
        )

    def load(self, pattern: str) -> Self:
        """Load the files matching `pattern`, skipping those loaded by earlier runs."""
        return self.drain(stream_responses(self.spark, pattern))

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        is_valid = is_valid_snapshot() & is_valid_epoch("time")
        parsed_df = parse_responses(
            responses.withColumn("text", col("body"))
        ).withColumnRenamed("text", "body")
        derived_cols = {
            "usable": is_valid,
            "fetch_time": timestamp_seconds(when(is_valid, col("time"))),
        }
        return foreach_batch(parsed_df.withColumns(derived_cols), self.store)

    def store(self, responses: DataFrame, batch: str) -> None:
        state_count = array_size(
            F.filter("states", lambda state: array_size(state) > 0)
        )
        with cached(responses):
            self.archive.append(
                explode_snapshot_states(responses.filter("usable").drop("body")), batch
            )
            self.responses.append(responses, batch)
            counts = responses.agg(
                count_if(~col("usable")).alias("unusable"),
                coalesce(F.sum(when(col("usable"), state_count)), lit(0)).alias(
                    "states"
                ),
            ).first()
        log.info(
            "received %d states; %d files were unusable", counts.states, counts.unusable
        )
        self.counts.update(counts.asDict())

    def read(self) -> DataFrame:
        """Return one row per loaded file, with its archived row count."""
        archived_counts = (
            self.archive.read()
            .groupBy("file_path")
            .agg(count("*").alias("archived_states"))
        )
        files = (
            self.responses.read()
            .join(archived_counts, "file_path", "left")
            .fillna(0, ["archived_states"])
        )
        return files.select(
            "snapshot_id", "body", "usable", "fetch_time", "archived_states"
        )
