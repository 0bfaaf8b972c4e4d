"""Streaming ingestion from the raw flights topic into storage."""

import logging
from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from flightlake.functions.aggregates import mean_of_totals, partial_totals
from flightlake.functions.clock import WINDOW, period_start, utc_day
from flightlake.operators.ranking import with_rank
from flightlake.records.states import (
    QUARANTINE_SCHEMA,
    filter_valid_records,
    validate_messages,
    filter_rejected_records,
)
from flightlake.schema import ARCHIVE_ROW_SCHEMA, ARRIVAL_ORDER
from flightlake.session import side_by_side
from flightlake.sinks.days import StreamingAnalyticTable
from flightlake.sinks.tables import AppendTable, TotalsTable
from flightlake.sinks.warehouse import ParquetWarehouse, Warehouse
from flightlake.storage import cached, materialize_and_count
from flightlake.streaming.job import AppendJob, StreamJob, foreach_batch

log = logging.getLogger(__name__)


class InvalidMessageError(ValueError):
    """Raised in strict mode for a message that the warehouse table would reject."""


class RawLanding(AppendJob):
    """Stores every record unmodified for later replay, partitioned by the UTC date of `msg_time`."""

    columns = (
        "topic string, msg_partition int, msg_offset bigint, msg_key binary, msg_value binary, msg_time timestamp, "
        "landing_day date"
    )
    partition_by = ("landing_day",)

    def rows(self, records: DataFrame) -> DataFrame:
        return records.withColumn("landing_day", utc_day("msg_time"))


class ValidatingJob(StreamJob):
    """Decodes each message once, quarantines rejected messages and passes the cleaned valid ones to `store`.

    In `strict` mode, a rejected message fails the job instead, before any of that batch is written.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        super().__init__(spark, folder)
        self.strict = strict
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    @abstractmethod
    def store(self, flights: DataFrame, batch: str) -> None:
        """Write the valid messages of a micro-batch. Implementations must be idempotent."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return foreach_batch(validate_messages(records), self._process)

    def _process(self, validated_df: DataFrame, batch: str) -> None:
        with cached(validated_df):
            # Populate the cache first, or each concurrent write would decode the batch separately.
            rejected_count = materialize_and_count(
                filter_rejected_records(validated_df)
            )
            if self.strict and rejected_count:
                row = (
                    filter_rejected_records(validated_df)
                    .select("msg_partition", "msg_offset", "reason")
                    .first()
                )
                raise InvalidMessageError(
                    f"{row.reason} at partition {row.msg_partition}, offset {row.msg_offset}"
                )
            side_by_side(
                self.spark,
                lambda: self.quarantine.append_any(
                    filter_rejected_records(validated_df), batch, rejected_count
                ),
                lambda: self.store(filter_valid_records(validated_df), batch),
            )


class Consumer(ValidatingJob):
    """Deduplicates valid messages by key, keeping the first, and appends them to the warehouse table.

    If set, `batch_size` caps the number of messages per append, regardless of the micro-batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        strict: bool = False,
        batch_size: int | None = None,
    ):
        super().__init__(spark, folder, strict)
        self.batch_size = batch_size
        self.warehouse = warehouse

    def writer(self, records: DataFrame) -> DataStreamWriter:
        self.warehouse.create()
        return super().writer(records)

    def store(self, flights: DataFrame, batch: str) -> None:
        if (
            self.batch_size is None
            or (message_count := flights.count()) <= self.batch_size
        ):
            self._save(flights)
            return
        with cached(
            with_rank(flights, "arrival", -unix_seconds("msg_time"), *ARRIVAL_ORDER)
        ) as ranked_df:
            for offset in range(0, message_count, self.batch_size):
                self._save(
                    ranked_df.filter(
                        col("arrival").between(offset + 1, offset + self.batch_size)
                    )
                )

    def read(self) -> DataFrame:
        return self.warehouse.read()

    def _save(self, flights: DataFrame) -> None:
        saved_count = self.warehouse.append_unseen(
            flights.withColumn("ingestion_time", current_timestamp()), ARRIVAL_ORDER
        )
        self.counts["saved"] += saved_count
        log.info("saved %d rows", saved_count)


class StreamingProcessor(Consumer):
    """Writes to three sinks: the analytic table, five-minute totals per country and the deduplicated warehouse table.

    Each sink is idempotent per batch, so a crash between writes is safe. The totals accumulate every
    batch, including arbitrarily late data, and need no watermark.
    """

    def __init__(
        self, spark: SparkSession, folder: str, warehouse: Warehouse | None = None
    ):
        super().__init__(
            spark,
            folder,
            warehouse or ParquetWarehouse(spark, f"{folder}/keyed", ARCHIVE_ROW_SCHEMA),
        )
        self.flights = StreamingAnalyticTable(spark, f"{folder}/flights_streaming")
        self.totals = TotalsTable(
            spark,
            f"{folder}/aggregates",
            "window_start timestamp, origin_country string",
        )

    def store(self, flights: DataFrame, batch: str) -> None:
        flights = flights.withColumn("fetch_time", col("msg_time"))
        side_by_side(
            self.spark,
            partial(super().store, flights, batch),
            lambda: self.flights.append(flights, batch),
            lambda: self.totals.upsert(
                _group_by_window(flights).agg(*partial_totals()), batch
            ),
        )

    def read(self) -> DataFrame:
        return self.flights.read()

    def window_stats(self) -> DataFrame:
        """Return message count and average velocity per five-minute window and country from the stored totals."""
        flight_count = col("total_flights").alias("flight_count")
        return self.totals.read().select(
            *self.totals.key, flight_count, mean_of_totals()
        )

    def compare_outputs(self) -> DataFrame:
        """Compare the three sinks per window and country. The warehouse table must include `fetch_time`."""
        streamed_counts = _group_by_window(self.flights.read()).agg(
            count("*").alias("streamed_rows")
        )
        warehouse_counts = _group_by_window(self.warehouse.read()).agg(
            count("*").alias("keyed_rows")
        )
        count_cols = ("streamed_rows", "keyed_rows", "flight_count")
        return (
            streamed_counts.unionByName(warehouse_counts, allowMissingColumns=True)
            .unionByName(self.window_stats(), allowMissingColumns=True)
            .groupBy(*self.totals.key)
            .agg(
                *(F.sum(name).alias(name) for name in count_cols),
                F.max("avg_velocity").alias("avg_velocity"),
            )
            .fillna(0, list(count_cols))
        )


def _group_by_window(flights: DataFrame) -> GroupedData:
    return flights.groupBy(
        period_start("fetch_time", WINDOW).alias("window_start"), "origin_country"
    )
