"""Base classes for streaming jobs: storage layout, checkpointing, run modes and sink types."""

import itertools
import logging
import threading
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from flightlake.functions.clock import ALLOWED_LATENESS, plus_seconds
from flightlake.session import (
    PRUNABLE_TIMESTAMP_SETTINGS,
    SHUFFLE_PARTITIONS,
    session_settings,
)
from flightlake.sinks.tables import UpsertTable
from flightlake.sources.replay import Replay
from flightlake.sources.tables import read_parquet
from flightlake.storage import Folder, cached

log = logging.getLogger(__name__)

TRIGGER_SECONDS = 10

# No-data micro-batches are only useful for jobs that emit output as time advances. Other jobs evict
# expired state in their next batch.
NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per file rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

BatchHandler = Callable[[DataFrame, str], object]


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in `folder`.

    `lateness` is the allowed lateness in seconds, relative to the latest record, for jobs with
    time-based state. `counts` accumulates metrics across this instance's runs.
    """

    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self, spark: SparkSession, folder: str, lateness: int = ALLOWED_LATENESS
    ):
        self.spark = spark
        self.folder = folder
        self.lateness = lateness
        self.checkpoint = f"{folder}/checkpoint"
        self.counts: Counter[str] = Counter()
        self._stopping = threading.Event()
        self._in_time_order = False

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink, without a checkpoint location or trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output the job has written so far."""

    def drain(self, *streams: DataFrame) -> Self:
        """Process all available data, then stop."""
        self._follow(self._start(self.writer(*streams).trigger(availableNow=True)))
        return self

    def run(self, *streams: DataFrame, every: int = TRIGGER_SECONDS) -> Self:
        """Run with a trigger interval of `every` seconds until `stop` is called, then drain the available data."""
        writer = self.writer(*streams)
        self._follow(
            self._start(writer.trigger(processingTime=f"{every} seconds")),
            until=self._stopping.is_set,
        )
        self._stopping.clear()
        self._follow(self._start(writer.trigger(availableNow=True)))
        return self

    def stop(self) -> None:
        """Request a graceful shutdown of `run`. Safe to call from a signal handler or another thread."""
        self._stopping.set()

    def play(self, replay: Replay, stop_after: int | None = None) -> Self:
        """Process the remaining chunks of a replay, or at most `stop_after` of them.

        The query stops after each chunk and resumes from its checkpoint for the next, so it never
        reads a partial chunk, even on storage where directory renames are not atomic.
        """
        self._in_time_order = True
        writer = self.writer(*replay.streams).trigger(availableNow=True)
        self._in_time_order = False
        # Streaming queries don't coalesce small shuffle partitions, and each partition has its own state store.
        num_partitions = min(
            replay.useful_tasks, int(self.spark.conf.get(SHUFFLE_PARTITIONS))
        )
        for _ in itertools.islice(replay.deliveries(), stop_after):
            self._follow(self._start(writer, {SHUFFLE_PARTITIONS: str(num_partitions)}))
        return self

    def watermarked(
        self, stream: DataFrame, time_col: str = "msg_time", extra_millis: int = 0
    ) -> DataFrame:
        """Apply an event-time watermark on `time_col`.

        A single future-dated record would make all others late, so records further ahead of the wall clock than the
        allowed lateness are dropped and counted in the `ahead` metric. Replays skip this filter because they deliver
        such records last, when advancing the watermark is harmless.
        """
        if not self._in_time_order:
            is_future = col(time_col) > plus_seconds(
                current_timestamp(), max(self.lateness, ALLOWED_LATENESS)
            )
            flagged_df = stream.withColumn("ahead", is_future).observe(
                "clock", count_if("ahead").alias("ahead")
            )
            stream = flagged_df.filter(~col("ahead")).drop("ahead")
        return stream.withWatermark(
            time_col, f"{self.lateness * 1000 + extra_millis} milliseconds"
        )

    def _start(
        self, writer: DataStreamWriter, extra_settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        settings = {
            **PRUNABLE_TIMESTAMP_SETTINGS,
            NO_DATA_BATCHES_KEY: "false",
            **self.settings,
            **(extra_settings or {}),
        }
        if Folder(self.spark, self.checkpoint).is_local:
            settings |= _LOCAL_CHECKPOINT_CONF
        # A query copies the session configuration when it starts.
        with session_settings(self.spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def _follow(
        self, query: StreamingQuery, until: Callable[[], bool] = lambda: False
    ) -> None:
        """Report batch progress until the query terminates or `until()` is true. Always stop the query on exit."""
        last_reported_id, is_done = -1, False
        try:
            while not is_done:
                is_done = query.awaitTermination(1) or until()
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_reported_id
                        and "addBatch" in progress.durationMs
                    ):
                        last_reported_id = progress.batchId
                        self._report(progress)
        finally:
            query.stop()

    def _report(self, progress: StreamingQueryProgress) -> None:
        counts = Counter(read=progress.numInputRows)
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            counts["late_groups"] = dropped_count
        for metrics in progress.observedMetrics.values():
            counts.update(metrics.asDict())
        log.info(
            "%s batch %d: %s", type(self).__name__, progress.batchId, dict(+counts)
        )
        self.counts.update(counts)


class AppendJob(StreamJob):
    """An append-only job. Spark's file sink writes each row exactly once."""

    columns: ClassVar[str]
    partition_by: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def rows(self, stream: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        df = self.rows(stream).select(*StructType.fromDDL(self.columns).names)
        return (
            df.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", f"{self.folder}/table")
        )

    def read(self) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/table", StructType.fromDDL(self.columns)
        )


class UpsertJob(StreamJob):
    """A streaming aggregation that upserts the groups updated by each micro-batch."""

    columns: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    def __init__(
        self, spark: SparkSession, folder: str, lateness: int = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder, lateness)
        self.table = UpsertTable(spark, f"{folder}/table", self.columns, self.key)

    @abstractmethod
    def groups(self, stream: DataFrame) -> DataFrame:
        """Return the aggregated stream."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_update(self.groups(stream), self.store, self.table.has)

    def store(self, updates: DataFrame, batch: str) -> None:
        self.table.upsert(updates, batch)

    def read(self) -> DataFrame:
        return self.table.read()


class RollupJob(UpsertJob):
    """A windowed aggregation rolled up from the partial aggregates returned by `groups`.

    Each micro-batch upserts its updated partials, then recomputes the affected windows.
    Partials and windows both have a `window_start`; a window starts at most `reach` seconds before its partials.
    """

    part_columns: ClassVar[str]
    part_key: ClassVar[tuple[str, ...]]
    reach: ClassVar[int] = 0

    def __init__(
        self, spark: SparkSession, folder: str, lateness: int = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder, lateness)
        self.parts = UpsertTable(
            spark, f"{folder}/parts", self.part_columns, self.part_key
        )

    @abstractmethod
    def roll_up(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into per-window results."""

    def store(self, updates: DataFrame, batch: str) -> None:
        with cached(updates):
            self.parts.upsert(updates, batch)
            (min_window_start,) = updates.agg(
                unix_seconds(F.min("window_start")) - self.reach
            ).first()
        is_affected = col("window_start") >= timestamp_seconds(lit(min_window_start))
        self.table.upsert(
            self.roll_up(self.parts.read().filter(is_affected)).filter(is_affected),
            batch,
        )


def foreach_batch(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Call `handler` with the DataFrame and unique identifier of each micro-batch.

    The identifier is stable across retries. It includes the checkpoint's query ID, because
    Spark's batch IDs restart at 0 with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def foreach_update(
    agg_df: DataFrame, handler: BatchHandler, is_committed: Callable[[str], bool]
) -> DataStreamWriter:
    """Call `handler` with the groups updated by each uncommitted micro-batch of a streaming aggregation."""

    def process_batch(updates: DataFrame, batch: str) -> None:
        if is_committed(batch):
            # Spark commits state while computing the rows, so a retried batch must still be evaluated.
            updates.write.format("noop").mode("append").save()
        else:
            handler(updates, batch)

    return foreach_batch(agg_df, process_batch).outputMode("update")
