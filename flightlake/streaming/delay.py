"""End-to-end latency from a raw message to its row in the processed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from flightlake.functions.clock import (
    ALLOWED_LATENESS,
    MINUTE,
    millis_between,
    plus_seconds,
)
from flightlake.operators.timeline import Timeline, running_min
from flightlake.records.changes import PROCESSED_FLIGHTS, validate_change_events
from flightlake.records.states import has_key, with_message_fields
from flightlake.schema import ARRIVAL_ORDER, RECORD_ID, STATE_KEY
from flightlake.sinks.tables import UpsertTable
from flightlake.storage import cached
from flightlake.streaming.job import StreamJob, foreach_batch

# A create event matches a message only if it follows within this many seconds.
MAX_DELAY_SECONDS = 10 * MINUTE

_MESSAGE_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_time timestamp, icao24 string, time_position bigint, "
    "processed_time timestamp"
)

# Descending time order, in buckets of about one second to spread a hot key across tasks.
_REVERSE_TIMELINE = Timeline(STATE_KEY, "age", slice_bits=20)


class ProcessingDelay(StreamJob):
    """Tracks when each keyed raw message's row was first created in the processed table.

    A stream-stream join would pair every duplicate of a key with every create event for that key, and
    would delay the output of unmatched messages. Instead, each micro-batch is unioned with the pending
    records and ordered by time, and each message is matched to the next create event.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: int = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder, lateness)
        self.messages = UpsertTable(
            spark, f"{folder}/table", _MESSAGE_SCHEMA, RECORD_ID
        )
        self.waiting = UpsertTable(
            spark,
            f"{folder}/waiting",
            f"{_MESSAGE_SCHEMA}, is_create boolean",
            ("is_create", *RECORD_ID),
        )

    def writer(
        self, raw_records: DataFrame, cdc_records: DataFrame
    ) -> DataStreamWriter:
        messages = with_message_fields(raw_records, *STATE_KEY).withColumn(
            "is_create", lit(False)
        )
        events = validate_change_events(cdc_records, PROCESSED_FLIGHTS.only())
        creates = events.filter(col("op") == "c").withColumn("is_create", lit(True))
        columns = (*ARRIVAL_ORDER, *STATE_KEY, "is_create")
        return foreach_batch(
            messages.select(*columns).union(creates.select(*columns)).filter(has_key()),
            self.store,
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        # Pending records are written last, so their commit marks the whole batch as complete.
        if self.waiting.has(batch):
            return
        records = batch_df.withColumn("is_new", lit(True)).unionByName(
            self.waiting.read(), allowMissingColumns=True
        )
        with cached(records), cached(_update_processed_time(records)) as updated_df:
            self.messages.upsert(
                updated_df.filter(~col("is_create") & col("changed")), batch
            )
            self.waiting.replace(self._still_open(updated_df), batch)

    def read(self) -> DataFrame:
        return self.messages.read().withColumn(
            "delay_ms", millis_between("msg_time", "processed_time")
        )

    def _still_open(self, records: DataFrame) -> DataFrame:
        """Return the records for which future input on the other topic could yield a new or earlier match."""
        is_create = col("is_create")
        msg_time = col("msg_time")
        max_times = dict(
            records.groupBy(is_create).agg(unix_micros(F.max(msg_time))).collect()
        )
        other_max_time = timestamp_micros(
            when(is_create, max_times.get(False, 0)).otherwise(max_times.get(True, 0))
        )
        deadline = coalesce("processed_time", plus_seconds(msg_time, MAX_DELAY_SECONDS))
        return records.filter(
            when(is_create, msg_time).otherwise(deadline)
            >= plus_seconds(other_max_time, -self.lateness)
        )


def _update_processed_time(records: DataFrame) -> DataFrame:
    """Update each record's `processed_time` and flag new or updated records in the `changed` column."""
    msg_time = col("msg_time")
    next_create = col("next_create")
    scanned_df = _REVERSE_TIMELINE.scan(
        records.withColumn("age", -unix_micros(msg_time)),
        next_create=running_min(when(col("is_create"), msg_time)),
    )
    earliest = least(
        "processed_time",
        when(next_create <= plus_seconds(msg_time, MAX_DELAY_SECONDS), next_create),
    )
    is_changed = col("is_new") | ~earliest.eqNullSafe(col("processed_time"))
    return scanned_df.withColumns({"changed": is_changed, "processed_time": earliest})
