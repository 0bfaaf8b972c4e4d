"""Jobs that emit only the first record of each burst: emergency alerts and resend suppression."""

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when, window
from pyspark.sql.streaming import DataStreamWriter

from flightlake.functions import json
from flightlake.functions.clock import ALLOWED_LATENESS, MINUTE, plus_seconds
from flightlake.records.states import (
    EMERGENCY_SESSION_GAP,
    EMERGENCY_SQUAWKS,
    has_key,
    is_emergency,
    with_message_fields,
)
from flightlake.schema import ARRIVAL_ORDER, STATE_KEY
from flightlake.sinks.tables import AppendTable
from flightlake.streaming.job import StreamJob, foreach_update

RESEND_WINDOW_SECONDS = MINUTE


def detect_burst_starts(
    records_df: DataFrame, key_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return the records of a watermarked stream whose key was inactive for more than `gap_seconds`.

    Event time is split into periods of that length. Only a period's first record can start a burst. It is
    suppressed if the previous period's last record is within the gap, or if the burst was already reported
    because records from the next period arrived first. The state is therefore four values per key and period,
    partially aggregated by tasks and evicted by the watermark. The result is intended for update mode, and
    emits each record only in the micro-batch in which it arrived.
    """
    value_cols = [
        name for name in records_df.columns if name not in (*key_cols, *ARRIVAL_ORDER)
    ]
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_time = current_timestamp()
    sliding_window = window(
        "msg_time", f"{3 * gap_seconds} seconds", f"{gap_seconds} seconds"
    )
    windowed_df = records_df.select("*", batch_time.alias("batch"), sliding_window)
    event_time = col("msg_time")
    in_prev_period = event_time < plus_seconds("window.start", gap_seconds)
    in_next_period = event_time >= plus_seconds("window.start", 2 * gap_seconds)
    periods_df = windowed_df.groupBy("window", *key_cols).agg(
        F.max(when(in_prev_period, event_time)).alias("last_before"),
        F.min(
            when(
                ~in_prev_period & ~in_next_period,
                struct("batch", *ARRIVAL_ORDER, *value_cols),
            )
        ).alias("first"),
        F.min(when(in_next_period, event_time)).alias("first_after"),
        F.min(when(in_next_period, col("batch"))).alias("batch_after"),
    )
    first_event_time = col("first.msg_time")
    continues_burst = first_event_time <= plus_seconds("last_before", gap_seconds)
    already_reported = (col("batch_after") < batch_time) & (
        col("first_after") <= plus_seconds(first_event_time, gap_seconds)
    )
    burst_starts_df = periods_df.filter(
        (col("first.batch") == batch_time)
        & ~(continues_burst | already_reported).eqNullSafe(True)
    )
    return burst_starts_df.select(*key_cols, "first.*").drop("batch")


class _BurstJob(StreamJob):
    """Appends the first record of each burst to a table."""

    columns: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, lateness: int = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder, lateness)
        self.table = AppendTable(spark, f"{folder}/table", self.columns)

    def read(self) -> DataFrame:
        return self.table.read()

    def _append_starts(
        self, records_df: DataFrame, key_cols: Sequence[str], gap_seconds: int
    ) -> DataStreamWriter:
        return foreach_update(
            detect_burst_starts(records_df, key_cols, gap_seconds),
            self.table.append,
            self.table.has,
        )


class ResendFilter(_BurstJob):
    """Deduplicates keyed messages, dropping any whose key was sent within the preceding minute."""

    columns = "msg_partition int, msg_offset bigint, msg_time timestamp, icao24 string, time_position bigint"

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        keyed_df = with_message_fields(self.watermarked(records_df), *STATE_KEY).filter(
            has_key()
        )
        return self._append_starts(
            keyed_df.select(*ARRIVAL_ORDER, *STATE_KEY),
            STATE_KEY,
            RESEND_WINDOW_SECONDS,
        )


class EmergencyAlerts(_BurstJob):
    """Raises an alert when an aircraft sends an emergency code that it hasn't sent for ten minutes."""

    columns = "icao24 string, squawk string, msg_time timestamp, latitude double, longitude double"

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        fields = ("icao24", "squawk", "latitude", "longitude")
        candidates_df = records_df.filter(
            json.may_contain_string("msg_value", EMERGENCY_SQUAWKS)
        )
        messages_df = with_message_fields(
            self.watermarked(candidates_df), *fields
        ).select(*ARRIVAL_ORDER, *fields)
        emergencies_df = messages_df.filter(col("icao24").isNotNull() & is_emergency())
        return self._append_starts(
            emergencies_df, ("icao24", "squawk"), EMERGENCY_SESSION_GAP
        )

    def read(self) -> DataFrame:
        return super().read().withColumnRenamed("msg_time", "alert_time")
