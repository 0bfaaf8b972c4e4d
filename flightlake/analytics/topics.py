"""Kafka topic diagnostics: partition statistics, late records and message contents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from flightlake.functions import json
from flightlake.functions.clock import (
    ALLOWED_LATENESS,
    WINDOW,
    millis_between,
    period_start,
    plus_seconds,
)
from flightlake.functions.columns import any_of
from flightlake.functions.display import received_line, send_line
from flightlake.functions.text import try_decode_utf8
from flightlake.operators.timeline import OFFSET_BITS, Timeline, max_before
from flightlake.records.shapes import shape_fields, with_shape
from flightlake.records.states import has_key, with_message_fields
from flightlake.schema import RECORD_ID, STATE_FIELDS, STATE_KEY

MAX_LISTED_PARTITIONS = 128

# Candidate watermark delays to compare, in seconds.
WATERMARK_DELAYS = (0, 10, 30, 60, 120, 300, 600, 1800)


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Summarize each partition's offset range, missing offsets, volume and share of all records."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    record_count = count("*")
    summary = records.groupBy("msg_partition").agg(
        record_count.alias("records"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - record_count + 1).alias("missing_offsets"),
        count("msg_key").alias("keyed_records"),
        coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
    )
    return summary.withColumn(
        "record_share", col("records") / records.select(record_count).scalar()
    )


def filter_by_time_range(
    records: DataFrame,
    start: datetime,
    end: datetime,
    max_listed: int = MAX_LISTED_PARTITIONS,
) -> DataFrame:
    """Return the records a consumer would read by seeking each partition to `start` and stopping at `end`.

    As in Kafka, a timestamp resolves to the first offset at or after it. The offset ranges are applied as a
    pushdown filter, or as a join if there are more than `max_listed`.
    """
    offset = col("msg_offset")

    def offset_for_time(timestamp: datetime) -> Column:
        return F.min(when(col("msg_time") >= lit(timestamp), offset))

    offset_ranges = (
        records.groupBy("msg_partition")
        .agg(
            offset_for_time(start).alias("first"),
            coalesce(offset_for_time(end) - 1, F.max(offset)).alias("last"),
        )
        .filter(col("first") <= col("last"))
    )
    range_rows = offset_ranges.take(max_listed + 1)
    if len(range_rows) > max_listed:
        joined = records.join(offset_ranges, "msg_partition")
        return joined.filter(offset.between(col("first"), col("last"))).select(
            *records.columns
        )
    return records.filter(
        any_of(
            [
                (col("msg_partition") == partition) & offset.between(first, last)
                for partition, first, last in range_rows
            ]
        )
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode record keys and values as text for display, returning null for invalid UTF-8."""
    key = try_decode_utf8("msg_key").alias("key_text")
    value = try_decode_utf8("msg_value").alias("value_text")
    return records.select("topic", *RECORD_ID, "msg_time", key, value)


def late_records(
    records: DataFrame, watermark_delay: int = ALLOWED_LATENESS
) -> DataFrame:
    """Return records over `watermark_delay` seconds behind their partition's prior max time, flagging closed windows."""
    return (
        _with_prior_max_timestamp(records)
        .filter(_is_late(watermark_delay))
        .select(
            *RECORD_ID,
            "msg_time",
            "newest_before",
            millis_between("msg_time", "newest_before").alias("lag_ms"),
            _is_window_closed(watermark_delay).alias("window_closed"),
        )
    )


def evaluate_watermark_delays(
    records: DataFrame, watermark_delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """For each watermark delay, count the records that would be late and those whose window would have closed."""
    delay_stats = (
        struct(
            lit(delay).alias("allowance_seconds"),
            count("*").alias("records"),
            count_if(_is_late(delay)).alias("late_records"),
            count_if(_is_window_closed(delay)).alias("lost_records"),
        )
        for delay in watermark_delays
    )
    return (
        _with_prior_max_timestamp(records)
        .agg(array(*delay_stats).alias("outcomes"))
        .select(inline("outcomes"))
    )


def profile_message_schemas(records: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: count, first and last seen, and whether the schema declares the key.

    There are few distinct message schemas, so messages are counted per schema before the keys are exploded.
    """
    schema_counts = (
        with_shape(records, "msg_value")
        .groupBy("keys", "types")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
    )
    return (
        schema_counts.select(shape_fields(), "messages", "first", "last")
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(*STATE_FIELDS))
    )


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find state keys that were sent more than once and count their distinct payloads.

    Payloads are compared by SHA-256 digest to avoid shuffling the full messages.
    """
    return (
        with_message_fields(records, *STATE_KEY)
        .filter(has_key())
        .groupBy(*STATE_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct(unhex(sha2("msg_value", 256))).alias("variants"),
            size(collect_set("msg_partition")).cast("bigint").alias("partitions_seen"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )
        .filter(col("copies") > 1)
    )


def format_log_lines(records: DataFrame) -> DataFrame:
    """Format the producer and consumer log lines for each message that is a JSON object."""
    json_objects = with_message_fields(records, "icao24", "callsign").filter(
        col("json_kind") == json.OBJECT
    )
    return json_objects.select(
        *RECORD_ID,
        send_line("callsign", "icao24").alias("send_line"),
        received_line("callsign", "icao24").alias("received_line"),
    )


def _with_prior_max_timestamp(records: DataFrame) -> DataFrame:
    """Return each record's ID and timestamp, with the maximum timestamp at earlier offsets in its partition."""
    timeline = Timeline(["msg_partition"], "msg_offset", OFFSET_BITS)
    return timeline.scan(
        records.select(*RECORD_ID, "msg_time"),
        newest_before=max_before(col("msg_time")),
    )


def _is_late(watermark_delay: int) -> Column:
    return col("msg_time") < plus_seconds("newest_before", -watermark_delay)


def _is_window_closed(watermark_delay: int) -> Column:
    return plus_seconds("newest_before", -watermark_delay) >= plus_seconds(
        period_start("msg_time", WINDOW), WINDOW
    )
