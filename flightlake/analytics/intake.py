"""Ingestion metrics for the raw topic: message outcomes and rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    from_json,
    lit,
    when,
)

from flightlake.functions.clock import HOUR, period_start
from flightlake.records.states import (
    SKIPPED,
    validate_messages,
    clean_states,
    has_key,
    limit_violations_by_field,
    with_message_fields,
    filter_rejected_records,
)
from flightlake.schema import STATE_FIELDS, STATE_KEY, MAX_TEXT_LENGTHS


def count_ingest_outcomes(records: DataFrame) -> DataFrame:
    """Count received, skipped, quarantined, duplicate and saved messages per UTC hour.

    A key counts as saved in the first hour with a valid message for it, so the window input is one row per
    key and hour. Invalid messages are grouped under a null key, with at most two rows per hour.
    """
    is_valid = col("reason").isNull()
    hourly_counts = (
        validate_messages(records)
        .groupBy(
            *(when(is_valid, col(name)).alias(name) for name in STATE_KEY),
            period_start("msg_time", HOUR).alias("hour_start"),
            (col("reason") == SKIPPED).alias("chatter"),
        )
        .count()
    )
    first_hour = F.min("hour_start").over(Window.partitionBy(*STATE_KEY))
    saved_count = count_if(has_key() & (col("hour_start") == col("first_hour")))

    def count_messages(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        hourly_counts.withColumn("first_hour", first_hour)
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("received"),
            count_messages(col("chatter")).alias("skipped"),
            count_messages(~col("chatter")).alias("quarantined"),
            (count_messages(has_key()) - saved_count).alias("duplicates"),
            saved_count.alias("saved"),
        )
    )


def count_rejections_by_field(records: DataFrame) -> DataFrame:
    """Count rejected messages per reason and field, with first and last seen timestamps.

    A message counts once for each field that triggered its rejection reason. Malformed messages have a null field.
    """
    reason = col("reason")
    violations = limit_violations_by_field()
    raw_fields = from_json(
        col("msg_value").cast("string"),
        ", ".join(f"{name} string" for name in STATE_FIELDS),
    )
    mistyped_fields = _get_matching_names(
        {
            name: expr(f"{name} IS NULL AND as_sent.{name} IS NOT NULL")
            for name in STATE_FIELDS
        }
    )
    invalid_fields = (
        when(reason == "bad_type", col("mistyped"))
        .when(
            reason == "missing_key",
            _get_matching_names({name: col(name).isNull() for name in STATE_KEY}),
        )
        .when(
            reason == "too_long",
            _get_matching_names({name: violations[name] for name in MAX_TEXT_LENGTHS}),
        )
        .when(reason == "out_of_range", lit(["position_source"]))
    )
    # Cleaning masks type errors in on_ground, so re-parse the small set of rejected messages.
    quarantined = filter_rejected_records(validate_messages(records)).select(
        "msg_time", "reason", "msg_value"
    )
    raw_states = with_message_fields(
        quarantined, *STATE_FIELDS, quoted_numbers=True
    ).withColumn("as_sent", raw_fields)
    return (
        clean_states(raw_states.withColumn("mistyped", mistyped_fields))
        .withColumn("field_name", explode_outer(invalid_fields))
        .groupBy("reason", "field_name")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def _get_matching_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
