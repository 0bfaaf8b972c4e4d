"""Data quality and pipeline health checks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType

from flightlake.functions.clock import MINUTE, utc_day
from flightlake.functions.numbers import finite
from flightlake.operators.timeline import Timeline, running_sum
from flightlake.records.snapshots import is_successful_response, parse_responses
from flightlake.records.states import has_key
from flightlake.schema import STATE_SCHEMA, STATE_KEY

DELAY_PERCENTILES = (50, 95, 99)
COMPARED_READINGS = ("latitude", "longitude", "baro_altitude", "velocity")


def profile_columns(states: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, value range and maximum length of each state field.

    Fields of the same data type are aggregated together, and each column is read only once.
    """
    dtypes = dict.fromkeys(field.dataType for field in STATE_SCHEMA)
    counts = (
        _count_values(
            states,
            [field.name for field in STATE_SCHEMA if field.dataType == dtype],
            dtype,
        )
        for dtype in dtypes
    )
    # Zero-count placeholder rows ensure that every field appears even when the table is empty.
    placeholders = states.sparkSession.range(
        len(STATE_SCHEMA), numPartitions=1
    ).selectExpr("int(id) AS place", "0L AS rows")
    value_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        counts,
        placeholders,
    )
    profile = value_counts.groupBy("place").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(when(col("is_null"), col("rows")).otherwise(0)).alias("null_rows"),
        count_if(~col("is_null")).alias("distinct_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max("length").alias("max_length"),
    )
    return profile.select(
        get(lit(STATE_SCHEMA.names), "place").alias("field_name"), *profile.columns[1:]
    )


def reconcile(archive: DataFrame, table: DataFrame) -> DataFrame:
    """Count each aircraft's archive-only keys, table-only keys, shared keys and shared keys with mismatched values.

    Unlike a full outer join, aggregating the union lets partial aggregation reduce skewed keys within each task.
    """
    columns = [*STATE_KEY, *COMPARED_READINGS]
    combined = archive.select(*columns, lit(True).alias("archived")).union(
        table.select(*columns, lit(False))
    )
    in_archive = col("archived")
    in_table = col("stored")
    readings = (
        combined.filter(has_key())
        .groupBy(*columns)
        .agg(
            bool_or(in_archive).alias("archived"), bool_or(~in_archive).alias("stored")
        )
    )
    key_status = readings.groupBy(*STATE_KEY).agg(
        bool_or(in_archive).alias("archived"),
        bool_or(in_table).alias("stored"),
        bool_or(in_archive & in_table).alias("agreeing"),
    )
    return key_status.groupBy("icao24").agg(
        count_if(~in_table).alias("archive_only"),
        count_if(~in_archive).alias("table_only"),
        count_if(in_archive & in_table).alias("in_both"),
        count_if(in_archive & in_table & ~col("agreeing")).alias("disagreeing"),
    )


def summarize_poll_health(responses: DataFrame) -> DataFrame:
    """Summarize API poll outcomes and the number of states received per UTC day."""
    state_count = coalesce(array_size("states"), lit(0))
    outcome = (
        when(~is_successful_response(), "failed")
        .when(col("time").isNull(), "unreadable")
        .when(state_count > 0, "with_states")
        .otherwise("without_states")
    )
    received_count = when(outcome == "with_states", state_count).otherwise(0)
    outcomes = ("failed", "unreadable", "with_states", "without_states")
    return (
        parse_responses(responses)
        .groupBy(utc_day("received_at").alias("poll_day"))
        .agg(
            count("*").alias("polls"),
            *(count_if(outcome == name).alias(name) for name in outcomes),
            F.sum(received_count).alias("states_received"),
            F.max(received_count).alias("largest_snapshot"),
        )
    )


def compute_ingest_delay(df: DataFrame) -> DataFrame:
    """Compute position ingestion delay statistics in seconds per UTC day, including exact percentiles.

    Percentiles are derived from a cumulative histogram to avoid sorting each day's rows.
    """
    delay = col("delay")
    histogram = (
        df.filter(col("ingestion_time").isNotNull() & (col("time_position") >= 0))
        .groupBy(
            utc_day("ingestion_time").alias("ingestion_day"),
            (unix_seconds("ingestion_time") - col("time_position")).alias("delay"),
        )
        .agg(count("*").alias("rows"))
    )
    daily_totals = histogram.groupBy("ingestion_day").agg(
        F.sum("rows").alias("stored_rows")
    )
    cumulative = Timeline(["ingestion_day"], "delay").scan(
        histogram, reached=running_sum(col("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("stored_rows") * percent, delay))

    return (
        cumulative.join(daily_totals, "ingestion_day")
        .groupBy("ingestion_day", "stored_rows")
        .agg(
            count_rows_where(delay > MINUTE).alias("over_one_minute"),
            count_rows_where(delay < 0).alias("from_future"),
            *(
                percentile(percent).alias(f"delay_p{percent}")
                for percent in DELAY_PERCENTILES
            ),
            F.max(delay).alias("delay_max"),
        )
    )


def _count_values(
    states: DataFrame, field_names: Sequence[str], dtype: DataType
) -> DataFrame:
    """Return one row per field and distinct value, with the field's schema index (`place`) and profiling metrics."""
    value = col("value")
    pairs = (
        struct(
            lit(STATE_SCHEMA.names.index(name)).alias("place"), col(name).alias("value")
        )
        for name in field_names
    )
    counts = (
        states.select(inline(array(*pairs)))
        .groupBy("place", value)
        .agg(count("*").alias("rows"))
    )
    metrics = {"is_null": value.isNull()}
    match dtype:
        case NumericType():
            metrics["number"] = finite(value.cast("double"))
        case StringType():
            metrics["length"] = length(value)
        case ArrayType():
            metrics["length"] = array_size(value)
    return counts.withColumns(metrics).drop("value")
