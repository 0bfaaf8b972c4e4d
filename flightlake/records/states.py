"""Clean state vectors and validate them against the warehouse table's constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, nullif, when
from pyspark.sql.types import StringType

from flightlake.functions import json
from flightlake.functions.clock import MINUTE
from flightlake.functions.columns import any_of
from flightlake.functions.text import parse_iso_timestamp, strip
from flightlake.schema import (
    ARRIVAL_ORDER,
    SMALLINT_RANGE,
    STATE_SCHEMA,
    STATE_FIELDS,
    MAX_TEXT_LENGTHS,
    build_struct_type,
    state_subschema,
)

# Reason code for non-object JSON, such as keep-alives. These messages are ignored, not treated as errors.
SKIPPED = "skipped"

# Transponder codes for hijacking, radio failure and general emergency. After a gap longer than
# EMERGENCY_SESSION_GAP seconds, the same code starts a new emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")
EMERGENCY_SESSION_GAP = 10 * MINUTE

QUARANTINE_SCHEMA = "msg_partition int, msg_offset bigint, msg_time timestamp, reason string, msg_value binary"


def clean_states(states: DataFrame) -> DataFrame:
    """Strip the callsign (empty becomes null, whitespace-only becomes '') and default on_ground to false."""
    return states.withColumns(
        {
            "callsign": strip(nullif("callsign", lit(""))),
            "on_ground": coalesce("on_ground", lit(False)),
        }
    )


def has_key() -> Column:
    """Whether both parts of the primary key are present."""
    return col("icao24").isNotNull() & col("time_position").isNotNull()


def is_airborne() -> Column:
    """Whether on_ground is false or missing."""
    return ~col("on_ground").eqNullSafe(True)


def is_emergency() -> Column:
    """Whether the squawk is exactly one of the emergency codes."""
    return col("squawk").isin(*EMERGENCY_SQUAWKS)


def limit_violations_by_field() -> dict[str, Column]:
    """Map each field with a warehouse length or range limit to whether a cleaned row violates it."""
    too_long = {name: length(name) > limit for name, limit in MAX_TEXT_LENGTHS.items()}
    return {
        **too_long,
        "position_source": ~col("position_source").between(*SMALLINT_RANGE),
    }


def first_constraint_violation() -> Column:
    """Return the reason code of the first warehouse constraint that a cleaned row violates, or null."""
    violations = limit_violations_by_field()
    return (
        when(~has_key(), "missing_key")
        .when(any_of([violations[name] for name in MAX_TEXT_LENGTHS]), "too_long")
        .when(violations["position_source"], "out_of_range")
    )


def with_message_fields(
    records: DataFrame, *field_names: str, quoted_numbers: bool = False
) -> DataFrame:
    """Add `json_kind` and the named state fields to topic records, without cleaning or validation."""
    return json.decode(
        records, "msg_value", state_subschema(*field_names), quoted_numbers
    )


def validate_messages(records: DataFrame) -> DataFrame:
    """Decode, clean and validate topic records.

    `reason` is null for a valid message. `msg_value` is kept only for rejected or skipped messages.
    """
    reason = (
        when(col("json_kind") == json.MALFORMED, "malformed")
        .when(col("json_kind") == json.NO_OBJECT, SKIPPED)
        .when(~col("well_typed"), "bad_type")
        .otherwise(first_constraint_violation())
    )
    validated = clean_states(
        with_message_fields(records, *STATE_FIELDS, quoted_numbers=True)
    ).withColumn("reason", reason)
    raw_value = when(col("reason").isNotNull(), col("msg_value"))
    return validated.select(
        *ARRIVAL_ORDER, "reason", raw_value.alias("msg_value"), *STATE_FIELDS
    )


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter(col("reason").isNull()).drop("reason", "topic", "msg_value")


def filter_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records to quarantine: those that failed validation, excluding skipped ones."""
    return validated.filter(col("reason") != SKIPPED)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Decode and clean landed JSON lines for the analytic table, which has no primary key or value limits.

    `reason` is null for a valid line. `line_text` is kept only for invalid lines.
    """
    decoded = json.decode(
        lines,
        "line_text",
        build_struct_type(STATE_SCHEMA, fetch_time=StringType()),
        quoted_numbers=True,
    )
    reason = (
        when(col("json_kind") != json.OBJECT, col("json_kind"))
        .when(~col("well_typed"), "bad_type")
        .when(col("icao24").isNull(), "missing_key")
        .when(col("fetch_time").isNull(), "bad_fetch_time")
    )
    return (
        clean_states(decoded)
        .withColumn("fetch_time", parse_iso_timestamp("fetch_time"))
        .withColumn("reason", reason)
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .drop("json_kind", "well_typed")
    )


def to_json_messages(
    df: DataFrame,
    fields: tuple[str, ...] = STATE_FIELDS,
    keep_nulls: bool = True,
    headers: tuple[str, ...] = (),
) -> DataFrame:
    """Serialize `fields` as JSON messages with null keys, keeping each row's partition, offset, time and `headers`."""
    null_key = lit(None).cast("binary")
    value = json.encode(fields, keep_nulls)
    return df.select(
        *ARRIVAL_ORDER, null_key.alias("msg_key"), value.alias("msg_value"), *headers
    )
