"""CDC events: `{"before": row, "after": row, "op": "c"|"u"|"d", "source": {"lsn", "ts_ms"}}`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StringType, StructType

from flightlake.functions import json
from flightlake.functions.columns import any_of
from flightlake.records.states import SKIPPED, filter_valid_records
from flightlake.schema import (
    ARRIVAL_ORDER,
    RECORD_ID,
    STATE_SCHEMA,
    STATISTICS_ROW_SCHEMA,
    build_struct_type,
)

OPERATIONS = {"c": "create", "u": "update", "d": "delete"}

# Changes to a row are applied in this order, regardless of delivery order.
CHANGE_ORDER = ("lsn", *RECORD_ID)

CHANGE_HEADER_SCHEMA = build_struct_type(
    op=StringType(), source=build_struct_type(lsn=LongType(), ts_ms=LongType())
)


@dataclass(frozen=True)
class CapturedTable:
    """Row schema and key columns of a CDC source table."""

    row: StructType
    key: tuple[str, ...]

    def only(self, *fields: str) -> "CapturedTable":
        """Return a copy projected to the key columns and `fields`, to reduce decoding and storage costs."""
        return CapturedTable(
            StructType([self.row[name] for name in (*self.key, *fields)]), self.key
        )


# Replica files are sorted by key, so putting the time column first allows pruning by time.
PROCESSED_FLIGHTS = CapturedTable(STATE_SCHEMA, ("time_position", "icao24"))
FLIGHT_STATISTICS = CapturedTable(STATISTICS_ROW_SCHEMA, ("stat_id",))

CAPTURED_TABLES = {
    "flight_statistics": FLIGHT_STATISTICS,
    "processed_flights": PROCESSED_FLIGHTS,
}


def validate_change_events(
    records_df: DataFrame, table: CapturedTable, whole_before: bool = False
) -> DataFrame:
    """Decode topic records into `op`, the key columns, `lsn`, `ts_ms`, `before` and `after`, and validate them.

    `reason` is null for a valid change, SKIPPED for a tombstone, and otherwise the rejection reason. `topic` and
    `msg_value` are null for valid changes. `before` contains only the key columns unless `whole_before` is set.
    """
    envelope_schema = build_struct_type(
        CHANGE_HEADER_SCHEMA,
        before=(table if whole_before else table.only()).row,
        after=table.row,
    )
    is_delete = col("op") == "d"
    events_df = json.decode(records_df, "msg_value", envelope_schema).withColumns(
        {
            name: when(is_delete, col("before")[name]).otherwise(col("after")[name])
            for name in table.key
        }
    )
    reason = (
        when(col("msg_value").isNull(), SKIPPED)
        .when(col("json_kind") != json.OBJECT, "malformed")
        .when(col("op").isNull() | ~col("op").isin(*OPERATIONS), "unknown_op")
        .when(col("source.lsn").isNull(), "missing_lsn")
        .when(any_of([col(name).isNull() for name in table.key]), "missing_key")
    )
    raw_cols = (
        when(col("reason").isNotNull(), col(name)).alias(name)
        for name in ("topic", "msg_value")
    )
    return events_df.withColumn("reason", reason).select(
        *ARRIVAL_ORDER,
        "reason",
        *raw_cols,
        "op",
        *table.key,
        "source.lsn",
        "source.ts_ms",
        "before",
        "after"
    )


def read_changes(
    records_df: DataFrame, table: CapturedTable, whole_before: bool = False
) -> DataFrame:
    """Return the valid change events, without deduplicating redeliveries."""
    return filter_valid_records(validate_change_events(records_df, table, whole_before))


def get_live_rows(latest_changes_df: DataFrame) -> DataFrame:
    """Return the non-deleted rows and their `lsn`, given the latest change per key."""
    return latest_changes_df.filter(col("op") != "d").select("after.*", "lsn")


def get_snapshot_lsn(snapshot_df: DataFrame) -> int:
    """Return the last log position reflected in a snapshot: its maximum `snapshot_lsn`, or 0 if there is none."""
    return snapshot_df.agg(F.max("snapshot_lsn")).first()[0] or 0
