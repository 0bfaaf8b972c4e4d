"""Audit and time travel queries over a change data capture (CDC) log."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    nullif,
    struct,
    unix_millis,
    when,
)

from flightlake.functions import json
from flightlake.functions.clock import HOUR, MINUTE, period_start
from flightlake.operators.picks import last_per_key
from flightlake.operators.timeline import (
    LOG_POSITION_BITS,
    Timeline,
    next_row,
    running_sum,
)
from flightlake.records.changes import (
    CHANGE_ORDER,
    CHANGE_HEADER_SCHEMA,
    OPERATIONS,
    PROCESSED_FLIGHTS,
    CapturedTable,
    get_live_rows,
    read_changes,
    get_snapshot_lsn,
)
from flightlake.schema import RECORD_ID, STATE_FIELDS, STATE_KEY
from flightlake.storage import checkpointed

log = logging.getLogger(__name__)


def build_flight_audit_log(records: DataFrame) -> DataFrame:
    """Return one typed row per delivered flight change event, listing the changed fields for updates."""
    changed_fields = (
        expr(f"IF(before.{name} <=> after.{name}, NULL, '{name}')")
        for name in sorted(STATE_FIELDS)
    )
    is_comparable = (col("op") == "u") & col("before").isNotNull()
    return read_changes(records, PROCESSED_FLIGHTS, whole_before=True).select(
        *RECORD_ID,
        "op",
        *STATE_KEY,
        "lsn",
        "ts_ms",
        col("before.velocity").alias("velocity_before"),
        col("after.velocity").alias("velocity_after"),
        when(is_comparable, concat_ws(",", *changed_fields)).alias("changed_fields"),
    )


def count_operations(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count records and distinct LSNs per source table, UTC hour and event type."""
    events = _parse_cdc_metadata(topics)
    event_type = when(col("msg_value").isNull(), "tombstone").when(
        col("json_kind") != json.OBJECT, "malformed"
    )
    for code, name in OPERATIONS.items():
        event_type = event_type.when(col("op") == code, name)
    return events.groupBy(
        "source_table",
        period_start("msg_time", HOUR).alias("hour_start"),
        event_type.otherwise("other").alias("kind"),
    ).agg(
        count("*").alias("records"),
        count_distinct("source.lsn").alias("distinct_changes"),
    )


def compute_delivery_lag(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the lag from commit to first delivery on the topic, per source table and UTC hour.

    Each change is identified by its LSN and assigned to the hour of its first delivery.
    """
    changes = (
        _parse_cdc_metadata(topics)
        .filter(col("source.lsn").isNotNull() & (col("source.ts_ms") >= 0))
        .groupBy("source_table", "source.lsn")
        .agg(
            count("*").alias("deliveries"),
            F.min("msg_time").alias("sent"),
            F.min("source.ts_ms").alias("ts_ms"),
        )
    )
    lag_ms = unix_millis("sent") - col("ts_ms")
    return changes.groupBy(
        "source_table", period_start("sent", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("changes"),
        F.sum(col("deliveries") - 1).alias("redeliveries"),
        count_if(lag_ms > MINUTE * 1000).alias("over_one_minute"),
        avg(lag_ms).alias("avg_lag_ms"),
        F.max(lag_ms).alias("max_lag_ms"),
    )


def get_table_as_of(
    records: DataFrame, table: CapturedTable, as_of: datetime
) -> DataFrame:
    """Reconstruct the table state after the last commit at or before `as_of`."""
    committed = read_changes(records, table).filter(
        col("ts_ms") <= unix_millis(lit(as_of))
    )
    return get_live_rows(
        last_per_key(
            committed.select(*table.key, *CHANGE_ORDER, "op", "after"),
            table.key,
            CHANGE_ORDER,
        )
    )


def build_row_history(records: DataFrame, table: CapturedTable) -> DataFrame:
    """Return every version of each row with the LSN range in which it was valid."""
    is_version = col("op") != "d"
    versions = _build_lsn_timeline(table).scan(
        checkpointed(
            _deduplicate_changes(read_changes(records, table), table, "after")
        ),
        version_no=running_sum(is_version.cast("int")),
        following=next_row("lsn", "op"),
    )
    return versions.filter(is_version).selectExpr(
        *table.key,
        "int(version_no) AS version_no",
        "lsn AS from_lsn",
        "following.lsn AS to_lsn",
        "following.op AS ended_by",
        *(f"after.{name}" for name in table.row.names if name not in table.key),
    )


def find_change_gaps(records: DataFrame, table: CapturedTable) -> DataFrame:
    """Find changes inconsistent with the previous change for the same key, which suggests a missing event."""
    changes = _deduplicate_changes(
        read_changes(records, table, whole_before=True), table, "before", "after"
    )
    row_exists = (col("previous.op") != "d").eqNullSafe(True)
    gap_type = (
        when(col("op") == "c", when(row_exists, "double_create"))
        .when(~row_exists, "no_row")
        .when(
            (col("op") == "u") & (col("before") != col("previous.after")),
            "stale_before",
        )
    )
    key_columns = [name for name in table.row.names if name in table.key]
    gaps = _build_lsn_timeline(table).steps(
        changes, ("op", "after"), keep=gap_type.isNotNull()
    )
    return gaps.select(
        *key_columns,
        "lsn",
        "op",
        col("previous.lsn").alias("previous_lsn"),
        gap_type.alias("problem"),
    )


def _parse_cdc_metadata(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the records of all topics, tag them with `source_table`, and parse `op` and `source`."""
    tagged_records = (
        records.withColumn("source_table", lit(name))
        for name, records in topics.items()
    )
    return json.decode(
        reduce(DataFrame.unionByName, tagged_records), "msg_value", CHANGE_HEADER_SCHEMA
    )


def _deduplicate_changes(
    changes: DataFrame, table: CapturedTable, *image_columns: str
) -> DataFrame:
    """Deduplicate changes by key and LSN, keeping the last delivery."""
    return last_per_key(
        changes.select(*table.key, *CHANGE_ORDER, "op", *image_columns),
        [*table.key, "lsn"],
        RECORD_ID,
    )


def _build_lsn_timeline(table: CapturedTable) -> Timeline:
    return Timeline(table.key, "lsn", LOG_POSITION_BITS)


def reconcile_with_snapshot(
    records: DataFrame, snapshot: DataFrame, table: CapturedTable
) -> DataFrame:
    """Return keys that differ between a snapshot and the changes replayed up to its LSN, and log counts per finding.

    `finding` is 'snapshot_only', 'replica_only' or 'different'. `differing_fields` is set only for 'different'.
    """
    changes = read_changes(records, table).filter(
        col("lsn") <= get_snapshot_lsn(snapshot)
    )
    latest_changes = last_per_key(
        changes.select(*table.key, *CHANGE_ORDER, "op", "after"),
        table.key,
        CHANGE_ORDER,
    )
    snapshot_rows = snapshot.select(*table.key, struct(*table.row.names).alias("copy"))

    diff_exprs = (
        expr(f"IF(after.{name} <=> copy.{name}, NULL, '{name}')")
        for name in sorted(table.row.names)
    )
    in_replica = ~col("op").eqNullSafe("d") & col("op").isNotNull()
    in_snapshot = col("copy").isNotNull()
    differing_fields = when(
        in_replica & in_snapshot, nullif(concat_ws(",", *diff_exprs), lit(""))
    )
    finding = (
        when(in_snapshot & ~in_replica, "snapshot_only")
        .when(in_replica & ~in_snapshot, "replica_only")
        .when(col("differing_fields").isNotNull(), "different")
        .otherwise("agreeing")
    )
    comparison = checkpointed(
        latest_changes.join(snapshot_rows, list(table.key), "full")
        .filter(in_replica | in_snapshot)
        .withColumn("differing_fields", differing_fields)
        .select(
            *sorted(table.key),
            finding.alias("finding"),
            "differing_fields",
            col("lsn").alias("replica_lsn"),
        )
    )
    log.info(
        "keys by finding: %s",
        dict(sorted(comparison.groupBy("finding").count().collect())),
    )
    return comparison.filter(col("finding") != "agreeing")
