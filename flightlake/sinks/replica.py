"""A replica of a database table, kept in sync by change data capture (CDC) events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import IntegerType, LongType, StringType

from flightlake.operators.picks import last_per_key
from flightlake.records.changes import (
    CHANGE_ORDER,
    CapturedTable,
    get_live_rows,
    get_snapshot_lsn,
)
from flightlake.records.states import (
    QUARANTINE_SCHEMA,
    filter_valid_records,
    filter_rejected_records,
)
from flightlake.schema import build_struct_type
from flightlake.session import side_by_side
from flightlake.sinks.tables import AppendTable, UpsertTable
from flightlake.storage import MetadataStore


class Replica:
    """Stores the latest change for each key, ordered by log sequence number (LSN).

    Deletes are kept as tombstones, so an older, late-arriving change can't restore a deleted row.
    """

    def __init__(self, spark: SparkSession, folder: str, table: CapturedTable):
        self.table = table
        change_schema = build_struct_type(
            table.only().row,
            lsn=LongType(),
            msg_partition=IntegerType(),
            msg_offset=LongType(),
            op=StringType(),
            after=table.row,
        )
        self.changes = UpsertTable(
            spark, f"{folder}/replica", change_schema, table.key, CHANGE_ORDER
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{QUARANTINE_SCHEMA}, topic string"
        )
        self._seed = MetadataStore(spark, folder, "seed")

    def seed(self, snapshot: DataFrame) -> bool:
        """Initialize the replica from a snapshot at its LSN. Return False if it is already initialized."""
        if self.changes.last_batch() is not None:
            return False
        snapshot_lsn = get_snapshot_lsn(snapshot)
        self._seed.write({"lsn": snapshot_lsn})
        create_events = snapshot.select(
            *self.table.key, struct(*self.table.row.names).alias("after")
        ).selectExpr(
            "*",
            f"{snapshot_lsn}L AS lsn",
            "int(NULL) AS msg_partition",
            "bigint(NULL) AS msg_offset",
            "'c' AS op",
        )
        self.changes.replace(create_events, "seed")
        return True

    def apply(self, events: DataFrame, batch: str) -> None:
        """Upsert valid change events, skipping those already in the seed snapshot, and quarantine rejected ones."""
        changes = filter_valid_records(events).select(*self.changes.schema.names)
        if seed_metadata := self._seed.read():
            changes = changes.filter(col("lsn") > seed_metadata["lsn"])
        side_by_side(
            events.sparkSession,
            lambda: self.quarantine.append_any(filter_rejected_records(events), batch),
            lambda: self.changes.upsert(
                last_per_key(changes, self.table.key, CHANGE_ORDER), batch
            ),
        )

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the live rows with their `lsn`. The optional `key_filter` is pushed down to the scan."""
        latest_changes = self.changes.read()
        return get_live_rows(
            latest_changes if key_filter is None else latest_changes.filter(key_filter)
        )
