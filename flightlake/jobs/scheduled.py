"""Scheduled incremental jobs, where each run resumes from the end of the previous one.

A run is named after its cutoff time and committed under that name. Runs are idempotent: repeating one, or
running with an earlier cutoff, is a no-op.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, timestamp_micros, unix_micros, when

from flightlake.functions.aggregates import (
    PARTIAL_TOTALS_SCHEMA,
    mean_of_totals,
    merge_totals,
    partial_totals,
)
from flightlake.functions.clock import DAY, epoch_to_utc_date, is_valid_epoch
from flightlake.operators.pruning import TimeRangeSet
from flightlake.records.changes import CapturedTable, validate_change_events
from flightlake.sinks.replica import Replica
from flightlake.sinks.tables import UpsertTable
from flightlake.sinks.warehouse import Warehouse
from flightlake.storage import cached

END_OF_TIME = datetime.max.replace(tzinfo=UTC)

_RUN_NAME_FORMAT = "%Y%m%dT%H%M%S.%fZ"


class DailyStatistics:
    """Report counts and velocity statistics for the warehouse table, by UTC position date and country."""

    _KEY = ("flight_day", "origin_country")

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"flight_day date, origin_country string, {PARTIAL_TOTALS_SCHEMA}, action string, run string"
        self.table = UpsertTable(spark, f"{folder}/daily_statistics", schema, self._KEY)

    def run_on(self, warehouse: Warehouse, until: datetime) -> None:
        """Call `run`, scanning only the warehouse data ingested since the last run."""
        since = _get_last_run_time(self.table)
        self.run(
            warehouse.read() if since is None else warehouse.read_since(since), until
        )

    def run(self, df: DataFrame, until: datetime) -> None:
        """Merge the rows ingested since the last run and before `until`, including late data for earlier days.

        Rows with a null ingestion_time are included in the first run.
        """
        since = _get_last_run_time(self.table)
        ingestion_time = col("ingestion_time")
        if since is not None and until <= since:
            return
        is_new = (
            (ingestion_time < until) | ingestion_time.isNull()
            if since is None
            else (ingestion_time < until) & (ingestion_time >= since)
        )
        is_existing = col("run").isNotNull()
        merged_df = (
            self._totals(df.filter(is_new))
            .unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy(*self._KEY)
            .agg(
                *merge_totals(),
                bool_or(~is_existing).alias("touched"),
                when(bool_or(is_existing), "updated")
                .otherwise("inserted")
                .alias("action"),
            )
        )
        self.table.upsert(
            merged_df.filter("touched").withColumn("run", lit(_format_run_name(until))),
            _format_run_name(until),
        )

    def recount(self, warehouse: Warehouse, position_times: TimeRangeSet) -> None:
        """Recompute the days covered by `position_times` after rows were backfilled with a past ingestion_time."""
        until = _get_last_run_time(self.table)
        ingestion_time = col("ingestion_time")
        if until is None:
            return
        day_ranges = TimeRangeSet(
            [
                (start - start % DAY, end - end % DAY + DAY - 1)
                for start, end in position_times.ranges
            ],
            0,
        )
        affected_df = warehouse.read().filter(
            day_ranges.holds("time_position")
            & ((ingestion_time < until) | ingestion_time.isNull())
        )
        run_name = f"{_format_run_name(until)}_{uuid.uuid4().hex}"
        self.table.upsert(
            self._totals(affected_df).withColumns(
                {"action": lit("updated"), "run": lit(run_name)}
            ),
            run_name,
        )

    def read(self) -> DataFrame:
        """Return the statistics with the last run's action for each row: inserted, updated or kept."""
        action = when(col("run") == self.table.last_batch(), col("action")).otherwise(
            "kept"
        )
        return self.table.read().select(
            *self._KEY,
            "total_flights",
            mean_of_totals(),
            "max_velocity",
            action.alias("last_action"),
        )

    def _totals(self, df: DataFrame) -> DataFrame:
        dated_df = df.filter(is_valid_epoch("time_position")).withColumn(
            "flight_day", epoch_to_utc_date("time_position")
        )
        return dated_df.groupBy(*self._KEY).agg(*partial_totals())


class ScheduledSync:
    """Incrementally syncs a replica by applying change events on each run."""

    def __init__(self, spark: SparkSession, folder: str, table: CapturedTable):
        self.replica = Replica(spark, folder, table)
        offsets_schema = "msg_partition int, end_offset bigint"
        self._planned_ends = UpsertTable(
            spark, f"{folder}/planned_ends", offsets_schema, ["msg_partition"]
        )
        self._ends = UpsertTable(
            spark, f"{folder}/ends", offsets_schema, ["msg_partition"]
        )

    def run(self, records_df: DataFrame, until: datetime) -> None:
        """Merge the unprocessed events sent before `until`.

        Producer clocks lag, so a run first records each partition's end offset and reads no further. The next
        run then picks up late-arriving events even though their timestamps are older. An interrupted run
        is completed first, using its recorded end offsets.
        """
        self._finish_planned_run(records_df)
        since = _get_last_run_time(self._ends)
        if since is None or until > since:
            end_offsets_df = records_df.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("end_offset")
            )
            self._planned_ends.replace(end_offsets_df, _format_run_name(until))
            self._finish_planned_run(records_df)

    def read(self) -> DataFrame:
        return self.replica.read()

    def _finish_planned_run(self, records_df: DataFrame) -> None:
        since = _get_last_run_time(self._ends)
        until = _get_last_run_time(self._planned_ends)
        if until == since:
            return
        end_offsets_df = self._planned_ends.read()
        before_cutoff_df = records_df.filter(col("msg_time") < until).join(
            end_offsets_df, "msg_partition"
        )
        eligible_df = before_cutoff_df.filter(
            col("msg_offset") <= col("end_offset")
        ).drop("end_offset")
        with cached(
            validate_change_events(
                eligible_df if since is None else self._unread(eligible_df, since),
                self.replica.table,
            )
        ) as events_df:
            self.replica.apply(events_df, _format_run_name(until))
        self._ends.replace(end_offsets_df, _format_run_name(until))

    def _unread(self, records_df: DataFrame, since: datetime) -> DataFrame:
        """Return unprocessed records. A first pass over times and offsets lets the scan skip older files' payloads."""
        is_processed = (col("msg_time") < since) & (
            col("msg_offset") <= col("end_offset")
        )
        unprocessed_df = records_df.join(
            self._ends.read(), "msg_partition", "left"
        ).filter(~is_processed.eqNullSafe(True))
        (oldest_micros,) = unprocessed_df.agg(unix_micros(F.min("msg_time"))).first()
        return unprocessed_df.filter(
            col("msg_time") >= timestamp_micros(lit(oldest_micros))
        )


def _format_run_name(until: datetime) -> str:
    return until.astimezone(UTC).strftime(_RUN_NAME_FORMAT)


def _get_last_run_time(table: UpsertTable) -> datetime | None:
    run_name = table.last_batch()
    return (
        None
        if run_name is None
        else datetime.strptime(run_name.partition("_")[0], _RUN_NAME_FORMAT).replace(
            tzinfo=UTC
        )
    )
