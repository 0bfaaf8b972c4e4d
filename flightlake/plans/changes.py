"""Plans for the two change data capture (CDC) topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flightlake.analytics import changes
from flightlake.jobs.scheduled import END_OF_TIME, ScheduledSync
from flightlake.plans import sql
from flightlake.records.changes import FLIGHT_STATISTICS, PROCESSED_FLIGHTS
from flightlake.schema import STATE_FIELDS, STATE_KEY, state_subschema
from flightlake.sinks.parquet import stored
from flightlake.sources.replay import Replay
from flightlake.sources.tables import read_for_decoding, read_table, stream_for_decoding
from flightlake.storage import new_workspace_path
from flightlake.streaming.delay import ProcessingDelay
from flightlake.streaming.replication import CountryTotals, ReplicaSync, WarehouseSync

_NEWEST_FIRST = "lsn DESC, msg_partition DESC, msg_offset DESC"
_SNAPSHOT_POSITION = "(SELECT coalesce(max(snapshot_lsn), 0) FROM processed_snapshot)"


def _read_change_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "processed_flights": read_for_decoding(spark, data_dir, "flight_changes"),
        "flight_statistics": read_for_decoding(spark, data_dir, "statistics_changes"),
    }


def cdc_sync_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight CDC events into an empty replica and return its rows."""
    sync = ReplicaSync(
        spark, new_workspace_path(spark, "flights-replica"), PROCESSED_FLIGHTS
    )
    return sync.drain(stream_for_decoding(spark, data_dir, "flight_changes")).read()


LIVE_FLIGHTS_SQL = f"""
SELECT unnest(after), lsn
FROM (SELECT * FROM {sql.FLIGHT_CHANGES}
      QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY {_NEWEST_FIRST}) = 1)
WHERE op <> 'd'"""


def cdc_sync_statistics(
    spark: SparkSession,
    data_dir: str,
    first_run_cutoff: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge statistics CDC events into a replica in two scheduled runs and return its rows."""
    sync = ScheduledSync(
        spark, new_workspace_path(spark, "statistics-replica"), FLIGHT_STATISTICS
    )
    for cutoff in (first_run_cutoff, END_OF_TIME):
        sync.run(read_table(spark, data_dir, "statistics_changes"), cutoff)
    return sync.read()


LIVE_STATISTICS_SQL = f"""
SELECT unnest(after), lsn
FROM (SELECT * FROM {sql.STATISTICS_CHANGES}
      QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY {_NEWEST_FIRST}) = 1)
WHERE op <> 'd'"""


def cdc_sync_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both CDC topics in one job and return the rows of both replicas."""
    topic_by_table = {
        "flight_statistics": "statistics_changes",
        "processed_flights": "flight_changes",
    }
    sync = WarehouseSync(
        spark, new_workspace_path(spark, "replicas"), list(topic_by_table)
    )
    df = sync.drain(
        *(
            stream_for_decoding(spark, data_dir, topic)
            for topic in topic_by_table.values()
        )
    ).read()
    return df.select(
        "source_table",
        "stat_id",
        *STATE_FIELDS,
        "total_flights",
        "avg_velocity",
        "max_velocity",
        "lsn",
    )


ALL_LIVE_ROWS_SQL = f"""
SELECT source_table, stat_id, {sql.FIELDS}, total_flights, avg_velocity, max_velocity, lsn
FROM (SELECT 'flight_statistics' AS source_table, * FROM ({LIVE_STATISTICS_SQL})
      UNION ALL BY NAME SELECT 'processed_flights' AS source_table, * FROM ({LIVE_FLIGHTS_SQL}))"""


def seed_replica_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a flights replica from a snapshot, apply CDC events after the snapshot LSN, and return its rows."""
    sync = ReplicaSync(
        spark, new_workspace_path(spark, "seeded-replica"), PROCESSED_FLIGHTS
    )
    sync.replica.seed(read_table(spark, data_dir, "processed_snapshot"))
    return sync.drain(stream_for_decoding(spark, data_dir, "flight_changes")).read()


def _latest_changes_sql(lsn_operator: str) -> str:
    return f"""(
        SELECT * FROM {sql.FLIGHT_CHANGES} WHERE lsn {lsn_operator} {_SNAPSHOT_POSITION}
        QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY {_NEWEST_FIRST}) = 1)"""


SEEDED_FLIGHTS_SQL = f"""
WITH winners AS {_latest_changes_sql(">")}
SELECT unnest(after), lsn FROM winners WHERE op <> 'd'
UNION ALL
SELECT {sql.FIELDS}, {_SNAPSHOT_POSITION} FROM processed_snapshot ANTI JOIN winners USING (icao24, time_position)"""


def reconcile_replica_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile flight CDC events with a table snapshot as of the snapshot LSN and return the mismatched keys."""
    snapshot = read_table(spark, data_dir, "processed_snapshot")
    cdc_records = read_for_decoding(spark, data_dir, "flight_changes")
    return changes.reconcile_with_snapshot(cdc_records, snapshot, PROCESSED_FLIGHTS)


_MISMATCHED_FIELDS = ", ".join(
    f"if(after.{name} IS DISTINCT FROM copied.{name}, '{name}', NULL)"
    for name in sorted(STATE_FIELDS)
)

SNAPSHOT_MISMATCHES_SQL = f"""
SELECT icao24, time_position, finding, if(finding = 'different', fields, NULL) AS differing_fields, lsn AS replica_lsn
FROM (SELECT icao24, time_position, lsn, concat_ws(',', {_MISMATCHED_FIELDS}) AS fields,
             CASE WHEN snapshot_lsn IS NULL THEN if(op = 'd', NULL, 'replica_only')
                  WHEN op IS NULL OR op = 'd' THEN 'snapshot_only' WHEN fields <> '' THEN 'different' END AS finding
      FROM {_latest_changes_sql("<=")} FULL JOIN processed_snapshot copied USING (icao24, time_position))
WHERE finding IS NOT NULL"""


def stream_cdc_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-country aggregates of the processed table, accounting for updates and deletes."""
    totals = CountryTotals(spark, new_workspace_path(spark, "country-totals"))
    return totals.drain(stream_for_decoding(spark, data_dir, "flight_changes")).read()


LIVE_COUNTRY_TOTALS_SQL = f"""
SELECT origin_country, {sql.VELOCITY_STATS}
FROM (SELECT origin_country, {sql.finite("velocity")} AS velocity FROM ({LIVE_FLIGHTS_SQL})) GROUP BY 1"""


def stream_raw_to_processed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw and CDC topics to find which messages reached the processed table and measure their latency."""
    replay = Replay(
        read_table(spark, data_dir, "flight_messages"),
        read_table(spark, data_dir, "flight_changes"),
    )
    return (
        ProcessingDelay(spark, new_workspace_path(spark, "processing-delay"))
        .play(replay)
        .read()
    )


PROCESSING_DELAY_SQL = f"""
WITH creates AS (SELECT msg_time AS created, {sql.extract_json_fields(state_subschema(*STATE_KEY), "$.after")}
                 FROM {sql.documents("flight_changes")} WHERE {sql.extract_json_value("$.op", "string")} = 'c')
SELECT msg_partition, msg_offset, msg_time, raw.icao24, raw.time_position, min(created) AS processed_time,
       (epoch_us(min(created)) - epoch_us(msg_time)) // 1000 AS delay_ms
FROM (SELECT * FROM {sql.messages()} WHERE {sql.HAS_KEY}) raw
LEFT JOIN creates ON raw.icao24 = creates.icao24 AND raw.time_position = creates.time_position
    AND created BETWEEN msg_time AND msg_time + INTERVAL 600 SECOND
GROUP BY 1, 2, 3, 4, 5"""


def cdc_parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flight CDC events into a typed audit log that lists the fields each update changed."""
    return changes.build_flight_audit_log(
        read_for_decoding(spark, data_dir, "flight_changes")
    )


_CHANGED_FIELDS = ", ".join(
    f"if(before.{name} IS DISTINCT FROM after.{name}, '{name}', NULL)"
    for name in sorted(STATE_FIELDS)
)

AUDIT_LOG_SQL = f"""
SELECT msg_partition, msg_offset, op, icao24, time_position, lsn, ts_ms,
       before.velocity AS velocity_before, after.velocity AS velocity_after,
       CASE WHEN op = 'u' AND before IS NOT NULL THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields
FROM {sql.FLIGHT_CHANGES}"""


def cdc_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creates, updates, deletes, tombstones and malformed events per hour for each CDC topic."""
    return changes.count_operations(_read_change_topics(spark, data_dir))


_CHANGE_TOPICS_UNION = f"""(
    SELECT *, 'processed_flights' AS source_table FROM {sql.documents("flight_changes")}
    UNION ALL SELECT *, 'flight_statistics' FROM {sql.documents("statistics_changes")})"""

OPERATION_COUNTS_SQL = f"""
SELECT source_table, {sql.period("msg_time", 3600)} AS hour_start,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            ELSE CASE {sql.extract_json_value("$.op", "string")} WHEN 'c' THEN 'create' WHEN 'u' THEN 'update'
                      WHEN 'd' THEN 'delete' ELSE 'other' END END AS kind,
       count(*) AS records, count(DISTINCT {sql.extract_json_value("$.source.lsn", "bigint")}) AS distinct_changes
FROM {_CHANGE_TOPICS_UNION} GROUP BY 1, 2, 3"""


def cdc_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly database-to-topic lag and redelivery counts for each CDC topic."""
    return changes.compute_delivery_lag(_read_change_topics(spark, data_dir))


DELIVERY_LAG_SQL = f"""
SELECT source_table, {sql.period("sent", 3600)} AS hour_start, count(*) AS changes,
       CAST(sum(deliveries - 1) AS BIGINT) AS redeliveries, count(*) FILTER (lag_ms > 60000) AS over_one_minute,
       avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms
FROM (SELECT source_table, count(*) AS deliveries, min(msg_time) AS sent, epoch_us(sent) // 1000 - min(ts_ms) AS lag_ms
      FROM (SELECT *, {sql.extract_json_value("$.source.lsn", "bigint")} AS lsn, {sql.extract_json_value("$.source.ts_ms", "bigint")} AS ts_ms
            FROM {_CHANGE_TOPICS_UNION})
      WHERE lsn IS NOT NULL AND ts_ms >= 0 GROUP BY source_table, lsn)
GROUP BY 1, 2"""


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each statistics row, with the LSN range in which each version was valid."""
    history = changes.build_row_history(
        read_for_decoding(spark, data_dir, "statistics_changes"), FLIGHT_STATISTICS
    )
    return stored(history, new_workspace_path(spark, "statistics-history"))


ROW_HISTORY_SQL = f"""
SELECT stat_id, CAST(row_number() OVER (PARTITION BY stat_id ORDER BY lsn) AS INT) AS version_no, lsn AS from_lsn,
       to_lsn, ended_by, after.origin_country, after.total_flights, after.avg_velocity, after.max_velocity
FROM (SELECT *, lead(lsn) OVER log AS to_lsn, lead(op) OVER log AS ended_by
      FROM (SELECT * FROM {sql.STATISTICS_CHANGES}
            QUALIFY row_number() OVER (PARTITION BY stat_id, lsn ORDER BY {_NEWEST_FIRST}) = 1)
      WINDOW log AS (PARTITION BY stat_id ORDER BY lsn))
WHERE op <> 'd'"""


def cdc_state_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Reconstruct the processed flights table as of the given timestamp."""
    return changes.get_table_as_of(
        read_for_decoding(spark, data_dir, "flight_changes"), PROCESSED_FLIGHTS, as_of
    )


FLIGHTS_AS_OF_SQL = f"""
SELECT unnest(after), lsn
FROM (SELECT * FROM {sql.FLIGHT_CHANGES} WHERE ts_ms <= epoch_ms(TIMESTAMP '2024-02-01')
      QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY {_NEWEST_FIRST}) = 1)
WHERE op <> 'd'"""


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight CDC events inconsistent with the previous event for the same key, which suggests lost events."""
    return changes.find_change_gaps(
        read_for_decoding(spark, data_dir, "flight_changes"), PROCESSED_FLIGHTS
    )


CHAIN_BREAKS_SQL = f"""
SELECT icao24, time_position, lsn, op, lag(lsn) OVER log AS previous_lsn,
       CASE WHEN op <> 'c' AND lag(op, 1, 'd') OVER log = 'd' THEN 'no_row'
            WHEN op = 'c' AND lag(op) OVER log <> 'd' THEN 'double_create'
            WHEN op = 'u' AND before IS NOT NULL AND before IS DISTINCT FROM lag(after) OVER log THEN 'stale_before'
       END AS problem
FROM (SELECT * FROM {sql.FLIGHT_CHANGES}
      QUALIFY row_number() OVER (PARTITION BY icao24, time_position, lsn ORDER BY {_NEWEST_FIRST}) = 1)
WINDOW log AS (PARTITION BY icao24, time_position ORDER BY lsn) QUALIFY problem IS NOT NULL"""
