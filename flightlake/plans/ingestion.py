"""Plans that consume the raw flights topic or the map topic."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flightlake.analytics import countries, intake
from flightlake.jobs.redrive import redrive
from flightlake.plans import sql
from flightlake.records.markers import MAP_RECORD_SCHEMA, describe_map_messages
from flightlake.records.states import (
    QUARANTINE_SCHEMA,
    validate_messages,
    has_key,
    with_message_fields,
    filter_rejected_records,
)
from flightlake.schema import RECORD_ID, STATE_FIELDS, STATE_KEY
from flightlake.sinks.tables import AppendTable
from flightlake.sinks.warehouse import ParquetWarehouse
from flightlake.sources.replay import Replay
from flightlake.sources.tables import (
    read_for_decoding,
    read_table,
    stream_for_decoding,
    stream_table,
)
from flightlake.sources.topics import FolderTopic
from flightlake.storage import new_workspace_path
from flightlake.streaming.ingest import Consumer, RawLanding, StreamingProcessor
from flightlake.streaming.publish import (
    LiveMap,
    MapFiles,
    MapPublisher,
    ProcessedPublisher,
)


def ingest_topic_to_table(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Ingest the raw topic into a new warehouse table, keeping the first valid message per key."""
    work_dir = new_workspace_path(spark, "consume")
    consumer = Consumer(
        spark,
        work_dir,
        ParquetWarehouse(spark, f"{work_dir}/flights_raw"),
        batch_size=batch_size,
    )
    return consumer.play(Replay(read_table(spark, data_dir, "flight_messages"))).read()


# Queries for warehouse rows omit ingestion_time because it is set at write time.
FIRST_MESSAGES_SQL = f"SELECT {sql.FIELDS} FROM {sql.VALID_MESSAGES} WHERE copy_no = 1"


def ingest_resume_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw topic into a copy of the warehouse table and return the inserted rows.

    The first consumer stops after one batch, and a second resumes from its checkpoint.
    """
    # Allow a one-hour margin in case the clock is set back during the run.
    min_ingestion_time = datetime.now(UTC) - timedelta(hours=1)
    work_dir = new_workspace_path(spark, "resume")
    existing_df = read_table(spark, data_dir, "flights_raw")
    warehouse = ParquetWarehouse(spark, f"{work_dir}/flights_raw")
    warehouse.append(existing_df)
    replay = Replay(read_table(spark, data_dir, "flight_messages"))
    Consumer(spark, work_dir, warehouse).play(replay, stop_after=1)
    Consumer(spark, work_dir, warehouse).play(replay)
    return _exclude_stored_keys(
        warehouse.read(), existing_df, min_ingestion_time
    ).select(*existing_df.columns)


def _exclude_stored_keys(
    table_df: DataFrame, existing_df: DataFrame, since: datetime
) -> DataFrame:
    """Anti-join `table_df`, which holds `existing_df` plus rows ingested from `since` on, against `existing_df`.

    Older rows with a non-null key would match themselves, so both scans filter them out. The join is then
    needed only if `existing_df` has recent or future-dated rows.
    """
    is_recent = col("ingestion_time") >= since
    candidates_df = table_df.filter(is_recent | ~has_key())
    recent_existing_df = existing_df.filter(is_recent)
    return (
        candidates_df
        if recent_existing_df.isEmpty()
        else candidates_df.join(recent_existing_df, list(STATE_KEY), "left_anti")
    )


UNSEEN_MESSAGES_SQL = f"SELECT * FROM ({FIRST_MESSAGES_SQL}) ANTI JOIN flights_raw USING (icao24, time_position)"


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail warehouse validation, with their raw payload and rejection reason."""
    quarantine = AppendTable(
        spark, new_workspace_path(spark, "quarantine"), QUARANTINE_SCHEMA
    )
    quarantine.append(
        filter_rejected_records(
            validate_messages(read_for_decoding(spark, data_dir, "flight_messages"))
        ),
        batch="stored",
    )
    return quarantine.read()


REJECTED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, reason, msg_value FROM {sql.VALIDATED_MESSAGES} WHERE reason <> 'skipped'"""


def refusals_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by field and reason, with first and last occurrence, to show the producer what to fix."""
    return intake.count_rejections_by_field(
        read_for_decoding(spark, data_dir, "flight_messages")
    )


REJECTIONS_BY_FIELD_SQL = f"""
SELECT reason, field_name, count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT reason, msg_time, unnest(CASE reason
          WHEN 'malformed' THEN [NULL]
          WHEN 'bad_type' THEN mistyped
          WHEN 'missing_key' THEN [if(icao24 IS NULL, 'icao24', NULL),
                                   if(time_position IS NULL, 'time_position', NULL)]
          WHEN 'too_long' THEN [if(length(icao24) > 10, 'icao24', NULL), if(length(squawk) > 10, 'squawk', NULL),
                                if(length(callsign) > 20, 'callsign', NULL),
                                if(length(origin_country) > 100, 'origin_country', NULL)]
          WHEN 'out_of_range' THEN ['position_source'] END) AS field_name
      FROM {sql.VALIDATED_MESSAGES})
WHERE field_name IS NOT NULL OR reason = 'malformed' GROUP BY 1, 2"""


def redrive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined messages that have a valid key and write them to a new keyed table."""
    warehouse = ParquetWarehouse(spark, new_workspace_path(spark, "redrive"))
    redrive(ingest_quarantine(spark, data_dir), warehouse)
    return warehouse.read()


REPAIRED_MESSAGES_SQL = f"""
SELECT {sql.FIELDS}
FROM (SELECT * REPLACE (if(length(callsign) > 20, NULL, callsign) AS callsign,
                        if(length(origin_country) > 100, NULL, origin_country) AS origin_country,
                        if(length(squawk) > 10, NULL, squawk) AS squawk,
                        if(position_source BETWEEN -32768 AND 32767, position_source, NULL) AS position_source)
      FROM {sql.VALIDATED_MESSAGES} WHERE reason IS NOT NULL AND {sql.HAS_KEY} AND length(icao24) <= 10)
QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY {sql.ARRIVAL_ORDER_BY}) = 1"""


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, skipped, quarantined, duplicate and saved messages per hour."""
    return intake.count_ingest_outcomes(
        read_for_decoding(spark, data_dir, "flight_messages")
    )


INGEST_COUNTERS_SQL = f"""
SELECT {sql.period("msg_time", 3600)} AS hour_start, count(*) AS received,
       count(*) FILTER (reason = 'skipped') AS skipped, count(*) FILTER (reason <> 'skipped') AS quarantined,
       count(*) FILTER (reason IS NULL AND copy_no > 1) AS duplicates,
       count(*) FILTER (reason IS NULL AND copy_no = 1) AS saved
FROM (SELECT *, row_number() OVER (PARTITION BY reason, icao24, time_position ORDER BY {sql.ARRIVAL_ORDER_BY}) AS copy_no
      FROM {sql.VALIDATED_MESSAGES})
GROUP BY 1"""


def streaming_job_three_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming processor and compare its three outputs per window and country."""
    processor = StreamingProcessor(spark, new_workspace_path(spark, "processor"))
    return processor.play(
        Replay(read_table(spark, data_dir, "flight_messages"))
    ).compare_outputs()


THREE_OUTPUTS_SQL = f"""
SELECT {sql.period("msg_time", 300)} AS window_start, origin_country, count(*) AS streamed_rows,
       count(*) FILTER (copy_no = 1) AS keyed_rows, count(*) AS flight_count, avg(velocity) AS avg_velocity
FROM {sql.VALID_MESSAGES} GROUP BY 1, 2"""


def maintain_streamed_table(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 2, 1, 18, tzinfo=UTC),
) -> DataFrame:
    """Move the streamed table's completed days to the processed store and compute last-hour stats from the rest."""
    work_dir = new_workspace_path(spark, "ageing-table")
    table = (
        StreamingProcessor(spark, work_dir)
        .drain(stream_for_decoding(spark, data_dir, "flight_messages"))
        .flights
    )
    table.move_closed_days(f"{work_dir}/processed", as_of)

    moved_df = table.read_moved(f"{work_dir}/processed").selectExpr(
        "origin_country", "1L AS moved_rows"
    )
    retained_df = table.read().selectExpr("origin_country", "1L AS kept_rows")
    last_hour_df = countries.compute_last_hour_stats(
        table.read_since(as_of - timedelta(hours=1)), lit(as_of)
    )
    count_cols = ["moved_rows", "kept_rows", "flight_count"]
    return (
        moved_df.unionByName(retained_df, allowMissingColumns=True)
        .unionByName(last_hour_df, allowMissingColumns=True)
        .groupBy("origin_country")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("avg_velocity").alias("avg_velocity"),
        )
        .fillna(0, count_cols)
    )


MOVED_AND_RETAINED_ROWS_SQL = f"""
SELECT origin_country, count(*) FILTER (closed) AS moved_rows, count(*) FILTER (NOT closed) AS kept_rows,
       count(*) FILTER (recent) AS flight_count, avg(velocity) FILTER (recent) AS avg_velocity
FROM (SELECT *, msg_time < TIMESTAMPTZ '2024-02-01 00:00:00+00' AS closed,
             msg_time >= TIMESTAMPTZ '2024-02-01 17:00:00+00' AS recent FROM {sql.VALID_MESSAGES})
GROUP BY 1"""


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw topic unparsed and partitioned by day, so any message can be replayed later."""
    landing = RawLanding(spark, new_workspace_path(spark, "landing"))
    return landing.drain(stream_table(spark, data_dir, "flight_messages")).read()


LANDED_RECORDS_SQL = (
    f"SELECT *, {sql.day('msg_time')} AS landing_day FROM flight_messages"
)


def publish_processed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and publish the valid raw messages, then return the decoded output."""
    work_dir = new_workspace_path(spark, "processed")
    publisher = ProcessedPublisher(
        spark, work_dir, FolderTopic(spark, f"{work_dir}/processed_flights")
    )
    published_df = publisher.drain(
        stream_for_decoding(spark, data_dir, "flight_messages")
    ).read()
    return with_message_fields(published_df, *STATE_FIELDS, quoted_numbers=True).select(
        *RECORD_ID, *STATE_FIELDS
    )


PROCESSED_MESSAGES_SQL = (
    f"SELECT msg_partition, msg_offset, {sql.FIELDS} FROM {sql.VALID_MESSAGES}"
)


def publish_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish map records from the raw topic to the map topic, then return the decoded output."""
    work_dir = new_workspace_path(spark, "map-feed")
    publisher = MapPublisher(spark, work_dir, FolderTopic(spark, f"{work_dir}/map"))
    return describe_map_messages(
        publisher.drain(stream_for_decoding(spark, data_dir, "flight_messages")).read()
    )


MAP_RECORDS_SQL = f"""
SELECT *, concat_ws(',', if(alt IS NULL, NULL, 'alt'), if(callsign IS NULL, NULL, 'callsign'), 'lat', 'lon',
                    if(speed IS NULL, NULL, 'speed')) AS json_keys
FROM (SELECT msg_partition, msg_offset, {sql.finite("latitude")} AS lat, {sql.finite("longitude")} AS lon,
             {sql.finite("velocity")} AS speed, {sql.finite("baro_altitude")} AS alt,
             nullif({sql.strip("callsign")}, '') AS callsign
      FROM {sql.messages(quoted=True)})
WHERE lat <> 0 AND lon <> 0"""


def live_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coloured marker and popup for each map message with a position, per ten-second refresh."""
    live_map = LiveMap(spark, new_workspace_path(spark, "live-map"))
    return live_map.drain(stream_for_decoding(spark, data_dir, "map_messages")).read()


MAP_MARKERS_SQL = f"""
SELECT *, CASE WHEN speed > 250 THEN 'red' WHEN speed > 150 THEN 'orange' ELSE 'blue' END AS color,
       printf('<b>%s</b><br>Скорость: %.0f м/с<br>Высота: %.0f м', callsign, speed, alt) AS popup
FROM (SELECT msg_partition, msg_offset, {sql.period("msg_time", 10)} AS refresh_start, lat, lon,
             coalesce({sql.finite("speed")}, 0) AS speed, coalesce({sql.finite("alt")}, 0) AS alt,
             coalesce(callsign, 'N/A') AS callsign
      FROM (SELECT *, {sql.extract_json_fields(MAP_RECORD_SCHEMA)} FROM {sql.documents("map_messages")})
      WHERE isfinite(lat) AND isfinite(lon) AND lat <> 0 AND lon <> 0)"""


def export_map_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one GeoJSON file per live map refresh and read the features back."""
    exporter = MapFiles(spark, new_workspace_path(spark, "map-files"))
    return exporter.drain(stream_for_decoding(spark, data_dir, "map_messages")).read()


# Omits feature_json because its formatting is unspecified.
MAP_FEATURES_SQL = f"""
SELECT refresh_start, lon, lat, color, popup, count(*) OVER (PARTITION BY refresh_start) AS flights_found
FROM ({MAP_MARKERS_SQL})"""
