"""Plans that audit the raw topic, the archive and the warehouse table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, NumericType, StringType, StructField

from flightlake.analytics import quality, reception, topics
from flightlake.plans import sql
from flightlake.schema import STATE_SCHEMA, STATE_FIELDS
from flightlake.sources.tables import read_for_decoding, read_table


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offset ranges, missing offsets, volume and skew for each raw topic partition."""
    return topics.summarize_partitions(read_table(spark, data_dir, "flight_messages"))


PARTITION_SUMMARY_SQL = """
SELECT msg_partition, count(*) AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) - count(*) + 1 AS missing_offsets, count(msg_key) AS keyed_records,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
       min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) / sum(count(*)) OVER () AS record_share
FROM flight_messages GROUP BY 1"""


def replay_topic_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 31, 6, tzinfo=UTC),
    end: datetime = datetime(2024, 2, 1, 6, tzinfo=UTC),
) -> DataFrame:
    """Replay a time range of the raw topic, decoding keys and values as text."""
    return topics.decode_records(
        topics.filter_by_time_range(
            read_table(spark, data_dir, "flight_messages"), start, end
        )
    )


TOPIC_RANGE_SQL = """
SELECT topic, msg_partition, msg_offset, msg_time, try(decode(msg_key)) AS key_text,
       try(decode(msg_value)) AS value_text
FROM flight_messages
QUALIFY max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
    BETWEEN TIMESTAMPTZ '2024-01-31 06:00:00+00' AND TIMESTAMPTZ '2024-02-01 05:59:59.999999+00'"""


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late records that a one-minute watermark delay could drop."""
    return topics.late_records(read_table(spark, data_dir, "flight_messages"))


_RECORDS_WITH_MAX_TIME_SQL = """(
    SELECT msg_partition, msg_offset, msg_time,
           max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM flight_messages)"""

LATE_RECORDS_SQL = f"""
SELECT *, (epoch_us(newest_before) - epoch_us(msg_time)) // 1000 AS lag_ms,
       newest_before - INTERVAL 60 SECOND >= {sql.period("msg_time", 300)} + INTERVAL 5 MINUTE AS window_closed
FROM {_RECORDS_WITH_MAX_TIME_SQL} WHERE msg_time < newest_before - INTERVAL 60 SECOND"""


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each candidate watermark delay would drop, to help tune the watermark."""
    return topics.evaluate_watermark_delays(
        read_table(spark, data_dir, "flight_messages")
    )


ALLOWANCE_TRADEOFF_SQL = f"""
SELECT allowance_seconds, (SELECT count(*) FROM flight_messages) AS records, count(msg_time) AS late_records,
       count(*) FILTER (newest_before - to_seconds(allowance_seconds)
                        >= {sql.period("msg_time", 300)} + INTERVAL 5 MINUTE) AS lost_records
FROM (SELECT unnest([0, 10, 30, 60, 120, 300, 600, 1800]) AS allowance_seconds)
LEFT JOIN {_RECORDS_WITH_MAX_TIME_SQL} ON msg_time < newest_before - to_seconds(allowance_seconds)
GROUP BY 1"""


def message_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift on the raw topic: field names, JSON types, and when each was first and last seen."""
    return topics.profile_message_schemas(
        read_for_decoding(spark, data_dir, "flight_messages")
    )


SCHEMA_DRIFT_SQL = f"""
SELECT field_name,
       CASE WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN found = 'VARCHAR' THEN 'string'
            ELSE lower(found) END AS json_type,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       field_name IN {STATE_FIELDS} AS declared
FROM (SELECT * FROM (SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS found,
                            generate_subscripts(json_keys(doc), 1) AS place
                     FROM {sql.documents("flight_messages")} WHERE json_type(doc) = 'OBJECT')
      QUALIFY place = max(place) OVER (PARTITION BY msg_partition, msg_offset, field_name))
GROUP BY 1, 2"""


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and report whether their payloads differ."""
    return topics.find_duplicate_keys(
        read_for_decoding(spark, data_dir, "flight_messages")
    )


REPEATED_KEYS_SQL = f"""
SELECT icao24, time_position, count(*) AS copies, count(DISTINCT msg_value) AS variants,
       count(DISTINCT msg_partition) AS partitions_seen, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM {sql.messages()} WHERE {sql.HAS_KEY} GROUP BY 1, 2 HAVING count(*) > 1"""


def message_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the collector and consumer log lines for each message as a searchable audit trail."""
    return topics.format_log_lines(
        read_for_decoding(spark, data_dir, "flight_messages")
    )


LOG_LINES_SQL = f"""
SELECT msg_partition, msg_offset,
       'SEND: ' || coalesce(callsign, 'None') || ' (' || coalesce(icao24, 'None') || ')' AS send_line,
       'RECEIVED: ' || name || repeat(' ', 8 - length(name)) || ' (' || coalesce(icao24, 'unknown') || ')'
           AS received_line
FROM (SELECT *, coalesce(nullif({sql.strip("callsign")}, ''), 'N/A') AS name FROM {sql.messages()})
WHERE json_type(doc) = 'OBJECT'"""


def archive_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each state column in the archive: null count, distinct count, value range and maximum length."""
    return quality.profile_columns(read_table(spark, data_dir, "state_vectors"))


def _field_profile_sql(field: StructField) -> str:
    name, data_type = field.name, field.dataType
    numeric_expr = (
        sql.finite(f"CAST({name} AS DOUBLE)")
        if isinstance(data_type, NumericType)
        else "CAST(NULL AS DOUBLE)"
    )
    length_expr = (
        f"length({name})" if isinstance(data_type, StringType | ArrayType) else "NULL"
    )
    return f"""
SELECT '{name}' AS field_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
       count(DISTINCT {name}) AS distinct_values, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
       CAST(max({length_expr}) AS INT) AS max_length
FROM state_vectors"""


COLUMN_PROFILE_SQL = "\nUNION ALL".join(map(_field_profile_sql, STATE_SCHEMA))


def reconcile_archive_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch and streaming outputs, counting missing keys and mismatches per aircraft."""
    return quality.reconcile(
        read_table(spark, data_dir, "state_vectors"),
        read_table(spark, data_dir, "flights_raw"),
    )


RECONCILIATION_SQL = """
SELECT icao24, count(*) FILTER (NOT stored) AS archive_only, count(*) FILTER (NOT archived) AS table_only,
       count(*) FILTER (archived AND stored) AS in_both,
       count(*) FILTER (archived AND stored AND NOT agreeing) AS disagreeing
FROM (SELECT icao24, time_position, bool_or(a.fetch_time IS NOT NULL) AS archived,
             bool_or(t.on_ground IS NOT NULL) AS stored,
             bool_or((a.latitude, a.longitude, a.baro_altitude, a.velocity)
                     IS NOT DISTINCT FROM (t.latitude, t.longitude, t.baro_altitude, t.velocity)) AS agreeing
      FROM state_vectors a FULL JOIN flights_raw t USING (icao24, time_position)
      WHERE time_position IS NOT NULL GROUP BY 1, 2)
GROUP BY 1"""


def ingest_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from position time to warehouse ingestion, with exact percentiles per day."""
    return quality.compute_ingest_delay(read_table(spark, data_dir, "flights_raw"))


INGEST_DELAY_SQL = f"""
SELECT ingestion_day, count(*) AS stored_rows, count(*) FILTER (delay > 60) AS over_one_minute,
       count(*) FILTER (delay < 0) AS from_future,
       list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS delay_p50,
       list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS delay_p95,
       list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS delay_p99, max(delay) AS delay_max
FROM (SELECT {sql.day("ingestion_time")} AS ingestion_day, epoch_us(ingestion_time) // 1000000 - time_position AS delay
      FROM flights_raw WHERE ingestion_time IS NOT NULL AND time_position >= 0)
GROUP BY 1"""


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each receiver's traffic, bounding box and count of reports that no other receiver captured."""
    return reception.compute_receiver_coverage(
        read_table(spark, data_dir, "state_vectors")
    )


RECEIVER_COVERAGE_SQL = f"""
SELECT sensor_id, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (list_unique(sensors) = 1) AS sole_reports,
       min(latitude) FILTER (placed) AS lamin, max(latitude) FILTER (placed) AS lamax,
       min(longitude) FILTER (placed) AS lomin, max(longitude) FILTER (placed) AS lomax
FROM (SELECT *, unnest(list_distinct(sensors)) AS sensor_id, {sql.HAS_VALID_COORDINATES} AS placed FROM state_vectors) GROUP BY 1"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with in-flight signal dropouts, where an additional receiver would improve coverage."""
    return reception.find_coverage_gaps(read_table(spark, data_dir, "state_vectors"))


_CONTACTS = f"""(
    SELECT icao24, last_contact AS time_position, lat AS latitude, lon AS longitude
    FROM (SELECT *, on_ground IS NOT TRUE AND {sql.HAS_VALID_COORDINATES} AS placed,
                 if(placed, latitude, NULL) AS lat, if(placed, longitude, NULL) AS lon
          FROM state_vectors WHERE last_contact IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY lat NULLS LAST, lon) = 1)"""

COVERAGE_GAPS_SQL = f"""
SELECT CAST(floor(previous_lat) AS INT) AS lat_cell, CAST(floor(previous_lon) AS INT) AS lon_cell, count(*) AS hops,
       count(*) FILTER (seconds > 150) AS dropouts, CAST(sum(seconds) AS BIGINT) AS flown_seconds,
       CAST(sum(seconds) FILTER (seconds > 150) AS BIGINT) AS silent_seconds
FROM {sql.hops(_CONTACTS)}
WHERE seconds <= 900 AND km * 1000 / seconds <= 400 GROUP BY 1, 2 HAVING dropouts > 0"""


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ICAO addresses used by multiple aircraft at once, which makes their tracks unreliable."""
    return reception.find_address_conflicts(
        read_table(spark, data_dir, "state_vectors")
    )


SHARED_ADDRESSES_SQL = f"""
SELECT icao24, count(*) AS polls, count(*) FILTER (km > 50) AS conflicting_polls,
       min(fetch_time) FILTER (km > 50) AS first_conflict, max(fetch_time) FILTER (km > 50) AS last_conflict,
       max(km) AS widest_km
FROM (SELECT icao24, fetch_time,
             6371 * sqrt((max(x) - min(x)) ** 2 + (max(y) - min(y)) ** 2 + (max(z) - min(z)) ** 2) AS km
      FROM (SELECT *, cos(radians(latitude)) * cos(radians(longitude)) AS x,
                   cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
            FROM state_vectors WHERE {sql.IS_MAPPABLE})
      GROUP BY 1, 2)
GROUP BY 1 HAVING conflicting_polls > 0"""
