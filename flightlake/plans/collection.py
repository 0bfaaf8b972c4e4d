"""Plans that process raw API responses from the landing table."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.analytics import quality
from flightlake.jobs.snapshots import LINEAGE_FIELDS, collect, export_csv
from flightlake.plans import sql
from flightlake.records.snapshots import parse_responses, explode_snapshot_states
from flightlake.records.states import with_message_fields
from flightlake.schema import STATE_SCHEMA, STATE_FIELDS
from flightlake.sinks.csv import read_snapshots
from flightlake.sources.tables import read_for_decoding
from flightlake.sources.topics import FolderTopic
from flightlake.storage import new_workspace_path

_RESPONSES = f"""(
    SELECT *, {sql.extract_json_value("$.time", "bigint")} AS time,
           CASE WHEN json_type(doc, '$.states') = 'ARRAY' THEN json_extract(doc, '$.states[*]') END AS states
    FROM {sql.documents("api_snapshots", "body")})"""

_STATES = f"""(
    SELECT snapshot_id, time, is_last, CAST(place - 1 AS INT) AS state_index,
           {", ".join(f"{sql.extract_json_value(f'$[{i}]', f.dataType.simpleString())} AS {f.name}" for i, f in enumerate(STATE_SCHEMA))}
    FROM (SELECT snapshot_id, time, is_last, unnest(states) AS doc, generate_subscripts(states, 1) AS place
          FROM (SELECT *, snapshot_id = max(snapshot_id) OVER (PARTITION BY time) AS is_last FROM {_RESPONSES}
                WHERE http_status = 200 AND time IS NOT NULL AND states IS NOT NULL))
    WHERE json_array_length(doc) > 0)"""


def collect_snapshots_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each state vector in the wide bounding box as JSON and return the decoded messages."""
    topic = FolderTopic(
        spark, f"{new_workspace_path(spark, 'collect')}/raw_flights", **LINEAGE_FIELDS
    )
    collect(read_for_decoding(spark, data_dir, "api_snapshots"), topic, batch="landed")
    decoded_messages = with_message_fields(
        topic.read(), *STATE_FIELDS, quoted_numbers=True
    )
    return decoded_messages.select(*LINEAGE_FIELDS, *STATE_FIELDS)


COLLECTED_STATES_SQL = f"""
SELECT snapshot_id, state_index, {sql.FIELDS} FROM {_STATES}
WHERE latitude BETWEEN 35 AND 70 AND longitude BETWEEN -10 AND 40"""


def export_snapshots_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each snapshot's state vectors in the narrow bounding box to CSV and read the files back."""
    output_dir = new_workspace_path(spark, "export")
    export_csv(read_for_decoding(spark, data_dir, "api_snapshots"), output_dir)
    return read_snapshots(spark, output_dir)


EXPORTED_STATES_SQL = f"""
SELECT {sql.FIELDS}, to_timestamp(time) AS fetch_time FROM {_STATES}
WHERE is_last AND time BETWEEN 0 AND 253402300799 AND latitude BETWEEN 35 AND 60 AND longitude BETWEEN -10 AND 30"""


def first_states_per_snapshot(
    spark: SparkSession, data_dir: str, max_entries: int = 101
) -> DataFrame:
    """Return the collector's throttled feed: state vectors from the first `max_entries` entries of each snapshot."""
    states = explode_snapshot_states(
        parse_responses(read_for_decoding(spark, data_dir, "api_snapshots")),
        max_entries,
    )
    return states.select("snapshot_id", "state_index", *STATE_FIELDS)


FIRST_STATES_SQL = f"SELECT snapshot_id, state_index, {sql.FIELDS} FROM {_STATES} WHERE state_index < 101"


def snapshot_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API poll outcomes and state vector counts per day."""
    return quality.summarize_poll_health(
        read_for_decoding(spark, data_dir, "api_snapshots")
    )


POLL_HEALTH_SQL = f"""
SELECT {sql.day("received_at")} AS poll_day, count(*) AS polls,
       count(*) FILTER (http_status <> 200) AS failed,
       count(*) FILTER (http_status = 200 AND time IS NULL) AS unreadable,
       count(*) FILTER (entries > 0) AS with_states, count(*) FILTER (entries = 0) AS without_states,
       CAST(coalesce(sum(entries), 0) AS BIGINT) AS states_received,
       CAST(coalesce(max(entries), 0) AS INT) AS largest_snapshot
FROM (SELECT *, CASE WHEN http_status = 200 AND time IS NOT NULL THEN coalesce(len(states), 0) END AS entries
      FROM {_RESPONSES})
GROUP BY 1"""
