"""Plans that replay a stored table through a streaming dashboard or alert."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.plans import sql
from flightlake.sources.replay import Replay
from flightlake.sources.tables import read_table
from flightlake.storage import new_workspace_path
from flightlake.streaming.alerts import EmergencyAlerts, ResendFilter
from flightlake.streaming.contact import ContactSessions, SignalLossAlerts
from flightlake.streaming.dashboards import (
    BoxOccupancy,
    CountryView,
    EventTimeWindows,
    LatestState,
    SlidingHourStats,
    WindowStats,
)


def _build_raw_topic_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(read_table(spark, data_dir, "flight_messages"))


def _build_velocity_replay(spark: SparkSession, data_dir: str) -> Replay:
    states_df = read_table(spark, data_dir, "state_vectors")
    return Replay(
        states_df.select("fetch_time", "origin_country", "velocity"), time="fetch_time"
    )


def country_statistics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-country statistics incrementally as rows are appended, without rescanning history."""
    return (
        CountryView(spark, new_workspace_path(spark, "country-view"))
        .play(_build_velocity_replay(spark, data_dir))
        .read()
    )


COUNTRY_VIEW_SQL = """
SELECT origin_country, count(*) AS total_flights, count(velocity) AS velocity_count,
       avg(velocity) AS avg_velocity, max(velocity) AS max_velocity
FROM state_vectors GROUP BY 1"""


def stream_window_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain message counts and mean speed per country over five-minute tumbling windows."""
    return (
        WindowStats(spark, new_workspace_path(spark, "window-stats"))
        .play(_build_raw_topic_replay(spark, data_dir))
        .read()
    )


MESSAGE_WINDOWS_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, origin_country, count(*) AS flight_count,
       avg(velocity) AS avg_velocity
FROM (SELECT *, {sql.period("msg_time", 300)} AS window_start FROM {sql.messages()}) GROUP BY ALL"""


def stream_sliding_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-country statistics over a one-hour window that slides every five minutes."""
    return (
        SlidingHourStats(spark, new_workspace_path(spark, "sliding-hour"))
        .play(_build_velocity_replay(spark, data_dir))
        .read()
    )


SLIDING_HOUR_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, origin_country, count(*) AS flight_count,
       avg(velocity) AS avg_velocity
FROM (SELECT *, {sql.period("fetch_time", 300)} - to_minutes(unnest(range(0, 60, 5))) AS window_start
      FROM state_vectors)
GROUP BY ALL"""


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages in five-minute event-time windows, dropping late data with a one-minute watermark."""
    windows = EventTimeWindows(spark, new_workspace_path(spark, "event-time")).play(
        _build_raw_topic_replay(spark, data_dir)
    )
    windows.report_dropped()
    return windows.read()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table with the latest position of each aircraft."""
    return (
        LatestState(spark, new_workspace_path(spark, "latest-state"))
        .play(_build_raw_topic_replay(spark, data_dir))
        .read()
    )


LATEST_STATE_SQL = f"""
SELECT icao24, time_position, callsign, latitude, longitude, baro_altitude, velocity, msg_time
FROM {sql.messages()} WHERE {sql.HAS_KEY} AND {sql.HAS_VALID_COORDINATES}
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC, {sql.ARRIVAL_ORDER_BY}) = 1"""


def stream_box_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft in each monitored bounding box per five-minute window."""
    occupancy = BoxOccupancy(
        spark,
        new_workspace_path(spark, "occupancy"),
        read_table(spark, data_dir, "watch_boxes"),
    )
    return occupancy.play(_build_raw_topic_replay(spark, data_dir)).read()


BOX_OCCUPANCY_SQL = f"""
SELECT box_id, {sql.period("msg_time", 300)} AS window_start, count(*) AS messages, count(DISTINCT icao24) AS aircraft
FROM {sql.messages()} JOIN watch_boxes ON {sql.IN_BOX} WHERE icao24 IS NOT NULL GROUP BY 1, 2"""


def stream_suppress_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate keyed messages, dropping those resent within one minute."""
    return (
        ResendFilter(spark, new_workspace_path(spark, "resends"))
        .play(_build_raw_topic_replay(spark, data_dir))
        .read()
    )


DEDUPLICATED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, icao24, time_position FROM {sql.messages()} WHERE {sql.HAS_KEY}
QUALIFY coalesce(lag(msg_time) OVER (PARTITION BY icao24, time_position ORDER BY {sql.ARRIVAL_ORDER_BY})
                 < msg_time - INTERVAL 60 SECOND, true)"""


def stream_emergency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time an aircraft starts sending an emergency squawk code."""
    return (
        EmergencyAlerts(spark, new_workspace_path(spark, "emergencies"))
        .play(_build_raw_topic_replay(spark, data_dir))
        .read()
    )


EMERGENCY_ALERTS_SQL = f"""
SELECT icao24, squawk, msg_time AS alert_time, latitude, longitude
FROM {sql.messages()} WHERE icao24 IS NOT NULL AND squawk IN ('7500', '7600', '7700')
QUALIFY coalesce(lag(msg_time) OVER (PARTITION BY icao24, squawk ORDER BY {sql.ARRIVAL_ORDER_BY})
                 < msg_time - INTERVAL 600 SECOND, true)"""


def stream_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's messages into periods of continuous contact, including open sessions."""
    return (
        ContactSessions(spark, new_workspace_path(spark, "sessions"))
        .play(_build_raw_topic_replay(spark, data_dir))
        .read()
    )


CONTACT_SESSIONS_SQL = f"""
SELECT icao24, min(msg_time) AS first_seen, max(msg_time) AS last_seen, count(*) AS messages,
       max({sql.finite("velocity")}) AS max_velocity
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icao24 ORDER BY {sql.ARRIVAL_ORDER_BY}) AS session_no
      FROM (SELECT *, lag(msg_time) OVER (PARTITION BY icao24 ORDER BY {sql.ARRIVAL_ORDER_BY})
                      < msg_time - INTERVAL 900 SECOND AS opens
            FROM {sql.messages()} WHERE icao24 IS NOT NULL))
GROUP BY icao24, session_no"""


def stream_signal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an airborne aircraft sends no messages for more than five minutes."""
    # Replays are ordered by time, so there is no need to wait for late data.
    alerts = SignalLossAlerts(
        spark, new_workspace_path(spark, "signal-loss"), lateness=0
    )
    return alerts.play(_build_raw_topic_replay(spark, data_dir)).read()


SIGNAL_LOSS_SQL = f"""
SELECT icao24, msg_time AS last_seen, latitude, longitude
FROM (SELECT *, lead(msg_time) OVER (PARTITION BY icao24 ORDER BY {sql.ARRIVAL_ORDER_BY}) AS next_time
      FROM {sql.messages()} WHERE icao24 IS NOT NULL)
WHERE on_ground IS NOT TRUE
    AND coalesce(next_time, (SELECT max(msg_time) FROM flight_messages)) > msg_time + INTERVAL 300 SECOND"""
