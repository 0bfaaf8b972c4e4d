"""Plans that analyze tracks, callsigns, airspace traffic and the route network."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.analytics import airspace, callsigns, movements, network, tracks
from flightlake.plans import sql
from flightlake.sources.tables import read_table


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect implausible position jumps, which indicate bad positions or an ICAO address shared by multiple aircraft."""
    return tracks.detect_position_jumps(read_table(spark, data_dir, "state_vectors"))


POSITION_JUMPS_SQL = f"""
SELECT icao24, time_position, previous_time, km AS distance_km, km * 1000 / seconds AS implied_speed
FROM {sql.TRACK_SEGMENTS} WHERE implied_speed > 400"""


def aircraft_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's tracked distance and duration per day."""
    return tracks.compute_daily_distance(read_table(spark, data_dir, "state_vectors"))


DAILY_DISTANCE_SQL = f"""
SELECT icao24, DATE '1970-01-01' + CAST(time_position // 86400 AS INT) AS flight_day, count(*) AS fixes,
       count(*) FILTER (counted) AS hops, coalesce(sum(km) FILTER (counted), 0) AS distance_km,
       CAST(coalesce(sum(seconds) FILTER (counted), 0) AS BIGINT) AS tracked_seconds
FROM (SELECT *, previous_time >= 0 AND seconds <= 900 AND km * 1000 / seconds <= 400 AS counted
      FROM {sql.TRACK_SEGMENTS} WHERE time_position BETWEEN 0 AND 253402300799)
GROUP BY 1, 2"""


def flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's reports so that flights can be counted rather than individual reports."""
    return movements.sessionize_flights(read_table(spark, data_dir, "state_vectors"))


FLIGHT_SESSIONS_SQL = f"""
WITH contacts AS (SELECT icao24, last_contact, max({sql.finite("baro_altitude")}) AS altitude,
                         max({sql.finite("velocity")}) AS speed
                  FROM state_vectors WHERE last_contact IS NOT NULL AND on_ground IS NOT TRUE GROUP BY 1, 2),
     gaps AS (SELECT *, CAST(last_contact AS HUGEINT)
                        - lag(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) AS gap FROM contacts)
SELECT icao24, CAST(breaks + 1 AS INT) AS flight_no, min(last_contact) AS start_time, max(last_contact) AS end_time,
       count(*) AS contacts, max(altitude) AS max_altitude, max(speed) AS max_velocity
FROM (SELECT *, count(*) FILTER (gap > 900) OVER (PARTITION BY icao24 ORDER BY last_contact) AS breaks FROM gaps)
GROUP BY 1, 2"""


def flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each stored track into ground, climb, level and descent phases."""
    return movements.segment_flight_phases(read_table(spark, data_dir, "flights_raw"))


FLIGHT_PHASES_SQL = """
WITH phased AS (SELECT *, CASE WHEN on_ground THEN 'ground' WHEN vertical_rate > 1.5 THEN 'climb'
                               WHEN vertical_rate < -1.5 THEN 'descent' ELSE 'level' END AS phase
                FROM flights_raw WHERE on_ground OR isfinite(vertical_rate)),
     marked AS (SELECT *, phase <> lag(phase) OVER track
                          OR CAST(time_position AS HUGEINT) - lag(time_position) OVER track > 900 AS opens
                FROM phased WINDOW track AS (PARTITION BY icao24 ORDER BY time_position))
SELECT icao24, min(time_position) AS start_time, max(time_position) AS end_time, phase, count(*) AS reports,
       first(baro_altitude ORDER BY time_position) AS start_altitude,
       last(baro_altitude ORDER BY time_position) AS end_altitude
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icao24 ORDER BY time_position) AS stretch FROM marked)
GROUP BY icao24, stretch, phase"""


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings from transitions in the `on_ground` flag."""
    return movements.detect_takeoffs_and_landings(
        read_table(spark, data_dir, "flights_raw")
    )


MOVEMENTS_SQL = """
SELECT icao24, time_position, if(on_ground, 'landing', 'takeoff') AS movement, CAST(gap AS BIGINT) AS gap_seconds,
       unnest(if(on_ground, here, earlier))
FROM (SELECT *, CAST(time_position AS HUGEINT) - lag(time_position) OVER track AS gap,
             lag(on_ground) OVER track AS was_on_ground, lag(here) OVER track AS earlier
      FROM (SELECT *, struct_pack(callsign, latitude, longitude) AS here FROM flights_raw)
      WINDOW track AS (PARTITION BY icao24 ORDER BY time_position))
WHERE on_ground <> was_on_ground AND gap <= 900"""


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and location of each turnaround, from a landing to the next takeoff."""
    return movements.find_turnarounds(read_table(spark, data_dir, "flights_raw"))


TURNAROUNDS_SQL = f"""
SELECT icao24, landed, took_off, took_off - landed AS ground_seconds, callsign AS arrival_callsign,
       departure_callsign, latitude, longitude
FROM (SELECT *, time_position AS landed, lead(time_position) OVER track AS took_off,
             lead(movement) OVER track AS next_movement, lead(callsign) OVER track AS departure_callsign,
             {sql.distance_km("lat", "lon", "lead(lat) OVER track", "lead(lon) OVER track")} AS km
      FROM (SELECT *, if({sql.HAS_VALID_COORDINATES}, latitude, NULL) AS lat, if({sql.HAS_VALID_COORDINATES}, longitude, NULL) AS lon
            FROM ({MOVEMENTS_SQL}))
      WINDOW track AS (PARTITION BY icao24 ORDER BY time_position))
WHERE movement = 'landing' AND next_movement = 'takeoff' AND km <= 15 AND CAST(took_off AS HUGEINT) - landed <= 86400"""


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect continuous turns of at least 360 degrees, which suggest an aircraft is holding before landing."""
    return movements.detect_holding_patterns(read_table(spark, data_dir, "flights_raw"))


HOLDING_PATTERNS_SQL = """
WITH steps AS (SELECT icao24, time_position, lag(time_position) OVER track AS began,
                      (CAST(floor(true_track) - floor(lag(true_track) OVER track) AS INT) + 539) % 360 - 179 AS turn
               FROM flights_raw WHERE NOT on_ground AND true_track BETWEEN 0 AND 360
               WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)),
     ways AS (SELECT *, if(CAST(time_position AS HUGEINT) - began <= 120 AND abs(turn) >= 10, sign(turn), 0) AS way
              FROM steps),
     runs AS (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position)
                        - row_number() OVER (PARTITION BY icao24, way ORDER BY time_position) AS run FROM ways)
SELECT icao24, min(began) AS start_time, max(time_position) AS end_time, if(way > 0, 'right', 'left') AS direction,
       CAST(abs(sum(turn)) AS BIGINT) AS degrees_turned
FROM runs WHERE way <> 0 GROUP BY icao24, way, run HAVING degrees_turned >= 360"""


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group archived emergency squawks into episodes, as the batch counterpart of the streaming alerts."""
    return movements.find_emergency_episodes(
        read_table(spark, data_dir, "state_vectors")
    )


EMERGENCY_EPISODES_SQL = f"""
SELECT icao24, squawk, min(fetch_time) AS first_seen, max(fetch_time) AS last_seen, count(*) AS reports,
       min({sql.finite("baro_altitude")}) AS min_altitude, max({sql.finite("baro_altitude")}) AS max_altitude,
       bool_or(on_ground IS TRUE) AS seen_on_ground
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icao24, squawk ORDER BY fetch_time) AS episode
      FROM (SELECT *, lag(fetch_time) OVER (PARTITION BY icao24, squawk ORDER BY fetch_time)
                      < fetch_time - INTERVAL 600 SECOND AS opens
            FROM state_vectors WHERE squawk IN ('7500', '7600', '7700')))
GROUP BY icao24, squawk, episode"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks onto a common 30-second time grid."""
    return tracks.resample(read_table(spark, data_dir, "state_vectors"))


RESAMPLED_TRACKS_SQL = f"""
SELECT icao24, time_position AS grid_time, latitude, longitude, false AS interpolated
FROM {sql.POSITION_FIXES} WHERE time_position % 30 = 0
UNION ALL
SELECT icao24, previous_time + elapsed, lat, CASE WHEN abs(lon) > 180 THEN lon - 360 * sign(lon) ELSE lon END, true
FROM (SELECT *, previous_lat + elapsed / seconds * (latitude - previous_lat) AS lat,
             previous_lon + elapsed / seconds * if(abs(east) > 180, east - 360 * sign(east), east) AS lon
      FROM (SELECT *, longitude - previous_lon AS east, unnest(range(1, CAST(seconds AS BIGINT))) AS elapsed
            FROM {sql.TRACK_SEGMENTS} WHERE seconds <= 300))
WHERE (previous_time + elapsed) % 30 = 0"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify stored tracks to the points needed for rendering."""
    return tracks.simplified(read_table(spark, data_dir, "flights_raw"))


def fill_missing_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a missing callsign, forward-filled from the aircraft's most recent callsign."""
    return callsigns.forward_fill_callsigns(
        read_table(spark, data_dir, "state_vectors")
    )


_NAMES = f"(SELECT icao24, fetch_time, nullif({sql.strip('callsign')}, '') AS name FROM state_vectors)"

FILLED_CALLSIGNS_SQL = f"""
SELECT blank.icao24, blank.fetch_time, named.name AS filled_callsign, named.fetch_time AS named_at
FROM {_NAMES} blank LEFT JOIN {_NAMES} named ON named.icao24 = blank.icao24 AND named.name IS NOT NULL
    AND named.fetch_time BETWEEN blank.fetch_time - INTERVAL 30 MINUTE AND blank.fetch_time
WHERE blank.name IS NULL
QUALIFY row_number() OVER (PARTITION BY blank.icao24, blank.fetch_time ORDER BY named_at DESC, filled_callsign) = 1"""


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each aircraft's callsign history with validity intervals."""
    return callsigns.build_callsign_history(
        read_table(spark, data_dir, "state_vectors")
    )


CALLSIGN_HISTORY_SQL = f"""
SELECT icao24, min(fetch_time) AS valid_from,
       lead(min(fetch_time)) OVER (PARTITION BY icao24 ORDER BY min(fetch_time)) AS valid_to,
       max(fetch_time) AS last_seen, name AS callsign, count(*) AS polls
FROM (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY fetch_time)
                - row_number() OVER (PARTITION BY icao24, name ORDER BY fetch_time) AS run
      FROM (SELECT icao24, fetch_time, min(name) AS name FROM {_NAMES} WHERE name IS NOT NULL GROUP BY 1, 2))
GROUP BY icao24, name, run"""


def fleet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft into fleets using connected components over shared callsigns."""
    return callsigns.assign_fleets(read_table(spark, data_dir, "state_vectors"))


def poll_to_poll_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft that appeared and disappeared between consecutive polls."""
    return airspace.compute_aircraft_churn(read_table(spark, data_dir, "state_vectors"))


POLL_TURNOVER_SQL = """
SELECT fetch_time, previous_fetch, len(seen) AS aircraft, len(seen) - len(list_intersect(seen, earlier)) AS appeared,
       len(earlier) - len(list_intersect(seen, earlier)) AS vanished
FROM (SELECT *, lag(fetch_time) OVER polls AS previous_fetch, coalesce(lag(seen) OVER polls, []) AS earlier
      FROM (SELECT fetch_time, list(DISTINCT icao24) AS seen FROM state_vectors GROUP BY 1)
      WINDOW polls AS (ORDER BY fetch_time))"""


def watch_box_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and peak traffic for each monitored bounding box."""
    boxes = read_table(spark, data_dir, "watch_boxes")
    return airspace.get_traffic_by_box(
        read_table(spark, data_dir, "state_vectors"), boxes
    )


BOX_TRAFFIC_SQL = f"""
WITH inside AS (SELECT box_id, icao24, fetch_time FROM state_vectors JOIN watch_boxes ON {sql.IN_BOX}),
     totals AS (SELECT box_id, count(*) AS reports, count(DISTINCT icao24) AS aircraft FROM inside GROUP BY 1),
     peaks AS (SELECT box_id, fetch_time AS peak_time, count(DISTINCT icao24) AS peak FROM inside GROUP BY 1, 2
               QUALIFY row_number() OVER (PARTITION BY box_id ORDER BY peak DESC, fetch_time) = 1)
SELECT box_id, box_name, coalesce(reports, 0) AS reports, coalesce(aircraft, 0) AS aircraft,
       coalesce(peak, 0) AS peak_aircraft, peak_time
FROM watch_boxes LEFT JOIN totals USING (box_id) LEFT JOIN peaks USING (box_id)"""


def watch_box_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize aircraft positions into visits to each monitored bounding box, from entry to exit."""
    boxes = read_table(spark, data_dir, "watch_boxes")
    return airspace.sessionize_box_visits(
        read_table(spark, data_dir, "state_vectors"), boxes
    )


BOX_VISITS_SQL = f"""
SELECT box_id, icao24, min(time_position) AS entered, max(time_position) AS last_inside, count(*) AS fixes
FROM (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY box_id, icao24 ORDER BY time_position) AS visit
      FROM (SELECT *, seconds > 900 OR previous_time IS DISTINCT FROM
                      lag(time_position) OVER (PARTITION BY box_id, icao24 ORDER BY time_position) AS enters
            FROM {sql.TRACK_SEGMENTS} JOIN watch_boxes ON {sql.IN_BOX}))
GROUP BY box_id, icao24, visit"""


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft within the horizontal and vertical separation thresholds in the same poll."""
    return airspace.find_close_approaches(read_table(spark, data_dir, "state_vectors"))


CLOSE_APPROACHES_SQL = f"""
WITH airborne AS (SELECT * FROM state_vectors
                  WHERE on_ground IS NOT TRUE AND isfinite(baro_altitude) AND {sql.HAS_VALID_COORDINATES})
SELECT a.fetch_time, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
       min({sql.distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")}) AS distance_km
FROM airborne a JOIN airborne b ON a.fetch_time = b.fetch_time AND a.icao24 < b.icao24
WHERE abs(a.baro_altitude - b.baro_altitude) < 300 GROUP BY 1, 2, 3 HAVING distance_km < 9.26"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and median duration for each origin-destination pair."""
    return network.compute_traffic_flows(read_table(spark, data_dir, "state_vectors"))


LEGS_SQL = f"""
SELECT icao24, lag(place) OVER track AS origin, place AS destination,
       CAST(time_position AS HUGEINT) - lag(time_position) OVER track AS seconds
FROM (SELECT DISTINCT icao24, time_position, latitude, longitude,
             CAST(floor(latitude) AS INT) || ':' || CAST(floor(longitude) AS INT) AS place
      FROM state_vectors WHERE on_ground AND time_position IS NOT NULL AND {sql.HAS_VALID_COORDINATES})
WINDOW track AS (PARTITION BY icao24 ORDER BY time_position, latitude, longitude)
QUALIFY seconds BETWEEN 600 AND 21600 AND origin <> destination"""

FLOWS_SQL = f"""
SELECT origin, destination, count(*) AS legs, count(DISTINCT icao24) AS aircraft,
       CAST(min(seconds) AS BIGINT) AS least_seconds, median(CAST(seconds AS DOUBLE)) AS median_seconds
FROM ({LEGS_SQL}) GROUP BY 1, 2"""


def route_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their centrality in the graph of flight legs."""
    return network.rank_hubs(read_table(spark, data_dir, "state_vectors"))


def routes_from_main_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest paths from the busiest hub to each location, by leg count and by duration."""
    return network.find_shortest_paths_from_hub(
        read_table(spark, data_dir, "state_vectors")
    )


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields as spatially connected clusters of on-ground reports."""
    return network.detect_airfields(read_table(spark, data_dir, "state_vectors"))
