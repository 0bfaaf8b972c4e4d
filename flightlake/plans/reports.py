"""Plans for country reports, approximate aggregations, lookups and map layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from flightlake.analytics import countries, estimates, lookups, maps
from flightlake.jobs import archive
from flightlake.plans import sql
from flightlake.sinks.parquet import stored
from flightlake.sources.tables import read_table, table_path
from flightlake.storage import new_workspace_path


def archive_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries in the archive by report count, with mean and maximum speed."""
    return archive.analyse(spark, table_path(data_dir, "state_vectors"))


COUNTRY_STATS_SQL = f"""
SELECT origin_country,
       CAST(row_number() OVER (ORDER BY count(*) DESC, origin_country NULLS LAST) AS INT) AS country_rank,
       {sql.VELOCITY_STATS}
FROM state_vectors GROUP BY 1"""


def last_hour_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report count and mean speed per country for the hour ending at the archive's latest poll."""
    states_df = read_table(spark, data_dir, "state_vectors")
    (latest_fetch_micros,) = states_df.agg(unix_micros(F.max("fetch_time"))).first()
    return countries.compute_last_hour_stats(
        states_df, as_of=timestamp_micros(lit(latest_fetch_micros or 0))
    )


LAST_HOUR_SQL = """
SELECT origin_country,
       CAST(row_number() OVER (ORDER BY count(*) DESC, origin_country NULLS LAST) AS INT) AS country_rank,
       count(*) AS flight_count, avg(velocity) AS avg_velocity
FROM state_vectors WHERE fetch_time >= (SELECT max(fetch_time) FROM state_vectors) - INTERVAL 1 HOUR GROUP BY 1"""


def window_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country statistics in five-minute windows over the whole archive."""
    return countries.window_stats(read_table(spark, data_dir, "state_vectors"))


WINDOW_STATS_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, origin_country, count(*) AS flight_count,
       count(DISTINCT icao24) AS aircraft, avg(velocity) AS avg_velocity
FROM (SELECT *, {sql.period("fetch_time", 300)} AS window_start FROM state_vectors) GROUP BY ALL"""


def daily_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day and country, with subtotals for each and a grand total."""
    return countries.build_daily_report(read_table(spark, data_dir, "state_vectors"))


DAILY_REPORT_SQL = f"""
SELECT ['day_country', 'day', 'country', 'all'][grouping(fetch_day, origin_country) + 1] AS report_level,
       fetch_day, origin_country, count(*) AS reports, count(*) FILTER (on_ground IS NOT TRUE) AS airborne_reports,
       count(DISTINCT icao24) AS aircraft, avg(speed) AS avg_velocity, max(speed) AS max_velocity
FROM (SELECT *, {sql.day("fetch_time")} AS fetch_day, {sql.finite("velocity")} AS speed FROM state_vectors)
GROUP BY CUBE (fetch_day, origin_country) HAVING count(*) > 0"""


def hourly_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active aircraft per country and hour, with the previous day for comparison."""
    return countries.compute_hourly_trend(read_table(spark, data_dir, "state_vectors"))


HOURLY_TREND_SQL = f"""
WITH counts AS (SELECT {sql.period("fetch_time", 3600)} AS hour_start, origin_country,
                       count(DISTINCT icao24) AS aircraft
                FROM state_vectors GROUP BY 1, 2),
     grid AS (SELECT unnest((SELECT list(DISTINCT hour_start) FROM counts)) AS hour_start, origin_country
              FROM (SELECT DISTINCT origin_country FROM counts)),
     series AS (SELECT grid.*, coalesce(aircraft, 0) AS aircraft FROM grid LEFT JOIN counts
                ON grid.hour_start = counts.hour_start
                AND grid.origin_country IS NOT DISTINCT FROM counts.origin_country)
SELECT *, max(aircraft) OVER (country RANGE BETWEEN 86400 PRECEDING AND 86400 PRECEDING) AS day_before,
       avg(aircraft) OVER (country RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING) AS trailing_mean
FROM series WINDOW country AS (PARTITION BY origin_country ORDER BY epoch(hour_start))"""


def fastest_aircraft_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest aircraft per country."""
    return countries.get_fastest_aircraft(read_table(spark, data_dir, "state_vectors"))


FASTEST_AIRCRAFT_SQL = """
SELECT origin_country,
       CAST(row_number() OVER (PARTITION BY origin_country ORDER BY velocity DESC, icao24) AS INT) AS speed_rank,
       icao24, velocity AS max_velocity, fetch_time AS reached_at
FROM (SELECT * FROM state_vectors WHERE isfinite(velocity)
      QUALIFY row_number() OVER (PARTITION BY origin_country, icao24 ORDER BY velocity DESC, fetch_time) = 1)
QUALIFY speed_rank <= 3"""


def preset_box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per country, the archived reports in each preset bounding box and those with a drawable position."""
    return countries.count_reports_by_box(read_table(spark, data_dir, "state_vectors"))


BOX_COUNTS_SQL = """
SELECT origin_country, count(*) AS reports,
       count(*) FILTER (isfinite(latitude) AND isfinite(longitude) AND latitude <> 0 AND longitude <> 0) AS drawable,
       count(*) FILTER (latitude BETWEEN 35 AND 70 AND longitude BETWEEN -10 AND 40) AS in_wide,
       count(*) FILTER (latitude BETWEEN 35 AND 60 AND longitude BETWEEN -10 AND 30) AS in_narrow
FROM state_vectors GROUP BY 1"""


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per country and day, then estimate distinct aircraft from the stored sketches alone."""
    sketches_df = estimates.build_aircraft_sketches(
        read_table(spark, data_dir, "state_vectors")
    )
    return estimates.estimate_distinct_aircraft(
        stored(sketches_df, new_workspace_path(spark, "sketches"))
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of airborne speed per country."""
    return estimates.estimate_speed_quantiles(
        read_table(spark, data_dir, "state_vectors")
    )


def frequent_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ICAO addresses that account for at least 0.1% of reports."""
    return estimates.find_frequent_aircraft(
        read_table(spark, data_dir, "state_vectors")
    )


def lookup_by_address(
    spark: SparkSession, data_dir: str, address: str = "3779b1"
) -> DataFrame:
    """Return all warehouse rows for one ICAO address."""
    return lookups.filter_by_address(
        read_table(spark, data_dir, "flights_raw"), address
    )


ADDRESS_HISTORY_SQL = "SELECT * FROM flights_raw WHERE icao24 = '3779b1'"


def lookup_by_callsign(
    spark: SparkSession, data_dir: str, callsign: str = "QXV101"
) -> DataFrame:
    """Return all archived reports for one callsign, regardless of aircraft."""
    return lookups.filter_by_callsign(
        read_table(spark, data_dir, "state_vectors"), callsign
    )


CALLSIGN_REPORTS_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({sql.strip("callsign")} AS callsign) FROM state_vectors) WHERE callsign = 'QXV101'"""


def most_recent_rows(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the most recently ingested rows of the warehouse table."""
    return lookups.get_most_recent_rows(
        read_table(spark, data_dir, "flights_raw"), limit
    )


RECENT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingestion_time DESC, icao24, time_position DESC) AS INT) AS recency_rank, *
FROM flights_raw WHERE ingestion_time IS NOT NULL QUALIFY recency_rank <= 100"""


def latest_position_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position of each aircraft in the archive."""
    return lookups.get_latest_positions(read_table(spark, data_dir, "state_vectors"))


LATEST_POSITIONS_SQL = f"""
SELECT icao24, time_position, fetch_time, latitude, longitude, baro_altitude, velocity
FROM state_vectors WHERE time_position IS NOT NULL AND {sql.HAS_VALID_COORDINATES}
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC, fetch_time DESC, latitude DESC,
                           longitude DESC, baro_altitude DESC NULLS LAST, velocity DESC NULLS LAST) = 1"""


def speed_class_by_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports in each of the map's three speed classes per altitude band."""
    return maps.count_by_speed_and_altitude(
        read_table(spark, data_dir, "state_vectors")
    )


SPEED_CLASSES_SQL = """
SELECT CASE WHEN isfinite(baro_altitude) THEN CAST(least(greatest(floor(baro_altitude / 1000), 0), 15) AS INT) END
           AS band,
       count(*) FILTER (speed > 250) AS red, count(*) FILTER (speed > 150 AND speed <= 250) AS orange,
       count(*) FILTER (speed <= 150) AS blue, count(*) AS reports
FROM (SELECT *, if(NOT isnan(velocity), velocity, 0) AS speed FROM state_vectors) GROUP BY 1"""


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic heat map at three zoom levels."""
    return maps.build_density_grid(read_table(spark, data_dir, "state_vectors"))


DENSITY_GRID_SQL = f"""
SELECT cell_minutes, CAST(floor(latitude / (cell_minutes / 60)) AS INT) AS lat_cell,
       CAST(floor(longitude / (cell_minutes / 60)) AS INT) AS lon_cell, count(*) AS reports,
       count(DISTINCT icao24) AS aircraft, avg({sql.finite("velocity")}) AS avg_velocity
FROM (SELECT *, unnest([240, 60, 15]) AS cell_minutes FROM state_vectors WHERE {sql.IS_MAPPABLE}) GROUP BY 1, 2, 3"""


def altitude_offset_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geometric minus barometric altitude per hour and grid cell, for converting between the two."""
    return maps.compute_altitude_offsets(read_table(spark, data_dir, "state_vectors"))


ALTITUDE_OFFSETS_SQL = f"""
SELECT {sql.period("fetch_time", 3600)} AS hour_start, CAST(floor(latitude / 4) AS INT) AS lat_cell,
       CAST(floor(longitude / 4) AS INT) AS lon_cell, count(*) AS reports, avg(metres) AS avg_offset,
       min(metres) AS min_offset, max(metres) AS max_offset
FROM (SELECT *, geo_altitude - baro_altitude AS metres FROM state_vectors)
WHERE on_ground IS NOT TRUE AND {sql.IS_MAPPABLE} AND metres BETWEEN -1500 AND 1500 GROUP BY 1, 2, 3"""


def sample_map_points(
    spark: SparkSession, data_dir: str, points_per_cell: int = 20, seed: int = 0
) -> DataFrame:
    """Sample stored positions stratified by grid cell, so a history map stays small but covers low-traffic regions."""
    return maps.sample_points(
        read_table(spark, data_dir, "flights_raw"), points_per_cell, seed
    )
