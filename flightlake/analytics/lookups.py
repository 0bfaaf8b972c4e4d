"""Row lookups by transponder address, callsign and recency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number

from flightlake.functions.geo import has_valid_coordinates
from flightlake.functions.text import strip
from flightlake.operators.picks import last_per_key
from flightlake.records.states import has_key


def filter_by_address(states: DataFrame, address: str) -> DataFrame:
    """Return rows that exactly match the transponder address."""
    return states.filter(col("icao24") == address)


def filter_by_callsign(states: DataFrame, callsign: str) -> DataFrame:
    """Return rows whose trimmed callsign equals `callsign`. The substring filter is pushed down to the scan."""
    candidates = states.filter(col("callsign").contains(callsign))
    return candidates.withColumn("callsign", strip("callsign")).filter(
        col("callsign") == callsign
    )


def filter_by_stored_callsign(warehouse_rows: DataFrame, callsign: str) -> DataFrame:
    """Filter warehouse rows by callsign. Values are already trimmed, so Bloom filters and indexes can be used."""
    return warehouse_rows.filter(col("callsign") == callsign)


def get_most_recent_rows(warehouse_rows: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently ingested warehouse rows. The limit is applied before ranking."""
    newest_first = [desc("ingestion_time"), asc("icao24"), desc("time_position")]
    latest_rows = (
        warehouse_rows.filter(col("ingestion_time").isNotNull())
        .orderBy(*newest_first)
        .limit(limit)
    )
    return latest_rows.select(
        row_number().over(Window.orderBy(*newest_first)).alias("recency_rank"), "*"
    )


def get_latest_positions(states: DataFrame) -> DataFrame:
    """Return the last known position of each aircraft, with all fields taken from the same report."""
    sort_columns = [
        "time_position",
        "fetch_time",
        "latitude",
        "longitude",
        "baro_altitude",
        "velocity",
    ]
    return last_per_key(
        states.filter(has_key() & has_valid_coordinates()).select(
            "icao24", *sort_columns
        ),
        ["icao24"],
        sort_columns,
    )
