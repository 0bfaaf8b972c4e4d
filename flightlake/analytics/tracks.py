"""Aircraft track analytics: position fixes, hops between consecutive fixes, resampling and simplification.

Many aircraft share a factory-default ICAO address, so to avoid skew no step sends all of an address's rows to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    try_subtract,
    when,
)

from flightlake.functions.clock import epoch_to_utc_date, is_valid_epoch
from flightlake.functions.geo import (
    great_circle_km,
    has_valid_coordinates,
    wrap_degrees,
)
from flightlake.operators.picks import first_per_key
from flightlake.operators.sessions import with_session
from flightlake.operators.simplify import POINTS_PER_PIECE, simplify
from flightlake.operators.timeline import Timeline
from flightlake.records.states import has_key
from flightlake.schema import STATE_KEY

# A gap longer than MAX_GAP seconds ends a flight or track. Speeds above MAX_SPEED m/s are treated as impossible.
MAX_GAP = 900
MAX_SPEED = 400

TRACK_TIMELINE = Timeline(["icao24"], "time_position")
POSITION_COLUMNS = ("latitude", "longitude")


def fixes(states: DataFrame) -> DataFrame:
    """Deduplicate valid positions to one per aircraft and second, keeping the smallest (latitude, longitude)."""
    valid_positions = states.filter(has_key() & has_valid_coordinates()).select(
        *STATE_KEY, *POSITION_COLUMNS
    )
    return first_per_key(valid_positions, STATE_KEY, POSITION_COLUMNS)


def hop_metrics() -> dict[str, Column]:
    """Return the `seconds`, `distance_km` and `implied_speed` expressions for the hop from the `previous` fix."""
    time = col("time_position")
    previous_time = col("previous.time_position")
    seconds = coalesce(
        try_subtract(time, previous_time), time.cast("double") - previous_time
    )
    distance_km = great_circle_km(
        "previous.latitude", "previous.longitude", *POSITION_COLUMNS
    )
    return {
        "seconds": seconds,
        "distance_km": distance_km,
        "implied_speed": distance_km * 1000 / seconds,
    }


def with_hop_metrics(fix_pairs: DataFrame) -> DataFrame:
    """Add the `hop_metrics` columns to fixes that have a `previous` struct column."""
    return fix_pairs.withColumns(hop_metrics())


def detect_position_jumps(states: DataFrame) -> DataFrame:
    """Find hops between consecutive fixes whose implied speed exceeds MAX_SPEED."""
    jumps = TRACK_TIMELINE.steps(
        fixes(states), POSITION_COLUMNS, keep=hop_metrics()["implied_speed"] > MAX_SPEED
    )
    return with_hop_metrics(jumps).select(
        *STATE_KEY,
        col("previous.time_position").alias("previous_time"),
        "distance_km",
        "implied_speed"
    )


def compute_daily_distance(states: DataFrame) -> DataFrame:
    """Compute tracked distance and time per aircraft and UTC day, excluding gaps and implausible hops."""
    valid_fixes = fixes(states.filter(is_valid_epoch("time_position")))
    hops = with_hop_metrics(
        TRACK_TIMELINE.with_previous(valid_fixes, POSITION_COLUMNS, within=MAX_GAP)
    )
    is_valid_hop = col("implied_speed") <= MAX_SPEED

    def sum_valid_hops(column_name: str) -> Column:
        return F.sum(when(is_valid_hop, col(column_name)).otherwise(0))

    return hops.groupBy(
        "icao24", epoch_to_utc_date("time_position").alias("flight_day")
    ).agg(
        count("*").alias("fixes"),
        count_if(is_valid_hop).alias("hops"),
        sum_valid_hops("distance_km").alias("distance_km"),
        sum_valid_hops("seconds").cast("bigint").alias("tracked_seconds"),
    )


def resample(states: DataFrame, step: int = 30, max_gap: int = 300) -> DataFrame:
    """Resample positions at multiples of `step` seconds, interpolating across gaps of up to `max_gap` seconds."""
    fix_pairs = TRACK_TIMELINE.with_previous(
        fixes(states), POSITION_COLUMNS, within=max_gap
    )
    gap = coalesce(col("time_position") - col("previous.time_position"), lit(1))
    grid_offset = pmod("time_position", lit(step))
    # Each fix generates the sample times after the previous fix, up to and including its own time.
    samples = fix_pairs.withColumn(
        "back",
        explode(when(grid_offset < gap, sequence(grid_offset, gap - 1, lit(step)))),
    )

    is_interpolated = col("back") > 0
    fraction = (gap - col("back")) / gap
    prev_lat = col("previous.latitude")
    prev_lon = col("previous.longitude")
    delta_lat = col("latitude") - prev_lat
    delta_lon = wrap_degrees(col("longitude") - prev_lon)
    return samples.select(
        "icao24",
        (col("time_position") - col("back")).alias("grid_time"),
        when(is_interpolated, prev_lat + fraction * delta_lat)
        .otherwise(col("latitude"))
        .alias("latitude"),
        when(is_interpolated, wrap_degrees(prev_lon + fraction * delta_lon))
        .otherwise(col("longitude"))
        .alias("longitude"),
        is_interpolated.alias("interpolated"),
    )


def simplified(
    df: DataFrame, tolerance: float = 0.01, points_per_piece: int = POINTS_PER_PIECE
) -> DataFrame:
    """Simplify each track to the warehouse positions needed to draw it within `tolerance` degrees."""
    positions = df.filter(has_valid_coordinates()).select(*STATE_KEY, *POSITION_COLUMNS)
    points = with_session(positions, ["icao24"], "time_position", MAX_GAP).selectExpr(
        "icao24 AS owner",
        "session_start AS line_start",
        "session_rows AS line_points",
        "time_position AS time",
        "longitude AS x",
        "latitude AS y",
    )
    return simplify(points, tolerance, points_per_piece).selectExpr(
        "owner AS icao24",
        "time AS time_position",
        "line_start AS track_start",
        "y AS latitude",
        "x AS longitude",
    )
