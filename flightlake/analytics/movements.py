"""Aircraft movement detection: flights, flight phases, takeoffs, landings, holding patterns and emergencies.

Functions that take `warehouse_rows` require rows to be unique on (icao24, time_position), as in the warehouse table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    floor,
    lit,
    pmod,
    size,
    timestamp_micros,
    try_subtract,
    unix_micros,
    when,
)

from flightlake.analytics.tracks import MAX_GAP, POSITION_COLUMNS, TRACK_TIMELINE
from flightlake.functions.clock import DAY, MICROS
from flightlake.functions.geo import great_circle_km, has_valid_coordinates
from flightlake.functions.numbers import finite
from flightlake.operators.sessions import session_spans
from flightlake.records.states import EMERGENCY_SESSION_GAP, is_airborne, is_emergency
from flightlake.schema import STATE_KEY

# Maximum time gap and minimum heading change between consecutive reports in a holding pattern.
MAX_TURN_SECONDS = 120
MIN_TURN_DEGREES = 10

# Maximum absolute vertical rate for level flight, in m/s (about 300 feet per minute).
LEVEL_RATE = 1.5

# Approximate diameter of the largest airfields, in kilometres.
AIRFIELD_KM = 15


def sessionize_flights(states: DataFrame) -> DataFrame:
    """Sessionize each aircraft's airborne contacts into one row per flight, splitting on gaps over MAX_GAP."""
    contacts = states.filter(col("last_contact").isNotNull() & is_airborne())
    spans = session_spans(
        contacts,
        ["icao24"],
        "last_contact",
        MAX_GAP,
        # The set size is bounded because a span contains fewer than MAX_GAP distinct seconds.
        size(collect_set("last_contact")).alias("contacts"),
        F.max(finite("baro_altitude")).alias("max_altitude"),
        F.max(finite("velocity")).alias("max_velocity"),
    )
    return spans.groupBy("icao24", col("session_no").alias("flight_no")).agg(
        F.min("span_start").alias("start_time"),
        F.max("span_end").alias("end_time"),
        F.sum("contacts").alias("contacts"),
        F.max("max_altitude").alias("max_altitude"),
        F.max("max_velocity").alias("max_velocity"),
    )


def segment_flight_phases(warehouse_rows: DataFrame) -> DataFrame:
    """Return one row per 'ground', 'climb', 'level' or 'descent' segment, splitting on gaps over MAX_GAP.

    Airborne rows without a finite vertical rate cannot be classified and are skipped.
    """
    rate = finite("vertical_rate")
    phase = (
        when(col("on_ground"), "ground")
        .when(rate > LEVEL_RATE, "climb")
        .when(rate < -LEVEL_RATE, "descent")
        .when(rate.isNotNull(), "level")
    )
    classified_rows = warehouse_rows.withColumn("phase", phase).filter(
        col("phase").isNotNull()
    )

    def is_same_segment(prev: Column, curr: Column) -> Column:
        within_max_gap = (
            try_subtract(curr["time_position"], prev["time_position"]) <= MAX_GAP
        )
        return within_max_gap & (curr["phase"] == prev["phase"])

    return TRACK_TIMELINE.runs(
        classified_rows, ["phase", "baro_altitude"], is_same_segment
    ).selectExpr(
        "icao24",
        "head.time_position AS start_time",
        "tail.time_position AS end_time",
        "head.phase",
        "total AS reports",
        "head.baro_altitude AS start_altitude",
        "tail.baro_altitude AS end_altitude",
    )


def detect_takeoffs_and_landings(warehouse_rows: DataFrame) -> DataFrame:
    """Detect `on_ground` transitions between consecutive rows at most MAX_GAP apart."""
    detail_columns = ("callsign", *POSITION_COLUMNS)
    row_pairs = TRACK_TIMELINE.with_previous(
        warehouse_rows, ("on_ground", *detail_columns), within=MAX_GAP
    )
    on_ground = col("on_ground")
    return row_pairs.filter(on_ground != col("previous.on_ground")).select(
        *STATE_KEY,
        when(on_ground, "landing").otherwise("takeoff").alias("movement"),
        (col("time_position") - col("previous.time_position")).alias("gap_seconds"),
        *(
            when(on_ground, col(name)).otherwise(col("previous")[name]).alias(name)
            for name in detail_columns
        ),
    )


def find_turnarounds(
    warehouse_rows: DataFrame, max_ground_seconds: int = DAY
) -> DataFrame:
    """Find landings where the aircraft next takes off from the same airfield within `max_ground_seconds`."""
    ground_seconds = try_subtract("time_position", "previous.time_position")
    is_turnaround = (col("previous.movement") == "landing") & (
        col("movement") == "takeoff"
    )
    is_same_airfield = (
        great_circle_km("previous.latitude", "previous.longitude", *POSITION_COLUMNS)
        <= AIRFIELD_KM
    )
    movements = detect_takeoffs_and_landings(warehouse_rows).withColumns(
        {name: when(has_valid_coordinates(), col(name)) for name in POSITION_COLUMNS}
    )
    turnarounds = TRACK_TIMELINE.steps(
        movements,
        ("movement", "callsign", *POSITION_COLUMNS),
        is_turnaround & is_same_airfield & (ground_seconds <= max_ground_seconds),
    )
    return turnarounds.select(
        "icao24",
        col("previous.time_position").alias("landed"),
        col("time_position").alias("took_off"),
        ground_seconds.alias("ground_seconds"),
        col("previous.callsign").alias("arrival_callsign"),
        col("callsign").alias("departure_callsign"),
        "previous.latitude",
        "previous.longitude",
    )


def detect_holding_patterns(warehouse_rows: DataFrame) -> DataFrame:
    """Detect runs of consecutive rows in which an aircraft turned at least 360 degrees in one direction."""
    headings = warehouse_rows.filter(
        ~col("on_ground") & col("true_track").between(0, 360)
    ).select(*STATE_KEY, floor("true_track").alias("heading"))
    heading_change = (
        pmod(col("heading") - col("previous.heading") + 179, lit(360)) - 179
    )
    turn_steps = (
        TRACK_TIMELINE.with_previous(headings, ["heading"], within=MAX_TURN_SECONDS)
        .withColumns({"turn": heading_change, "began": col("previous.time_position")})
        .filter(F.abs("turn") >= MIN_TURN_DEGREES)
    )

    def is_same_turn(prev: Column, curr: Column) -> Column:
        return (curr["began"] == prev["time_position"]) & (
            curr["turn"] * prev["turn"] > 0
        )

    runs = TRACK_TIMELINE.runs(
        turn_steps, ["began", "turn"], is_same_turn, amount=col("turn")
    )
    return runs.filter(F.abs("total") >= 360).select(
        "icao24",
        col("head.began").alias("start_time"),
        col("tail.time_position").alias("end_time"),
        when(col("total") > 0, "right").otherwise("left").alias("direction"),
        F.abs("total").alias("degrees_turned"),
    )


def find_emergency_episodes(states: DataFrame) -> DataFrame:
    """Sessionize emergency reports by aircraft and squawk code into one row per episode, matching the live alerts."""
    polls = states.filter(is_emergency()).withColumn("poll", unix_micros("fetch_time"))
    spans = session_spans(
        polls,
        ["icao24", "squawk"],
        "poll",
        EMERGENCY_SESSION_GAP * MICROS,
        count("*").alias("reports"),
        F.min(finite("baro_altitude")).alias("min_altitude"),
        F.max(finite("baro_altitude")).alias("max_altitude"),
        bool_or(~is_airborne()).alias("seen_on_ground"),
    )
    episodes = spans.groupBy("icao24", "squawk", "session_no").agg(
        timestamp_micros(F.min("span_start")).alias("first_seen"),
        timestamp_micros(F.max("span_end")).alias("last_seen"),
        F.sum("reports").alias("reports"),
        F.min("min_altitude").alias("min_altitude"),
        F.max("max_altitude").alias("max_altitude"),
        bool_or("seen_on_ground").alias("seen_on_ground"),
    )
    return episodes.drop("session_no")
