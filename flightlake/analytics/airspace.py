"""Airspace analytics: bounding box traffic, close approaches and aircraft churn between polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from flightlake.analytics.tracks import MAX_GAP, POSITION_COLUMNS, TRACK_TIMELINE, fixes
from flightlake.functions.geo import earth_xyz, great_circle_km, has_valid_coordinates
from flightlake.functions.numbers import is_finite
from flightlake.operators.joins import broadcast_if_small
from flightlake.operators.spatial import join_boxes, find_neighbour_candidates
from flightlake.operators.timeline import MICROS_BITS, Timeline, next_row, previous_row
from flightlake.records.states import is_airborne
from flightlake.storage import checkpointed

# Standard en-route separation: five nautical miles horizontally or about a thousand feet vertically.
SEPARATION_KM = 9.26
SEPARATION_METRES = 300.0


def get_traffic_by_box(states: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return report and aircraft counts per bounding box, with the peak aircraft count and its earliest poll."""
    states_in_boxes = join_boxes(
        states.select("icao24", "fetch_time", *POSITION_COLUMNS), boxes
    )
    report_counts = states_in_boxes.groupBy("box_id", "fetch_time", "icao24").agg(
        count("*").alias("reports")
    )
    by_poll_or_aircraft = report_counts.groupingSets(
        [["box_id", "fetch_time"], ["box_id", "icao24"]],
        "box_id",
        "fetch_time",
        "icao24",
    ).agg(F.sum("reports").alias("reports"), count("*").alias("members"))

    is_poll = col("fetch_time").isNotNull()
    peak_poll = F.min(
        when(is_poll, struct((-col("members")).alias("room"), "fetch_time"))
    )
    totals = by_poll_or_aircraft.groupBy("box_id").agg(
        F.sum(when(is_poll, col("reports"))).alias("reports"),
        count_if(~is_poll).alias("aircraft"),
        (-peak_poll["room"]).alias("peak_aircraft"),
        peak_poll["fetch_time"].alias("peak_time"),
    )
    box_traffic = boxes.select("box_id", "box_name").join(totals, "box_id", "left")
    return box_traffic.fillna(0, ["reports", "aircraft", "peak_aircraft"])


def sessionize_box_visits(states: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per aircraft visit to a box. A fix outside the box or a gap over MAX_GAP ends the visit."""
    track = TRACK_TIMELINE.with_previous(fixes(states), [], within=MAX_GAP)
    fixes_in_boxes = join_boxes(
        track.withColumn("came_from", col("previous.time_position")), boxes
    )
    visits = Timeline(["box_id", "icao24"], "time_position").runs(
        fixes_in_boxes,
        ["came_from"],
        lambda prev, curr: curr["came_from"] == prev["time_position"],
    )
    return visits.selectExpr(
        "box_id",
        "icao24",
        "head.time_position AS entered",
        "tail.time_position AS last_inside",
        "total AS fixes",
    )


def find_close_approaches(
    states: DataFrame,
    distance_km: float = SEPARATION_KM,
    vertical_m: float = SEPARATION_METRES,
) -> DataFrame:
    """Find pairs of airborne aircraft closer than both the horizontal and vertical limits in the same poll."""
    points = (
        states.filter(
            is_airborne() & is_finite("baro_altitude") & has_valid_coordinates()
        )
        .select("fetch_time", "icao24", *POSITION_COLUMNS, "baro_altitude")
        .distinct()
    )
    # Add a small margin so that rounding errors don't exclude pairs just within the limits.
    margin = 1.001
    axes = [
        *(axis / (distance_km * margin) for axis in earth_xyz()),
        col("baro_altitude") / (vertical_m * margin),
    ]
    return (
        find_neighbour_candidates(points, "icao24", ["fetch_time"], axes)
        .filter(F.abs(col("a.baro_altitude") - col("b.baro_altitude")) < vertical_m)
        .withColumn(
            "apart",
            great_circle_km("a.latitude", "a.longitude", "b.latitude", "b.longitude"),
        )
        .filter(col("apart") < distance_km)
        .groupBy(
            "a.fetch_time",
            col("a.icao24").alias("icao24_a"),
            col("b.icao24").alias("icao24_b"),
        )
        .agg(F.min("apart").alias("distance_km"))
    )


def compute_aircraft_churn(states: DataFrame) -> DataFrame:
    """Count the aircraft that appeared and disappeared in each poll relative to the previous poll.

    Each report is exploded into its own poll and the next, so a single aggregation can compare the two.
    """
    poll_times = states.select(unix_micros("fetch_time").alias("poll")).distinct()
    linked = Timeline([], "poll", MICROS_BITS).scan(
        poll_times, previous=previous_row("poll"), following=next_row("poll")
    )
    polls = checkpointed(
        linked.selectExpr(
            "poll", "previous.poll AS previous_poll", "following.poll AS next_poll"
        )
    )

    in_current_poll = col("is_here")
    in_previous_poll = col("was_here")
    churn = (
        states.select("icao24", unix_micros("fetch_time").alias("poll"))
        .join(broadcast_if_small(polls), "poll")
        .selectExpr("icao24", "posexplode(array(poll, next_poll)) AS (polls_ago, poll)")
        .groupBy("poll", "icao24")
        .agg(
            (F.min("polls_ago") == 0).alias("is_here"),
            (F.max("polls_ago") == 1).alias("was_here"),
        )
        .groupBy("poll")
        .agg(
            count_if(in_current_poll).alias("aircraft"),
            count_if(~in_previous_poll).alias("appeared"),
            count_if(~in_current_poll).alias("vanished"),
        )
    )
    return polls.join(churn, "poll").select(
        timestamp_micros("poll").alias("fetch_time"),
        timestamp_micros("previous_poll").alias("previous_fetch"),
        "aircraft",
        "appeared",
        "vanished",
    )
