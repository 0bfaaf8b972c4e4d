"""Callsign analytics: forward filling, history and fleet assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    last,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from flightlake.functions.clock import MICROS, MINUTE
from flightlake.functions.text import trim_to_null
from flightlake.operators.graphs import connected_components
from flightlake.operators.joins import with_group_totals
from flightlake.operators.timeline import MICROS_BITS, Timeline
from flightlake.storage import checkpointed

_POLL_TIMELINE = Timeline(["icao24"], "poll", MICROS_BITS)


def forward_fill_callsigns(states: DataFrame, max_age: int = 30 * MINUTE) -> DataFrame:
    """For each poll with a missing callsign, return the aircraft's latest callsign within `max_age` seconds."""
    polls = (
        _select_poll_callsigns(states)
        .groupBy("icao24", "poll")
        .agg(
            F.min("name").alias("name"), bool_or(col("name").isNull()).alias("nameless")
        )
    )
    observation = when(col("name").isNotNull(), struct("poll", "name"))
    lookback_micros = max_age * MICROS
    filled = _POLL_TIMELINE.nearby(
        polls,
        behind=lookback_micros,
        known=last(observation, ignorenulls=True).over(_POLL_TIMELINE.window),
    )
    recent_observation = when(
        col("known.poll") >= col("poll") - lookback_micros, col("known")
    )
    return filled.filter("nameless").select(
        "icao24",
        timestamp_micros("poll").alias("fetch_time"),
        recent_observation["name"].alias("filled_callsign"),
        timestamp_micros(recent_observation["poll"]).alias("named_at"),
    )


def build_callsign_history(states: DataFrame) -> DataFrame:
    """Return one row per run of consecutive polls in which an aircraft's callsign was unchanged."""
    polls = (
        _select_poll_callsigns(states)
        .dropna()
        .groupBy("icao24", "poll")
        .agg(F.min("name").alias("name"))
    )
    return _POLL_TIMELINE.runs(
        polls, ["name"], lambda prev, curr: prev["name"] == curr["name"]
    ).select(
        "icao24",
        timestamp_micros("head.poll").alias("valid_from"),
        timestamp_micros("next_start").alias("valid_to"),
        timestamp_micros("tail.poll").alias("last_seen"),
        col("head.name").alias("callsign"),
        col("total").alias("polls"),
    )


def assign_fleets(states: DataFrame) -> DataFrame:
    """Assign each aircraft to a fleet, a connected component of aircraft linked by shared callsigns.

    Aircraft that share a callsign are linked to the smallest `icao24` among them instead of pairwise.
    """
    aircraft_callsigns = checkpointed(
        states.select("icao24", trim_to_null("callsign").alias("name")).distinct()
    )
    with_min_address = with_group_totals(
        aircraft_callsigns.dropna(),
        ["name"],
        spread_by="icao24",
        leader=(F.min, "icao24"),
    )
    edges = (
        with_min_address.selectExpr("icao24 AS a", "leader AS b")
        .filter("a != b")
        .distinct()
    )
    members = (
        aircraft_callsigns.select("icao24")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "icao24"),
            "icao24",
            "left",
        )
        .select("icao24", coalesce("component", "icao24").alias("fleet"))
    )
    return with_group_totals(
        members,
        ["fleet"],
        spread_by="icao24",
        fleet_id=(F.min, "icao24"),
        fleet_size=(F.sum, lit(1)),
    ).drop("fleet")


def _select_poll_callsigns(states: DataFrame) -> DataFrame:
    return states.select(
        "icao24",
        unix_micros("fetch_time").alias("poll"),
        trim_to_null("callsign").alias("name"),
    )
