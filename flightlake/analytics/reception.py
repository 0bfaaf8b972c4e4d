"""Reception analytics: receiver coverage, coverage gaps and ICAO address conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sqrt,
    when,
)

from flightlake.analytics.tracks import (
    MAX_GAP,
    MAX_SPEED,
    POSITION_COLUMNS,
    TRACK_TIMELINE,
    with_hop_metrics,
)
from flightlake.functions.clock import MINUTE
from flightlake.functions.geo import (
    drawable,
    earth_xyz,
    extent,
    grid_cell,
    has_valid_coordinates,
)
from flightlake.operators.picks import first_per_key
from flightlake.records.states import is_airborne
from flightlake.schema import STATE_KEY

# With a one-minute poll interval, a longer gap means that at least two polls missed the aircraft.
DROPOUT_SECONDS = 5 * MINUTE // 2

# No aircraft travels this far between two polls, so positions further apart belong to different aircraft.
SAME_AIRCRAFT_KM = 50


def compute_receiver_coverage(states: DataFrame) -> DataFrame:
    """Compute each receiver's report and aircraft counts, bounding box and number of reports exclusive to it."""
    reports = states.filter(col("sensors").isNotNull()).withColumn(
        "ids", array_distinct(array_compact("sensors"))
    )
    return (
        reports.withColumn("alone", array_size("ids") == 1)
        .withColumn("sensor_id", explode("ids"))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("reports"),
            count_distinct("icao24").alias("aircraft"),
            count_if("alone").alias("sole_reports"),
            *extent(
                when(has_valid_coordinates(), col("latitude")),
                when(has_valid_coordinates(), col("longitude")),
            ),
        )
    )


def find_coverage_gaps(states: DataFrame) -> DataFrame:
    """Find one-degree grid cells where contact with airborne aircraft was lost and then regained within MAX_GAP.

    Hops link consecutive contacts, with or without a position, so an intermediate ground contact is not
    mistaken for a dropout. A hop is counted only if its speed is plausible and both endpoints are airborne
    positions. It is attributed to the cell in which it starts.
    """
    has_airborne_position = (is_airborne() & has_valid_coordinates()).eqNullSafe(True)
    reports = states.filter(col("last_contact").isNotNull()).select(
        "icao24",
        col("last_contact").alias("time_position"),
        (~has_airborne_position).alias("unplaced"),
        *(
            when(has_airborne_position, col(name)).alias(name)
            for name in POSITION_COLUMNS
        ),
    )
    contacts = first_per_key(reports, STATE_KEY, ["unplaced", *POSITION_COLUMNS])
    hops = with_hop_metrics(
        TRACK_TIMELINE.with_previous(contacts, POSITION_COLUMNS, within=MAX_GAP)
    )
    is_dropout = col("seconds") > DROPOUT_SECONDS
    return (
        hops.filter(col("implied_speed") <= MAX_SPEED)
        .groupBy(
            grid_cell("previous.latitude").alias("lat_cell"),
            grid_cell("previous.longitude").alias("lon_cell"),
        )
        .agg(
            count("*").alias("hops"),
            count_if(is_dropout).alias("dropouts"),
            F.sum("seconds").cast("bigint").alias("flown_seconds"),
            F.sum(when(is_dropout, col("seconds")))
            .cast("bigint")
            .alias("silent_seconds"),
        )
        .filter(col("dropouts") > 0)
    )


def find_address_conflicts(states: DataFrame) -> DataFrame:
    """Find ICAO addresses with conflicting positions in a single poll, which invalidates their tracks.

    The spread is the diagonal of the 3D bounding box around an address's positions in one poll. This avoids
    pairwise comparisons and needs no special handling for the poles or the antimeridian.
    """
    diagonal = sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in earth_xyz()))
    spreads = (
        states.filter(has_valid_coordinates() & drawable())
        .groupBy("icao24", "fetch_time")
        .agg(diagonal.alias("spread_km"))
    )
    conflict_time = when(col("spread_km") > SAME_AIRCRAFT_KM, col("fetch_time"))
    return (
        spreads.groupBy("icao24")
        .agg(
            count("*").alias("polls"),
            count(conflict_time).alias("conflicting_polls"),
            F.min(conflict_time).alias("first_conflict"),
            F.max(conflict_time).alias("last_conflict"),
            F.max("spread_km").alias("widest_km"),
        )
        .filter(col("conflicting_polls") > 0)
    )
