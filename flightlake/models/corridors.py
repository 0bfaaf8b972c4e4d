"""Cluster flights into route corridors by trajectory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    concat_ws,
    count,
    degrees,
    floor,
    format_string,
    greatest,
    hypot,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from flightlake.models.fitting import squared_differences, sum_of
from flightlake.models.flights import FLIGHT, SHAPE_AXES, WAYPOINTS, flight_shapes
from flightlake.operators.joins import broadcast_if_small
from flightlake.operators.spatial import find_neighbour_candidates
from flightlake.storage import checkpointed

WIDTH_KM = 120

# A corridor row holds a centroid and a path, about 300 bytes.
_MAX_BROADCAST_CELLS = 100_000


def assign_route_corridors(states: DataFrame, width_km: float = WIDTH_KM) -> DataFrame:
    """Return each flight with its corridor, the corridor's mean path, and the flight's RMS distance from that path.

    Flights are compared at waypoints evenly spaced in time, so direction matters and speed doesn't. They are
    first bucketed into grid cells, so a busy route costs no more than a quiet one. Each cell is then assigned
    to the densest path that stays within half of `width_km` of its own at every waypoint. The number of
    corridors therefore depends on the data, and an outlier flight gets its own corridor.
    """
    radius_km = width_km / 2
    cell_id = xxhash64(*(floor(col(axis) / radius_km) for axis in SHAPE_AXES))
    flights = checkpointed(flight_shapes(states).withColumn("path_cell", cell_id))
    cells = checkpointed(
        flights.groupBy("path_cell").agg(
            count("*").alias("flights"),
            array(*(avg(axis) for axis in SHAPE_AXES)).alias("shape"),
        )
    )
    assignments = checkpointed(
        cells.join(_find_densest_neighbours(cells, radius_km), "path_cell")
    )

    means = (
        F.sum(col("shape")[axis] * col("flights")) / F.sum("flights")
        for axis in range(len(SHAPE_AXES))
    )
    corridors = assignments.groupBy("corridor_id").agg(
        F.sum("flights").alias("corridor_flights"), array(*means).alias("centre")
    )
    corridor_lookup = assignments.select("path_cell", "corridor_id").join(
        corridors, "corridor_id"
    )
    offset_km = sqrt(sum_of(squared_differences(SHAPE_AXES, col("centre"))) / WAYPOINTS)
    return flights.join(
        broadcast_if_small(corridor_lookup, _MAX_BROADCAST_CELLS), "path_cell"
    ).select(
        *FLIGHT,
        "fixes",
        "corridor_id",
        "corridor_flights",
        offset_km.alias("offset_km"),
        _to_wkt_linestring(col("centre")).alias("typical_path"),
    )


def _find_densest_neighbours(cells: DataFrame, radius_km: float) -> DataFrame:
    """Map each `path_cell` to a `corridor_id`: the cell within `radius_km` whose neighbourhood has the most flights."""
    waypoints = _unpack_waypoints(col("shape"))
    endpoints = [axis / radius_km for axis in (*waypoints[0], *waypoints[-1])]
    sq_diffs = _unpack_waypoints(
        zip_with("a.shape", "b.shape", lambda a, b: (a - b) ** 2)
    )
    pairs = find_neighbour_candidates(cells, "path_cell", [], endpoints).filter(
        greatest(*map(sum, sq_diffs)) <= radius_km**2
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, a.path_cell, b.path_cell, a.flights, b.path_cell, a.path_cell, b.flights)"
    )
    edges = checkpointed(
        cells.selectExpr("path_cell", "path_cell AS corridor_id", "flights").union(
            symmetric_pairs
        )
    )
    traffic = edges.groupBy("corridor_id").agg(F.sum("flights").alias("traffic"))
    densest_cell = F.max(struct("traffic", "corridor_id"))["corridor_id"]
    return (
        edges.join(traffic, "corridor_id")
        .groupBy("path_cell")
        .agg(densest_cell.alias("corridor_id"))
    )


def _unpack_waypoints(shape: Column) -> list[list[Column]]:
    return [
        [shape[3 * waypoint + axis] for axis in range(3)]
        for waypoint in range(WAYPOINTS)
    ]


def _to_wkt_linestring(shape: Column) -> Column:
    """Format a shape as a WKT LINESTRING of longitudes and latitudes."""
    vertices = (
        format_string("%.4f %.4f", degrees(atan2(y, x)), degrees(atan2(z, hypot(x, y))))
        for x, y, z in _unpack_waypoints(shape)
    )
    return format_string("LINESTRING (%s)", concat_ws(", ", *vertices))
