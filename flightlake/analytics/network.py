"""Airfield detection and route network analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lit,
    median,
    min_by,
    struct,
    try_subtract,
)

from flightlake.functions.geo import (
    drawable,
    extent,
    grid_cell,
    merge_extents,
    has_valid_coordinates,
)
from flightlake.operators.graphs import connected_components, page_rank, shortest_paths
from flightlake.operators.sessions import time_span
from flightlake.records.states import has_key
from flightlake.storage import checkpointed

# Minimum and maximum time between two ground position fixes for them to form a flight leg.
MIN_LEG_SECONDS = 600
MAX_LEG_SECONDS = 21_600

AIRFIELD_CELLS_PER_DEGREE = 64
_CELLS_PER_ROW = 2 * 360 * AIRFIELD_CELLS_PER_DEGREE


def legs(states: DataFrame) -> DataFrame:
    """Return one row per flight leg: an aircraft's consecutive ground fixes in different one-degree grid cells.

    A leg cannot fit inside a time bucket of MIN_LEG_SECONDS, so only each bucket's first and last fix need sorting.
    """
    fix = struct("time_position", "latitude", "longitude")
    time_buckets = (
        states.filter(col("on_ground") & has_key() & has_valid_coordinates())
        .groupBy("icao24", time_span("time_position", MIN_LEG_SECONDS).alias("span"))
        .agg(F.min(fix).alias("arrival"), F.max(fix).alias("last"))
    )
    hops = time_buckets.withColumn(
        "departure", lag("last").over(Window.partitionBy("icao24").orderBy("span"))
    ).select(
        "icao24",
        _grid_cell_id(col("departure")).alias("origin"),
        _grid_cell_id(col("arrival")).alias("destination"),
        try_subtract("arrival.time_position", "departure.time_position").alias(
            "seconds"
        ),
    )
    return hops.filter(
        col("seconds").between(MIN_LEG_SECONDS, MAX_LEG_SECONDS)
        & (col("origin") != col("destination"))
    )


def compute_traffic_flows(states: DataFrame) -> DataFrame:
    """Compute leg counts, aircraft counts and durations for each origin-destination pair.

    The exact median stores one count per distinct duration, so MAX_LEG_SECONDS bounds its memory use.
    """
    return (
        legs(states)
        .groupBy("origin", "destination")
        .agg(
            count("*").alias("legs"),
            count_distinct("icao24").alias("aircraft"),
            F.min("seconds").alias("least_seconds"),
            median("seconds").alias("median_seconds"),
        )
    )


def rank_hubs(states: DataFrame) -> DataFrame:
    """Compute departures, arrivals and PageRank for each grid cell, weighting edges by leg count."""
    routes = _build_route_edges(states)
    endpoints = routes.selectExpr(
        "stack(2, source, legs, 0L, target, 0L, legs) AS (node, departures, arrivals)"
    )
    traffic = endpoints.groupBy("node").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    scores = page_rank(routes.selectExpr("source", "target", "legs AS weight"))
    return traffic.join(scores, "node").withColumnRenamed("node", "place")


def find_shortest_paths_from_hub(states: DataFrame) -> DataFrame:
    """Find the minimum leg count and flight time to each reachable cell from the cell with the most departures."""
    routes = _build_route_edges(states)
    busiest = (
        routes.groupBy("source")
        .agg(F.sum("legs").alias("legs"))
        .orderBy(desc("legs"), "source")
        .first()
    )
    hub = busiest["source"] if busiest else ""
    paths_by_legs = shortest_paths(routes.withColumn("weight", lit(1)), hub)
    paths_by_time = shortest_paths(
        routes.withColumn("weight", col("least_seconds")), hub
    )
    return (
        paths_by_legs.selectExpr("node AS place", "int(distance) AS fewest_legs")
        .join(
            paths_by_time.selectExpr(
                "node AS place", "bigint(distance) AS least_seconds"
            ),
            "place",
        )
        .select("place", lit(hub).alias("hub"), "fewest_legs", "least_seconds")
    )


def detect_airfields(states: DataFrame) -> DataFrame:
    """Return one row per cluster of adjacent grid cells with ground reports, identified by its lowest-ID cell."""
    lat_cell = grid_cell("latitude", AIRFIELD_CELLS_PER_DEGREE).alias("lat_cell")
    lon_cell = grid_cell("longitude", AIRFIELD_CELLS_PER_DEGREE).alias("lon_cell")
    ground_stats = checkpointed(
        states.filter(col("on_ground") & has_valid_coordinates() & drawable())
        .groupBy(lat_cell, lon_cell, "icao24")
        .agg(count("*").alias("reports"), *extent())
        .withColumn(
            "node", col("lat_cell").cast("bigint") * _CELLS_PER_ROW + col("lon_cell")
        )
    )
    cells = ground_stats.select("node").distinct()
    # Edges are undirected, so only the eastern and the three northern neighbours need checking.
    neighbor_offsets = lit([1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1])
    edges = (
        cells.withColumn("step", explode(neighbor_offsets))
        .selectExpr("node AS a", "node + step AS b")
        .join(cells.withColumnRenamed("node", "b"), "b", "left_semi")
    )
    airfields = (
        ground_stats.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("patch"))
        .agg(
            min_by("lat_cell", "node").alias("lat_cell"),
            min_by("lon_cell", "node").alias("lon_cell"),
            count_distinct("node").alias("cells"),
            F.sum("reports").alias("reports"),
            count_distinct("icao24").alias("aircraft"),
            *merge_extents(),
        )
    )
    return airfields.drop("patch")


def _build_route_edges(states: DataFrame) -> DataFrame:
    """Aggregate legs into one edge per origin-destination pair. Node degree is bounded by the 65,341 grid cells."""
    legs_by_route = legs(states).groupBy(
        col("origin").alias("source"), col("destination").alias("target")
    )
    return checkpointed(
        legs_by_route.agg(
            count("*").alias("legs"), F.min("seconds").alias("least_seconds")
        )
    )


def _grid_cell_id(fix: Column) -> Column:
    return concat(grid_cell(fix["latitude"]), lit(":"), grid_cell(fix["longitude"]))
