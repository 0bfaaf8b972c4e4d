"""Distributed Douglas-Peucker simplification for polylines of any length."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hypot,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from flightlake.functions.numbers import clamp
from flightlake.operators import kernels
from flightlake.storage import checkpointed

POINTS_PER_PIECE = 250_000

_PIECE_KEY = ["owner", "piece"]
_POINT_COLUMNS = ["owner", "line_start", "piece", "time", "x", "y"]


def simplify(
    points: DataFrame, tolerance: float, points_per_piece: int = POINTS_PER_PIECE
) -> DataFrame:
    """Simplify each polyline to within `tolerance` of the original and return the retained points.

    Input rows are (owner, line_start, line_points, time, x, y). A polyline is keyed by its owner and
    start time, and `line_points` is its point count. Polylines too large for one task are split using
    Spark aggregates at points the algorithm would retain anyway, so splitting doesn't affect the result.
    """
    fits_in_task = col("size") <= points_per_piece
    pieces = points.withColumn("piece", col("line_start")).select(
        *_POINT_COLUMNS, col("line_points").alias("size")
    )
    ready_dfs = [pieces.where(fits_in_task)]
    oversized_df = checkpointed(pieces.where(~fits_in_task))
    while not oversized_df.isEmpty():
        pieces = checkpointed(_split_at_farthest_point(oversized_df, tolerance))
        ready_dfs.append(pieces.where(fits_in_task))
        oversized_df = pieces.where(~fits_in_task)

    sorted_df = (
        reduce(DataFrame.unionByName, ready_dfs)
        .select(*_POINT_COLUMNS)
        .repartition(*_PIECE_KEY)
        .sortWithinPartitions(*_PIECE_KEY, "time")
    )
    simplified_df = sorted_df.mapInPandas(
        partial(kernels.thin_pieces, tolerance), sorted_df.schema
    )
    is_duplicate_endpoint = (col("time") == col("piece")) & (
        col("piece") != col("line_start")
    )
    return simplified_df.where(~is_duplicate_endpoint).drop("piece")


def _split_at_farthest_point(points: DataFrame, tolerance: float) -> DataFrame:
    """Split each piece at the point farthest from its chord, or keep only its endpoints if within `tolerance`."""
    time = col("time")
    point = struct("time", "x", "y")
    endpoints = points.groupBy(*_PIECE_KEY).agg(
        F.min(point).alias("head"), F.max(point).alias("tail")
    )

    chord_x = col("tail.x") - col("head.x")
    chord_y = col("tail.y") - col("head.y")
    offset_x = col("x") - col("head.x")
    offset_y = col("y") - col("head.y")
    projection = try_divide(
        offset_x * chord_x + offset_y * chord_y, chord_x**2 + chord_y**2
    )
    clamped_projection = clamp(coalesce(projection, lit(0.0)), 0.0, 1.0)
    distance = hypot(
        offset_x - clamped_projection * chord_x, offset_y - clamped_projection * chord_y
    )
    split_points = (
        points.join(endpoints, _PIECE_KEY)
        .groupBy(*_PIECE_KEY)
        .agg(
            when(
                F.max(distance) > tolerance, min_by(time, struct(-distance, time))
            ).alias("cut"),
            F.max(time).alias("last"),
        )
    )

    split_time = col("cut")
    piece_start = col("piece")
    new_piece_starts = (
        when(time == split_time, array(piece_start, split_time))
        .when(time > split_time, array(split_time))
        .when(
            (time < split_time) | (time == piece_start) | (time == col("last")),
            array(piece_start),
        )
    )
    split_df = (
        points.join(split_points, _PIECE_KEY)
        .withColumn("piece", explode(new_piece_starts))
        .select(*_POINT_COLUMNS)
    )
    return split_df.join(
        split_df.groupBy(*_PIECE_KEY).agg(count("*").alias("size")), _PIECE_KEY
    )
