"""Spatial joins, expressed as equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from flightlake.functions.numbers import clamp, is_finite
from flightlake.operators.joins import MAX_BROADCAST_ROWS

BOX_CELL_DEGREES = 2
BOX_JOIN_SALTS = 32

# Cell width in search radii. Wider cells replicate fewer points but produce more false-positive candidates.
CELL_SIZE_IN_RADII = 3

# Maximum number of points per bundle. Points are bundled by owner and cell before the join.
BUNDLE_POINTS = 1024


def join_boxes(
    points: DataFrame, boxes: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join each point to every bounding box that contains it, returning the point's columns and `box_id`.

    Boxes are exploded into the grid cells they cover, so a point is tested only against the boxes in
    its own cell. The exploded rows are broadcast if there are at most `max_broadcast`; otherwise the
    join is salted, because traffic may be skewed towards one cell. `points` may be a streaming DataFrame.
    """
    bounds = ["lamin", "lamax", "lomin", "lomax"]
    is_valid = (col("lamin") <= col("lamax")) & (col("lomin") <= col("lomax"))
    for bound in bounds:
        is_valid &= is_finite(bound)
    box_cells = (
        boxes.filter(is_valid)
        .select("box_id", *bounds)
        .withColumn(
            "grid_row",
            explode(sequence(_box_cell("lamin", 90), _box_cell("lamax", 90))),
        )
        .withColumn(
            "grid_column",
            explode(sequence(_box_cell("lomin", 180), _box_cell("lomax", 180))),
        )
    )
    indexed_points = points.withColumns(
        {
            "grid_row": _box_cell("latitude", 90),
            "grid_column": _box_cell("longitude", 180),
        }
    )
    join_keys = ["grid_row", "grid_column"]
    if box_cells.count() <= max_broadcast:
        candidates = indexed_points.join(broadcast(box_cells), join_keys)
    else:
        salted_points = indexed_points.withColumn(
            "salt", pmod(F.hash(*points.columns), lit(BOX_JOIN_SALTS))
        )
        replicated_cells = box_cells.withColumn(
            "salt", explode(sequence(lit(0), lit(BOX_JOIN_SALTS - 1)))
        )
        candidates = salted_points.join(
            replicated_cells.hint("merge"), [*join_keys, "salt"]
        )
    return candidates.filter(
        col("latitude").between(col("lamin"), col("lamax"))
        & col("longitude").between(col("lomin"), col("lomax"))
    ).select(*points.columns, "box_id")


def find_neighbour_candidates(
    points: DataFrame,
    owner_column: str,
    match_keys: Sequence[str],
    axes: Sequence[Column],
) -> DataFrame:
    """Return candidate neighbour pairs, as structs `a` and `b`, with equal `match_keys` and different owners.

    Each such pair at most 1 apart on all `axes` appears once, with the smaller `owner_column` value in `a`.
    Points are replicated to cells up to 1 above them on each axis, so two neighbours share the cell of their
    element-wise maximum coordinates, and only that cell emits the pair. The join matches bundles of points
    and explodes only those with different owners, so an owner with many points in a cell is never compared
    with itself point by point. Both sides of the self-join are identical, so they reuse one shuffle.
    """
    cell_columns = [f"cell_{axis_idx}" for axis_idx in range(len(axes))]
    coords = {
        cell_column: clamp(axis, -1e15, 1e15)
        for cell_column, axis in zip(cell_columns, axes, strict=True)
    }
    replicated_points = points.withColumns({**coords, "lent_axes": lit(0)})
    for idx, cell_column in enumerate(cell_columns):
        base_cell = floor(col(cell_column) / CELL_SIZE_IN_RADII)
        overlaps_next_cell = (
            floor((col(cell_column) + 1) / CELL_SIZE_IN_RADII) > base_cell
        )
        cell_offsets = when(overlaps_next_cell, lit([0, 1])).otherwise(lit([0]))
        replicated_points = replicated_points.withColumn(
            "step", explode(cell_offsets)
        ).withColumns(
            {
                cell_column: base_cell + col("step"),
                "lent_axes": col("lent_axes") + shiftleft("step", idx),
            }
        )
    join_keys = ["cell", *match_keys]
    # A single hashed cell ID is cheaper to shuffle and sort. Hash collisions only add candidates.
    replicated_points = replicated_points.select(
        xxhash64(*match_keys, *cell_columns).alias("cell"),
        *match_keys,
        owner_column,
        "lent_axes",
        struct(*points.columns).alias("point"),
    )
    group_keys = [*join_keys, owner_column, "lent_axes"]
    idx = row_number().over(Window.partitionBy(*group_keys).orderBy(owner_column))
    bundles = (
        replicated_points.repartition(*join_keys)
        .withColumn("bundle", ceil(idx / BUNDLE_POINTS))
        .groupBy(*group_keys, "bundle")
        .agg(collect_list("point").alias("points"))
    )
    return (
        bundles.alias("left")
        .join(bundles.alias("right").hint("merge"), join_keys)
        .filter(
            f"left.{owner_column} < right.{owner_column} AND left.lent_axes & right.lent_axes = 0"
        )
        .select(explode("left.points").alias("a"), "right.points")
        .select("a", explode("points").alias("b"))
    )


def _box_cell(coord_column: str, max_degrees: int) -> Column:
    """Return the grid cell index of a coordinate, clamping out-of-range values to the outermost cells."""
    return floor(
        clamp(coord_column, -max_degrees, max_degrees) / BOX_CELL_DEGREES
    ).cast("int")
