"""Historical map layers: heat map, speed classes, altimeter offsets and a stratified sample of points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lit,
    row_number,
    xxhash64,
)

from flightlake.functions.aggregates import mean_of_totals, merge_totals, partial_totals
from flightlake.functions.clock import HOUR, period_start
from flightlake.functions.display import SPEED_COLORS, speed_color
from flightlake.functions.geo import drawable, grid_cell, has_valid_coordinates
from flightlake.functions.numbers import clamp, finite
from flightlake.records.states import is_airborne
from flightlake.schema import STATE_KEY

FINEST_CELL_MINUTES = 15
ZOOM_SHIFTS = [0, 2, 4]

BAND_METRES = 1000
TOP_BAND = 15

# Largest difference between geometric and barometric altitude, in metres, that weather can explain.
MAX_ALTITUDE_OFFSET = 1500
OFFSET_CELL_DEGREES = 4


def build_density_grid(states: DataFrame) -> DataFrame:
    """Compute the report count, distinct aircraft count and mean speed per grid cell at 0.25, 1 and 4 degrees.

    Each cell size is a power-of-two multiple of the finest, so coarser cells are rolled up from the finest grid.
    """
    cells_per_degree = 60 / FINEST_CELL_MINUTES
    base_grid = (
        states.filter(has_valid_coordinates() & drawable())
        .groupBy(
            grid_cell("latitude", cells_per_degree).alias("row"),
            grid_cell("longitude", cells_per_degree).alias("column"),
            "icao24",
        )
        .agg(*partial_totals(finite("velocity")))
    )
    cell_columns = {
        "cell_minutes": expr(f"shiftleft({FINEST_CELL_MINUTES}, shift)"),
        "lat_cell": expr("shiftright(`row`, shift)"),
        "lon_cell": expr("shiftright(`column`, shift)"),
    }
    return (
        base_grid.withColumn("shift", explode(lit(ZOOM_SHIFTS)))
        .withColumns(cell_columns)
        .groupBy(*cell_columns)
        .agg(count_distinct("icao24").alias("aircraft"), *merge_totals())
        .select(
            *cell_columns,
            col("total_flights").alias("reports"),
            "aircraft",
            mean_of_totals(),
        )
    )


def count_by_speed_and_altitude(states: DataFrame) -> DataFrame:
    """Count reports per speed marker colour and altitude band. Unknown altitudes have a null band."""
    band = floor(clamp(finite("baro_altitude") / BAND_METRES, 0, TOP_BAND)).cast("int")
    counts = (
        count_if(speed_color("velocity") == color).alias(color)
        for color in SPEED_COLORS
    )
    return states.groupBy(band.alias("band")).agg(*counts, count("*").alias("reports"))


def compute_altitude_offsets(states: DataFrame) -> DataFrame:
    """Aggregate the altitude offset (geometric minus barometric) per UTC hour and four-degree cell.

    The offset varies with air pressure and temperature. It can be used to derive the missing altitude
    for reports that have only one.
    """
    offset = col("geo_altitude") - col("baro_altitude")
    return (
        states.filter(
            is_airborne()
            & has_valid_coordinates()
            & drawable()
            & (F.abs(offset) <= MAX_ALTITUDE_OFFSET)
        )
        .groupBy(
            period_start("fetch_time", HOUR).alias("hour_start"),
            grid_cell("latitude", 1 / OFFSET_CELL_DEGREES).alias("lat_cell"),
            grid_cell("longitude", 1 / OFFSET_CELL_DEGREES).alias("lon_cell"),
        )
        .agg(
            count("*").alias("reports"),
            avg(offset).alias("avg_offset"),
            F.min(offset).alias("min_offset"),
            F.max(offset).alias("max_offset"),
        )
    )


def sample_points(
    warehouse_rows: DataFrame, max_per_cell: int = 20, seed: int = 0
) -> DataFrame:
    """Sample warehouse rows uniformly within each one-degree cell.

    Rows with the smallest seeded key hashes are selected, so the result is independent of row order and
    partitioning, and each task shuffles at most `max_per_cell` rows per cell.
    """
    cell_columns = {
        "lat_cell": grid_cell("latitude"),
        "lon_cell": grid_cell("longitude"),
    }
    points = (
        warehouse_rows.filter(has_valid_coordinates() & drawable())
        .select(*STATE_KEY, "latitude", "longitude")
        .withColumns(cell_columns)
    )
    sample_window = Window.partitionBy(*cell_columns).orderBy(
        xxhash64(lit(seed), *STATE_KEY), *STATE_KEY
    )
    sampled = points.withColumn("ticket", row_number().over(sample_window)).filter(
        col("ticket") <= max_per_cell
    )
    cell_counts = points.groupBy(*cell_columns).agg(count("*").alias("cell_rows"))
    return sampled.join(cell_counts, list(cell_columns)).select(
        *points.columns, "cell_rows"
    )
