"""API responses: `{"time": epoch seconds, "states": [[17 positional values], ...]}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, posexplode
from pyspark.sql.types import ArrayType, LongType

from flightlake.functions import json
from flightlake.functions.geo import BoundingBox
from flightlake.schema import STATE_SCHEMA, build_struct_type

SNAPSHOT_SCHEMA = build_struct_type(time=LongType(), states=ArrayType(json.MIXED_ARRAY))


def is_successful_response() -> Column:
    """Whether the API call succeeded."""
    return col("http_status") == 200


def is_valid_snapshot() -> Column:
    """Whether a parsed response is a snapshot: a successful call with a time and a list of states."""
    return (
        is_successful_response() & col("time").isNotNull() & col("states").isNotNull()
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with its parsed `time` and `states`, which are null if missing or invalid."""
    return json.decode_by_field(
        responses, "body", SNAPSHOT_SCHEMA, diagnose=False
    ).drop("body")


def filter_states_in_box(box: BoundingBox) -> Column:
    """Filter a parsed response's `states` to those inside the bounding box."""
    latitude, longitude = (
        json.positional_field_sql("state", STATE_SCHEMA, name)
        for name in ("latitude", "longitude")
    )
    with_coords = expr(
        f"transform(states, state -> named_struct('state', state, 'lat', {latitude}, 'lon', {longitude}))"
    )
    return F.filter(
        with_coords, lambda entry: box.holds_position(entry.lat, entry.lon)
    )["state"]


def explode_snapshot_states(
    snapshots: DataFrame, limit: int | None = None
) -> DataFrame:
    """Explode valid snapshots into one row per state, with its 0-based `state_index` and the 17 fields.

    `limit` keeps only each snapshot's first entries; null and empty ones count toward it but produce no row.
    """
    entries = col("states") if limit is None else F.slice("states", 1, limit)
    passthrough_columns = [name for name in snapshots.columns if name != "states"]
    return (
        snapshots.filter(is_valid_snapshot())
        .select(*passthrough_columns, posexplode(entries).alias("state_index", "state"))
        .filter(array_size("state") > 0)
        .select(
            *passthrough_columns,
            "state_index",
            *json.extract_positional_fields("state", STATE_SCHEMA),
        )
    )
