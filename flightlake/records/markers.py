"""Live map records, `{"lat", "lon", "speed", "alt", "callsign"}`, and the markers built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    json_object_keys,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType, StringType

from flightlake.functions import json
from flightlake.functions.clock import period_start
from flightlake.functions.display import NO_CALLSIGN, popup, speed_color
from flightlake.functions.geo import drawable
from flightlake.functions.numbers import finite, is_finite
from flightlake.functions.text import trim_to_null
from flightlake.records.states import to_json_messages, with_message_fields
from flightlake.schema import ARRIVAL_ORDER, RECORD_ID, build_struct_type

REFRESH_SECONDS = 10

# Source state field for each numeric field of a map record.
_MAP_TO_STATE_FIELD = {
    "lat": "latitude",
    "lon": "longitude",
    "speed": "velocity",
    "alt": "baro_altitude",
}

MAP_RECORD_SCHEMA = build_struct_type(
    **dict.fromkeys(_MAP_TO_STATE_FIELD, DoubleType()), callsign=StringType()
)


def map_messages(records_df: DataFrame) -> DataFrame:
    """Convert raw flight messages with a drawable position to map messages, omitting null fields."""
    states_df = with_message_fields(
        records_df, *_MAP_TO_STATE_FIELD.values(), "callsign", quoted_numbers=True
    )
    numeric_cols = (
        finite(state_field).alias(map_field)
        for map_field, state_field in _MAP_TO_STATE_FIELD.items()
    )
    points_df = states_df.select(
        *ARRIVAL_ORDER, *numeric_cols, trim_to_null("callsign").alias("callsign")
    )
    return to_json_messages(
        points_df.filter(drawable("lat", "lon")),
        tuple(MAP_RECORD_SCHEMA.names),
        keep_nulls=False,
    )


def describe_map_messages(records_df: DataFrame) -> DataFrame:
    """Return the decoded values and JSON keys of each map message."""
    json_keys = array_join(
        sort_array(json_object_keys(col("msg_value").cast("string"))), ","
    )
    return _decode_map_records(records_df).select(
        *RECORD_ID, *MAP_RECORD_SCHEMA.names, json_keys.alias("json_keys")
    )


def markers(records_df: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Build a coloured marker and popup for each map message with a drawable position.

    A zero coordinate is treated as missing unless `keep_zero` is set.
    """
    has_position = (
        is_finite("lat") & is_finite("lon") if keep_zero else drawable("lat", "lon")
    )
    points_df = _decode_map_records(records_df).filter(has_position)
    filled_df = points_df.select(
        *RECORD_ID,
        period_start("msg_time", REFRESH_SECONDS).alias("refresh_start"),
        "lat",
        "lon",
        coalesce(finite("speed"), lit(0.0)).alias("speed"),
        coalesce(finite("alt"), lit(0.0)).alias("alt"),
        coalesce("callsign", lit(NO_CALLSIGN)).alias("callsign"),
    )
    return filled_df.withColumns(
        {"color": speed_color("speed"), "popup": popup("callsign", "speed", "alt")}
    )


def as_geojson(markers_df: DataFrame) -> DataFrame:
    """Convert markers to GeoJSON features that map libraries can render directly."""
    return markers_df.select(*feature_fields())


def feature_fields() -> list[Column]:
    """Return the columns of a marker's GeoJSON feature, using the record ID as the feature ID."""
    return [
        lit("Feature").alias("type"),
        concat_ws(":", *RECORD_ID).alias("id"),
        struct(
            lit("Point").alias("type"), array("lon", "lat").alias("coordinates")
        ).alias("geometry"),
        struct("callsign", "speed", "alt", "color", "popup").alias("properties"),
    ]


def _decode_map_records(records_df: DataFrame) -> DataFrame:
    return json.decode(records_df, "msg_value", MAP_RECORD_SCHEMA)
