"""Schemas for state vectors and the tables that store them, plus the warehouse's column limits."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_struct_type(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct type from the fields of `bases`, followed by the named fields as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A single aircraft state report, with fields in the order returned by the flight API.
STATE_SCHEMA = build_struct_type(
    icao24=StringType(),
    callsign=StringType(),
    origin_country=StringType(),
    time_position=LongType(),
    last_contact=LongType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
    baro_altitude=DoubleType(),
    on_ground=BooleanType(),
    velocity=DoubleType(),
    true_track=DoubleType(),
    vertical_rate=DoubleType(),
    sensors=ArrayType(IntegerType()),
    geo_altitude=DoubleType(),
    squawk=StringType(),
    spi=BooleanType(),
    position_source=IntegerType(),
)
STATE_FIELDS = tuple(STATE_SCHEMA.names)
STATE_KEY = ("icao24", "time_position")

# The warehouse table's VARCHAR lengths, and the SMALLINT range of position_source.
MAX_TEXT_LENGTHS = {"icao24": 10, "callsign": 20, "origin_country": 100, "squawk": 10}
SMALLINT_RANGE = (-32768, 32767)

ARCHIVE_ROW_SCHEMA = build_struct_type(STATE_SCHEMA, fetch_time=TimestampType())
WAREHOUSE_ROW_SCHEMA = build_struct_type(STATE_SCHEMA, ingestion_time=TimestampType())
SNAPSHOT_ROW_SCHEMA = build_struct_type(STATE_SCHEMA, snapshot_lsn=LongType())

STATISTICS_ROW_SCHEMA = build_struct_type(
    stat_id=LongType(),
    origin_country=StringType(),
    total_flights=LongType(),
    avg_velocity=DoubleType(),
    max_velocity=DoubleType(),
)

TOPIC_RECORD_SCHEMA = build_struct_type(
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_time=TimestampType(),
)
RECORD_ID = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", *RECORD_ID)

API_RESPONSE_SCHEMA = build_struct_type(
    snapshot_id=LongType(),
    received_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)

LANDED_LINE_SCHEMA = build_struct_type(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

WATCH_BOX_SCHEMA = build_struct_type(
    box_id=LongType(),
    box_name=StringType(),
    lamin=DoubleType(),
    lamax=DoubleType(),
    lomin=DoubleType(),
    lomax=DoubleType(),
)


def state_subschema(*field_names: str) -> StructType:
    """Return a schema of the named state fields, for jobs that need to decode only a few."""
    return StructType([STATE_SCHEMA[name] for name in field_names])
