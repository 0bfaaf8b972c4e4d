"""Building blocks for the DuckDB reference queries defined alongside the plans.

Each query expresses a plan's expected result as simply as possible, without regard for scalability. The tests
run both and compare the results.
"""

from pyspark.sql.types import StructType

from flightlake.schema import STATE_SCHEMA, STATE_FIELDS, STATISTICS_ROW_SCHEMA

FIELDS = ", ".join(STATE_FIELDS)
ARRIVAL_ORDER_BY = "msg_time, msg_partition, msg_offset"
HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
IS_MAPPABLE = f"{HAS_VALID_COORDINATES} AND latitude <> 0 AND longitude <> 0"
IN_BOX = """latitude BETWEEN lamin AND lamax AND longitude BETWEEN lomin AND lomax
    AND isfinite(lamin) AND isfinite(lamax) AND isfinite(lomin) AND isfinite(lomax)"""
HAS_KEY = "icao24 IS NOT NULL AND time_position IS NOT NULL"
VELOCITY_STATS = "count(*) AS total_flights, avg(velocity) AS avg_velocity, max(velocity) AS max_velocity"


def strip(expr: str) -> str:
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def period(timestamp: str, seconds: int) -> str:
    return f"to_timestamp(epoch_us({timestamp}) // {seconds * 1_000_000} * {seconds})"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({lat_b} - {lat_a}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({lon_b} - {lon_a}) / 2) ** 2)))"""


def extract_json_value(path: str, data_type: str, quoted: bool = False) -> str:
    """Build an expression that reads `path` from the JSON column `doc` as a Spark type, or null if incompatible."""
    integer_types = "'BIGINT', 'UBIGINT'"
    raw_value = f"json_extract_string(doc, '{path}')"
    json_type = f"json_type(doc, '{path}')"
    if data_type == "array<int>":
        has_valid_elements = (
            f"list_has_all([{integer_types}, 'NULL'], json_type(doc, '{path}[*]'))"
        )
        return f"CASE WHEN {json_type} = 'ARRAY' AND {has_valid_elements} THEN try(CAST(json_extract(doc, '{path}') AS INT[])) END"
    allowed_types = {
        "string": "'VARCHAR'",
        "boolean": "'BOOLEAN'",
        "double": f"{integer_types}, 'DOUBLE'" + (", 'VARCHAR'" if quoted else ""),
    }.get(data_type, integer_types)
    return f"CASE WHEN {json_type} IN ({allowed_types}) THEN TRY_CAST({raw_value} AS {data_type}) END"


def extract_json_fields(
    schema: StructType, prefix: str = "$", quoted: bool = False
) -> str:
    """Build a select list that reads each schema field from `doc` using `extract_json_value`."""
    return ",\n".join(
        f"{extract_json_value(f'{prefix}.{field.name}', field.dataType.simpleString(), quoted)} AS {field.name}"
        for field in schema
    )


def name_if_mistyped(name: str) -> str:
    """Build an expression that returns the field name if its value in `doc` is incompatible with its type."""
    return (
        f"if({name} IS NULL AND json_type(doc, '$.{name}') <> 'NULL', '{name}', NULL)"
    )


def documents(table: str, payload_expr: str = "try(decode(msg_value))") -> str:
    """Build a subquery that parses each row's payload into the JSON column `doc`, or null if malformed."""
    return f"(SELECT *, TRY_CAST({payload_expr} AS JSON) AS doc FROM {table})"


def messages(quoted: bool = False) -> str:
    """Build a subquery of raw topic records with their 17 state fields, without cleaning or validation."""
    return f"(SELECT *, {extract_json_fields(STATE_SCHEMA, quoted=quoted)} FROM {documents('flight_messages')})"


def changes(table: str, row_schema: StructType, key_cols: tuple[str, ...]) -> str:
    """Build a subquery of a topic's valid change events, with the `before` and `after` images as structs."""

    def extract_row_image(image_name: str) -> str:
        struct_fields = (
            f"{field.name}: {extract_json_value(f'$.{image_name}.{field.name}', field.dataType.simpleString())}"
            for field in row_schema
        )
        return f"CASE WHEN json_type(doc, '$.{image_name}') = 'OBJECT' THEN {{{', '.join(struct_fields)}}} END AS {image_name}"

    return f"""(
        SELECT * FROM (
            SELECT *, {", ".join(f"if(op = 'd', before.{name}, after.{name}) AS {name}" for name in key_cols)}
            FROM (SELECT msg_partition, msg_offset, msg_time, {extract_json_value("$.op", "string")} AS op,
                         {extract_json_value("$.source.lsn", "bigint")} AS lsn, {extract_json_value("$.source.ts_ms", "bigint")} AS ts_ms,
                         {extract_row_image("before")}, {extract_row_image("after")}
                  FROM {documents(table)}))
        WHERE op IN ('c', 'u', 'd') AND lsn IS NOT NULL AND {" AND ".join(f"{name} IS NOT NULL" for name in key_cols)})"""


def fixes(states: str) -> str:
    """Build a subquery that deduplicates valid positions to one per aircraft per second."""
    return f"""(
        SELECT icao24, time_position, latitude, longitude FROM {states}
        WHERE time_position IS NOT NULL AND {HAS_VALID_COORDINATES}
        QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY latitude, longitude) = 1)"""


def hops(positions: str) -> str:
    """Build a subquery that pairs each position fix with the previous one, adding the `seconds` and `km` between them."""
    return f"""(
        SELECT *, CAST(time_position AS HUGEINT) - previous_time AS seconds,
               {distance_km("previous_lat", "previous_lon", "latitude", "longitude")} AS km
        FROM (SELECT *, lag(time_position) OVER track AS previous_time, lag(latitude) OVER track AS previous_lat,
                     lag(longitude) OVER track AS previous_lon
              FROM {positions} WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)))"""


CLEANED_FIELDS = f"{strip("nullif(callsign, '')")} AS callsign, coalesce(on_ground, false) AS on_ground"

MISTYPED_FIELDS = f"list_distinct([{', '.join(map(name_if_mistyped, STATE_FIELDS))}])"

CONSTRAINT_VIOLATION = f"""CASE
    WHEN NOT ({HAS_KEY}) THEN 'missing_key'
    WHEN length(icao24) > 10 OR length(squawk) > 10 OR length(callsign) > 20 OR length(origin_country) > 100
        THEN 'too_long'
    WHEN position_source NOT BETWEEN -32768 AND 32767 THEN 'out_of_range' END"""

VALIDATED_MESSAGES = f"""(
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN json_type(doc) <> 'OBJECT' THEN 'skipped'
                   WHEN len(mistyped) > 0 THEN 'bad_type' ELSE {CONSTRAINT_VIOLATION} END AS reason
    FROM (SELECT * REPLACE ({CLEANED_FIELDS}) FROM (SELECT *, {MISTYPED_FIELDS} AS mistyped FROM {messages(quoted=True)})))"""

VALID_MESSAGES = f"""(
    SELECT *, row_number() OVER (PARTITION BY icao24, time_position ORDER BY {ARRIVAL_ORDER_BY}) AS copy_no
    FROM {VALIDATED_MESSAGES} WHERE reason IS NULL)"""

FLIGHT_CHANGES = changes("flight_changes", STATE_SCHEMA, ("icao24", "time_position"))
STATISTICS_CHANGES = changes("statistics_changes", STATISTICS_ROW_SCHEMA, ("stat_id",))

POSITION_FIXES = fixes("state_vectors")
TRACK_SEGMENTS = hops(POSITION_FIXES)
