"""JSON serialization and strictly typed parsing.

`from_json` alone is too permissive for a consumer that must report why it rejected a message. It ignores
trailing content after the first value, coerces the number 123 to the string "123", and accepts a quoted
"NaN" as a number. Two preprocessing steps make it strict:

* The text is wrapped in an *envelope*, `{"value": [text], "end": true}`. The parser reaches the end
  sentinel with a single array element only if the text is exactly one complete JSON value.
* Where types are ambiguous, every string gets a *marker*: a space after its opening quote. Parsed as a
  string, "1" then yields ` 1` and the number yields `1`, so the first character identifies the JSON type.

Expressions are built as SQL strings. A schema produces hundreds of expression nodes, and building them as
`Column` objects would cost one JVM call each.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructType,
)

from flightlake.functions.columns import any_of

# Possible values of the `json_kind` column.
OBJECT = "object"
NO_OBJECT = "no_object"
MALFORMED = "malformed"

STRING_MARKER = " "

# Schema type for mixed-type arrays. Elements keep their markers until `extract_positional_fields` casts them.
MIXED_ARRAY = ArrayType(StringType())

_QUOTED_NUMBER = r"(?i)^\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"
_ESCAPED_LETTER_OR_DIGIT = r"\\u00[3-7]"

# The key is random so that a message cannot forge it and close the envelope early.
_END_SENTINEL = f"end_{uuid.uuid4().hex[:8]}"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'error')"
)


def encode(fields: Sequence[Column | str], keep_nulls: bool = True) -> Column:
    """Serialize the fields as a UTF-8 JSON object. NaN and infinite values are quoted."""
    options = {"ignoreNullFields": str(not keep_nulls).lower()}
    return to_json(F.struct(*fields), options).cast("binary")


def decode(
    rows: DataFrame, column: str, schema: StructType, quoted_numbers: bool = False
) -> DataFrame:
    """Parse a string or binary JSON column, adding `json_kind`, `well_typed` and the schema's fields.

    Missing and mistyped fields are null. `well_typed` is true for an object with no top-level type
    mismatch. With `quoted_numbers`, "12.5" is accepted as a double.

    The fast path parses nearly all values once, with the declared types. The rest fall back to per-field parsing.
    """
    text = _cast_string_sql(column)
    # The coercion checks match keys by name, so they could miss a key that contains a Unicode escape.
    needs_fallback = " OR ".join(
        [
            f"{text} RLIKE r'{_ESCAPED_LETTER_OR_DIGIT}'",
            *_type_coercion_checks(text, "parsed", schema),
        ]
    )
    fields = {name: f"parsed.`{name}`" for name in schema.names}
    decoded = f"""IF(parsed IS NOT NULL AND ({needs_fallback}) IS NOT TRUE,
                     {_struct_sql({"json_kind": f"'{OBJECT}'", "well_typed": "true", **fields})},
                     {_decode_by_field_sql(text, schema, quoted_numbers)})"""
    parsed_df = rows.withColumn(
        "parsed", expr(_parse_sql(_valid_utf8_sql(text), schema.simpleString()))
    )
    return parsed_df.select(*rows.columns, _expand_struct(decoded))


def decode_by_field(
    rows: DataFrame,
    column: str,
    schema: StructType,
    quoted_numbers: bool = False,
    diagnose: bool = True,
) -> DataFrame:
    """Parse like `decode`, but without the fast path. Required for schemas that contain a MIXED_ARRAY.

    Disable `diagnose` to omit `json_kind` and `well_typed`, which cost extra parses even if dropped later.
    """
    return rows.select(
        "*",
        _expand_struct(
            _decode_by_field_sql(
                _cast_string_sql(column), schema, quoted_numbers, diagnose
            )
        ),
    )


def extract_positional_fields(array_column: str, schema: StructType) -> list[Column]:
    """Map a MIXED_ARRAY column's elements to the schema's fields by position; null if missing or mistyped."""
    return [
        expr(f"{positional_field_sql(array_column, schema, name)} AS `{name}`")
        for name in schema.names
    ]


def positional_field_sql(array_column: str, schema: StructType, name: str) -> str:
    """Build the SQL for a single named field of `extract_positional_fields`."""
    return _typed(
        f"get(`{array_column}`, {schema.names.index(name)})", schema[name].dataType
    )


def may_contain_string(column: str, values: Sequence[str]) -> Column:
    """Return a cheap pre-filter that is false only if none of the alphanumeric `values` is a string in the JSON."""
    text = col(column).cast("string")
    return any_of([text.contains(f'"{value}"') for value in values]) | text.rlike(
        _ESCAPED_LETTER_OR_DIGIT
    )


def parse_marked_object(column: str) -> Column:
    """Parse an object's top-level keys and values into a map of marked strings; null for non-objects."""
    return expr(
        _parse_sql(
            _mark_strings_sql(_valid_utf8_sql(_cast_string_sql(column))),
            "map<string,string>",
        )
    )


def _parse_sql(text: str, value_type: str, if_null: str = "NULL") -> str:
    """Build SQL that parses exactly one complete `value_type` value, or yields null. JSON null yields `if_null`."""
    envelope = f"""concat('{{"value":[', {text}, '],"{_END_SENTINEL}":true}}')"""
    parsed = f"from_json({envelope}, 'value array<{value_type}>, {_END_SENTINEL} boolean, error string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"envelope.{_END_SENTINEL} AND envelope.error IS NULL AND size(envelope.value) = 1"
    return _let(
        "envelope",
        parsed,
        f"IF({is_valid}, coalesce(envelope.value[0], {if_null}), NULL)",
    )


def _type_coercion_checks(text: str, parsed: str, schema: StructType) -> Iterator[str]:
    """Yield SQL conditions that detect when the parser may have coerced a value from another JSON type."""
    for field in schema:
        value = f"{parsed}.`{field.name}`"
        match field.dataType:
            case StructType():
                yield from _type_coercion_checks(text, value, field.dataType)
            case StringType():
                yield rf"""{text} RLIKE r'"{field.name}"\s*+:\s*+[^"n]'"""
            case DoubleType():
                yield f"isnan({value} * 0)"


def _decode_by_field_sql(
    text: str, schema: StructType, quoted_numbers: bool, diagnose: bool = True
) -> str:
    """Build SQL for the decoded struct. Fields are parsed as marked strings to isolate type mismatches."""
    marked = _mark_strings_sql(_valid_utf8_sql(text))
    json_kind = f"""CASE WHEN texts IS NOT NULL THEN '{OBJECT}'
                         WHEN {_parse_sql(marked, "string", if_null="'null'")} IS NOT NULL THEN '{NO_OBJECT}'
                         ELSE '{MALFORMED}' END"""
    fields = _cast_fields_sql("texts", schema, quoted_numbers)
    type_checks = (
        f"(texts.`{STRING_MARKER}{name}` IS NULL OR {value} IS NOT NULL)"
        for name, value in fields.items()
    )
    diagnostics = {
        "json_kind": json_kind,
        "well_typed": " AND ".join(["texts IS NOT NULL", *type_checks]),
    }
    decoded = _struct_sql(diagnostics | fields if diagnose else fields)
    return _let("texts", _parse_sql(marked, _marked_string_schema(schema)), decoded)


def _typed(marked: str, data_type: DataType, quoted_numbers: bool = False) -> str:
    """Build SQL that casts a marked value to `data_type`; null on a JSON type mismatch or overflow."""
    is_string = f"startswith({marked}, '{STRING_MARKER}')"
    match data_type:
        case StringType():
            return f"IF({is_string}, substring({marked}, 2), NULL)"
        case BooleanType():
            return f"CASE {marked} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case DoubleType():
            can_cast = (
                f"NOT {is_string} OR {marked} RLIKE r'{_QUOTED_NUMBER}'"
                if quoted_numbers
                else f"NOT {is_string}"
            )
            # The parser returns an unquoted NaN or infinity in quotes, but without the marker.
            return (
                f"""IF({can_cast}, TRY_CAST(replace({marked}, '"') AS double), NULL)"""
            )
        case StructType():
            fields = _struct_sql(_cast_fields_sql("texts", data_type, quoted_numbers))
            marked_struct = f"from_json({marked}, '{_marked_string_schema(data_type)}')"
            return f"IF(startswith({marked}, '{{'), {_let('texts', marked_struct, fields)}, NULL)"
        case ArrayType():
            elements = f"from_json({marked}, '{data_type.simpleString()}')"
            if isinstance(data_type.elementType, ArrayType):
                # A non-array element becomes null instead of invalidating the whole outer array.
                per_element = f"transform({_typed(marked, MIXED_ARRAY)}, item -> {_typed('item', data_type.elementType)})"
                elements = f"coalesce({elements}, {per_element})"
            return f"IF(startswith({marked}, '['), {elements}, NULL)"
        case _:
            return f"IF({is_string}, NULL, TRY_CAST({marked} AS {data_type.simpleString()}))"


def _cast_fields_sql(
    marked_struct: str, schema: StructType, quoted_numbers: bool
) -> dict[str, str]:
    return {
        field.name: _typed(
            f"{marked_struct}.`{STRING_MARKER}{field.name}`",
            field.dataType,
            quoted_numbers,
        )
        for field in schema
    }


def _marked_string_schema(schema: StructType) -> str:
    """Return the DDL type that reads a marked object's fields as strings. Keys are strings, so they are marked too."""
    return f"struct<{','.join(f'`{STRING_MARKER}{name}`:string' for name in schema.names)}>"


def _mark_strings_sql(text: str) -> str:
    """Build SQL that inserts a marker after every unescaped quote. It has no effect after a closing quote."""
    return rf"""replace(replace({text}, '"', '"{STRING_MARKER}'), r'\"{STRING_MARKER}', r'\"')"""


def _valid_utf8_sql(text: str) -> str:
    """Build SQL that nulls invalid UTF-8. A `format_string` round trip is ten times faster than `is_valid_utf8`."""
    return f"IF(format_string('%s', {text}) = {text}, {text}, NULL)"


def _cast_string_sql(column: str) -> str:
    return f"CAST(`{column}` AS STRING)"


def _struct_sql(fields: Mapping[str, str]) -> str:
    arguments = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({arguments})"


def _expand_struct(struct: str) -> Column:
    """Expand a struct into columns. The generator blocks predicate pushdown, which would repeat the parsing."""
    return expr(f"inline(array({struct}))")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` inside `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
