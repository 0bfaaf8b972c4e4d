"""The shape of a JSON object: its top-level keys, in order, and the JSON type of each value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from flightlake.functions import json

# The first character of a marked value stands for its JSON type.
_TYPE_NAMES = {
    json.STRING_MARKER: "string",
    "0": "number",
    "t": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}
# Other first characters, with the one that stands for their type. A bare NaN is read back in quotes.
_TYPE_CODE_ALIASES = {"f": "t", **dict.fromkeys('123456789-"', "0")}


def with_shape(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose `column` holds a JSON object, with its `keys` and one character each in `types`.

    Objects with the same keys and types are equal in both columns, so they can be counted together.
    """
    initials = array_join(
        transform(map_values("members"), lambda value: substring(value, 1, 1)), "", "n"
    )
    types = translate(
        initials, "".join(_TYPE_CODE_ALIASES), "".join(_TYPE_CODE_ALIASES.values())
    )
    return (
        # As the output of a generator, the map is parsed only once for the filter and both columns.
        rows.withColumn("members", explode(array(json.parse_marked_object(column))))
        .filter(col("members").isNotNull())
        .select(*rows.columns, map_keys("members").alias("keys"), types.alias("types"))
    )


def shape_fields() -> Column:
    """The (field_name, json_type) rows of a shape. Of a key that is given twice, the last counts."""
    keys = col("keys")
    type_names = map_from_arrays(
        lit(list(_TYPE_NAMES)), lit(list(_TYPE_NAMES.values()))
    )

    def described(key: Column, place: Column) -> Column:
        json_type = type_names[substring("types", place + 1, 1)]
        return struct(
            substr(key, lit(2)).alias("field_name"), json_type.alias("json_type")
        )

    def is_last(_: Column, place: Column) -> Column:
        return ~array_contains(F.slice(keys, place + 2, size(keys)), keys[place])

    fields = transform(keys, described)
    has_repeats = size(array_distinct(keys)) < size(keys)
    return inline(when(has_repeats, F.filter(fields, is_last)).otherwise(fields))
