"""String helpers for callsigns and other text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    length,
    lit,
    nullif,
    regexp_replace,
    rpad,
    translate,
    trim,
    try_validate_utf8,
    when,
)

from flightlake.functions.columns import ColumnOrName, as_column

# All characters that `str.strip` removes; the ideographic space has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(ord("\u3000") + 1))))

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def strip(text: ColumnOrName) -> Column:
    """Strip surrounding Unicode whitespace. `trim` handles only plain spaces, but is faster for that common case."""
    return btrim(trim(text), lit(WHITE_SPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Return the stripped text, or null if it is empty."""
    return nullif(strip(text), lit(""))


def pad_right(text: Column, width: int) -> Column:
    """Pad with spaces to `width` code points. Unlike `rpad`, this does not truncate longer text."""
    return rpad(text, greatest(length(text), lit(width)), " ")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an explicit time zone; return null for anything else."""
    text = as_column(text)
    with_seconds = regexp_replace(
        translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    return when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))


def try_decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(as_column(data).cast("string"))
