"""Display formatting for marker colours, popups and log lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    nanvl,
    nullif,
    rint,
    when,
)

from flightlake.functions.columns import ColumnOrName
from flightlake.functions.text import trim_to_null, pad_right

# Speed thresholds in m/s above which a marker is red or orange instead of blue.
RED_SPEED_THRESHOLD = 250
ORANGE_SPEED_THRESHOLD = 150
SPEED_COLORS = ("red", "orange", "blue")

# Format strings for the popup (callsign, speed, altitude) and the two log lines (callsign, address).
POPUP_FORMAT = "<b>%s</b><br>Скорость: %s м/с<br>Высота: %s м"
SEND_FORMAT = "SEND: %s (%s)"
RECEIVED_FORMAT = "RECEIVED: %s (%s)"
NO_CALLSIGN = "N/A"
CALLSIGN_WIDTH = 8


def speed_color(speed: ColumnOrName) -> Column:
    """Return the marker colour for a speed, defaulting to blue for null or NaN."""
    clean_speed = nanvl(speed, lit(0.0))
    return (
        when(clean_speed > RED_SPEED_THRESHOLD, "red")
        .when(clean_speed > ORANGE_SPEED_THRESHOLD, "orange")
        .otherwise("blue")
    )


def format_whole_number(value: ColumnOrName) -> Column:
    """Format a finite double as an integer, exact to 17 digits. Rounds half to even, and -0.3 becomes "-0"."""
    rounded = rint(value)
    # format_string is slow, so use it only for bigint overflow and for zero, whose sign a bigint would lose.
    as_bigint = nullif(rounded.try_cast("bigint"), lit(0))
    return coalesce(as_bigint.cast("string"), format_string("%.0f", rounded))


def popup(
    callsign: ColumnOrName, speed: ColumnOrName, altitude: ColumnOrName
) -> Column:
    """Build the marker's popup HTML. The callsign is not escaped, so the result must be treated as untrusted."""
    return format_string(
        POPUP_FORMAT,
        callsign,
        format_whole_number(speed),
        format_whole_number(altitude),
    )


def send_line(callsign: ColumnOrName, address: ColumnOrName) -> Column:
    """Format the collector's log line using the raw callsign."""
    null_placeholder = lit("None")
    return format_string(
        SEND_FORMAT,
        coalesce(callsign, null_placeholder),
        coalesce(address, null_placeholder),
    )


def received_line(callsign: ColumnOrName, address: ColumnOrName) -> Column:
    """Format the consumer's log line, trimming and padding the callsign to align the addresses."""
    padded_callsign = pad_right(
        coalesce(trim_to_null(callsign), lit(NO_CALLSIGN)), CALLSIGN_WIDTH
    )
    return format_string(
        RECEIVED_FORMAT, padded_callsign, coalesce(address, lit("unknown"))
    )
