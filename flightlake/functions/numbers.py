"""Guards for double columns. Spark orders NaN above every number, so `x > limit` is true for NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from flightlake.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
