"""Deduplicate to one row per key.

These operators use aggregates rather than windows: map-side aggregation means that even a heavily
skewed key shuffles only one row per task. Rows are compared by `order_by`, with ties broken by the
remaining columns (nulls first, NaN last), so the result is independent of the partitioning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in ascending `order_by` order."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key in ascending `order_by` order."""
    return _select_row_per_key(df, keys, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    columns = df.columns
    other_columns = [
        name for name in columns if name not in keys and name not in order_by
    ]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("picked")
    )
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"picked.{name}" for name in columns)
    )
