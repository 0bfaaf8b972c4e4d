"""Join helpers for large inputs and skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from flightlake.functions.columns import ColumnOrName

# Tens of megabytes, assuming rows with a few small columns.
MAX_BROADCAST_ROWS = 500_000

GROUP_SALTS = 1024

AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count `df` and hint a broadcast join if it has at most `max_rows` rows. Assumes narrow rows.

    Otherwise hint a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to every row, each specified as `name=(F.min, F.max or F.sum, value)`.

    A window over `keys`, which must be non-null, would send each group to a single task. Instead, groups
    are salted by a hash of the `spread_by` column and only the partial aggregates are combined.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(GROUP_SALTS)))
    group_window = Window.partitionBy(*keys)
    totals_df = (
        salted_df.groupBy(*keys, "salt")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return salted_df.join(totals_df, [*keys, "salt"]).select(*df.columns, *aggregates)
