"""Prune scans of a large table to the time ranges covered by a batch."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftleft, shiftright

# A period is 2**8 seconds, just over four minutes. One coarsening step widens it to about 18 hours.
PERIOD_BITS = 8
COARSENING_BITS = 8

# Limits on the number of periods collected to the driver and the number of ranges in a filter.
MAX_PERIODS = 4096
MAX_RANGES = 32


def period_start_second(time_column: str) -> Column:
    """Truncate an epoch-seconds column to the start of its period."""
    return shiftleft(shiftright(time_column, PERIOD_BITS), PERIOD_BITS)


@dataclass(frozen=True)
class TimeRangeSet:
    """Sorted, period-aligned ranges of epoch seconds that cover a batch. `rows` is the batch's row count."""

    ranges: list[tuple[int, int]]
    rows: int

    def holds(self, time_column: str) -> Column:
        """Build a range predicate from literals, which Spark pushes down into Parquet and JDBC scans."""
        predicates = (
            f"({time_column} >= {low}L AND {time_column} <= {high}L)"
            for low, high in self.ranges
        )
        return expr(" OR ".join(predicates) or "false")

    def overlaps(self, start: int, end: int) -> bool:
        return any(low <= end and start <= high for low, high in self.ranges)


def compute_time_ranges(
    df: DataFrame, time_column: str, period_bits: int = PERIOD_BITS
) -> TimeRangeSet:
    """Compute ranges covering the non-null `time_column`, using coarser periods if there are too many to collect."""
    counts_df = df.groupBy(shiftright(time_column, period_bits).alias("period")).count()
    period_counts = counts_df.orderBy("period").take(MAX_PERIODS + 1)
    if len(period_counts) > MAX_PERIODS:
        return compute_time_ranges(df, time_column, period_bits + COARSENING_BITS)
    period_ranges = _merge_periods_into_ranges([period for period, _ in period_counts])
    row_count = sum(count for _, count in period_counts)
    return TimeRangeSet(
        [
            (first << period_bits, ((last + 1) << period_bits) - 1)
            for first, last in period_ranges
        ],
        row_count,
    )


def _merge_periods_into_ranges(periods: Sequence[int]) -> list[tuple[int, int]]:
    """Merge sorted periods into at most `MAX_RANGES` inclusive ranges, splitting at the largest gaps."""
    if not periods:
        return []
    gaps = (
        (current - previous, idx)
        for idx, (previous, current) in enumerate(pairwise(periods), 1)
        if current > previous + 1
    )
    split_indices = sorted(idx for _, idx in heapq.nlargest(MAX_RANGES - 1, gaps))
    return [
        (periods[start], periods[end - 1])
        for start, end in pairwise([0, *split_indices, len(periods)])
    ]
