"""Skew-resistant window operations over the ordered rows of each key.

A window partitioned only by key sorts all of a key's rows in one task. A `Timeline` splits each
key into slices by ordering value and evaluates the window per slice. Dependencies between slices
are resolved by replicating boundary rows (`nearby`), combining per-slice partial aggregates
(`scan`), or making a second pass over just the slice boundaries (`steps`, `runs`).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    shiftright,
    struct,
    try_subtract,
    when,
)

# Slice widths, as powers of two, for common ordering columns: four to five hours for
# timestamps, 16,384 offsets, and 16 MB of database log.
SECONDS_BITS = 14
MICROS_BITS = 34
OFFSET_BITS = 14
LOG_POSITION_BITS = 24

ContinuationPredicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can depend on rows of the same key in any slice.

    `summary` is the partial aggregate for a slice, `carry` combines the partial aggregates of other
    slices, and `finish` merges the carried value with the rows of the current slice.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def previous_row(*columns: str) -> WindowMeasure:
    """Build a measure for the previous row's `columns` as a struct. The ordering column must come first."""
    row = struct(*columns)
    return WindowMeasure(
        F.max(row),
        lambda summary, summary_window: lag(summary).over(summary_window),
        lambda carried, row_window: coalesce(lag(row).over(row_window), carried),
    )


def next_row(*columns: str) -> WindowMeasure:
    """Build a measure for the next row's `columns` as a struct. The ordering column must come first."""
    row = struct(*columns)
    return WindowMeasure(
        F.min(row),
        lambda summary, summary_window: lead(summary).over(summary_window),
        lambda carried, row_window: coalesce(lead(row).over(row_window), carried),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null `value`, including the current row."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, summary_window: F.sum(summary).over(
            _preceding_frame(summary_window)
        ),
        lambda carried, row_window: coalesce(carried, lit(0))
        + F.sum(value).over(_cumulative_frame(row_window)),
    )


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the maximum `value` over all preceding rows, excluding the current row."""
    return WindowMeasure(
        F.max(value),
        lambda summary, summary_window: F.max(summary).over(
            _preceding_frame(summary_window)
        ),
        lambda carried, row_window: greatest(
            carried, F.max(value).over(_preceding_frame(row_window))
        ),
    )


def running_min(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative minimum of `value`, including the current row and rows tied with it."""
    return WindowMeasure(
        F.min(value),
        lambda summary, summary_window: F.min(summary).over(
            _preceding_frame(summary_window)
        ),
        lambda carried, row_window: least(carried, F.min(value).over(row_window)),
    )


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by the non-null `keys` and ordered by the non-null bigint column `order`.

    A slice spans 2**slice_bits ordering values, which bounds its row count as long as the ordering
    value is unique per key. The slice ID column is kept in the output so that later operations on
    the same ordering can reuse the shuffle.
    """

    keys: Sequence[str]
    order: str
    slice_bits: int = SECONDS_BITS

    @property
    def _slice(self) -> str:
        return f"{self.order}_slice_{self.slice_bits}"

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, self._slice).orderBy(self.order)

    def frame(self, start: int, end: int) -> WindowSpec:
        """Return a range frame from `start` to `end`, relative to the current row's ordering value."""
        # Order by the offset from the slice start so that the frame bounds can't overflow.
        slice_width = 1 << self.slice_bits
        slice_delta = shiftright(self.order, self.slice_bits) - col(self._slice)
        offset = slice_delta * slice_width + col(self.order).bitwiseAND(slice_width - 1)
        return (
            Window.partitionBy(*self.keys, self._slice)
            .orderBy(offset)
            .rangeBetween(start, end)
        )

    def nearby(
        self, df: DataFrame, behind: int = 0, ahead: int = 0, **columns: Column
    ) -> DataFrame:
        """Add columns over `window` or a `frame`, with lookback bounded by `behind` and lookahead by `ahead`.

        Rows within that distance of a slice boundary are replicated to the adjacent slice.
        """
        slice_width = 1 << self.slice_bits
        if behind + ahead > slice_width:
            raise ValueError(
                f"a reach of {behind + ahead} needs slices wider than {slice_width}"
            )
        base_slice = shiftright(self.order, self.slice_bits)
        offset = col(self.order).bitwiseAND(slice_width - 1)
        target_slices = (
            when(offset >= slice_width - behind, array(base_slice, base_slice + 1))
            .when(offset < ahead, array(base_slice, base_slice - 1))
            .otherwise(array(base_slice))
        )
        replicated_df = df.withColumn(self._slice, explode(target_slices))
        return replicated_df.withColumns(columns).filter(col(self._slice) == base_slice)

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], within: int
    ) -> DataFrame:
        """Add `previous`: the previous row's ordering value and `columns`, or null if the gap exceeds `within`."""
        previous = lag(struct(self.order, *columns)).over(self.window)
        is_within_range = (
            try_subtract(self.order, col("previous")[self.order]) <= within
        )
        lagged_df = self.nearby(df, behind=within, previous=previous)
        return lagged_df.withColumn("previous", when(is_within_range, col("previous")))

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. The per-key window processes only one summary row per slice.

        `df` is read twice, so materialize it first if it is expensive to compute.
        """
        sliced_df = self._sliced(df)
        slice_keys = [*self.keys, self._slice]
        summary_window = Window.partitionBy(*self.keys).orderBy(self._slice)
        carry_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
            .withColumns(
                {
                    name: measure.carry(col(name), summary_window)
                    for name, measure in measures.items()
                }
            )
        )
        return sliced_df.join(carry_df, slice_keys).withColumns(
            {
                name: measure.finish(col(name), self.window)
                for name, measure in measures.items()
            }
        )

    def steps(self, df: DataFrame, columns: Sequence[str], keep: Column) -> DataFrame:
        """Filter rows by the `keep` predicate, which may reference `previous` with no lookback limit.

        `previous` holds the previous row's ordering value and `columns`, and is null for each key's first row.
        """
        previous = col("previous")
        row = struct(self.order, *columns)
        is_boundary = (
            lag(self.order).over(self.window).isNull()
            | lead(self.order).over(self.window).isNull()
        )
        candidates = (
            self._sliced(df)
            .withColumns(
                {
                    "previous": lag(row).over(self.window),
                    "lane": self._lane(is_boundary),
                }
            )
            .filter(col("lane").isNull() | keep)
        )
        cross_slice_lag = lag(row).over(
            Window.partitionBy(*self.keys, "lane").orderBy(self.order)
        )
        lagged_df = candidates.withColumn(
            "previous", coalesce(previous, cross_slice_lag)
        )
        return lagged_df.filter(keep).select(*df.columns, "previous")

    def runs(
        self,
        df: DataFrame,
        columns: Sequence[str],
        continues_run: ContinuationPredicate,
        amount: Column | None = None,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows that satisfy `continues_run(previous, current)`.

        Both predicate arguments are structs of the ordering value and `columns`. Each output row has the
        keys, the run's first and last rows (`head`, `tail`), the `total` of the integer `amount` (the row
        count by default) and `next_start`, the ordering value of the first row after the run.

        Runs are detected per slice and then merged. Only a slice's first and last runs can cross its boundaries.
        """
        row = struct(self.order, *columns)
        single_row_runs = self._sliced(df).select(
            *self.keys,
            self._slice,
            self.order,
            row.alias("head"),
            row.alias("tail"),
            (lit(1) if amount is None else amount).alias("total"),
            lit(None).cast("bigint").alias("next_start"),
        )
        partial_runs = self._join_pieces(single_row_runs, self._slice, continues_run)
        runs_with_lane = partial_runs.withColumn(
            "lane", self._lane(col("is_first") | col("next_start").isNull())
        )
        return self._join_pieces(runs_with_lane, "lane", continues_run).select(
            *self.keys, "head", "tail", "total", "next_start"
        )

    def _join_pieces(
        self,
        partial_runs: DataFrame,
        partition_column: str,
        continues_run: ContinuationPredicate,
    ) -> DataFrame:
        """Merge consecutive partial runs per key and `partition_column`. A non-null `next_start` marks a run's end."""
        window = Window.partitionBy(*self.keys, partition_column).orderBy(self.order)
        open_tail = when(col("next_start").isNull(), col("tail"))

        def is_same_run(earlier: Column, later: Column) -> Column:
            return (
                earlier.isNotNull()
                & later.isNotNull()
                & continues_run(earlier, later).eqNullSafe(True)
            )

        window_columns = {
            "before": lag(open_tail).over(window),
            "after": lead("head").over(window),
            "reached": F.sum("total").over(_cumulative_frame(window)),
        }
        boundary_columns = {
            "opens": ~is_same_run(col("before"), col("head")),
            "closes": ~is_same_run(open_tail, col("after")),
            "next_start": coalesce("next_start", col("after")[self.order]),
        }
        # Once interior partial runs are filtered out, a run's last row directly follows its first.
        run_end = struct("tail", "reached", "next_start")
        return (
            partial_runs.withColumns(window_columns)
            .withColumns(boundary_columns)
            .filter(col("opens") | col("closes"))
            .withColumn(
                "last",
                when(col("closes"), run_end).otherwise(lead(run_end).over(window)),
            )
            .filter("opens")
            .select(
                *self.keys,
                partition_column,
                self.order,
                "head",
                "last.tail",
                (col("last.reached") - col("reached") + col("total")).alias("total"),
                "last.next_start",
                col("before").isNull().alias("is_first"),
            )
        )

    def _lane(self, is_boundary: Column) -> Column:
        """Return the second-pass partition key: null to group a key's boundary rows, otherwise the slice ID."""
        return when(~is_boundary, col(self._slice))

    def _sliced(self, df: DataFrame) -> DataFrame:
        if self._slice in df.columns:
            return df
        return df.withColumn(self._slice, shiftright(self.order, self.slice_bits))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
