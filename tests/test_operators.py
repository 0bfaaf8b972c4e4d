"""Tests that the skew-handling operators return the same rows as a standard window or join."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead, lit, struct

from flightlake.analytics.topics import filter_by_time_range
from flightlake.operators import timeline
from flightlake.operators.joins import broadcast_if_small, with_group_totals
from flightlake.operators.pruning import MAX_PERIODS, MAX_RANGES, compute_time_ranges
from flightlake.operators.spatial import join_boxes, find_neighbour_candidates
from flightlake.sources.tables import read_table
from tests.compare import assert_same_rows, get_physical_plan, rows
from tests.messages import at

# Use a slice width of eight so that nearly every row is close to a slice boundary.
SMALL_SLICE_TIMELINE = timeline.Timeline(["key"], "time", slice_bits=3)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(4)
    rows_per_key = {"dense": 350, "sparse": 25, "lone": 1}
    input_rows = [
        (key, time, rng.choice([None, 1, 1, 1, 1, 1, 2, 5]))
        for key, row_count in rows_per_key.items()
        for time in rng.sample(range(-200, 200), row_count)
    ]
    return spark.createDataFrame(
        input_rows, "key string, time long, value long"
    ).cache()


def test_scan_matches_window_functions(series):
    window = Window.partitionBy("key").orderBy("time")
    value = col("value")
    amount = F.abs("time")
    actual_df = SMALL_SLICE_TIMELINE.scan(
        series,
        before=timeline.previous_row("time", "value"),
        after=timeline.next_row("time", "value"),
        total=timeline.running_sum(amount),
        peak=timeline.max_before(value),
        low=timeline.running_min(value),
    )
    expected_columns = {
        "before": lag(struct("time", "value")).over(window),
        "after": lead(struct("time", "value")).over(window),
        "total": F.sum(amount).over(window),
        "peak": F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "low": F.min(value).over(window),
    }
    assert_same_rows(
        actual_df.select(*series.columns, *expected_columns),
        series.withColumns(expected_columns),
    )


def test_nearby_matches_range_window(series):
    actual_df = SMALL_SLICE_TIMELINE.nearby(
        series,
        behind=5,
        ahead=3,
        total=F.sum("value").over(SMALL_SLICE_TIMELINE.frame(-5, 3)),
    )
    expected_total = F.sum("value").over(
        Window.partitionBy("key").orderBy("time").rangeBetween(-5, 3)
    )
    assert_same_rows(
        actual_df.select(*series.columns, "total"),
        series.withColumn("total", expected_total),
    )


def test_nearby_rejects_range_wider_than_slice(series):
    with pytest.raises(ValueError, match="wider"):
        SMALL_SLICE_TIMELINE.nearby(series, behind=9)


def test_runs_group_consecutive_equal_values(series):
    actual_df = SMALL_SLICE_TIMELINE.runs(
        series, ["value"], lambda prev, row: prev["value"].eqNullSafe(row["value"])
    )
    runs = [
        list(run)
        for _, run in groupby(sorted(rows(series)), key=lambda row: (row[0], row[2]))
    ]
    expected = [
        (
            run[0][0],
            run[0][1],
            run[-1][1],
            len(run),
            next_run[0][1] if next_run and next_run[0][0] == run[0][0] else None,
        )
        for run, next_run in zip(runs, [*runs[1:], None])
    ]
    assert_same_rows(
        actual_df.selectExpr(
            "key", "head.time AS first", "tail.time AS last", "total", "next_start"
        ),
        expected,
    )


def test_runs_sum_amount_and_split_at_gaps(series):
    actual_df = SMALL_SLICE_TIMELINE.runs(
        series,
        [],
        lambda prev, row: row["time"] - prev["time"] <= 2,
        amount=col("time"),
    )
    window = Window.partitionBy("key").orderBy("time")
    gaps_df = series.withColumn("opens", col("time") - lag("time").over(window) > 2)
    expected_df = (
        gaps_df.withColumn("run", count_if("opens").over(window))
        .groupBy("key", "run")
        .sum("time")
    )
    assert_same_rows(actual_df.select("key", "total"), expected_df.drop("run"))


@pytest.mark.parametrize(
    "condition", ["true", "previous IS NULL", "value > previous.value"]
)
def test_steps_match_filtered_lag(series, condition):
    window = Window.partitionBy("key").orderBy("time")
    lagged_df = series.withColumn("previous", lag(struct("time", "value")).over(window))
    assert_same_rows(
        SMALL_SLICE_TIMELINE.steps(series, ["value"], expr(condition)),
        lagged_df.filter(condition),
    )


def test_group_totals_match_window_aggregates(series):
    actual_df = with_group_totals(
        series, ["key"], spread_by="time", low=(F.min, "value"), size=(F.sum, lit(1))
    )
    window = Window.partitionBy("key")
    assert_same_rows(
        actual_df,
        series.withColumns(
            {"low": F.min("value").over(window), "size": count("*").over(window)}
        ),
    )


@pytest.mark.parametrize(
    "max_rows, join", [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_threshold(series, max_rows, join):
    joined_df = series.join(
        broadcast_if_small(series.select("key").distinct(), max_rows), "key"
    )
    assert join in get_physical_plan(joined_df)
    assert_same_rows(joined_df, series)


def test_time_ranges_merge_adjacent_periods(spark):
    seconds_df = spark.createDataFrame([(-1,), (0,), (5000,), (50_000,)], "second long")
    coverage = compute_time_ranges(seconds_df, "second", period_bits=12)
    assert (coverage.ranges, coverage.rows) == ([(-4096, 8191), (49_152, 53_247)], 4)


def test_time_ranges_exclude_widest_gaps_when_capped(spark):
    sparse_df = spark.range(200).select(
        (col("id") ** 2 * 1000).cast("bigint").alias("second")
    )
    coverage = compute_time_ranges(sparse_df, "second")
    assert (
        len(coverage.ranges) == MAX_RANGES
        and sparse_df.filter(coverage.holds("second")).count() == 200
    )
    assert coverage.overlaps(2000, 3000) and not coverage.overlaps(
        198**2 * 1000 + 500, 199**2 * 1000 - 500
    )


def test_time_ranges_cover_all_rows_and_keep_gaps_above_max_periods(spark):
    sparse_df = spark.range(MAX_PERIODS + 10).selectExpr(
        "IF(id = 0, 1000000000000, id * 1000) AS second"
    )
    coverage = compute_time_ranges(sparse_df, "second")
    assert (
        sparse_df.filter(coverage.holds("second")).count()
        == coverage.rows
        == MAX_PERIODS + 10
    )
    assert len(coverage.ranges) == 2 and not coverage.overlaps(10**7, 10**11)


def test_neighbour_candidates_include_each_nearby_pair_exactly_once(spark):
    rng = random.Random(6)
    points = [
        (n, n % 2, rng.randint(-40, 40) / 4, rng.randint(-40, 40) / 4)
        for n in range(400)
    ]
    points_df = spark.createDataFrame(points, "n long, poll long, x double, y double")
    axes = [col("x"), col("y")]
    candidates = rows(
        find_neighbour_candidates(points_df, "n", ["poll"], axes).selectExpr(
            "a.n AS a", "b.n AS b"
        )
    )
    same_poll_pairs = (
        (a, b) for a in points for b in points if a[1] == b[1] and a[0] < b[0]
    )
    nearby_pairs = {
        (a[0], b[0])
        for a, b in same_poll_pairs
        if max(abs(a[2] - b[2]), abs(a[3] - b[3])) <= 1
    }
    assert len(candidates) == len(set(candidates)) < 5 * len(
        nearby_pairs
    ) and nearby_pairs <= set(candidates)


def test_box_join_returns_same_rows_without_broadcast(spark, awkward_dir):
    points_df = read_table(spark, awkward_dir, "state_vectors")
    boxes_df = read_table(spark, awkward_dir, "watch_boxes")
    assert_same_rows(
        join_boxes(points_df, boxes_df, max_broadcast=0),
        join_boxes(points_df, boxes_df),
    )


def test_time_range_filter_returns_same_rows_above_partition_list_limit(
    spark, awkward_dir
):
    messages_df = read_table(spark, awkward_dir, "flight_messages")
    expected = rows(filter_by_time_range(messages_df, at(0), at(9000)))
    assert 0 < len(expected) < messages_df.count()
    assert_same_rows(
        filter_by_time_range(messages_df, at(0), at(9000), max_listed=1), expected
    )
