"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from flightlake.analytics import estimates, maps
from flightlake.plans import reports, sql
from flightlake.sources.tables import read_table
from tests.compare import assert_same_rows, records, rows, run_sql


def make_skewed_states(spark, num_rows=300_000):
    """Build states whose aircraft cardinality exceeds every sketch's capacity, with a third of the rows on one key."""
    address_expr = "CASE WHEN id % 3 = 0 THEN '000000' WHEN id % 50 = 1 THEN 'busy' || id % 11 ELSE hex(id) END"
    return spark.range(num_rows, numPartitions=6).selectExpr(
        f"{address_expr} AS icao24",
        "'Norland' AS origin_country",
        "timestamp_seconds(id % 2 * 86400) AS fetch_time",
    )


def test_distinct_count_is_exact_below_sketch_capacity(spark, data_dir):
    query = f"""SELECT origin_country, {sql.day("fetch_time")} AS day, count(*), count(DISTINCT icao24)
                FROM state_vectors GROUP BY origin_country, ROLLUP (day)"""
    assert_same_rows(
        reports.approx_distinct_aircraft(spark, data_dir), run_sql(query, data_dir)
    )


def test_distinct_count_above_sketch_capacity_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    states_df = make_skewed_states(spark)

    def estimate_by_day(df):
        result_df = estimates.estimate_distinct_aircraft(
            estimates.build_aircraft_sketches(df)
        )
        return {row["fetch_day"]: row["aircraft"] for row in records(result_df)}

    baseline = estimate_by_day(states_df)
    assert math.isclose(
        baseline[None], states_df.select("icao24").distinct().count(), rel_tol=0.05
    )
    assert estimate_by_day(states_df.union(states_df).repartition(5)) == baseline
    assert (
        estimates.build_aircraft_sketches(states_df)
        .agg(F.max(length("sketch")))
        .first()[0]
        < 70_000
    )


def test_speed_quantiles_are_within_rank_error(spark, data_dir):
    query = """SELECT origin_country, list_sort(list(velocity)) FROM state_vectors
                   WHERE isfinite(velocity) AND on_ground IS NOT TRUE GROUP BY 1"""
    speeds = dict(rows(run_sql(query, data_dir)))
    result = records(reports.approx_speed_quantiles(spark, data_dir))
    assert {row["origin_country"]: row["reports"] for row in result} == {
        country: len(v) for country, v in speeds.items()
    }
    for row in result:
        sorted_speeds, max_rank_error = (
            speeds[row["origin_country"]],
            0.005 * row["reports"] + 1,
        )
        for name, quantile in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(sorted_speeds, row[name]) + 1,
                bisect_right(sorted_speeds, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * row["reports"]) <= max_rank_error
                for rank in ranks
            )


def assert_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {row["icao24"]: row for row in records(result_df)}
    assert {
        address for address, count in exact_counts.items() if count >= 0.001 * total
    } <= heavy_hitters.keys()
    for address, row in heavy_hitters.items():
        assert exact_counts[address] >= 0.0005 * total
        assert abs(row["reports"] - exact_counts[address]) <= 0.0005 * total
        assert row["total_rows"] == total


def test_frequent_aircraft(spark, data_dir):
    exact_counts = dict(
        rows(run_sql("SELECT icao24, count(*) FROM state_vectors GROUP BY 1", data_dir))
    )
    assert_heavy_hitters(reports.frequent_aircraft(spark, data_dir), exact_counts)


def test_frequent_aircraft_above_sketch_capacity(spark):
    states_df = make_skewed_states(spark, 1_000_000)
    assert_heavy_hitters(
        estimates.find_frequent_aircraft(states_df),
        Counter(states_df.toArrow()["icao24"].to_pylist()),
    )


def test_sample_has_expected_size_and_no_temporal_bias(spark, data_dir):
    query = f"""
        SELECT *, count(*) OVER cell AS cell_rows,
               (rank() OVER (cell ORDER BY time_position) - 1 + count(*) OVER (cell ORDER BY time_position))
                   / 2 / count(*) OVER cell
        FROM (SELECT icao24, time_position, latitude, longitude, CAST(floor(latitude) AS INT) AS lat_cell,
                     CAST(floor(longitude) AS INT) AS lon_cell FROM flights_raw WHERE {sql.IS_MAPPABLE})
        WINDOW cell AS (PARTITION BY lat_cell, lon_cell)"""
    percentile_ranks = {row[:-1]: row[-1] for row in rows(run_sql(query, data_dir))}
    sample = rows(reports.sample_map_points(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= percentile_ranks.keys()
    assert Counter(row[4:] for row in sample) == {
        row[4:]: min(20, row[6]) for row in percentile_ranks
    }
    sampled_ranks = [percentile_ranks[row] for row in sample if row[6] > 20]
    assert abs(sum(sampled_ranks) / len(sampled_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(sampled_ranks)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    flights_df = read_table(spark, sample_dir, "flights_raw")
    sample = rows(maps.sample_points(flights_df))
    assert rows(maps.sample_points(flights_df.repartition(7))) == sample
    assert rows(maps.sample_points(flights_df, seed=1)) != sample
