"""Tests for physical plans and execution: predicate pushdown, no redundant expensive work, and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from flightlake.analytics import airspace
from flightlake.functions import json
from flightlake.operators.picks import first_per_key
from flightlake.operators.pruning import TimeRangeSet
from flightlake.operators.spatial import find_neighbour_candidates
from flightlake.operators.timeline import Timeline
from flightlake.plans import changes, flights, ingestion, reports
from flightlake.records.snapshots import SNAPSHOT_SCHEMA, parse_responses
from flightlake.session import session_settings
from flightlake.sinks.warehouse import ParquetWarehouse
from flightlake.sources import tables
from flightlake.sources.tables import read_for_decoding, read_table, table_path
from tests.compare import assert_same_rows, get_physical_plan
from tests.messages import at

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def count_operators(df, operator_name):
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def get_pushed_filters(df):
    return " ".join(re.findall(r"PushedFilters: (.*)", get_physical_plan(df)))


def test_lookup_filters_are_pushed_down(spark, tiny_dir):
    assert "EqualTo(icao24,3779b1)" in get_pushed_filters(
        reports.lookup_by_address(spark, tiny_dir)
    )
    assert "StringContains(callsign,QXV101)" in get_pushed_filters(
        reports.lookup_by_callsign(spark, tiny_dir)
    )


def test_date_range_filter_is_pushed_down(spark, tiny_dir):
    day = at(0).date()
    filters = get_pushed_filters(
        ParquetWarehouse(spark, table_path(tiny_dir, "flights_raw")).read_days(day, day)
    )
    assert (
        "GreaterThanOrEqual(ingestion_time" in filters
        and "LessThan(ingestion_time" in filters
    )


def test_batch_time_ranges_are_pushed_down(spark, tiny_dir):
    time_ranges = TimeRangeSet([(-(2**63), 255), (512, 2**63 - 1)], rows=2)
    filters = get_pushed_filters(
        read_table(spark, tiny_dir, "flights_raw").filter(
            time_ranges.holds("time_position")
        )
    )
    assert (
        "LessThanOrEqual(time_position,255)" in filters
        and "GreaterThanOrEqual(time_position,512)" in filters
    )


def test_unused_columns_are_pruned(spark, tiny_dir):
    plan = get_physical_plan(reports.speed_class_by_altitude(spark, tiny_dir))
    assert "ReadSchema: struct<baro_altitude:double,velocity:double>" in plan


@pytest.mark.parametrize(
    "plan",
    [
        flights.position_jumps,
        flights.callsign_history,
        changes.cdc_chain_breaks,
        ingestion.ingest_counters,
    ],
)
def test_table_is_scanned_once(spark, tiny_dir, plan):
    assert count_operators(plan(spark, tiny_dir), "Scan parquet") == 1


def test_filter_on_decoded_fields_does_not_reparse_json(spark, tiny_dir):
    conditions = re.findall(
        r"^Condition : (.*)",
        get_physical_plan(changes.cdc_state_as_of(spark, tiny_dir)),
        re.MULTILINE,
    )
    assert conditions and not any("from_json" in condition for condition in conditions)


def test_response_states_are_parsed_once_and_match_full_decode(spark, awkward_dir):
    responses_df = read_table(spark, awkward_dir, "api_snapshots")
    parsed_df = parse_responses(responses_df)
    assert get_physical_plan(parsed_df).count("from_json(ArrayType(ArrayType(") == 1
    assert_same_rows(
        parsed_df,
        json.decode_by_field(responses_df, "body", SNAPSHOT_SCHEMA).select(
            parsed_df.columns
        ),
    )


def test_proximity_self_join_reuses_exchange(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs_df = airspace.find_close_approaches(
            read_table(spark, tiny_dir, "state_vectors")
        )
        assert (
            count_operators(pairs_df, "Scan parquet"),
            count_operators(pairs_df, "ReusedExchange"),
        ) == (1, 1)


def test_proximity_join_skips_self_pairs_for_hot_key(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "CASE id WHEN 0 THEN 'a' WHEN 1 THEN 'z' ELSE 'many' END AS icao24",
        "timestamp_seconds(0) AS fetch_time",
        "false AS on_ground",
        "50 + id / 1e8 AS latitude",
        "8D AS longitude",
        "9000D AS baro_altitude",
    )
    pairs_df = airspace.find_close_approaches(skewed_df).select("icao24_a", "icao24_b")
    assert_same_rows(pairs_df, [("a", "many"), ("a", "z"), ("many", "z")])


def test_neighbour_candidates_skip_self_pairs_for_two_hot_keys(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "IF(id % 10 < 2, id % 10, id) AS owner",
        "IF(id % 10 < 2, id % 10 * 10 + id / 1e9, id * 10) AS x",
    )
    with_neighbour_df = skewed_df.union(spark.sql("SELECT -1L, 10.5D"))
    pairs_df = find_neighbour_candidates(
        with_neighbour_df, "owner", [], [col("x")]
    ).selectExpr("a.owner AS a", "b.owner AS b")
    assert_same_rows(pairs_df.groupBy("a", "b").count(), [(-1, 1, 30_000)])


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "id AS time"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        lagged_df = Timeline(["key"], "time", slice_bits=10).with_previous(
            skewed_df, [], within=100
        )
        partition_stats = (
            lagged_df.groupBy(spark_partition_id())
            .agg(count("*").alias("rows"), count("previous"))
            .collect()
        )
    assert max(stats.rows for stats in partition_stats) < 300_000 / 6


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, tiny_dir):
    deduplicated_df = first_per_key(
        read_table(spark, tiny_dir, "state_vectors"), ["icao24"], ["fetch_time"]
    )
    assert (
        "partial_min" in get_physical_plan(deduplicated_df)
        and count_operators(deduplicated_df, "Window") == 0
    )


def test_read_for_decoding_repartitions_only_with_too_few_splits(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_DECODING_BYTES", 1)
    repartitioned_df = read_for_decoding(spark, sample_dir, "flight_messages")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert_same_rows(repartitioned_df, read_table(spark, sample_dir, "flight_messages"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert (
            count_operators(
                read_for_decoding(spark, sample_dir, "flight_messages"), "Exchange"
            )
            == 0
        )
