"""Tests for batch job outputs and idempotency.

All responses, lines and messages are synthetic; some are intentionally corrupted.
"""

import csv
import itertools
import json
import logging
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from flightlake.jobs import archive, snapshots
from flightlake.jobs.batch import BatchProcessor
from flightlake.jobs.redrive import redrive
from flightlake.jobs.scheduled import DailyStatistics, ScheduledSync
from flightlake.records.changes import FLIGHT_STATISTICS
from flightlake.schema import (
    API_RESPONSE_SCHEMA,
    ARCHIVE_ROW_SCHEMA,
    RECORD_ID,
    STATE_FIELDS,
    WAREHOUSE_ROW_SCHEMA,
)
from flightlake.session import session_settings
from flightlake.sinks.csv import read_snapshots
from flightlake.sinks.warehouse import ParquetWarehouse
from flightlake.sources.tables import read_archive, read_table
from flightlake.sources.topics import FolderTopic
from flightlake.streaming.responses import ResponseArchiver
from tests.compare import assert_same_rows, rows
from tests.messages import at, make_change_event, state


def responses(spark, *bodies, status=200):
    return spark.createDataFrame(
        [(index, at(0), status, body) for index, body in enumerate(bodies)],
        API_RESPONSE_SCHEMA,
    )


def body(time, *states):
    return json.dumps(
        {
            "time": time,
            "states": [[entry.get(name) for name in STATE_FIELDS] for entry in states],
        }
    )


def test_collector_publishes_unkeyed_messages_with_explicit_nulls(spark, folder):
    responses_df = responses(
        spark, body(1, state(callsign="AB1  "), state(latitude=70.1)), "{cut off"
    )
    topic = FolderTopic(spark, folder)
    assert snapshots.collect(responses_df, topic, "first") == {
        "received": 2,
        "published": 1,
    }
    assert snapshots.collect(responses_df, topic, "first")["published"] == 0
    ((key, value),) = rows(topic.read().select("msg_key", "msg_value"))
    assert key is None and json.loads(value) == dict.fromkeys(STATE_FIELDS) | state(
        callsign="AB1  "
    )


def test_collector_partition_count_is_independent_of_snapshot_size(spark, folder):
    topic = FolderTopic(spark, folder, **snapshots.LINEAGE_FIELDS)
    snapshots.collect(
        responses(spark, *[body(1, *[state()] * 40)] * 10), topic, "first"
    )
    published = (
        topic.read()
        .orderBy("msg_offset")
        .select(*RECORD_ID, *snapshots.LINEAGE_FIELDS)
        .collect()
    )
    assert len({row.msg_partition for row in published}) == snapshots.TOPIC_PARTITIONS
    assert len({row.msg_offset for row in published}) == 400
    assert [row[2:] for row in published] == [
        (snapshot, index) for snapshot in range(10) for index in range(40)
    ]


def test_response_files_are_loaded_once_and_readable_by_downstream_jobs(
    spark, tmp_path, folder
):
    pretty_json = json.dumps(json.loads(body(100, state("a"), state("a"))), indent=1)
    (tmp_path / "17.json").write_text(pretty_json)
    (tmp_path / "18.json").write_text('{"time": 1')
    first_run = ResponseArchiver(spark, folder).load(f"{tmp_path}/*.json")
    assert (first_run.counts["states"], first_run.counts["unusable"]) == (2, 1)

    (tmp_path / "3.json").write_text(body(200))
    os.utime(tmp_path / "3.json", (10**9, 10**9))
    second_run = (
        ResponseArchiver(spark, folder)
        .load(f"{tmp_path}/*.json")
        .load(f"{tmp_path}/*.json")
    )
    expected = [
        (17, pretty_json, True, 100, 2),
        (18, '{"time": 1', False, None, 0),
        (3, body(200), True, 200, 0),
    ]
    assert_same_rows(
        second_run.read().withColumn("fetch_time", unix_seconds("fetch_time")), expected
    )
    assert_same_rows(
        read_archive(spark, second_run.archive.path).select("icao24"), [("a",), ("a",)]
    )
    responses_df = spark.read.schema(API_RESPONSE_SCHEMA).parquet(
        second_run.responses.path
    )
    assert (
        snapshots.collect(responses_df, FolderTopic(spark, f"{folder}/raw"), "first")[
            "published"
        ]
        == 2
    )


def test_newer_snapshot_with_no_states_in_bounding_box_overwrites_output(spark, folder):
    snapshots.export_csv(
        responses(spark, body(100, state("old")), body(200, state("kept"))), folder
    )
    snapshots.export_csv(
        responses(spark, body(100, state(latitude=0.0)), body(300)), folder
    )
    assert_same_rows(read_snapshots(spark, folder).select("icao24"), [("kept",)])
    (file,) = Path(folder, "snapshot_time=100").glob("*.csv")
    assert file.read_text() == ",".join(ARCHIVE_ROW_SCHEMA.names) + "\n"
    assert not Path(folder, "snapshot_time=300").exists()


def test_export_writes_standard_csv_and_rerun_overwrites_only_its_partition(
    spark, folder
):
    responses_df = responses(
        spark, body(100, state("old")), body(200, state("kept")), "[]"
    )
    report = snapshots.export_csv(
        responses_df.union(responses(spark, None, status=503)), folder
    )
    assert report == {"responses": 4, "failed": 1, "unreadable": 1}
    snapshots.export_csv(
        responses(
            spark, body(100, state("007", callsign=' a,"b"\n', sensors=[1, None]))
        ),
        folder,
    )

    assert_same_rows(
        read_snapshots(spark, folder).select("icao24"), [("007",), ("kept",)]
    )
    (file,) = Path(folder, "snapshot_time=100").glob("*.csv")
    with file.open(newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert list(row) == ARCHIVE_ROW_SCHEMA.names
    assert (row["callsign"], row["sensors"]) == (' a,"b"\n', "[1,null]")
    assert row["fetch_time"] == "1970-01-01 00:01:40+00:00"


def test_export_reports_failures_when_all_responses_failed(spark, folder):
    assert (
        snapshots.export_csv(responses(spark, None, None, status=429), folder)["failed"]
        == 2
    )


def test_small_snapshots_share_input_partitions_without_changing_session_config(
    spark, folder
):
    snapshots.export_csv(
        responses(spark, *(body(time, state()) for time in range(64))), folder
    )
    for max_bytes, expected_partitions in [("4m", 2), ("1m", 8)]:
        overrides = {
            "spark.sql.files.maxPartitionBytes": max_bytes,
            "spark.sql.files.minPartitionNum": "1",
        }
        with session_settings(spark, overrides):
            conf_before = spark.conf.getAll
            exported_df = read_snapshots(spark, folder)
            assert (exported_df.rdd.getNumPartitions(), exported_df.count()) == (
                expected_partitions,
                64,
            )
            assert (
                exported_df.sparkSession is spark and spark.conf.getAll == conf_before
            )


def test_csv_round_trip_preserves_special_characters_nulls_and_duplicates(
    spark, folder
):
    fragments = [
        "",
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\\",
        "\0",
        "a",
        "\N{AIRPLANE DEPARTURE}",
    ]
    texts = [
        None,
        *map("".join, itertools.product(fragments, repeat=3)),
        "a,\0b" * 5_000,
        '",\n' * 20_000,
    ]
    states = [
        state(text, callsign=text, origin_country="", squawk=text) for text in texts
    ]
    responses_df = responses(
        spark,
        None,
        "",
        body(1, state("replaced")),
        body(1, *states),
        body(2, *states),
        body(3),
    )
    snapshots.export_csv(responses_df, folder)
    columns = ["icao24", "callsign", "origin_country", "squawk"]
    expected = [tuple(entry[column] for column in columns) for entry in states]
    assert_same_rows(read_snapshots(spark, folder).select(columns), expected * 2)


def test_file_loads_are_idempotent_and_preserve_other_loads(spark, tmp_path, folder):
    line = json.dumps(
        state(origin_country="Norland", velocity=5, fetch_time="2024-02-01T00:00:00Z")
    )
    (tmp_path / "a.json").write_text(f"{line}\n{line}\n{{made-up junk\n")
    (tmp_path / "b.json").write_text(line)
    processor = BatchProcessor(spark, folder)
    for name in "aba":
        totals_df = processor.load_files(f"{tmp_path}/{name}*.json")
    assert_same_rows(totals_df, [("Norland", 2, 5.0, 5.0)])
    assert (
        processor.flights_batch().count()
        == spark.read.parquet(f"{folder}/processed/day=2024-02-01").count()
        == 3
    )
    assert_same_rows(
        processor.bad_lines().select("reason", "line_text"),
        [("malformed", "{made-up junk")],
    )


def test_overlapping_globs_and_changed_partition_date_create_no_duplicates(
    spark, tmp_path, folder
):
    def write_input_file(name, day):
        (tmp_path / f"{name} 1.json").write_text(
            json.dumps(state(name, fetch_time=f"2024-02-0{day}T00:00:00Z"))
        )

    def assert_stored(*expected):
        for df in (
            processor.flights_batch(),
            spark.read.parquet(f"{folder}/processed"),
        ):
            assert_same_rows(df.select("icao24", F.day("day")), list(expected))

    processor = BatchProcessor(spark, folder)
    write_input_file("a", 1)
    write_input_file("b", 2)
    for pattern in ("a*.json", "*.json"):
        processor.load_files(f"{tmp_path}/{pattern}")
    assert_stored(("a", 1), ("b", 2))
    write_input_file("a", 3)
    processor.load_files(f"{tmp_path}/a*.json")
    assert_stored(("a", 3), ("b", 2))


def test_reloading_corrected_file_clears_bad_lines(spark, tmp_path, folder):
    processor = BatchProcessor(spark, folder)
    file = tmp_path / "landed.json"
    for fetch_time, bad_count in [("yesterday", 1), ("2024-02-01T00:00:00Z", 0)]:
        file.write_text(json.dumps(state(fetch_time=fetch_time)))
        processor.load_files(str(file))
        assert (processor.bad_lines().count(), processor.flights_batch().count()) == (
            bad_count,
            1 - bad_count,
        )


def test_overlapping_table_loads_create_no_duplicates(spark, tmp_path, folder):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "table"))
    processor = BatchProcessor(spark, folder)
    with pytest.raises(ConnectionError):
        processor.load_table(warehouse, date(2024, 2, 1), date(2024, 2, 2))
    daily_rows = [state(str(n), ingestion_time=at(n * 86400)) for n in range(4)]
    warehouse.append(spark.createDataFrame(daily_rows, WAREHOUSE_ROW_SCHEMA))
    for start_day in (1, 2, 2):
        processor.load_table(
            warehouse, date(2024, 2, start_day), date(2024, 2, start_day + 1)
        )
    assert_same_rows(
        processor.flights_batch().select("icao24"), [("0",), ("1",), ("2",)]
    )


def test_archive_analysis_reads_glob_and_logs_summary(spark, tiny_dir, caplog):
    with caplog.at_level(logging.INFO, "flightlake"):
        archive.analyse(spark, f"{tiny_dir}/state_*.parquet")
    count_line, *ranking_lines = caplog.messages[-1].splitlines()
    assert count_line.startswith(
        f"loaded {read_table(spark, tiny_dir, 'state_vectors').count()} rows"
    )
    assert [int(line.split(".")[0]) for line in ranking_lines] == list(range(1, 11))


def test_compaction_is_idempotent_and_rewrites_only_the_requested_day(
    spark, tiny_dir, folder
):
    archive.compact(read_table(spark, tiny_dir, "state_vectors"), folder)
    summary_df = archive.compact(read_archive(spark, folder), f"{folder}-again")
    assert (
        summary_df.count() > 1
        and summary_df.filter(col("rows_before") != col("rows_after")).isEmpty()
    )

    files = set(Path(folder).glob("*/*.parquet"))
    assert (
        archive.compact(
            read_table(spark, tiny_dir, "state_vectors"), folder, date(2024, 1, 31)
        ).count()
        == 1
    )
    assert {
        file.parent.name for file in files ^ set(Path(folder).glob("*/*.parquet"))
    } == {"fetch_day=2024-01-31"}


def test_archive_can_be_compacted_in_place(spark, folder):
    duplicates_df = spark.createDataFrame(
        [state(fetch_time=at(0))] * 3, ARCHIVE_ROW_SCHEMA
    )
    duplicates_df.write.parquet(f"{folder}/fetch_day=2024-02-01")
    summary_df = archive.compact(read_archive(spark, folder), folder)
    assert_same_rows(summary_df.select("rows_before", "rows_after"), [(3, 1)])


def test_redrive_keeps_valid_fields_and_does_not_overwrite_existing_rows(
    spark, feed, folder
):
    warehouse = ParquetWarehouse(spark, folder)
    warehouse.append(
        spark.createDataFrame([state("stored", velocity=1.0)], WAREHOUSE_ROW_SCHEMA)
    )
    invalid = [
        state("stored", velocity="n/a"),
        state("new", velocity=2, squawk="7" * 11),
        state("x" * 11),
        b"{cut off",
    ]
    quarantined_df = feed.add(*((0, value) for value in invalid)).read()
    assert [redrive(quarantined_df, warehouse) for _ in range(2)] == [1, 0]
    expected = [("stored", 1.0, None), ("new", 2.0, None)]
    assert_same_rows(warehouse.read().select("icao24", "velocity", "squawk"), expected)


def test_backfill_is_idempotent(spark, folder):
    input_rows = [
        state(fetch_time=at(0)),
        state(fetch_time=at(60)),
        state("x" * 11, fetch_time=at(0)),
    ]
    states_df = spark.createDataFrame(input_rows, ARCHIVE_ROW_SCHEMA)
    warehouse = ParquetWarehouse(spark, f"{folder}/table")
    assert [
        archive.backfill(states_df, warehouse, f"{folder}/refused", "archive")
        for _ in range(2)
    ] == [1, 0]
    assert_same_rows(warehouse.read().select("ingestion_time"), [(at(0),)])
    assert_same_rows(
        spark.read.parquet(f"{folder}/refused").select("reason"), [("too_long",)]
    )


def test_daily_statistics_merge_late_data_and_are_idempotent(spark, folder):
    input_rows = [
        state(second=-10, velocity=100.0, ingestion_time=None),
        state(second=-9, origin_country="Norland", ingestion_time=at(-1)),
        state(second=-8, velocity=200.0, ingestion_time=at(0)),
        state(second=5, velocity=1.0, ingestion_time=at(6)),
    ]
    statistics = DailyStatistics(spark, folder)
    for cutoff in (0, 0, 60, 60, 0):
        statistics.run(
            spark.createDataFrame(input_rows, WAREHOUSE_ROW_SCHEMA), at(cutoff)
        )
    expected = [
        (date(2024, 1, 31), None, 2, 150.0, 200.0, "updated"),
        (date(2024, 1, 31), "Norland", 1, None, None, "kept"),
        (date(2024, 2, 1), None, 1, 1.0, 1.0, "inserted"),
    ]
    assert_same_rows(statistics.read(), expected)


def test_daily_statistics_include_rows_backfilled_between_runs(spark, folder):
    warehouse = ParquetWarehouse(spark, f"{folder}/table")
    statistics = DailyStatistics(spark, folder)
    warehouse.append(
        spark.createDataFrame(
            [state("stored", velocity=1.0, ingestion_time=at(0))], WAREHOUSE_ROW_SCHEMA
        )
    )
    statistics.run_on(warehouse, at(60))
    backfill_rows = [
        state("past", 80_000, velocity=2.0, fetch_time=at(5)),
        state("ahead", velocity=6.0, fetch_time=at(90)),
    ]
    archive.backfill(
        spark.createDataFrame(backfill_rows, ARCHIVE_ROW_SCHEMA),
        warehouse,
        f"{folder}/refused",
        "gaps",
        statistics,
    )
    statistics.run_on(warehouse, at(120))
    assert_same_rows(
        statistics.read().select("total_flights", "avg_velocity"), [(3, 3.0)]
    )


@pytest.mark.parametrize("retries", [(60, 120), (120,)])
def test_scheduled_sync_applies_events_arriving_between_crash_and_retry(
    spark, feed, folder, retries
):
    def apply_then_fail(*args):
        original_apply(*args)
        raise OSError("made-up crash")

    failing_sync = ScheduledSync(spark, folder, FLIGHT_STATISTICS)
    original_apply, failing_sync.replica.apply = (
        failing_sync.replica.apply,
        apply_then_fail,
    )
    with pytest.raises(OSError, match="made-up crash"):
        failing_sync.run(
            feed.add(
                (10, make_change_event("c", 1, {"stat_id": 1})), (11, b"{cut off")
            ).read(),
            at(60),
        )
    feed.add((20, make_change_event("c", 2, {"stat_id": 2})))
    sync = ScheduledSync(spark, folder, FLIGHT_STATISTICS)
    for cutoff in retries:
        sync.run(feed.read(), at(cutoff))
    assert_same_rows(sync.read().select("stat_id"), [(1,), (2,)])
    assert sync.replica.quarantine.read().count() == 1


def test_scheduled_sync_reads_each_event_once_including_late_events(
    spark, feed, folder
):
    sync = ScheduledSync(spark, folder, FLIGHT_STATISTICS)
    feed.add(
        (10, make_change_event("c", 1, {"stat_id": 1})),
        (70, make_change_event("c", 2, {"stat_id": 2})),
        (20, b"{cut off"),
    )
    sync.run(feed.read(), at(60))
    assert_same_rows(sync.read().select("stat_id"), [(1,)])
    feed.add((30, make_change_event("d", 3, {"stat_id": 1})))
    for cutoff in (120, 120, 180):
        sync.run(feed.read(), at(cutoff))
    assert_same_rows(sync.read().select("stat_id"), [(2,)])
    assert sync.replica.quarantine.read().count() == 1


def test_output_files_are_sorted_for_data_skipping(spark, tiny_dir, folder):
    warehouse = ParquetWarehouse(spark, f"{folder}/flights_raw")
    warehouse.append(read_table(spark, tiny_dir, "flights_raw").repartition(2))
    BatchProcessor(spark, folder).load_table(
        warehouse, date(2024, 1, 1), date(2024, 1, 31)
    )
    archive.compact(read_table(spark, tiny_dir, "state_vectors"), f"{folder}/archive")
    sort_columns = {
        "flights_raw": "time_position",
        "flights_batch": "origin_country",
        "processed": "icao24",
        "archive": "icao24",
    }
    for table, column in sort_columns.items():
        files = list(Path(folder, table).rglob("*.parquet"))
        values_per_file = [
            pq.ParquetFile(file).read([column])[0].drop_null().to_pylist()
            for file in files
        ]
        assert files and all(
            values == sorted(values) for values in values_per_file
        ), table
