"""Tests for streaming jobs across micro-batches, restarts and crashes.

Each `drain` call resumes the job from its checkpoint and stops it again.
All messages are synthetic, and the malformed ones are intentional.
"""

import json
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flightlake.records.markers import as_geojson
from flightlake.schema import SNAPSHOT_ROW_SCHEMA, WATCH_BOX_SCHEMA
from flightlake.sinks.warehouse import ParquetWarehouse
from flightlake.sources.topics import FolderTopic
from flightlake.streaming.alerts import EmergencyAlerts, ResendFilter
from flightlake.streaming.contact import ContactSessions, SignalLossAlerts
from flightlake.streaming.dashboards import (
    BoxOccupancy,
    EventTimeWindows,
    LatestState,
    SlidingHourStats,
    WindowStats,
)
from flightlake.streaming.delay import ProcessingDelay
from flightlake.streaming.ingest import Consumer, StreamingProcessor
from flightlake.streaming.publish import LiveMap, MapFiles, ProcessedPublisher
from flightlake.streaming.replication import CountryTotals, ReplicaSync, WarehouseSync
from tests.awkward import MIDNIGHT
from tests.compare import assert_same_rows, rows
from tests.messages import Feed, at, make_change_event, state


def crash_once_after(job, target, method_name, *streams):
    """Run the job and inject a failure right after the given write method completes."""
    original_write = getattr(target, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(target, method_name, write_then_fail)
        job.drain(*streams)


def read_state_keys(job):
    return job.spark.read.format("statestore").load(job.checkpoint).select("key.*")


@pytest.mark.parametrize(
    "output, method",
    [
        ("quarantine", "append"),
        ("flights", "append"),
        ("totals", "upsert"),
        ("warehouse", "append"),
    ],
)
def test_processor_recovers_from_crash_after_any_sink_write(
    spark, feed, folder, output, method
):
    job = StreamingProcessor(spark, folder).drain(
        feed.add((0, state(velocity=100))).stream()
    )
    feed.add(
        (1, state(velocity=200)),
        (2, state(second=1, callsign=" A1 ")),
        (3, b"{cut off"),
    )
    crash_once_after(job, getattr(job, output), method, feed.stream())
    job = StreamingProcessor(spark, folder).drain(feed.stream())
    assert_same_rows(job.compare_outputs(), [(at(0), None, 3, 2, 3, 150.0)])
    assert_same_rows(
        job.read().select("callsign", "on_ground"),
        [(None, False), (None, False), ("A1", False)],
    )
    assert_same_rows(
        job.quarantine.read().select("reason", "msg_value"),
        [("malformed", b"{cut off")],
    )


def test_stop_flushes_pending_messages(spark, feed, folder, monkeypatch):
    job = StreamingProcessor(spark, folder)
    original_store = job.store

    def store_then_stop(flights_df, batch_id):
        original_store(flights_df, batch_id)
        if feed.next_offset == 1:
            feed.add((1, state(second=1)))
            job.stop()

    monkeypatch.setattr(job, "store", store_then_stop)
    assert (
        job.run(feed.add((0, state())).stream(), every=3600).warehouse.read().count()
        == 2
    )


def test_publisher_writes_all_fields_exactly_once_after_crash(spark, feed, folder):
    job = ProcessedPublisher(spark, folder, FolderTopic(spark, f"{folder}/processed"))
    crash_once_after(
        job,
        job.topic,
        "publish",
        feed.add((0, state(velocity="12.5", category=3))).stream(),
    )
    ((value,),) = rows(job.drain(feed.stream()).read().select("msg_value"))
    message = json.loads(value)
    assert (
        len(message),
        message["velocity"],
        message["on_ground"],
        message["squawk"],
    ) == (17, 12.5, False, None)


def test_windows_are_updated_then_evicted_from_state(spark, feed, folder):
    job = WindowStats(spark, folder)
    for second, speed in [(10, 100), (299.999, 200), (1000, 1), (1001, 1), (20, 999)]:
        job.drain(feed.add((second, state(velocity=speed))).stream())
    assert_same_rows(
        job.read(),
        [(at(0), at(300), None, 2, 150.0), (at(900), at(1200), None, 2, 1.0)],
    )
    assert_same_rows(read_state_keys(job).select("window.start"), [(at(900),)])


def test_sliding_window_aggregates_across_batches_and_crash(spark, feed, folder):
    columns = (
        "msg_time AS fetch_time",
        "topic AS origin_country",
        "double(msg_offset) AS velocity",
    )
    speeds_df = feed.stream().selectExpr(*columns)
    job = SlidingHourStats(spark, folder)
    feed.add((0, None))
    job.drain(speeds_df)
    feed.add((3599, None), (3600, None))
    crash_once_after(job, job.parts, "upsert", speeds_df)
    window_stats = {
        start: (count, mean)
        for start, _, _, count, mean in rows(job.drain(speeds_df).read())
    }
    assert len(window_stats) == 24
    assert [window_stats[at(second)] for second in (-300, 0, 300, 3600)] == [
        (1, 0.0),
        (2, 0.5),
        (2, 1.5),
        (1, 2.0),
    ]


def test_late_records_are_counted_when_dropped(spark, feed, folder):
    def make_contact_message(second):
        return 2000, {"last_contact": int(at(second).timestamp())}

    job = EventTimeWindows(spark, folder)
    for seconds in ([0, 1000, 99_999], [1001], [1, 2, 1002]):
        job.drain(feed.add(*map(make_contact_message, seconds)).stream())
    assert_same_rows(job.read(), [(at(0), None, 1), (at(900), None, 3)])
    assert job.report_dropped() == 2


def test_latest_state_ignores_older_positions_and_resends(spark, feed, folder):
    job = LatestState(spark, folder).drain(
        feed.add((0, state(second=5, velocity=1))).stream()
    )
    job.drain(
        feed.add(
            (1, state(second=4, velocity=2)), (2, state(second=5, velocity=3))
        ).stream()
    )
    assert_same_rows(job.read().select("velocity"), [(1.0,)])
    assert_same_rows(
        job.drain(feed.add((3, state(second=6))).stream()).read().select("velocity"),
        [(None,)],
    )


def test_box_occupancy_counts_distinct_aircraft_across_batches_and_crash(
    spark, feed, folder
):
    job = BoxOccupancy(
        spark,
        folder,
        spark.createDataFrame([(7, "home", 49.0, 50.0, 8.0, 9.0)], WATCH_BOX_SCHEMA),
    )
    job.drain(feed.add((0, state("a")), (1, state("outside", latitude=50.1))).stream())
    crash_once_after(
        job, job.parts, "upsert", feed.add((2, state("a")), (3, state("b"))).stream()
    )
    assert_same_rows(
        job.drain(feed.add((4, state("a"))).stream()).read(), [(7, at(0), 4, 2)]
    )


def test_state_recovers_from_crash_between_write_and_commit(spark, feed, folder):
    job = WindowStats(spark, folder)
    crash_once_after(job, job, "store", feed.add((0, state(velocity=100))).stream())
    job.drain(feed.stream()).drain(feed.add((1, state(velocity=200))).stream())
    assert_same_rows(job.read().select("flight_count", "avg_velocity"), [(2, 150.0)])


def test_resend_filter_suppresses_consecutive_resends_and_evicts_idle_keys(
    spark, feed, folder
):
    job = ResendFilter(spark, folder)
    for seconds in ([0], [0, 10], [70], [130, 190.001]):
        job.drain(feed.add(*((second, state()) for second in seconds)).stream())
    assert_same_rows(
        job.read().select("msg_offset", "msg_time"), [(0, at(0)), (5, at(190.001))]
    )
    for second in (500, 501):
        job.drain(feed.add((second, state("other"))).stream())
    assert_same_rows(read_state_keys(job).select("icao24").distinct(), [("other",)])


def test_one_alert_per_emergency_and_squawk_code(spark, feed, folder):
    job = EmergencyAlerts(spark, folder)
    for batch in (
        [(0, "7700")],
        [(5, "1000"), (6, "7700"), (7, "7600")],
        [(606, "7700"), (1206.001, "7700")],
    ):
        job.drain(
            feed.add(*((second, state(squawk=code)) for second, code in batch)).stream()
        )
    expected = [("7700", at(0)), ("7600", at(7)), ("7700", at(1206.001))]
    assert_same_rows(job.read().select("squawk", "alert_time"), expected)


def test_emergency_code_matches_only_squawk_strings_including_json_escapes(
    spark, feed, folder
):
    escaped_payload = rb'{"icao24": "escaped", "squawk": "\u0037700"}'
    feed.add((0, escaped_payload), (1, state(callsign="7700")), (2, state(squawk=7700)))
    assert_same_rows(
        EmergencyAlerts(spark, folder).drain(feed.stream()).read().select("icao24"),
        [("escaped",)],
    )


def test_restart_does_not_split_session(spark, feed, folder):
    job = ContactSessions(spark, folder)
    for second in (0, 900, 1800.001, 5000, 5001):
        job.drain(feed.add((second, state(velocity=second))).stream())
    expected = [
        (at(0), at(900), 2, 900.0),
        (at(1800.001), at(1800.001), 1, 1800.001),
        (at(5000), at(5001), 2, 5001.0),
    ]
    assert_same_rows(job.read().drop("icao24"), expected)


def test_signal_loss_alert_fires_without_further_messages_from_aircraft(
    spark, feed, folder
):
    job = SignalLossAlerts(spark, folder, lateness=0)
    job.drain(
        feed.add(
            (0, state("lost")),
            (0, state("parked", on_ground=True)),
            (300, b'"keep-alive"'),
        ).stream()
    )
    assert job.read().isEmpty()
    assert_same_rows(
        job.drain(feed.add((300.001, None)).stream()).read(),
        [("lost", at(0), 50.0, 8.0)],
    )


def test_late_change_event_does_not_restore_deleted_row(spark, feed, folder):
    job = ReplicaSync(spark, folder)
    job.drain(
        feed.add(
            (0, make_change_event("d", 5, state("gone"))),
            (0, None),
            (0, make_change_event("u", 7, state(velocity=7))),
        ).stream()
    )
    feed.add(
        (1, make_change_event("c", 4, state("gone"))),
        (1, make_change_event("c", 6, state(velocity=6))),
        (1, b'{"op": "c'),
    )
    crash_once_after(job, job.replica.quarantine, "append", feed.stream())
    assert_same_rows(
        job.drain(feed.stream()).read().select("icao24", "velocity", "lsn"),
        [("abc123", 7.0, 7)],
    )
    assert_same_rows(job.replica.quarantine.read().select("reason"), [("malformed",)])


def test_country_totals_retract_maximum_and_drop_empty_groups(spark, feed, folder):
    def make_row(icao24, second, country, speed):
        return state(icao24, second, origin_country=country, velocity=speed)

    initial_rows = [
        make_row("a", 0, "Norland", 300),
        make_row("b", -86400, "Norland", 100),
        make_row("c", 0, "Sudland", 50),
    ]
    job = CountryTotals(spark, folder).drain(
        feed.add(
            *((0, make_change_event("c", 1, row)) for row in initial_rows)
        ).stream()
    )
    assert_same_rows(
        job.read(), [("Norland", 2, 200.0, 300.0), ("Sudland", 1, 50.0, 50.0)]
    )
    feed.add(
        (1, make_change_event("u", 2, make_row("a", 0, None, 10))),
        (1, make_change_event("d", 2, state("c"))),
    )
    crash_once_after(job, job.partials, "upsert", feed.stream())
    assert_same_rows(
        job.drain(feed.stream()).read(),
        [("Norland", 1, 100.0, 100.0), (None, 1, 10.0, 10.0)],
    )


def test_processing_delay_matches_across_batches_and_evicts_expired_records(
    spark, feed, folder, tmp_path
):
    change_feed = Feed(spark, tmp_path / "changes")
    job = ProcessingDelay(spark, folder)
    streams = feed.stream(), change_feed.stream()
    feed.add((0, state("slow")), (0, state("too slow")))
    change_feed.add((30, make_change_event("c", 1, state("overtaken"))))
    job.drain(*streams)
    feed.add((25, state("overtaken")), (5000, state("newest")))
    change_feed.add(
        (600, make_change_event("c", 2, state("slow"))),
        (600.001, make_change_event("c", 3, state("too slow"))),
    )
    change_feed.add((4000, make_change_event("c", 4, state("newest"))))
    crash_once_after(job, job.messages, "upsert", *streams)
    expected = [
        ("slow", 600_000),
        ("too slow", None),
        ("overtaken", 5000),
        ("newest", None),
    ]
    assert_same_rows(job.drain(*streams).read().select("icao24", "delay_ms"), expected)
    assert_same_rows(
        job.waiting.read().select("icao24", "is_create"), [("newest", False)]
    )


def test_live_map_returns_markers_for_single_refresh(spark, feed, folder):
    longitudes = {9.999: 1, 10: 2, 11: 0, 3610: 4}
    feed.add(
        *(
            (second, {"lat": 50, "lon": lon, "speed": 251})
            for second, lon in longitudes.items()
        )
    )
    job = LiveMap(spark, folder).drain(feed.stream())
    assert job.counts["flights_found"] == 3
    (feature,) = as_geojson(job.refresh(at(15))).toJSON().collect()
    assert json.loads(feature)["geometry"] == {
        "type": "Point",
        "coordinates": [2.0, 50.0],
    }
    assert json.loads(feature)["properties"]["color"] == "red"


def test_live_map_keeps_zero_coordinates_when_enabled(spark, feed, folder):
    feed.add((0, {"lat": 51.5, "lon": 0}), (1, {"lat": 51.5}))
    assert_same_rows(
        LiveMap(spark, folder, keep_zero=True)
        .drain(feed.stream())
        .read()
        .select("lon"),
        [(0.0,)],
    )


def test_strict_consumer_fails_on_invalid_message_without_data_loss(
    spark, feed, folder
):
    warehouse = ParquetWarehouse(spark, f"{folder}/flights_raw")
    feed.add((0, state()), (1, b'"keep-alive"'), (2, state(velocity="n/a")))
    with pytest.raises(
        StreamingQueryException, match="bad_type at partition 0, offset 2"
    ):
        Consumer(spark, folder, warehouse, strict=True).drain(feed.stream())
    assert warehouse.read().isEmpty()
    assert Consumer(spark, folder, warehouse).drain(feed.stream()).counts["saved"] == 1


def test_large_file_is_appended_in_chunks_of_batch_size(spark, feed, folder):
    feed.add(*((249 - i, state(second=i % 240, velocity=i)) for i in range(250)))
    job = Consumer(
        spark, folder, ParquetWarehouse(spark, f"{folder}/flights_raw"), batch_size=100
    )
    chunks_df = (
        job.drain(feed.stream(batch_size=100))
        .read()
        .groupBy("ingestion_time")
        .agg({"velocity": "collect_list"})
    )
    speeds_per_chunk = [
        sorted(speeds) for _, speeds in chunks_df.orderBy("ingestion_time").collect()
    ]
    assert speeds_per_chunk == [
        list(range(150, 250)),
        list(range(50, 150)),
        list(range(10, 50)),
    ]


def test_out_of_order_emergency_records_alert_once(spark, feed, folder):
    job = EmergencyAlerts(spark, folder)
    for second in (605, 595):
        job.drain(feed.add((second, state(squawk="7700"))).stream())
    assert_same_rows(job.read().select("alert_time"), [(at(605),)])


def test_future_timestamp_does_not_advance_watermark(spark, feed, folder):
    job = WindowStats(spark, folder)
    next_month = time.time() + 30 * 86400 - MIDNIGHT
    for seconds in ([0, next_month], [1, 2], [3, 4]):
        job.drain(feed.add(*((second, state()) for second in seconds)).stream())
    assert_same_rows(job.read().select("window_start", "flight_count"), [(at(0), 5)])
    assert job.counts["ahead"] == 1


def test_late_marker_is_merged_into_map_file_without_duplicates_after_crash(
    spark, feed, folder
):
    def read_longitudes(path):
        collection = json.loads(
            Path(folder, path).read_text(encoding="utf-8"), parse_constant=pytest.fail
        )
        assert collection["type"] == "FeatureCollection"
        return sorted(
            feature["geometry"]["coordinates"][0] for feature in collection["features"]
        )

    def send_positions(longitude_by_second):
        return feed.add(
            *(
                (second, {"lat": 50, "lon": lon})
                for second, lon in longitude_by_second.items()
            )
        ).stream()

    job = MapFiles(spark, folder).drain(send_positions({0: 1, 9: 1, 10: 2, 20: 0}))
    assert job.counts["flights_found"] == 3
    crash_once_after(job, job.files, "add", send_positions({5: 3}))
    job.drain(feed.stream())
    longitudes_by_file = {
        file.name: read_longitudes(file) for file in Path(folder, "refreshes").iterdir()
    }
    assert longitudes_by_file == {
        f"{MIDNIGHT}.geojson": [1, 1, 3],
        f"{MIDNIGHT + 10}.geojson": [2],
    }
    assert read_longitudes("latest.geojson") == [2]


def test_seed_snapshot_supersedes_older_changes_and_is_not_reapplied_on_restart(
    spark, feed, folder
):
    snapshot_df = spark.createDataFrame(
        [state(icao24, snapshot_lsn=10) for icao24 in ("kept", "gone")],
        SNAPSHOT_ROW_SCHEMA,
    )
    job = ReplicaSync(spark, folder)
    assert job.replica.seed(snapshot_df)
    events = [("d", 10, "kept"), ("c", 9, "stale"), ("d", 11, "gone"), ("c", 12, "new")]
    job.drain(
        feed.add(
            *(
                (0, make_change_event(op, lsn, state(icao24)))
                for op, lsn, icao24 in events
            )
        ).stream()
    )
    restarted_job = ReplicaSync(spark, folder)
    assert not restarted_job.replica.seed(snapshot_df)
    assert_same_rows(
        restarted_job.read().select("icao24", "lsn"), [("kept", 10), ("new", 12)]
    )


def test_warehouse_sync_recovers_from_crash_between_replica_writes(
    spark, feed, folder, tmp_path
):
    flights_feed = Feed(spark, tmp_path / "flights").add(
        (0, make_change_event("c", 1, state())), (0, b"{cut off")
    )
    streams = (
        feed.add((0, make_change_event("c", 1, {"stat_id": 7})), (0, None)).stream(),
        flights_feed.stream(),
    )
    job = WarehouseSync(spark, folder)
    crash_once_after(job, job.replicas["flight_statistics"], "apply", *streams)
    expected = [("flight_statistics", 7, None), ("processed_flights", None, "abc123")]
    assert_same_rows(
        job.read().select("source_table", "stat_id", "icao24"), expected[:1]
    )
    assert_same_rows(
        job.drain(*streams).read().select("source_table", "stat_id", "icao24"), expected
    )
    assert_same_rows(
        job.quarantined().select("topic", "reason"), [("flights", "malformed")]
    )
