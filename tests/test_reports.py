"""Tests for analytics reports, using small synthetic inputs and hand-calculated expected results."""

import math

import pytest

from flightlake.analytics import changes, intake, maps, movements, reception, topics
from flightlake.records.changes import PROCESSED_FLIGHTS
from flightlake.schema import ARCHIVE_ROW_SCHEMA, SNAPSHOT_ROW_SCHEMA
from tests.awkward import MIDNIGHT
from tests.compare import assert_same_rows, rows
from tests.messages import at, make_change_event, state


def make_report(icao24, second, **fields):
    return (
        state(
            icao24,
            second,
            last_contact=MIDNIGHT + second,
            fetch_time=at(second),
            on_ground=False,
        )
        | fields
    )


def table(spark, reports):
    return spark.createDataFrame(reports, ARCHIVE_ROW_SCHEMA)


def test_coverage_gaps_exclude_aircraft_with_intermediate_reports(spark):
    endpoints = [
        make_report(icao24, second)
        for icao24 in ("parked", "unplaced", "silent")
        for second in (0, 600)
    ]
    parked = [
        make_report("parked", second, on_ground=True) for second in range(60, 600, 60)
    ]
    no_position = [
        make_report("unplaced", second, latitude=None, time_position=None)
        for second in range(60, 600, 60)
    ]
    gaps_df = reception.find_coverage_gaps(
        table(spark, [*endpoints, *parked, *no_position, make_report("silent", 660)])
    )
    assert_same_rows(gaps_df, [(50, 8, 2, 1, 660, 600)])


def test_address_conflict_detection_handles_antimeridian(spark):
    longitudes = {"shared": (-179.9, 8.0, 179.9), "crossing": (-179.99, 179.99)}
    reports = [
        make_report(icao24, 0, longitude=lon)
        for icao24, lons in longitudes.items()
        for lon in lons
    ]
    ((icao24, polls, conflicts, _, _, distance_km),) = rows(
        reception.find_address_conflicts(table(spark, reports))
    )
    assert (icao24, polls, conflicts) == ("shared", 1, 1)
    assert distance_km == pytest.approx(2 * 6371 * math.cos(math.radians(50)), rel=0.01)


def test_turnaround_requires_same_landing_and_takeoff_location(spark):
    def make_turnaround(icao24, takeoff_latitude):
        landing = [
            make_report(icao24, 0),
            make_report(icao24, 60, on_ground=True, callsign="IN1"),
        ]
        departure = make_report(
            icao24, 3000, on_ground=True, latitude=takeoff_latitude, callsign="OUT2"
        )
        return [*landing, departure, make_report(icao24, 3060)]

    actual_df = movements.find_turnarounds(
        table(
            spark, make_turnaround("stays", 50.02) + make_turnaround("elsewhere", 52.0)
        )
    )
    assert_same_rows(
        actual_df,
        [("stays", MIDNIGHT + 60, MIDNIGHT + 3060, 3000, "IN1", "OUT2", 50.0, 8.0)],
    )


def test_segments_flight_into_phases(spark):
    rates = {60: 9.0, 120: 2.0, 180: None, 240: 1.5, 300: -4.0, 1300: -4.0}
    reports = [
        make_report("a", 0, on_ground=True),
        *(make_report("a", time, vertical_rate=rate) for time, rate in rates.items()),
    ]
    phases = (
        movements.segment_flight_phases(table(spark, reports))
        .orderBy("start_time")
        .select("phase", "reports")
        .collect()
    )
    assert list(map(tuple, phases)) == [
        ("ground", 1),
        ("climb", 2),
        ("level", 1),
        ("descent", 1),
        ("descent", 1),
    ]


def test_emergency_episode_ends_after_gap_over_ten_minutes(spark):
    reports = [
        make_report("a", second, squawk="7700", baro_altitude=float(second))
        for second in (0, 600, 1201)
    ]
    expected = [
        ("a", "7700", at(0), at(600), 2, 0.0, 600.0, False),
        ("a", "7700", at(1201), at(1201), 1, 1201.0, 1201.0, False),
    ]
    assert_same_rows(
        movements.find_emergency_episodes(
            table(spark, [*reports, make_report("a", 900, squawk="1000")])
        ),
        expected,
    )


def test_altitude_offsets_exclude_outliers(spark):
    reports = [
        make_report("a", 0, baro_altitude=9000.0, geo_altitude=altitude)
        for altitude in (9100.0, 8960.0, 20_000.0)
    ]
    assert_same_rows(
        maps.compute_altitude_offsets(table(spark, reports)),
        [(at(0), 12, 2, 2, 30.0, -40.0, 100.0)],
    )


def test_replica_is_reconciled_as_of_snapshot_lsn(spark, feed):
    source_rows = [
        state("same", velocity=math.nan),
        state("edited", sensors=[1, 2], squawk=""),
        state("deleted"),
    ]
    snapshot_df = spark.createDataFrame(
        [row | {"snapshot_lsn": 10} for row in (*source_rows, state("older"))],
        SNAPSHOT_ROW_SCHEMA,
    )
    events = [
        make_change_event("c", 1, source_rows[0]),
        make_change_event("u", 11, state("same")),
        make_change_event("c", 2, state("edited", sensors=[2, 1])),
        make_change_event("d", 3, state("deleted")),
        make_change_event("c", 4, state("extra")),
        make_change_event("d", 5, state("gone from both")),
    ]
    messages_df = feed.add(*((0, event) for event in events)).read()
    expected = [
        ("edited", "different", "sensors,squawk", 2),
        ("deleted", "snapshot_only", None, 3),
        ("older", "snapshot_only", None, None),
        ("extra", "replica_only", None, 4),
    ]
    actual_df = changes.reconcile_with_snapshot(
        messages_df, snapshot_df, PROCESSED_FLIGHTS
    )
    assert_same_rows(actual_df.drop("time_position"), expected)


def test_rejection_counts_include_every_invalid_field(spark, feed):
    invalid = [
        state(velocity="n/a", spi=3),
        state(velocity=[]),
        state(None),
        state(squawk="7" * 11),
        b"{cut off",
    ]
    expected = [
        ("bad_type", "velocity", 2, at(0), at(1)),
        ("bad_type", "spi", 1, at(0), at(0)),
        ("missing_key", "icao24", 1, at(2), at(2)),
        ("too_long", "squawk", 1, at(3), at(3)),
        ("malformed", None, 1, at(4), at(4)),
    ]
    assert_same_rows(
        intake.count_rejections_by_field(
            feed.add(*enumerate([*invalid, state()])).read()
        ),
        expected,
    )


def test_longer_watermark_delay_drops_fewer_records(spark, feed):
    messages_df = feed.add(*((second, None) for second in (500, 400, 290))).read()
    expected = [(60, 3, 2, 1), (120, 3, 1, 1), (300, 3, 0, 0)]
    assert_same_rows(
        topics.evaluate_watermark_delays(messages_df, (60, 120, 300)), expected
    )


def test_delivery_lag_uses_first_delivery_of_each_change(spark, feed):
    first_event, second_event = (
        {"op": "c", "source": {"lsn": lsn, "ts_ms": MIDNIGHT * 1000}} for lsn in (1, 2)
    )
    messages_df = feed.add(
        (1, first_event), (4000, first_event), (61, second_event)
    ).read()
    assert_same_rows(
        changes.compute_delivery_lag({"flights": messages_df}),
        [("flights", at(0), 2, 1, 1, 31_000.0, 61_000)],
    )
