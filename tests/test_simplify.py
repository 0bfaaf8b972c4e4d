"""Tests for track simplification against a recursive Douglas-Peucker reference implementation."""

import math
import random
from itertools import groupby

import pytest

from flightlake.analytics import tracks
from flightlake.plans import flights, sql
from flightlake.session import session_settings
from tests.compare import assert_same_rows, rows, run_sql


def distance_to_segment(point, start, end):
    (y, x), (y0, x0), (y1, x1) = point[2:], start[2:], end[2:]
    length_sq = (x1 - x0) ** 2 + (y1 - y0) ** 2
    fraction = (
        min(1, max(0, ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / length_sq))
        if length_sq
        else 0
    )
    return math.hypot(x - x0 - fraction * (x1 - x0), y - y0 - fraction * (y1 - y0))


def reference_douglas_peucker(polyline):
    if len(polyline) < 3:
        return polyline
    split_index = max(
        range(1, len(polyline) - 1),
        key=lambda i: distance_to_segment(polyline[i], polyline[0], polyline[-1]),
    )
    if distance_to_segment(polyline[split_index], polyline[0], polyline[-1]) <= 0.01:
        return [polyline[0], polyline[-1]]
    return reference_douglas_peucker(polyline[: split_index + 1])[
        :-1
    ] + reference_douglas_peucker(polyline[split_index:])


def reference_simplify(positions):
    polylines = []
    for _, points in groupby(sorted(positions), key=lambda point: point[0]):
        prev_time = -math.inf
        for point in points:
            if point[1] - prev_time > 900:
                polylines.append([])
            polylines[-1].append(point)
            prev_time = point[1]
    return [
        (*point[:2], polyline[0][1], *point[2:])
        for polyline in polylines
        for point in reference_douglas_peucker(polyline)
    ]


def test_simplify_tracks_matches_reference(spark, data_dir):
    query = f"SELECT icao24, time_position, latitude, longitude FROM flights_raw WHERE {sql.HAS_VALID_COORDINATES}"
    assert_same_rows(
        flights.simplify_tracks(spark, data_dir),
        reference_simplify(rows(run_sql(query, data_dir))),
    )


@pytest.mark.parametrize("points_per_piece", [90, 10_000])
def test_simplification_is_independent_of_chunk_and_arrow_batch_size(
    spark, points_per_piece
):
    rng = random.Random(2)
    positions = [
        ("winding", t, math.sin(t / 25) + rng.gauss(0, 0.006), t / 50)
        for t in range(400)
    ]
    positions += [("straight", t, t / 100, t / 100) for t in range(200)]
    positions += [("parked", t, 5.0, 5.0) for t in range(200)] + [("lone", 0, 1.0, 1.0)]
    positions += [
        ("there and back", t, 0.0, 1 - abs(t - 100) / 100) for t in range(201)
    ]
    positions_df = spark.createDataFrame(
        positions,
        "icao24 string, time_position long, latitude double, longitude double",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        assert_same_rows(
            tracks.simplified(positions_df, points_per_piece=points_per_piece),
            reference_simplify(positions),
        )
