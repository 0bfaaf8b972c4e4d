import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from flightlake.functions import clock, display, geo, text
from tests.compare import rows


def evaluate(spark, *columns):
    return list(
        rows(
            spark.range(1).select(
                *(column.alias(f"c{n}") for n, column in enumerate(columns))
            )
        )[0]
    )


def test_popup_rounds_half_to_even(spark):
    readings = [(2.5, -0.3), (3.5, 12345.6)]
    popups = (
        display.popup(lit("<A> "), lit(speed), lit(altitude))
        for speed, altitude in readings
    )
    assert evaluate(spark, *popups) == [
        "<b><A> </b><br>Скорость: 2 м/с<br>Высота: -0 м",
        "<b><A> </b><br>Скорость: 4 м/с<br>Высота: 12346 м",
    ]


def test_format_whole_number_matches_python_formatting(spark):
    numbers = [0.0, -0.0, 0.5, -0.5, 1.5, -1.5, 2.5000001, 1e15 + 0.5, 2.0**62, -1e20]
    formatted = evaluate(
        spark,
        *(
            display.format_whole_number(lit(str(number)).cast("double"))
            for number in numbers
        ),
    )
    assert formatted == [f"{number:.0f}" for number in numbers]


def test_speed_color_boundary_values(spark):
    speeds = [None, math.nan, 150.0, 150.1, 250.0, 250.1, math.inf]
    colors = evaluate(
        spark, *(display.speed_color(lit(speed).cast("double")) for speed in speeds)
    )
    assert colors == ["blue", "blue", "blue", "orange", "orange", "red", "red"]


def test_log_lines_pad_by_code_point_without_truncating(spark):
    null_col = lit(None).cast("string")
    lines = [
        display.received_line(lit(callsign), null_col)
        for callsign in ("😀 ", "LONGER THAN 8", "\t")
    ]
    assert evaluate(spark, display.send_line(null_col, lit("a1")), *lines) == [
        "SEND: None (a1)",
        "RECEIVED: 😀        (unknown)",
        "RECEIVED: LONGER THAN 8 (unknown)",
        "RECEIVED: N/A      (unknown)",
    ]


def test_parse_iso_timestamp_requires_timezone(spark):
    valid = [
        "2024-01-29T17:08:00Z",
        "2024-01-29T17:08Z",
        "2024-01-29T19:08:00,0+02",
        "2024-01-29T11:38:00-0530",
    ]
    invalid = [
        "2024-01-29T17:08:00",
        "2024-01-29",
        "2024-01-29T25:08:00Z",
        "2024-01-29T17:08:00Z\n",
        "now",
    ]
    parsed = evaluate(
        spark, *(text.parse_iso_timestamp(lit(value)) for value in valid + invalid)
    )
    assert parsed == [datetime(2024, 1, 29, 17, 8, tzinfo=UTC)] * len(valid) + [
        None
    ] * len(invalid)


def test_utc_day_and_period_start_handle_pre_epoch_timestamps(spark):
    timestamp = lit(datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC))
    actual = evaluate(
        spark, clock.utc_day(timestamp), clock.period_start(timestamp, clock.HOUR)
    )
    assert actual == [date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC)]


@pytest.mark.parametrize(
    "latitude, longitude, course",
    [(48.0, 8.0, 135.0), (10.0, 179.9, 90.0), (89.9, 0.0, -10.0)],
)
def test_destination_round_trips_distance_and_bearing(
    spark, latitude, longitude, course
):
    origin_df = spark.range(1).select(
        lit(latitude).alias("latitude"), lit(longitude).alias("longitude")
    )
    destination = geo.destination(lit(course), lit(75.0))
    result_df = origin_df.select(
        geo.great_circle_km(*origin_df.columns, *destination),
        geo.bearing_to(*destination),
        destination[1],
    )
    distance, bearing, destination_lon = result_df.first()
    assert (distance, bearing) == pytest.approx(
        (75.0, course)
    ) and -180 <= destination_lon <= 180
