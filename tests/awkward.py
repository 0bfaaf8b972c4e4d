"""Small test tables with a high rate of edge cases and invalid data.

All data is synthetic, including the deliberately corrupted messages. Values are drawn from
small pools, so ties, duplicates and boundary values are frequent.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flightlake.schema import STATE_FIELDS
from flightlake.sources.tables import TABLES, table_path

NAN, INF = math.nan, math.inf
MIDNIGHT = int(datetime(2024, 2, 1, tzinfo=UTC).timestamp())
EXTREME_TIMESTAMPS = [
    -(2**63),
    -(2**63) + 200,
    -1,
    0,
    253402300799,
    253402300800,
    2**63 - 101,
    2**63 - 1,
]
GAPS = [
    1,
    15,
    30,
    30,
    60,
    60,
    60,
    120,
    121,
    285,
    300,
    301,
    315,
    599,
    600,
    900,
    901,
    1800,
    1801,
]

ADDRESSES = [
    "000000",
    "000000",
    "000000",
    "3779b1",
    "3779B1",
    "a1",
    "",
    "é",
    "😀",
    "￿",
    "0123456789a",
]
CALLSIGNS = [
    None,
    "",
    "   ",
    "QXV101  ",
    "\tQXV101 ",
    "QXV1010",
    "qxv101",
    "A😀",
    'a"b,\\c',
    "x\r\ny\n",
    "\\N",
]
CALLSIGNS += ["L" * 20 + "  ", "L" * 21, "<i>", "%s"]
COUNTRIES = [
    None,
    "",
    "Norland",
    "Norland ",
    "norland",
    "霧嶺国",
    "😀" * 100,
    "￿",
    "C" * 101,
]
COORDINATES = [
    (48.0, 8.0),
    (48.03, 8.05),
    (35.0, -10.0),
    (60.0, 30.0),
    (70.0, 40.0),
    (50.0, 0.0),
    (0.0, 9.0),
]
COORDINATES += [(-0.01, -0.01), (10.0, 179.99), (10.01, -179.98), (10.0, 180.0)]
COORDINATES += [(89.99, 0.5), (89.98, 170.0), (90.0, -20.0), (-90.0, 5.0)]
INVALID_COORDINATES = [
    (None, 8.0),
    (48.0, None),
    (NAN, 8.0),
    (48.0, INF),
    (127.0, -255.5),
    (1e308, -1e308),
]
EDGE_CASE_HEADINGS = [None, NAN, 360.0, -1.0, 1e300]
SPEEDS = [None, 0.0, 0.5, 2.5, -0.3, 150.0, 150.01, 250.0, 250.5, 1800.0]
ALTITUDES = [
    None,
    NAN,
    INF,
    -INF,
    -20.5,
    0.0,
    -0.0,
    999.99,
    1000.0,
    1299.0,
    1300.0,
    1100.0,
    16500.0,
    1e15,
]
INVALID_VALUES = [
    "n/a",
    "",
    "12.5",
    "-1e2",
    "NaN",
    7,
    1.5,
    True,
    [1, "x"],
    [1.5],
    [2**40],
    {"a": 1},
    2**40,
    10**21,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"keep-alive"',
    b"[]",
    b"[{}]",
    b"{}",
    b"\xff\xfe",
    b'{"a":"\xff"}',
]


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=round(seconds * 1000)
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to a data directory as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    archive_rows = _make_archive_rows(rng)
    states = [{name: row[name] for name in STATE_FIELDS} for row in archive_rows]
    states_by_key = {
        (state["icao24"], state["time_position"]): state
        for state in states
        if state["time_position"] is not None
    }
    hot_states = rng.sample(list(states_by_key.values()), 12)
    return {
        "state_vectors": archive_rows,
        "flights_raw": [
            _make_warehouse_row(rng, state)
            for state in states_by_key.values()
            if rng.random() < 0.8
        ],
        "api_snapshots": [_make_response(rng, i, states) for i in range(40)],
        "landed_lines": _make_lines(rng, states),
        "flight_messages": _make_topic_records(
            rng,
            [
                _fuzz_json(rng, rng.choice(rng.choice([states, hot_states])))
                for _ in range(700)
            ],
        ),
        "map_messages": _make_topic_records(
            rng,
            [
                _fuzz_json(rng, _make_map_record(state))
                for state in rng.sample(states, 200)
            ],
        ),
        "flight_changes": _make_topic_records(
            rng, [_make_change_event(rng, hot_states, "velocity") for _ in range(700)]
        ),
        "statistics_changes": _make_topic_records(
            rng,
            [
                _make_change_event(rng, _make_statistics(), "avg_velocity")
                for _ in range(500)
            ],
        ),
        "watch_boxes": _make_boxes(),
        "processed_snapshot": _make_snapshot(
            rng,
            [state for state in states_by_key.values() if state not in hot_states[:3]],
        ),
    }


def _make_archive_rows(rng: random.Random) -> list[dict]:
    rows = []
    for address in ADDRESSES:
        timestamp = MIDNIGHT - rng.choice([9_000, 9_000, 95_000])
        heading = 0.0
        position = rng.choice(COORDINATES)
        for step in range(70):
            is_circling = 20 <= step < 32
            timestamp += 60 if is_circling else rng.choice(GAPS)
            heading = (
                heading
                + rng.choice(
                    [170.5, 180, 90, 10] if is_circling else [-170, -179, 9, 0, 90]
                )
            ) % 360
            position = rng.choice(COORDINATES) if rng.random() < 0.3 else position
            for _ in range(rng.choice([1, 1, 1, 3])):
                latitude, longitude = (
                    rng.choice(INVALID_COORDINATES + COORDINATES)
                    if rng.random() < 0.15
                    else position
                )
                extreme_timestamp = rng.choice([None, *EXTREME_TIMESTAMPS])
                rows.append(
                    {
                        "icao24": address,
                        "callsign": rng.choice(
                            CALLSIGNS[:5] if rng.random() < 0.7 else CALLSIGNS
                        ),
                        "origin_country": rng.choice(COUNTRIES),
                        "time_position": (
                            extreme_timestamp if rng.random() < 0.06 else timestamp
                        ),
                        "last_contact": (
                            extreme_timestamp if rng.random() < 0.06 else timestamp
                        ),
                        "longitude": longitude,
                        "latitude": latitude,
                        "baro_altitude": rng.choice(ALTITUDES),
                        "on_ground": (
                            False
                            if is_circling
                            else rng.choice([None, False, False, True, True])
                        ),
                        "velocity": rng.choice(
                            [NAN, INF, -INF] if rng.random() < 0.01 else SPEEDS
                        ),
                        "true_track": (
                            rng.choice(EDGE_CASE_HEADINGS)
                            if rng.random() < 0.05
                            else heading
                        ),
                        "vertical_rate": rng.choice([None, NAN, 0.0, -0.0, -8.0, 12.5]),
                        "sensors": rng.choice(
                            [
                                None,
                                None,
                                [],
                                [None],
                                [1],
                                [1, 1, None],
                                [2, 1],
                                [1, 2],
                                [-5],
                            ]
                        ),
                        "geo_altitude": rng.choice(ALTITUDES),
                        "squawk": rng.choice(
                            [
                                None,
                                "0005",
                                "7500",
                                "7700",
                                "7700",
                                "7700 ",
                                "12345678901",
                            ]
                        ),
                        "spi": rng.choice([None, False, True]),
                        "position_source": rng.choice(
                            [None, 0, 0, 3, 32767, -32768, 65535]
                        ),
                        "fetch_time": epoch_to_datetime(timestamp - timestamp % 600),
                    }
                )
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _make_warehouse_row(rng: random.Random, state: dict) -> dict:
    seconds_per_day = 86400
    offset = rng.choice(
        [
            None,
            -31 * seconds_per_day - 0.001,
            -31 * seconds_per_day,
            -3000.5,
            -3000.5,
            -0.001,
            0,
            0,
            7000.999,
        ]
    )
    return {
        **state,
        "on_ground": bool(state["on_ground"]),
        "velocity": rng.choice(SPEEDS) if rng.random() < 0.2 else state["velocity"],
        "ingestion_time": (
            None if offset is None else epoch_to_datetime(MIDNIGHT + offset)
        ),
    }


def _fuzz_json(rng: random.Random, record: dict) -> bytes | None:
    record, random_draw = dict(record), rng.random()
    if random_draw < 0.2:
        record[rng.choice(list(record))] = rng.choice(INVALID_VALUES)
    elif random_draw < 0.26:
        del record[rng.choice(list(record))]
    elif random_draw < 0.32:
        record[rng.choice(["", "ICAO24", "a.b", 'q"\\', "$", "value", "error"])] = (
            rng.choice(INVALID_VALUES)
        )
    payload = json.dumps(record, ensure_ascii=rng.random() < 0.5).encode()
    if random_draw > 0.9:
        return rng.choice(
            [
                *MALFORMED_PAYLOADS,
                payload[:-1],
                payload[: len(payload) // 2],
                payload + b" x",
                payload + payload,
                b"\n" + payload,
            ]
        )
    return payload


def _make_topic_records(rng: random.Random, payloads: list[bytes | None]) -> list[dict]:
    records = []
    timestamp = MIDNIGHT - 20_000
    offsets = {0: 0, 1: 2**16 - 40, 7: 2**40}
    for payload in payloads:
        timestamp += rng.choice(
            [0, 0, 0, 0, 0, 0, 0, 60, 60, 60, 60, 60, 300, 0.001, 600]
        )
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 3, 2**15])
        records.append(
            {
                "topic": "made-up",
                "msg_partition": partition,
                "msg_offset": offsets[partition],
                "msg_key": rng.choice([None, b"", b"key", b"\xc3"]),
                "msg_value": payload,
                "msg_time": epoch_to_datetime(
                    timestamp - rng.choice([0] * 12 + [60, 60.001, 360, 3600])
                ),
            }
        )
    rng.shuffle(records)
    return records


def _make_response(rng: random.Random, index: int, states: list[dict]) -> dict:
    entries = []
    for state in rng.sample(states, rng.choice([0, 5, 20, 130])):
        entry = list(state.values())
        entry[rng.randrange(17)] = rng.choice([None, *INVALID_VALUES])
        entries.append(
            rng.choice(
                [entry] * 8 + [entry[:7], entry + [3], [], None, 5, "[1]", {"a": 1}]
            )
        )
    snapshot_time = rng.choice(
        [MIDNIGHT + rng.randrange(12)] * 12
        + [None, "5", 1.5, -1, 0, 253402300799, 2**62]
    )
    body = json.dumps(
        {
            "time": snapshot_time,
            "states": rng.choice([entries] * 10 + [None, "none", {}]),
        }
    )
    return {
        "snapshot_id": 2**40 - index,
        "received_at": epoch_to_datetime(MIDNIGHT + rng.choice([-0.001, 0, 86400])),
        "http_status": rng.choice([200] * 8 + [503]),
        "body": rng.choice([body] * 12 + [None, "", body[:-2], f"[{body}]"]),
    }


def _make_lines(rng: random.Random, states: list[dict]) -> list[dict]:
    fetch_times = [
        "2024-01-31T23:59:59Z",
        "2024-02-01T01:30:00.25+02:00",
        "2024-02-01T00:00:00Z",
    ] * 4
    fetch_times += [
        None,
        5,
        "unknown",
        "2024-02-01",
        "2024-02-01T00:00:00",
        "2024-02-30T00:00:00Z",
    ]
    payloads = (
        _fuzz_json(rng, {**state, "fetch_time": rng.choice(fetch_times)})
        for state in rng.sample(states, 300)
    )
    return [
        {
            "file_id": line_no % 3,
            "line_no": line_no,
            "line_text": (payload or b"").decode(errors="replace"),
        }
        for line_no, payload in enumerate(payloads, 1)
    ]


def _make_map_record(state: dict) -> dict:
    field_mapping = {
        "lat": "latitude",
        "lon": "longitude",
        "speed": "velocity",
        "alt": "vertical_rate",
        "callsign": "callsign",
    }
    return {name: state[field] for name, field in field_mapping.items()}


def _make_snapshot(rng: random.Random, states: list[dict]) -> list[dict]:
    """Build a table snapshot with LSNs from the middle of the change log."""
    return [
        {
            **state,
            "on_ground": bool(state["on_ground"]),
            "velocity": rng.choice([None, NAN, 100.0]),
        }
        | {"snapshot_lsn": 2**53 + 2**30 + rng.choice([0, 5])}
        for state in states
    ]


def _make_statistics() -> list[dict]:
    return [
        {
            "stat_id": stat_id,
            "origin_country": country,
            "total_flights": 3,
            "avg_velocity": 1.5,
            "max_velocity": NAN,
        }
        for stat_id, country in zip(
            [0, 1, -1, 2**53 + 1, 2**53, 2**63 - 1, 8, 9], COUNTRIES
        )
    ]


def _make_change_event(
    rng: random.Random, rows: list[dict], changed_column: str
) -> bytes | None:
    row = rng.choice(rows)

    def make_row_image() -> dict | None:
        row_image = {**row, changed_column: rng.choice([None, NAN, 100, 100.0, 250.5])}
        if rng.random() < 0.1:
            row_image[rng.choice(list(row_image))] = rng.choice(INVALID_VALUES)
        return None if rng.random() < 0.1 else row_image

    lsn = 2**53 + rng.randrange(12) + rng.randrange(3) * 2**30
    source = {
        "lsn": rng.choice([lsn] * 15 + [None, str(lsn)]),
        "ts_ms": rng.choice(
            [None, MIDNIGHT * 1000 - 5, MIDNIGHT * 1000, MIDNIGHT * 1000 + 1]
        ),
    }
    return _fuzz_json(
        rng,
        {
            "before": make_row_image(),
            "after": make_row_image(),
            "op": rng.choice("cccuuuuddrC"),
            "source": source,
        },
    )


def _make_boxes() -> list[dict]:
    bounds = [
        (48, 48, 8, 8),
        (35, 70, -10, 40),
        (35, 70, -10, 40),
        (52, 48, 4, 12),
        (-1e308, 1e308, -1e308, 1e308),
    ]
    bounds += [
        (-INF, INF, 0, 20),
        (0, NAN, 0, 20),
        (100, 130, -300, -200),
        (-1, 0, -1, 0),
        (-89, -86, 10, 20),
    ]
    return [
        {"box_id": box_id, "box_name": f"box {box_id % 3}" if box_id else None}
        | dict(zip(("lamin", "lamax", "lomin", "lomax"), map(float, box)))
        for box_id, box in enumerate(bounds)
    ]
