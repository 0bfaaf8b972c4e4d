"""Tests for message decoding and validation. All values are synthetic; some are intentionally corrupted."""

import math
import random
from json import dumps, loads

import pytest

from flightlake.functions import json
from flightlake.records.shapes import shape_fields, with_shape
from flightlake.records.states import validate_messages
from flightlake.schema import state_subschema
from tests.compare import assert_same_rows, records
from tests.messages import state


def values(spark, payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "value binary")


def test_decode_classifies_json_kind(spark):
    cases = {
        json.OBJECT: [
            b"{}",
            b' \n{"x": NaN} ',
            b'{"velocity": "fast"}',
            b'{"icao24": {"a": 1, "a": 2}}',
        ],
        json.NO_OBJECT: [
            b"null",
            b"5",
            b"NaN",
            b'""',
            b'"{}"',
            b"true",
            b"[]",
            b"[{}]",
        ],
        json.MALFORMED: [
            None,
            b"",
            b" ",
            b"{",
            b"{} x",
            b"{}{}",
            b"{}}",
            b'{"a": 1,}',
            b"{'a': 1}",
            b'{"a": 01}',
        ],
    }
    cases[json.MALFORMED] += [
        b'{"a": "\xff"}',
        b'{"a": "\n"}',
        b"\xef\xbb\xbf{}",
        b"[1",
    ]
    cases[json.MALFORMED] += [
        b'{"velocity": "x", "a": tru}',
        b'{"a": "\xed\xa0\x80"}',
        b'{"a": "\xc0\xaf"}',
    ]
    cases[json.MALFORMED] += [
        b'{}, "closed": true} x',
        b'{}, "a": 1',
        b"{},{}",
        b"{}]",
        b'{}],"end":true}',
    ]
    expected = [
        (payload, kind) for kind, payloads in cases.items() for payload in payloads
    ]
    decoded_df = json.decode(
        values(spark, [payload for payload, _ in expected]),
        "value",
        state_subschema("icao24", "velocity"),
    )
    assert_same_rows(decoded_df.select("value", "json_kind"), expected)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped = {
        "icao24": ["123", "true", "[]", "{}"],
        "time_position": ['"5"', "5.0", "1e3", "9223372036854775808"],
        "position_source": ["2147483648", "false"],
        "on_ground": ['"true"', "1"],
        "velocity": ['"12.5"', '"NaN"', '""', "true", "[1]"],
        "sensors": [
            '"[1]"',
            "1",
            '[1, "2"]',
            "[1.5]",
            "[[1]]",
            "[2147483648]",
            '[{"squawk": 1}]',
        ],
    }
    payloads = [
        f'{{"{name}": {value}, "squawk": "0005"}}'.encode()
        for name in mistyped
        for value in mistyped[name]
    ]
    decoded_df = json.decode(
        values(spark, payloads), "value", state_subschema(*mistyped, "squawk")
    ).drop("value")
    assert_same_rows(
        decoded_df,
        [(json.OBJECT, False, *[None] * len(mistyped), "0005")] * len(payloads),
    )


def test_decode_preserves_quotes_and_whitespace_in_strings(spark):
    expected = [
        "",
        " ",
        '"',
        '" ',
        ' "" ',
        "\\",
        '\\"',
        '\\" ',
        "\\\\",
        '":"',
        "null",
        "123",
        "[1]",
        "é😀",
    ]
    payloads = [
        dumps({"icao24": text, "squawk": "1"}).encode() for text in expected
    ] + [rb'{"\u0069cao24": "\u0022 x"}']
    decoded_df = json.decode(
        values(spark, payloads), "value", state_subschema("icao24")
    )
    assert_same_rows(
        decoded_df.select("icao24", "well_typed"),
        [(text, True) for text in [*expected, '" x']],
    )


def test_quoted_numbers_parse_as_double_when_enabled(spark):
    cases = {
        '"12.5"': 12.5,
        '" -1e2 "': -100.0,
        '"NaN"': math.nan,
        '"-inf"': -math.inf,
        "NaN": math.nan,
        "3": 3.0,
    }
    cases |= dict.fromkeys(['"1d"', '"0x1p3"', '"n/a"', '""', "true"])
    expected = {
        f'{{"velocity": {value}}}'.encode(): number for value, number in cases.items()
    }
    decoded_df = json.decode(
        values(spark, expected),
        "value",
        state_subschema("velocity"),
        quoted_numbers=True,
    )
    assert_same_rows(
        decoded_df.drop("json_kind"),
        [(payload, number is not None, number) for payload, number in expected.items()],
    )


def test_key_types_distinguish_quoted_values_and_use_last_duplicate_key(spark):
    payload = rb'{"a": 1, "b": "1", "c": NaN, "d": "NaN", "e": {"x": 1, "x": 2}, '
    payload += rb'"$\"": "\\", "a": [], "f": null, "": false}'
    actual_df = with_shape(
        values(spark, [payload, b"[1]", b'{"a": "', None]), "value"
    ).select(shape_fields())
    expected = {
        "a": "array",
        "b": "string",
        "c": "number",
        "d": "string",
        "e": "object",
        '$"': "string",
        "f": "null",
    }
    assert_same_rows(actual_df, [*expected.items(), ("", "boolean")])


def generate_corrupted_json(count):
    """Yield copies of a valid message with random byte deletions, insertions and substitutions."""
    rng = random.Random(11)
    valid_payload = b'{"icao24": "a\\"1", "x": {"icao24": 5, "y": [1, "2"]}, "velocity": -1.5e2, "time_position": 70}'
    fragments = [
        b"",
        b"",
        b" ",
        b"\\",
        b"\xff",
        b"NaN",
        b'"NaN"',
        b"null",
        b"true",
        b"7",
        b'": "',
    ]
    fragments += b'" , : { } [ ]'.split()
    for _ in range(count):
        payload = valid_payload
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(payload) + 1)
            payload = (
                payload[:start]
                + rng.choice(fragments)
                + payload[start + rng.choice([0, 1, 1, 2, 6]) :]
            )
        yield payload


def reference_decode(payload):
    try:
        value = loads(payload.decode())
    except ValueError:
        return json.MALFORMED, False, None, None, None
    if not isinstance(value, dict):
        return json.NO_OBJECT, False, None, None, None
    allowed_types = {"icao24": [str], "velocity": [int, float], "time_position": [int]}
    fields = {
        name: value[name]
        for name, types in allowed_types.items()
        if type(value.get(name)) in types
    }
    well_typed = all(
        name in fields or value.get(name) is None for name in allowed_types
    )
    return json.OBJECT, well_typed, *map(fields.get, allowed_types)


@pytest.mark.parametrize("decode", [json.decode, json.decode_by_field])
def test_decoding_corrupted_messages_matches_python_json(spark, decode):
    payloads = list(generate_corrupted_json(20_000))
    decoded_df = decode(
        values(spark, payloads),
        "value",
        state_subschema("icao24", "velocity", "time_position"),
    )
    assert_same_rows(
        decoded_df, [(payload, *reference_decode(payload)) for payload in payloads]
    )


def test_validation_reports_first_matching_reason(feed):
    cases = [
        (b'{"icao24": ', "malformed"),
        (b'"keep-alive"', "skipped"),
        ({"velocity": "n/a"}, "bad_type"),
        ({"icao24": "x" * 11}, "missing_key"),
        (state(squawk="1" * 11, position_source=65535), "too_long"),
        (state(position_source=-32769), "out_of_range"),
        (
            state(
                "😀" * 10,
                callsign=" " + "x" * 20 + "\t",
                position_source=32767,
                sensors=[None],
            ),
            None,
        ),
    ]
    validated_df = validate_messages(
        feed.add(*((0, value) for value, _ in cases)).read()
    ).orderBy("msg_offset")
    assert [row["reason"] for row in records(validated_df)] == [
        reason for _, reason in cases
    ]


def test_cleaning_distinguishes_empty_from_whitespace_only_callsign(feed):
    feed.add(
        *(
            (0, state(callsign=callsign))
            for callsign in ("", "   ", None, " AB 1\x1f\n")
        )
    )
    cleaned_df = validate_messages(feed.read()).select(
        "msg_offset", "callsign", "on_ground"
    )
    assert_same_rows(
        cleaned_df,
        [(0, None, False), (1, "", False), (2, None, False), (3, "AB 1", False)],
    )
