"""Tests for PII detection and redaction. All addresses and numbers are synthetic; some are deliberately obfuscated."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlake.llm.deobfuscation import standard_transducers
from flightlake.llm.pii import detect_pii, redact_pii, find_spans
from tests.llm.corpora import EDGE_CASE_ROWS, table

TRANSDUCERS = standard_transducers()

OBFUSCATION_CASES = [
    ("email", "ada [at] example [dot] org", "ada@example.org"),
    ("email", "ada(AT)mail{.}example.org", "ada@mail.example.org"),
    ("email", "ada dot b at example dot org", "ada.b@example.org"),
    ("email", "ada＠exаmple．org", "ada@example.org"),
    ("email", "ada@exam\u200bple.org", "ada@example.org"),
    ("ip", "192[.]0[.]2[.]17", "192.0.2.17"),
    ("ip", "one nine two dot zero dot two dot seven", "192.0.2.7"),
    ("card", "４１１１ ١١١١ 𝟏𝟏𝟏𝟏 one one one one", "4111 1111 1111 1111"),
    (
        "phone",
        "plus one, two zero two five five five zero one four Three",
        "+12025550143",
    ),
    ("phone", "+vier neun drei null fünf fünf fünf null eins zwei", "+4930555012"),
]


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "_",
    " ",
    "-",
    "+",
    "(",
    "é",
    "0",
    "1",
    "256",
    "0000",
    "1.2",
    "+1 ",
    "4111",
    "[at]",
]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text, TRANSDUCERS) if not span.disguised
    ] == reference_spans(text)


def test_detects_obfuscated_pii_at_source_offsets(spark):
    documents = [
        (doc_id, f"🙂 one\xad note: {text} ; end")
        for doc_id, (_, text, _) in enumerate(OBFUSCATION_CASES)
    ]
    spans_by_doc = dict(detect_pii(table(spark, documents)).collect())
    for (doc_id, text), expected in zip(documents, OBFUSCATION_CASES):
        assert [
            (span.kind, text[span.start : span.end], span.value)
            for span in spans_by_doc[doc_id]
        ] == [expected]
        assert spans_by_doc[doc_id][0].disguised


@pytest.mark.parametrize(
    "text",
    [
        "meet at noon. Or at one",
        "it is at example.org",
        "one or two, three",
        "a dot on 1.2.3",
        "someone@home",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_spans(text, TRANSDUCERS) == []


def test_article_after_number_is_not_parsed_as_digit():
    assert [
        span.disguised for span in find_spans("+1 (202) 555-0143 un jour", TRANSDUCERS)
    ] == [False]


def test_keeps_plain_span_nested_in_obfuscated_span():
    spans = find_spans("jоhn@example.org", TRANSDUCERS)
    assert [(span.start, span.end, span.disguised) for span in spans] == [
        (0, 16, True),
        (2, 16, False),
    ]


def test_redaction(spark):
    documents = [(1, "to jоhn@example.org or +1 (202) 555-0143."), (2, None)]
    assert dict(redact_pii(table(spark, documents)).collect()) == {
        1: "to <EMAIL> or <PHONE>.",
        2: "",
    }


def test_handles_edge_case_rows_and_very_long_tokens(spark):
    long_text = f"{'a' * 500_000} {'7' * 500_000}.1.1.1 x {'1.' * 3} ada@example.org"
    result = detect_pii(table(spark, [*EDGE_CASE_ROWS, (1, long_text)])).collect()
    assert [tuple(row) for row in result[:-1]] == [
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert [(span.kind, span.end) for span in result[-1].spans] == [
        ("email", len(long_text))
    ]
    assert detect_pii(table(spark, [])).isEmpty()
