"""Detect email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each text is scanned twice: as is, and after `deobfuscation` has normalised homoglyphs, spelled-out digits
and `at` and `dot` substitutions. Matches from the second pass are mapped back to offsets in the original text.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flightlake.llm.batches import Batches, arrow_schema, slice_batches
from flightlake.llm.deobfuscation import (
    NormalisedText,
    Transducer,
    standard_transducers,
)
from flightlake.llm.tables import select_id_and_text

_SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, disguised: boolean, value: string>>"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile("[^0-9]")


class Span(NamedTuple):
    """A PII match from `start` to `end` (exclusive), in code points. `value` is its deobfuscated text."""

    kind: str
    start: int
    end: int
    disguised: bool
    value: str


def detect_pii(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` in its full text, in `PII_KINDS` order, then by offset.

    Null and empty texts have no spans, and runtime is linear in text length. Rows are processed
    independently, so null and duplicate ids pass through, and empty input gives empty output.
    """
    schema = arrow_schema(_SPANS_SCHEMA)
    transducers = standard_transducers()

    def detect_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], list(_find_batch_spans(batch["text"], transducers))],
                schema=schema,
            )

    return select_id_and_text(documents).mapInArrow(detect_partition, _SPANS_SCHEMA)


def redact_pii(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `text`, with every PII span replaced by a tag such as `<EMAIL>`.

    Overlapping spans get one tag, and null text becomes an empty string. Otherwise behaves like `detect_pii`.
    """
    transducers = standard_transducers()

    def redact_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = map(
                _redact_spans,
                batch["text"].to_pylist(),
                _find_batch_spans(batch["text"], transducers),
            )
            yield batch.set_column(1, "text", pa.array(texts, batch["text"].type))

    return select_id_and_text(documents).mapInArrow(
        redact_partition, "doc_id long, text string"
    )


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return the PII spans in `text`, including those that only match after applying `transducers`."""
    matches = {
        (kind, start, end): (False, text[start:end])
        for kind, start, end in _find_identifiers(text)
    }
    normalised = NormalisedText(text, transducers)
    if normalised.changed:
        for kind, start, end in _find_identifiers(normalised.text):
            matches.setdefault(
                (kind, *normalised.source_span(start, end)),
                (True, normalised.text[start:end]),
            )
    spans = (Span(*key, *details) for key, details in matches.items())
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _find_batch_spans(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> Iterator[list[Span]]:
    """Yield the spans of each text, prefiltering the batch with two fast vectorised regex scans."""
    cue_pattern = "|".join(transducer.cue for transducer in transducers)
    plain_mask, obfuscated_mask = (
        pc.match_substring_regex(texts, cue).to_pylist()
        for cue in ("[0-9@]", cue_pattern)
    )
    for text, maybe_plain, maybe_obfuscated in zip(texts, plain_mask, obfuscated_mask):
        yield (
            find_spans(text.as_py(), transducers if maybe_obfuscated else ())
            if maybe_plain or maybe_obfuscated
            else []
        )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets. Scanning left from the `@` keeps runtime linear even in a very long word."""
    prev_domain_start = prev_email_end = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        min_start = max(prev_domain_start, prev_email_end)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        prev_domain_start = domain.start()
        if start < domain.start():
            prev_email_end = domain.end()
            yield start, prev_email_end


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP_RE.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD_RE.finditer(text):
        digits = _NON_DIGIT_RE.sub("", match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE_RE.finditer(text)
        if 9 <= len(_NON_DIGIT_RE.sub("", match[0])) <= 15
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}

PII_KINDS = tuple(_DETECTORS)


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    return (
        (kind, *span)
        for kind, detector in _DETECTORS.items()
        for span in detector(text)
    )
