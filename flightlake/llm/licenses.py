"""License detection by sentence matching.

Follows German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010). A text is split into sentences, each is normalised and matched
against known patterns, and ordered rules are applied to the resulting identifiers. A license interrupted
by an unknown clause therefore matches no rule, and is reported for review rather than misclassified.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flightlake.llm.batches import Batches, arrow_schema, rows_to_batch
from flightlake.llm.license_rules import (
    PREFILTER_PATTERN,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
    format_license_name,
)
from flightlake.llm.tables import select_id_and_text

_SCAN_SCHEMA = (
    "doc_id long, licenses array<string>, findings array<struct<license: string, start: long, end: long>>, "
    "unmatched array<string>"
)

_SENTENCE_REGEXES = {
    name: re.compile(rf"\b(?:{pattern})\b")
    for name, pattern in SENTENCE_PATTERNS.items()
}
_PREFILTER_RE = re.compile(PREFILTER_PATTERN, re.IGNORECASE)
_SPDX_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9+]"
_SPDX_TAG_RE = re.compile(
    rf"SPDX-License-Identifier: *\(?(?P<expression>{_SPDX_NAME_PATTERN}(?: (?:OR|AND|WITH) {_SPDX_NAME_PATTERN})*)"
)

# A sentence ends at terminal punctuation or before a line without words. A single newline is just line wrapping.
_SENTENCE_END_RE = re.compile(
    r"[.!?](?<!\b[vV]\.)(?<!\bInc\.)(?<!\bLtd\.)(?=\s)|\n[^\w\n]*+\n|\Z"
)
_WORD_RE = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
_LETTERS_RE = re.compile(r"[^\W\d_]{2}")


class Sentence(NamedTuple):
    identifier: str | None
    details: dict[str, str]
    start: int
    end: int


class Finding(NamedTuple):
    """A detected license and the span of its sentences in code points, from `start` to `end` (exclusive)."""

    license: str
    start: int
    end: int


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, sorted `licenses`, `findings` in text order and `unmatched` known sentences for each row.

    The full text is scanned in linear time. Null and empty texts produce empty lists. If several rules match,
    the first takes precedence. Rows are processed independently, so null and duplicate ids pass through.
    Empty input returns an empty DataFrame.
    """
    schema = arrow_schema(_SCAN_SCHEMA)

    def scan_partition(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            candidate_mask = pc.match_substring_regex(
                batch["text"], PREFILTER_PATTERN, ignore_case=True
            ).to_pylist()
            for doc_id, text, is_candidate in zip(
                batch["doc_id"].to_pylist(), batch["text"], candidate_mask
            ):
                findings, unmatched = (
                    detect_licenses(text.as_py()) if is_candidate else ([], [])
                )
                rows.append(
                    (
                        doc_id,
                        sorted({finding.license for finding in findings}),
                        findings,
                        unmatched,
                    )
                )
            yield rows_to_batch(rows, schema)

    return select_id_and_text(documents).mapInArrow(scan_partition, _SCAN_SCHEMA)


def detect_licenses(text: str) -> tuple[list[Finding], list[str]]:
    """Return the licenses found in `text` and the identifiers of known sentences that no rule matched."""
    sentences = list(_iter_sentences(text))
    identifiers = [sentence.identifier for sentence in sentences]
    findings = _match_rules(RULES, sentences, identifiers) or _match_rules(
        [ALL_RIGHTS_RESERVED_RULE], sentences, identifiers
    )
    return sorted(findings, key=lambda finding: finding.start), sorted(
        set(filter(None, identifiers))
    )


def normalise(sentence: str) -> str:
    """Normalise case, spelling and whitespace, and strip comment markers and punctuation."""
    return " ".join(
        _WORD_RE.findall(sentence.lower().replace("©", " copyright "))
    ).replace("licenc", "licens")


def _match_rules(
    rules: Sequence[LicenseRule],
    sentences: list[Sentence],
    identifiers: list[str | None],
) -> list[Finding]:
    """Apply the rules in order, setting the matched `identifiers` to None in place."""
    findings = []
    known_indices = [
        index for index, identifier in enumerate(identifiers) if identifier
    ]
    for rule in rules:
        for index in known_indices:
            window = slice(index, index + len(rule.sentences))
            if tuple(identifiers[window]) == rule.sentences:
                identifiers[window] = [None] * len(rule.sentences)
                first = sentences[index]
                last = sentences[window.stop - 1]
                findings.append(
                    Finding(
                        format_license_name(rule, first.details), first.start, last.end
                    )
                )
    return findings


def _iter_sentences(text: str) -> Iterator[Sentence]:
    """Yield sentences in order, skipping list item numbers. Unknown sentences have no identifier."""
    start = 0
    for end in (match.end() for match in _SENTENCE_END_RE.finditer(text)):
        segment = text[start:end]
        if _LETTERS_RE.search(segment):
            span = end - len(segment.lstrip()), start + len(segment.rstrip())
            for identifier, details in _identify_sentences(segment) or [(None, {})]:
                yield Sentence(identifier, details, *span)
        start = end


def _identify_sentences(segment: str) -> list[tuple[str, dict[str, str]]]:
    """Return the known sentences in `segment`. There can be several, as notices often omit full stops."""
    if not _PREFILTER_RE.search(segment):
        return []
    sentence = normalise(segment)
    matches = [
        (match, name)
        for name, pattern in _SENTENCE_REGEXES.items()
        for match in pattern.finditer(sentence)
    ]
    identified = [
        ("SpdxTag", tag.groupdict()) for tag in _SPDX_TAG_RE.finditer(segment)
    ]
    last_end = 0
    for match, name in sorted(matches, key=lambda pair: pair[0].start()):
        if match.start() >= last_end:
            identified.append(
                (
                    name,
                    {key: value for key, value in match.groupdict().items() if value},
                )
            )
            last_end = match.end()
    return identified
