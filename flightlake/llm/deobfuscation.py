"""Transducers that deobfuscate PII and track character offsets back to the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

# Cyrillic letters, Greek letters, dashes and dots, paired with their ASCII lookalikes.
_HOMOGLYPHS = (
    ("аеіјорсѕухАВЕКМНОРСТХ", "aeijopcsyxABEKMHOPCTX"),
    ("αινορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopABEZHIKMNOPTYX"),
    ("‐‑‒–−。｡", "-----.."),
)

# Soft hyphen, zero-width space, non-joiner and joiner, word joiner, and byte order mark.
_INVISIBLE_CHARACTERS = "\xad\u200b\u200c\u200d\u2060\ufeff"

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

_SYMBOLS = {"at": "@", "@": "@", "dot": ".", ".": "."}


class Transducer(NamedTuple):
    """Rewrites every match of `pattern`. `cue` is an RE2 prefilter: texts that don't match it are unaffected."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]
    cue: str


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class NormalisedText:
    """Text normalised by a sequence of transducers, with an offset mapping back to the original."""

    def __init__(self, text: str, transducers: Sequence[Transducer]):
        self.text = text
        self._passes: list[list[_Edit]] = []
        for transducer in transducers:
            self._apply(transducer)

    @property
    def changed(self) -> bool:
        return bool(self._passes)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty normalised span from `start` to `end` to its span in the original text."""
        for edits in reversed(self._passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> None:
        edits = []

        def replace_match(match: re.Match) -> str:
            replacement = transducer.rewrite(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(replace_match, self.text)
        if edits:
            self._passes.append(edits)


def _get_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at `position` in a single pass."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else _Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position - edit.end + edit.source_end
    return source_position, source_position + 1


def standard_transducers() -> list[Transducer]:
    """Return the default transducers. Each runs on the previous one's output, which handles combined obfuscations."""
    return [
        _homoglyph_transducer(),
        _bracketed_symbol_transducer(),
        _spelled_at_transducer(),
        _spelled_dot_transducer(),
        _spelled_digits_transducer(),
        _spelled_plus_transducer(),
    ]


def _homoglyph_transducer() -> Transducer:
    """Map homoglyphs, Unicode digits, and wide, circled and mathematical forms to ASCII; strip invisible characters."""
    replacements = {}
    for character in map(chr, range(0x80, 0x20000)):
        if character.isdecimal():
            replacements[character] = str(unicodedata.decimal(character))
        elif unicodedata.decomposition(character).startswith(
            ("<wide>", "<small>", "<font>", "<circle>", "<noBreak>")
        ):
            if (normalised := unicodedata.normalize("NFKC", character)).isascii():
                replacements[character] = normalised
    replacements |= {
        glyph: ascii_char
        for glyphs, ascii_chars in _HOMOGLYPHS
        for glyph, ascii_char in zip(glyphs, ascii_chars, strict=True)
    }
    replacements |= dict.fromkeys(_INVISIBLE_CHARACTERS, "")
    # Use a single range for all characters above U+FFFF, which the regex engine would otherwise test one by one.
    char_class = (
        "["
        + "".join(glyph for glyph in replacements if glyph <= "\uffff")
        + "\U00010000-\U0010ffff]"
    )
    return Transducer(
        re.compile(char_class),
        lambda match: replacements.get(match[0], match[0]),
        char_class,
    )


def _bracketed_symbol_transducer() -> Transducer:
    """Restore bracketed symbols, as in `name [at] example (dot) org`."""
    symbol_regex = r"[\[({<] ?(at|dot|@|\.) ?[\])}>]"
    pattern = re.compile(f" ?{symbol_regex} ?", re.IGNORECASE | re.ASCII)
    return Transducer(
        pattern, lambda match: _SYMBOLS[match[1].lower()], f"(?i:{symbol_regex})"
    )


def _spelled_at_transducer() -> Transducer:
    """Replace `at` with `@` only before a domain with a spelled-out `dot`, to avoid matching ordinary prose."""
    pattern = re.compile(
        r"[ _]at[ _](?=[a-z0-9.-]{1,253}[ _]dot[ _][a-z0-9])", re.IGNORECASE | re.ASCII
    )
    return Transducer(pattern, lambda _: "@", "(?i:[ _]dot[ _])")


def _spelled_dot_transducer() -> Transducer:
    return Transducer(
        re.compile("[ _]dot[ _]", re.IGNORECASE | re.ASCII),
        lambda _: ".",
        "(?i:[ _]dot[ _])",
    )


def _spelled_digits_transducer() -> Transducer:
    """Convert consecutive spelled-out digits to a number. A single digit name is treated as ordinary prose."""
    digits_by_name = {
        name: str(digit)
        for names in _DIGIT_NAMES
        for digit, name in enumerate(names.split())
    }
    digits_by_name |= {
        case_fn(name): digit
        for name, digit in digits_by_name.items()
        for case_fn in (str.upper, str.title)
    }
    name = f"(?:{'|'.join(digits_by_name)})"
    sequence_regex = rf"\b{name}(?:(?:,? |[.-]){name})+\b"
    digit_pattern = re.compile(rf"({name})\b,? ?")
    return Transducer(
        re.compile(sequence_regex),
        lambda match: digit_pattern.sub(
            lambda digit_match: digits_by_name[digit_match[1]], match[0]
        ),
        sequence_regex,
    )


def _spelled_plus_transducer() -> Transducer:
    pattern = re.compile(r"\bplus (?=[0-9])", re.IGNORECASE | re.ASCII)
    return Transducer(pattern, lambda _: "+", "(?i:plus [0-9])")
