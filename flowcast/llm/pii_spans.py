"""Find candidate PII spans in text. All patterns run in linear time."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from flowcast.llm.gazetteers import GIVEN_NAMES, TITLES

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthday", "address", "secret", "name")

_LOCAL_PART_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_RUN_START = re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# High-recall patterns for candidate spans containing digits. Labelers vote on the matches.
_NUMERIC_CANDIDATES = {
    "ip": re.compile(
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
    ),
    "phone": re.compile(
        r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])"
    ),
    "ssn": re.compile(r"(?<![\w.-])[0-9]{3}(-?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "birthday": re.compile(r"\b[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}\b"),
    "address": re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]+){2,4}\b"),
    "secret": re.compile(r"(?<![\w-])(?=[\w-]*[0-9])(?=[\w-]*[A-Za-z])[\w-]{8,}"),
}
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.])[\w.]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+"
)
_CAPITALIZED_WORDS = re.compile(
    r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]++"
    r"(?:(?:(?<=\b(?:Mr|Ms|Dr))|(?<=\bMrs)|(?<=\bProf))\.)?"
    r"(?: [A-ZÀ-Þ][a-zß-ÿ]++\b){1,3}"
)


class Span(NamedTuple):
    """The code point range [`start`, `end`). `base` spans are accepted regardless of the model."""

    kind: str
    start: int
    end: int
    base: bool


def find_spans(text: str) -> list[Span]:
    """Return the base spans in a text, plus the candidate spans that do not overlap them."""
    has_digit = _DIGIT.search(text)
    base_spans = [Span("email", *match.span(), True) for match in _find_emails(text)]
    candidates = list(_find_names(text))
    if has_digit:
        base_spans += [
            Span(kind, *match.span(), True) for kind, match in _find_valid_numbers(text)
        ]
        for kind, pattern in _NUMERIC_CANDIDATES.items():
            candidates += [
                Span(kind, *match.span(), False) for match in pattern.finditer(text)
            ]
    if "at]" in text or "at)" in text:
        candidates += [
            Span("email", *m.span(), False) for m in _OBFUSCATED_EMAIL.finditer(text)
        ]
    if not base_spans:
        return candidates
    base_mask = bytearray(len(text))
    for span in base_spans:
        base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return base_spans + [
        span for span in candidates if 1 not in base_mask[span.start : span.end]
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield the leftmost `_EMAIL` matches, avoiding quadratic rescans of long words.

    A match can only start at the end of the previous one or at the start of a run of local-part
    characters.
    """
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, pos) or _EMAIL_AT_RUN_START.search(text, pos):
        yield match
        pos = match.end()


def _find_valid_numbers(text: str) -> Iterator[tuple[str, re.Match]]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield "ip", match
    for match in _CARD.finditer(text):
        digits = "".join(_DIGIT.findall(match[0]))
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", match
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            yield "phone", match


def _find_names(text: str) -> Iterator[Span]:
    """Yield runs of capitalized words, trimmed to start at the first given name or after a title."""
    for match in _CAPITALIZED_WORDS.finditer(text):
        start = pos = match.start()
        for word in match[0].split(" ")[:-1]:
            if word.lower() in GIVEN_NAMES:
                start = pos
                break
            pos += len(word) + 1
            if word.lower().rstrip(".") in TITLES:
                start = pos
        yield Span("name", start, match.end(), False)
