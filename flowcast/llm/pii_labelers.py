"""Weak labelers for PII spans and feature extraction for the final classifier."""

import ipaddress
import re
from collections.abc import Callable, Collection
from typing import NamedTuple

from flowcast.llm.gazetteers import (
    NEGATIVE_CONTEXT_KEYWORDS,
    CONTEXT_KEYWORDS,
    FAMILY_NAMES,
    GIVEN_NAMES,
    NON_NAME_WORDS,
    KEY_PREFIXES,
    STREET_WORDS,
)
from flowcast.llm.pii_spans import KINDS, Span, passes_luhn

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 4

# Typical format of each span kind.
_FORMATS = {
    "email": re.compile(r"(?s:.*)\b(?:com|de|edu|es|fr|gov|info|io|net|org|uk)"),
    "card": re.compile(r"[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}"),
    "phone": re.compile(
        r"\+.*|\([0-9]{2,5}\) .*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9]+ [0-9 ]+"
    ),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "secret": re.compile(
        r"[0-9a-f]{16,}|[A-Z0-9]{20,}|(?=.*[a-z])(?=.*[A-Z])[\w-]{20,}"
    ),
}
_WORD = re.compile(r"[^\W_]+")
_ASSIGNMENT = re.compile(r"""[=:] ?["']?$""")


class Mention(NamedTuple):
    """A span's text, the preceding text (`lead`), and the lowercased words in and around it."""

    kind: str
    text: str
    words: list[str]
    lead: str
    before: list[str]
    after: list[str]


class Labeler(NamedTuple):
    """A rule that votes for or against mentions of its `kinds` if it `fires`, and else abstains."""

    name: str
    votes_for: bool
    kinds: Collection[str]
    fires: Callable[[Mention], object]


def _is_valid(mention: Mention) -> bool:
    """Return whether the card or IBAN checksum, or the IP address syntax, is valid."""
    normalized = "".join(mention.words)
    if mention.kind == "card":
        return passes_luhn(normalized)
    if mention.kind == "iban":
        return (
            int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
            % 97
            == 1
        )
    try:
        ipaddress.ip_address(mention.text)
    except ValueError:
        return False
    return True


LABELERS = (
    Labeler(
        "regex:format", True, _FORMATS, lambda m: _FORMATS[m.kind].fullmatch(m.text)
    ),
    Labeler("regex:valid", True, ("ip", "card", "iban"), _is_valid),
    Labeler(
        "regex:stutter", False, ("name",), lambda m: len(set(m.words)) < len(m.words)
    ),
    Labeler("gazetteer:given", True, ("name",), lambda m: m.words[0] in GIVEN_NAMES),
    Labeler("gazetteer:family", True, ("name",), lambda m: m.words[-1] in FAMILY_NAMES),
    Labeler(
        "gazetteer:street", True, ("address",), lambda m: STREET_WORDS & {*m.words}
    ),
    Labeler(
        "gazetteer:key", True, ("secret",), lambda m: m.text.startswith(KEY_PREFIXES)
    ),
    Labeler("gazetteer:other", False, ("name",), lambda m: NON_NAME_WORDS & {*m.words}),
    Labeler(
        "context:cue", True, KINDS, lambda m: CONTEXT_KEYWORDS[m.kind] & {*m.before}
    ),
    Labeler(
        "context:assigned", True, ("secret",), lambda m: _ASSIGNMENT.search(m.lead)
    ),
    Labeler(
        "context:counter",
        False,
        KINDS,
        lambda m: NEGATIVE_CONTEXT_KEYWORDS & {*m.before[-2:]},
    ),
)


def get_labelers(kind: str) -> list[Labeler]:
    """Return the labelers that apply to the given span kind."""
    return [labeler for labeler in LABELERS if kind in labeler.kinds]


def extract_votes_and_features(text: str, span: Span) -> tuple[list[str], list[str]]:
    """Return the names of the labelers that fire on a span, and the span's features."""
    left_context = text[max(0, span.start - CONTEXT_CHARACTERS) : span.start]
    span_text = text[span.start : span.end]
    right_context = text[span.end : span.end + CONTEXT_CHARACTERS]
    words, before, after = (
        _WORD.findall(part.lower()) for part in (span_text, left_context, right_context)
    )
    mention = Mention(
        span.kind,
        span_text,
        words,
        left_context,
        before[-CONTEXT_WORDS:],
        after[:CONTEXT_WORDS],
    )
    votes = [
        labeler.name for labeler in get_labelers(span.kind) if labeler.fires(mention)
    ]
    features = [
        f"shape={_word_shape(span_text)}",
        f"length={len(span_text).bit_length()}",
        f"sign={_word_shape(left_context[-2:])}",
        *(f"before={word}" for word in mention.before[-2:]),
        *(f"after={word}" for word in mention.after[:1]),
    ]
    return votes, features


def _word_shape(text: str) -> str:
    """Collapse uppercase, lowercase and digit runs to `A`, `a` and `9`; truncate to 8 characters."""
    return re.sub(
        r"\d+", "9", re.sub(r"[^\W\dA-Z]+", "a", re.sub(r"[A-Z]+", "A", text))
    )[:8]
