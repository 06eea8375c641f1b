"""Regex patterns and validation rules for detecting PII."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name")

# Honorifics and phrases that precede a person's name.
NAME_CUE = r"\b(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\.?|Herr|Frau|[Mm]y name is) "

_NAME_PATTERN = re.compile(rf"{NAME_CUE}(?=([^\W\d_]{{2,}})( [^\W\d_]{{2,}})?)")
_CUE_PATTERN = re.compile(NAME_CUE)

# The email and IP patterns are written to avoid quadratic rescanning of long non-matching runs.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Match(NamedTuple):
    """A code point range matching a PII pattern. `valid` is true if it also passes validation for its kind."""

    kind: str
    start: int
    end: int
    valid: bool


def find_matches(text: str) -> Iterator[Match]:
    """Yield the leftmost non-overlapping matches of each kind. Substrings of an invalid match are not retried."""
    if "@" in text:
        yield from (
            Match("email", *match.span(), True)
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        )
    for match in _IP_PATTERN.finditer(text):
        octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
        yield Match(
            "ip",
            *match.span(),
            all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
        )
    for match in _CARD_PATTERN.finditer(text):
        if len(digits := extract_digits(match[0])) >= 14:
            yield Match(
                "card", *match.span(), len(digits) <= 19 and _passes_luhn(digits)
            )
    for match in _PHONE_PATTERN.finditer(text):
        yield Match("phone", *match.span(), 10 <= len(extract_digits(match[0])) <= 15)
    for match in _NAME_PATTERN.finditer(text):
        if match[1][0].isupper() and not _CUE_PATTERN.match(text, match.start(1)):
            yield Match(
                "name",
                match.start(1),
                match.end(2 if match[2] and match[2][1].isupper() else 1),
                True,
            )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    undoubled, doubled = digits[::-2], digits[-2::-2]
    return (
        sum(map(int, undoubled))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in doubled)
    ) % 10 == 0
