"""Detect fixed-format PII with regular expressions and validation rules."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehinds do not affect the matches. They avoid rescanning a long run from every character.
_NEXT_EMAIL_PATTERN = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL_PATTERN.pattern}")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    doubled_sum = sum(LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def find_pattern_spans(text: str) -> list[Span]:
    """Return the pattern matches in ``PATTERN_KINDS`` order, then by position.

    Matches of the same kind do not overlap. A match that fails validation is dropped, and its
    substrings are not retried. Runs in time linear in the length of the text.
    """
    matches = (
        _find_emails(text) if "@" in text else (),
        filter(_is_ip, _IP_PATTERN.finditer(text)),
        filter(_is_card, _CARD_PATTERN.finditer(text)),
        filter(_is_phone, _PHONE_PATTERN.finditer(text)),
    )
    matches_by_kind = zip(PATTERN_KINDS, matches)
    return [
        Span(kind, *match.span())
        for kind, kind_matches in matches_by_kind
        for match in kind_matches
    ]


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL_PATTERN.match(text, end) or _NEXT_EMAIL_PATTERN.search(
        text, end
    ):
        yield match
        end = match.end()


def _extract_digits(match: re.Match) -> str:
    return "".join(filter(str.isdigit, match[0]))


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    return 16 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: re.Match) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15
