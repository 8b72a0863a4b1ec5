"""Personal data of fixed form: e-mail and IP addresses, card and phone numbers.

Each kind is found leftmost first, without overlaps, and a candidate that fails its check is
dropped whole. Every function reads a text once, however long its runs of digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Starting with a digit and looking back from there lets the search skip other characters fast.
DOTTED = re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++)++")
NUMBER = re.compile(r"[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """A local part, an at sign and a domain with a dot."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def ip_addresses(text: str) -> Iterator[Span]:
    """Four numbers of at most 255 with dots between; longer chains are read in fours."""
    for chain in DOTTED.finditer(text):
        parts = list(NUMBER.finditer(text, chain.start(), chain.end()))
        for i in range(0, len(parts) - 3, 4):
            if all(is_byte(p[0]) for p in parts[i : i + 4]):
                yield parts[i].start(), parts[i + 3].end()


def is_byte(number: str) -> bool:
    """Whether a number is at most 255; leading zeros do not matter."""
    short = number.lstrip("0")
    return len(short) < 4 and int(short or 0) <= 255


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: from the right, every second digit counts double, less 9 above 9."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    """14 to 19 digits, with single spaces or hyphens between, that pass the check sum."""
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[Span]:
    """A plus sign and 10 to 15 digits."""
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            yield m.span()


def spans_of_fixed_form(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of all of them, in order."""
    found = [(a, kind, b) for kind, find in enumerate((emails, ip_addresses, cards, phones)) for a, b in find(text)]
    return sorted(found)
