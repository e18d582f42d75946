"""Regex-based PII detection for a single text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
SECRET_KIND = "secret"
# A text must contain one of these characters to match.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Names that credentials are assigned to, allowing any prefix such as ``db_`` or ``access``.
_CREDENTIAL_NAME = re.compile(
    r"""(?:auth|authorization|credentials?|key|pass|passwd|password|pwd|secret|token)["'\]\s]*\Z""",
    re.IGNORECASE,
)
_MAX_NAME_CHARS = 24
_ASSIGNED_VALUE = re.compile(
    r"""[=:][ \t]*+["']?(?:(?:Basic|Bearer) )?([\w!#$%&*+./@^~-]{8,}+=*+)"""
)
_URL_PASSWORD = re.compile(r"://[^\s/:@]*+:([^\s/@]++)@")
# Each digit's contribution to the Luhn checksum when in a doubled position.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A labelled range ``[start, end)`` of code points in a text."""

    kind: str
    start: int
    end: int


def find_personal_data(text: str, credentials: bool = False) -> list[Span]:
    """Find email addresses, IPv4 addresses, card and phone numbers, sorted by start and then kind.

    For each kind, the leftmost non-overlapping matches are validated: IP octets must be at most
    255, cards need 12 to 19 digits and a valid Luhn checksum, and phones need 9 to 15 digits.
    Spans of different kinds may overlap. Runs in time linear in the length of the text.

    ``credentials`` adds the kind ``secret``: passwords in URLs, and values of eight or more
    characters, including a digit, that are assigned to a name such as ``token`` or ``password``.
    """
    spans = [*(_find_credentials(text) if credentials else ()), *_find_emails(text)]
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each ``@``, which avoids quadratic time on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        at_pos, end = domain.span()
        start = search_start + len(text[search_start:at_pos].rstrip(_LOCAL_PART_CHARS))
        if start < at_pos:
            yield Span("email", start, end)
        search_start = end if start < at_pos else at_pos + 1


def _find_credentials(text: str) -> Iterator[Span]:
    yield from (
        Span(SECRET_KIND, *match.span(1)) for match in _URL_PASSWORD.finditer(text)
    )
    for match in _ASSIGNED_VALUE.finditer(text):
        name_match = _CREDENTIAL_NAME.search(
            text, max(0, match.start() - _MAX_NAME_CHARS), match.start()
        )
        if name_match and not set(match[1]).isdisjoint(digits):
            yield Span(SECRET_KIND, *match.span(1))


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    card_digits = [int(char) for char in reversed(match) if char.isdigit()]
    checksum = sum(card_digits[::2]) + sum(
        _LUHN_DOUBLED[digit] for digit in card_digits[1::2]
    )
    return 12 <= len(card_digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
