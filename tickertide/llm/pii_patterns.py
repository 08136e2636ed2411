"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

# (kind, start, end) in character offsets; end is exclusive.
Span = tuple[str, int, int]

PII_KINDS = ("email", "ip", "card", "phone")
# A match counts only if its capture group matched. An optional group lets the regex consume the
# prefix in one step, whereas a failing pattern would be retried from each of its characters.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each PII pattern, without validation."""
    has_digit = any(digit in text for digit in "0123456789")
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if match.lastindex
            )


def find_validated_spans(text: str) -> list[Span]:
    """Return the matches that pass the length, range and Luhn checks."""
    return [
        (kind, start, end)
        for kind, start, end in find_plausible_spans(text)
        if kind != "card" or _passes_luhn(text[start:end])
    ]


def find_plausible_spans(text: str) -> list[Span]:
    """Return the matches that pass the length and range checks.

    The Luhn check is skipped because a mistyped card number is still PII.
    """
    return [
        span
        for span in find_pattern_spans(text)
        if _is_plausible(span[0], text[span[1] : span[2]])
    ]


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    n_digits = sum(map(str.isdigit, value))
    return kind == "email" or (
        12 <= n_digits <= 19 if kind == "card" else 9 <= n_digits <= 15
    )


def _passes_luhn(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(_LUHN_DOUBLES[digit] for digit in digits[1::2])
    ) % 10 == 0
