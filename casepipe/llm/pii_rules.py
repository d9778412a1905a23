"""Rule-based detection of PII identifiable by format alone. Offsets are in code points and ends are exclusive."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class Span(NamedTuple):
    """A text span that may contain PII of the given kind."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in `text` as integers."""
    return [ord(char) - ord("0") for char in text if "0" <= char <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn check used for payment card numbers."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _has_valid_octets(address: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (part.lstrip("0") for part in address.split("."))
    )


def _is_card(number: str) -> bool:
    digits = extract_digits(number)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


# Regex and validator for each kind of PII. The lookbehinds do not affect the matches: they only prevent the regex
# engine from retrying at every position in a long run of characters.
_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    "card": (r"[0-9]++(?:[ -][0-9]++)*+", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: 8 <= len(extract_digits(number)) <= 15,
    ),
}
RULE_KINDS = tuple(_RULES)


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind. Invalid matches are dropped, not retried."""
    for kind, (pattern, is_valid) in _RULES.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span())
                for match in regex.finditer(pattern, text)
                if is_valid(match[0])
            )
