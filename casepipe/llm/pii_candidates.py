"""Candidate span generation and feature extraction for PII detection."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator

from casepipe.llm.pii_rules import KINDS, Span, extract_digits, passes_luhn

# Every candidate span and rule-based span contains a match of this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|(?i:[ \[({]dot[ \])}]|[\[({]at[\])}]|[a-f:]:[a-f:])"

_AT = r"(?:@| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_EMAIL_HINT = re.compile(r"@|[ \[({](?:dot|DOT)[ \])}]|[\[({](?:at|AT)[\])}]")
_EMAIL_ADDRESS = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE
)
_IPV6 = re.compile(r"(?<![\w:])[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])")
_IBAN = re.compile(r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b")
_LONG_TOKEN = re.compile(r"[A-Za-z0-9_+/-]{20,}={0,2}")
_NUMBER_RUN = re.compile(r"[0-9]++(?:[ ().-]{1,2}[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[0-9]+")

# Allowed digit counts and digit group counts for each kind of numeric PII.
_NUMBER_SHAPES = {
    "ip": (range(4, 13), (4,)),
    "card": (range(13, 20), range(1, 6)),
    "phone": (range(7, 16), range(1, 7)),
    "national_id": ((9,), (1, 3)),
}
_MAX_DIGIT_GROUPS = 6

# Keywords that typically precede each kind of PII, and keywords that precede similar-looking non-PII values.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "address", "login"),
    "card": ("card", "visa", "amex", "payment", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "security", "taxpayer", "passport"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer", "passwort"),
}
NON_PII_KEYWORDS = (
    "version order invoice isbn commit checksum total price date serial part".split()
)

_CONTEXT_WINDOW_CHARS = 24
_WORD = re.compile(r"[^\W\d_]+")
_NUMBER_BEFORE = re.compile(r"(?:[0-9][ ().,/:-]{0,2}|[+(])\Z")
_NUMBER_AFTER = re.compile(r"[ ().,/:-]{0,2}[0-9]")


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans for all kinds of PII. Candidates may overlap and include false positives."""
    if _EMAIL_HINT.search(text):
        yield from (
            Span("email", *match.span()) for match in _EMAIL_ADDRESS.finditer(text)
        )
    if ":" in text:
        yield from (
            Span("ip", *match.span())
            for match in _IPV6.finditer(text)
            if len(match[0]) > 2
        )
    yield from (Span("iban", *match.span()) for match in _IBAN.finditer(text))
    yield from (
        Span("secret", *match.span())
        for match in _LONG_TOKEN.finditer(text)
        if _DIGIT_GROUP.search(match[0])
    )
    for run in _NUMBER_RUN.finditer(text):
        yield from _numeric_candidates(
            text, [group.span() for group in _DIGIT_GROUP.finditer(text, *run.span())]
        )


def _numeric_candidates(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """For each window of adjacent digit groups, yield one span per matching kind in `_NUMBER_SHAPES`."""
    for i, (start, _) in enumerate(groups):
        phone_start = start - (text[start - 1 : start] in ("+", "("))
        num_digits = 0
        for num_groups, (group_start, end) in enumerate(
            groups[i : i + _MAX_DIGIT_GROUPS], 1
        ):
            num_digits += end - group_start
            for kind, (digit_counts, group_counts) in _NUMBER_SHAPES.items():
                if num_digits in digit_counts and num_groups in group_counts:
                    yield Span(kind, phone_start if kind == "phone" else start, end)


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing the span's kind, format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_WINDOW_CHARS) : span.start]
    after = text[span.end : span.end + 3]
    group_lengths = [len(group) for group in _DIGIT_GROUP.findall(value)] or [0]
    digits = extract_digits(value)
    char_counts = Counter(value)
    words_before = set(_WORD.findall(before.lower()))
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        digits[0] if digits else -1,
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(char_counts[char] for char in " .-/+@:"),
        char_counts["("] != char_counts[")"],
        value != value.lower(),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        _is_well_formed(span.kind, value, digits),
        before[-1:].isalnum() or after[:1].isalnum(),
        before.rstrip(" \"'").endswith(("=", ":")),
        _NUMBER_BEFORE.search(before) is not None,
        _NUMBER_AFTER.match(after) is not None,
        not words_before.isdisjoint(CONTEXT_KEYWORDS[span.kind]),
        not words_before.isdisjoint(NON_PII_KEYWORDS),
    ]


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_well_formed(kind: str, value: str, digits: list[int]) -> bool:
    match kind:
        case "card":
            return passes_luhn(digits)
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "email":
            return value[-2:].isalpha()
        case "ip":
            try:
                return not ipaddress.ip_address(value).is_loopback
            except ValueError:
                return False
    return False
