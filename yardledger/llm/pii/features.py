"""Extract format and context features from candidate spans for the PII classifier."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter

from yardledger.llm.pii.spans import (
    KEY_PREFIXES,
    KINDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

# Context keywords for each PII kind, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "adresse", "servidor"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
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
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "taxpayer"),
    "secret": (
        "token",
        "key",
        "secret",
        "password",
        "passwd",
        "bearer",
        "passwort",
        "clave",
    ),
}

# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "sku",
        "serial",
        "ref",
        "tracking",
        "total",
        "price",
        "date",
    ),
    *(
        "version",
        "build",
        "commit",
        "checksum",
        "sha",
        "section",
        "page",
        "title",
        "name",
    ),
)

_CONTEXT_CHARS = 28
_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile(r"[0-9]+")
_CHAR_CLASS_RUN = re.compile(r"[0-9]+|[a-z]+|[A-Z]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([-./])\d\d?\1\d\d?(?!\d)|\d\d?([-./])\d\d?\2(?:19|20)\d\d(?!\d)"
)
_NORTH_AMERICAN_PHONE = re.compile(
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
_DOMAIN_SUFFIX = re.compile(r"(?i)(?:\.|dot\W+)[a-z]{2,12}$")


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector encoding the candidate's kind, format and context."""
    one_hot = [span.kind == kind for kind in KINDS]
    return [
        *one_hot,
        *_extract_format_features(span.kind, text[span.start : span.end]),
        *_extract_context_features(text, span),
    ]


def _extract_format_features(kind: str, value: str) -> list[float]:
    digit_groups = _NUMBER.findall(value) or [""]
    char_counts = Counter(value)
    length = len(value)
    digits = "".join(digit_groups)
    return [
        length,
        len(digits),
        len(digits) / length,
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        min(map(len, digit_groups)),
        max(map(len, digit_groups)),
        int(digits[:1] or -1),
        sum(map(str.isupper, value)) / length,
        len(_CHAR_CLASS_RUN.findall(value)) / length,
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
        *(char_counts[char] for char in " .-/:_@"),
        sum(char in char_counts for char in " .-/"),
        char_counts["("] != char_counts[")"],
        value.startswith("+"),
        _is_well_formed(kind, value, digits),
        bool(_DATE.search(value)),
    ]


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    """Return whether the value passes the checksum or matches the usual format for its kind."""
    match kind:
        case "card":
            return not luhn_remainder(digits)
        case "iban":
            return iban_remainder(value) == 1
        case "ip":
            return _is_ip_address(value)
        case "email":
            return bool(_DOMAIN_SUFFIX.search(value[-24:]))
        case "phone":
            return bool(_NORTH_AMERICAN_PHONE.fullmatch(value))
        case "national_id":
            return bool(re.fullmatch(r"\d{3}-\d\d-\d{4}", value))
    return bool(re.match(KEY_PREFIXES, value))


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _extract_context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].rpartition("\n")[2]
    after = text[span.end : span.end + _CONTEXT_CHARS].partition("\n")[0]
    words = _LETTERS.findall(before.lower())[::-1]

    def score_proximity(cues: tuple[str, ...]) -> float:
        return next(
            (1 / distance for distance, word in enumerate(words, 1) if word in cues),
            0.0,
        )

    adjacency_scores = [_score_adjacency(before[::-1]), _score_adjacency(after)]
    return [
        score_proximity(CUES[span.kind]),
        score_proximity(NON_PII_CUES),
        before.rstrip(" \"'").endswith((":", "=")),
        *adjacency_scores,
        max(adjacency_scores),
        _count_numeric_neighbours(before[::-1], text[span.start : span.end], after),
    ]


def _score_adjacency(context: str) -> int:
    """Score how closely a value adjoins ``context`` (read outward), from 0 (separate) to 3."""
    first, second = context[:1], context[1:2]
    if first.isalnum():
        return 3
    if first in tuple("-./:_)") and second.isalnum():
        return 2
    return int(first == " " and (second.isdigit() or second == ")"))


def _count_numeric_neighbours(before_reversed: str, value: str, after: str) -> int:
    """Count adjacent numbers with the same width as one of the value's groups, as in a table."""
    widths = {len(group) for group in value.split(" ") if group != value}
    neighbours = (
        re.match(r" ([0-9]+)(?!\S)", context) for context in (before_reversed, after)
    )
    return sum(len(number[1]) in widths for number in neighbours if number)
