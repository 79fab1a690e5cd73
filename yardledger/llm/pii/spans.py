"""Rule-based PII matching and candidate span generation."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")


class Span(NamedTuple):
    """A text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Group 1 is set only for a complete match. Consuming the leading run on partial matches too keeps
# the search linear without changing the spans found.
_BASE_FORMATS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

_AT = r"(?:\ ?[\[({]at[\])}]\ ?|\ @\ |\ at\ (?=(?:[\w-]{1,63}+\ dot\ ){1,4}\w))"
_DOT = r"(?:\.|\ ?[\[({]dot[\])}]\ ?|\ dot\ )"

# Prefixes of well-known access key and token formats.
KEY_PREFIXES = r"sk[-_]|pk_|gh[pousr]_|xox[bp]-|AKIA|AIza|eyJ"

# Deliberately permissive patterns whose matches may overlap. The span is the last capture group,
# or the whole match if there is none.
_CANDIDATE_PATTERNS = (
    ("email", re.compile(r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)*+")),
    ("email", re.compile(rf"(?i)(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++")),
    ("ip", re.compile(r"(?<![0-9])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))")),
    ("ip", re.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])")),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    (
        "secret",
        re.compile(r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"),
    ),
    ("secret", re.compile(rf"(?a)(?<![\w-])(?:{KEY_PREFIXES})[\w-]{{16,}}+")),
    ("secret", re.compile(r"""[:=] ?(\w[^\s"'=&,;]{3,198}\w)(?!\w)""")),
    ("secret", re.compile(r"""[:=] ?["']([^\s"']{5,200})["']""")),
)

# Each short window of consecutive digit groups is a candidate for every kind with that digit count.
_NUMBER_RUN = re.compile(r"\+?\(?[0-9]++(?:\)?[ ./-]?\(?[0-9]++)*+")
_NUMBER_GROUP = re.compile(r"\+?\(?([0-9]+)")
_MAX_DIGIT_GROUPS = 6
_DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(8, 16),
    "national_id": range(9, 10),
}

# Every format is single-line and requires one of these markers, so other lines can be skipped.
PREFILTER_PATTERN = r"[0-9@:=]|[\[({][aA][tT][\])}]| [dD][oO][tT] |" + KEY_PREFIXES
_PREFILTER = re.compile(PREFILTER_PATTERN)


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that matches the prefilter."""
    end = 0
    while match := _PREFILTER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield start, end


def find_base_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each base format that pass validation."""
    for kind, pattern in _BASE_FORMATS.items():
        for match in pattern.finditer(text, start, end):
            if match[1] and _passes_base_check(kind, match[0]):
                yield Span(kind, *match.span())


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield all candidate PII spans. Most are false positives."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(text, start, end):
            yield Span(kind, *match.span(pattern.groups))
    for run in _NUMBER_RUN.finditer(text, start, end):
        groups = list(_NUMBER_GROUP.finditer(text, *run.span()))
        for i, first_group in enumerate(groups):
            n_digits = 0
            for last_group in groups[i : i + _MAX_DIGIT_GROUPS]:
                n_digits += len(last_group[1])
                for kind, valid_counts in _DIGIT_COUNTS.items():
                    if n_digits in valid_counts:
                        yield Span(kind, first_group.start(), last_group.end())


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the card's check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _passes_base_check(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") or "0" for octet in value.split("."))
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = extract_digits(value)
    if kind == "card":
        return 16 <= len(digits) <= 19 and not luhn_remainder(digits)
    return kind != "phone" or 8 <= len(digits) <= 15
