"""Generate synthetic PII examples and hard negatives for training without labelled data.

All values are randomly generated; none is taken from a real person.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from yardledger.llm.pii.features import CUES, NON_PII_CUES
from yardledger.llm.pii.spans import (
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

# Each template placeholder below expands to one random character; "~" expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("~@~.com", "~.##@~#.~.org", "~é.~@~.fr", "~_~@~.co.uk", "~ [at] ~ [dot] com"),
        *("~(at)~.de", "~.~ at ~ dot org", "~ @ ~.net", "~## AT ~ DOT ~ DOT com"),
    ),
    "ip": (
        *(
            "1##.!#.1##.#",
            "!#.1##.#.!#",
            "21#.1##.1##.1##",
            "2001:%%%::%%%%:%%",
            "fe80::%%%%:%%%",
        ),
        ":".join(["%%%%"] * 8),
    ),
    "card": (
        *("#" * 16, "4" + "#" * 15, "#### #### #### ####", "5###-####-####-####"),
        *("37## ###### #####", "4###.####.####.####"),
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "(!##) ###-####",
            "!##-###-####",
            "!##.###.####",
            "1-8##-###-####",
        ),
        *(
            "+!# ## #### ####",
            "+!# # ## ## ## ##",
            "+!###########",
            "+!# (0)### #######",
        ),
        *("0! ## ## ## ##", "+!# ### ### ###"),
    ),
    "iban": (
        "DE00" + "#" * 18,
        "FR00" + " ####" * 5 + " ###",
        "GB00 ^^^^ #### #### #### ##",
    ),
    "national_id": ("!##-##-####", "1##-##-####", "0##-##-####"),
    "secret": (
        *("sk-" + "*" * 40, "ghp_" + "*" * 36, "xoxb-####-" + "*" * 24),
        *("AKIA" + "^" * 16, "AKIA" + "^^#^" * 4),
    ),
}

# Formats that are PII only when preceded by a cue word for their kind.
_AMBIGUOUS_TEMPLATES = {
    "card": ("37" + "#" * 13, "4" + "#" * 12),
    "phone": ("!#########", "0##########", "0### ######", "0##/#######", "!## ### ###"),
    "national_id": ("#########", "### ## ####"),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "*" * 23 + "#", "#" + "*" * 42 + "="),
}

# Formats that are secrets only when assigned to a credential name such as "password".
_PASSWORD_TEMPLATES = ("~#*****#", "~##", "~@~#", "*" * 12, "%" * 12, "%" * 18)
_ASSIGNMENTS = ("=", " = ", ": ", ' = "', ": '")

# Hard negatives: formats that resemble PII but are not.
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "20##-1#-2# 1#:##:##",
        "1#:##:##",
        "19##-20##",
    ),
    *(
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "#" * 8,
        "#" * 12,
        "#" * 18,
    ),
    *("978-#-###-#####-#", "!.#######", "!###.######", "!# ### ###", "!.###.###.###"),
    *(
        "## ## ### # ####",
        "### #### ## #####",
        "19## 19## 20## 20##",
        "!# !# !# !# !# !#",
    ),
    *(
        " ".join(["#" * width] * columns)
        for width, columns in ((2, 12), (3, 9), (4, 7), (4, 10))
    ),
    *(
        "####-#####",
        "#####-####",
        "!##.9##.#.##",
        "1.#.#.#.##.#",
        "~@#.#.#",
        "~@~",
        "~ @ #.##",
    ),
    *("~: ~~", "key: ~~", "https://~.com/~/~?~=~##", "~=~##"),
    *("^^##" + "#" * 14, "~-~-~-~-20##", "~/~/~_~#/~", "~_~_~_~_v#", "%%:%%:%%:%%"),
    *("%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%", "~##########", '~="~-~"', '~: "~~"'),
)


def generate_synthetic_examples(
    count: int = 15_000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short texts with one or two values among random words, and their ground-truth spans."""
    rng = Random(seed)
    for _ in range(count):
        text = rng.choice(("", f"{_random_word(rng)} ", f"{_random_word(rng)}. "))
        spans = []
        for _ in range(rng.choice((1, 1, 2))):
            kind, prefix, value = _random_value(rng)
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            end_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
            text += (
                value
                + end_quote
                + rng.choice((" ", " ", ", ", ". ", f" {_random_word(rng)} "))
            )
        yield text + _random_word(rng), spans


def _random_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, prefix, value)`` tuple. ``kind`` is None for non-PII values."""
    draw = rng.random()
    if draw < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        value = _with_checksum(
            kind, _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
        )
        return (
            kind,
            _random_prefix(CUES[kind], rng) if rng.random() < 0.4 else "",
            value,
        )
    if draw < 0.46:
        name = rng.choice((rng.choice(CUES["secret"]), _random_word(rng)))
        kind = "secret" if name in CUES["secret"] else None
        return (
            kind,
            name + rng.choice(_ASSIGNMENTS),
            _fill_template(rng.choice(_PASSWORD_TEMPLATES), rng),
        )
    non_pii_prefix = _random_prefix(NON_PII_CUES, rng) if rng.random() < 0.4 else ""
    if draw < 0.68:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng)
        if rng.random() < 0.5:
            return kind, _random_prefix(CUES[kind], rng), _with_checksum(kind, value)
        return None, non_pii_prefix, value
    value = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
    is_valid_card = len(extract_digits(value)) == 16 and not luhn_remainder(
        extract_digits(value)
    )
    return _random_value(rng) if is_valid_card else (None, non_pii_prefix, value)


def _random_prefix(cues: tuple[str, ...], rng: Random) -> str:
    return rng.choice(cues) + rng.choice((" ", " number ", " is ", *_ASSIGNMENTS))


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        _random_word(rng) if char == "~" else rng.choice(_ALPHABETS.get(char, char))
        for char in template
    )


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(extract_digits(value[:-1]) + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
