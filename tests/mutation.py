"""Fuzz the tables in a landing folder with synthetic edge-case values."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pyarrow.parquet as pq

from tests.builders import LANDING_TABLES, LandingFolder, time_at
from yardledger.plans.inputs import Inputs
from yardledger.schemas import STATION_LOGS
from yardledger.sources.landing import Landing

# Hot keys shared by many rows, to produce ties in lookups, joins and sessions.
_HOT_KEY_NAMES = [
    "SO0000001",
    "SO0000001 ",
    "so0000001",
    "SO0000002",
    "0",
    " ",
    'a"b\\c',
]
_NAMES = [*_HOT_KEY_NAMES, "", "😀", "ก", "42", "AA", "x" * 50, "x" * 51, "x" * 100]

_JSON_VALUES = [
    *_NAMES,
    *[
        None,
        False,
        True,
        0,
        0.0,
        -1,
        7,
        2.5,
        "false",
        "2.5",
        "-3",
        "x" * 300,
        {},
        {"a": 1},
    ],
    *[
        [],
        [0],
        [1],
        [2, "[A] b"],
        [3, "[A]"],
        [3, "[B]"],
        [-4, "[B] c"],
        [2**62, "big"],
    ],
    *[
        [1, 2],
        [1, None],
        ["1"],
        [1, "a", "b"],
        [0, "zero"],
        ["😀"],
        {"b": "😀\\", "a": [1.5]},
    ],
    *[
        "cancel",
        "sale",
        "internal",
        "2024-02-30",
        "0001-01-01",
        "9999-12-31 23:59:59.999999",
    ],
]
_RECORD_IDS = [0, 1, 2, 3, -4, 2**62, "1", 1.5, None]
_FOREIGN_KEYS = [0, 1, 2, -17, 2**62]
_AMOUNTS = [0.0, -0.0, -1.0, 0.005, -0.125, 1e-9, 1e7]

# Timestamps at, and one microsecond past, the report thresholds, followed by far-past outliers.
_TIMES = [
    *[
        time_at(minutes=m, microseconds=u)
        for m in (0, 5, 10, 30, 60, 240, 480)
        for u in (0, 0, 1)
    ],
    *[
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(1970, 1, 1, 2),
        datetime(1900, 1, 1),
    ],
]

_COLUMN_VALUES = {
    "name": _NAMES,
    "station": ["", "S3c", "s3a"],
    "synced_at": [Inputs.run_time],
    **dict.fromkeys(["received_at", "logged_at", "date_order"], _TIMES),
    **dict.fromkeys(
        ["product_id", "partner_id", "picking_id", "location_id"], _FOREIGN_KEYS
    ),
}


def land_mutated_tables(source: Landing, target: LandingFolder, seed: int = 1) -> None:
    """Copy all landing tables, mutating about a fifth of their values. Unique keys stay unique."""
    rng = random.Random(seed)
    for spec in LANDING_TABLES:
        table = pq.read_table(source.path(spec))
        unique_rows = {
            row[table.column_names[0]]: row for row in table.to_pylist()
        }.values()
        rows = [
            {name: _mutate_value(name, row[name], rng) for name in row}
            for row in unique_rows
        ]
        if spec is STATION_LOGS:
            rows += rng.sample(rows, len(rows) // 5)
        rng.shuffle(rows)
        target.land(spec, rows)


def _mutate_value(column: str, value: object, rng: random.Random) -> object:
    if column in ("raw", "body"):
        return _mutate_json(value, rng, busy_share=0.3 if column == "body" else 0)
    if rng.random() > 0.25:
        return value
    if column == "order_id":
        return rng.choice(
            _FOREIGN_KEYS if isinstance(value, int) else [*_NAMES, "A", "AAA", None]
        )
    return rng.choice(
        _AMOUNTS if isinstance(value, float) else _COLUMN_VALUES.get(column, [value])
    )


def _mutate_json(text: str | None, rng: random.Random, busy_share: float) -> str | None:
    try:
        fields = list(json.loads(text).items())
    except (TypeError, ValueError, AttributeError):
        return text
    document = {}
    for key, value in rng.sample(fields, len(fields)):
        if rng.random() < 0.08:
            document[key] = rng.choice(_RECORD_IDS if key == "id" else _JSON_VALUES)
        elif rng.random() < busy_share:
            document[key] = rng.choice(_HOT_KEY_NAMES)
        elif rng.random() < 0.99:
            document[key] = value
    return json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
