"""Tests comparing sketch estimates with exact results. The malformed inputs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.builders import make_arrival_body, time_at, sorted_rows
from yardledger.models import ORDER_LINES
from yardledger.plans import reports
from yardledger.schemas import ARRIVAL_REQUESTS, SALE_ORDER, SALE_ORDER_LINE

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rng():
    return random.Random(5)


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=0.5)


def test_approx_distinct_trucks_deduplicates_across_days(spark, landing, rng):
    visits = [
        (time_at(days=rng.choice([0, 1, 40])), f"T{rng.randrange(6000)}")
        for _ in range(15_000)
    ]
    visits += [(time_at(days=70), tag) for tag in ("t1", "T1", "T1 ", "T1")]
    landing.land_requests(
        ARRIVAL_REQUESTS, *[(ts, make_arrival_body(rfid_tag=tag)) for ts, tag in visits]
    )
    landing.land_requests(
        ARRIVAL_REQUESTS,
        (time_at(days=200), None),
        (time_at(), make_arrival_body(rfid_tag="")),
    )
    tags = defaultdict(list)
    for ts, tag in visits:
        for period in [
            ("day", f"{ts:%Y-%m-%d}"),
            ("month", f"{ts:%Y-%m}"),
            ("total", ""),
        ]:
            tags[period].append(tag)
    expected = [
        (*period, len(tags[period]), approx_distinct_count(tags[period]))
        for period in sorted(tags)
    ]
    assert (
        sorted_rows(reports.approx_distinct_trucks(spark, landing.folder)) == expected
    )


def test_approx_customers_per_product_is_within_tolerance(spark, landing, rng):
    partner_by_order = {order_id: order_id // 2 for order_id in range(9000)}
    lines = [
        (rng.randrange(9500), rng.choice([0, 1, 1, rng.randrange(500)]))
        for _ in range(20_000)
    ]
    landing.land(
        SALE_ORDER,
        [{"source_id": o, "partner_id": p} for o, p in partner_by_order.items()],
    )
    landing.land(SALE_ORDER_LINE, [{"order_id": o, "product_id": p} for o, p in lines])
    customers = defaultdict(list)
    for order_id, product_id in lines:
        if product_id and partner_by_order.get(order_id):
            customers[product_id].append(partner_by_order[order_id])
    expected = [
        (key, len(customers[key]), approx_distinct_count(customers[key]))
        for key in sorted(customers)
    ]
    assert (
        sorted_rows(reports.approx_customers_per_product(spark, landing.folder))
        == expected
    )


def test_quantile_rank_error_is_within_one_percent(spark, landing, rng):
    waits = {
        "LPG": sorted(rng.sample(range(14_401), 6000)),
        "lpg": [0],
        "never": [14_401],
    }
    visits = list(enumerate((gas, wait) for gas in waits for wait in waits[gas]))
    requests = [
        (time_at(), make_arrival_body(f"SO{n}", gas_type=gas)) for n, (gas, _) in visits
    ]
    landing.land_requests(ARRIVAL_REQUESTS, *requests, (time_at(), "{"))
    landing.land_station_rows(
        *[(n, time_at(seconds=wait), f"SO{n}", "S3a") for n, (_, wait) in visits]
    )
    result = sorted_rows(reports.approx_turnaround_quantiles(spark, landing.folder))
    assert [row[:3] for row in result] == [("S3a", "LPG", 6000), ("S3a", "lpg", 1)]
    for _, gas, size, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            rank = waits[gas].index(value) + 1
            assert (
                math.floor((probability - 0.01) * size)
                <= rank
                <= math.ceil((probability + 0.01) * size)
            )


def test_frequent_products_with_more_products_than_counters(spark, landing, rng):
    product_ids = [1] * 10_000 + [2] * 150 + [3] * 119 + list(range(10, 19_741))
    rng.shuffle(product_ids)
    records = [
        {"id": 1, "product_id": [key], "price_unit": "n/a"} for key in product_ids
    ]
    ignored_records = [
        {"id": 1, "product_id": ref} for ref in ("3", False, [0], [3, 3])
    ]
    landing.land_records(
        ORDER_LINES, *records, *ignored_records, {"product_id": [3]}, None
    )
    counts = Counter(product_ids)
    expected = [(key, pytest.approx(counts[key], abs=30), 30_000) for key in (1, 2)]
    assert (
        sorted_rows(reports.approx_frequent_products(spark, landing.folder)) == expected
    )
