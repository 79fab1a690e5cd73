"""Boundary-value tests for the reports."""

from datetime import date

import pytest

from tests.builders import make_arrival_body, time_at, sorted_rows
from yardledger.models import LOCATIONS
from yardledger.plans import reports
from yardledger.reports import sales, yard
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    INVENTORY_STOCK,
    SALE_ORDER,
    SALE_ORDER_LINE,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def land_lines(landing, columns, *rows):
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    landing.land(
        SALE_ORDER_LINE, [{"source_id": n} | row for n, row in enumerate(records, 1)]
    )


def test_reconciliation_tolerates_one_cent_difference(landing):
    landing.land(
        SALE_ORDER, [{"source_id": n, "amount_untaxed": 1.0} for n in (1, 2, 3)]
    )
    land_lines(landing, "order_id price_subtotal", (1, 1.01), (2, 0.98), (0, -0.125))
    assert sorted_rows(sales.reconcile_totals(landing.orders, landing.lines)) == [
        (0, "no_header", None, -13, 1),
        (2, "mismatch", 100, 98, 1),
        (3, "no_lines", 100, 0, 0),
    ]


def test_abc_class_ends_at_cumulative_share_threshold(landing):
    landing.land(SALE_ORDER, [{"source_id": 0, "state": "done"}])
    land_lines(
        landing, "product_id price_subtotal", (1, 80), (2, 15), (3, 5), (4, -9), (0, 99)
    )
    classes_df = sales.abc_classes(landing.orders, landing.lines)
    assert sorted_rows(classes_df, "product_id", "abc_class") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]


def test_price_exactly_at_threshold_is_not_an_outlier(landing):
    prices = {1: [4.9, 5, 9, 11, 20, 20.1], 2: [1, 1, 1, 50], 3: [0, 0, 0, 9, 9]}
    land_lines(
        landing, "product_id price_unit", *[(k, p) for k in prices for p in prices[k]]
    )
    outliers = sorted_rows(
        sales.price_outliers(landing.lines), "price_unit", "median_price", "direction"
    )
    assert outliers == [(4.9, 10.0, "low"), (20.1, 10.0, "high")]


def test_allocations_never_exceed_free_stock(spark, landing):
    dates = {1: time_at(days=2), 2: time_at(days=1)}
    landing.land(
        SALE_ORDER,
        [{"source_id": n, "state": "sent", "date_order": dates[n]} for n in dates],
    )
    land_lines(
        landing,
        "order_id product_id qty",
        (1, 7, 4),
        (2, 7, 3),
        (1, 7, 1),
        (1, 8, 2),
        (1, 9, 2),
    )
    stock = [
        {"product_id": 7, "quantity": 5.0},
        {"product_id": 8, "reserved_quantity": 4.0},
    ]
    landing.land(INVENTORY_STOCK, stock)
    result_df = reports.allocate_stock_to_quotations(spark, landing.folder)
    assert dict(sorted_rows(result_df, "source_id", "allocated")) == {
        1: 2,
        2: 3,
        3: 0,
        4: 0,
        5: 0,
    }


def test_rollup_counts_locations_in_a_cycle_once(spark, landing):
    parents = {1: 2, 2: 1, 3: 1, 4: 99}
    landing.land_records(
        LOCATIONS, *[{"id": n, "location_id": [parents[n]]} for n in parents]
    )
    landing.land(
        INVENTORY_STOCK, [{"location_id": n, "quantity": float(n)} for n in (2, 3, 99)]
    )
    assert sorted_rows(reports.location_stock_rollup(spark, landing.folder)) == [
        (1, 1, 3, 2, 5.0),
        (2, 1, 3, 2, 5.0),
        (3, 2, 1, 1, 3.0),
        (4, 0, 1, 0, 0.0),
    ]


def test_occupancy_uses_exclusive_end_time_and_carries_over_to_next_day(landing):
    starts = {"A": 22, "B": 23, "C": 25, "D": 25.5, "E": 26}
    landing.land_requests(
        ARRIVAL_REQUESTS,
        *[(time_at(hours=starts[n]), make_arrival_body(n)) for n in starts]
    )
    landing.land_station_rows(
        (1, time_at(hours=23), "A", "S3a"), (2, time_at(hours=25), "C", "S3a")
    )
    assert sorted_rows(
        yard.compute_occupancy(
            yard.compute_turnaround(landing.arrivals, landing.station_rows)
        )
    ) == [
        (date(2024, 3, 1), 2, 1, time_at(hours=22)),
        (date(2024, 3, 2), 3, 3, time_at(hours=26)),
    ]


def test_repeated_arrivals_are_chained_when_at_most_five_minutes_apart(landing):
    seconds = [0, 0, 300, 600.000001, 700]
    landing.land_requests(
        ARRIVAL_REQUESTS, *[(time_at(seconds=s), make_arrival_body()) for s in seconds]
    )
    landing.land_requests(
        ARRIVAL_REQUESTS, (time_at(), make_arrival_body(gas_type="lpg"))
    )
    repeats_df = yard.find_repeated_arrivals(landing.arrivals)
    chains = sorted_rows(repeats_df, "event_id", "previous_event_id", "first_event_id")
    assert chains == [(2, 1, 1), (3, 2, 1), (5, 4, 4)]


def test_inactivity_gap_counts_only_rows_strictly_within_bounds(landing):
    minutes = {"S3a": [0, 30, 30, 61], "S3b": [30, 45, 45, 61]}
    events = [
        (time_at(minutes=m), None, station)
        for station in minutes
        for m in minutes[station]
    ]
    rows = [(n, *row) for n, row in enumerate(events)]
    landing.land_station_rows(*rows, *rows)
    gaps = sorted_rows(yard.find_inactivity_gaps(landing.station_rows))
    assert gaps == [("S3a", time_at(minutes=30), time_at(minutes=61), 1860, 2)]
