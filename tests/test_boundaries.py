"""Boundary tests for audits and reports, using synthetic rows and hand-computed results."""

from datetime import date, datetime

from tests.builders import time_at, order, sorted_rows
from yardledger.models import LOCATIONS, ORDER_LINES, ORDERS, PRODUCTS, QUANTS
from yardledger.plans import audits, reports, syncs
from yardledger.schemas import INVENTORY_STOCK, PICKINGS, SALE_ORDER, SALE_ORDER_LINE


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_state_history_merges_consecutive_equal_states_and_breaks_ties_by_ingestion_order(
    spark, landing
):
    stored_rows = table(
        "source_id state source_write_date", (1, "draft", "1"), (2, "sale", "")
    )
    landing.land(SALE_ORDER, stored_rows)
    versions = [
        ("sent", "1"),
        ("done", "3"),
        ("sale", "3"),
        ("sale", "2"),
        ("sent", "4"),
    ]
    versions += [("cancel", False), (False, "5")]
    landing.land_records(
        ORDERS, *[order(1, state=s, write_date=day) for s, day in versions]
    )
    landing.land_records(
        ORDERS, order(1, state="done", write_date="6", date_order="faulty")
    )
    assert sorted_rows(audits.order_state_history(spark, landing)) == [
        (1, 1, "sent", "1", "2"),
        (1, 2, "sale", "2", "4"),
        (1, 3, "sent", "4", "5"),
        (1, 4, "", "5", None),
    ]


def test_change_feed_ignores_write_date_but_detects_one_cent_change(spark, landing):
    stored_rows = table(
        "source_id name state", *[(n, f"SO{n}", "sale") for n in (1, 2, 3, 4)]
    )
    landing.land(SALE_ORDER, stored_rows)
    landing.land_records(
        ORDERS, order(1, write_date="2024-06-30"), order(2, amount_tax=0.01)
    )
    landing.land_records(ORDERS, order(3, state="cancel"), order(5, picking_ids=[9, 8]))
    assert sorted_rows(syncs.order_change_feed(spark, landing)) == [
        (2, "update", "sale", "sale", 0, 0, 0.0, 0.0),
        (5, "insert", None, "sale", None, 9, None, 0.0),
    ]


def test_overwrite_is_stale_only_if_write_date_precedes_known_version(spark, landing):
    landing.land(
        SALE_ORDER, table("source_id source_write_date", (1, "3"), (2, "2"), (3, "2"))
    )
    versions = [(1, "2"), (2, "2"), (3, False), (4, "9"), (4, "10")]
    landing.land_records(ORDERS, *[order(n, write_date=day) for n, day in versions])
    landing.land_records(
        ORDERS, order(5, state="cancel", write_date="2"), order(5, write_date="1")
    )
    assert sorted_rows(audits.stale_overwrites(spark, landing)) == [
        ("sale_order", 1, 1, "2", "3"),
        ("sale_order", 4, 5, "10", "9"),
    ]


def test_latest_record_determines_order_staleness_even_if_invalid(spark, landing):
    states = {1: "sale", 2: "sale", 3: "cancel", 4: "cancel"}
    landing.land(SALE_ORDER, table("source_id state", *states.items()))
    landing.land(SALE_ORDER_LINE, table("source_id order_id", (1, 1), (2, 1), (3, 2)))
    landing.land_records(
        ORDERS, order(1), order(1, state="cancel", date_order="faulty")
    )
    landing.land_records(
        ORDERS, order(2, state="cancel"), order(2), order(3, state="cancel")
    )
    landing.land_records(ORDERS, '{"id": 4')
    stale_df = audits.stale_stored_orders(spark, landing)
    expected = [(1, "cancelled", 2), (4, "vanished", 0)]
    assert sorted_rows(stale_df, "source_id", "reason", "line_count") == expected


def test_cost_restatement_uses_stored_quantity_and_requires_same_product(
    spark, landing
):
    stored_rows = [
        (1, 7, 4.0, 2.0),
        (2, 7, -1.0, 1.0),
        (3, 7, 9.0, 3.0),
        (4, 8, 9.0, 1.0),
    ]
    landing.land(
        SALE_ORDER_LINE,
        table("source_id product_id qty cost", *stored_rows, (5, 9, 2.0, 6.0)),
    )
    landing.land_records(ORDERS, order(1))
    landing.land_records(PRODUCTS, {"id": 7, "standard_price": 3})
    incoming_rows = [
        (n, [1], [product_id], 100)
        for n, product_id in enumerate([7, 7, 7, 7, 9, 7], 1)
    ]
    landing.land_records(
        ORDER_LINES, *table("id order_id product_id product_uom_qty", *incoming_rows)
    )
    expected = [(7, 2, 3.0, 7.0, 9.0), (9, 1, 0.0, 12.0, 0.0)]
    assert sorted_rows(audits.cost_restatement(spark, landing)) == expected


def test_invalid_record_can_be_referenced_but_its_foreign_keys_are_ignored(
    spark, landing
):
    landing.land(PICKINGS, [{"id": 5}])
    landing.land_records(ORDERS, order(1, picking_ids=[5, 6, 6, 0]))
    landing.land_records(ORDERS, order(2, picking_ids=[7], date_order="faulty"))
    lines = [(1, [2], [8]), (2, [3], [8]), (3, [4], False), (3, [1], [0])]
    landing.land_records(ORDER_LINES, *table("id order_id product_id", *lines))
    landing.land_records(QUANTS, {"id": 9, "product_id": [8], "location_id": [1]})
    assert sorted_rows(audits.audit_references(spark, landing)) == [
        ("line_order", 3, 1, 2),
        ("line_product", 8, 2, 1),
        ("order_picking", 6, 1, 1),
        ("quant_location", 1, 1, 9),
        ("quant_product", 8, 1, 9),
    ]


def test_moved_quant_is_phantom_stock_only_if_it_left_internal_locations(
    spark, landing
):
    landing.land_records(
        LOCATIONS, *table("id usage", (2, "internal"), (3, "customer"))
    )
    stored_rows = table(
        "source_id product_id location_id quantity", (1, 7, 1, 5.0), (2, 7, 1, 3.0)
    )
    landing.land(INVENTORY_STOCK, stored_rows)
    incoming_rows = table(
        "id product_id location_id quantity", (1, [7], [2], 4), (2, [7], [3], 3)
    )
    landing.land_records(QUANTS, *incoming_rows)
    assert sorted_rows(reports.stock_movements(spark, landing)) == [
        (7, 1, 8.0, 0.0, -8.0, 1, 3.0),
        (7, 2, 0.0, 4.0, 4.0, 0, 0.0),
    ]


def test_stock_cover_uses_28_full_days_before_last_sync(spark, landing):
    timestamps = [
        "2024-05-12 23:59:59.999999",
        "2024-05-13",
        "2024-06-09 23:59:59.999999",
        "2024-06-10",
    ]
    orders = [
        (n, "done", datetime.fromisoformat(ts)) for n, ts in enumerate(timestamps)
    ]
    landing.land(SALE_ORDER, table("source_id state date_order", *orders))
    lines = [
        (0, 7, 100.0),
        (1, 7, 3.0),
        (2, 7, 4.0),
        (3, 7, 100.0),
        (1, 7, -9.0),
        (1, 8, 1.0),
    ]
    landing.land(SALE_ORDER_LINE, table("order_id product_id qty", *lines))
    stock = [
        (7, 1, 5.0, 1.0),
        (7, 2, -2.0, 0.0),
        (8, 1, 1.0, 2.0),
        (9, 1, 1.0, 0.0),
        (0, 1, 1, 0),
    ]
    columns = "product_id location_id quantity reserved_quantity"
    landing.land(INVENTORY_STOCK, table(columns, *stock))
    assert sorted_rows(reports.stock_availability(spark, landing)) == [
        (7, 3.0, 1.0, 2.0, 2, 7.0, 8.0),
        (8, 1.0, 2.0, -1.0, 1, 1.0, 0.0),
        (9, 1.0, 0.0, 1.0, 1, 0.0, None),
    ]


def test_customer_is_overdue_only_beyond_twice_median_reorder_gap(spark, landing):
    order_days = {1: (0, 0.5, 1, 3), 2: (0, 1, 2), 3: (6,), 0: (0, 50)}
    orders = [
        (partner, "sale", time_at(days=day))
        for partner in order_days
        for day in order_days[partner]
    ]
    landing.land(
        SALE_ORDER,
        table("partner_id state date_order", *orders, (2, "sent", time_at(days=9))),
    )
    assert sorted_rows(reports.customer_reorder_gaps(spark, landing)) == [
        (1, 3, date(2024, 3, 4), 1.5, 3, False),
        (2, 3, date(2024, 3, 3), 1.0, 4, True),
    ]
