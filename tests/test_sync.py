"""Tests for the sync jobs. All records, including the malformed ones, are synthetic."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.builders import LandingFolder, time_at, order, sorted_rows
from yardledger.models import LOCATIONS, ORDER_LINES, ORDERS, PRODUCTS, QUANTS
from yardledger.schemas import EXTRACT_DDL, INVENTORY_STOCK, SALE_ORDER, SALE_ORDER_LINE
from yardledger.sync import exports, staging
from yardledger.sync.extracts import MATCH_ALL_FILTER, Extracts
from yardledger.sync.jobs import Sync, TableReport
from yardledger.sync.quarantine import get_quarantine_table, get_sync_quarantine_table

NOW = time_at(days=1)


@pytest.fixture
def sync(landing, warehouse):
    existing = [
        {"id": 1, "source_id": 10, "name": "old"},
        {"id": 7, "source_id": 20, "name": "old"},
    ]
    landing.land(SALE_ORDER, existing)
    warehouse.table(SALE_ORDER).ensure(landing.path(SALE_ORDER))
    return Sync(landing, warehouse, NOW)


def line(line_id, order_id, product_id=False):
    return {
        "id": line_id,
        "order_id": order_id and [order_id],
        "product_id": product_id and [product_id],
    }


def test_upserts_orders_and_retains_unmatched_rows(sync, landing):
    landing.land_records(
        ORDERS,
        order(40),
        order(20, name="newer", write_date="2024-02-02"),
        order(20, name="last landed", write_date="2024-01-01"),
        order(20, name="faulty", date_order=False),
        order(5, state=False),
        order(10, state="cancel"),
        "{cut off",
    )
    expected = [
        (1, 10, "old", time_at()),
        (7, 20, "last landed", NOW),
        (8, 5, "SO5", NOW),
        (9, 40, "SO40", NOW),
    ]
    counts = TableReport("sale_order", unreadable=1, fetched=5, faulty=1, kept=1)
    for report in (replace(counts, inserted=2, updated=1), replace(counts, updated=3)):
        assert sync.run("order-headers") == [report]
        orders_df = sync.warehouse.read(SALE_ORDER)
        assert (
            sorted_rows(orders_df, "id", "source_id", "name", "synced_at") == expected
        )
    quarantined = sorted_rows(sync.warehouse.read(get_sync_quarantine_table(ORDERS)))
    assert quarantined[0][:5] == ("erp_orders", 4, 20, "bad_value", "date_order")
    assert quarantined[1:] == [
        ("erp_orders", 7, None, "unreadable", None, "{cut off", NOW)
    ]


def test_quarantined_rows_and_changes_persist_across_runs(sync, landing, tmp_path):
    landing.land_records(ORDERS, order(30), "{cut off")
    clean_landing = LandingFolder.empty(landing.spark, tmp_path / "clean")
    clean_landing.land_records(ORDERS, order(31))
    next_sync = replace(sync, source=clean_landing, run_time=time_at(days=2))
    for run in (sync, next_sync, next_sync):
        batch = run.source.extracts.batch(ORDERS)
        exports.export_order_changes(run.warehouse, batch, run.run_time)
    for run in (sync, next_sync):
        run.run("order-headers")
    quarantine_df = sync.warehouse.read(get_sync_quarantine_table(ORDERS))
    assert sorted_rows(quarantine_df, "raw", "run_time") == [("{cut off", NOW)]
    changes_df = sync.warehouse.read(exports.ORDER_CHANGES)
    assert sorted_rows(changes_df, "source_id", "run_time") == [
        (30, NOW),
        (31, time_at(days=2)),
    ]


def test_sync_writes_incrementally_until_most_rows_are_superseded(sync, landing):
    landing.land_records(ORDERS, order(20))
    row_counts = []
    for day in range(3):
        replace(sync, run_time=time_at(days=day)).run("order-headers")
        row_counts.append(sync.warehouse.table(SALE_ORDER).written_rows())
    assert row_counts == [3, 4, 2]
    sync_times = sorted_rows(sync.warehouse.read(SALE_ORDER), "id", "synced_at")
    assert sync_times == [(1, time_at()), (7, time_at(days=2))]


def test_custom_filter_overrides_default(sync, landing):
    landing.land_records(ORDERS, order(10, state="cancel"))
    replace(sync, filters={ORDERS: MATCH_ALL_FILTER}).run("order-headers")
    assert sorted_rows(sync.warehouse.read(SALE_ORDER), "id", "state") == [
        (1, "cancel"),
        (7, ""),
    ]


def test_empty_batch_leaves_table_unchanged(sync, landing):
    landing.land_records(ORDERS, order(10, state="cancel"), None)
    assert sync.run("order-headers") == [TableReport("sale_order", 1, 0, 0, kept=2)]
    assert sync.warehouse.table(SALE_ORDER).version == 1


def test_lines_match_any_non_cancelled_order_record_and_use_latest_valid_cost(
    sync, landing
):
    landing.land_records(ORDERS, order(1, date_order="?"), order(1, state="cancel"))
    landing.land_records(ORDER_LINES, line(1, 1, 7), line(2, 1, 8), line(3, 1))
    landing.land_records(ORDERS, order(2, state="cancel"), order(0))
    landing.land_records(ORDER_LINES, line(4, 2), line(5, 3), line(6, False))
    landing.land_records(
        PRODUCTS, *[{"id": 7, "standard_price": p} for p in (1, "2.5", "n/a")]
    )
    sync.run("order-lines")
    lines_df = sync.warehouse.read(SALE_ORDER_LINE)
    assert sorted_rows(lines_df, "source_id", "cost") == [(1, 2.5), (2, 0.0), (3, 0.0)]


def test_foreign_key_matches_id_0_only_when_explicitly_set(sync, landing):
    landing.land_records(ORDERS, order(0))
    landing.land_records(LOCATIONS, {"id": 0, "usage": "internal"})
    landing.land_records(PRODUCTS, {"id": 0, "standard_price": 5})
    refs = {"order_id": [0, "SO0"], "product_id": [0, "P0"]}
    landing.land_records(
        ORDER_LINES, {"id": 1} | refs, {"id": 2, "order_id": [0]}, {"id": 3}
    )
    landing.land_records(
        QUANTS, {"id": 1, "location_id": [0, "L0"]}, {"id": 2, "location_id": 0}
    )
    sync.run("order-lines")
    sync.run("inventory")
    assert sorted_rows(sync.warehouse.read(SALE_ORDER_LINE), "source_id", "cost") == [
        (1, 5),
        (2, 0),
    ]
    assert sorted_rows(sync.warehouse.read(INVENTORY_STOCK), "source_id") == [(1,)]
    normalized_df = staging.normalize(landing.extracts, sync.warehouse, ORDER_LINES)
    assert sorted_rows(normalized_df, "source_id", "cost") == [(1, 5), (2, 0), (3, 0)]


def test_failed_strict_job_writes_nothing_and_does_not_affect_other_jobs(sync, landing):
    landing.land_records(ORDERS, order(1))
    landing.land_records(ORDER_LINES, line(1, 1), line(2, 1) | {"price_unit": "n/a"})
    landing.land_records(
        LOCATIONS, {"id": 1, "usage": "internal"}, {"id": 2, "usage": "customer"}
    )
    landing.land_records(
        QUANTS,
        {"id": 1, "location_id": [1]},
        {"id": 2, "location_id": [2], "quantity": "n/a"},
    )
    orders_result, inventory_result = replace(sync, strict=True).attempt(
        "orders", "inventory"
    )
    assert (orders_result.status_code, inventory_result.status_code) == (500, 200)
    assert orders_result.bad_rows == {"sale_order": 0, "sale_order_line": 1}
    assert (
        "erp_order_lines, first at seq 2 (bad_value in price_unit)"
        in orders_result.message
    )
    assert sync.warehouse.table(SALE_ORDER).version == 1
    assert not sync.warehouse.table(SALE_ORDER_LINE).exists
    assert sorted_rows(sync.warehouse.read(INVENTORY_STOCK), "source_id") == [(1,)]


def test_rows_violating_a_constraint_are_not_committed(sync, landing, monkeypatch):
    landing.land_records(ORDERS, order(1), order(1))
    monkeypatch.setattr(Extracts, "batch", Extracts.candidates)
    (result,) = sync.attempt("order-headers")
    assert (result.status_code, sync.warehouse.table(SALE_ORDER).version) == (500, 1)
    assert "unique_key" in result.message


def test_rerun_recovers_from_interruption_between_commits(landing, warehouse):
    landing.land_records(ORDERS, order(9), order(4))
    landing.land_records(ORDER_LINES, line(1, 9))
    Sync(landing, warehouse, time_at()).prepare("orders")[0].commit()
    assert (
        warehouse.read(SALE_ORDER).count(),
        warehouse.read(SALE_ORDER_LINE).count(),
    ) == (2, 0)
    Sync(landing, warehouse, NOW).run("orders")
    assert sorted_rows(warehouse.read(SALE_ORDER), "id", "source_id") == [
        (1, 4),
        (2, 9),
    ]
    assert sorted_rows(warehouse.read(SALE_ORDER_LINE), "source_id", "synced_at") == [
        (1, NOW)
    ]


def test_task_retries_do_not_affect_rows_or_counts(spark, landing, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def extract(model):
        return (
            landing.extract(model)
            .repartition(3)
            .mapInArrow(fail_on_first_attempt, EXTRACT_DDL)
        )

    landing.land_records(ORDERS, *map(order, range(1, 51)), None)
    sync = Sync(SimpleNamespace(spark=spark, extract=extract), warehouse)
    assert sync.run("order-headers") == [
        TableReport("sale_order", 1, 50, 0, inserted=50)
    ]
    ids = sorted_rows(warehouse.read(SALE_ORDER), "id", "source_id")
    assert ids == [(n, n) for n in range(1, 51)]


def test_repeated_export_overwrites_month_partitions(sync, landing, warehouse):
    landing.land(SALE_ORDER_LINE, [{"source_id": 1, "order_id": 10}, {"source_id": 2}])
    warehouse.table(SALE_ORDER_LINE).ensure(landing.path(SALE_ORDER_LINE))
    for _ in range(2):
        facts_df = exports.publish_line_facts(warehouse)
        assert sorted_rows(facts_df, "source_id", "order_month") == [
            (1, "2024-03"),
            (2, "unknown"),
        ]
    (folder,) = warehouse.table(exports.ORDER_LINE_FACTS).folders
    partitions = {path.name for path in Path(folder).iterdir() if path.is_dir()}
    assert partitions == {"order_month=2024-03", "order_month=unknown"}


def test_extract_compaction_is_idempotent(landing, warehouse):
    landing.land_records(
        ORDER_LINES, '{"id":1}', '{"id":1}', '{"id": 1, "price_unit": "?"}', "[]"
    )
    compacted_df = staging.compact(landing.extracts, warehouse, ORDER_LINES)
    assert sorted_rows(compacted_df) == [(1, 3, '{"id": 1, "price_unit": "?"}', 3, 2)]
    quarantine_df = warehouse.read(get_quarantine_table("erp_order_lines_compacted"))
    assert sorted_rows(quarantine_df, "raw") == [("[]",)]
    source = SimpleNamespace(extract=lambda model: compacted_df.select("seq", "raw"))
    recompacted_df = staging.compact(Extracts(source), warehouse, ORDER_LINES)
    assert sorted_rows(recompacted_df, "seq", "raw") == sorted_rows(
        compacted_df, "seq", "raw"
    )
