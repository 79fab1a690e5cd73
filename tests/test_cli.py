"""Tests for the CLI. The URLs, API key and malformed record are synthetic."""

import pytest

from tests.builders import make_arrival_body, time_at, make_df, order, sorted_rows
from tests.list_erp import FakeErp, RecordingTransport
from yardledger import cli
from yardledger.cli import ERP_KEY_ENV_VAR, main
from yardledger.models import LOCATIONS, ORDERS, QUANTS
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    INVENTORY_STOCK,
    NOTICE_REQUESTS,
    SALE_ORDER,
    SALE_ORDER_LINE,
    STATION_FEED_DDL,
    WEBHOOK_ERROR_LOG,
)
from yardledger.sinks.stand_ins import FlakyErp
from yardledger.streaming.notifications import STATION_OUTCOMES


@pytest.fixture
def folders(landing, warehouse):
    return ["--input", landing.folder, "--warehouse", warehouse.root]


def test_sync_reports_counts_and_failure(landing, warehouse, folders, capsys):
    landing.land_records(ORDERS, order(1), order(2, state="cancel"), "{cut off")
    assert main(["sync", "all", *folders, "--strict"]) == 1
    assert "orders 500 Error: Bad rows: 1 in erp_orders" in capsys.readouterr().out

    options = ["--run-time", "2024-03-01T07:00+07:00", "--where", "sale_order", "true"]
    assert main(["sync", "order-headers", *folders, *options]) == 0
    assert "200 Done. sale_order: fetched 2, upserted 2." in capsys.readouterr().out
    assert sorted_rows(warehouse.read(SALE_ORDER), "id", "synced_at") == [
        (1, time_at()),
        (2, time_at()),
    ]


def test_stream_uses_adopted_table(landing, warehouse, folders):
    landing.land(SALE_ORDER, [{"name": "SO1", "picking_id": 5}])
    landing.land_station_rows(
        (1, time_at(), "SO1", "S3a"), (2, time_at(), "SO1", "S3b")
    )
    main(
        [
            "init",
            "--warehouse",
            warehouse.root,
            "--adopt",
            "sale_order",
            landing.path(SALE_ORDER),
        ]
    )
    main(["stream", "stations", *folders, "--off", "S3b", "2024-03-01", "2024-03-02"])
    outcomes = sorted_rows(warehouse.read(STATION_OUTCOMES), "event_id", "outcome")
    assert outcomes == [(1, "notify"), (2, "skipped")]


def test_switch_toggles_stations_with_separate_feeds(
    spark, warehouse, folders, tmp_path
):
    def run_stream(*event_ids):
        feed_args = []
        for station, ids in {"S3a": event_ids[:1], "S3b": event_ids[1:]}.items():
            events_df = make_df(
                spark,
                STATION_FEED_DDL,
                [(event_id, time_at(), "SO1") for event_id in ids],
            )
            events_df.write.mode("append").parquet(str(tmp_path / station))
            feed_args += ["--feed", station, str(tmp_path / station)]
        main(["stream", "stations", *folders, *feed_args])

    warehouse_args = ["--warehouse", warehouse.root]
    main(["init", *warehouse_args])
    main(["switch", "S3b", "off", *warehouse_args])
    main(["switch", "S3a", "off", *warehouse_args, "--end", "2024-03-01"])
    run_stream(1, 2)
    main(["switch", "S3b", "on", *warehouse_args])
    main(["switch", "S3a", "off", *warehouse_args, "--start", "2024-03-01"])
    run_stream(3, 2, 4)
    skipped_df = warehouse.read(STATION_OUTCOMES).filter("outcome = 'skipped'")
    assert sorted_rows(skipped_df, "event_id", "station") == [(2, "S3b"), (3, "S3a")]
    logged_errors = sorted_rows(warehouse.read(WEBHOOK_ERROR_LOG), "id", "trigger_name")
    assert logged_errors == [(1, "trg_S3a_AfterInsert"), (2, "trg_S3b_AfterInsert")]


def test_init_stream_and_query_use_same_stock_table(
    spark, landing, warehouse, folders, tmp_path
):
    stock = [{"source_id": n, "product_id": 7, "quantity": 1.0} for n in (1, 2)]
    landing.land(INVENTORY_STOCK, stock)
    landing.land(SALE_ORDER, [{"source_id": 1, "state": "sale"}])
    landing.land(SALE_ORDER_LINE, [{"order_id": 1, "product_id": 7, "qty": 14.0}])
    landing.land_records(LOCATIONS, {"id": 3, "usage": "internal"})
    landing.land_records(
        QUANTS, {"id": 2, "product_id": [7], "location_id": [3], "quantity": 6}
    )
    warehouse_args = ["--warehouse", warehouse.root]
    output_path = str(tmp_path / "result")
    specs = (INVENTORY_STOCK, SALE_ORDER, SALE_ORDER_LINE)
    main(
        [
            "init",
            *warehouse_args,
            *(arg for s in specs for arg in ("--adopt", s.name, landing.path(s))),
        ]
    )
    main(["stream", "inventory", *folders])
    main(
        [
            "query",
            "stock_availability",
            *warehouse_args,
            "--last-sync",
            "2024-03-02",
            "--output",
            output_path,
        ]
    )
    assert sorted_rows(spark.read.parquet(output_path), "on_hand", "cover_days") == [
        (7, 14)
    ]


def test_where_filter_is_pushed_down_to_live_erp(warehouse, monkeypatch, tmp_path):
    erp = RecordingTransport(FakeErp([order(1), order(2, state="cancel")]), tmp_path)
    monkeypatch.setenv(ERP_KEY_ENV_VAR, "made-up")
    monkeypatch.setattr(cli, "XmlRpcTransport", lambda *args, api_key: erp)
    sync_args = [
        "sync",
        "order-headers",
        "--warehouse",
        warehouse.root,
        "--erp",
        "url",
        "main",
        "sync",
    ]
    with pytest.raises(SystemExit, match="JSON list"):
        main([*sync_args, "--where", "sale_order", "state = 'cancel'"])
    assert (
        main([*sync_args, "--where", "sale_order", '[["state", "=", "cancel"]]']) == 0
    )
    assert sorted_rows(warehouse.read(SALE_ORDER), "source_id") == [(2,)]
    assert {tuple(d[0]) for d in erp.seen("search_read", ORDERS.name)} == {
        ("state", "=", "cancel")
    }


def test_query_writes_its_result(spark, landing, tmp_path):
    landing.land_requests(ARRIVAL_REQUESTS, (time_at(), make_arrival_body()))
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "classify_arrival_outcomes",
            "--input",
            landing.folder,
            "--output",
            output_path,
        ]
    )
    assert sorted_rows(spark.read.parquet(output_path)) == [(1, 200, "ok", "OK")]


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert (
        "sync_inventory: Sync the stock at internal locations"
        in capsys.readouterr().out
    )


def test_missing_api_key_error_names_env_var(warehouse, monkeypatch):
    monkeypatch.delenv(ERP_KEY_ENV_VAR, raising=False)
    erp_args = ["--erp", "https://erp.example", "main", "sync"]
    with pytest.raises(SystemExit, match=ERP_KEY_ENV_VAR):
        main(["sync", "all", "--warehouse", warehouse.root, *erp_args])


def test_relayed_message_is_delivered(landing, warehouse, folders, monkeypatch, capsys):
    monkeypatch.setattr(cli, "HttpSender", lambda url: {'{"order_id":"SO1"}': 200}.get)
    landing.land_requests(NOTICE_REQUESTS, (time_at(), {"bay": 3, "order_id": "SO1"}))
    main(["stream", "relay", *folders])
    main(
        [
            "deliver",
            "relay_outbox",
            "--warehouse",
            warehouse.root,
            "--url",
            "https://a.example",
        ]
    )
    assert "1 of 1 delivered" in capsys.readouterr().out


def test_write_back_reports_written_count(
    landing, warehouse, folders, monkeypatch, capsys
):
    monkeypatch.setenv(ERP_KEY_ENV_VAR, "made-up")
    monkeypatch.setattr(cli, "XmlRpcTransport", lambda *args, api_key: FlakyErp())
    landing.land(SALE_ORDER, [{"name": "SO1", "picking_id": 5}])
    landing.land_station_rows(
        (1, time_at(), "SO1", "S3a"), (2, time_at(), "SO1", "S3b")
    )
    warehouse.table(SALE_ORDER).ensure(landing.path(SALE_ORDER))
    assert (
        main(["write-back", *folders, "--erp", "https://erp.example", "main", "sync"])
        == 0
    )
    assert "1 of 1 written" in capsys.readouterr().out
