"""Tests for ERP reads and writes. All records and credentials are synthetic."""

import json
import xmlrpc.client
from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests.builders import time_at, order, sorted_rows
from tests.failures import stopped_after_appends
from tests.list_erp import FakeErp, RecordingTransport
from yardledger.models import (
    LOCATIONS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    QUANTS,
    SYNCED_MODELS,
)
from yardledger.schemas import NOTICE_REQUESTS, SALE_ORDER
from yardledger.sinks.pickings import (
    WRITE_BACKS,
    WriteBackStopped,
    WritePolicy,
    write_back,
)
from yardledger.sinks.stand_ins import FlakyErp
from yardledger.sources.remote import DEFAULT_DOMAINS, RemoteErp
from yardledger.streaming.ingest import NOTICE_OUTCOMES, start_live_notices
from yardledger.sync.jobs import FULL_RUN_JOBS, LiveSync, Sync
from yardledger.sync.quarantine import get_sync_quarantine_table
from yardledger.transport import ErpRejectedError, RecordNotFoundError, XmlRpcTransport

RECORDS = [order(n**5, state="cancel" if n % 4 == 0 else "sale") for n in range(1, 31)]
LIVE = [{"id": r["id"], "name": r["name"]} for r in RECORDS if r["state"] != "cancel"]
NO_BACKOFF_POLICY = WritePolicy(
    writers=2, ids_per_call=4, attempts=4, first_pause_seconds=0
)


@pytest.mark.parametrize(
    ("readers", "page_size", "limit"), [(1, 99, 0), (5, 2, 0), (3, 2, 7)]
)
def test_results_are_independent_of_page_size_and_reader_count(
    spark, readers, page_size, limit
):
    erp = RemoteErp(spark, FakeErp(RECORDS), readers, page_size)
    fetched_df = erp.search_read(
        "sale.order", [("state", "!=", "cancel")], ["name"], limit
    )
    assert [json.loads(raw) for _, raw in sorted_rows(fetched_df)] == LIVE[
        : limit or None
    ]


def test_skewed_ids_are_partitioned_evenly_across_readers(spark):
    fetched_df = RemoteErp(spark, FakeErp(RECORDS), readers=3, page_size=4).search_read(
        "sale.order"
    )
    partition_counts_df = (
        fetched_df.selectExpr("spark_partition_id() AS reader")
        .groupBy("reader")
        .count()
    )
    assert sorted_rows(partition_counts_df) == [(0, 10), (1, 10), (2, 10)]


def test_explicit_id_bounds_skip_count_and_search_calls(spark, tmp_path):
    erp = RecordingTransport(FakeErp(RECORDS), tmp_path)
    source = RemoteErp(spark, erp, 3, 4, id_bounds=lambda *_: [5**5, 20**5, None])
    fetched_df = source.search_read("sale.order").selectExpr(
        "seq", "spark_partition_id()"
    )
    assert sorted_rows(fetched_df) == [(n**5, (n > 5) + (n > 20)) for n in range(1, 31)]
    assert (
        erp.seen("search_count", "sale.order") == erp.seen("search", "sale.order") == []
    )


def test_by_id_batches_adjacent_ids(spark, tmp_path):
    erp = RecordingTransport(FakeErp(RECORDS), tmp_path)
    ids_df = spark.range(31).selectExpr("bigint(pow(id * 7 % 31, 5))")
    fetched_df = RemoteErp(spark, erp, readers=3, page_size=4).by_id(ORDERS, ids_df)
    assert sorted_rows(fetched_df, "seq") == [(record["id"],) for record in RECORDS]
    pages = sorted(page for [(_, _, page)] in erp.seen("search_read", ORDERS.name))
    assert [record_id for page in pages for record_id in page] == [
        n**5 for n in range(31)
    ]


def test_empty_model_returns_no_rows(spark):
    assert RemoteErp(spark, FakeErp()).search_read("sale.order").isEmpty()


def test_read_raises_on_rpc_failure(spark):
    erp = RemoteErp(spark, FakeErp(RECORDS, failing_method="search_read"))
    with pytest.raises(Exception, match="no reply"):
        erp.search_read("sale.order").count()


def test_sync_reads_from_live_erp(spark, warehouse):
    Sync(RemoteErp(spark, FakeErp(RECORDS)), warehouse, time_at()).run("order-headers")
    written_rows = sorted_rows(warehouse.read(SALE_ORDER), "source_id", "name")
    assert written_rows == [tuple(record.values()) for record in LIVE]


def test_default_filter_can_be_pushed_down_to_erp(spark):
    erp = RemoteErp(spark, FakeErp(RECORDS))
    assert erp.extract(ORDERS, DEFAULT_DOMAINS[ORDERS]).count() == len(LIVE)


def test_live_sync_matches_landed_sync_and_fetches_only_required_costs(
    spark, landing, warehouse, tmp_path
):
    lines = [(1, "sale", [7]), (1, "sale", [8]), (1, "sale", False), (2, "cancel", [9])]
    records_by_model = {
        ORDERS: [order(1), order(2, state="cancel"), order(3, date_order="?")],
        ORDER_LINES: [
            {
                "id": id,
                "order_id": [order_id],
                "order_id.state": state,
                "product_id": product,
            }
            for id, (order_id, state, product) in enumerate(lines)
        ],
        QUANTS: [
            {"id": id, "location_id": [id], "location_id.usage": usage, "quantity": 2.5}
            for id, usage in enumerate(["internal", "view"])
        ],
        PRODUCTS: [{"id": id, "standard_price": id} for id in (0, 7, 9)],
        LOCATIONS: [{"id": 0, "usage": "internal"}, {"id": 1, "usage": "view"}],
    }
    for model, records in records_by_model.items():
        landing.land_records(model, *records)
    erp = RecordingTransport(
        FakeErp(by_model={m.name: records for m, records in records_by_model.items()}),
        tmp_path,
    )
    landed_sync = landing.new_sync()
    live_sync = LiveSync(
        RemoteErp(spark, erp, readers=2), warehouse, landed_sync.run_time
    )
    assert live_sync.attempt(*FULL_RUN_JOBS) == landed_sync.attempt(*FULL_RUN_JOBS)
    for spec in (model.table for model in SYNCED_MODELS):
        assert (
            sorted_rows(warehouse.read(spec))
            == sorted_rows(landed_sync.warehouse.read(spec))
            != []
        )
    assert sorted_rows(
        warehouse.read(get_sync_quarantine_table(ORDERS)), "source_id"
    ) == [(3,)]
    requested_ids = [
        id for ((_, _, ids),) in erp.seen("search_read", PRODUCTS.name) for id in ids
    ]
    assert sorted(requested_ids) == [7, 8]


def test_rpc_failure_aborts_live_sync_before_writing(spark, warehouse):
    erp = RemoteErp(spark, FakeErp(RECORDS, failing_method="search_read"))
    (result,) = LiveSync(erp, warehouse).attempt("order-headers")
    assert result.status_code == 500 and not warehouse.table(SALE_ORDER).exists


def test_describe_returns_fields_sorted_by_name(spark):
    field_definitions = {
        "state": {"type": "selection"},
        "name": {"type": "char", "string": "Number"},
    }
    transport = SimpleNamespace(
        login=lambda: lambda model, method, attributes: field_definitions
    )
    field_rows = RemoteErp(spark, transport).describe("sale.order").collect()
    assert field_rows == [("name", "char", "Number"), ("state", "selection", "")]


def test_write_back_retries_failed_logins_and_timeouts(spark, warehouse, tmp_path):
    erp = RecordingTransport(FlakyErp(), tmp_path)
    results_df = write_back(
        warehouse, spark.range(50).toDF("picking_id"), erp, NO_BACKOFF_POLICY
    )
    assert sorted_rows(results_df) == [(n, True, None) for n in range(50)]
    assert erp.written_ids() == list(range(50))


def test_interrupted_write_back_retries_only_uncommitted_chunk(
    spark, warehouse, tmp_path
):
    erp = RecordingTransport(FakeErp(), tmp_path)
    ids_df = spark.range(40).toDF("picking_id")
    policy = replace(NO_BACKOFF_POLICY, chunk_size=10)
    with stopped_after_appends(2):
        write_back(warehouse, ids_df, erp, policy)
    write_back(warehouse, ids_df, erp, policy)
    assert (len(set(erp.written_ids())), len(erp.written_ids())) == (40, 50)


def test_write_back_fails_fast_on_invalid_api_key(spark, warehouse, tmp_path):
    erp = RecordingTransport(FakeErp(failing_method="login"), tmp_path)
    policy = WritePolicy(writers=2, chunk_size=5000)
    with pytest.raises(PermissionError, match="wrong key"):
        write_back(warehouse, spark.range(20_000).toDF("picking_id"), erp, policy)
    assert len(erp.seen("login")) == 2


def test_write_back_stops_after_consecutive_rejections_and_resumes_next_run(
    spark, warehouse, tmp_path
):
    ids_df = spark.range(600).toDF("picking_id")
    policy = WritePolicy(writers=1)
    erp = RecordingTransport(FakeErp(locked_ids=tuple(range(600))), tmp_path)
    with pytest.raises(WriteBackStopped, match="locked"):
        write_back(warehouse, ids_df, erp, policy)
    assert len(erp.seen("write")) == policy.patience
    assert (
        write_back(warehouse, ids_df, FakeErp(), policy).filter("written").count()
        == 600
    )


def test_notice_returns_200_only_if_erp_confirms_write(landing, warehouse, tmp_path):
    def process_notices(erp, *order_names):
        landing.land_requests(
            NOTICE_REQUESTS, *[(time_at(), {"order_id": name}) for name in order_names]
        )
        start_live_notices(
            landing.stream(NOTICE_REQUESTS), warehouse, erp
        ).awaitTermination()
        outcomes = sorted_rows(warehouse.read(NOTICE_OUTCOMES))
        return [row[3:] for row in outcomes[-len(order_names) :]]

    landing.land(SALE_ORDER, [{"name": f"SO{n}", "picking_id": n} for n in range(4)])
    warehouse.table(SALE_ORDER).ensure(landing.path(SALE_ORDER))
    erp = RecordingTransport(FakeErp(locked_ids=(2,), missing_ids=(3,)), tmp_path)
    assert process_notices(erp, "SO0", "SO1", "SO1", "SO2", "SO3") == [
        (404, "no_picking", "order_id 'SO0' has no picking."),
        *[(200, "ok", "OK")] * 2,
        (500, "erp_error", "Error: locked"),
        (500, "picking_missing", "Error: gone"),
    ]
    assert erp.written_ids() == [1]
    failing_login_erp = FakeErp(failing_method="login")
    assert process_notices(failing_login_erp, "SO1") == [
        (500, "erp_error", "Error: wrong key")
    ]
    assert warehouse.read(WRITE_BACKS).count() == 3


def test_write_back_reruns_retry_only_unwritten_ids(spark, warehouse):
    def write_and_get_errors(erp):
        results_df = write_back(
            warehouse, spark.range(12).toDF("picking_id"), erp, NO_BACKOFF_POLICY
        )
        return dict(
            sorted_rows(results_df.filter("NOT written"), "picking_id", "error_msg")
        )

    assert write_and_get_errors(FakeErp(failing_method="write")) == dict.fromkeys(
        range(12), "no reply"
    )
    assert write_and_get_errors(FakeErp(locked_ids=(3, 8))) == {
        3: "locked",
        8: "locked",
    }
    assert write_and_get_errors(FakeErp(locked_ids=tuple(range(8)))) == {3: "locked"}


def test_xml_rpc_transport(monkeypatch):
    sent_requests = []
    responses = [False, 5, [7], xmlrpc.client.Fault(1, "no such model")]
    responses.append(
        xmlrpc.client.Fault(2, "Record does not exist or has been deleted.")
    )

    def fake_request(self, host, path, body, verbose=False):
        sent_requests.append(
            (path, self.make_connection(host).timeout, *xmlrpc.client.loads(body))
        )
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return (response,)

    monkeypatch.setattr(xmlrpc.client.Transport, "request", fake_request)
    transport = XmlRpcTransport(
        "https://erp.example/", "main", "sync", "made-up-key", 9
    )
    with pytest.raises(PermissionError):
        transport.login()
    call = transport.login()
    assert call("sale.order", "search", [], limit=1) == [7]
    expected_args = (
        "main",
        5,
        "made-up-key",
        "sale.order",
        "search",
        [[]],
        {"limit": 1},
    )
    assert sent_requests[-1] == ("/xmlrpc/2/object", 9, expected_args, "execute_kw")
    with pytest.raises(ErpRejectedError, match="no such model"):
        call("other", "search", [])
    with pytest.raises(RecordNotFoundError):
        call("stock.picking", "write", [9], {})
    assert "made-up-key" not in repr(transport)
