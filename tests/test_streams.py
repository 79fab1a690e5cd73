"""Tests that streams match batch results despite micro-batch boundaries, late data and crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_arrival_body, time_at, order, sorted_rows
from tests.comparison import assert_matches_sql
from yardledger.events.stations import STATION_OUTBOX, OffPeriod
from yardledger.models import ORDERS, QUANTS
from yardledger.plans import sql
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    INVENTORY_STOCK,
    NOTICE_REQUESTS,
    PICKINGS,
    SALE_ORDER,
    STATION_LOGS,
    TRUCK_ARRIVAL,
    WEBHOOK_ERROR_LOG,
)
from yardledger.sinks.stand_ins import FLAKY_ENDPOINT
from yardledger.sinks.warehouse import Table
from yardledger.sources.landing import Landing
from yardledger.streaming import ingest, monitors, notifications, truck_sessions, visits
from yardledger.sync.jobs import Sync

WAVES = 3


class CrashingStreamRun:
    """Feeds a stream shuffled batches and injects a crash just after a commit in the second one."""

    def __init__(self, tables, landing, warehouse, monkeypatch):
        self.tables = tables
        self.landing = landing
        self.warehouse = warehouse
        self.monkeypatch = monkeypatch

    def feed(self, start_query, *sources, **options):
        def run_query():
            streams = map(self.landing.stream, sources)
            start_query(
                *streams, warehouse=self.warehouse, **options
            ).awaitTermination()

        for batch_index in range(WAVES):
            for source in sources:
                table = pq.read_table(self.tables.path(source))
                shuffled_indices = random.Random(source.name).sample(
                    range(len(table)), len(table)
                )
                self.landing.land_table(
                    source, table.take(shuffled_indices[batch_index::WAVES])
                )
            if batch_index == 1:
                with self.monkeypatch.context() as patch:
                    patch.setattr(Table, "append", self._append_once_and_crash())
                    with pytest.raises(StreamingQueryException, match="power cut"):
                        run_query()
            run_query()

    def check(self, result_df, query_name, columns="*", where="true"):
        statement = (
            f"SELECT {columns} FROM ({sql.load_statement(query_name)}) WHERE {where}"
        )
        assert_matches_sql(result_df, self.tables.folder, statement)

    @staticmethod
    def _append_once_and_crash():
        appends = iter([Table.append])

        def append(*args):
            if real_append := next(appends, None):
                real_append(*args)
            raise RuntimeError("power cut")

        return append


@pytest.fixture
def rough(spark, rough_tables, landing, warehouse, monkeypatch):
    tables = Landing(spark, rough_tables)
    for spec in (SALE_ORDER, PICKINGS):
        warehouse.table(spec).ensure(tables.path(spec))
    return CrashingStreamRun(tables, landing, warehouse, monkeypatch)


def test_arrivals(rough, warehouse):
    rough.feed(ingest.start_arrivals, ARRIVAL_REQUESTS)
    log_df = warehouse.read(TRUCK_ARRIVAL)
    rough.check(log_df.drop("id"), "append_truck_arrivals", "* EXCLUDE (id)")
    rough.check(log_df.select("id"), "append_truck_arrivals", "id")
    rough.check(warehouse.read(ingest.ARRIVAL_OUTCOMES), "classify_arrival_outcomes")


def test_notices(rough, warehouse):
    rough.feed(ingest.start_notices, NOTICE_REQUESTS)
    outcomes_df = warehouse.read(ingest.NOTICE_OUTCOMES)
    rough.check(outcomes_df.drop("message"), "stream_completion_notices")
    responses_df = outcomes_df.select("event_id", "message")
    rough.check(
        responses_df, "classify_outcomes", "event_id, message", "endpoint = 'notice'"
    )
    expected_sql = f"""
        SELECT id, if(id IN (SELECT picking_id FROM ({sql.load_statement("stream_completion_notices")})
                             WHERE status_code = 200), 'PLC_DONE', note) AS note FROM pickings"""
    assert_matches_sql(warehouse.read(PICKINGS), rough.tables.folder, expected_sql)


def test_inventory(rough, warehouse):
    warehouse.table(INVENTORY_STOCK).ensure(rough.tables.path(INVENTORY_STOCK))
    rough.feed(ingest.start_inventory, QUANTS, locations=rough.tables)
    stock_df = warehouse.read(INVENTORY_STOCK).drop("synced_at")
    rough.check(stock_df, "sync_inventory", "* EXCLUDE (synced_at)")
    quarantine_df = warehouse.read(ingest.STREAMED_STOCK_QUARANTINE)
    rough.check(
        quarantine_df, "quarantine_faulty_records", where="source_table = 'erp_quants'"
    )


def test_station_feed_with_delivery(rough, warehouse):
    rough.feed(notifications.start_station_feed, STATION_LOGS, endpoint=FLAKY_ENDPOINT)
    outcomes_df = warehouse.read(notifications.STATION_OUTCOMES).drop(
        "logged_at", "station"
    )
    rough.check(outcomes_df, "stream_station_notifications")
    outbox_df = warehouse.read(STATION_OUTBOX).select("event_id", "payload")
    rough.check(outbox_df, "build_notify_payloads")
    log_df = warehouse.read(WEBHOOK_ERROR_LOG)
    rough.check(
        log_df.drop("id", "failed_at"),
        "write_error_log",
        "trigger_name, picking_id, error_msg",
    )
    rough.check(log_df.select("id"), "write_error_log", "id")


def test_station_inserts(rough, warehouse):
    rough.feed(notifications.start_station_inserts, STATION_LOGS)
    rough.check(warehouse.read(STATION_LOGS), "scan_station_inserts")


def test_first_completions(rough, warehouse):
    rough.feed(notifications.start_first_completions, NOTICE_REQUESTS, STATION_LOGS)
    rough.check(
        warehouse.read(notifications.FIRST_COMPLETIONS), "stream_first_completions"
    )
    outbox_df = warehouse.read(notifications.COMPLETION_OUTBOX)
    rough.check(
        outbox_df.select("picking_id"), "stream_first_completions", "picking_id"
    )


def test_hourly_arrivals(rough, warehouse):
    rough.feed(monitors.start_hourly_arrivals, ARRIVAL_REQUESTS)
    rough.check(warehouse.read(monitors.HOURLY_ARRIVALS), "stream_hourly_arrivals")


def test_error_rates(rough, warehouse):
    rough.feed(monitors.start_error_rates, ARRIVAL_REQUESTS, NOTICE_REQUESTS)
    rough.check(
        warehouse.read(monitors.REQUEST_ERROR_RATES), "stream_request_error_rates"
    )


def test_visit_pairs(rough, warehouse):
    rough.feed(visits.start_visit_pairs, ARRIVAL_REQUESTS, STATION_LOGS)
    rough.check(warehouse.read(visits.VISIT_PAIRS), "stream_arrival_completion_pairs")


def test_overdue_alerts(rough, warehouse):
    rough.feed(visits.start_overdue_alerts, ARRIVAL_REQUESTS, STATION_LOGS)
    rough.check(visits.get_open_alerts(warehouse), "stream_overdue_arrivals")


def test_truck_sessions(rough, warehouse):
    rough.feed(truck_sessions.start_truck_sessions, ARRIVAL_REQUESTS)
    rough.check(warehouse.read(truck_sessions.TRUCK_SESSIONS), "stream_truck_sessions")


def test_alert_fires_when_event_time_advances_and_late_row_retracts_it(
    landing, warehouse
):
    def ingest_and_get_alerts(*station_rows):
        landing.land_station_rows(*station_rows)
        streams = landing.stream(ARRIVAL_REQUESTS), landing.stream(STATION_LOGS)
        visits.start_overdue_alerts(*streams, warehouse).awaitTermination()
        return sorted_rows(visits.get_open_alerts(warehouse), "order_id")

    landing.land_requests(
        ARRIVAL_REQUESTS,
        (time_at(hours=1), make_arrival_body("A")),
        (time_at(hours=2), make_arrival_body("B")),
    )
    assert ingest_and_get_alerts() == []
    assert ingest_and_get_alerts(
        (1, time_at(hours=6), None, "S3a"), (2, time_at(), "A", "S3a")
    ) == [("A",)]
    assert ingest_and_get_alerts((3, time_at(hours=5), "A", "S3b")) == []


def test_late_arrival_merges_two_sessions(landing, warehouse):
    for batch in ([(0, "A"), (8, "B"), (12, "B"), (30, "C")], [(4, "A")]):
        landing.land_requests(
            ARRIVAL_REQUESTS,
            *[(time_at(hours=h), make_arrival_body(name)) for h, name in batch],
        )
        requests_df = landing.stream(ARRIVAL_REQUESTS)
        truck_sessions.start_truck_sessions(requests_df, warehouse).awaitTermination()
    assert sorted_rows(warehouse.read(truck_sessions.TRUCK_SESSIONS)) == [
        ("T1", time_at(), time_at(hours=12), 4, 2),
        ("T1", time_at(hours=30), time_at(hours=30), 1, 1),
    ]


def test_running_feed_picks_up_synced_orders_without_updating_past_outcomes(
    landing, warehouse
):
    warehouse.ensure(SALE_ORDER)
    landing.land_station_rows(
        (1, time_at(), "SO1", "S3a"), (2, time_at(), "SO1", "S3b")
    )
    off_periods = [OffPeriod("S3b", time_at(), time_at(days=1))]
    query = notifications.start_station_feed(
        landing.stream(STATION_LOGS), warehouse, "0 seconds", off_periods
    )
    try:
        query.processAllAvailable()
        landing.land_records(ORDERS, order(1, picking_ids=[5]))
        Sync(landing, warehouse).run("order-headers")
        landing.land_station_rows(
            (1, time_at(), "SO1", "S3a"), (3, time_at(), "SO1", "S3a")
        )
        # Wait twice: the first call can return after a poll that began before the file landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    outcomes = sorted_rows(
        warehouse.read(notifications.STATION_OUTCOMES), "event_id", "outcome"
    )
    assert outcomes == [(1, "order_not_found"), (2, "skipped"), (3, "notify")]
    assert [warehouse.read(t).count() for t in (STATION_OUTBOX, WEBHOOK_ERROR_LOG)] == [
        1,
        1,
    ]


def test_feed_resolves_renamed_order_by_latest_name(landing, warehouse):
    for name in ("old", "new"):
        landing.land_records(ORDERS, order(1, name=name, picking_ids=[5]))
        Sync(landing, warehouse).run("order-headers")
    landing.land_station_rows(
        (1, time_at(), "old", "S3a"), (2, time_at(), "new", "S3a")
    )
    notifications.start_station_feed(
        landing.stream(STATION_LOGS), warehouse
    ).awaitTermination()
    outcomes = sorted_rows(
        warehouse.read(notifications.STATION_OUTCOMES), "event_id", "outcome"
    )
    assert outcomes == [(1, "order_not_found"), (2, "notify")]
