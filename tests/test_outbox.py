"""Tests for outbox delivery. The URL and API key are dummy values."""

import os
import uuid
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext

from tests.builders import make_df, sorted_rows
from tests.failures import stopped_after_appends
from yardledger.schemas import TableSpec
from yardledger.sinks.outbox import (
    Endpoint,
    HttpSender,
    drain_outbox,
    get_latest_attempts,
)

OUTBOX = TableSpec("outbox", "event_id bigint, payload string", key=("event_id",))


def test_each_message_is_sent_once_and_failures_are_isolated(
    spark, warehouse, tmp_path
):
    def send(payload):
        (tmp_path / f"{uuid.uuid4().hex}.sent").write_text(payload)
        if payload == "hang":
            raise TimeoutError
        return int(payload)

    for messages in ([(1, "200"), (2, "503"), (3, "hang")], [(4, "204")], []):
        warehouse.table(OUTBOX).append(make_df(spark, OUTBOX.ddl, messages))
        results_df = drain_outbox(warehouse, OUTBOX, Endpoint(send, connections=2))
    assert sorted_rows(results_df, "event_id", "delivered", "error_msg") == [
        (1, True, None),
        (2, False, "endpoint answered 503"),
        (3, False, "TimeoutError"),
        (4, True, None),
    ]
    sent_payloads = sorted(path.read_text() for path in tmp_path.glob("*.sent"))
    assert sent_payloads == ["200", "204", "503", "hang"]


def test_task_retry_resends_without_duplicating_results(spark, warehouse):
    def send(payload):
        if payload == "c" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return 200

    warehouse.table(OUTBOX).append(make_df(spark, OUTBOX.ddl, enumerate("abcd")))
    results_df = drain_outbox(warehouse, OUTBOX, Endpoint(send, connections=1))
    assert sorted_rows(results_df, "event_id", "delivered") == [
        (n, True) for n in range(4)
    ]


def test_retries_only_failed_messages_below_max_attempts(spark, warehouse):
    warehouse.table(OUTBOX).append(
        make_df(spark, OUTBOX.ddl, [(1, "a"), (2, "b"), (3, "c")])
    )
    for status_codes in ((200, 500, 500), (409, 200, 404), (409, 409, 200)):
        attempts_df = drain_outbox(
            warehouse,
            OUTBOX,
            Endpoint(dict(zip("abc", status_codes)).get),
            max_attempts=2,
        )
    latest_attempts = sorted_rows(
        get_latest_attempts(attempts_df, OUTBOX), "event_id", "attempt", "error_msg"
    )
    assert latest_attempts == [
        (1, 1, None),
        (2, 2, None),
        (3, 2, "endpoint answered 404"),
    ]
    assert attempts_df.count() == 5


def test_interrupted_drain_resends_only_uncommitted_chunk(spark, warehouse, tmp_path):
    def send(payload):
        (tmp_path / f"{uuid.uuid4().hex}.sent").write_text(payload)
        return 200

    warehouse.table(OUTBOX).append(
        spark.range(20).selectExpr("id event_id", "string(id) payload")
    )
    endpoint = Endpoint(send, connections=2, chunk_size=5)
    with stopped_after_appends(2):
        drain_outbox(warehouse, OUTBOX, endpoint)
    assert sorted_rows(drain_outbox(warehouse, OUTBOX, endpoint), "event_id") == [
        (n,) for n in range(20)
    ]
    sent_payloads = [path.read_text() for path in tmp_path.glob("*.sent")]
    assert (len(set(sent_payloads)), len(sent_payloads)) == (20, 25)


def test_http_sender_posts_json_and_reuses_connection(monkeypatch):
    connection_factory = MagicMock()
    connection = connection_factory.return_value
    connection.getresponse.return_value.status = 202
    monkeypatch.setattr("http.client.HTTPSConnection", connection_factory)
    sender = HttpSender(
        "https://yard.example/done?a=1", {"X-key": "made-up"}, timeout_seconds=3
    )
    assert [sender("{}"), sender('{"order_id":"ก"}')] == [202, 202]
    connection_factory.assert_called_once_with("yard.example", timeout=3)
    headers = {"Content-Type": "application/json", "X-key": "made-up"}
    connection.request.assert_called_with(
        "POST", "/done?a=1", '{"order_id":"ก"}'.encode(), headers
    )
    assert "made-up" not in repr(sender)

    connection.request.side_effect = [
        BrokenPipeError,
        None,
        BrokenPipeError,
        ConnectionResetError,
    ]
    connection.getresponse.return_value.status = 302
    assert sender("{}") == 302
    with pytest.raises(ConnectionResetError):
        sender("{}")
