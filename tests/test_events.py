"""Tests for yard event validation and routing. All request bodies, including malformed ones, are synthetic."""

from tests.builders import make_arrival_body, time_at, sorted_rows
from yardledger.events import names, requests
from yardledger.events.completions import with_notice_responses
from yardledger.events.stations import (
    OffPeriod,
    drain_and_log,
    enqueue,
    notify_and_log,
    route_station_rows,
)
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    NOTICE_REQUESTS,
    PICKINGS,
    SALE_ORDER,
    WEBHOOK_ERROR_LOG,
)
from yardledger.sinks.pickings import mark_done
from yardledger.sinks.stand_ins import FLAKY_ENDPOINT

ORDERS = [
    {"source_id": 5, "name": "SHARED", "picking_id": 50},
    {"source_id": 2, "name": "SHARED", "picking_id": 20},
    {"source_id": 3, "name": "BARE", "picking_id": 0},
    {"source_id": 4, "name": 'ก"/😀', "picking_id": 17},
    {"source_id": 6, "name": "", "picking_id": 60},
    {"source_id": 1, "name": "shared ", "picking_id": 10},
]


def land_requests(landing, spec, bodies):
    landing.land_requests(spec, *[(time_at(), body) for body in bodies])
    return landing.table(spec)


def test_arrival_validation_returns_first_matching_reason(landing):
    cases = [
        *[
            (body, 400, "invalid_json")
            for body in (None, "", "{bad", "{'order_id':'SO1'}")
        ],
        *[(body, 400, "not_an_object") for body in ("null", "[1]", '"{}"')],
        *[
            (make_arrival_body(rfid_tag=tag), 400, "missing_field")
            for tag in (None, False, 0, "", [], {})
        ],
        ({"nested": make_arrival_body()}, 400, "missing_field"),
        (make_arrival_body(order_id="", company="c" * 51), 400, "missing_field"),
        (make_arrival_body(company="c" * 51), 500, "too_long"),
        *[
            (make_arrival_body(rfid_tag=tag), 200, "ok")
            for tag in ("0", " ", 42, "😀" * 50)
        ],
        ('\n {"order_id":"a","rfid_tag":"b","gas_type":"c"}', 200, "ok"),
    ]
    validated_df = requests.judge_arrivals(
        land_requests(landing, ARRIVAL_REQUESTS, [case[0] for case in cases])
    )
    outcomes = sorted_rows(validated_df, "event_id", "status_code", "reason")
    assert [outcome[1:] for outcome in outcomes] == [case[1:] for case in cases]


def test_relay_preserves_json_types_and_is_idempotent(landing):
    json_values = ["null", "false", "0", '""', "12.0", '" ก😀\\"/"', '{"z":1,"a":[2]}']
    bodies = [f'{{"x": 1, "order_id": {value}}}' for value in json_values] + [
        None,
        "{",
        "[1]",
        '{"x":1}',
    ]
    expected = [f'{{"order_id":{value}}}' for value in json_values] + ["{}"] * 4
    first_pass_df = requests.relay_payloads(
        land_requests(landing, NOTICE_REQUESTS, bodies)
    )
    second_pass_df = requests.relay_payloads(
        first_pass_df.withColumnRenamed("payload", "body")
    )
    assert sorted_rows(first_pass_df, "event_id", "payload") == list(
        enumerate(expected, 1)
    )
    assert sorted_rows(second_pass_df) == sorted_rows(first_pass_df)


def test_notices_resolve_by_exact_name_and_lowest_id(landing):
    landing.land(SALE_ORDER, ORDERS)
    landing.land(PICKINGS, [{"id": 20}, {"id": 0}])
    bodies = [
        {"order_id": name} for name in ("SHARED", "shared", "BARE", "shared ", "")
    ]
    validated_df = requests.check_notices(
        land_requests(landing, NOTICE_REQUESTS, bodies)
    )
    assert sorted_rows(
        with_notice_responses(validated_df, landing.orders, landing.table(PICKINGS))
    ) == [
        (1, "SHARED", 20, 200, "ok", "OK"),
        (
            2,
            "shared",
            None,
            404,
            "order_not_found",
            "order_id 'shared' not found in sale_order.",
        ),
        (3, "BARE", 0, 404, "no_picking", "order_id 'BARE' has no picking."),
        (
            4,
            "shared ",
            10,
            500,
            "picking_missing",
            "Error: the order's picking does not exist.",
        ),
        (5, None, None, 400, "missing_field", "Missing required field: order_id."),
    ]


def test_normalized_matching_prefers_lowest_id_over_exact_match(landing):
    landing.land(SALE_ORDER, ORDERS)
    input_names = ["SHARED", "BARE", "bare  ", " BARE", "BARE\t", None]
    landing.land_station_rows(
        *[(n, time_at(), name, "S3a") for n, name in enumerate(input_names)]
    )
    resolved_df = names.resolve_orders_normalized(landing.station_rows, landing.orders)
    matches = [
        row[1:] for row in sorted_rows(resolved_df, "event_id", "source_id", "differs")
    ]
    assert matches == [(1, True), (3, False), (3, True), *[(None, False)] * 3]


def test_off_period_includes_start_and_excludes_end(landing):
    landing.land(SALE_ORDER, ORDERS)
    times = [
        time_at(microseconds=-1),
        time_at(),
        time_at(days=1, microseconds=-1),
        time_at(days=1),
    ]
    landing.land_station_rows(*[(n, time, "", "S3a") for n, time in enumerate(times)])
    landing.land_station_rows((4, time_at(), "", "S3b"))
    routed_df = route_station_rows(
        landing.station_rows,
        landing.orders,
        [OffPeriod("S3a", time_at(), time_at(days=1))],
    )
    sent = ("notify", '{"picking_id":60,"order_id":""}')
    skipped = ("skipped", None)
    outcomes = [
        row[1:] for row in sorted_rows(routed_df, "event_id", "outcome", "payload")
    ]
    assert outcomes == [sent, skipped, skipped, sent, sent]


def test_error_log_records_each_failure_once_with_sequential_ids(landing, warehouse):
    landing.land(SALE_ORDER, ORDERS)
    first_batch = [
        (7, time_at(), None, "S3b"),
        (3, time_at(), 'ก"/😀', "S3a"),
        (5, time_at(), "SHARED", "S3a"),
    ]
    for hour, rows in enumerate(
        [first_batch, [*first_batch, (1, time_at(), "BARE", "S3a")]]
    ):
        landing.land_station_rows(*rows)
        notify_and_log(
            warehouse,
            landing.station_rows,
            landing.orders,
            FLAKY_ENDPOINT,
            time_at(hours=hour),
        )
    assert sorted_rows(warehouse.read(WEBHOOK_ERROR_LOG)) == [
        (1, "trg_S3a_AfterInsert", 17, "endpoint unavailable", time_at()),
        (
            2,
            "trg_S3b_AfterInsert",
            None,
            "picking_id not found in sale_order",
            time_at(),
        ),
        (3, "trg_S3a_AfterInsert", 0, "order has no picking", time_at(hours=1)),
    ]


def test_mark_done_overwrites_notes_without_inserting_rows(spark, landing, warehouse):
    notes = {1: None, 2: "fragile", 3: "PLC_DONE", 4: None, 5: ""}
    landing.land(
        PICKINGS,
        [{"id": picking_id, "note": note} for picking_id, note in notes.items()],
    )
    warehouse.table(PICKINGS).ensure(landing.path(PICKINGS))
    for _ in range(2):
        mark_done(
            warehouse,
            spark.sql("SELECT explode(array(1L, 1L, 2L, 3L, 9L)) AS picking_id"),
        )
        assert dict(sorted_rows(warehouse.read(PICKINGS))) == notes | {
            1: "PLC_DONE",
            2: "PLC_DONE",
        }


def test_relay_preserves_numeric_literals_and_unicode(landing):
    expected_by_input = {
        '{"a": "😀"}': '{"a":"😀"}',
        r'["\ud83d\ude00", "\\uD83D\\uDE00", "\u0e01"]': r'["😀","\\uD83D\\uDE00","ก"]',
        r'["1|", "|", "\"\n\\", "\uD83D", true]': r'["1|","|","\"\n\\","\uD83D",true]',
        f'[ "{"a😀" * 9000}" ]': f'["{"a😀" * 9000}"]',
        "1e400": "1e400",
        "1" + "0" * 40: "1" + "0" * 40,
        '{"z": [1e400, -0.10], "a": 12.0}': '{"z":[1e400,-0.10],"a":12.0}',
    }
    bodies = [
        (time_at(), f'{{"bay": 1, "order_id": {value}}}') for value in expected_by_input
    ]
    landing.land_requests(NOTICE_REQUESTS, *bodies)
    relayed = sorted_rows(requests.relay_payloads(landing.table(NOTICE_REQUESTS)))
    assert [row[2] for row in relayed] == [
        f'{{"order_id":{v}}}' for v in expected_by_input.values()
    ]


def test_nested_emoji_counts_as_one_character(landing):
    landing.land_requests(
        ARRIVAL_REQUESTS, (time_at(), make_arrival_body(rfid_tag=["😀😀😀😀"]))
    )
    assert sorted_rows(landing.arrivals, "rfid_tag") == [('["😀😀😀😀"]',)]


def test_each_failed_attempt_is_logged_once(landing, warehouse):
    landing.land(SALE_ORDER, [{"name": "SO1", "picking_id": 17}])
    landing.land_station_rows((1, time_at(), "SO1", "S3a"))
    enqueue(warehouse, route_station_rows(landing.station_rows, landing.orders))
    for day in range(3):
        drain_and_log(warehouse, FLAKY_ENDPOINT, time_at(days=day), max_attempts=2)
    log_rows = sorted_rows(warehouse.read(WEBHOOK_ERROR_LOG), "id", "failed_at")
    assert log_rows == [(1, time_at()), (2, time_at(days=1))]
