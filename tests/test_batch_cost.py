"""A batch's shuffle volume depends on its own rows, not on the size of the stored history."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.builders import LandingFolder, make_arrival_body, time_at, sorted_rows
from yardledger.models import ORDER_LINES
from yardledger.operators.joins import grid_join
from yardledger.plans import syncs
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    SALE_ORDER,
    SALE_ORDER_LINE,
    STATION_LOGS,
)
from yardledger.sinks.stand_ins import FLAKY_ENDPOINT
from yardledger.streaming import notifications, truck_sessions, visits

VISIT_SOURCES = (ARRIVAL_REQUESTS, STATION_LOGS)
STREAMS = {
    "pairs": (visits.start_visit_pairs, VISIT_SOURCES, {}),
    "overdue": (visits.start_overdue_alerts, VISIT_SOURCES, {}),
    "sessions": (truck_sessions.start_truck_sessions, [ARRIVAL_REQUESTS], {}),
    "feed": (
        notifications.start_station_feed,
        [STATION_LOGS],
        {"endpoint": FLAKY_ENDPOINT},
    ),
}


@pytest.fixture
def rows_shuffled(spark, tmp_path_factory):
    """Return a function that runs an action and counts its shuffled rows from the event log."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def measure(action):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            context.applicationAttemptId(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        counts = re.findall(
            r'"Shuffle Records Written":(\d+)', (log_dir / "log").read_text()
        )
        return sum(map(int, counts))

    return measure


def land_visits(landing, hours):
    """Land hourly visits: an always-active truck is loaded, and an intermittent one is not."""
    bodies = [(h, make_arrival_body("SO1", "busy")) for h in hours]
    bodies += [
        (h, make_arrival_body(f"unknown {h}", tag))
        for h in hours
        for tag in ("busy", f"T{h % 5}")
    ]
    landing.land_requests(
        ARRIVAL_REQUESTS, *[(time_at(hours=h), body) for h, body in bodies]
    )
    landing.land_station_rows(
        *[(h, time_at(hours=h, minutes=30), "SO1", "S3a") for h in hours]
    )


@pytest.mark.parametrize("name", STREAMS)
def test_batch_shuffle_does_not_grow_with_history(spark, tmp_path, rows_shuffled, name):
    start, sources, options = STREAMS[name]

    def measure_batch_shuffle(history_hours):
        landing = LandingFolder.empty(spark, tmp_path / str(history_hours))
        landing.land(SALE_ORDER, [{"name": "SO1", "picking_id": 17}])
        warehouse = landing.new_warehouse(SALE_ORDER)

        def run():
            start(
                *map(landing.stream, sources), warehouse=warehouse, **options
            ).awaitTermination()

        land_visits(landing, range(history_hours))
        run()
        land_visits(landing, [20, *range(history_hours, history_hours + 10)])
        return rows_shuffled(run)

    assert 0 < measure_batch_shuffle(40_000) <= 1.1 * measure_batch_shuffle(4000)


def test_small_sync_does_not_shuffle_stored_table(spark, landing, rows_shuffled):
    landing.land(SALE_ORDER_LINE, [{"source_id": n} for n in range(20_000)])
    landing.land_records(ORDER_LINES, {"id": 5, "write_date": "2024-06-11"})

    def sync_and_read():
        assert (
            len(syncs.sync_lines_changed_since(spark, landing.folder).toArrow())
            == 20_000
        )

    assert rows_shuffled(sync_and_read) < 20


def test_unknown_order_hot_key_is_filtered_before_join(landing, warehouse, monkeypatch):
    def counting_join(arrivals, loadings, on):
        input_counts.append((arrivals.count(), loadings.count()))
        return grid_join(arrivals, loadings, on)

    input_counts = []
    names = ["WALK-IN"] * 50_000 + ["SO1"]
    monkeypatch.setattr(visits, "grid_join", counting_join)
    landing.land(SALE_ORDER, [{"name": "SO1"}])
    warehouse.table(SALE_ORDER).ensure(landing.path(SALE_ORDER))
    landing.land_requests(
        ARRIVAL_REQUESTS, *[(time_at(), make_arrival_body(name)) for name in names]
    )
    landing.land_station_rows(
        *[(n, time_at(), name, "S3a") for n, name in enumerate(names)]
    )
    query = visits.start_visit_pairs(*map(landing.stream, VISIT_SOURCES), warehouse)
    query.awaitTermination()
    assert (input_counts, warehouse.read(visits.VISIT_PAIRS).count()) == ([(2, 2)], 1)
    assert query.lastProgress.stateOperators == []


def test_grid_join_spreads_two_sided_hot_key_across_tasks(spark, many_tasks):
    left, right = (
        spark.range(2000).selectExpr("1 AS key", f"id AS {side}") for side in "ab"
    )
    by_partition = grid_join(left, right, ["key"], block_rows=200).groupBy(
        spark_partition_id()
    )
    stats = sorted_rows(
        by_partition.agg(expr("count(*) AS pairs"), expr("sum(a * b) AS checksum"))
    )
    assert sum(checksum for *_, checksum in stats) == sum(range(2000)) ** 2
    pair_counts = [count for _, count, _ in stats]
    assert sum(pair_counts) == 2000**2 > 4 * max(pair_counts)
