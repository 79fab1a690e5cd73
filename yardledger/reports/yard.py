"""Reports on truck movements in the yard and the data quality of the station feeds.

``arrivals`` must contain accepted arrivals, ``notices`` valid notices, and ``station_events``
deduplicated station events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lit

from yardledger.events.completions import completion_events
from yardledger.events.names import build_order_lookup, resolve_orders
from yardledger.functions.times import seconds_between, time_bucket
from yardledger.operators.components import with_group_id
from yardledger.operators.joins import lookup_join
from yardledger.operators.next_event import join_next_event
from yardledger.operators.running import (
    with_slice_id,
    prior_max,
    prior_sum,
    with_prior_aggregates,
)
from yardledger.runtime import materialize

# A station event logged more than this long after an arrival belongs to another visit.
MAX_VISIT_DURATION = timedelta(hours=4)


def compute_turnaround(arrivals: DataFrame, station_events: DataFrame) -> DataFrame:
    """Join each arrival to the next station event for its order and compute the turnaround time."""
    starts = materialize(
        arrivals.select("event_id", "order_id", "gas_type", "arrival_time")
    )
    completions = station_events.selectExpr(
        "order_id",
        "event_id AS station_event_id",
        "station",
        "logged_at AS completed_at",
    )
    order_by = ["completed_at", "station_event_id"]
    visits = join_next_event(
        starts, completions, "order_id", "arrival_time", order_by, MAX_VISIT_DURATION
    )
    return visits.withColumn(
        "turnaround_seconds", seconds_between("arrival_time", "completed_at")
    )


def compute_occupancy(visits: DataFrame) -> DataFrame:
    """Compute daily visit counts and peak concurrency from :func:`compute_turnaround` output."""
    end_time = coalesce("completed_at", col("arrival_time") + MAX_VISIT_DURATION)
    occupancy_deltas = (
        visits.withColumn("end", end_time)
        .selectExpr("stack(2, arrival_time, 1, end, -1) AS (instant, step)")
        .groupBy("instant")
        .agg(expr("sum(step) AS change"), expr("count_if(step = 1) AS starts"))
    )
    return (
        with_prior_aggregates(
            occupancy_deltas, [], ["instant"], under_way=prior_sum("change")
        )
        .filter("starts > 0")
        .groupBy(expr("to_date(instant) AS visit_day"))
        .agg(
            expr("sum(starts) AS visit_count"),
            expr("max(under_way + change) AS peak_visits"),
            expr("min(struct(-(under_way + change), instant)).instant AS peak_at"),
        )
    )


def find_repeated_arrivals(
    arrivals: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find arrivals within ``max_gap`` of an identical prior one, with each chain's first event ID."""
    keys = ["order_id", "rfid_tag", "gas_type"]
    order_by = ["arrival_time", "event_id"]
    event = "struct(arrival_time, event_id)"
    sliced = with_slice_id(
        materialize(arrivals.select(*keys, *order_by)), keys, order_by
    )
    flagged = with_prior_aggregates(
        sliced, keys, order_by, previous=prior_max(event)
    ).withColumn(
        "is_repeat", col("arrival_time") <= col("previous.arrival_time") + max_gap
    )
    chained = with_prior_aggregates(
        flagged, keys, order_by, first=prior_max(f"if(is_repeat, NULL, {event})")
    )
    return chained.filter("is_repeat").selectExpr(
        "event_id",
        "order_id",
        "rfid_tag",
        "arrival_time",
        "previous.event_id AS previous_event_id",
        "first.event_id AS first_event_id",
    )


def find_inactivity_gaps(
    station_events: DataFrame, threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find each station's gaps longer than ``threshold`` and count other stations' events in them.

    Such a gap cannot fit inside a time bucket of that width, so a station's window only needs one
    row per bucket. The event count is the difference of a running count at the gap's boundaries.
    """
    buckets = station_events.groupBy(
        "station", time_bucket("logged_at", threshold).alias("slot")
    ).agg(expr("min(logged_at) AS silent_until"), expr("max(logged_at) AS last"))
    gaps = buckets.withColumn(
        "silent_from", lag("last").over(Window.partitionBy("station").orderBy("slot"))
    ).filter(col("silent_until") > col("silent_from") + threshold)

    # On timestamp ties, a gap's end sorts before the events and its start sorts after them.
    boundaries = gaps.selectExpr(
        "station",
        "silent_from",
        "silent_until",
        "stack(2, silent_until, -1, silent_from, 1) AS (logged_at, side)",
    )
    event_counts = (
        station_events.groupBy("logged_at").count().withColumn("side", lit(0))
    )
    timeline = boundaries.unionByName(event_counts, allowMissingColumns=True)
    return (
        with_prior_aggregates(
            timeline,
            [],
            ["logged_at", "side", "station"],
            rows_before=prior_sum("count"),
        )
        .filter("side != 0")
        .groupBy("station", "silent_from", "silent_until")
        .agg(
            seconds_between("silent_from", "silent_until").alias("silent_seconds"),
            expr("max(rows_before) - min(rows_before) AS other_rows"),
        )
    )


def find_late_rows(
    station_events: DataFrame, tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find late-arriving events more than ``tolerance`` behind their station's max event time so far."""
    events = station_events.select("event_id", "station", "logged_at")
    return (
        with_prior_aggregates(
            events, ["station"], ["event_id"], newest_before=prior_max("logged_at")
        )
        .filter(col("newest_before") > col("logged_at") + tolerance)
        .withColumn("late_seconds", seconds_between("logged_at", "newest_before"))
    )


def fulfilment_timeline(
    orders: DataFrame,
    arrivals: DataFrame,
    station_events: DataFrame,
    notices: DataFrame,
) -> DataFrame:
    """Summarize each order's events by feed and derive the furthest fulfilment stage reached."""
    feeds = ("arrival", "station", "notice")
    count_columns = [f"{feed}_count" for feed in feeds]
    events = completion_events(notices, station_events).union(
        arrivals.selectExpr("'arrival'", "event_id", "order_id", "arrival_time")
    )
    event_stats = events.groupBy("order_id").agg(
        *[expr(f"count_if(feed = '{feed}') AS {feed}_count") for feed in feeds],
        *[
            expr(f"min(if(feed = '{feed}', event_time, NULL)) AS first_{feed}")
            for feed in feeds
        ],
    )
    order_lookup = build_order_lookup(orders).selectExpr(
        "order_id", "order_source_id AS source_id"
    )
    stage = """CASE WHEN notice_count > 0 THEN 'notified' WHEN station_count > 0 THEN 'loaded'
                    WHEN arrival_count > 0 THEN 'arrived' ELSE 'waiting' END"""
    return (
        orders.select("source_id", "name")
        .join(
            order_lookup.join(event_stats, "order_id").drop("order_id"),
            "source_id",
            "left",
        )
        .fillna(0, count_columns)
        .withColumn("stage", expr(stage))
    )


def group_fleets(arrivals: DataFrame, orders: DataFrame) -> DataFrame:
    """Group truck tags into fleets: connected components of tags and customers linked by visits."""
    tag_orders = resolve_orders(
        arrivals.select("rfid_tag", "order_id").distinct(), orders
    )
    edges = materialize(
        tag_orders.filter("partner_id != 0").select("rfid_tag", "partner_id").distinct()
    )
    components = with_group_id(edges, "partner_id", "rfid_tag")
    fleet_sizes = components.groupBy("group_id").agg(
        expr("count(DISTINCT rfid_tag) AS tag_count"),
        expr("count(DISTINCT partner_id) AS customer_count"),
    )
    tags = components.select("rfid_tag", "group_id").distinct()
    return lookup_join(tags, fleet_sizes, "group_id").withColumnRenamed(
        "group_id", "fleet_id"
    )
