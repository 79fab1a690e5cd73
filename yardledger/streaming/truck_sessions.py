"""Incremental sessionization of truck arrivals.

Each batch aggregates its arrivals by time slot and merges them with the affected stored sessions;
both are *segments* of the resulting sessions. Time bounds and arrival counts aggregate directly.
For distinct orders, the *main* segment (the stored one with the most orders) supplies the base
count, and the other segments' orders are looked up in it. This avoids reshuffling a long session's
rows, however late the data arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from yardledger.events.requests import accepted_arrivals
from yardledger.functions.times import time_bucket
from yardledger.operators.joins import lookup_join
from yardledger.operators.sessions import with_session_start
from yardledger.runtime import cached
from yardledger.schemas import TableSpec
from yardledger.sinks.warehouse import MicroBatch, Table, Warehouse
from yardledger.streaming.lookups import build_slot_filter
from yardledger.streaming.runner import start_stream

SESSION_GAP = timedelta(hours=4)

# Orders per truck and time slot. Slot width equals the session gap, so no slot spans two sessions.
SESSION_ORDERS = TableSpec(
    "session_orders", "rfid_tag string, slot bigint, order_id string"
)

TRUCK_SESSIONS = TableSpec(
    "truck_sessions",
    """rfid_tag string, session_start timestamp_ntz, last_arrival timestamp_ntz,
    arrival_count bigint, order_count bigint, _first_slot bigint, _last_slot bigint,
    _deleted boolean, _version bigint""",
    key=("rfid_tag", "session_start"),
    newest_by="_version",
)

_SESSION_KEY = list(TRUCK_SESSIONS.key)


def start_truck_sessions(
    requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each truck's sessions, which end when inactivity exceeds :data:`SESSION_GAP`.

    A late row can extend or merge sessions of any age, and distinct order counts are exact.
    """
    warehouse.ensure(SESSION_ORDERS, TRUCK_SESSIONS)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        history_table = warehouse.table(SESSION_ORDERS)
        sessions_table = warehouse.table(TRUCK_SESSIONS)
        batch_orders = batch_df.select(*SESSION_ORDERS.columns).distinct()
        segments = _build_session_segments(
            batch_df, _find_affected_sessions(sessions_table, batch_df)
        )
        with cached(segments):
            slots = segments.withColumn(
                "slot", explode(sequence("_first_slot", "_last_slot"))
            )
            stored_orders = history_table.read().filter(
                build_slot_filter(slots.filter("is_stored"))
            )
            candidates = _get_candidate_orders(slots, stored_orders, batch_orders)
            with cached(candidates):
                sessions_table.append(
                    _build_session_changes(
                        segments, _count_new_orders(candidates, stored_orders)
                    ),
                    batch,
                )
        # Write history last, so a batch replayed before its commit reads the same history again.
        history_table.append(batch_orders, batch)

    slot = time_bucket("arrival_time", SESSION_GAP).alias("slot")
    new_arrivals = accepted_arrivals(requests).select(
        "rfid_tag", "arrival_time", "order_id", slot
    )
    return start_stream(
        new_arrivals, warehouse, "truck_sessions", process_batch, interval
    )


def _find_affected_sessions(sessions_table: Table, arrivals: DataFrame) -> DataFrame:
    """Return stored sessions overlapping or adjacent to an arrival's slot for the same truck."""
    lookup_keys = arrivals.selectExpr(
        "rfid_tag", "explode(sequence(slot - 1, slot + 1)) AS slot"
    )
    slot_filter = build_slot_filter(lookup_keys, "_first_slot", "_last_slot")
    slots_by_truck = lookup_keys.groupBy("rfid_tag").agg(
        collect_set("slot").alias("slots")
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        candidates = lookup_join(
            df.filter(slot_filter), slots_by_truck, "rfid_tag", "inner"
        )
        return candidates.filter(
            "exists(slots, slot -> slot >= _first_slot AND slot <= _last_slot)"
        )

    return sessions_table.read(narrow=filter_affected, bookkeeping=True).drop(
        "_deleted", "_version"
    )


def _build_session_segments(
    arrivals: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Union stored sessions and new slots, adding the session start and ``main`` segment to each."""
    new_segments = arrivals.groupBy("rfid_tag", col("slot").alias("_first_slot")).agg(
        expr("min(arrival_time) AS session_start"),
        expr("max(arrival_time) AS last_arrival"),
        expr("max(slot) AS _last_slot"),
        expr("count(*) AS arrival_count"),
    )
    segments = stored_sessions.unionByName(
        new_segments, allowMissingColumns=True
    ).selectExpr(
        "* EXCEPT (session_start)",
        "session_start AS start",
        "order_count IS NOT NULL AS is_stored",
    )
    sessionized = with_session_start(
        segments, "rfid_tag", "start", "last_arrival", SESSION_GAP
    )
    main_segment = expr(
        "max(if(is_stored, struct(order_count, _first_slot, _last_slot), NULL))"
    )
    return sessionized.withColumn(
        "main", main_segment.over(Window.partitionBy(*_SESSION_KEY))
    )


def _get_candidate_orders(
    slots: DataFrame, stored_orders: DataFrame, batch_orders: DataFrame
) -> DataFrame:
    """Return each session's distinct orders from all segments except the main one."""
    join_keys = ["rfid_tag", "slot"]
    non_main_slots = slots.filter("is_stored AND _first_slot != main._first_slot")
    return (
        lookup_join(stored_orders, non_main_slots, join_keys, "inner")
        .union(
            lookup_join(batch_orders, slots.filter("NOT is_stored"), join_keys, "inner")
        )
        .select(*_SESSION_KEY, "main", "order_id")
        .distinct()
    )


def _count_new_orders(candidates: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return each session's ``count`` of candidate orders that are not in its main segment."""
    join_keys = [*_SESSION_KEY, "order_id"]
    matches = lookup_join(stored_orders, candidates, ["rfid_tag", "order_id"], "inner")
    main_orders = matches.filter(
        "slot BETWEEN main._first_slot AND main._last_slot"
    ).select(*join_keys)
    return (
        candidates.join(main_orders.distinct(), join_keys, "left_anti")
        .groupBy(*_SESSION_KEY)
        .count()
    )


def _build_session_changes(
    segments: DataFrame, new_order_counts: DataFrame
) -> DataFrame:
    """Merge segments into session upserts, with tombstones for sessions whose start changed."""
    merged = segments.groupBy(*_SESSION_KEY).agg(
        expr("max(last_arrival) AS last_arrival"),
        expr("sum(arrival_count) AS arrival_count"),
        expr("max(order_count) AS order_count"),
        expr("min(_first_slot) AS _first_slot"),
        expr("max(_last_slot) AS _last_slot"),
    )
    upserts = merged.join(new_order_counts, _SESSION_KEY, "left").withColumn(
        "order_count", expr("coalesce(order_count, 0) + coalesce(count, 0)")
    )
    superseded = segments.filter("is_stored AND start != session_start")
    tombstones = superseded.withColumn("session_start", col("start"))
    return upserts.selectExpr(*merged.columns, "false AS _deleted").union(
        tombstones.selectExpr(*merged.columns, "true")
    )
