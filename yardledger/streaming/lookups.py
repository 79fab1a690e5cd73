"""Lookups that read only the stored rows a micro-batch needs.

Each read is filtered to the batch's keys before any other processing. Batches are cached or stored,
so Spark has size statistics for them and broadcasts the keys of small batches to the scan tasks.
"""

from __future__ import annotations

from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, expr

from yardledger.events.completions import deduplicate_station_logs
from yardledger.operators.joins import lookup_join
from yardledger.runtime import materialize
from yardledger.schemas import SALE_ORDER
from yardledger.sinks.warehouse import Table, Warehouse

_MAX_SLOT_RANGES = 16
_MAX_BROADCAST_IDS = 1_000_000


def lookup_orders_by_name(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the current version of each order whose name matches an event's ``order_id``."""
    orders_table = warehouse.table(SALE_ORDER)
    names = events.selectExpr("order_id AS name")
    candidates = orders_table.read(keys=names)
    if len(orders_table.folders) <= 1:
        return candidates
    # An order may have been renamed, so recheck the name against its latest version.
    ids = materialize(candidates.select("source_id"))
    current = orders_table.read(
        keys=broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids
    )
    return lookup_join(current, names.distinct(), "name", "left_semi")


def deduplicate_station_rows(batch_df: DataFrame, target_table: Table) -> DataFrame:
    """Deduplicate a micro-batch's station rows and drop events already in ``target_table``."""
    return target_table.absent(deduplicate_station_logs(batch_df), ["event_id"])


def build_slot_filter(
    df: DataFrame, start_col: str = "slot", end_col: str = "slot"
) -> Column:
    """Build a data-skipping predicate that covers every time ``slot`` in ``df``.

    The predicate tests whether the interval from ``start_col`` to ``end_col`` overlaps any of a few
    slot ranges. Ranges are split at the largest gaps, so a single late row adds only its own slot.
    The number of slots collected to the driver is bounded by the time span of the data.
    """
    slots = sorted(df.agg(collect_set("slot")).first()[0])
    gaps = sorted(pairwise(slots), key=lambda gap: gap[0] - gap[1])[
        : _MAX_SLOT_RANGES - 1
    ]
    bounds = [
        bound
        for before, after in sorted(gaps)
        if after > before + 1
        for bound in (before, after)
    ]
    ranges = batched([*slots[:1], *bounds, *slots[-1:]], 2)
    overlaps = (f"{end_col} >= {low} AND {start_col} <= {high}" for low, high in ranges)
    return expr(" OR ".join(overlaps) or "false")


def lookup_rows_by_slot(table: Table, lookup_keys: DataFrame) -> DataFrame:
    """Return the table rows matching ``lookup_keys``, which has ``slot`` and other key columns."""
    slot_filter = build_slot_filter(lookup_keys)
    return table.read(keys=lookup_keys, narrow=lambda df: df.filter(slot_filter))
