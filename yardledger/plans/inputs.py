"""Shared date parameters, input tables and warehouse setup for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from yardledger.events.completions import (
    completed_pickings,
    completion_events,
    deduplicate_station_logs,
)
from yardledger.events.requests import accepted_arrivals, valid_notices
from yardledger.models import SYNCED_MODELS, Model
from yardledger.runtime import scratch_path
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    INVENTORY_STOCK,
    NOTICE_REQUESTS,
    SALE_ORDER,
    SALE_ORDER_LINE,
    STATION_LOGS,
    TableSpec,
)
from yardledger.sinks.warehouse import Warehouse
from yardledger.sources.landing import Landing
from yardledger.sync.extracts import Extracts
from yardledger.sync.jobs import Sync


@dataclass(frozen=True)
class Inputs(Landing):
    """A landing directory that exposes its tables as query-ready DataFrames.

    The dates have fixed defaults so that results are comparable across runs.

    Attributes:
        warehouse: Optional read-only source whose tables take precedence over the landed exports.
        run_time: The run timestamp for simulated jobs.
        last_sync: When the stored tables were last synced.
        training_cutoff: Train/test split date. Models train on earlier days and test on the rest.
        traffic_cutoff: Train/test split date for the arrivals forecast.
    """

    spread_streams: bool = True
    warehouse: Warehouse | None = None
    run_time: datetime = datetime(2024, 7, 1)
    last_sync: datetime = datetime(2024, 6, 10)
    training_cutoff: date = date(2024, 5, 13)
    traffic_cutoff: date = date(2024, 6, 3)

    @staticmethod
    def of(spark: SparkSession, data: Data) -> Inputs:
        """Return ``data`` if it is already an ``Inputs``; otherwise build one from the path."""
        return data if isinstance(data, Inputs) else Inputs(spark, data)

    def table(self, spec: TableSpec) -> DataFrame:
        return (
            self.warehouse.read(spec) if self._is_stored(spec) else super().table(spec)
        )

    @property
    def rerun_time(self) -> datetime:
        return self.run_time + timedelta(hours=1)

    @property
    def changed_since_last_sync(self) -> str:
        return f"source_write_date >= '{self.last_sync}'"

    @property
    def extracts(self) -> Extracts:
        return Extracts(self)

    @property
    def orders(self) -> DataFrame:
        return self.table(SALE_ORDER)

    @property
    def lines(self) -> DataFrame:
        return self.table(SALE_ORDER_LINE)

    @property
    def stock(self) -> DataFrame:
        return self.table(INVENTORY_STOCK)

    @property
    def arrivals(self) -> DataFrame:
        return accepted_arrivals(self.table(ARRIVAL_REQUESTS))

    @property
    def notices(self) -> DataFrame:
        return valid_notices(self.table(NOTICE_REQUESTS))

    @property
    def station_rows(self) -> DataFrame:
        return deduplicate_station_logs(self.table(STATION_LOGS))

    @property
    def completions(self) -> DataFrame:
        return completion_events(self.notices, self.station_rows)

    @property
    def completed_pickings(self) -> DataFrame:
        events = completion_events(self.notices, self.table(STATION_LOGS))
        return completed_pickings(events, self.orders)

    def new_warehouse(self, *seed_tables: TableSpec) -> Warehouse:
        """Create a scratch warehouse with ``seed_tables`` initialized from these inputs."""
        warehouse = Warehouse(self.spark, scratch_path(self.spark, "warehouse"))
        for spec in seed_tables:
            if self._is_stored(spec):
                warehouse.table(spec).replace(self.table(spec))
            else:
                warehouse.table(spec).ensure(self.path(spec))
        return warehouse

    def new_sync(self, *seed_tables: TableSpec) -> Sync:
        """Create a sync at ``run_time`` from this directory into a :meth:`new_warehouse`."""
        return Sync(self, self.new_warehouse(*seed_tables), self.run_time)

    def _is_stored(self, spec: TableSpec) -> bool:
        return self.warehouse is not None and self.warehouse.table(spec).exists


# A query's data source: a landing directory path, or Inputs with a custom warehouse and dates.
Data = str | Inputs


def union_over_synced_tables(query: Callable[[Model], DataFrame]) -> DataFrame:
    """Run a query for each synced model and union the results, adding a ``table_name`` column."""
    results = (
        query(m).selectExpr(f"'{m.table.name}' AS table_name", "*")
        for m in SYNCED_MODELS
    )
    return reduce(DataFrame.unionByName, results)
