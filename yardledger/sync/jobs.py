"""Sync jobs that fetch ERP models, quarantine bad rows and upsert into warehouse tables.

A job has three steps: decode and filter each extract once, stage and validate each table's batch,
and only then commit the batches sequentially. Existing rows are superseded by the batch rather than
rewritten. A job that fails at any step can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from yardledger.functions.times import to_utc, timestamp_literal, utc_now
from yardledger.models import LOCATIONS, ORDER_LINES, ORDERS, PRODUCTS, QUANTS, Model
from yardledger.operators.constraints import enforce_constraints
from yardledger.runtime import (
    run_pipelined,
    run_concurrently,
    scratch_folder,
    materialize_as_parquet,
)
from yardledger.sinks.warehouse import StagedWrite, Table, Warehouse
from yardledger.sources import ExtractSource
from yardledger.sources.remote import DEFAULT_DOMAINS, Domain, RemoteErp
from yardledger.sync.extracts import (
    MATCH_ALL_FILTER,
    FETCH_COUNT_EXPRS,
    Extracts,
    Filter,
)
from yardledger.sync.quarantine import get_all_rejected_rows, get_sync_quarantine_table
from yardledger.sync.records import decode, drop_raw_text_from_valid_records

log = logging.getLogger(__name__)

# The models that each job syncs, in commit order.
JOBS = {
    "orders": (ORDERS, ORDER_LINES),
    "order-headers": (ORDERS,),
    "order-lines": (ORDER_LINES,),
    "inventory": (QUANTS,),
}
FULL_RUN_JOBS = ("orders", "inventory")

# The lookup extracts for each table; their bad rows also go to that table's quarantine.
_LOOKUP_MODELS = {ORDERS: (), ORDER_LINES: (PRODUCTS,), QUANTS: (LOCATIONS,)}


@dataclass(frozen=True)
class TableReport:
    """Row counts from syncing one table.

    Attributes:
        unreadable: Extract rows that could not be parsed as records.
        fetched: Records that pass the filter, including duplicates and invalid records.
        faulty: Fetched records that failed validation and were quarantined.
        kept: Existing rows that the batch did not touch.
    """

    table_name: str
    unreadable: int
    fetched: int
    faulty: int
    inserted: int = 0
    updated: int = 0
    kept: int = 0

    @property
    def upserted(self) -> int:
        """The number of input records merged, not the number of rows changed."""
        return self.fetched - self.faulty

    @property
    def total_rows(self) -> int:
        return self.inserted + self.updated + self.kept


class BadRowsError(ValueError):
    """Raised when a strict job finds bad rows; ``bad_rows`` holds the count per table."""

    def __init__(self, message: str, bad_rows: dict[str, int]) -> None:
        super().__init__(message)
        self.bad_rows = bad_rows


@dataclass(frozen=True)
class StagedTable:
    """A validated batch and its rejected rows, staged but not yet visible to readers.

    An empty batch is not staged.
    """

    table: Table
    batch: StagedWrite | None
    report: TableReport
    quarantine: Table
    rejected: StagedWrite
    run_time: datetime

    def commit(self) -> TableReport:
        """Commit both writes. A rerun replaces only the quarantined rows with the same run time."""
        self.quarantine.commit_part(self.rejected, to_utc(self.run_time).isoformat())
        if self.batch:
            self.table.commit_added(self.batch)
            # Cap read amplification at 2x while amortizing the cost of compaction across upserts.
            if len(self.table.folders) > 2 and self._is_mostly_superseded():
                self.table.compact()
        log.info("Synced %s", self.report)
        return self.report

    def _is_mostly_superseded(self) -> bool:
        return self.table.written_rows() > 2 * self.report.total_rows


@dataclass(frozen=True)
class JobResult:
    """The outcome of a job: status 200 with its reports, or 500 with its error.

    ``bad_rows`` has a count for each of the job's tables, unless the job failed unexpectedly.
    """

    job: str
    status_code: int
    message: str
    reports: list[TableReport] = field(default_factory=list)
    bad_rows: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class _StagedExtracts:
    """A job's decoded rows, materialized once per model in a scratch folder."""

    source: ExtractSource
    folder: str
    copies: dict[str, DataFrame] = field(default_factory=dict)
    reports: dict[Model, TableReport] = field(default_factory=dict)

    @property
    def extracts(self) -> Extracts:
        return Extracts(self.source, self.copies)

    def store(self, model: Model, decoded_df: DataFrame) -> None:
        folder = f"{self.folder}/{model.extract}"
        self.copies[model.name] = materialize_as_parquet(
            drop_raw_text_from_valid_records(decoded_df), folder
        )

    def store_marked(self, model: Model, marked_df: DataFrame) -> None:
        """Materialize rows that have a ``fetched`` column, collecting counts during the write."""
        observation = Observation()
        self.store(model, marked_df.observe(observation, *map(expr, FETCH_COUNT_EXPRS)))
        self.reports[model] = TableReport(model.table.name, **observation.get)


@dataclass(frozen=True)
class Sync:
    """One run of the sync :data:`JOBS` from a source into a warehouse.

    Attributes:
        run_time: The ``synced_at`` of every row that the run writes.
        filters: Per-model filters that override the defaults.
        strict: Fail before any write if there is a bad row, instead of quarantining it.
    """

    source: ExtractSource
    warehouse: Warehouse
    run_time: datetime = field(default_factory=utc_now)
    filters: Mapping[Model, Filter] = field(default_factory=dict)
    strict: bool = False

    def run(self, job: str) -> list[TableReport]:
        """Run a job and return a report for each of its tables."""
        return [staged_table.commit() for staged_table in self.prepare(job)]

    def attempt(self, *jobs: str) -> list[JobResult]:
        """Run jobs concurrently, reporting failures instead of raising. Jobs must share no table."""
        return run_concurrently(
            self.warehouse.spark, *[partial(self._attempt, job) for job in jobs]
        )

    def prepare(self, job: str) -> list[StagedTable]:
        """Fetch, stage and validate a job's tables without committing them."""
        spark, models = self.warehouse.spark, JOBS[job]
        with scratch_folder(spark, "fetched") as folder:
            staged = _StagedExtracts(self.source, folder)
            ready_models = self._fetch(models, staged)
            if self.strict:
                ready_models = list(ready_models)
                _raise_on_bad_rows(staged)
            return run_pipelined(
                spark, (partial(self._stage, staged, model) for model in ready_models)
            )

    def _attempt(self, job: str) -> JobResult:
        try:
            reports = self.run(job)
        except BadRowsError as error:
            log.warning("Job %s wrote nothing: %s", job, error)
            return JobResult(job, 500, f"Error: {error}", bad_rows=error.bad_rows)
        except Exception as error:
            log.exception("Job %s failed.", job)
            return JobResult(job, 500, f"Error: {error}")
        counts = [
            f"{r.table_name}: fetched {r.fetched}, upserted {r.upserted}"
            for r in reports
        ]
        bad_rows = {
            report.table_name: report.unreadable + report.faulty for report in reports
        }
        return JobResult(job, 200, f"Done. {'; '.join(counts)}.", reports, bad_rows)

    def _fetch(
        self, models: tuple[Model, ...], staged: _StagedExtracts
    ) -> Iterator[Model]:
        """Materialize each model's extract and its lookup extracts, then yield the model."""
        for model in models:
            extracts = staged.extracts
            marked_df = extracts.marked(model, self.filters.get(model))
            lookup_tasks = [
                partial(staged.store, m, extracts.decoded(m))
                for m in _LOOKUP_MODELS[model]
            ]
            run_concurrently(
                self.source.spark,
                partial(staged.store_marked, model, marked_df),
                *lookup_tasks,
            )
            yield model

    def _stage(self, staged: _StagedExtracts, model: Model) -> StagedTable:
        table, quarantine = map(
            self.warehouse.table, (model.table, get_sync_quarantine_table(model))
        )
        table.ensure()
        input_models = [
            m for m in (model, *_LOOKUP_MODELS[model]) if m.name in staged.copies
        ]
        rejected_df = get_all_rejected_rows(staged.extracts, input_models)
        (batch, report), rejected = run_concurrently(
            self.warehouse.spark,
            lambda: self._stage_batch(staged, model, table),
            lambda: quarantine.stage(
                rejected_df.withColumn("run_time", timestamp_literal(self.run_time))
            ),
        )
        return StagedTable(table, batch, report, quarantine, rejected, self.run_time)

    def _stage_batch(
        self, staged: _StagedExtracts, model: Model, table: Table
    ) -> tuple[StagedWrite | None, TableReport]:
        target_df = table.read()
        report = staged.reports[model]
        if not report.upserted:
            return None, replace(report, kept=target_df.count())

        batch = table.stage(
            staged.extracts.upserts(model, target_df, self.run_time, "fetched")
        )
        batch_keys_df = batch.rows.selectExpr("source_id", "true AS in_batch")
        joined_df = target_df.select("source_id").join(
            batch_keys_df, "source_id", "left"
        )
        batch_size, (updated, unchanged) = run_concurrently(
            self.warehouse.spark,
            lambda: enforce_constraints(batch.rows, table.spec),
            joined_df.selectExpr("count(in_batch)", "count_if(in_batch IS NULL)").first,
        )
        return batch, replace(
            report, inserted=batch_size - updated, updated=updated, kept=unchanged
        )


@dataclass(frozen=True)
class LiveSync(Sync):
    """A sync that pushes filters down to the live ERP, so only matching records are transferred.

    ``filters`` use the ERP's domain syntax. Costs are requested by id, only for products on the
    fetched order lines. A failed login or call fails the job before it has written anything.
    """

    source: RemoteErp
    filters: Mapping[Model, Domain] = field(default_factory=dict)

    def _fetch(
        self, models: tuple[Model, ...], staged: _StagedExtracts
    ) -> Iterator[Model]:
        def fetch_model(model: Model) -> None:
            raw_df = self.source.extract(
                model, self.filters.get(model, DEFAULT_DOMAINS[model])
            )
            extracts = staged.extracts.using(model, decode(raw_df, model))
            staged.store_marked(model, extracts.marked(model, MATCH_ALL_FILTER))
            if model is ORDER_LINES:
                products_df = self.source.by_id(
                    PRODUCTS, staged.extracts.needed_products("fetched")
                )
                staged.store(PRODUCTS, decode(products_df, PRODUCTS))

        run_concurrently(
            self.warehouse.spark, *[partial(fetch_model, model) for model in models]
        )
        yield from models


def _raise_on_bad_rows(staged: _StagedExtracts) -> None:
    bad_rows, examples = {}, []
    for model, report in staged.reports.items():
        bad_rows[report.table_name] = count = report.unreadable + report.faulty
        if count:
            marked_df = staged.extracts.decoded(model)
            rejected_df = marked_df.filter(
                "source_id IS NULL OR (fetched AND fault IS NOT NULL)"
            )
            reason_expr = (
                "min_by(concat_ws(' in ', fault, coalesce(bad_field, long_field)), seq)"
            )
            seq, reason = rejected_df.selectExpr("min(seq)", reason_expr).first()
            examples.append(
                f"{count} in {model.extract}, first at seq {seq} ({reason})"
            )
    if examples:
        raise BadRowsError(f"Bad rows: {'; '.join(examples)}.", bad_rows)
