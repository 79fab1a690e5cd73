"""Mark pickings as done in the warehouse table or in the live ERP.

The note is a constant, so writes are idempotent and always safe to retry.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from yardledger.runtime import iter_chunks
from yardledger.schemas import PICKINGS, TableSpec
from yardledger.sinks.warehouse import MicroBatch, Warehouse
from yardledger.transport import (
    Connection,
    ErpRejectedError,
    RecordNotFoundError,
    Transport,
)

DONE_NOTE = "PLC_DONE"
PICKING_MODEL = "stock.picking"

# ``failure`` is NULL on success, otherwise one of: missing, refused, denied, unsent, failed.
_RESULT_DDL = "picking_id bigint, written boolean, error_msg string, failure string"
_RESULT_SCHEMA = pa.schema(
    {
        "picking_id": pa.int64(),
        "written": pa.bool_(),
        "error_msg": pa.utf8(),
        "failure": pa.utf8(),
    }
)

WRITE_BACKS = TableSpec(
    "picking_write_backs",
    f"{_RESULT_DDL}, _version bigint",
    ("picking_id",),
    newest_by="_version",
)


class WriteBackStopped(RuntimeError):
    """Too many consecutive ERP calls failed; the remaining pickings are deferred to a later run."""


_FAILURE_TYPES = {
    RecordNotFoundError: "missing",
    ErpRejectedError: "refused",
    PermissionError: "denied",
    WriteBackStopped: "unsent",
    Exception: "failed",
}


def mark_done(
    warehouse: Warehouse, completed_df: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Set the done note on stored pickings matching ``completed_df.picking_id``, in one commit.

    Only changed rows are written. Ids missing from the table are ignored.
    """
    pickings_table = warehouse.table(PICKINGS)
    matched_df = pickings_table.read(keys=completed_df.selectExpr("picking_id AS id"))
    to_update_df = matched_df.filter(~col("note").eqNullSafe(DONE_NOTE))
    pickings_table.append(to_update_df.withColumn("note", lit(DONE_NOTE)), batch)


@dataclass(frozen=True)
class WritePolicy:
    """Concurrency, batching and retry settings for writes to the live ERP.

    Attributes:
        patience: Consecutive failed calls that trip a writer's circuit breaker; None for no limit.
        chunk_size: The maximum number of pickings sent before their results are committed.
    """

    writers: int = 4
    ids_per_call: int = 200
    attempts: int = 5
    first_pause_seconds: float = 1.0
    patience: int | None = 20
    chunk_size: int = 200_000


def write_notes(
    ids_df: DataFrame, transport: Transport, policy: WritePolicy
) -> DataFrame:
    """Write the done note to each ``picking_id`` in the live ERP and return a result per id.

    Every evaluation of the returned DataFrame makes the ERP calls, so materialize it before use.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(transport, policy)
        for batch in batches:
            id_batches = batched(batch["picking_id"].to_pylist(), policy.ids_per_call)
            results = [
                result
                for id_batch in id_batches
                for result in writer.write(list(id_batch))
            ]
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    # Randomize the order so that permanently failing ids cannot starve the same ids on every run.
    random_sort_key = xxhash64("picking_id", lit(uuid.uuid4().hex))
    partitioned_df = ids_df.select("picking_id").repartition(
        policy.writers, "picking_id"
    )
    return partitioned_df.sortWithinPartitions(random_sort_key).mapInArrow(
        write_partition, _RESULT_DDL
    )


def write_back(
    warehouse: Warehouse,
    completed_df: DataFrame,
    transport: Transport,
    policy: WritePolicy = WritePolicy(),
) -> DataFrame:
    """Write the done note to the live ERP and return the latest result for every picking.

    Results are committed per chunk, so a later run sends only unwritten pickings: new ones first,
    then earlier failures. Raises ``PermissionError`` as soon as the ERP rejects the API key, and
    :class:`WriteBackStopped` after too many consecutive failures.
    """
    results_table = warehouse.table(WRITE_BACKS)
    results_table.ensure()
    status_df = (
        completed_df.select("picking_id")
        .distinct()
        .join(results_table.read(), "picking_id", "left")
    )
    pending_dfs = [status_df.filter("written IS NULL OR failure = 'unsent'")]
    if results_table.folders:
        pending_dfs.append(status_df.filter("failure != 'unsent'"))
    for pending_df in pending_dfs:
        for chunk_df in iter_chunks(pending_df.select("picking_id"), policy.chunk_size):
            results_df = results_table.append(write_notes(chunk_df, transport, policy))
            if (
                fatal_row := results_df.filter("failure IN ('denied', 'unsent')")
                .orderBy("failure")
                .first()
            ):
                error_cls = (
                    PermissionError
                    if fatal_row.failure == "denied"
                    else WriteBackStopped
                )
                raise error_cls(fatal_row.error_msg)
    return results_table.read().drop("failure")


class _Writer:
    """A per-task ERP writer with reconnection, exponential backoff and a circuit breaker."""

    def __init__(self, transport: Transport, policy: WritePolicy) -> None:
        self._transport, self._policy = transport, policy
        self._connection: Connection | None = None
        self._failures_in_a_row = 0
        self._reason_to_stop: Exception | None = None

    def write(self, ids: list[int]) -> list[dict]:
        """Write the note and return a result per id, bisecting rejected batches to find bad ids."""
        error = self._reason_to_stop or self._call(ids)
        if isinstance(error, ErpRejectedError) and len(ids) > 1:
            middle = len(ids) // 2
            return self.write(ids[:middle]) + self.write(ids[middle:])
        failure = next(
            (
                name
                for error_cls, name in _FAILURE_TYPES.items()
                if isinstance(error, error_cls)
            ),
            None,
        )
        error_msg = error and (str(error) or type(error).__name__)
        result = {"written": error is None, "error_msg": error_msg, "failure": failure}
        return [{"picking_id": picking_id, **result} for picking_id in ids]

    def _call(self, ids: list[int]) -> Exception | None:
        for attempt in count(1):
            try:
                self._connection = self._connection or self._transport.login()
                self._connection(PICKING_MODEL, "write", ids, {"note": DONE_NOTE})
            except Exception as error:
                self._note_failure(error)
                is_final = (
                    isinstance(error, ErpRejectedError)
                    or attempt >= self._policy.attempts
                )
                if is_final or self._reason_to_stop:
                    return error
                time.sleep(self._policy.first_pause_seconds * 2 ** (attempt - 1))
            else:
                self._failures_in_a_row = 0
                return None

    def _note_failure(self, error: Exception) -> None:
        self._failures_in_a_row += 1
        if not isinstance(error, ErpRejectedError):
            self._connection = None
        if isinstance(error, PermissionError):
            self._reason_to_stop = error
        elif self._failures_in_a_row == self._policy.patience:
            message = f"Not sent after {self._failures_in_a_row} failed calls in a row: {error}"
            self._reason_to_stop = WriteBackStopped(message)
