"""Deliver messages from an outbox table to an endpoint.

Messages are persisted before sending and results are committed after each chunk, so a restarted
job resends only the unfinished chunk. This gives at-least-once delivery, which is safe for an
idempotent endpoint that only sets a note.
"""

from __future__ import annotations

import http.client
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yardledger.operators.ranking import latest_per_key
from yardledger.runtime import iter_chunks
from yardledger.schemas import TableSpec
from yardledger.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Endpoint:
    """A message destination and its delivery settings.

    Attributes:
        send: Posts one JSON payload and returns the HTTP status code, or raises.
        connections: The maximum number of concurrent sending tasks. Defaults to one per core.
        chunk_size: The maximum number of messages sent before their results are committed.
    """

    send: Callable[[str], int]
    connections: int | None = None
    chunk_size: int = 100_000


@dataclass(frozen=True)
class HttpSender:
    """A ``send`` callable for :class:`Endpoint` that posts to a URL over one connection per task."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, payload: str) -> int:
        was_open = self._connection.sock is not None
        try:
            return self._post(payload)
        except ConnectionError:
            if not was_open:
                raise
        # Retry once: the failure came from a stale keep-alive connection, not from this message.
        return self._post(payload)

    @cached_property
    def _connection(self) -> http.client.HTTPConnection:
        parsed_url = urlsplit(self.url)
        is_https = parsed_url.scheme == "https"
        connection_cls = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        return connection_cls(parsed_url.netloc, timeout=self.timeout_seconds)

    def _post(self, payload: str) -> int:
        parsed_url = urlsplit(self.url)
        target = urlunsplit(("", "", parsed_url.path or "/", parsed_url.query, ""))
        headers = {"Content-Type": "application/json", **self.headers}
        try:
            self._connection.request("POST", target, payload.encode(), headers)
            response = self._connection.getresponse()
            response.read()
        except Exception:
            self._connection.close()
            raise
        return response.status


def attempts_table(outbox: TableSpec) -> TableSpec:
    """Return the table spec for an outbox's delivery log. Attempts are numbered from 1."""
    ddl = f"{outbox.ddl}, attempt int, delivered boolean, error_msg string"
    return TableSpec(f"{outbox.name}_attempts", ddl, (*outbox.key, "attempt"))


def drain_outbox(
    warehouse: Warehouse,
    outbox: TableSpec,
    endpoint: Endpoint,
    max_attempts: int = 1,
    subset_df: DataFrame | None = None,
) -> DataFrame:
    """Send each undelivered message once if it has fewer than ``max_attempts`` logged attempts.

    Returns all logged attempts. Failures are recorded per message and do not abort the job.
    ``subset_df`` limits both delivery and the result to the given outbox rows, e.g. a micro-batch.
    """
    log = warehouse.table(attempts_table(outbox))
    log.ensure()

    def read_attempts() -> DataFrame:
        return (
            log.read()
            if subset_df is None
            else log.holding(subset_df.select(*outbox.key))
        )

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [
                _attempt(endpoint.send, payload)
                for payload in batch["payload"].to_pylist()
            ]
            error_array = pa.array(errors, pa.string())
            batch_with_status = batch.append_column("delivered", error_array.is_null())
            yield batch_with_status.append_column("error_msg", error_array)

    latest_df = get_latest_attempts(read_attempts(), outbox).select(
        *outbox.key, "attempt", "delivered"
    )
    pending_df = (
        (warehouse.read(outbox) if subset_df is None else subset_df)
        .join(latest_df, list(outbox.key), "left")
        .withColumn("attempt", expr("coalesce(attempt, 0) + 1"))
        .filter(f"delivered IS NOT TRUE AND attempt <= {max_attempts}")
    )
    num_partitions = (
        endpoint.connections or warehouse.spark.sparkContext.defaultParallelism
    )
    for chunk_df in iter_chunks(
        pending_df.select(*outbox.columns, "attempt"), endpoint.chunk_size
    ):
        log.append(
            chunk_df.repartition(num_partitions, *outbox.key).mapInArrow(
                send_partition, log.spec.ddl
            )
        )
    return read_attempts()


def get_latest_attempts(attempts_df: DataFrame, outbox: TableSpec) -> DataFrame:
    """Return the latest attempt for each message, which holds its current delivery status."""
    return latest_per_key(attempts_df, outbox.key, "attempt")


def _attempt(send: Callable[[str], int], payload: str) -> str | None:
    """Send one payload and return an error message, or None on success."""
    try:
        status = send(payload)
    except Exception as error:
        return str(error) or type(error).__name__
    return None if 200 <= status < 300 else f"endpoint answered {status}"
