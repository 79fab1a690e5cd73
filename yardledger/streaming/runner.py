"""Helpers for starting streaming queries that write micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yardledger.runtime import cached, is_local, session_settings
from yardledger.schemas import TableSpec
from yardledger.sinks.warehouse import MicroBatch, Warehouse

BatchHandler = Callable[[DataFrame, MicroBatch], object]

# State never expires without a watermark, so store it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The default checkpoint file manager spawns several processes per file rename on a local disk.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each non-empty micro-batch, every ``interval`` or until caught up.

    On restart, Spark replays the unfinished batch. For exactly-once writes, the handler must pass
    the :class:`MicroBatch` to each table that it appends to.
    """
    # The first batch can begin before start() has returned the query.
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, which handlers need for skewed joins.
        aqe_settings = {"spark.sql.adaptive.enabled": "true"}
        # Caching also commits all state, even if every table then skips a replayed batch.
        with session_settings(batch_df.sparkSession, aqe_settings), cached(
            batch_df
        ) as row_count:
            if row_count:
                handler(batch_df, MicroBatch(name, query_id.result(), batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with session_settings(
        stream_df.sparkSession, _state_defaults(stream_df.sparkSession)
    ):
        query = writer.start(checkpointLocation=warehouse.checkpoint(name))
    query_id.set_result(query.id)
    return query


def start_table_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    interval: str | None = None,
) -> StreamingQuery:
    """Write ``stream_df`` to one table. Upsert tables receive the updated rows of an aggregate."""
    warehouse.ensure(spec)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        warehouse.table(spec).append(batch_df, batch)

    output_mode = "update" if spec.newest_by else "append"
    output_df = stream_df.selectExpr(*spec.columns)
    return start_stream(
        output_df, warehouse, spec.name, process_batch, interval, output_mode
    )


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state settings. Local mode uses one state store per core."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults |= _LOCAL_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
