"""Spark session setup, shared scratch storage and job execution helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardledger.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One micro-batch can need more generated classes than the default of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("yardledger")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="yardledger-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it on exit."""
    folder = scratch_path(spark, label)
    try:
        yield folder
    finally:
        Location(spark, folder).remove()


def materialize_as_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read it back, enabling column pruning and pushdown."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def iter_chunks(rows: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Materialize ``rows`` once and yield chunks of at most ``chunk_size`` rows."""
    with scratch_folder(rows.sparkSession, "chunks") as folder:
        rows.hint("rebalance").write.option("maxRecordsPerFile", chunk_size).parquet(
            folder
        )
        read_parquet = rows.sparkSession.read.schema(rows.schema).parquet
        for file_uri in sorted(read_parquet(folder).inputFiles()):
            yield read_parquet(f"{folder}/{file_uri.rpartition('/')[2]}")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Cache ``rows``, yield the row count, and unpersist on exit.

    The cache is populated eagerly so that joins planned in the block have accurate size statistics.
    """
    rows.persist()
    try:
        yield rows.count()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return run_pipelined(spark, actions)


def run_pipelined(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Like :func:`run_concurrently`, but submit each action as soon as the iterable yields it."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small sequence of dicts, such as job metrics."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
