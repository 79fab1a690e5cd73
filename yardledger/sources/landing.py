"""Read from a landing folder, where each input is a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from yardledger.files import Location
from yardledger.models import Model
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    EXTRACT_DDL,
    INVENTORY_STOCK,
    NOTICE_REQUESTS,
    SALE_ORDER,
    SALE_ORDER_LINE,
    TableSpec,
)

# Landing file names for exports of the synced tables.
_EXPORT_NAMES = {
    SALE_ORDER: "stored_orders",
    SALE_ORDER_LINE: "stored_order_lines",
    INVENTORY_STOCK: "stored_stock",
}

_REQUEST_TABLES = (ARRIVAL_REQUESTS, NOTICE_REQUESTS)

# Minimum compressed JSON size that justifies a parsing task, and typical maximum row group size.
_MIN_TASK_BYTES = 128 * 1024
_ROW_GROUP_BYTES = 128 * 1024**2

# Maximum input bytes per micro-batch; a larger file is still read in full.
_BATCH_BYTES = 64 * 1024**3


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a backlog in bounded batches, regardless of file age.

    By default Spark silently skips a file that is a week older than the newest one, such as one
    restored from a backup.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=_BATCH_BYTES, maxFileAge="36500d"
    )


def parquet_stream(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Stream a Parquet file or folder, reading each file once. The path need not exist yet."""
    # Streaming a single file requires a glob pattern; this one also matches a folder.
    folder, separator, name = path.rstrip("/").rpartition("/")
    return (
        file_stream_reader(spark).schema(ddl).parquet(f"{folder}{separator}{{{name}}}")
    )


@dataclass(frozen=True)
class Landing:
    """Reads a landing folder with explicit schemas, in batch or streaming mode.

    Attributes:
        spread_streams: Repartition each micro-batch of JSON strings across all cores before
            parsing. Useful when a batch contains only one or two files.
    """

    spark: SparkSession
    folder: str
    spread_streams: bool = False

    def path(self, source: TableSpec | Model) -> str:
        """Return the landing path of a table or model extract."""
        name = source.extract if isinstance(source, Model) else source.name
        return f"{self.folder}/{_EXPORT_NAMES.get(source, name)}.parquet"

    def extract(self, model: Model) -> DataFrame:
        """Read the raw JSON lines of an ERP model from the landing folder."""
        return self._json_table(self.path(model), EXTRACT_DDL, "seq")

    def table(self, spec: TableSpec) -> DataFrame:
        """Read an event table or a table export from the landing folder."""
        if spec in _REQUEST_TABLES:
            return self._json_table(self.path(spec), spec.ddl, "event_id")
        return (
            self.spark.read.schema(spec.ddl)
            .parquet(self.path(spec))
            .selectExpr(*spec.columns)
        )

    def stream(self, source: TableSpec | Model) -> DataFrame:
        """Stream a table or extract, reading each file once."""
        is_extract = isinstance(source, Model)
        ddl = EXTRACT_DDL if is_extract else source.ddl
        df = parquet_stream(self.spark, self.path(source), ddl)
        has_json = is_extract or source in _REQUEST_TABLES
        return df.repartition(df.columns[0]) if has_json and self.spread_streams else df

    def _json_table(self, path: str, ddl: str, unique_column: str) -> DataFrame:
        """Read JSON strings, repartitioning if there may be too few row groups to use all cores.

        Inputs with at least one file or one full row group per core are never shuffled.
        """
        df = self.spark.read.schema(ddl).parquet(path)
        num_cores = self.spark.sparkContext.defaultParallelism
        location = Location(self.spark, path)
        num_files = location.entry_count()
        if (
            num_files >= num_cores
            or (size_bytes := location.size()) >= num_cores * _ROW_GROUP_BYTES
        ):
            return df
        num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
        return (
            df.repartition(num_partitions, unique_column)
            if num_partitions > num_files
            else df
        )
