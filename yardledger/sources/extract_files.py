"""Incrementally ingest JSON Lines files into a raw table, loading each file exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from yardledger.models import ANY_MODEL, Model
from yardledger.operators.joins import lookup_join
from yardledger.operators.running import prior_sum, with_prior_aggregates
from yardledger.schemas import TableSpec
from yardledger.sinks.warehouse import MicroBatch, Warehouse
from yardledger.sources.landing import file_stream_reader
from yardledger.streaming.runner import start_stream
from yardledger.sync.quarantine import get_quarantine_table, get_rejected_rows
from yardledger.sync.records import decode

# All ingested lines, including malformed ones, which have a NULL source_id.
RAW_LINES = TableSpec(
    "raw_lines",
    "model string, seq bigint, source_id bigint, write_date string, raw string, file string",
    key=("seq",),
)
RAW_LINES_QUARANTINE = get_quarantine_table(RAW_LINES.name)

_SPLIT_COLUMNS = ["landed_at", "file", "split_start"]


@dataclass(frozen=True)
class ExtractFiles:
    """An extract source for any sync job, backed by the files ingested into a warehouse."""

    warehouse: Warehouse

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def load(self, folder: str, models: Sequence[Model]) -> None:
        """Ingest the files under ``folder/<model name>`` that have not been loaded yet.

        Lines are stored verbatim, and malformed ones are also quarantined. Files must be added
        atomically, by rename, and every call must use the same folder and models.
        """
        self.warehouse.ensure(RAW_LINES, RAW_LINES_QUARANTINE)
        lines_df = reduce(
            DataFrame.unionByName, (self._lines(folder, model) for model in models)
        )
        start_stream(
            lines_df, self.warehouse, "extract_files", self._store
        ).awaitTermination()

    def records(self) -> DataFrame:
        """Return the ingested records of all models, excluding malformed lines."""
        return self.warehouse.read(RAW_LINES).filter("source_id IS NOT NULL")

    def extract(self, model: Model) -> DataFrame:
        """Return the ingested lines of one model, using the extract schema."""
        lines_df = self.warehouse.read(RAW_LINES)
        return lines_df.filter(col("model") == model.name).select("seq", "raw")

    def _lines(self, folder: str, model: Model) -> DataFrame:
        lines_df = file_stream_reader(self.spark).text(f"{folder}/{model.name}")
        return lines_df.selectExpr(
            f"'{model.name}' AS model",
            "value AS raw",
            "_metadata.file_modification_time AS landed_at",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
        )

    def _store(self, lines_df: DataFrame, batch: MicroBatch) -> None:
        table = self.warehouse.table(RAW_LINES)
        sequenced_df = _with_landing_seq(lines_df, after=table.highest("seq"))
        stored_df = table.append(decode(sequenced_df, ANY_MODEL), batch)
        malformed_df = decode(
            stored_df.filter("source_id IS NULL").select("model", "seq", "raw"),
            ANY_MODEL,
        )
        self.warehouse.table(RAW_LINES_QUARANTINE).append(
            get_rejected_rows(malformed_df, col("model")), batch
        )


def _with_landing_seq(lines_df: DataFrame, after: int) -> DataFrame:
    """Add ``seq``, numbering lines by file modification time. Only per-split row counts are sorted.

    A task reads its splits in a deterministic order, so each line keeps its position on retry.
    """
    indexed_df = lines_df.withColumn("place", monotonically_increasing_id())
    splits_df = indexed_df.groupBy(*_SPLIT_COLUMNS).agg(
        expr("count(*) AS size"), expr("min(place) AS first")
    )
    offsets_df = with_prior_aggregates(
        splits_df, [], _SPLIT_COLUMNS, lines_before=prior_sum("size")
    )
    seq = expr(f"{after + 1} + lines_before + place - first")
    return lookup_join(indexed_df, offsets_df, _SPLIT_COLUMNS).withColumn("seq", seq)
