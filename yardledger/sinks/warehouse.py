"""Parquet tables with atomic, manifest-based commits.

Plain Parquet cannot be updated in place, and overwriting a folder deletes the old data before the
new data is durable. Each write therefore goes to a new folder and is committed by listing it in a
small versioned manifest. Uncommitted writes are invisible to readers, and no data is deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from yardledger.files import Location
from yardledger.operators.joins import lookup_join
from yardledger.operators.ranking import latest_per_key, with_row_number
from yardledger.schemas import TableSpec

# Number of appended folders compacted into one, to limit small files from long-running streams.
FOLDERS_PER_MERGE = 16


class TableError(RuntimeError):
    """A table is missing, has a mismatched schema, or was modified concurrently."""


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch of a named stream, making appends idempotent on replay.

    ``query_id`` is stable for the lifetime of the stream's checkpoint.
    """

    stream: str
    query_id: str
    id: int


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but is invisible to readers until :meth:`Table.commit`."""

    folder: str
    rows: DataFrame


@dataclass(frozen=True)
class _Manifest:
    types: dict[str, str]
    folders: list[str] = field(default_factory=list)
    appends: int = 0
    # Stream name -> (query id, batch id, folder) of its last committed batch.
    last_batches: dict[str, tuple[str, int, str]] = field(default_factory=dict)
    # Part name -> folder.
    parts: dict[str, str] = field(default_factory=dict)


class Table:
    """A snapshot of a table taken when it is opened, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self.version = self._newest_version()
        self._manifest = _Manifest(spec.types)
        if self.exists:
            self._manifest = _Manifest(
                **json.loads(self._manifest_file(self.version).read_text())
            )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def folders(self) -> list[str]:
        """The Parquet folders in this snapshot; retention jobs must not delete these."""
        return [self._address(folder) for folder in self._manifest.folders]

    def ensure(self, initial_data_path: str | None = None) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        ``initial_data_path`` points to existing Parquet data, which is read in place, never modified.
        """
        if self.exists:
            return False
        folders = (
            [Location(self.spark, initial_data_path).absolute()]
            if initial_data_path
            else []
        )
        self._publish(folders=folders)
        return True

    def read(
        self,
        *,
        keys: DataFrame | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``narrow`` and semi-joined with ``keys``.

        Both filters run before deduplication, so only matching rows are shuffled. A filter that
        matches a row must therefore also match all later versions of that row.
        """
        if not self.exists:
            raise TableError(f"Table {self.spec.name} does not exist at {self.path}.")
        df = self._scan(self._manifest.folders)
        if narrow:
            df = narrow(df)
        if keys is not None:
            df = lookup_join(df, keys.distinct(), keys.columns, "left_semi")
        if self.spec.newest_by and len(self._manifest.folders) > 1:
            is_full_scan = keys is None and narrow is None
            df = self._without_superseded(df) if is_full_scan else self._newest(df)
        if "_deleted" in self._manifest.types:
            df = df.filter("NOT _deleted")
        output_columns = [
            name for name in self._manifest.types if bookkeeping or name[0] != "_"
        ]
        return df.selectExpr(*output_columns)

    def highest(self, column: str) -> int:
        """Return the maximum of a column that increases across appends, or 0 for an empty table."""
        folders = self._manifest.folders
        for subset in filter(None, (folders[-1:], folders[:-1])):
            if (
                value := self._scan(subset).selectExpr(f"max({column})").first()[0]
            ) is not None:
                return value
        return 0

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StagedWrite:
        """Cast ``df`` to the table schema and write it to a new, uncommitted folder."""
        if self._manifest.types != self.spec.types:
            raise TableError(
                f"Table {self.spec.name} has other columns than this job writes."
            )
        exprs = {name: name for name in self.spec.types} | {
            "_version": self.version + 1
        }
        exprs |= {name: "NULL" for name in self.spec.nullable if name not in df.columns}
        columns = [
            f"CAST({exprs[n]} AS {dtype}) AS {n}"
            for n, dtype in self.spec.types.items()
        ]
        folder = f"data/{self.version + 1:010d}-{uuid.uuid4().hex}"
        writer = df.selectExpr(*columns).write
        writer.parquet(self._address(folder), partitionBy=list(partition_by) or None)
        return StagedWrite(folder, self._scan([folder]))

    def commit(self, staged: StagedWrite) -> None:
        """Commit the staged rows as a full overwrite of the table."""
        self._publish(folders=[staged.folder], appends=0, parts={})

    def commit_added(
        self, staged: StagedWrite, batch: MicroBatch | None = None
    ) -> None:
        """Commit the staged rows as an append; see :meth:`append`."""
        last_batches = dict(self._manifest.last_batches)
        if batch:
            last_batches[batch.stream] = (batch.query_id, batch.id, staged.folder)
        appends = self._manifest.appends + 1
        folders = self._merge_small([*self._manifest.folders, staged.folder], appends)
        self._publish(folders=folders, appends=appends, last_batches=last_batches)

    def commit_part(self, staged: StagedWrite, name: str) -> None:
        """Commit the staged rows as a named part, overwriting any existing part with that name."""
        previous_folder = self._manifest.parts.get(name)
        other_folders = [
            folder for folder in self._manifest.folders if folder != previous_folder
        ]
        parts = self._manifest.parts | {name: staged.folder}
        self._publish(folders=[*other_folders, staged.folder], parts=parts)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self.commit(self.stage(df, partition_by))
        return self.read()

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        """Append ``df`` and return the rows as stored.

        For a table with ``newest_by`` this is an upsert, and keys in ``df`` must be unique.
        Replaying a ``batch`` writes nothing and returns the originally committed rows, so
        downstream results stay consistent with the first run.
        """
        if batch and batch.stream in self._manifest.last_batches:
            query_id, last_id, last_folder = self._manifest.last_batches[batch.stream]
            if batch.query_id != query_id or batch.id < last_id:
                raise TableError(
                    f"The checkpoint of {batch.stream} is behind {self.spec.name}."
                )
            if batch.id == last_id:
                return self._scan([last_folder])
        staged = self.stage(df)
        self.commit_added(staged, batch)
        return staged.rows

    def append_numbered(
        self, df: DataFrame, order: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        """Append to a log table, continuing its ``id`` sequence in ascending ``order``, if given."""
        self.append(with_row_number(df, order, "id", after=self.highest("id")), batch)

    def compact(self) -> None:
        """Rewrite the table into a single folder so that upserts need not be merged on read."""
        self.replace(self.read(bookkeeping=True))

    def written_rows(self) -> int:
        """Count the physical rows in the table's folders, including superseded versions."""
        return self._scan(self._manifest.folders).count()

    def absent(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not yet in the table; see :meth:`holding`."""
        if not self._manifest.folders:
            return df
        return df.join(self.holding(df.select(*key)), list(key), "left_anti")

    def holding(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, including metadata columns.

        The first key column must be an integer. If it increases over time, the scan skips older files.
        """
        min_key_filter = (
            col(keys.columns[0]) >= keys.agg(F.min(keys.columns[0])).first()[0]
        )
        return self.read(
            keys=keys, narrow=lambda df: df.filter(min_key_filter), bookkeeping=True
        )

    def _merge_small(self, folders: list[str], appends: int) -> list[str]:
        """Run size-tiered compaction, so that each row is rewritten only log(appends) times."""
        while appends % FOLDERS_PER_MERGE == 0:
            merged = self.stage(self._newest(self._scan(folders[-FOLDERS_PER_MERGE:])))
            folders = [*folders[:-FOLDERS_PER_MERGE], merged.folder]
            appends //= FOLDERS_PER_MERGE
        return folders

    def _newest(self, df: DataFrame) -> DataFrame:
        spec = self.spec
        return latest_per_key(df, spec.key, spec.newest_by) if spec.newest_by else df

    def _without_superseded(self, df: DataFrame) -> DataFrame:
        """Deduplicate a full scan like ``_newest``, without a shuffle if the upserts are small."""
        key = self.spec.key
        version_col = self.spec.newest_by
        upserts_df = self._scan(self._manifest.folders[1:]).selectExpr(
            *(f"{name} AS _later_{name}" for name in (*key, version_col))
        )
        keys_match = " AND ".join(f"{name} <=> _later_{name}" for name in key)
        is_older = f"({version_col} < _later_{version_col} OR {version_col} IS NULL)"
        return df.join(upserts_df, expr(f"{keys_match} AND {is_older}"), "left_anti")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in self._manifest.types.items()
        )
        return self.spark.read.schema(ddl).parquet(*map(self._address, folders))

    def _address(self, folder: str) -> str:
        """Resolve a folder path. Managed folders are relative so the table can be moved or copied."""
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _newest_version(self) -> int:
        """Binary-search the contiguous versions; long-running streams leave too many to list."""

        def is_unused(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/manifests/{version:010d}.json")

    def _publish(self, **changes: object) -> None:
        manifest = replace(self._manifest, **changes)
        temp_file = Location(self.spark, f"{self.path}/draft-{uuid.uuid4().hex}.json")
        temp_file.create_text(json.dumps(asdict(manifest)))
        if not temp_file.rename_to(self._manifest_file(self.version + 1)):
            raise TableError(
                f"Another job changed {self.spec.name} meanwhile; run this one again."
            )
        self.version += 1
        self._manifest = manifest


@dataclass(frozen=True)
class Warehouse:
    """A root folder containing tables and the checkpoints of the streams that write to them."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> Table:
        """Open the latest snapshot of a table."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest snapshot of a table."""
        return self.table(spec).read()

    def ensure(self, *specs: TableSpec) -> list[str]:
        """Create any missing tables as empty tables and return the names of those created."""
        return [spec.name for spec in specs if self.table(spec).ensure()]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/_checkpoints/{stream_name}"
