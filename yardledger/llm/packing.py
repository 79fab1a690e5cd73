"""Pack documents into fixed-length token sequences for training.

Implements best-fit packing from Ding et al., "Fewer Truncations Improve Language Modeling" (2024):
only documents longer than a row are split, and segments are assigned longest first to the row with
the least free space that fits them. A segment tree indexed by free space finds that row.

Each task packs its own partition, one bounded pool at a time. A pool of thousands of documents
already leaves almost no padding, so no shuffle is needed and there is no risk of key skew.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yardledger.files import Location
from yardledger.llm.arrays import (
    binary_array,
    bounded_slices,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from yardledger.llm.bpe import Codec, Vocabulary
from yardledger.llm.columns import clean_utf8

PACKED_SCHEMA = (
    "sequence_id bigint, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>, dtype string"
)

# Low bits of a sequence id that hold the per-partition row index. The rest hold the partition id.
_ROW_BITS = 33
_ROWS_PER_BATCH = 512


class FreeSpaceTree:
    """Index of open rows by free space, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, space: int) -> None:
        self._rows[space].append(row)
        self._refresh(space)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        """Pop the best-fitting row and return it with its free space, or None if no row fits."""
        if self._largest[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < required_space)
        space = node - self._leaves
        row = self._rows[space].pop()
        self._refresh(space)
        return row, space

    def _refresh(self, space: int) -> None:
        node = self._leaves + space
        largest = space if self._rows[space] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            largest = max(largest, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each segment's zero-based row index. Ties in length are broken by input order."""
    free_space_tree = FreeSpaceTree(capacity)
    row_indices = np.empty(len(lengths), np.int64)
    n_rows = 0
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        row, space = free_space_tree.take_tightest(length) or (n_rows, capacity)
        n_rows = max(n_rows, row + 1)
        row_indices[segment] = row
        free_space_tree.add(row, space - length)
    return row_indices


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    sequence_length: int = 2048,
    pool_tokens: int = 16_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise the documents and return one row of ``PACKED_SCHEMA`` per packed sequence.

    ``input_ids`` and ``position_ids`` each hold ``sequence_length`` values of numpy type ``dtype``.
    The id ``vocabulary.size`` is both the end-of-document token and the padding token after the
    first ``n_tokens``. Positions reset to 0 at the start of each segment and of the padding.
    ``cu_seqlens`` holds cumulative segment lengths, starting at 0. ``doc_ids`` and ``doc_offsets``
    give each segment's source document and token offset, so documents can be reconstructed.

    NULL or empty text yields a segment with only the end-of-document token. Duplicate rows and NULL
    ids are preserved, other columns are ignored, and empty input produces empty output. Which
    documents share a row depends on the input partitioning; repartition first to mix sources.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1.")
    eos_token_id = vocabulary.size
    dtype = np.dtype("<u2" if max(eos_token_id, sequence_length) < 1 << 16 else "<u4")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _ROW_BITS
        for pool in _token_pools(batches, vocabulary, dtype, pool_tokens):
            for batch in _pack_pool(pool, dtype, sequence_length, eos_token_id):
                yield batch.add_column(
                    0, "sequence_id", pa.array(next_id + np.arange(len(batch)))
                )
                next_id += len(batch)

    texts = docs.select(
        col(doc_id).cast("bigint").alias("doc_id"), clean_utf8(text).alias("text")
    )
    return texts.mapInArrow(pack_partition, PACKED_SCHEMA)


def write_matrices(packed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``pack`` as numpy ``.npz`` shards and return their manifest.

    Each shard holds the ``input_ids`` and ``position_ids`` matrices, plus the concatenated
    ``cu_seqlens`` of all rows, indexed by ``row_offsets``. ``doc_ids``, ``doc_id_is_null`` and
    ``doc_offsets`` have one value per segment, in row order.

    Executors write the shards, so ``output_dir`` must be accessible to Arrow on every executor.
    Loaders read the shards listed in ``output_dir/manifest``, which Spark commits last and which
    excludes orphan files from failed tasks. An existing manifest is never overwritten.
    """
    spark = packed_df.sparkSession
    uri = Location(spark, output_dir).absolute()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            name = f"shard-{uuid.uuid4().hex}.npz"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{name}") as stream:
                stream.write(_to_npz(batch))
            n_tokens = batch["n_tokens"].sum().as_py()
            yield pa.record_batch(
                {"file": [name], "n_rows": [len(batch)], "n_tokens": [n_tokens]}
            )

    manifest = packed_df.mapInArrow(
        write_partition, "file string, n_rows bigint, n_tokens bigint"
    )
    manifest.write.parquet(f"{uri}/manifest")
    return spark.read.parquet(f"{uri}/manifest")


def read_matrices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read packed sequences from the shards in the ``write_matrices`` manifest in ``input_dir``."""
    uri = Location(spark, input_dir).absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with fs.open_input_stream(f"{root}/{name}") as stream:
                archive = stream.read()
            yield _from_npz(archive)

    manifest = spark.read.parquet(f"{uri}/manifest")
    # The manifest is tiny compared with its shards, so repartition to match the write parallelism.
    shard_files = manifest.select("file").repartition(len(manifest.inputFiles()))
    return shard_files.mapInArrow(read_partition, PACKED_SCHEMA)


def _to_npz(batch: pa.RecordBatch) -> memoryview:
    dtype = batch["dtype"][0].as_py()
    doc_ids = batch["doc_ids"].flatten()
    archive = io.BytesIO()
    np.savez(
        archive,
        sequence_ids=batch["sequence_id"].to_numpy(),
        input_ids=flat_bytes(batch["input_ids"])[0].view(dtype).reshape(len(batch), -1),
        position_ids=flat_bytes(batch["position_ids"])[0]
        .view(dtype)
        .reshape(len(batch), -1),
        cu_seqlens=batch["cu_seqlens"].flatten().to_numpy(),
        row_offsets=lengths_to_offsets(batch["cu_seqlens"].value_lengths().to_numpy()),
        doc_ids=doc_ids.fill_null(0).to_numpy(),
        doc_id_is_null=doc_ids.is_null().to_numpy(zero_copy_only=False),
        doc_offsets=batch["doc_offsets"].flatten().to_numpy(),
    )
    return archive.getbuffer()


def _from_npz(archive: bytes) -> pa.RecordBatch:
    shard = dict(np.load(io.BytesIO(archive)))
    ids = shard["input_ids"]
    positions = shard["position_ids"]
    row_offsets = shard["row_offsets"]
    row_starts = np.arange(len(row_offsets)) * ids.shape[1]
    # Each row has one more cu_seqlens entry than it has segments.
    bounds = row_offsets - np.arange(len(row_offsets))
    return pa.record_batch(
        {
            "sequence_id": shard["sequence_ids"],
            "n_tokens": shard["cu_seqlens"][row_offsets[1:] - 1],
            "input_ids": binary_array(ids.ravel(), row_starts).cast(pa.binary()),
            "position_ids": binary_array(positions.ravel(), row_starts).cast(
                pa.binary()
            ),
            "cu_seqlens": list_array(shard["cu_seqlens"], row_offsets),
            "doc_ids": list_array(
                pa.array(shard["doc_ids"], mask=shard["doc_id_is_null"]), bounds
            ),
            "doc_offsets": list_array(shard["doc_offsets"], bounds),
            "dtype": pa.repeat(ids.dtype.str, len(ids)),
        }
    )


def _token_pools(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    dtype: np.dtype,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield document ids and EOS-terminated tokens in pools of about ``pool_tokens`` tokens."""
    encoder = Codec(vocabulary).encoder()
    pool, n_tokens = [], 0
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            ids, offsets = encoder(batch["text"][row_slice])
            ids_with_eos = np.insert(ids.astype(dtype), offsets[1:], vocabulary.size)
            tokens = binary_array(ids_with_eos, offsets + np.arange(len(offsets)))
            pool.append(
                pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "tokens": tokens}
                )
            )
            n_tokens += len(ids_with_eos)
            if n_tokens >= pool_tokens:
                yield pa.concat_batches(pool)
                pool, n_tokens = [], 0
    if pool:
        yield pa.concat_batches(pool)


def _pack_pool(
    pool: pa.RecordBatch, dtype: np.dtype, seq_len: int, pad_token_id: int
) -> Iterator[pa.RecordBatch]:
    """Split a pool's documents into segments, bin-pack them, and yield batches of packed rows."""
    data, byte_offsets = flat_bytes(pool["tokens"])
    tokens = data.view(dtype)
    offsets = byte_offsets // dtype.itemsize
    segment_counts = -(-np.diff(offsets) // seq_len)
    doc_indices = np.repeat(np.arange(len(pool)), segment_counts)
    doc_offsets = concat_ranges(0, segment_counts) * seq_len
    starts = offsets[doc_indices] + doc_offsets
    lengths = np.minimum(offsets[doc_indices + 1] - starts, seq_len)

    rows = best_fit_decreasing(lengths, seq_len)
    sort_order = np.argsort(rows, kind="stable")
    row_offsets = lengths_to_offsets(np.bincount(rows))
    for batch_start in range(0, len(row_offsets) - 1, _ROWS_PER_BATCH):
        bounds = row_offsets[batch_start : batch_start + _ROWS_PER_BATCH + 1]
        segments = sort_order[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        packed_tokens = tokens[concat_ranges(starts[segments], lengths[segments])]
        yield pa.record_batch(
            {
                **_build_row_arrays(
                    packed_tokens, lengths[segments], bounds, seq_len, pad_token_id
                ),
                "doc_ids": list_array(
                    pool["doc_id"].take(doc_indices[segments]), bounds
                ),
                "doc_offsets": list_array(doc_offsets[segments], bounds),
                "dtype": pa.repeat(dtype.str, len(bounds) - 1),
            }
        )


def _build_row_arrays(
    tokens: np.ndarray,
    lengths: np.ndarray,
    bounds: np.ndarray,
    seq_len: int,
    pad_token_id: int,
) -> dict[str, pa.Array]:
    """Build padded matrices and segment bounds. ``bounds`` holds row offsets into ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    n_tokens = np.diff(offsets[bounds])
    input_ids = np.full((len(n_tokens), seq_len), pad_token_id, tokens.dtype)
    input_ids[np.arange(seq_len) < n_tokens[:, None]] = tokens
    positions = concat_ranges(
        0, np.insert(lengths, bounds[1:], seq_len - n_tokens)
    ).astype(tokens.dtype)
    n_bounds = np.diff(bounds) + 1
    cu_seqlens = offsets[concat_ranges(bounds[:-1], n_bounds)] - np.repeat(
        offsets[bounds[:-1]], n_bounds
    )
    row_starts = np.arange(len(bounds)) * seq_len
    return {
        "n_tokens": pa.array(n_tokens, pa.int32()),
        "input_ids": binary_array(input_ids.ravel(), row_starts).cast(pa.binary()),
        "position_ids": binary_array(positions, row_starts).cast(pa.binary()),
        "cu_seqlens": list_array(
            cu_seqlens.astype(np.int32), lengths_to_offsets(n_bounds)
        ),
    }
