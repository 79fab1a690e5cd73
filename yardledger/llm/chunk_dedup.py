"""Passage-level deduplication across documents using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts wherever the hash is the minimum
of some window of ``window`` bytes. Boundaries therefore depend only on nearby bytes: an insertion
does not affect distant boundaries, and copies of a passage are chunked identically at any position.
Unlike a bitmask test, this never leaves a long chunk by chance that could mask a short duplicate.

Only digests and row keys are shuffled to find duplicates. They are pre-aggregated within each task,
and the join allows a skewed digest to be split across tasks. Duplicates are then grouped by id and
text hash, so each list is bounded by the size of one text however many rows share an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from xxhash import xxh3_64_intdigest

from yardledger.llm.arrays import (
    binary_array,
    bounded_slices,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    splitmix64,
)
from yardledger.llm.columns import clean_utf8, temp_column_name, with_computed
from yardledger.operators.joins import lookup_join

# One random number per byte value. The hash shifts by one bit per byte, so it covers 16 bytes.
GEAR = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_RESULT_SCHEMA = (
    "kept_text string, shared_chars bigint, removed_chars bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)
_WITHIN_TEXTS_SCHEMA = (
    f"{_RESULT_SCHEMA}, self_shared_chars bigint, self_removed_chars bigint"
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 1) + GEAR[byte]`` at each byte by recursive doubling."""
    hashes = GEAR.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of about two thirds of ``window`` bytes.

    Boundaries favour word starts and never split a character. A boundary less than ``min_chunk``
    bytes after the previous candidate is dropped.
    """

    window: int = 64
    min_chunk: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.min_chunk <= self.window or self.window < 16:
            raise ValueError(
                "window must be at least 16, and min_chunk from 1 to window."
            )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all chunks and the offsets that group them by text."""
        data, offsets = flat_bytes(texts)
        # Pad with UTF-8 continuation bytes (never boundaries) so no window spans two texts.
        padding = b"\x80" * self.window
        padded = np.frombuffer(
            padding.join([b"", *_as_list(binary_array(data, offsets)), b""]), "u1"
        )
        candidates = self._lowest_of_a_window(padded)
        boundaries = candidates[np.diff(candidates, prepend=0) >= self.min_chunk]
        text_starts = offsets[:-1] + self.window * np.arange(1, len(offsets))
        boundaries -= self.window * np.searchsorted(text_starts, boundaries, "right")
        boundaries = np.sort(np.concatenate([boundaries, offsets]))
        boundaries = boundaries[run_starts(boundaries)]
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _lowest_of_a_window(self, data: np.ndarray) -> np.ndarray:
        is_continuation = (data & 0xC0) == 0x80
        ranks = np.roll(
            gear_hashes(data) >> 2 | (data > 0x20).astype(np.uint16) << 14, 1
        )
        ranks |= is_continuation.astype(np.uint16) << 15
        minima = np.pad(
            _sliding_extreme(np.minimum, ranks, self.window), self.window - 1
        )
        is_minimum = _sliding_extreme(np.maximum, minima, self.window) == ranks
        return np.flatnonzero(is_minimum & ~is_continuation)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    chunker: Chunker = Chunker(),
    min_passage: int = 100,
    within_texts: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    A passage is a run of duplicate chunks of at least ``min_passage`` bytes, so common phrases are
    kept. Duplicate text before its first chunk boundary or after its last is also kept. Adds or
    replaces ``kept_text``, ``removed_chars``, ``removed_spans`` (in code points, end exclusive)
    and ``shared_chars``, which also counts shared passages that first occur in this document.

    NULL text is treated as empty, and long text is never truncated. Rows with the same id form one
    document, and duplicates within a document are kept by default. Rows with a NULL id are excluded
    from matching and keep their text. All rows and their other columns are preserved, so empty
    input yields empty output.

    With ``within_texts``, passages that appear earlier in the same text are also removed, even for
    rows with a NULL id. This needs no extra shuffle. ``self_shared_chars`` and
    ``self_removed_chars`` report the resulting increase in ``shared_chars`` and ``removed_chars``.
    """
    id_col = col(doc_id).cast("bigint")
    text_col = clean_utf8(text)
    text_hash = F.hash(col(text))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                chunks, offsets = chunker.chunks(batch["text"][row_slice])
                keys = batch.select(["holder", "text_hash"])[row_slice].take(
                    parent_indices(offsets)
                )
                yield keys.append_column("digest", pa.array(_hash_chunks(chunks)))

    texts = docs.select(
        id_col.alias("holder"), text_hash.alias("text_hash"), text_col.alias("text")
    )
    digests = texts.dropna().mapInArrow(
        compute_digests, "holder bigint, text_hash int, digest bigint"
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("holder").alias("first"), F.max("holder").alias("last")
    )
    duplicates = lookup_join(
        digests, id_ranges.filter("first < last").drop("last"), "digest", "inner"
    )
    id_key = temp_column_name()
    text_key = temp_column_name()
    digests_col = temp_column_name()
    duplicates_by_text = duplicates.groupBy("holder", "text_hash").agg(
        struct(
            expr("collect_set(if(holder = first, digest, NULL)) AS owned"),
            expr("collect_set(if(holder > first, digest, NULL)) AS copied"),
        )
    )
    keyed = docs.withColumns({id_key: id_col, text_key: text_hash})
    joined = lookup_join(
        keyed,
        duplicates_by_text.toDF(id_key, text_key, digests_col),
        [id_key, text_key],
    )
    source = struct(
        clean_utf8(text).alias("text"), f"{digests_col}.owned", f"{digests_col}.copied"
    )

    def deduplicate_batch(rows: pa.StructArray) -> list:
        return _remove_passages(rows, chunker, min_passage, within_texts)

    schema = _WITHIN_TEXTS_SCHEMA if within_texts else _RESULT_SCHEMA
    return with_computed(joined, source, schema, lambda: deduplicate_batch).drop(
        id_key, text_key, digests_col
    )


def _remove_passages(
    rows: pa.StructArray, chunker: Chunker, min_passage: int, within_texts: bool
) -> list:
    chunks, offsets = chunker.chunks(rows.field("text"))
    row_indices = parent_indices(offsets)
    data, byte_offsets = flat_bytes(chunks)
    sizes = np.diff(byte_offsets)
    char_counts = pc.utf8_length(chunks.cast(pa.large_string())).to_numpy()
    digests = _hash_chunks(chunks)

    def match_digests(digest_lists: pa.Array) -> np.ndarray:
        """Flag chunks in their row's digest list, using digest + row index as a composite key."""
        keys = (
            digest_lists.flatten().to_numpy()
            + digest_lists.value_parent_indices().to_numpy()
        )
        return pc.is_in(digests + row_indices, pa.array(keys)).to_numpy(
            zero_copy_only=False
        )

    def in_passage(marked: np.ndarray) -> np.ndarray:
        run_ids = np.cumsum(run_starts(2 * row_indices + marked))
        return marked & (np.bincount(run_ids, sizes)[run_ids] >= min_passage)

    def count_chars_per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(char_counts * marked)[offsets])

    is_copy = match_digests(rows.field("copied"))
    is_original = match_digests(rows.field("owned"))
    shared = in_passage(is_copy | is_original)
    removed = in_passage(is_copy)
    within_text_masks = []
    if within_texts:
        _, first_indices, inverse, counts = np.unique_all(digests + row_indices)
        is_copy = is_copy | (first_indices[inverse] < np.arange(len(inverse)))
        is_original = is_original | (counts[inverse] > 1)
        all_shared = in_passage(is_copy | is_original)
        all_removed = in_passage(is_copy)
        within_text_masks = [all_shared & ~shared, all_removed & ~removed]
        shared, removed = all_shared, all_removed
    kept_text = binary_array(
        data[np.repeat(~removed, sizes)], lengths_to_offsets(sizes * ~removed)[offsets]
    )
    return [
        kept_text.cast(pa.large_string()),
        count_chars_per_text(shared),
        count_chars_per_text(removed),
        _marked_spans(removed, char_counts, offsets),
        *map(count_chars_per_text, within_text_masks),
    ]


def _marked_spans(
    marked: np.ndarray, char_counts: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the spans of consecutive marked chunks in each text, in code points."""
    row_indices = parent_indices(offsets)
    char_offsets = lengths_to_offsets(char_counts)
    bounds = np.append(
        np.flatnonzero(run_starts(2 * row_indices + marked)), len(marked)
    )
    starts = bounds[:-1][marked[bounds[:-1]]]
    ends = bounds[1:][marked[bounds[:-1]]]
    text_starts = char_offsets[offsets[row_indices[starts]]]
    spans = [char_offsets[starts] - text_starts, char_offsets[ends] - text_starts]
    return list_array(
        pa.StructArray.from_arrays(spans, ["start", "end"]),
        np.searchsorted(starts, offsets),
    )


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, _as_list(chunks)), np.uint64).view(
        np.int64
    )


def _as_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
