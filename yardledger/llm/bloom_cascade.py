"""A Bloom filter cascade for exact set membership within a known universe of keys.

Based on Larisch et al., "CRLite" (2017), and needs only a few bits per member. The first filter
stores the members, the second the first filter's false positives from the universe, the third the
members that match the second, and so on until no false positives remain. A key in the universe is a
member if and only if it matches an odd number of consecutive levels, starting from the first.
Results for keys outside the universe may be wrong.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or
from xxhash import xxh3_64_intdigest

from yardledger.llm.arrays import splitmix64
from yardledger.runtime import materialize

# Caps each level's false positive rate at 2 ** -_MIN_PROBES to keep the cascade shallow.
_MIN_PROBES = 6


class CascadeTooLargeError(ValueError):
    """Raised when the filters would exceed the size limit for sending them to every task."""


@dataclass(frozen=True)
class _BloomFilter:
    """One level of the cascade. Levels hash independently, so no two keys collide on all levels."""

    seed: int
    probes: int
    size: int
    words: np.ndarray | None = None

    def locate(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' 64-bit word indices and bit masks for each probe."""
        hashes = np.array(
            [xxh3_64_intdigest(key, self.seed) for key in _as_bytes(keys)], np.uint64
        )
        for probe in range(self.probes):
            hashes = splitmix64(hashes + probe)
            yield (hashes >> 6) % self.size, np.uint64(1) << (hashes & 63)

    def passes(self, keys: pa.Array) -> np.ndarray:
        return np.all(
            [self.words[indices] & masks for indices, masks in self.locate(keys)],
            axis=0,
        )


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade. An empty set has no levels."""

    levels: tuple[_BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean membership mask for ``keys``, which must belong to the universe."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passes(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def build_cascade(
    member_keys: DataFrame, universe: DataFrame, universe_size: int, max_bytes: int
) -> Cascade:
    """Build the cascade from two DataFrames with a non-null string column ``key``.

    The universe is scanned once and may contain duplicates; ``universe_size`` can be an estimate.
    Only keys that match the first level are shuffled, after map-side deduplication.
    """
    members = materialize(member_keys.select("key").distinct())
    non_members = universe.select("key")
    non_member_count = universe_size
    levels: list[_BloomFilter] = []
    while member_count := members.count():
        probes = max(_MIN_PROBES, (non_member_count // member_count).bit_length())
        level = _BloomFilter(
            len(levels), probes, math.ceil(member_count * probes / math.log(2) / 64)
        )
        if 8 * sum(bloom.size for bloom in (*levels, level)) > max_bytes:
            raise CascadeTooLargeError(
                f"The cascade needs more than {max_bytes} bytes."
            )
        levels.append(_populate_filter(level, members))
        false_positives = non_members.filter(_might_contain(levels[-1]))
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                members, "key", "left_anti"
            )
        members, non_members, non_member_count = (
            materialize(false_positives),
            members,
            member_count,
        )
    return Cascade(tuple(levels))


def _populate_filter(level: _BloomFilter, members: DataFrame) -> _BloomFilter:
    """Return a copy of the filter with the members' bits set. Collects at most one row per word."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, masks in level.locate(batch["key"]):
                yield pa.record_batch(
                    {"word": indices.view(np.int64), "bits": masks.view(np.int64)}
                )

    word_masks = members.mapInArrow(hash_partition, "word bigint, bits bigint")
    merged = word_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(level.size, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return replace(level, words=words.view(np.uint64))


def _might_contain(level: _BloomFilter) -> Column:
    @arrow_udf("boolean")
    def probe_filter(keys: pa.Array) -> pa.Array:
        return pa.array(level.passes(keys))

    return probe_filter("key")


def _as_bytes(keys: pa.Array) -> np.ndarray:
    return keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
