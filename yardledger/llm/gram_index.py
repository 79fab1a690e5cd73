"""An inverted index of word n-grams for finding entries that occur in or near a passage.

N-grams are compared by hash, and repeated n-grams in a text count once per occurrence. Both can
cause false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from yardledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    slice_by_budget,
)

_POSTINGS_AT_ONCE = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Prevents floating-point error from raising the required n-gram count by one.
_EPSILON = 1e-9


class Passages(NamedTuple):
    """Offsets of passages and their parent texts in a flat array, all in ascending order."""

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray


class NgramIndex:
    """Inverted index over entries, each a sequence of at least ``ngram_size`` term ids.

    An entry matches a passage if ``min_overlap`` of its distinct n-grams, and at least one, occur
    in the same text within the entry's maximum distance of the passage.
    """

    def __init__(
        self,
        entries: Sequence[Sequence[int]],
        max_distances: Sequence[int],
        ngram_size: int,
        min_overlap: float,
    ) -> None:
        lengths = np.array([len(entry) for entry in entries])
        counts = lengths - ngram_size + 1
        hashes = _hashes(np.concatenate(entries), ngram_size)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        ]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        entry_indices = parent_indices(lengths_to_offsets(counts))[order]
        is_new = run_starts(hashes) | run_starts(entry_indices)
        self._hashes = hashes[is_new]
        self._entries = entry_indices[is_new].astype(np.int32)
        self._needed = (
            np.ceil(min_overlap * np.bincount(self._entries) - _EPSILON)
            .clip(1)
            .astype(int)
        )
        self._reaches = np.array(max_distances)
        self._width = ngram_size
        # Prefilter on the leading hash bits to reject most n-grams without a binary search.
        prefix_bits = len(self._hashes).bit_length() + 2
        self._shift = np.uint64(64 - prefix_bits)
        self._is_used = np.zeros(1 << prefix_bits, bool)
        self._is_used[self._hashes >> self._shift] = True

    def search(
        self, terms: np.ndarray, passages: Passages
    ) -> Iterator[tuple[int, int]]:
        """Yield each matching (passage index, entry index) pair exactly once."""
        hashes = _hashes(terms, self._width)
        positions = np.flatnonzero(self._is_used[hashes >> self._shift])
        posting_starts = np.searchsorted(self._hashes[:-1], hashes[positions])
        exists = self._hashes[posting_starts] == hashes[positions]
        positions = positions[exists]
        posting_starts = posting_starts[exists]
        counts = (
            np.searchsorted(self._hashes, hashes[positions], "right") - posting_starts
        )
        hit_starts, hit_ends = lengths_to_offsets(counts)[
            np.searchsorted(positions, passages[:2])
        ]
        margin = self._reaches.max()
        for batch_slice in slice_by_budget(hit_ends - hit_starts, _POSTINGS_AT_ONCE):
            batch = Passages(*(column[batch_slice] for column in passages))
            window = slice(
                *positions.searchsorted(
                    [batch.starts[0] - margin, batch.ends[-1] + margin]
                )
            )
            entries = self._entries[
                concat_ranges(posting_starts[window], counts[window])
            ]
            for passage_idx, entry_idx in self._fits(
                entries, np.repeat(positions[window], counts[window]), batch
            ):
                yield batch_slice.start + passage_idx, entry_idx

    def _fits(
        self, entries: np.ndarray, positions: np.ndarray, passages: Passages
    ) -> Iterator[tuple[int, int]]:
        """Find spans with an entry's required hit count and match them to passages in range."""
        order = np.argsort(entries, kind="stable")
        entries = entries[order]
        positions = positions[order]
        last_hits = np.arange(len(entries)) + self._needed[entries] - 1
        first_hits = np.flatnonzero(
            last_hits < np.searchsorted(entries, entries, "right")
        )
        entries = entries[first_hits]
        starts = positions[first_hits]
        ends = positions[last_hits[first_hits]] + self._width
        max_distances = self._reaches[entries]
        lower_bounds = np.maximum(
            np.searchsorted(passages.ends, ends - max_distances),
            np.searchsorted(passages.text_ends, ends),
        )
        upper_bounds = np.minimum(
            np.searchsorted(passages.starts, starts + max_distances, "right"),
            np.searchsorted(passages.text_starts, starts, "right"),
        )
        # An entry's spans are sorted, so deduplicate by starting after the previous span's passages.
        lower_bounds = np.where(
            run_starts(entries),
            lower_bounds,
            np.maximum(lower_bounds, np.roll(upper_bounds, 1)),
        )
        sizes = np.maximum(upper_bounds - lower_bounds, 0)
        return zip(
            concat_ranges(lower_bounds, sizes).tolist(),
            np.repeat(entries, sizes).tolist(),
        )


def _hashes(terms: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each position."""
    term_ids = terms.astype(np.uint64)
    hashes = np.zeros(max(len(terms) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        hashes += term_ids[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
