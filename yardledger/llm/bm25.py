"""A BM25 inverted index that uses block-max WAND to find all documents meeting a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). As in
Dimopoulos et al. (2013), all posting lists are split into blocks at the same document IDs. Blocks
that cannot reach the threshold are then pruned for many queries in one vectorised operation, and
the WAND cursors traverse only the few that remain.

Frequent terms have the longest posting lists and the lowest weights. As in MaxScore (Turtle and
Flood, 1995), each document's most frequent terms are treated as non-essential: an initial upper
bound assumes they match, so their lists are not scanned, only probed at the candidate blocks left
by rarer terms. The bounds never underestimate a score.
"""

from __future__ import annotations

from bisect import bisect_left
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

_BOUNDS_BATCH_SIZE = 1 << 19
# Tolerance so that floating-point error cannot drop a document scoring exactly the threshold.
_EPSILON = 1e-9
# Maximum total weight of a document's non-essential terms, as a fraction of the threshold.
_GRANTED_SHARE = 0.3


class CollectionStats(NamedTuple):
    """Collection statistics for BM25; ``holders`` is the document frequency of each term."""

    entry_count: int
    mean_length: float
    holders: np.ndarray


class _PostingBlocks:
    """Posting list blocks and their maximum weights, sorted by term and block ID."""

    def __init__(
        self, keys: np.ndarray, weights: np.ndarray, shape: tuple[int, int]
    ) -> None:
        """``keys`` holds each posting's flat index into a term-by-block matrix of ``shape``."""
        term_count, block_count = shape
        block_starts = np.flatnonzero(run_starts(keys))
        self.keys = keys[block_starts]
        self.numbers = self.keys % block_count
        self.maxima = np.maximum.reduceat(weights, block_starts)
        self.posting_offsets = np.append(block_starts, len(keys))
        self.term_offsets = np.searchsorted(
            self.keys, np.arange(term_count + 1) * block_count
        )


class Bm25Index:
    """A BM25 index where documents are non-empty sequences of term IDs and queries are term sets.

    Scores are normalised to [0, 1] by dividing by the document's score against its own terms, so
    one threshold works for both long and short documents. When indexing a shard of a collection,
    pass the global ``statistics`` to get the same scores as an index of the full collection.
    """

    def __init__(
        self,
        docs: Sequence[Sequence[int]],
        block_size: int = 4,
        k1: float = 1.2,
        b: float = 0.75,
        statistics: CollectionStats | None = None,
    ) -> None:
        lengths = np.array([len(doc) for doc in docs])
        term_doc_keys = np.concatenate(docs) * len(docs) + parent_indices(
            lengths_to_offsets(lengths)
        )
        postings, term_freqs = np.unique(term_doc_keys, return_counts=True)
        self.terms, self.entries = np.divmod(postings, len(docs))
        self._postings = postings
        self._entry_count = len(docs)
        local_stats = CollectionStats(
            len(docs), lengths.mean(), np.bincount(self.terms)
        )
        doc_count, mean_length, doc_freqs = statistics or local_stats
        idf = np.log1p((doc_count - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (1 - b + b * lengths / mean_length)
        weights = (
            idf[self.terms]
            * term_freqs
            * (k1 + 1)
            / (term_freqs + length_norm[self.entries])
        )
        self.weights = weights / np.bincount(self.entries, weights)[self.entries]

        self.block_size = block_size
        self.block_count = -(-len(docs) // block_size)
        self._blocks = self._cut(slice(None))
        self._first_bounds: dict[float, tuple[_PostingBlocks, np.ndarray]] = {}

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, doc_id, score)`` for every score at or above a positive threshold.

        ``offsets`` splits ``terms`` into queries, none of which may contain duplicate terms.
        """
        threshold -= _EPSILON
        for query_ids, block_ids in self._promising_blocks(terms, offsets, threshold):
            query_lengths = offsets[query_ids + 1] - offsets[query_ids]
            for batch in slice_by_budget(query_lengths, _BOUNDS_BATCH_SIZE):
                pair_ids = parent_indices(lengths_to_offsets(query_lengths[batch]))
                keys = (
                    terms[
                        concat_ranges(offsets[query_ids[batch]], query_lengths[batch])
                    ]
                    * self.block_count
                )
                keys += block_ids[batch][pair_ids]
                for pair_id, blocks in self._live_blocks(pair_ids, keys, threshold):
                    for doc_id, score in self._wand(blocks, threshold):
                        yield int(query_ids[batch][pair_id]), doc_id, score

    def scores(self, terms: np.ndarray, doc_ids: Sequence[int]) -> np.ndarray:
        """Score the given documents against one query without applying a threshold."""
        keys = np.add.outer(doc_ids, terms * self._entry_count)
        positions = np.searchsorted(self._postings[:-1], keys)
        return (self.weights[positions] * (self._postings[positions] == keys)).sum(
            axis=1
        )

    def _cut(self, postings: slice | np.ndarray) -> _PostingBlocks:
        keys = (
            self.terms[postings] * self.block_count
            + self.entries[postings] // self.block_size
        )
        return _PostingBlocks(
            keys, self.weights[postings], (self.terms[-1] + 1, self.block_count)
        )

    def _first_bound(self, threshold: float) -> tuple[_PostingBlocks, np.ndarray]:
        """Return the essential postings and the minimum score each block requires from them."""
        if threshold not in self._first_bounds:
            freq_order = np.lexsort(
                (-np.bincount(self.terms)[self.terms], self.entries)
            )
            # Each document's weights sum to 1, so subtracting its ID resets the cumulative sum.
            cum_weights = np.cumsum(self.weights[freq_order]) - self.entries[freq_order]
            is_nonessential = np.empty(len(cum_weights), bool)
            is_nonessential[freq_order] = cum_weights <= _GRANTED_SHARE * threshold
            assumed_scores = np.bincount(self.entries, self.weights * is_nonessential)
            block_max = np.maximum.reduceat(
                assumed_scores, np.arange(0, len(assumed_scores), self.block_size)
            )
            self._first_bounds[threshold] = (
                self._cut(~is_nonessential),
                threshold - block_max,
            )
        return self._first_bounds[threshold]

    def _promising_blocks(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query-block pairs whose initial upper bound reaches the threshold."""
        essential, min_scores = self._first_bound(threshold)
        first_blocks = essential.term_offsets[terms]
        block_counts = essential.term_offsets[terms + 1] - first_blocks
        block_offsets = lengths_to_offsets(block_counts)[offsets]
        for batch in slice_by_budget(
            np.diff(block_offsets) + self.block_count, _BOUNDS_BATCH_SIZE
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            blocks = concat_ranges(first_blocks[term_slice], block_counts[term_slice])
            pair_ids = (
                parent_indices(block_offsets[batch.start : batch.stop + 1])
                * self.block_count
            )
            pair_ids += essential.numbers[blocks]
            pair_count = (batch.stop - batch.start) * self.block_count
            bounds = np.bincount(
                pair_ids, essential.maxima[blocks], pair_count
            ).reshape(-1, self.block_count)
            rows, block_ids = np.divmod(
                np.flatnonzero(bounds >= min_scores), self.block_count
            )
            yield batch.start + rows, block_ids

    def _live_blocks(
        self, pair_ids: np.ndarray, keys: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Probe ``keys``; yield ``(pair_id, blocks)`` where summed maxima reach the threshold."""
        blocks = np.searchsorted(self._blocks.keys[:-1], keys)
        exists = self._blocks.keys[blocks] == keys
        is_live = (
            np.bincount(pair_ids, self._blocks.maxima[blocks] * exists) >= threshold
        )
        live_indices = np.flatnonzero(is_live[pair_ids] & exists)
        for group in np.split(
            live_indices, np.flatnonzero(run_starts(pair_ids[live_indices]))
        )[1:]:
            yield pair_ids[group[0]], blocks[group]

    def _wand(
        self, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND on the query terms' postings in one block, with block maxima as upper bounds."""
        doc_ids = memoryview(self.entries)
        weights = memoryview(self.weights)
        starts, ends = self._blocks.posting_offsets[np.stack([blocks, blocks + 1])]
        columns = (self.entries[starts], self._blocks.maxima[blocks], starts, ends)
        cursors = sorted(zip(*(column.tolist() for column in columns)))
        while (pivot := _find_pivot(cursors, threshold)) is not None:
            if cursors[0][0] == pivot:
                score = sum(
                    weights[pos] for doc_id, _, pos, _ in cursors if doc_id == pivot
                )
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            cursors = sorted(
                (doc_ids[next_pos], bound, next_pos, end)
                for _, bound, pos, end in cursors
                if (next_pos := bisect_left(doc_ids, pivot, pos, end)) < end
            )


def _find_pivot(
    cursors: list[tuple[int, float, int, int]], threshold: float
) -> int | None:
    """Return the first document ID whose cumulative upper bound reaches the threshold, or None."""
    cumulative_bound = 0.0
    for doc_id, bound, _, _ in cursors:
        cumulative_bound += bound
        if cumulative_bound >= threshold:
            return doc_id
    return None
