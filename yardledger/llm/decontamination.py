"""Benchmark decontamination: detect and remove documents that leak test items.

Items are indexed in parts of at most ``part_words`` words. Each document is split into passages of
twice that length with 50% overlap, so a leaked part is always fully contained in some passage. Each
passage is a BM25 query. Because BM25 ignores word order, candidates are then verified by matching
word n-grams from the item's question and answer against the passage and its context.

An excerpt that is short, contains only common words or spans a part boundary scores low but may
still be a leak. Each passage therefore also retrieves every item with enough nearby n-gram matches
to pass verification, regardless of its BM25 score.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    explode,
    expr,
    length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from yardledger.llm.arrays import (
    PhraseEncoder,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from yardledger.llm.bm25 import Bm25Index, CollectionStats
from yardledger.llm.columns import Compute, clean_utf8, temp_column_name, with_computed
from yardledger.llm.gram_index import NgramIndex, Passages
from yardledger.runtime import materialize

LEAKS_TYPE = (
    "array<struct<item_id: bigint, bm25: double, overlap: double, "
    "question_overlap: double, answer_overlap: double>>"
)

# In scripts written without spaces, treat each character as a word.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
_WORD = regex.compile(
    rf"[{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED_SCRIPTS}]]+",
    regex.V1,
)
_UNKNOWN_TERM_ID = -1


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection.

    An item is leaked if at least ``min_overlap`` of its n-grams occur around a passage. The same
    test applies separately to a question or answer of at least ``min_words_alone`` words, and a
    match of that many consecutive words also counts. BM25 retrieves an item when one of its parts
    reaches ``min_bm25`` of its self-match score; lower-scoring leaks are retrieved by n-grams.
    """

    part_words: int = 32
    min_bm25: float = 0.5
    gram_words: int = 3
    min_overlap: float = 0.5
    min_words_alone: int = 13


def split_question_answer(text: Column) -> list[Column]:
    """Split text into ``question`` and ``answer`` (the last sentence, if there are several)."""
    question = regexp_extract(text, r"(?s)^(.*[.?!])\s+\S", 1)
    return [
        when(question != "", question).otherwise(text).alias("question"),
        when(question != "", substr(text, length(question) + 1)).alias("answer"),
    ]


def flag_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    text: str = "text",
    into: str = "leaks",
    index_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Add or replace the column ``into`` with each document's leaked items, sorted by item id.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Matching ignores case, whitespace
    and punctuation. The index is sent to each task, so documents are never shuffled. Items are
    sized first and sharded if they exceed ``index_bytes``, with one pass per shard. Term weights
    are computed over all items, so the result does not depend on the number of shards.

    A NULL text, question or answer is treated as empty, and an empty field has NULL overlap. Items
    without words never match, duplicate items count once, and tied matches are all listed. Text is
    never truncated. All document rows are preserved, including duplicates and rows with a NULL id.
    Empty ``items`` yields no leaks, and empty ``docs`` yields no rows.
    """
    matches_col = temp_column_name()
    flagged = docs.withColumn(into, F.array().cast(LEAKS_TYPE))
    for shard_idx, shard in enumerate(
        _build_shards(items, rule.part_words, index_bytes)
    ):
        finder = _LeakFinder(shard, rule)
        input_df = materialize(flagged) if shard_idx else flagged
        with_matches = with_computed(
            input_df, clean_utf8(text), f"{matches_col} {LEAKS_TYPE}", finder.prepare
        )
        flagged = with_matches.withColumn(
            into, sort_array(concat(into, matches_col))
        ).drop(matches_col)
    return flagged


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``flag_leaks`` finds no leaks."""
    leaks_col = temp_column_name()
    flagged = flag_leaks(docs, items, rule, text=text, into=leaks_col)
    return flagged.filter(size(leaks_col) == 0).drop(leaks_col)


def tokenize_words(text: str) -> list[str]:
    """Split text into NFKC-normalised, case-folded words for matching."""
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


class _Shard(NamedTuple):
    """A shard of items with global statistics; ``holders`` counts the parts per shard word."""

    items: list[Row]
    part_count: int
    word_count: int
    holders: dict[str, int]


def _build_shards(
    items: DataFrame, part_words: int, index_bytes: int
) -> Iterator[_Shard]:
    """Deduplicate items and hash-partition them into shards of up to about ``index_bytes``."""
    distinct_items = items.select(
        col("item_id").cast("bigint"),
        clean_utf8("question").alias("question"),
        clean_utf8("answer").alias("answer"),
    ).distinct()
    item_stats = materialize(_with_part_counts(distinct_items, part_words))
    total_bytes, part_count, word_count = item_stats.selectExpr(
        "sum(octet_length(question) + octet_length(answer))",
        "sum(n_parts)",
        "sum(n_words)",
    ).first()
    if not word_count:
        return
    num_shards = -(-total_bytes // index_bytes)
    shard_key = xxhash64(*distinct_items.columns)
    sharded = item_stats.withColumn("shard", pmod(shard_key, num_shards))
    occurrences = sharded.select("shard", explode("held").alias("word"))
    word_stats = occurrences.groupBy("word").agg(
        expr("count(*) AS n"), expr("collect_set(shard) shards")
    )
    for shard in range(num_shards):
        shard_items = (
            sharded.filter(col("shard") == shard)
            .select(*distinct_items.columns)
            .orderBy(shard_key)
        )
        doc_freqs = word_stats.filter(array_contains("shards", shard)).select(
            "word", "n"
        )
        yield _Shard(
            shard_items.collect(), part_count, word_count, dict(doc_freqs.collect())
        )


def _with_part_counts(items: DataFrame, part_words: int) -> DataFrame:
    """Add ``n_parts``, ``n_words`` and ``held`` (each word once per part that contains it)."""

    def compute_item_stats(question: str, answer: str) -> tuple[int, int, list[str]]:
        words = tokenize_words(question) + tokenize_words(answer)
        parts = _split_into_parts(np.array(words, object), part_words)
        return (
            len(parts),
            len(words),
            [word for part in parts for word in dict.fromkeys(part)],
        )

    def compute_batch_stats(batch: pa.StructArray) -> list:
        return list(zip(*(compute_item_stats(**item) for item in batch.to_pylist())))

    schema = "n_parts bigint, n_words bigint, held array<string>"
    return with_computed(
        items, struct("question", "answer"), schema, lambda: compute_batch_stats
    )


def _split_into_parts(words: np.ndarray, part_words: int) -> list[np.ndarray]:
    """Split words into the fewest near-equal parts of at most ``part_words`` words."""
    return np.array_split(words, -(-len(words) // part_words)) if len(words) else []


class _LeakFinder:
    """Indexes one shard of items, and retrieves and verifies leak candidates within a task."""

    def __init__(self, shard: _Shard, rule: LeakRule) -> None:
        self._rule = rule
        self._terms: dict[str, int] = {}
        self._items = [
            (item_id, self._learn(question), self._learn(answer))
            for item_id, question, answer in shard.items
        ]
        parts = [
            (item_idx, part)
            for item_idx, (_, question, answer) in enumerate(self._items)
            for part in _split_into_parts(
                np.array(question + answer, np.int64), rule.part_words
            )
        ]
        # Parts of similar length have similar weights, so sorting keeps block-max bounds tight.
        parts.sort(key=lambda entry: len(entry[1]))
        self._item_of_part = [item_idx for item_idx, _ in parts]
        self._parts_of_item: list[list[int]] = [[] for _ in self._items]
        for part_idx, item_idx in enumerate(self._item_of_part):
            self._parts_of_item[item_idx].append(part_idx)
        doc_freqs = np.array([shard.holders[word] for word in self._terms])
        global_stats = CollectionStats(
            shard.part_count, shard.word_count / shard.part_count, doc_freqs
        )
        self._index = (
            Bm25Index([part for _, part in parts], statistics=global_stats)
            if parts
            else None
        )
        self._gram_indexes = list(self._index_grams())

    def prepare(self) -> Compute:
        encoder = PhraseEncoder(self._code_phrases)
        return lambda texts: [self._leaks(*encoder(texts))]

    def _learn(self, text: str) -> array:
        return array(
            "i",
            [self._terms.setdefault(w, len(self._terms)) for w in tokenize_words(text)],
        )

    def _index_grams(self) -> Iterator[tuple[NgramIndex, tuple[int, ...]]]:
        """Yield an n-gram index and its entry-to-item mapping for each ``_verify`` criterion."""
        rule = self._rule
        item_entries, field_entries = [], []
        for item_idx, (_, question, answer) in enumerate(self._items):
            max_distance = len(question) + len(answer)
            item_entries.append((item_idx, question + answer, max_distance))
            eligible_fields = (
                field
                for field in (question, answer)
                if len(field) >= rule.min_words_alone
            )
            field_entries += [
                (item_idx, field, max_distance) for field in eligible_fields
            ]
        overlap_spec = (item_entries + field_entries, rule.gram_words, rule.min_overlap)
        exact_match_spec = (item_entries, rule.min_words_alone, 0.0)
        for entries, ngram_size, min_overlap in (overlap_spec, exact_match_spec):
            if eligible_entries := [
                entry for entry in entries if len(entry[1]) >= ngram_size
            ]:
                item_indices, sequences, max_distances = zip(*eligible_entries)
                yield NgramIndex(
                    sequences, max_distances, ngram_size, min_overlap
                ), item_indices

    def _code_phrases(self, phrases: list[str]) -> list[bytes]:
        return [
            array(
                "i",
                [
                    self._terms.get(word, _UNKNOWN_TERM_ID)
                    for word in tokenize_words(phrase)
                ],
            ).tobytes()
            for phrase in phrases
        ]

    def _leaks(self, terms: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
        """Return each text's leaked items, keeping the highest-overlap match per item."""
        best_matches: list[dict[int, tuple]] = [{} for _ in offsets[1:]]
        for doc_idx, start, item_idx, score in (
            self._retrieve(terms, offsets) if self._index else ()
        ):
            item_id, question, answer = self._items[item_idx]
            max_distance = len(question) + len(answer)
            end = min(
                start + 2 * self._rule.part_words + max_distance, offsets[doc_idx + 1]
            )
            context = terms[max(start - max_distance, offsets[doc_idx]) : end].tolist()
            if overlaps := self._verify(context, question, answer):
                leak = (item_id, score, *overlaps)
                previous = best_matches[doc_idx].get(item_idx, leak)
                best_matches[doc_idx][item_idx] = max(
                    previous, leak, key=lambda hit: (hit[2], hit[1])
                )
        return [list(leaks.values()) for leaks in best_matches]

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Query each passage and yield (document index, passage start, item index, score)."""
        stride = self._rule.part_words
        vocab_size = len(self._terms)
        passage_counts = np.maximum(-(-np.diff(offsets) // stride) - 1, 1)
        doc_indices = parent_indices(lengths_to_offsets(passage_counts))
        starts = offsets[doc_indices] + concat_ranges(0, passage_counts) * stride
        ends = np.minimum(starts + 2 * stride, offsets[doc_indices + 1])
        known_positions = np.flatnonzero(terms != _UNKNOWN_TERM_ID)
        known_starts = np.searchsorted(known_positions, starts)
        sizes = np.searchsorted(known_positions, ends) - known_starts
        passage_keys = np.arange(len(starts) + 1) * vocab_size
        term_keys = np.sort(
            np.repeat(passage_keys[:-1], sizes)
            + terms[known_positions][concat_ranges(known_starts, sizes)]
        )
        term_keys = term_keys[run_starts(term_keys)]
        query_terms = term_keys % vocab_size
        query_offsets = np.searchsorted(term_keys, passage_keys)
        scores: dict[tuple[int, int], float] = {}
        for passage_idx, part_idx, score in self._index.search(
            query_terms, query_offsets, self._rule.min_bm25
        ):
            pair = passage_idx, self._item_of_part[part_idx]
            scores[pair] = max(score, scores.get(pair, 0.0))
        passages = Passages(
            starts, ends, offsets[doc_indices], offsets[doc_indices + 1]
        )
        ngram_matches = {
            (passage_idx, item_indices[entry_idx])
            for index, item_indices in self._gram_indexes
            for passage_idx, entry_idx in index.search(terms, passages)
        }
        for passage_idx, item_idx in ngram_matches - scores.keys():
            query = query_terms[
                query_offsets[passage_idx] : query_offsets[passage_idx + 1]
            ]
            scores[passage_idx, item_idx] = self._index.scores(
                query, self._parts_of_item[item_idx]
            ).max()
        for (passage_idx, item_idx), score in sorted(scores.items()):
            yield doc_indices[passage_idx], starts[passage_idx], item_idx, min(
                score, 1.0
            )

    def _verify(
        self, context: list[int], question: array, answer: array
    ) -> list | None:
        """Return the item, question and answer overlaps if they indicate a leak, else None."""
        rule = self._rule
        sequences = (question + answer, question, answer)
        overlaps = [
            _ngram_overlap(sequence, context, rule.gram_words) for sequence in sequences
        ]
        eligible = (
            True,
            len(question) >= rule.min_words_alone,
            len(answer) >= rule.min_words_alone,
        )
        max_overlap = max(
            overlap or 0.0
            for overlap, is_eligible in zip(overlaps, eligible)
            if is_eligible
        )
        has_leaked = max_overlap >= rule.min_overlap or _ngram_overlap(
            sequences[0], context, rule.min_words_alone
        )
        return overlaps if has_leaked else None


def _ngram_overlap(target: array, context: list[int], ngram_size: int) -> float | None:
    """Return the fraction of ``target`` n-grams in ``context``; a short target is one n-gram."""
    if not target:
        return None
    shifts = range(min(ngram_size, len(target)))
    ngrams = set(zip(*(target[shift:] for shift in shifts)))
    return len(ngrams.intersection(zip(*(context[shift:] for shift in shifts)))) / len(
        ngrams
    )
