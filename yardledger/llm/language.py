"""Language identification, with span-level labels for mixed-language text.

A word's candidate languages are first filtered by script, then scored with naive Bayes over hashed
character n-grams. Viterbi decoding assigns a language to each word, with a switch penalty so that
a name or a loanword does not start a new span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yardledger.llm.arrays import (
    SLICE_SIZE,
    bounded_slices,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from yardledger.llm.columns import clean_utf8, temp_column_name, with_computed
from yardledger.llm.scripts import SCRIPT_COUNT, WordSegmenter, Words

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Probability mass distributed uniformly across buckets to account for unseen n-grams.
_SMOOTHING = 0.01
# Minimum fraction of a language's letters in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.01
# Cap on one word's log-likelihood ratio against a language, since any word may be a loanword.
_MAX_WORD_EVIDENCE = 7.0

_RESULT_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "lang_spans": "array<struct<lang: string, start: bigint, end: bigint>>",
}


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities and scripts, by descending training text size."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    is_written_in: np.ndarray
    cutter: WordSegmenter


def fit(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    max_languages: int = 250,
) -> LanguageModel:
    """Train on the full text of every row with a language label, in one pass over the texts.

    N-grams are hashed into a fixed number of buckets, so the model takes 256 KB per language
    regardless of corpus size. Languages whose texts contain no letters are skipped, and an empty
    input produces a model with no languages.
    """
    train_df = labelled_df.select(
        col(lang).cast("string").alias("lang"), clean_utf8(text).alias("text")
    )
    labels = (
        train_df.select("lang").dropna().distinct().limit(max_languages + 1).collect()
    )
    languages = sorted(label.lang for label in labels)
    if len(languages) > max_languages:
        raise ValueError(f"{lang} has more than max_languages={max_languages} values.")
    segmenter = WordSegmenter()
    shape = (len(languages), _BUCKETS + SCRIPT_COUNT)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in bounded_slices(texts):
                    counts[languages.index(language.as_py())] += _count_features(
                        segmenter(texts[chunk])
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    partial_counts_df = train_df.dropna().mapInArrow(
        count_partition, "cell bigint, count double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    letter_totals = counts[:, _BUCKETS:].sum(axis=1)
    lang_indices = np.argsort(-letter_totals, kind="stable")[
        : np.count_nonzero(letter_totals)
    ]
    ngram_counts, script_counts = np.hsplit(counts[lang_indices], [_BUCKETS])
    probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages=tuple(languages[index] for index in lang_indices),
        gram_scores=np.log((1 - _SMOOTHING) * probs + _SMOOTHING / _BUCKETS).astype(
            np.float32
        ),
        is_written_in=script_counts
        >= _MIN_SCRIPT_SHARE * letter_totals[lang_indices, None],
        cutter=segmenter,
    )


def detect_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = 12.0,
    text: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``lang_spans``, using only the text column.

    Span offsets are in code points, end exclusive. ``lang_pred`` is the language covering the
    largest fraction of word characters, and ``score`` is that fraction, with each span weighted by
    its confidence. Ties resolve to the language with more training text. Text in scripts that no
    trained language uses resolves the same way, with score 0.

    NULL text and text without letters are labelled ``und`` with score 0, as is all text if the
    model has no languages. All rows are preserved, including duplicates, and an empty input gives
    an empty output. Long texts are not truncated. ``prefix`` is prepended to the three column names.
    """

    def predict_batch(texts: pa.Array) -> list:
        if not model.languages:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, [])]
        words = model.cutter(texts)
        scores = _score_word_forms(words, model).take(words.forms, axis=1)
        return _summarise(
            words, scores, viterbi(scores, words.text_offsets, switch_penalty), model
        )

    schema = ", ".join(
        f"{prefix}{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    # Each word has one score per language, so shrink the slices as the language count grows.
    slice_size = 8 * SLICE_SIZE // max(len(model.languages), 8)
    return with_computed(
        docs_df, clean_utf8(text), schema, lambda: predict_batch, slice_size
    )


def filter_by_language_score(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.3,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, and write it to ``lang``."""
    prefix = temp_column_name()
    predicted = col(f"{prefix}lang_pred")
    score = col(f"{prefix}score")
    scored_df = detect_languages(docs_df, model, text=text, prefix=prefix)
    filtered_df = scored_df.filter((predicted != UNDETERMINED) & (score >= min_score))
    return filtered_df.withColumn(lang, predicted).drop(
        *(prefix + name for name in _RESULT_FIELDS)
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the highest-scoring path for a batch of sequences, returning one state per step.

    ``scores`` has one row per state and one column per step; ``offsets`` marks sequence boundaries.
    Sequences are decoded together, longest first, so each time step is a contiguous array slice.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = lengths_to_offsets(active_counts)
    columns = offsets[longest_first[concat_ranges(0, active_counts)]] + parent_indices(
        bounds
    )
    steps = list(
        zip(bounds[:-2].tolist(), bounds[1:-1].tolist(), active_counts[1:].tolist())
    )

    trellis = scores.take(columns, axis=1)
    for prev_start, start, count in steps:
        previous = trellis[:, prev_start : prev_start + count]
        trellis[:, start : start + count] += np.maximum(
            previous - previous.max(axis=0), -penalty
        )
    states = trellis.argmax(axis=0)
    should_stay = trellis - trellis.max(axis=0) >= -penalty
    positions = np.arange(len(states))
    for prev_start, start, count in reversed(steps):
        next_states = states[start : start + count]
        previous = slice(prev_start, prev_start + count)
        np.copyto(
            states[previous],
            next_states,
            where=should_stay[next_states, positions[previous]],
        )
    path = np.empty_like(states)
    path[columns] = states
    return path


def _ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hash buckets and word form indices for each n. Forms are padded with spaces."""
    chars = np.insert(words.form_chars, np.repeat(words.form_offsets, 2)[1:-1], 0x20)
    forms = parent_indices(words.form_offsets + 2 * np.arange(len(words.form_offsets)))
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ chars[offset:]) * _HASH_MULTIPLIER
        in_same_form = forms[offset:] == forms[: len(hashes)]
        yield hashes[in_same_form] >> 32 - _BUCKET_BITS, forms[offset:][in_same_form]


def _count_features(words: Words) -> np.ndarray:
    """Return n-gram counts per bucket, concatenated with character counts per script."""
    freqs = np.bincount(words.forms, minlength=len(words.form_scripts))
    ngram_counts = sum(
        np.bincount(buckets, freqs[forms], _BUCKETS)
        for buckets, forms in _ngram_buckets(words)
    )
    script_counts = np.bincount(
        words.form_scripts, freqs * np.diff(words.form_offsets), SCRIPT_COUNT
    )
    return np.concatenate([ngram_counts, script_counts])


def _score_word_forms(words: Words, model: LanguageModel) -> np.ndarray:
    """Score each word form per language, using ``-inf`` for languages excluded by its script."""
    scores = np.zeros((len(model.languages), len(words.form_scripts)), np.float32)
    for buckets, forms in _ngram_buckets(words):
        for row, ngram_scores in zip(scores, model.gram_scores):
            row += np.bincount(forms, ngram_scores.take(buckets), len(row))
    is_candidate = model.is_written_in[:, words.form_scripts]
    excluded_scores = np.where(
        is_candidate.any(axis=0), np.float32("-inf"), np.float32(0)
    )
    # Average over n-gram lengths to avoid counting the same characters multiple times.
    scores = np.where(is_candidate, scores / _MAX_NGRAM_LENGTH, excluded_scores)
    relative_scores = np.maximum(scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE)
    return np.where(is_candidate, relative_scores, excluded_scores)


def _summarise(
    words: Words, scores: np.ndarray, path: np.ndarray, model: LanguageModel
) -> list:
    """Aggregate per-word predictions into ``lang_pred``, ``score`` and ``lang_spans``."""
    num_texts = len(words.text_offsets) - 1
    num_langs = len(model.languages)
    group_keys = parent_indices(words.text_offsets) * num_langs + path
    first_words = np.flatnonzero(run_starts(group_keys))
    last_words = np.append(first_words, len(group_keys))[1:] - 1
    span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=0))
    confidence = odds[path[first_words], np.arange(len(first_words))] / odds.sum(axis=0)

    word_lengths = words.ends - words.starts
    has_known_script = model.is_written_in.any(axis=0)[words.form_scripts][words.forms]
    weights = confidence * np.add.reduceat(word_lengths * has_known_script, first_words)
    votes = np.bincount(
        group_keys[first_words], weights, num_texts * num_langs
    ).reshape(num_texts, num_langs)
    char_counts = np.diff(lengths_to_offsets(word_lengths)[words.text_offsets])
    labels = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            labels.take(path[first_words]),
            words.starts[first_words],
            words.ends[last_words],
        ],
        ["lang", "start", "end"],
    )
    return [
        labels.take(np.where(char_counts > 0, votes.argmax(axis=1), num_langs)),
        np.minimum(votes.max(axis=1) / np.maximum(char_counts, 1), 1.0),
        list_array(spans, np.searchsorted(first_words, words.text_offsets)),
    ]
