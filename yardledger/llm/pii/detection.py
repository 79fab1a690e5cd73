"""Detect and redact PII spans.

Base format matches are always included. In addition, permissive patterns generate overlapping
candidates, which boosted trees score on format and context. Candidates are filtered by per-kind
thresholds tuned on held-out examples, and overlaps are resolved by keeping the highest score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, when, xxhash64

from yardledger.llm.columns import clean_utf8, temp_column_name, with_computed
from yardledger.llm.pii.boosting import BoostedTrees, fit_calibration, fit_trees
from yardledger.llm.pii.examples import generate_synthetic_examples
from yardledger.llm.pii.features import features
from yardledger.llm.pii.spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    find_candidate_lines,
)

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

Example = tuple[str, Sequence[Span]]

_SCORING_BATCH_SIZE = 8_192


@dataclass(frozen=True)
class SpanClassifier:
    """Boosted trees with a margin-to-probability calibration curve and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: Mapping[str, float]


def fit_classifier(
    labelled_df: DataFrame | None = None,
    *,
    sample_rows: int = 20_000,
    precision: float = 0.98,
) -> SpanClassifier:
    """Fit on synthetic examples, plus up to ``sample_rows`` rows of ``labelled_df`` if provided.

    Each labelled row holds a short ``text`` and all its ground-truth ``spans``. Every third example
    is held out to calibrate the scores and to select, for each kind, the lowest threshold of at
    least 0.5 that achieves the target ``precision``.
    """
    examples = [
        *generate_synthetic_examples(),
        *(() if labelled_df is None else _sample_examples(labelled_df, sample_rows)),
    ]
    _, samples, labels = _labelled_candidates(examples[1::3] + examples[2::3])
    trees = fit_trees(samples, labels)
    kinds, samples, labels = _labelled_candidates(examples[::3])
    margins = trees.margins(samples)
    calibration = fit_calibration(margins, labels)
    probs = np.interp(margins, *calibration)
    thresholds = {
        kind: _select_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in KINDS
    }
    return SpanClassifier(trees, calibration, thresholds)


@cache
def default_classifier() -> SpanClassifier:
    """Return a classifier trained only on synthetic data. It is corpus-independent, so cached."""
    return fit_classifier()


def detect_pii(
    docs: DataFrame, model: SpanClassifier, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``base_spans`` and ``pii_spans``, sorted by kind and then start offset.

    ``base_spans`` holds the base format matches; ``pii_spans`` also includes the selected
    candidates. Score ties between overlapping candidates are broken by kind, then position. NULL
    or empty text yields no spans, and long text is scanned in full. All rows, including duplicates,
    and all other columns are preserved. Empty input produces empty output. No shuffle is needed.
    """
    schema = f"base_spans {SPANS_TYPE}, pii_spans {SPANS_TYPE}"
    return with_computed(
        docs,
        clean_utf8(text),
        schema,
        lambda: lambda texts: _detect_spans(texts, model),
    )


def redact(docs: DataFrame, model: SpanClassifier, *, text: str = "text") -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. NULL text stays NULL, and
    all rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [
            list(map(_mask_spans, texts.to_pylist(), _detect_spans(texts, model)[1]))
        ]

    temp_col = temp_column_name()
    redacted_df = with_computed(
        docs, clean_utf8(text), f"{temp_col} string", lambda: redact_batch
    )
    return redacted_df.withColumn(
        text, when(col(text).isNotNull(), col(temp_col))
    ).drop(temp_col)


def _detect_spans(texts: pa.Array, model: SpanClassifier) -> list[list[list[Span]]]:
    """Return two per-text lists: base spans, and base spans plus selected candidates."""
    match_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    )
    lines = [
        (doc_idx, text, bounds)
        for doc_idx, text in zip(
            match_indices.to_pylist(), texts.take(match_indices).to_pylist()
        )
        for bounds in find_candidate_lines(text)
    ]
    base_spans, accepted = ([[] for _ in range(len(texts))] for _ in range(2))
    for doc_idx, text, bounds in lines:
        base_spans[doc_idx] += find_base_spans(text, *bounds)
    candidates = (
        (doc_idx, text, span)
        for doc_idx, text, bounds in lines
        for span in find_candidate_spans(text, *bounds)
    )
    for batch in batched(candidates, _SCORING_BATCH_SIZE):
        margins = model.trees.margins(
            np.array([features(text, span) for _, text, span in batch])
        )
        probs = np.interp(margins, *model.calibration)
        for (doc_idx, _, span), margin, prob in zip(batch, margins, probs):
            if prob >= model.thresholds[span.kind]:
                accepted[doc_idx].append((margin, span))
    pii_spans = (
        spans + list(_select_additional_spans(spans, scored))
        for spans, scored in zip(base_spans, accepted)
    )
    return [list(map(_sort_spans, base_spans)), list(map(_sort_spans, pii_spans))]


def _select_additional_spans(
    base_spans: list[Span], scored_spans: list[tuple[float, Span]]
) -> Iterator[Span]:
    """Greedily select non-overlapping candidates by score, omitting any that base spans cover."""
    max_end = max((span.end for _, span in scored_spans), default=0)
    base_mask, selected_mask = np.zeros((2, max_end), bool)
    for span in base_spans:
        base_mask[span.start : span.end] = True
    for _, span in sorted(scored_spans, reverse=True):
        span_slice = slice(span.start, span.end)
        if not selected_mask[span_slice].any():
            selected_mask[span_slice] = True
            if not base_mask[span_slice].all():
                yield span


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _sample_examples(labelled_df: DataFrame, sample_rows: int) -> list[Example]:
    df = labelled_df.select(
        clean_utf8("text").alias("text"), array_compact("spans").alias("spans")
    )
    sample = df.dropna().orderBy(xxhash64("text")).limit(sample_rows).collect()
    return [
        (text, [Span(s.kind, s.start, s.end) for s in spans]) for text, spans in sample
    ]


def _labelled_candidates(examples: Iterable[Example]) -> tuple[np.ndarray, ...]:
    """Return the candidates' kinds, features and labels. Only exact span matches are positive."""
    candidates = [
        (span.kind, features(text, span), span in true_spans)
        for text, true_spans in examples
        for span in find_candidate_spans(text, 0, len(text))
    ]
    return tuple(map(np.array, zip(*candidates)))


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in np.unique(np.maximum(probs, 0.5)):
        selected_labels = labels[probs >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0
