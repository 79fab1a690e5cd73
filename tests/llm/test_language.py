"""Tests for language identification."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.builders import make_df, sorted_rows
from tests.llm.corpus import SYLLABLES, make_documents, prose, with_conflicting_columns
from yardledger.llm import language, queries
from yardledger.llm.arrays import lengths_to_offsets


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(2000, 1, lang), lang) for lang in SYLLABLES] + [
        (prose(2000, 2), "north")
    ]
    rows += [(None, "north"), ("12 34", "digits"), ("unlabelled", None)]
    return language.fit(make_df(spark, "text string, lang string", rows))


def test_viterbi_finds_optimal_path():
    def score_path(path, scores):
        switches = sum(a != b for a, b in pairwise(path))
        return scores[list(path), range(len(path))].sum() - 1.5 * switches

    offsets = lengths_to_offsets([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(0).normal(0, 2, (3, offsets[-1]))
    scores[0, ::4] = -np.inf
    states = language.viterbi(scores, offsets, 1.5)
    for start, end in pairwise(offsets):
        doc_scores = scores[:, start:end]
        best = max(
            score_path(path, doc_scores)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(states[start:end], doc_scores) == pytest.approx(best)


def test_segments_mixed_text_at_language_boundaries(spark, model):
    parts = {
        "north": prose(30, 5),
        "south": prose(70, 6, "south"),
        "east": prose(1, 7, "east"),
    }
    text = "😀 " + ". ".join(parts.values()).upper()
    loanword_text = f"{prose(20, 8)} cami {prose(20, 9)}"
    predictions_df = language.detect_languages(
        make_documents(spark, [text, loanword_text]), model
    )
    mixed_row, loanword_row = sorted(predictions_df.collect())
    assert {
        s.lang: text[s.start : s.end].lower() for s in mixed_row.lang_spans
    } == parts
    assert (mixed_row.lang_pred, 0.5 < mixed_row.score < 0.75) == ("south", True)
    assert [span.lang for span in loanword_row.lang_spans] == ["north"]


def test_handles_edge_case_rows(spark, model):
    long_text = prose(400_000, 3, "south")
    texts = [None, "", "12 + 34 \u0301", "ไทย 語", "я", "я", long_text]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "score", "lang_pred", "lang"
    )
    predictions = sorted_rows(
        language.detect_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    expected = [*[("und", 0)] * 3, ("north", 0), ("east", 1), ("east", 1), ("south", 1)]
    assert [row[1:] for row in predictions] == expected
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df, "lang", "score") == [
        *[("east", "clash")] * 2,
        ("south", "clash"),
    ]
    assert language.detect_languages(docs.limit(0), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = language.fit(make_df(spark, "text string, lang string", []))
    predictions_df = language.detect_languages(
        make_documents(spark, ["text"]), untrained_model
    )
    assert sorted_rows(predictions_df, "lang_pred", "score", "lang_spans") == [
        ("und", 0, [])
    ]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        language.fit(
            spark.range(3).selectExpr("'a' AS text", "id AS lang"), max_languages=2
        )


def test_accuracy_on_held_out_documents(spark, large_tables):
    labels = dict(
        sorted_rows(
            queries.read_table(spark, large_tables, "documents"), "doc_id", "lang"
        )
    )
    predictions = (
        queries.document_languages(spark, large_tables).drop("lang_spans").collect()
    )
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )
