"""End-to-end tests for the corpus pipeline. The texts and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.builders import make_df, sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns
from yardledger.llm.__main__ import main

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = f"{prose(25, 70)}? {prose(5, 71)}."
LONG = prose(50_000, 1)
DOCS = [
    (1, LONG, "north"),
    (2, f"{LONG} vik", "north"),
    *[(3, prose(80, 3, "south"), "south")] * 2,
    (4, f"{prose(80, 4)} {ITEM} {prose(80, 5)}", "north"),
    (5, f"{prose(40, 6)} ann@mail.example", None),
    (None, prose(60, 7), "north"),
    *[
        (6, None, "north"),
        (7, "", "north"),
        (8, "12 34", "north"),
        (9, "ภาษาอื่น", None),
    ],
]


@pytest.fixture
def corpus(spark, tmp_path):
    docs_df = make_df(spark, DDL, [(*row, None, None) for row in DOCS])
    conflicting_df = with_conflicting_columns(
        docs_df, "score", "fingerprint", "leaks", "token_ids"
    )
    conflicting_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, ITEM), (2, None)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, corpus, true_ids):
    expected_docs = [
        (None, "north", prose(60, 7)),
        (1, "north", LONG),
        (3, "south", prose(80, 3, "south")),
        (5, "north", f"{prose(40, 6)} [EMAIL]"),
    ]
    result_df = corpus_pipeline.run(spark, corpus)
    assert sorted_rows(
        result_df, "doc_id", "lang", "n_chars", "token_ids", "round_trip"
    ) == [
        (doc_id, lang, len(text), true_ids(text), True)
        for doc_id, lang, text in expected_docs
    ]


@pytest.mark.parametrize(("place", "rows_kept"), list(enumerate([7, 8, 10, 11, 11])))
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, place, rows_kept):
    _, stage = corpus_pipeline.STAGES[place]
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    result = stage(spark, docs_df, corpus).toArrow()
    assert len(result) == rows_kept
    if stage is not corpus_pipeline.encode_tokens:
        assert tuple(result.column_names) == corpus_pipeline.DOCUMENT_COLUMNS
    assert stage(spark, docs_df.filter("doc_id > 99"), corpus).isEmpty()


def test_cli_runs_single_operator(spark, corpus):
    main(["benchmark_leaks", corpus, f"{corpus}/result"])
    assert sorted_rows(
        spark.read.parquet(f"{corpus}/result").filter("contaminated"), "doc_id"
    ) == [(4,)]
