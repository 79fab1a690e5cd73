"""Tests for passage-level deduplication."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import sorted_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    prose,
    with_conflicting_columns,
)
from yardledger.llm import chunk_dedup, queries
from yardledger.llm.chunk_dedup import (
    GEAR,
    Chunker,
    gear_hashes,
    remove_repeated_passages,
)


def chunk_texts(*texts):
    chunks, offsets = Chunker().chunks(pa.array(texts, pa.string()))
    return [chunks[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]


def test_gear_hashes_match_bytewise_rolling_hash():
    data = prose(40).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text() | st.builds(prose, st.integers(0, 80), st.integers(0, 9))))
def test_chunking_respects_character_boundaries_and_is_batch_independent(texts):
    batched = chunk_texts(*texts)
    assert ["".join(chunk.decode() for chunk in chunks) for chunks in batched] == texts
    assert batched == [chunk_texts(text)[0] for text in texts]


def test_insertion_changes_only_nearby_chunks():
    text = prose(2000)
    before, after = chunk_texts(text, f"new start {text[:7000]}inserted{text[7000:]}")
    assert len(set(before) - set(after)) <= 6 < 200 < len(before)


def test_keeps_only_first_occurrence_of_passage(spark, many_tasks):
    passages = [prose(51, seed) for seed in range(1000, 1100)]
    shared = passages * 2 + [passages[0]] * 100
    texts = [
        f"{prose(30, n)} {passage} {prose(30, n + 500)}"
        for n, passage in enumerate(shared)
    ]
    unique_texts = [prose(300, seed) for seed in range(2000, 2100)]
    rows = sorted(
        remove_repeated_passages(make_documents(spark, texts + unique_texts)).collect()
    )
    for row in rows:
        bounds = [
            0,
            *(bound for span in row.removed_spans for bound in span),
            len(row.text),
        ]
        assert row.kept_text == "".join(
            row.text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )
        assert row.removed_chars == len(row.text) - len(row.kept_text)
        assert (row.shared_chars > 0) == (row.doc_id < 300)
        assert (row.removed_chars > 0) == (100 <= row.doc_id < 300)
    assert sum(row.removed_chars for row in rows[100:200]) > 0.7 * sum(
        map(len, passages)
    )


def test_removes_duplicates_within_document(spark):
    passage, unique_text = prose(100), prose(300, 1)
    prefix = f"{passage} {prose(50, 2)} "
    docs = make_documents(
        spark, [f"{prefix}{passage} {prose(50, 3)}", unique_text, None, ""]
    )
    deduped_row, *others = sorted(
        remove_repeated_passages(docs, within_texts=True).collect()
    )
    ((start, end),) = deduped_row.removed_spans
    assert len(prefix) - 1 <= start < end <= len(prefix) + len(passage) + 1
    assert end - start > 0.7 * len(passage) and deduped_row.shared_chars == 2 * (
        end - start
    )
    assert [(row.kept_text, row.shared_chars) for row in others] == [
        (unique_text, 0),
        ("", 0),
        ("", 0),
    ]


def test_query_removes_within_document_duplicates_and_counts_them_separately(
    spark, tmp_path
):
    repeat_a = prose(100)
    shared = prose(100, 1)
    repeat_b = prose(100, 2)
    texts = [
        f"{repeat_a} {prose(50, 3)} {repeat_a}",
        shared,
        f"{repeat_b} {shared} {repeat_b} {shared}",
    ]
    docs = make_documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.deduplicated_passages(spark, str(tmp_path))
    for row, text, repeat in zip(
        sorted(result_df.collect()), texts, (repeat_a, "", repeat_b), strict=True
    ):
        total_removed = len(text) - len(row.text)
        assert 0.7 * len(repeat) <= total_removed - row.removed_chars <= len(repeat)
        assert total_removed == row.removed_chars + row.self_removed_chars
        assert total_removed == sum(end - start for start, end in row.removed_spans)
    cross_doc_cols = ("doc_id", "shared_chars", "removed_chars")
    assert sorted_rows(result_df, *cross_doc_cols) == sorted_rows(
        remove_repeated_passages(docs), *cross_doc_cols
    )


def test_rows_with_skewed_id_join_only_their_own_duplicate_chunks(spark, monkeypatch):
    calls, original_fn = [], chunk_dedup.with_computed
    monkeypatch.setattr(
        chunk_dedup,
        "with_computed",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    texts = [prose(60, seed) for seed in range(300)]
    docs = make_documents_with_ids(
        spark, [*enumerate(texts), *((999, text) for text in texts)]
    )
    actual = sorted_rows(remove_repeated_passages(docs), "doc_id", "kept_text")
    assert actual == [*enumerate(texts), *[(999, "")] * 300]
    ((joined_df, source, *_),) = calls
    max_copied = max(
        len(copied) for (copied,) in joined_df.select(source["copied"]).collect()
    )
    assert max_copied <= max(map(len, chunk_texts(*texts)))


def test_handles_edge_case_rows(spark):
    text = prose(100)
    long_text = prose(400_000, 1)
    repetitive_text = prose(60, 2) * 5
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, "")]
    rows += [
        (5, long_text),
        (6, long_text),
        (7, repetitive_text),
        (8, "a" * 5000),
        (9, "short"),
        (10, "short"),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "kept_text", "digest", "holder", "first"
    )
    result_df = remove_repeated_passages(docs)
    expected = [
        text,
        text,
        text,
        "",
        "",
        "",
        long_text,
        "",
        repetitive_text,
        "a" * 5000,
        "short",
        "short",
    ]
    assert [
        row[1:] for row in sorted_rows(result_df, "doc_id", "kept_text", "digest")
    ] == [(kept_text, "clash") for kept_text in expected]
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


def test_full_table_matches_sequential_dedup_in_id_order(spark, small_tables):
    seen, expected = set(), []

    def is_duplicate(chunk):
        was_seen = chunk in seen
        seen.add(chunk)
        return was_seen

    docs = queries.read_table(spark, small_tables, "documents")
    for doc_id, text in sorted_rows(docs, "doc_id", "text"):
        (chunks,) = chunk_texts(text)
        runs = (
            (is_dup, b"".join(run)) for is_dup, run in groupby(chunks, is_duplicate)
        )
        deduped = b"".join(run for is_dup, run in runs if not is_dup or len(run) < 100)
        expected.append((doc_id, deduped.decode()))
    result_df = queries.deduplicated_passages(spark, small_tables)
    assert sorted_rows(result_df, "doc_id", "text") == expected
