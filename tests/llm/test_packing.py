"""Tests for packing tokens into fixed-length sequences."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import sorted_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    prose,
    with_conflicting_columns,
)
from yardledger.llm import packing, queries
from yardledger.runtime import get_shared_folder


def unpack_segments(rows, eos_token_id):
    """Validate each row's layout and yield (doc_id, offset, token IDs) for its segments."""
    for row in rows:
        ids, positions = (
            np.frombuffer(b, row.dtype) for b in (row.input_ids, row.position_ids)
        )
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert (ids[row.n_tokens :] == eos_token_id).all()
        bounds = (row.cu_seqlens[:-1], row.cu_seqlens[1:])
        for doc_id, offset, start, end in zip(
            row.doc_ids, row.doc_offsets, *bounds, strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            yield doc_id, offset, tuple(ids[start:end].tolist())


def expected_segments(docs, encode, eos_token_id, seq_len):
    for doc_id, text in docs:
        ids = (*encode(text), eos_token_id)
        yield from (
            (doc_id, offset, ids[offset : offset + seq_len])
            for offset in range(0, len(ids), seq_len)
        )


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.lists(st.integers(1, n)), st.just(n))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    lengths, capacity = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in bin_loads if load + length <= capacity), default=0
        ):
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bin_ids = packing.best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(bin_loads)


def test_edge_case_documents_are_packed_without_loss(spark, vocabulary, true_ids):
    docs = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, " a" * 63),
    ]
    docs += [(5, prose(400_000)), (6, prose(30))]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, docs), "tokens", "input_ids"
    ).coalesce(1)
    packed_rows = packing.pack(
        docs_df, vocabulary, sequence_length=64, pool_tokens=100
    ).collect()
    assert len({row.sequence_id for row in packed_rows}) == len(packed_rows)
    assert {len(row.input_ids) for row in packed_rows} == {128}
    expected = expected_segments(docs, true_ids, vocabulary.size, 64)
    assert Counter(unpack_segments(packed_rows, vocabulary.size)) == Counter(expected)
    assert packing.pack(docs_df.limit(0), vocabulary).isEmpty()


def test_full_table_is_packed_with_high_utilisation(
    spark, small_tables, vocabulary, true_ids
):
    packed_rows = queries.packed_sequences(spark, small_tables).collect()
    docs = sorted_rows(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    expected = expected_segments(docs, true_ids, vocabulary.size, 2048)
    assert Counter(unpack_segments(packed_rows, vocabulary.size)) == Counter(expected)
    assert sum(row.n_tokens for row in packed_rows) > 0.98 * 2048 * len(packed_rows)


def test_query_writes_matrices_matching_its_result(spark, small_tables):
    shared_dir = Path(get_shared_folder(spark))
    existing_files = set(shared_dir.glob("*/*.npz"))
    packed_df = queries.packed_sequences(spark, small_tables)
    stored_rows = []
    for shard in map(np.load, set(shared_dir.glob("*/*.npz")) - existing_files):
        stored_rows += zip(
            shard["sequence_ids"], map(bytes, shard["input_ids"]), strict=True
        )
    assert stored_rows and sorted(stored_rows) == sorted_rows(
        packed_df, "sequence_id", "input_ids"
    )


@pytest.mark.parametrize(("width", "count"), [(32, 5), (1 << 16, 5), (32, 0)])
def test_matrices_round_trip(spark, vocabulary, tmp_path, width, count):
    docs = [
        (None, "no id"),
        (0, None),
        (2**62 + 1, prose(200)),
        (3, "twice"),
        (3, "twice"),
    ]
    packed_df = packing.pack(
        make_documents_with_ids(spark, docs[:count]), vocabulary, sequence_length=width
    )
    packing.write_matrices(packed_df, str(tmp_path))
    # Simulate a corrupt shard left by a failed task and not listed in any manifest.
    (tmp_path / "shard-lost.npz").write_bytes(b"cut off")
    stored_df = packing.read_matrices(spark, str(tmp_path))
    assert stored_df.schema == packed_df.schema
    assert sorted(stored_df.collect()) == sorted(packed_df.collect())


def test_written_matrices_match_packed_rows(spark, vocabulary, tmp_path):
    docs_df = make_documents(spark, [prose(word_count) for word_count in range(40)])
    packed_df = packing.pack(docs_df, vocabulary, sequence_length=32)
    manifest = packing.write_matrices(packed_df, str(tmp_path)).collect()
    written_rows = []
    for shard in (np.load(tmp_path / entry.file) for entry in manifest):
        bounds = np.split(shard["cu_seqlens"], shard["row_offsets"][1:-1])
        matrices = (map(bytes, shard[name]) for name in ("input_ids", "position_ids"))
        written_rows += zip(
            shard["sequence_ids"], *matrices, map(list, bounds), strict=True
        )
    columns = ("sequence_id", "input_ids", "position_ids", "cu_seqlens")
    assert sorted(written_rows) == sorted_rows(packed_df, *columns)
    with pytest.raises(Exception, match="already exists"):
        packing.write_matrices(packed_df, str(tmp_path))
