"""Tests for byte-level BPE against tiktoken. The texts, including malformed ones, are synthetic."""

import hashlib
import os
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, sorted_rows
from tests.llm.conftest import tiktoken_encoding
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    collect_ordered_by_id,
    prose,
    with_conflicting_columns,
)
from yardledger.llm import bpe, queries

EDGE_CASE_STRINGS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\x00",
    *"a'sé9²!.😀ก語▁",
    "'ll",
    "  ",
]


@pytest.fixture(
    scope="module", params=[queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    codec = bpe.Codec(
        bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    )
    return codec, codec.encoder(), tiktoken_encoding(request.param)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    codec, encoder, reference = codecs
    ids, offsets = encoder(pa.array(texts))
    encoded = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert encoded == reference.encode_ordinary_batch(texts, num_threads=1)
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_across_unicode_ranges(vocabulary, true_ids):
    chars = map(chr, [*range(0x3100), *range(0xE000, 0x40000, 13)])
    texts = [f"{char}'s a{char}  {char}" for char in chars]
    ids, offsets = bpe.Codec(vocabulary).encoder()(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(true_ids, texts)
    )


def test_vocabulary_allows_rank_gaps_and_tokens_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 300, b"xyz": 305}
    ids, _ = bpe.Codec(bpe.Vocabulary.of_ranks(ranks)).encoder()(
        pa.array(["xyz", "aaa", "xyzw"])
    )
    assert ids.tolist() == [305, 300, ord("a"), *b"xyzw"]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.of_ranks({b"a": 0})


def test_edge_case_rows_round_trip(spark, vocabulary, true_ids):
    texts = [None, "", "same", "same", "<|endoftext|>", "x" * 20_000, prose(400_000)]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "decoded", "other"
    )
    decoded = (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).toArrow().sort_by("doc_id")
    )
    assert decoded.column_names == docs.columns
    assert decoded["token_ids"].to_pylist() == list(map(true_ids, texts))
    assert decoded["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert bpe.round_trip(docs.limit(0), vocabulary).isEmpty()


def test_round_trip_handles_null_id_and_invalid_utf8(spark, vocabulary):
    malformed_df = make_documents_with_ids(spark, [(None, "")]).selectExpr(
        "doc_id", "string(x'61ff') AS text"
    )
    decoded_df = bpe.round_trip(malformed_df, vocabulary)
    assert sorted_rows(decoded_df, "doc_id", "decoded") == [(None, "a\ufffd".encode())]


def test_decode_skips_unknown_token_ids(spark, vocabulary):
    token_ids = [None, [], [64, None, -1, vocabulary.size, 10**6, 65]]
    df = make_df(spark, "id bigint, token_ids array<int>", enumerate(token_ids))
    assert collect_ordered_by_id(bpe.decode(df, vocabulary), "decoded") == [
        b"",
        b"",
        b"ab",
    ]


def test_full_table_digests_match_reference(spark, small_tables, true_ids):
    def build_expected_row(doc_id, text):
        ids = true_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    docs = sorted_rows(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    assert sorted_rows(queries.token_digests(spark, small_tables)) == [
        build_expected_row(*doc) for doc in docs
    ]
