"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair with the highest score, whereas a rank file prioritises the
merge with the lowest rank. Each token is therefore stored as a piece scored by its negative rank,
with each byte mapped to a dedicated character and normalisation disabled. No training is involved.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from yardledger.llm.arrays import (
    PhraseEncoder,
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
)
from yardledger.llm.columns import Compute, clean_utf8, with_computed

# GPT-2 pre-tokenization pattern. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the character U+0100 + b, which has no special meaning in SentencePiece.
_LETTERS = "".join(chr(0x100 + byte) for byte in range(256))
_LETTER_TO_BYTE = {ord(letter): byte for byte, letter in enumerate(_LETTERS)}

# Protobuf field numbers and enum values from the SentencePiece model schema.
_MODEL_FIELDS = {"piece": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"text": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_spaces": 5,
}
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece model whose piece ids are the token ranks, all below ``size``.

    ``unmergeable`` holds the tokens that no sequence of merges can produce. Rank files still use
    them when they match an entire pre-token.
    """

    model: bytes
    size: int
    unmergeable: Mapping[str, list[int]]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``.tiktoken`` file: one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.of_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def of_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from token ranks. All 256 bytes need a rank; ranks may have gaps."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        pieces = {rank: _as_letters(token) for token, rank in ranks.items() if token}
        size = max(ranks.values()) + 1
        model = _serialise_model(pieces, size)
        processor = SentencePieceProcessor(model_proto=model)
        encoded = zip(
            pieces.items(), processor.encode(list(pieces.values()), num_threads=1)
        )
        return cls(
            model,
            size,
            {piece: [rank] for (rank, piece), ids in encoded if ids != [rank]},
        )


class Codec:
    """Per-task BPE encoder and decoder operating on flat arrays with offsets."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._processor = SentencePieceProcessor(model_proto=vocabulary.model)
        self._unmergeable = vocabulary.unmergeable
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        pieces = self._processor.id_to_piece(list(range(vocabulary.size + 1)))
        self._tokens = pa.array(map(_as_bytes, pieces), pa.large_binary())

    def encoder(self) -> PhraseEncoder:
        """Return an encoder, with its own cache, that maps texts to token ids and offsets."""
        return PhraseEncoder(self._encode_phrases)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes, skipping out-of-vocabulary ids."""
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, token_offsets = flat_bytes(tokens)
        return binary_array(data, token_offsets[offsets])

    def _pre_tokens(self, phrase: str) -> tuple[str, ...]:
        is_single_word = phrase.removeprefix(" ").isalpha()
        return (
            (phrase,)
            if is_single_word
            else tuple(part for part, _ in self._split(phrase))
        )

    def _encode_phrases(self, phrases: list[str]) -> list[bytes]:
        pre_tokens = list(map(self._pre_tokens, phrases))
        pieces = [
            _as_letters(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokens)
        ]
        merged_ids = self._processor.encode(pieces, num_threads=1) if pieces else []
        encoded = list(map(self._unmergeable.get, pieces, merged_ids))
        offsets = lengths_to_offsets(list(map(len, encoded)))[
            lengths_to_offsets(list(map(len, pre_tokens)))
        ]
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Tokenize each text into ``token_ids``, without special tokens or a shuffle.

    Ties between merges resolve left to right. NULL or empty text yields no ids, and long text is
    never truncated. All rows are preserved, including duplicates, and empty input yields empty
    output. An existing ``token_ids`` column is replaced; other columns pass through unchanged.
    """

    def make_encoder() -> Compute:
        encoder = Codec(vocabulary).encoder()
        return lambda texts: [list_array(*encoder(texts))]

    return with_computed(docs, clean_utf8(text), "token_ids array<int>", make_encoder)


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from the token ids.

    The output is binary because a token sequence may end mid-character. NULL lists, NULL ids and
    out-of-vocabulary ids, such as an end-of-text token, produce no bytes.
    """

    def make_decoder() -> Compute:
        codec = Codec(vocabulary)

        def decode_batch(id_lists: pa.Array) -> list:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            return [codec.decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)]

        return decode_batch

    return with_computed(df, col(ids), "decoded binary", make_decoder)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass, with the same edge-case handling.

    Also adds ``packed_ids``: the ids as little-endian unsigned 32-bit integers.
    """

    def make_round_trip() -> Compute:
        codec = Codec(vocabulary)
        encoder = codec.encoder()

        def round_trip_batch(texts: pa.Array) -> list:
            ids, offsets = encoder(texts)
            packed_ids = binary_array(ids.astype("<u4"), offsets)
            return [list_array(ids, offsets), packed_ids, codec.decode(ids, offsets)]

        return round_trip_batch

    schema = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_computed(docs, clean_utf8(text), schema, make_round_trip)


def _as_letters(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _LETTERS)[0]


def _as_bytes(piece: str) -> bytes:
    """Invert ``_as_letters``. Only placeholder pieces are ASCII, and they map to empty bytes."""
    return (
        b"" if piece.isascii() else piece.translate(_LETTER_TO_BYTE).encode("latin-1")
    )


def _serialise_model(pieces: Mapping[int, str], size: int) -> bytes:
    entries = [
        (
            _encode_message(
                _PIECE_FIELDS,
                text=pieces[rank].encode(),
                score=-float(rank),
                type=_NORMAL_PIECE,
            )
            if rank in pieces
            else _encode_message(
                _PIECE_FIELDS, text=b"<unused%d>" % rank, type=_CONTROL_PIECE
            )
        )
        for rank in range(size)
    ]
    entries.append(_encode_message(_PIECE_FIELDS, text=b"<unk>", type=_UNKNOWN_PIECE))
    normalizer = _encode_message(
        _NORMALIZER_FIELDS,
        name=b"identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_spaces=False,
    )
    trainer = _encode_message(_TRAINER_FIELDS, model_type=_BPE_MODEL_TYPE)
    settings = _encode_message(
        _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
    )
    return (
        b"".join(_encode_message(_MODEL_FIELDS, piece=entry) for entry in entries)
        + settings
    )


def _encode_message(
    field_numbers: Mapping[str, int], **values: bytes | float | int
) -> bytes:
    """Encode named fields in the protobuf wire format."""
    message = b""
    for name, value in values.items():
        tag = field_numbers[name] << 3
        if isinstance(value, bytes):
            message += _encode_varint(tag | 2) + _encode_varint(len(value)) + value
        elif isinstance(value, float):
            message += _encode_varint(tag | 5) + struct.pack("<f", value)
        else:
            message += _encode_varint(tag) + _encode_varint(value)
    return message


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
