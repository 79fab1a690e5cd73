"""Vectorised NumPy helpers for ragged arrays: texts or lists stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes or list elements per batch; a task's temporary arrays are a small multiple of this size.
SLICE_SIZE = 2 * 1024**2

_CACHED_PHRASES = 400_000
_CACHED_PHRASE_LENGTH = 48

# Bytes that can start a whitespace character: ASCII controls, space and four UTF-8 lead bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices costing at most ``budget``; an oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def bounded_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string, binary or list array into slices of about ``size`` bytes or elements.

    Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        return bounded_slices(values.field(0), size)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_budget(length_fn(values).fill_null(0).to_numpy(), size)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``values`` as an Arrow binary array; ``offsets`` are in elements."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class PhraseEncoder:
    """Encodes texts as 32-bit codes, caching results per phrase.

    Texts are split into phrases before each space followed by a visible character, and between an
    ASCII letter and a comma or full stop. ``encode_fn`` maps phrases to the bytes of their codes
    and must not depend on context across phrase boundaries.
    """

    def __init__(self, encode_fn: Callable[[list[str]], list[bytes]]) -> None:
        self._convert = encode_fn
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated codes of all texts and their offsets."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = ~_MAY_START_SPACE[data[spaces + 1]]
        punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        phrases = binary_array(data, boundaries).dictionary_encode()
        distinct = phrases.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        codes, code_offsets = flat_bytes(
            self._look_up(distinct.tolist()).take(phrases.indices)
        )
        return (
            codes.view(np.int32),
            code_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _look_up(self, phrases: list[str]) -> pa.Array:
        codes = list(map(self._known.get, phrases))
        misses = [index for index, code in enumerate(codes) if code is None]
        for index, code in zip(
            misses, self._convert([phrases[index] for index in misses])
        ):
            codes[index] = code
            if (
                len(self._known) < _CACHED_PHRASES
                and len(phrases[index]) <= _CACHED_PHRASE_LENGTH
            ):
                self._known[phrases[index]] = code
        return pa.array(codes, pa.large_binary())
