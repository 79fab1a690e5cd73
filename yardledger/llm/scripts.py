"""Word segmentation that splits text into runs of letters from a single Unicode script."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from yardledger.llm.arrays import binary_array, flat_bytes, lengths_to_offsets

# Unicode script names. Script ID 0 is reserved for non-word characters and 1 for unlisted scripts.
SCRIPTS = (
    *(
        "Latin",
        "Greek",
        "Cyrillic",
        "Armenian",
        "Hebrew",
        "Arabic",
        "Devanagari",
        "Bengali",
    ),
    *(
        "Gurmukhi",
        "Gujarati",
        "Oriya",
        "Tamil",
        "Telugu",
        "Kannada",
        "Malayalam",
        "Sinhala",
    ),
    *("Thai", "Lao", "Tibetan", "Myanmar", "Georgian", "Hangul", "Ethiopic", "Khmer"),
    *("Mongolian", "Hiragana", "Katakana", "Han"),
)
SCRIPT_COUNT = len(SCRIPTS) + 2


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Each distinct spelling is a *form*."""

    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    text_offsets: np.ndarray
    form_chars: np.ndarray
    form_offsets: np.ndarray
    form_scripts: np.ndarray


class WordSegmenter:
    """Splits text into words using a lookup table from code point to script."""

    def __init__(self) -> None:
        all_chars = "".join(map(chr, range(sys.maxunicode + 1)))

        def build_mask(pattern: str) -> np.ndarray:
            mask = np.zeros(len(all_chars), bool)
            for match in regex.finditer(f"{pattern}+", all_chars):
                mask[match.start() : match.end()] = True
            return mask

        self._is_letter = build_mask(r"\p{L}")
        is_word_char = self._is_letter | build_mask(r"\p{M}")
        self._script = is_word_char.astype(np.uint8)
        for script_id, name in enumerate(SCRIPTS, 2):
            self._script[is_word_char & build_mask(rf"\p{{Script={name}}}")] = script_id

    def __call__(self, texts: pa.Array) -> Words:
        """Return lowercased words with code point offsets, skipping runs of only Unicode marks."""
        lowercased = pc.utf8_lower(texts)
        chars = np.frombuffer(
            str(flat_bytes(lowercased)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
        scripts = self._script.take(chars)
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = scripts[1:] != scripts[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(scripts[boundaries[:-1]])
        encoded = binary_array(chars, boundaries).take(runs).dictionary_encode()
        form_bytes, byte_offsets = flat_bytes(encoded.dictionary)
        form_chars = form_bytes.view("<u4")
        form_offsets = byte_offsets // 4
        has_letter = np.logical_or.reduceat(
            self._is_letter[form_chars], form_offsets[:-1]
        )
        forms = encoded.indices.to_numpy()
        runs = runs[has_letter[forms]]
        forms = forms[has_letter[forms]]
        text_offsets = np.searchsorted(boundaries[runs], offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(text_offsets))
        return Words(
            starts=boundaries[runs] - text_starts,
            ends=boundaries[runs + 1] - text_starts,
            forms=forms,
            text_offsets=text_offsets,
            form_chars=form_chars,
            form_offsets=form_offsets,
            form_scripts=self._script[form_chars[form_offsets[:-1]]],
        )
