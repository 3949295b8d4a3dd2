"""Vectorized word tokenization for batches of text in any Unicode script."""

import functools
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.batches import distinct_pairs, from_bytes, sizes_to_offsets, to_bytes

# Inclusive code point ranges of widely used scripts. All other letters are treated as a single script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids: 0 for non-letters, then the scripts above in order, then one id for all other letters.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1
_COMBINING_MARK = 255

# There are no letters at or above this code point.
_MAX_CODE_POINT = 0x33FFF
_CODE_POINT_ENCODING = "utf-32-le"


@dataclass(frozen=True)
class TokenizedWords:
    """The word tokens of a batch of texts, in order. Positions are 0-based code point offsets within each text."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    entry: np.ndarray
    vocabulary: pa.Array

    def spellings(self) -> list[str]:
        """Return the vocabulary as lowercase strings. `entry` holds each token's index into this list."""
        return [
            word.decode(_CODE_POINT_ENCODING) for word in self.vocabulary.to_pylist()
        ]

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the vocabulary and each word's offset into them."""
        data, offsets = to_bytes(self.vocabulary)
        return data.view(np.uint32), offsets // 4

    def places_among(
        self, terms: Iterable[str], prefix_length: int | None = None
    ) -> np.ndarray:
        """Return the index in `terms` of each vocabulary word, optionally cut to `prefix_length`, or -1 if absent."""
        value_set = pa.array(
            [word.encode(_CODE_POINT_ENCODING) for word in terms], self.vocabulary.type
        )
        keys = (
            self.vocabulary
            if prefix_length is None
            else pc.binary_slice(self.vocabulary, 0, 4 * prefix_length)
        )
        return pc.index_in(keys, value_set).fill_null(-1).to_numpy()

    def distinct_uses(
        self, vocabulary_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, entry) pairs ordered by row, optionally filtered by `vocabulary_mask`."""
        selected = (
            slice(None) if vocabulary_mask is None else vocabulary_mask[self.entry]
        )
        return distinct_pairs(self.row[selected], self.entry[selected])


@dataclass(frozen=True)
class CodePointTable:
    """Lookup tables mapping each code point to its script id and lowercase form."""

    script: np.ndarray
    lower: np.ndarray

    def words(self, texts: pa.Array) -> TokenizedWords:
        """Tokenize texts into words: runs of letters in the same script, including any combining marks that follow."""
        codes = np.frombuffer(
            str(to_bytes(texts)[0], "utf-8").encode(_CODE_POINT_ENCODING), np.uint32
        )
        text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[text_offsets] = True

        script = self.script.take(codes, mode="clip")
        if (is_mark := script == _COMBINING_MARK).any():
            base_index = np.maximum.accumulate(
                np.where(is_mark & ~is_boundary[:-1], 0, np.arange(len(codes)))
            )
            script = np.where(is_mark[base_index], 0, script[base_index])
        is_boundary[1:-1] |= script[1:] != script[:-1]

        boundaries = np.flatnonzero(is_boundary)
        is_word = script[boundaries[:-1]] > 0
        start = boundaries[:-1][is_word]
        length = np.diff(boundaries)[is_word]
        row = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
        )
        encoded = from_bytes(
            self.lower.take(codes[script > 0]), sizes_to_offsets(length)
        ).dictionary_encode()
        return TokenizedWords(
            row,
            start - text_offsets[row],
            length,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


@functools.cache
def unicode_alphabet() -> CodePointTable:
    """Build and cache the lookup tables from Python's Unicode database. They are shipped with tasks that use them."""
    characters = [chr(code) for code in range(_MAX_CODE_POINT + 1)]
    category = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    script = np.full(len(characters), OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script[first : last + 1] = script_id
    script[category != "L"] = 0
    script[category == "M"] = _COMBINING_MARK
    return CodePointTable(
        script,
        np.array([ord(character.lower()[0]) for character in characters], np.uint32),
    )
