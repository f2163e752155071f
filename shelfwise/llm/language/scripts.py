"""Tokenize text into single-script runs of letters and hash their character n-grams."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shelfwise.llm.support.arrays import lengths_to_offsets
from shelfwise.llm.support.batches import (
    MAX_BATCH_BYTES,
    to_binary_array,
    slices_by_size,
    unpack_binary_array,
)
from shelfwise.llm.support.words import SPACE

# Unicode scripts with their own code. Letters of all other scripts share one fallback code.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han "
    "Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Mongolian Myanmar Oriya "
    "Sinhala Tamil Telugu Thaana Thai Tibetan"
).split()

_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
NUM_SCRIPT_CODES = _OTHER_SCRIPT + 1 + len(SCRIPTS)

NGRAM_LENGTHS = (2, 4)
NGRAM_HASH_BITS = 17

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ScriptWords:
    """Columnar representation of the words in a batch of texts.

    Attributes:
        rows: Index of the text that contains each word.
        starts: Offset of each word in its text, in code points.
        lengths: Length of each word, in code points.
        scripts: Script code of each word.
        grams: For each of ``NGRAM_LENGTHS``, the concatenated n-gram hashes of all words. One
            n-gram ends at each letter of a word, and one more at the boundary after the word.
    """

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    grams: list[np.ndarray]


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script code using Unicode's script ranges."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "replace")
    char_classes = [
        r"\p{M}",
        r"\p{L}",
        *(rf"[\p{{Script={name}}}&&\p{{L}}]" for name in SCRIPTS),
    ]
    table = np.full(len(code_points), _NO_LETTER, np.uint8)
    for code, char_class in enumerate(char_classes, _MARK):
        for match in regex.finditer(f"{char_class}+", all_chars, regex.VERSION1):
            table[match.start() : match.end()] = code
    return table


def iter_script_words(
    texts: pa.Array, script_table: np.ndarray, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[ScriptWords]:
    """Yield the words of valid UTF-8 texts in order, about ``max_bytes`` of text at a time.

    Combining marks are attached to the preceding letter.
    """
    data, byte_offsets = unpack_binary_array(texts)
    split_points = np.fromiter(
        _find_split_points(data, byte_offsets, max_bytes), np.int64
    )
    insert_indices = np.searchsorted(byte_offsets, split_points)
    rows = np.insert(np.arange(len(texts)), insert_indices, insert_indices - 1)
    byte_offsets = np.insert(byte_offsets, insert_indices, split_points)
    segments = to_binary_array(data, byte_offsets).view(pa.large_string())
    char_offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())[:-1]
    segment_starts = char_offsets - char_offsets[np.searchsorted(rows, rows)]
    for batch_slice in slices_by_size(np.diff(byte_offsets), max_bytes):
        words = _split_words(segments[batch_slice], script_table)
        segment_ids = batch_slice.start + words.rows
        yield replace(
            words,
            rows=rows[segment_ids],
            starts=segment_starts[segment_ids] + words.starts,
        )


def _find_split_points(
    data: np.ndarray, byte_offsets: np.ndarray, step: int
) -> Iterator[int]:
    """Yield whitespace offsets about ``step`` bytes apart, to split long texts between words."""
    for row in np.flatnonzero(np.diff(byte_offsets) > step):
        for start in range(byte_offsets[row] + step, byte_offsets[row + 1], step):
            if (
                is_whitespace := data[start : min(start + step, byte_offsets[row + 1])]
                <= SPACE
            ).any():
                yield start + is_whitespace.argmax()


def _split_words(texts: pa.Array, script_table: np.ndarray) -> ScriptWords:
    lowercased = unpack_binary_array(pc.utf8_lower(texts))[0].tobytes().decode()
    code_points = np.frombuffer(lowercased.encode("utf-32-le"), "<u4")
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True

    scripts = script_table[code_points]
    if (is_mark := scripts == _MARK).any():
        base_positions = np.where(
            is_mark & ~is_boundary[:-1], 0, np.arange(len(code_points))
        )
        scripts = scripts[np.maximum.accumulate(base_positions)]
    is_boundary[1:-1] |= scripts[1:] != scripts[:-1]
    is_letter = scripts > _MARK
    starts = np.flatnonzero(is_letter & is_boundary[:-1])
    lengths = np.flatnonzero(is_letter & is_boundary[1:]) + 1 - starts

    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    ngrams = _hash_ngrams(code_points[is_letter], lengths)
    return ScriptWords(
        rows, starts - text_offsets[rows], lengths, scripts[starts], ngrams
    )


def _hash_ngrams(letters: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    is_letter = np.ones(len(letters) + len(lengths), bool)
    is_letter[lengths_to_offsets(lengths + 1)[1:] - 1] = False
    symbols = np.zeros(len(is_letter), np.uint32)
    symbols[is_letter] = letters

    ngrams, hashes = [], symbols * _HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        extended = symbols.copy()
        extended[1:] += hashes[:-1] * is_letter[:-1]
        hashes = extended * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngrams.append((hashes >> np.uint32(32 - NGRAM_HASH_BITS)).astype(np.intp))
    return ngrams
