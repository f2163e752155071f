"""Byte and word views of a batch of texts, the two units in which repeats are measured.

Units are indexed consecutively across all texts. ``offsets`` holds the unit index at which each
text starts, and ``borders`` holds its byte offset in ``data``.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfwise.llm.support.arrays import GOLDEN_RATIO, sliding_uint64_view
from shelfwise.llm.support.batches import unpack_binary_array
from shelfwise.llm.support.words import tokenize_whitespace, hash_spans


class ByteUnits:
    """A view of texts in which each byte is one unit."""

    CODE = 0

    def __init__(self, texts: pa.Array):
        self.data, self.borders = unpack_binary_array(texts)
        self.offsets = self.borders

    def symbols(self) -> np.ndarray:
        """Return a small integer code for each unit. Only equal units share a code."""
        return self.data

    def ranks(self, length: int) -> np.ndarray:
        """Hash a prefix of the ``length``-unit window at each position."""
        prefixes = sliding_uint64_view(np.append(self.data, np.zeros(7, np.uint8)))
        return (prefixes << np.uint64(64 - 8 * min(length, 8))) * GOLDEN_RATIO

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the ``length``-unit window at each start position."""
        return hash_spans(self.data, starts, np.full(len(starts), length))

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty unit ranges to byte ranges in ``data``."""
        return starts, ends


class WordUnits:
    """Word-level counterpart of ``ByteUnits``. Ignores whitespace differences and ASCII case."""

    CODE = 1

    def __init__(self, texts: pa.Array):
        self._words = words = tokenize_whitespace(texts)
        self.data = words.data
        self.borders = words.borders
        self.offsets = words.offsets

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return self._words.hashes()

    def symbols(self) -> np.ndarray:
        return self._words.spellings().dictionary_encode().indices.to_numpy()

    def ranks(self, length: int) -> np.ndarray:
        return self._word_hashes

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        byte_lengths = np.full(len(starts), 8 * length)
        return hash_spans(
            self._word_hashes.view(np.uint8), 8 * starts.astype(np.int64), byte_lengths
        )

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._words.starts[starts], self._words.ends[ends - 1]
