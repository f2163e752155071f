"""Vectorized word tokenization over UTF-8 bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfwise.llm.support.arrays import (
    GOLDEN_RATIO,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
)
from shelfwise.llm.support.batches import to_binary_array, unpack_binary_array

SPACE = 0x20

_WHITE_SPACE = b"\t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()
_LONG_SPAN_BYTES = 512
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words.

    Attributes:
        data: The concatenated text bytes, with A-Z lowercased and separators replaced by spaces.
        borders: The byte offset of each text in ``data``.
        starts: The start offset of each word in ``data``.
        ends: The exclusive end offset of each word in ``data``.
        offsets: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        return to_binary_array(
            self.data[self.data != SPACE], lengths_to_offsets(self.ends - self.starts)
        )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    data, text_offsets = unpack_binary_array(texts)
    return _split_tokens(_normalize_bytes(data, _WHITE_SPACE), text_offsets)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Lowercase valid UTF-8 texts and split on whitespace and ASCII or general punctuation."""
    data, text_offsets = unpack_binary_array(pc.utf8_lower(texts))
    data = _normalize_bytes(data, _WHITE_SPACE + _PUNCTUATION)
    # U+2000 to U+207F: typographic spaces, dashes and quotation marks.
    lead_offsets = np.flatnonzero(data == 0xE2)
    data[lead_offsets[data[lead_offsets + 1] <= 0x81, None] + np.arange(3)] = SPACE
    return _split_tokens(data, text_offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty ``data[start:start + length]``."""
    blocks = sliding_uint64_view(np.append(data, np.zeros(8, np.uint8)))
    first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.astype(np.uint64) * GOLDEN_RATIO)
    offset = 8
    pending = np.flatnonzero((lengths > offset) & (lengths <= _LONG_SPAN_BYTES))
    while pending.size:
        remaining = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
        offset = offset + 8
    for span in np.flatnonzero(lengths > _LONG_SPAN_BYTES):
        hashes[span] = xxhash.xxh64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def _normalize_bytes(data: np.ndarray, separators: bytes) -> np.ndarray:
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def _split_tokens(data: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
