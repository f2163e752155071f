"""Byte-level BPE tokenization with a cache that avoids re-encoding repeated words."""

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfwise.llm.support.arrays import lengths_to_offsets
from shelfwise.llm.support.batches import to_binary_array, unpack_binary_array
from shelfwise.llm.support.words import SPACE

ID_BYTES = 4
CACHE_BYTES = 32 << 20

_WORDS_PER_CALL = 64
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())

# Bytes that cannot start a whitespace character in UTF-8.
_IS_VISIBLE_BYTE = np.array(
    [byte > SPACE and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class WordCachingEncoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    The byte-level pre-tokenizer always splits before a space that precedes a visible character, and
    between a letter and a period or comma. The spans between these boundaries can therefore be
    encoded independently and cached. Tokenizers without this guarantee encode whole texts instead.

    Words and their ids are cached in two Arrow arrays, which are cleared once they exceed
    ``cache_bytes``.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = (
            self._byte_lengths() if _splits_at_spaces(tokenizer_json) else None
        )
        self._cache_bytes = cache_bytes
        self._words = self._ids = _EMPTY_BINARY_ARRAY

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts and return the concatenated token ids and per-text offsets."""
        if self._token_bytes is None:
            return self._encode_each(texts.to_pylist())
        data, text_offsets = unpack_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary[text_offsets] = True
        is_boundary[
            spaces[_IS_VISIBLE_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation[_IS_ASCII_LETTER[data[punctuation - 1]]]] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = unpack_binary_array(
            self._lookup(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_BYTES,
        )

    def _lookup(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._words = self._ids = _EMPTY_BINARY_ARRAY
        # Build the hash table from the requested words only, and probe it with the cached words.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        # The arrays only grow, so the memory pool cannot reuse their old buffers. Release them.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, word_offsets = unpack_binary_array(words)
        starts = word_offsets[:-1]
        # A word with a leading space can share a call with the previous word. Others could merge with it.
        can_append = (data[starts] == SPACE) & _IS_VISIBLE_BYTE[
            data[np.minimum(starts + 1, word_offsets[1:] - 1)]
        ]
        can_append[::_WORDS_PER_CALL] = False
        chunks = to_binary_array(data, np.append(starts[~can_append], len(data)))
        ids, _ = self._encode_each(chunks.cast(pa.large_string()).to_pylist())
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return to_binary_array(ids, id_offsets * ID_BYTES)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), []
        for text in texts:
            # Encode one text per call so the tokenizer uses only this task's core.
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            lengths.append(len(encoding))
        return np.array(ids, "<u4"), lengths_to_offsets(np.array(lengths, np.int64))

    def _byte_lengths(self) -> np.ndarray:
        """Return the length in bytes of each token's text, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths


def _splits_at_spaces(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_plain_token, config.get("added_tokens", ())))
    )


def _is_plain_token(token: dict) -> bool:
    is_context_sensitive = any(map(token.get, ("lstrip", "rstrip", "single_word")))
    return (
        token["content"].isascii()
        and not set(" .,") & set(token["content"])
        and not is_context_sensitive
    )
