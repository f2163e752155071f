"""Encode a corpus as word ids without collecting the vocabulary on a single node.

Documents are grouped into blocks that are dictionary-encoded independently. Only the dictionaries
are aggregated and joined, so a word costs one row per block regardless of its frequency. Ids are
assigned by frequency rank, which keeps them small and lets a compact table map each id to its count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    desc,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
)

from shelfwise.llm.ngrams.parcels import encode_varints, decode_varints
from shelfwise.llm.support.arrays import lengths_to_offsets
from shelfwise.llm.support.batches import Batches, Columns, map_batches, pool_batches
from shelfwise.llm.support.scale import add_row_index
from shelfwise.llm.support.scratch import Scratch
from shelfwise.llm.support.words import tokenize_whitespace

UNKNOWN, END, FIRST_WORD = range(3)
BLOCK_BYTES = 10 << 20

_BLOCK_SCHEMA = (
    "doc_ids array<long>, learn array<boolean>, lengths array<long>, "
    "words array<binary>, counts array<long>, codes binary"
)
_ENCODED_SCHEMA = "block long, doc_ids array<long>, learn array<boolean>, tokens binary"


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded training counts, indexed by word id.

    A corpus of N tokens has at most sqrt(2N) distinct counts, which bounds the size of this table.

    Attributes:
        counts: The count shared by the ids in each run. The first two runs are ``UNKNOWN`` and ``END``.
        sizes: The number of ids in each run.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, vocabulary_df: DataFrame, num_docs: int) -> "Unigrams":
        """Build the table from a vocabulary and the number of training documents."""
        runs = vocabulary_df.groupBy("count").agg(F.count("*")).collect()
        return cls(
            *np.array([(0, 1), (num_docs, 1), *sorted(runs, reverse=True)], np.int64).T
        )

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts @ self.sizes)

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id as a float."""
        run_indices = np.searchsorted(np.cumsum(self.sizes), ids, "right")
        return self.counts.astype(np.float64)[run_indices]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, treating all unknown words as one extra word."""
        return (counts + 1) / (self.tokens + self.sizes[self.counts > 0].sum() + 1)


@dataclass(frozen=True)
class TokenBlock:
    """One decoded ``encode`` row: the ``tokens`` of several documents, each terminated by ``END``."""

    number: int
    doc_ids: pa.Array
    learn: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


def split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Dictionary-encode (``doc_id``, ``text``, ``learn``) rows into blocks, counting only ``learn`` rows."""
    blocks_df = map_batches(
        docs, partial(_dictionary_encode_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    return blocks_df.withColumn("block", monotonically_increasing_id())


def build_vocabulary(blocks_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each training ``word`` with its ``count`` and ``id``, breaking rank ties by byte order."""
    entries_df = blocks_df.select(inline(arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    word_counts_df = (
        entries_df.filter(col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    ranked_df = add_row_index(
        scratch.store(word_counts_df), [desc("count"), "word"], scratch
    )
    return ranked_df.select("word", "count", (col("number") + FIRST_WORD).alias("id"))


def count_training_documents(blocks_df: DataFrame) -> int:
    """Return the number of documents flagged for training."""
    return blocks_df.agg(F.sum(size(array_remove("learn", False)))).first()[0] or 0


def encode(
    blocks_df: DataFrame, vocabulary_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replace the block-local dictionary codes of materialized blocks with global vocabulary ids."""
    entries_df = blocks_df.select("block", posexplode("words").alias("code", "word"))
    id_mapping_df = scratch.store(
        entries_df.join(vocabulary_df, "word").select("block", "code", "id")
    )
    codes_df = blocks_df.drop("words", "counts")
    return (
        codes_df.groupBy("block")
        .cogroup(id_mapping_df.groupBy("block"))
        .applyInArrow(_remap_token_ids, _ENCODED_SCHEMA)
    )


def read_blocks(batches: Batches) -> Iterator[TokenBlock]:
    """Decode the rows produced by ``encode``, yielding one ``TokenBlock`` at a time."""
    for batch in batches:
        for row in range(len(batch)):
            (tokens,), _ = decode_varints(batch["tokens"][row : row + 1], 1)
            yield TokenBlock(
                batch["block"][row].as_py(),
                batch["doc_ids"][row].values,
                batch["learn"][row].values.to_numpy(zero_copy_only=False),
                tokens,
                np.append(0, np.flatnonzero(tokens == END) + 1),
            )


def one_list(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap ``values`` in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def _dictionary_encode_blocks(batches: Batches, block_bytes: int) -> Iterator[Columns]:
    for pool in pool_batches(batches, "text", block_bytes):
        word_arrays, doc_lengths = [], []
        for batch in pool:
            words = tokenize_whitespace(batch["text"])
            word_arrays.append(words.spellings())
            doc_lengths.append(words.counts)
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        codes = encoded.indices.to_numpy()
        doc_lengths = np.concatenate(doc_lengths)
        doc_metadata = pa.concat_batches(
            [batch.select(["doc_id", "learn"]) for batch in pool]
        )
        is_training = np.repeat(
            doc_metadata["learn"].to_numpy(zero_copy_only=False), doc_lengths
        )
        counts = np.bincount(codes[is_training], minlength=len(encoded.dictionary))
        list_columns = map(
            one_list, (*doc_metadata.columns, doc_lengths, encoded.dictionary, counts)
        )
        yield *list_columns, encode_varints([codes], np.array([0, len(codes)]))


def _remap_token_ids(block: pa.Table, ids: pa.Table) -> pa.Table:
    (codes,), _ = decode_varints(block["codes"].combine_chunks(), 1)
    code_to_id = np.full(codes.max(initial=0) + 1, UNKNOWN)
    code_to_id[ids["code"].to_numpy()] = ids["id"].to_numpy()
    tokens = np.insert(
        code_to_id[codes],
        lengths_to_offsets(block["lengths"][0].values.to_numpy())[1:],
        END,
    )
    payload = encode_varints([tokens], np.array([0, len(tokens)])).cast(pa.binary())
    return block.select(["block", "doc_ids", "learn"]).append_column("tokens", payload)
