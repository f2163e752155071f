"""Hierarchical multi-length packing (Wang et al., "Hierarchical Balance Packing", 2025).

Each task tokenizes and packs its documents one pool at a time, so token ids are never shuffled.
Only one narrow row per sequence is sorted globally, to build load-balanced training steps.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    desc,
    expr,
    inline,
    least,
    monotonically_increasing_id,
    substring,
)

from shelfwise.llm.packing.tiers import pack_pool
from shelfwise.llm.packing.tokens import ID_BYTES, WordCachingEncoder
from shelfwise.llm.support.arrays import lengths_to_offsets, segment_sums
from shelfwise.llm.support.batches import (
    Batches,
    Columns,
    gather_byte_ranges,
    map_batches,
    to_struct_lists,
    pool_batches,
)
from shelfwise.llm.support.corpus import sanitize_utf8, select_texts
from shelfwise.llm.support.scale import add_row_index
from shelfwise.llm.support.scratch import Scratch, materialize

TIERS = (128, 256, 512, 1024)
TOKENIZER_FILE = "byte_bpe_50k.json"
POOL_BYTES = 8 << 20

# Tokenization needs about 12x the text size in memory, so each pool is tokenized in chunks.
_TOKENIZE_BATCH_BYTES = 2 << 20
_SEQUENCE_SCHEMA = (
    "tier int, n_tokens int, attention_cost long, ids binary, "
    "pieces array<struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>>"
)


@dataclass(frozen=True)
class Packing:
    """Packed sequences and their training schedule. Both DataFrames are materialized.

    Attributes:
        sequences: ``sequence_key``; ``ids`` as little-endian 32-bit integers, unpadded;
            ``n_tokens``; ``tier``, the length to pad to; ``attention_cost``, the sum of the
            squared piece lengths; and the ``pieces``.
        schedule: ``sequence_key``, ``sequence_id`` (consecutive from 0), ``step`` and ``device``.
    """

    sequences: DataFrame
    schedule: DataFrame

    def pieces(self) -> DataFrame:
        """Return one row per piece, with its ``start`` in the document and ``offset`` in the sequence."""
        pieces_df = self.sequences.select(
            "sequence_key", "tier", "ids", inline("pieces")
        )
        first_byte = (col("offset") * ID_BYTES + 1).cast("int")
        num_bytes = (col("length") * ID_BYTES).cast("int")
        return pieces_df.withColumn("ids", substring("ids", first_byte, num_bytes))

    def manifest(self) -> DataFrame:
        """Return the pieces joined to the schedule, with their ids replaced by a CRC-32 checksum."""
        pieces_df = self.pieces().withColumn("ids_crc32", crc32("ids")).drop("ids")
        document_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        training_cols = ["sequence_id", "offset", "tier", "step", "device"]
        return pieces_df.join(self.schedule, "sequence_key").select(
            *document_cols, *training_cols
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    tiers: Sequence[int] = TIERS,
    end_id: int = 0,
    devices: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> Packing:
    """Tokenize documents and pack every token into exactly one sequence.

    Each row is one document, and duplicates are not removed. A null or empty text produces only
    ``end_id``, and a long text spans multiple sequences. Each pool produces at most one sequence
    that needs padding. Which documents share a sequence depends on the input partitioning.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.

    Args:
        docs: Input documents.
        tokenizer_path: Path to a ``tokenizers`` file, read on the driver. Defaults to
            ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
        tiers: Allowed sequence lengths.
        end_id: End-of-document token id, appended to each document.
        devices: Number of data-parallel devices per training step.
        pool_bytes: Bytes of text packed together in one pool.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or devices < 1:
        raise ValueError(
            "Packing needs at least one tier, and positive tiers and devices"
        )
    path = Path(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        encoder = None
        for pool in pool_batches(batches, "text", pool_bytes):
            encoder = encoder or WordCachingEncoder(tokenizer_broadcast.value)
            yield _pack_sequences(pool, encoder, tiers, end_id)

    texts_df = select_texts(docs).withColumn("text", sanitize_utf8(col("text")))
    packed_df = map_batches(texts_df, pack_partition, _SEQUENCE_SCHEMA)
    sequences_df = materialize(
        packed_df.withColumn("sequence_key", monotonically_increasing_id())
    )
    return Packing(sequences_df, balance_steps(sequences_df, tiers[-1], devices))


def balance_steps(
    sequences_df: DataFrame, tokens_per_device: int, devices: int
) -> DataFrame:
    """Group sequences into training steps that balance the load across devices.

    Each step holds sequences from one tier with similar attention costs, assigned in snake order
    with up to ``tokens_per_device`` tokens per device. Only a tier's last step may be incomplete.
    """
    costs_df = sequences_df.select("sequence_key", "tier", "attention_cost")
    tier_layout, first_id, first_step = [], 0, 0
    for tier, count in sorted(costs_df.groupBy("tier").count().collect()):
        sequences_per_step = devices * (tokens_per_device // tier)
        tier_layout.append((tier, first_id, first_step, sequences_per_step))
        first_id = first_id + count
        first_step = first_step - (-count // sequences_per_step)
    schema = "tier int, first_id long, first_step long, per_step long"
    tier_layout_df = broadcast(
        sequences_df.sparkSession.createDataFrame(tier_layout, schema)
    )

    snake_position = (col("number") - col("first_id")) % col("per_step") % (2 * devices)
    with Scratch(sequences_df.sparkSession) as scratch:
        ranked_df = add_row_index(
            costs_df, ["tier", desc("attention_cost"), "sequence_key"], scratch
        )
        return materialize(
            ranked_df.join(tier_layout_df, "tier").select(
                "sequence_key",
                col("number").alias("sequence_id"),
                expr("first_step + (number - first_id) div per_step").alias("step"),
                least(snake_position, 2 * devices - 1 - snake_position)
                .cast("int")
                .alias("device"),
            )
        )


def _tokenize(
    pool: Batches, encoder: WordCachingEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated token ids and per-document token counts for each chunk of a pool."""
    for chunk in pool_batches(pool, "text", _TOKENIZE_BATCH_BYTES):
        ids, offsets = encoder.encode(
            pa.concat_arrays([batch["text"] for batch in chunk])
        )
        yield np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1


def _pack_sequences(
    pool: list[pa.RecordBatch],
    encoder: WordCachingEncoder,
    tiers: Sequence[int],
    end_id: int,
) -> Columns:
    ids, doc_tokens = map(np.concatenate, zip(*_tokenize(pool, encoder, end_id)))

    windows = list(pack_pool(doc_tokens.tolist(), tiers))
    piece_counts = np.array([len(window) for window in windows])
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    source_starts = lengths_to_offsets(doc_tokens)[doc_indices] + starts
    n_tokens = np.diff(token_offsets[piece_offsets])
    pieces = to_struct_lists(
        piece_counts,
        doc_id=pa.concat_arrays([batch["doc_id"] for batch in pool]).take(doc_indices),
        start=starts,
        length=lengths,
        doc_tokens=doc_tokens[doc_indices],
        offset=token_offsets[:-1]
        - np.repeat(token_offsets[piece_offsets[:-1]], piece_counts),
    )
    return (
        np.where(np.isin(n_tokens, tiers), n_tokens, tiers[-1]),
        n_tokens,
        segment_sums(lengths**2, piece_offsets),
        gather_byte_ranges(ids, source_starts, source_starts + lengths, piece_counts),
        pieces,
    )
