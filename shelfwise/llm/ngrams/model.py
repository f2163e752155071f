"""Train a trigram language model on a full corpus and score documents with it.

The model is not pruned, so it grows with the corpus. Instead of being broadcast, it is stored as
similarly sized shards in a shared folder, and each token is shuffled to the task that memory-maps
its shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from shelfwise.llm.ngrams import parcels
from shelfwise.llm.ngrams.shards import (
    QUANTIZATION_SCALE,
    compute_backoff_scores,
    lookup_scores,
    hash_bigrams,
    write_shard,
)
from shelfwise.llm.ngrams.trie import Trie
from shelfwise.llm.ngrams.vocabulary import (
    BLOCK_BYTES,
    END,
    UNKNOWN,
    TokenBlock,
    Unigrams,
    encode,
    build_vocabulary,
    one_list,
    read_blocks,
    split_into_blocks,
    count_training_documents,
)
from shelfwise.llm.support.arrays import (
    mix64,
    segment_ids,
    mark_run_starts,
    run_offsets,
    segment_sums,
)
from shelfwise.llm.support.batches import Batches, Columns, map_batches, split_batches
from shelfwise.llm.support.corpus import select_texts
from shelfwise.llm.support.scratch import Scratch, new_scratch_path, materialize
from shelfwise.sources import files

SHARD_TOKENS = 400_000
NUM_PASSES = 2

_TOKEN_BATCH_SIZE = 250_000
_PAYLOAD_BATCH_BYTES = 2 << 20
_BASE_SCORE_FIELDS = {
    "doc_id": "long",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
}


@dataclass(frozen=True)
class _ShardMetadata:
    """Model metadata that tasks need to locate shards and compute scores."""

    folder: str
    count: int
    unigrams: Unigrams

    def path(self, shard_id: int) -> str:
        return f"{self.folder}/shards/{shard_id:08d}.trie"

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.count)).astype(np.min_scalar_type(self.count))


class TrigramModel:
    """A trigram model saved to ``folder`` by ``train_and_score``."""

    def __init__(self, spark: SparkSession, folder: str):
        num_docs, num_shards = spark.read.parquet(f"{folder}/summary").first()
        self.folder = files.qualify_path(spark, folder)
        self.vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        self._shards = _ShardMetadata(
            self.folder, num_shards, Unigrams.of(self.vocabulary, num_docs)
        )

    def score(
        self, docs: DataFrame, passes: int = NUM_PASSES, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Score new documents in the same way as ``train_and_score``."""
        spark = docs.sparkSession
        with Scratch(spark) as scratch:
            with Scratch(spark) as encode_scratch:
                blocks_df = encode_scratch.store(
                    _prepare_blocks(docs, lit(False), block_bytes)
                )
                encoded_df = scratch.store(
                    encode(blocks_df, self.vocabulary, encode_scratch)
                )
            return _score_documents(encoded_df, self._shards, passes, scratch)


def train_and_score(
    docs: DataFrame,
    learn: Column | None = None,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
    passes: int = NUM_PASSES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the selected documents, save it, and score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so a null
    or empty text has one token. Each input row produces one output row, and duplicate rows are
    not deduplicated for training. If there are no training rows, all scores are 0. The last three
    arguments only affect how the work is partitioned.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.

    Args:
        docs: Input documents.
        learn: Predicate on ``doc_id`` and ``text`` that selects training rows. Defaults to all rows.
        folder: New output folder for the model. Must be accessible to all executors.
        shard_tokens: Target number of training tokens per shard.
        passes: Number of lookup passes. Each pass needs about ``1 / passes`` of the shuffle space.
        block_bytes: Bytes of text per dictionary-encoded block when mapping words to ids.

    Returns:
        A DataFrame with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, and the text's log10 probability under an add-one smoothed unigram model
        (``base_score``) and under the trigram model (``score``).
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder or new_scratch_path(spark, "trigrams"))
    with Scratch(spark) as scratch:
        with Scratch(spark) as encode_scratch:
            blocks_df = encode_scratch.store(
                _prepare_blocks(
                    docs, lit(True) if learn is None else learn, block_bytes
                )
            )
            vocabulary_df = materialize(
                build_vocabulary(blocks_df, encode_scratch), f"{folder}/vocabulary"
            )
            num_docs = count_training_documents(blocks_df)
            encoded_df = scratch.store(encode(blocks_df, vocabulary_df, encode_scratch))
        unigrams = Unigrams.of(vocabulary_df, num_docs)
        shards = _ShardMetadata(
            folder, max(math.ceil(unigrams.tokens / shard_tokens), 1), unigrams
        )
        _build_shards(encoded_df, shards, shard_tokens)
        # Write the summary last so that a partially written model cannot be loaded.
        summary_df = spark.range(1).select(lit(num_docs), lit(shards.count))
        materialize(
            summary_df.toDF("documents", "shards").coalesce(1), f"{folder}/summary"
        )
        return _score_documents(encoded_df, shards, passes, scratch)


def _prepare_blocks(docs: DataFrame, learn: Column, block_bytes: int) -> DataFrame:
    texts_df = select_texts(docs).withColumn("learn", coalesce(learn, lit(False)))
    return split_into_blocks(texts_df, block_bytes)


def _build_shards(
    encoded_df: DataFrame, shards: _ShardMetadata, shard_tokens: int
) -> None:
    def write_partition(batches: Batches) -> Iterator[Columns]:
        for shard_id, shard_batches in groupby(
            _group_by_shard(batches), key=lambda item: item[0]
        ):
            trigrams = np.zeros((4, 0), np.int64)
            compaction_threshold = 2 * shard_tokens
            for _, batch in shard_batches:
                trigrams = np.hstack(
                    [trigrams, parcels.decode_varints(batch["parcel"], 4)[0]]
                )
                # Merge duplicates: many blocks emit the same trigrams for a very frequent bigram.
                if trigrams.shape[1] > compaction_threshold:
                    trigrams = np.stack(_aggregate_counts(*trigrams))
                    compaction_threshold = max(
                        compaction_threshold, 2 * trigrams.shape[1]
                    )
            write_shard(shards.path(shard_id), trigrams, shards.unigrams)
            yield ([shard_id],)

    counts_df = map_batches(
        encoded_df,
        partial(_route_counts_to_shards, shards=shards),
        "shard long, parcel binary",
    )
    # Write a file for every shard, so a missing file is always an error rather than an empty shard.
    placeholders_df = encoded_df.sparkSession.range(shards.count).withColumn(
        "parcel", lit(b"")
    )
    partitioned_df = (
        counts_df.union(placeholders_df)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    with Scratch(encoded_df.sparkSession) as scratch:
        scratch.store(map_batches(partitioned_df, write_partition, "shard long"))


def _score_documents(
    encoded_df: DataFrame, shards: _ShardMetadata, passes: int, scratch: Scratch
) -> DataFrame:
    passes = min(passes, shards.count)
    partial_score_dfs = []
    for pass_index in range(passes):
        route_tokens = partial(
            _route_tokens_to_shards, shards=shards, turn=pass_index, passes=passes
        )
        lookups_df = map_batches(
            encoded_df, route_tokens, "shard long, block long, parcel binary"
        )
        # Any task can memory-map any shard, so Spark can split partitions skewed by a frequent bigram.
        partitioned_df = lookups_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        score_payloads = partial(_score_payloads, shards=shards)
        partial_score_dfs.append(
            scratch.store(
                map_batches(partitioned_df, score_payloads, "block long, parcel binary")
            )
        )

    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _BASE_SCORE_FIELDS.items()
    )
    compute_base_scores = partial(_compute_base_scores, unigrams=shards.unigrams)
    base_scores_df = map_batches(
        encoded_df,
        compute_base_scores,
        f"block long, {array_fields}, steps array<long>",
    )
    cogrouped = base_scores_df.groupBy("block").cogroup(
        reduce(DataFrame.union, partial_score_dfs).groupBy("block")
    )
    scalar_fields = ", ".join(
        f"{name} {dtype}" for name, dtype in _BASE_SCORE_FIELDS.items()
    )
    train_tokens = lit(shards.unigrams.tokens).cast("long").alias("train_tokens")
    scores_df = cogrouped.applyInArrow(
        _combine_scores, f"{scalar_fields}, score double"
    )
    return materialize(
        scores_df.select(
            "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )
    )


def _iter_trigrams(block: TokenBlock) -> Iterator[list[np.ndarray]]:
    """Yield batches of (document index, u, v, w) columns, with one row per token w in the block."""
    padded = np.append([END, END], block.tokens)
    columns = segment_ids(np.diff(block.offsets)), padded[:-2], padded[1:-1], padded[2:]
    for start in range(0, len(block.tokens), _TOKEN_BATCH_SIZE):
        yield [column[start : start + _TOKEN_BATCH_SIZE] for column in columns]


def _aggregate_counts(
    u: np.ndarray, v: np.ndarray, w: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Sum the counts of identical trigrams."""
    order = np.argsort(mix64(hash_bigrams(v, w) + u.astype(np.uint64)))
    u, v, w = u[order], v[order], w[order]
    offsets = run_offsets(mark_run_starts(u, v, w))
    return [
        *(ids[offsets[:-1]] for ids in (u, v, w)),
        segment_sums(counts[order], offsets),
    ]


def _route_counts_to_shards(
    batches: Batches, shards: _ShardMetadata
) -> Iterator[Columns]:
    for block in read_blocks(batches):
        for doc_indices, *id_columns in _iter_trigrams(block):
            is_training = block.learn[doc_indices]
            trigrams = _aggregate_counts(
                *(ids[is_training] for ids in id_columns),
                np.ones(is_training.sum(), np.int64),
            )
            shard_ids = shards.of(hash_bigrams(trigrams[1], trigrams[2]))
            order = np.argsort(shard_ids, kind="stable")
            offsets = run_offsets(mark_run_starts(shard_ids[order]))
            payloads = parcels.encode_varints(
                [column[order] for column in trigrams], offsets
            )
            yield shard_ids[order[offsets[:-1]]], payloads


def _route_tokens_to_shards(
    batches: Batches, shards: _ShardMetadata, turn: int, passes: int
) -> Iterator[Columns]:
    for block in read_blocks(batches):
        for doc_indices, u, v, w in _iter_trigrams(block):
            shard_ids = shards.of(hash_bigrams(v, w))
            selected = np.flatnonzero(
                _is_in_vocabulary(v, w) & (shard_ids % passes == turn)
            )
            order = selected[np.argsort(shard_ids[selected], kind="stable")]
            offsets = run_offsets(mark_run_starts(shard_ids[order]))
            doc_deltas = parcels.delta_encode(doc_indices[order], offsets)
            payloads = parcels.encode_varints(
                [doc_deltas, u[order], v[order], w[order]], offsets
            )
            yield shard_ids[order[offsets[:-1]]], np.full(
                len(payloads), block.number
            ), payloads


def _score_payloads(batches: Batches, shards: _ShardMetadata) -> Iterator[Columns]:
    """Score each payload of tokens and emit a payload of per-document score sums."""
    for shard_id, batch in _group_by_shard(batches):
        columns, offsets = parcels.decode_varints(batch["parcel"], 4)
        scores = lookup_scores(
            Trie(shards.path(shard_id)), columns[1:], shards.unigrams
        )
        is_doc_start = columns[0] > 0
        is_doc_start[offsets[:-1]] = True
        doc_offsets = run_offsets(is_doc_start)
        doc_scores = [
            columns[0][is_doc_start],
            parcels.zigzag_encode(segment_sums(scores, doc_offsets)),
        ]
        yield batch["block"], parcels.encode_varints(
            doc_scores, np.searchsorted(doc_offsets, offsets)
        )


def _compute_base_scores(batches: Batches, unigrams: Unigrams) -> Iterator[Columns]:
    """Compute the metrics that need no shard lookup, including scores of out-of-vocabulary bigrams."""
    for block in read_blocks(batches):
        num_docs = len(block.doc_ids)
        quantized_scores = np.zeros(num_docs, np.int64)
        for doc_indices, _, v, w in _iter_trigrams(block):
            oov = np.flatnonzero(~_is_in_vocabulary(v, w))
            np.add.at(
                quantized_scores,
                doc_indices[oov],
                compute_backoff_scores(unigrams, v[oov], w[oov]),
            )
        counts = unigrams.count(block.tokens)
        n_known = segment_sums((counts > 0).astype(np.int64), block.offsets)
        base_scores = segment_sums(
            np.log10(unigrams.probability(counts)), block.offsets
        )
        metrics = (
            block.doc_ids,
            np.diff(block.offsets),
            n_known,
            base_scores,
            quantized_scores,
        )
        yield [block.number], *map(one_list, metrics)


def _combine_scores(own: pa.Table, replies: pa.Table) -> pa.Table:
    quantized_scores = own["steps"][0].values.to_numpy().copy()
    (doc_deltas, zigzag_sums), offsets = parcels.decode_varints(
        replies["parcel"].combine_chunks(), 2
    )
    np.add.at(
        quantized_scores,
        parcels.delta_decode(doc_deltas, offsets),
        parcels.zigzag_decode(zigzag_sums),
    )
    return pa.table(
        {name: own[name][0].values for name in _BASE_SCORE_FIELDS}
        | {"score": quantized_scores / QUANTIZATION_SCALE}
    )


def _is_in_vocabulary(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    return (v != UNKNOWN) & (w != UNKNOWN)


def _group_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split payloads that are already sorted by shard into size-bounded, single-shard batches."""
    for batch in split_batches(batches, "parcel", _PAYLOAD_BATCH_BYTES):
        shard_ids = batch["shard"].to_numpy()
        offsets = run_offsets(mark_run_starts(shard_ids)).tolist()
        for start, end in zip(offsets, offsets[1:]):
            yield int(shard_ids[start]), batch[start:end]
