"""Benchmark decontamination using latent semantic retrieval and word-level verification.

The benchmark is the query set. It is split into blocks of bounded size, each with its own latent
space, and every block is matched against every corpus passage without a shuffle.
Several blocks share one corpus scan, so each text is split into passages only once per scan.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, struct, xxhash64

from shelfwise.llm.leaks.checks import Item, LeakDetectionConfig, CandidatePrefilter
from shelfwise.llm.leaks.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentIndex,
    Passages,
    compute_corpus_stats,
    adjust_idf_for_duplicates,
    fit_index,
    compute_passage_weights,
)
from shelfwise.llm.support.arrays import mark_run_starts
from shelfwise.llm.support.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    slices_by_size,
)
from shelfwise.llm.support.corpus import (
    KEY_COLUMNS,
    key_to_doc_id,
    select_keyed_texts,
    select_exact_columns,
    sanitize_utf8,
    drop_by_keys,
)
from shelfwise.llm.support.scale import broadcast_if_small
from shelfwise.llm.support.scratch import Scratch, materialize
from shelfwise.llm.support.words import TokenizedTexts, tokenize_normalized

RANK = 128
BLOCK_BYTES = 128 << 10
BLOCKS_PER_SCAN = 8

_HIT_SCHEMA = "doc_key long, text_hash long, item_id long, overlap double, answered boolean, cosine double"


@dataclass(frozen=True)
class _BenchmarkBlock:
    item_ids: pa.Array
    items: Sequence[Item]
    screen: CandidatePrefilter
    queries: Passages
    index: LatentIndex


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
    rank: int = RANK,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_scan: int = BLOCKS_PER_SCAN,
) -> DataFrame:
    """Find all (document, benchmark item) pairs where the document copies or paraphrases the item.

    Matching ignores case and punctuation. Null and empty texts on either side never match, and
    duplicate rows count once. Term weights and the latent space are fitted on all passages.
    Long texts are not truncated, extra columns are ignored, and an empty input returns no rows.

    Args:
        docs: Documents to search.
        benchmark: Benchmark items with ``item_id``, ``text`` and optionally ``answer``.
        rules: Leak detection thresholds.
        rank: Number of latent dimensions.
        block_bytes: Approximate size of a benchmark block. Blocks are collected to the driver one
            at a time, and each has its own latent space.
        blocks_per_scan: Number of blocks broadcast together. Does not affect the result.

    Returns:
        A materialized DataFrame with ``doc_id``, the document key columns, ``item_id``, and the
        ``overlap``, ``answered`` and ``cosine`` of each pair's best match.
    """
    spark = docs.sparkSession
    corpus = select_keyed_texts(docs).select(
        *KEY_COLUMNS, sanitize_utf8(col("text")).alias("text")
    )
    idf, shingle_counts = compute_corpus_stats(corpus.select("text"))

    with Scratch(spark) as scratch:
        weighted_passages = scratch.store(
            compute_passage_weights(corpus.select("text"), shingle_counts)
        )
        idf, total_weight = adjust_idf_for_duplicates(idf, weighted_passages)
        fit_fn = partial(fit_index, weighted_passages, total_weight, idf=idf, rank=rank)
        item_batches = _iter_benchmark_blocks(benchmark, block_bytes)
        indexed_blocks = filter(
            None, (_index_block(batch, fit_fn, rules) for batch in item_batches)
        )
        hit_dfs = [spark.createDataFrame([], _HIT_SCHEMA).limit(0)]
        for blocks in batched(indexed_blocks, blocks_per_scan):
            hit_dfs.append(scratch.store(_search_corpus(corpus, blocks, rules)))
        best_match = F.max(struct("overlap", "answered", "cosine")).alias("best")
        pairs = (
            reduce(DataFrame.union, hit_dfs)
            .groupBy(*KEY_COLUMNS, "item_id")
            .agg(best_match)
        )
        doc_id = key_to_doc_id(col("doc_key")).alias("doc_id")
        return materialize(pairs.select(doc_id, *KEY_COLUMNS, "item_id", "best.*"))


def summarize_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_leaks`` into one summary row per row of ``docs``.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items``, and the ``overlap``, ``answered``, ``cosine`` and
        ``item_id`` of the best match, ranked by those columns in that order. Clean documents have
        zero scores and a null ``item_id``.
    """
    best_match = F.max(struct("overlap", "answered", "cosine", "item_id")).alias("best")
    leaks_per_doc = leaks.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("n_items"), best_match
    )
    return (
        select_keyed_texts(docs)
        .join(leaks_per_doc, list(KEY_COLUMNS), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "best.*",
        )
        .fillna({"n_items": 0, "overlap": 0.0, "answered": False, "cosine": 0.0})
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop documents that leak a benchmark item and return the remaining rows unchanged."""
    return drop_by_keys(docs, broadcast_if_small(find_leaks(docs, benchmark, rules)))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    has_answers = "answer" in benchmark.columns
    items = select_exact_columns(
        benchmark, "item_id", "text", *["answer"] * has_answers
    ).select(
        col("item_id").cast("long"),
        sanitize_utf8(col("text")).alias("text"),
        sanitize_utf8(col("answer") if has_answers else lit(None)).alias("answer"),
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0] or 0
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(num_blocks):
        table = (
            items.filter(pmod(xxhash64("*"), num_blocks) == block_idx)
            .distinct()
            .toArrow()
        )
        sort_keys = [(name, "ascending") for name in items.columns]
        yield from table.sort_by(sort_keys).combine_chunks().to_batches()


def _index_block(
    batch: pa.RecordBatch,
    fit_fn: Callable[[Passages], LatentIndex],
    rules: LeakDetectionConfig,
) -> _BenchmarkBlock | None:
    batch = batch.filter(
        tokenize_normalized(batch["text"]).counts >= max(rules.min_item_words, 1)
    )
    if not len(batch):
        return None
    words = tokenize_normalized(batch["text"])
    answers = tokenize_normalized(batch["answer"])
    hashes = words.hashes()
    queries = Passages.of_queries(hashes, words.counts)
    index = fit_fn(queries)
    items = [
        Item(
            item_hashes.tolist(),
            index.space.word_weights(item_hashes).tolist(),
            (
                answer_hashes
                if answer_hashes.size
                else item_hashes[-rules.closing_words :]
            ).tolist(),
        )
        for item_hashes, answer_hashes in zip(
            np.split(hashes, words.offsets[1:-1]),
            np.split(answers.hashes(), answers.offsets[1:-1]),
        )
    ]
    return _BenchmarkBlock(
        batch["item_id"], items, CandidatePrefilter(items), queries, index
    )


def _search_corpus(
    corpus: DataFrame, blocks: Sequence[_BenchmarkBlock], rules: LeakDetectionConfig
) -> DataFrame:
    def search_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            hashes = words.hashes()
            passages = Passages.of_corpus(hashes, words.counts)
            for block in blocks:
                if hits := list(
                    _verify_candidates(words, hashes, passages, block, rules)
                ):
                    rows, item_indices, *metrics = map(list, zip(*hits))
                    keys = [batch[name].take(rows) for name in KEY_COLUMNS]
                    yield *keys, block.item_ids.take(item_indices), *metrics

    return map_batches(corpus, search_partition, _HIT_SCHEMA)


def _verify_candidates(
    words: TokenizedTexts,
    hashes: np.ndarray,
    passages: Passages,
    block: _BenchmarkBlock,
    rules: LeakDetectionConfig,
) -> Iterator[tuple]:
    """Yield ``(row, item_index, overlap, answered, cosine)`` for each verified candidate."""
    rows, item_indices, starts, lengths, cosines = _find_candidates(
        words, passages, block, rules
    )
    for chunk in slices_by_size(lengths * hashes.itemsize):
        prefilter_mask = block.screen.may_leak(
            hashes, starts[chunk], lengths[chunk], item_indices[chunk], rules
        )
        for i in chunk.start + np.flatnonzero(prefilter_mask):
            span = hashes[starts[i] : starts[i] + lengths[i]].tolist()
            if result := block.items[item_indices[i]].check(span, rules):
                yield rows[i], item_indices[i], *result, round(float(cosines[i]), 3)


def _find_candidates(
    words: TokenizedTexts,
    passages: Passages,
    block: _BenchmarkBlock,
    rules: LeakDetectionConfig,
) -> list[np.ndarray]:
    """Return each candidate span's row, item index, offset in ``words``, length and cosine."""
    item_sizes = block.screen.sizes[block.queries.rows]
    # An item shorter than a stride covers less of a passage, so it needs a lower cosine threshold.
    min_cosines = rules.min_cosine * np.sqrt(
        np.minimum(item_sizes / STRIDE, 1), dtype=np.float32
    )
    passage_indices, query_indices, cosines = block.index.search(passages, min_cosines)
    rows = passages.rows[passage_indices]
    item_indices = block.queries.rows[query_indices]
    item_sizes = item_sizes[query_indices]

    # Deduplicate candidates that align the start of an item to the same window of a text.
    margins = np.maximum(item_sizes // 2, STRIDE)
    starts = (
        (passages.starts[passage_indices] - block.queries.starts[query_indices])
        // margins
        * margins
    )
    order = np.lexsort((-cosines, starts, item_indices, rows))
    best_indices = order[
        mark_run_starts(rows[order], item_indices[order], starts[order])
    ]

    ends = (
        starts
        + 2 * margins
        + PASSAGE_WORDS
        + item_sizes
        + block.screen.answer_sizes[item_indices]
    )
    starts = np.maximum(starts - margins, 0)
    ends = np.minimum(ends, words.counts[rows])
    span_columns = (
        rows,
        item_indices,
        words.offsets[rows] + starts,
        ends - starts,
        cosines.clip(0, 1),
    )
    return [column[best_indices] for column in span_columns]
