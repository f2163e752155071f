"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into d + 2 blocks, fingerprints that differ in at most d bits match in at least two blocks
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Candidates are found by joining
on every pair of blocks and then verified by Hamming distance. Fingerprints in an oversized bucket
can differ only in the remaining bits, which are recursively split into blocks. This finds every
matching pair without an all-pairs comparison of any large bucket.
"""

import json
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, explode, from_json, lit, struct

from shelfwise.llm.support.arrays import lengths_to_offsets, segment_ids, concat_ranges
from shelfwise.llm.support.batches import make_text_udf, unpack_binary_array
from shelfwise.llm.support.corpus import (
    KEY_COLUMNS,
    key_to_doc_id,
    select_keyed_texts,
    keep_by_keys,
)
from shelfwise.llm.support.scale import salted_join
from shelfwise.llm.support.scratch import Scratch, materialize
from shelfwise.llm.support.words import SPACE, tokenize_whitespace
from shelfwise.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Larger buckets are split further instead of being compared pairwise.
MAX_BUCKET_SIZE = 64

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text from its ASCII-lowercased word shingles.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text shorter than
    ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Each input row produces one output row, including duplicates. Null and blank texts have
    fingerprint 0 and are matched like any other. A component's id is null only if all its ids are.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest id), the key
        columns, and ``leads``, which is true if the row's key is the smallest in its component.
    """
    fingerprinted = select_keyed_texts(docs).withColumn(
        "fingerprint", fingerprint(col("text"), shingle_words)
    )
    fingerprints = materialize(fingerprinted.drop("text"))
    with Scratch(docs.sparkSession) as scratch:
        distinct_fingerprints = scratch.store(
            fingerprints.groupBy("fingerprint").agg(
                count("*").alias("copies"), F.min(struct(*KEY_COLUMNS)).alias("leader")
            )
        )
        edges = find_similar_pairs(
            distinct_fingerprints.select("fingerprint"), max_distance, scratch
        )
        groups = materialize(
            _assign_component_leaders(distinct_fingerprints, edges, scratch)
        )
    return salted_join(
        fingerprints, groups, ["fingerprint"], "copies", KEY_COLUMNS
    ).select(
        "doc_id",
        "fingerprint",
        key_to_doc_id(col("leader.doc_key")).alias("component_id"),
        *KEY_COLUMNS,
        (struct(*KEY_COLUMNS) == col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_near_duplicates`` group, unchanged."""
    return keep_by_keys(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("leads")
    )


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Returns:
        Rows of ``node`` and ``parent``, where ``parent < node``. A pair may appear more than once.
    """
    # A bucket with at most max_distance free bits can't be split, so it must be treated as small.
    max_bucket = max(max_bucket, 2**max_distance)
    bucket_keys = ["mask", "block"]
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    pair_dfs = []
    while masks:
        bucketed = _explode_blocking_keys(pending, masks, max_distance)
        bucket_sizes = scratch.store(
            bucketed.groupBy(*bucket_keys).count().filter(col("count") > 1)
        )
        with_sizes = scratch.store(
            salted_join(bucketed, bucket_sizes, bucket_keys, "count", ["fingerprint"])
        )
        is_small = col("count") <= max_bucket
        small_buckets = with_sizes.filter(is_small).select(*bucket_keys, "fingerprint")
        hamming_distance = bit_count(col("node").bitwiseXOR(col("parent")))
        pair_dfs.append(
            small_buckets.toDF(*bucket_keys, "node")
            .join(small_buckets.toDF(*bucket_keys, "parent"), bucket_keys)
            .filter((col("parent") < col("node")) & (hamming_distance <= max_distance))
            .select("node", "parent")
        )
        pending = with_sizes.filter(~is_small)
        masks = [
            row.mask
            for row in bucket_sizes.filter(~is_small)
            .select("mask")
            .distinct()
            .collect()
        ]
    return reduce(DataFrame.union, pair_dfs)


def _explode_blocking_keys(
    fingerprints: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Emit a blocking key for each refinement of a fingerprint's ``mask`` (bits that must match)."""
    refinements_json = json.dumps(
        {mask: _refine_mask(mask, max_distance) for mask in masks}
    )
    refined_masks = from_json(lit(refinements_json), "map<string,array<long>>")[
        col("mask").cast("string")
    ]
    exploded = fingerprints.select("fingerprint", explode(refined_masks).alias("mask"))
    if len(masks) > 1:
        exploded = exploded.distinct()
    return exploded.withColumn("block", col("fingerprint").bitwiseAND(col("mask")))


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return wider masks such that any ``max_distance`` bits outside ``mask`` are excluded by one."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    num_blocks = min(max_distance + 2, len(free_bits))
    boundaries = [
        len(free_bits) * block // num_blocks for block in range(num_blocks + 1)
    ]
    blocks = [
        sum(free_bits[start:end]) for start, end in zip(boundaries, boundaries[1:])
    ]
    return [
        (2**63 - 1 - sum(excluded)) % 2**64 - 2**63
        for excluded in combinations(blocks, max_distance)
    ]


def _assign_component_leaders(
    fingerprints: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replace each connected fingerprint's ``leader`` with the smallest one in its component."""
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected = scratch.store(fingerprints.join(components, "fingerprint"))
    leaders = scratch.store(
        connected.groupBy("component").agg(
            F.min("leader").alias("leader"), count("*").alias("size")
        )
    )
    with_leaders = salted_join(
        connected.drop("leader"), leaders, ["component"], "size", ["fingerprint"]
    )
    singletons = fingerprints.join(connected, "fingerprint", "left_anti")
    return singletons.unionByName(with_leaders.select(*fingerprints.columns))


def _compute_fingerprints(batch: pa.Array, shingle_words: int) -> np.ndarray:
    words = tokenize_whitespace(batch)
    word_bytes, word_offsets = unpack_binary_array(words.spellings())
    joined = np.insert(word_bytes, word_offsets[1:], SPACE).tobytes()
    joined_offsets = lengths_to_offsets(np.diff(word_offsets) + 1)

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    rows = segment_ids(shingle_counts)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    hash_fn = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(batch), 64))
    for offset in range(0, len(rows), _SHINGLE_BATCH_SIZE):
        chunk_rows, starts = (
            column[offset : offset + _SHINGLE_BATCH_SIZE]
            for column in (rows, shingle_starts)
        )
        spans = zip(
            joined_offsets[starts].tolist(),
            (joined_offsets[starts + widths[chunk_rows]] - 1).tolist(),
        )
        hashes = np.array(
            [hash_fn(joined[start:end], HASH_SEED) for start, end in spans], "<u8"
        )
        bit_counts[chunk_rows[0] : chunk_rows[-1] + 1] += _count_set_bits(
            hashes, chunk_rows - chunk_rows[0]
        )
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8")


def _count_set_bits(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each row's hashes, using histograms of byte values."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    histograms = (
        np.bincount(rows * 256 + byte_values, minlength=(rows[-1] + 1) * 256).reshape(
            -1, 256
        )
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack([counts @ byte_to_bits for counts in histograms])
