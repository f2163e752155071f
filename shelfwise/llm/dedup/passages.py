"""Remove passages copied from earlier documents, even with edits, using seed-chain-align.

1. Reduce each text to the minimizers of its word k-mers, so that two texts sharing
   ``seed_words + window - 1`` consecutive words also share a seed.
2. Join each occurrence of a seed to its first occurrence, a recent one, and one with the same
   context (the words that follow). This finds most copies with linear work.
3. Build collinear chains from the matches of each document pair, applying gap costs.
4. Fetch only the source excerpt around each chain and align it with the copy.
5. Search for each occurrence not yet covered by a passage among all earlier occurrences of its
   seed, using the surrounding words. Chain and align the resulting matches in the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exists,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm.dedup.alignment import align_chain
from shelfwise.llm.dedup.chaining import Fragment, find_collinear_chains
from shelfwise.llm.dedup.cutting import remove_ranges
from shelfwise.llm.dedup.surroundings import ContextSketchIndex, build_context_sketches
from shelfwise.llm.support import arrays
from shelfwise.llm.support.batches import (
    Batches,
    Columns,
    to_binary_array,
    gather_byte_ranges,
    flatten_struct_lists,
    map_batches,
    to_struct_lists,
    split_batches,
    slices_by_size,
    unpack_binary_array,
    rebatch_by_group,
)
from shelfwise.llm.support.corpus import KEY_COLUMNS, key_to_doc_id, select_keyed_texts
from shelfwise.llm.support.scale import (
    MAX_BROADCAST_ROWS,
    MAX_HEAVY_KEYS,
    ROWS_PER_SALT_BUCKET,
    salted_join,
    sieve,
)
from shelfwise.llm.support.scratch import Scratch, materialize
from shelfwise.llm.support.words import TokenizedTexts, tokenize_whitespace
from shelfwise.operators.skew import SemiJoinFilter

_OCCURRENCE_KEY = (*KEY_COLUMNS, "start")
_SOURCE_KEY = ("source_key", "source_hash")
_PAIR_KEY = (*KEY_COLUMNS, *_SOURCE_KEY)
_EXCERPT_KEY = (*_SOURCE_KEY, "first", "last")
_PASSAGE_COLUMNS = (
    "source_key",
    "start",
    "end",
    "source_start",
    "source_end",
    "matches",
    "edits",
)

_NO_CONTEXT = 0
_OCCURRENCES_PER_BLOCK = 1 << 14

_CHAIN_SCHEMA = (
    "doc_key long, text_hash long, source_key long, source_hash long, first int, last int, "
    "fragments array<struct<start:int,source_start:int,span:int>>"
)
_EXCERPT_SCHEMA = (
    "source_key long, source_hash long, first int, last int, count long, stretch binary"
)
_SKETCH_SCHEMA = (
    "doc_key long, text_hash long, start int, seed long, open int, sketch binary"
)
_MATCH_SCHEMA = (
    "doc_key long, text_hash long, source_key long, source_hash long, "
    "start int, shift int, span int"
)
_PASSAGE_SCHEMA = ", ".join(
    f"{name} long" for name in (*KEY_COLUMNS, *_PASSAGE_COLUMNS)
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, passages array<struct<start:long,end:long,"
    "source_id:long,source_start:long,source_end:long,identity:double>>, text binary"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds and search parameters for detecting copied passages.

    Attributes:
        min_words: Minimum passage length, in words.
        min_identity: Minimum fraction of matching words in a passage's alignment.
        max_gap: Maximum number of consecutive inserted, deleted or substituted words in a passage.
        seed_words: Seed (k-mer) length, in words.
        window: Minimizer window size: one seed is selected from this many consecutive k-mers.
        gap_cost: Chaining penalty per skipped word.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 25
    seed_words: int = 5
    window: int = 12
    gap_cost: float = 0.04

    @property
    def context_kmers(self) -> int:
        """Minimum number of shared k-mers in a verbatim passage, counting from its first seed."""
        return max(self.min_words - self.window - self.seed_words + 2, 1)

    @property
    def reach(self) -> int:
        """Number of words needed on each side of a seed to tell whether it is in a passage."""
        return self.min_words + self.seed_words


def remove_copied_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages that each document shares with a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared ignoring ASCII case. The first document
    containing a passage keeps it; null ids sort last, and ties are broken by a hash of the text.
    Repetition within a document is preserved. Each input row produces one output row, and duplicate
    rows are treated as one document. Null and empty texts have no passages.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``; ``n_words`` and ``n_removed``; the remaining ``text``; and ``passages``, each
        with word offsets ``start`` and ``end`` (exclusive), ``source_id``, ``source_start``,
        ``source_end`` and ``identity``.
    """
    corpus = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    with Scratch(docs.sparkSession) as scratch:
        occurrences, hot_seeds = _find_repeated_seeds(corpus, rules, scratch)
        passages = _build_passages(
            _find_likely_matches(occurrences, hot_seeds, rules), corpus, rules, scratch
        )
        remaining_matches = _find_remaining_matches(
            occurrences, hot_seeds, passages, corpus, rules, scratch
        )
        passages = passages.union(
            _build_passages(remaining_matches, corpus, rules, scratch)
        )
        passage = struct(*_PASSAGE_COLUMNS)
        doc_passages = materialize(
            passages.groupBy(*KEY_COLUMNS).agg(collect_list(passage).alias("found"))
        )
    candidates, unmatched = sieve(corpus, doc_passages.select(*KEY_COLUMNS))
    rows = candidates.join(doc_passages, list(KEY_COLUMNS), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    cleaned = map_batches(rows.drop(*KEY_COLUMNS), _remove_passages, _RESULT_SCHEMA)
    passages_col = transform(
        "passages", lambda p: p.withField("source_id", key_to_doc_id(p.source_id))
    )
    return cleaned.withColumns(
        {"passages": passages_col, "text": col("text").cast("string")}
    )


def _find_repeated_seeds(
    corpus: DataFrame, rules: PassageDedupConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences of repeated seeds, and the hot seeds that exceed one salt bucket."""
    occurrence = struct(*_OCCURRENCE_KEY)
    with Scratch(corpus.sparkSession) as local_scratch:
        schema = "doc_key long, text_hash long, start int, seed long, context int"
        # Computed twice to save disk: materialized seeds would coexist with their shuffle, the largest.
        seeds = map_batches(
            corpus.drop("doc_id"), partial(_extract_seeds, rules=rules), schema
        )
        seed_counts = seeds.groupBy("seed").agg(
            count("*").alias("count"), F.min(occurrence).alias("first")
        )
        repeated_seeds = local_scratch.store(seed_counts.filter(col("count") > 1))
        occurrences = salted_join(
            seeds, repeated_seeds, ["seed"], "count", KEY_COLUMNS
        ).drop("lane")
        hot_seeds = repeated_seeds.filter(col("count") > ROWS_PER_SALT_BUCKET).drop(
            "first"
        )
        return scratch.store(occurrences), scratch.store(hot_seeds)


def _find_likely_matches(
    occurrences: DataFrame, hot_seeds: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Pair each occurrence with its seed's first one, a recent one, and one with the same context."""
    occurrence = struct(*_OCCURRENCE_KEY)
    # Hot seeds are salted by context, so occurrences with equal contexts share a window partition.
    # Heavy-hitter contexts are salted by document instead and carry their first occurrence (leader).
    occurrences = occurrences.join(
        broadcast(_find_heavy_hitters(occurrences, hot_seeds)),
        ["seed", "context"],
        "left",
    )
    salt_by_document = col("leader").isNotNull() | (col("context") == _NO_CONTEXT)
    salt_hash = when(salt_by_document, xxhash64(*KEY_COLUMNS)).otherwise(
        xxhash64("context")
    )
    num_salts = F.pow(2, ceil(log2(ceil(col("count") / ROWS_PER_SALT_BUCKET)))).cast(
        "long"
    )
    occurrences = occurrences.withColumn("part", pmod(salt_hash, num_salts))
    recent_match = lag(occurrence).over(
        Window.partitionBy("seed", "part").orderBy(*_OCCURRENCE_KEY)
    )
    context_window = Window.partitionBy("seed", "part", "context").orderBy(
        *_OCCURRENCE_KEY
    )
    context_match = coalesce(lag(occurrence).over(context_window), "leader")
    other_matches = array_except(array("first", "recent"), array("alike"))
    return (
        occurrences.withColumn("recent", recent_match)
        .withColumn("alike", when(col("context") != _NO_CONTEXT, context_match))
        .select(
            *KEY_COLUMNS,
            "start",
            posexplode(array_prepend(other_matches, col("alike"))),
        )
        .select(
            *KEY_COLUMNS,
            "start",
            "col.*",
            expr(f"if(pos = 0, {rules.context_kmers}, 1)"),
        )
        .toDF(*KEY_COLUMNS, "start", *_SOURCE_KEY, "source_start", "span")
        .filter("source_key < doc_key OR source_hash != text_hash")
        .withColumn("shift", col("source_start") - col("start"))
    )


def _find_remaining_matches(
    occurrences: DataFrame,
    hot_seeds: DataFrame,
    passages: DataFrame,
    corpus: DataFrame,
    rules: PassageDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Match occurrences not yet covered by a passage (flagged ``open``) against all earlier ones."""
    spans = passages.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    if passages.count() <= MAX_BROADCAST_ROWS:
        spans = broadcast(spans)
    start = col("start")
    is_covered = exists(
        "spans", lambda span: start.between(span.start, span.end - rules.seed_words)
    )
    is_uncovered = (~coalesce(is_covered, lit(False))).cast("int").alias("open")

    def flag_uncovered(df: DataFrame) -> DataFrame:
        return df.join(spans, list(KEY_COLUMNS), "left").select(
            *_OCCURRENCE_KEY, "seed", is_uncovered
        )

    later_occurrences = occurrences.filter(
        "first.doc_key < doc_key OR first.text_hash != text_hash"
    )
    with Scratch(corpus.sparkSession) as local_scratch:
        uncovered_seeds = local_scratch.store(
            flag_uncovered(later_occurrences)
            .filter("open = 1")
            .select("seed")
            .distinct()
        )
        sketch_requests = scratch.store(
            flag_uncovered(SemiJoinFilter(uncovered_seeds).matching(occurrences))
            .groupBy(*KEY_COLUMNS)
            .agg(collect_set(struct("start", "open")).alias("wanted"))
        )
    sketches = map_batches(
        _join_text(sketch_requests, corpus),
        partial(_compute_sketches, rules=rules),
        _SKETCH_SCHEMA,
    )

    # Split very frequent seeds into blocks, with one group per pair of blocks so no pair is missed.
    oversized_seeds = hot_seeds.filter(col("count") > _OCCURRENCES_PER_BLOCK)
    oversized_seeds = oversized_seeds.orderBy(desc("count"), "seed").limit(
        MAX_HEAVY_KEYS
    )
    num_blocks = coalesce(ceil(col("count") / _OCCURRENCES_PER_BLOCK), lit(1))
    block_id = pmod(xxhash64(*_OCCURRENCE_KEY), num_blocks)
    group_id = xxhash64("seed", least(block_id, "other"), greatest(block_id, "other"))
    grouped = (
        sketches.join(broadcast(oversized_seeds), "seed", "left")
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(group_id.alias("group"), *_OCCURRENCE_KEY, "open", "sketch")
        .repartition("group")
        .sortWithinPartitions("group", *_OCCURRENCE_KEY)
    )
    return scratch.store(
        map_batches(grouped, partial(_search_sketches, rules=rules), _MATCH_SCHEMA)
    )


def _build_passages(
    matches: DataFrame, corpus: DataFrame, rules: PassageDedupConfig, scratch: Scratch
) -> DataFrame:
    """Chain and align the matches of each document pair, returning one row per passage."""
    with Scratch(corpus.sparkSession) as local_scratch:
        sorted_matches = matches.repartition(*_PAIR_KEY).sortWithinPartitions(
            *_PAIR_KEY, "shift", "start"
        )
        chains = local_scratch.store(
            map_batches(
                sorted_matches, partial(_chain_pairs, rules=rules), _CHAIN_SCHEMA
            )
        )
        chain = struct("source_key", "first", "fragments", "stretch")
        chains_by_doc = _join_source_excerpts(chains, corpus, local_scratch).groupBy(
            *KEY_COLUMNS
        )
        candidates = _join_text(
            chains_by_doc.agg(collect_list(chain).alias("chains")), corpus, chains
        )
        return scratch.store(
            map_batches(
                candidates, partial(_align_batches, rules=rules), _PASSAGE_SCHEMA
            )
        )


def _join_text(
    df: DataFrame, corpus: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Join ``text`` onto ``df``, one row per document. ``df`` or ``keys`` must be materialized."""
    # Prefilter the corpus to avoid shuffling texts that are not needed.
    filtered_corpus, _ = sieve(
        corpus.drop("doc_id"), (df if keys is None else keys).select(*KEY_COLUMNS)
    )
    return filtered_corpus.join(df, list(KEY_COLUMNS)).dropDuplicates(list(KEY_COLUMNS))


def _find_heavy_hitters(occurrences: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the most frequent ``(seed, context)`` pairs, with the first occurrence as ``leader``."""
    is_hot = col("count") > ROWS_PER_SALT_BUCKET
    return (
        SemiJoinFilter(shared.filter(is_hot).select("seed"))
        .matching(occurrences.filter(col("context") != _NO_CONTEXT))
        .groupBy("seed", "context")
        .agg(count("*").alias("count"), F.min(struct(*_OCCURRENCE_KEY)).alias("leader"))
        .filter(is_hot)
        .orderBy(desc("count"), "seed", "context")
        .limit(MAX_HEAVY_KEYS)
        .drop("count")
    )


def _join_source_excerpts(
    chains: DataFrame, corpus: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each chain's source excerpt as ``stretch``, extracting each distinct excerpt only once."""
    excerpt_requests = scratch.store(
        chains.groupBy(*_EXCERPT_KEY)
        .count()
        .groupBy(*_SOURCE_KEY)
        .agg(collect_list(struct("first", "last", "count")))
        .toDF(*KEY_COLUMNS, "wanted")
    )
    excerpts = scratch.store(
        map_batches(
            _join_text(excerpt_requests, corpus), _extract_excerpts, _EXCERPT_SCHEMA
        )
    )
    return salted_join(chains, excerpts, _EXCERPT_KEY, "count", KEY_COLUMNS)


def _kmers(hashes: np.ndarray, rules: PassageDedupConfig) -> np.ndarray:
    kmers = hashes
    for offset in range(1, rules.seed_words):
        kmers = kmers[:-1] * arrays.GOLDEN_RATIO + hashes[offset:]
    return arrays.mix64(kmers)


def _extract_seeds(batches: Batches, rules: PassageDedupConfig) -> Iterator[Columns]:
    for batch in split_batches(batches):
        words = tokenize_whitespace(batch["text"])
        kmers = _kmers(words.hashes(), rules)
        window_counts = np.maximum(
            words.counts - rules.seed_words - rules.window + 2, 0
        )
        positions = arrays.minimizers(kmers, rules.window)[
            arrays.concat_ranges(words.offsets[:-1], window_counts)
        ]
        positions = positions[arrays.mark_run_starts(positions)]
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        seeds = kmers[positions]
        prefix_sums = np.cumsum(kmers)
        last_kmer = positions.astype(np.int64) + rules.context_kmers - 1
        contexts = (
            prefix_sums.take(last_kmer, mode="clip") - prefix_sums[positions] + seeds
        ).astype(np.int32)
        contexts[last_kmer + rules.seed_words > words.offsets[rows + 1]] = _NO_CONTEXT

        # A seed repeated within a text is also emitted hashed with its occurrence number. Otherwise
        # all repeats in a copy would match the same source position and never form a chain.
        doc_seeds = seeds + rows.astype(np.uint64)
        order = np.argsort(doc_seeds, kind="stable")
        ranks = arrays.concat_ranges(
            0, np.diff(arrays.run_offsets(arrays.mark_run_starts(doc_seeds[order])))
        )
        repeats = order[ranks > 0]
        ranks = ranks[ranks > 0].astype(np.uint64)
        indices = np.append(np.arange(len(seeds)), repeats)
        yield (
            *batch.select(KEY_COLUMNS).take(rows[indices]).columns,
            (positions - words.offsets[rows])[indices],
            np.append(seeds, arrays.mix64(seeds[repeats] + ranks)).view(np.int64),
            np.append(contexts, np.full(len(repeats), _NO_CONTEXT)),
        )


def _compute_sketches(batches: Batches, rules: PassageDedupConfig) -> Iterator[Columns]:
    width = 2 * rules.reach + rules.seed_words
    for batch in split_batches(batches):
        words = tokenize_whitespace(batch["text"])
        hashes = words.hashes()
        rows, starts, is_uncovered = flatten_struct_lists(
            batch["wanted"], "start", "open"
        )
        positions = words.offsets[rows] + starts + np.arange(rules.seed_words)[:, None]
        seeds = _kmers(hashes[positions], rules).ravel().view(np.int64)
        selected = _select_representatives(rows, starts, seeds, is_uncovered, rules)
        rows, starts, seeds, is_uncovered = (
            column[selected] for column in (rows, starts, seeds, is_uncovered)
        )
        sketches = build_context_sketches(
            hashes, words.counts, rows, starts - rules.reach, width
        )
        sketches = to_binary_array(sketches.ravel(), np.arange(len(rows) + 1) * width)
        yield *batch.select(KEY_COLUMNS).take(
            rows
        ).columns, starts, seeds, is_uncovered, sketches


def _select_representatives(
    rows: np.ndarray,
    starts: np.ndarray,
    seeds: np.ndarray,
    is_uncovered: np.ndarray,
    rules: PassageDedupConfig,
) -> np.ndarray:
    """Return the indices of the occurrences to keep, downsampling those within tandem repeats.

    In a tandem repeat such as "ha ha ha", a seed overlaps itself, so two repeats would be aligned
    once per pair of words. Keeping both ends and one occurrence per window is sufficient: a passage
    that contains any of the occurrences either reaches an end or spans a window.
    """
    order = np.lexsort((starts, seeds, rows))
    starts = starts[order]
    is_run_start = arrays.mark_run_starts(
        rows[order], seeds[order], is_uncovered[order]
    )
    is_run_start[1:] |= np.diff(starts) > rules.seed_words
    window_ids = (
        starts - starts[is_run_start][np.cumsum(is_run_start) - 1]
    ) // rules.window
    return order[
        is_run_start | np.roll(is_run_start, -1) | arrays.mark_run_starts(window_ids)
    ]


def _search_sketches(batches: Batches, rules: PassageDedupConfig) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, ["group"]):
        groups, *keys, starts = (
            batch[name].to_numpy() for name in ("group", *_OCCURRENCE_KEY)
        )
        sketches = unpack_binary_array(batch["sketch"])[0].reshape(len(batch), -1)
        index = ContextSketchIndex(
            groups, sketches, rules.seed_words, rules.min_words, rules.min_identity
        )
        doc_first_rows = np.maximum.accumulate(
            np.arange(len(batch)) * arrays.mark_run_starts(groups, *keys)
        )
        matches = [
            (row, *match)
            for row, sources in index.candidates(
                doc_first_rows * batch["open"].to_numpy()
            )
            for match in _verify_sources(index, row, sources, rules)
        ]
        if matches:
            rows, sources, positions, source_positions, spans = np.array(matches).T
            yield (
                *(key[side] for side in (rows, sources) for key in keys),
                starts[rows] + positions - rules.reach,
                starts[sources] + source_positions - starts[rows] - positions,
                spans,
            )


def _verify_sources(
    index: ContextSketchIndex,
    row: int,
    sources: Iterator[int],
    rules: PassageDedupConfig,
) -> Iterator[tuple]:
    """Yield ``(source, *fragment)`` for sources that align, until a passage covers the seed."""
    words = index.words(row)
    min_matches = rules.min_words * rules.min_identity
    for source in sources:
        fragments = index.fragments(row, source)
        source_words = index.words(source)
        for _, chain in find_collinear_chains(
            fragments, rules.seed_words, rules.gap_cost
        ):
            # A chain must extend from the seed to an index key half a passage away.
            extent = (
                chain[-1].start + chain[-1].span + rules.seed_words - chain[0].start
            )
            if 2 * extent < rules.min_words:
                continue
            alignments = align_chain(
                words, source_words, chain, rules.min_identity, rules.max_gap
            )
            # Sketches are truncated and their bytes can collide, so the texts decide borderline cases.
            if sum(alignment.matches for alignment in alignments) >= min_matches:
                yield from ((source, *fragment) for fragment in chain)
            for start, end, *_ in alignments:
                if (
                    start <= rules.reach <= end - rules.seed_words
                    and end - start >= rules.reach
                ):
                    return


def _chain_pairs(batches: Batches, rules: PassageDedupConfig) -> Iterator[Columns]:
    margin = rules.min_words
    for batch in rebatch_by_group(batches, _PAIR_KEY):
        starts = batch["start"].to_numpy()
        shifts = batch["shift"].to_numpy()
        is_pair_start = arrays.mark_run_starts(
            *(batch[name].to_numpy() for name in _PAIR_KEY)
        )
        diagonals = np.cumsum(is_pair_start | arrays.mark_run_starts(shifts)) << 32
        max_ends = np.maximum.accumulate(diagonals + starts + batch["span"].to_numpy())
        is_fragment_start = (
            diagonals + starts - np.append(0, max_ends[:-1]) >= rules.window
        )
        fragment_offsets = arrays.run_offsets(is_fragment_start)
        spans = (
            max_ends[fragment_offsets[1:] - 1] - (diagonals + starts)[is_fragment_start]
        )
        fragments = np.column_stack(
            [starts[is_fragment_start], (starts + shifts)[is_fragment_start], spans]
        )

        # Unrelated texts may share one common phrase by chance, but rarely two in the same order.
        pair_offsets = arrays.run_offsets(is_pair_start[is_fragment_start])
        covered_words = arrays.segment_sums(spans + rules.seed_words - 1, pair_offsets)
        rows = []
        excerpt_starts = []
        excerpt_ends = []
        chains = []
        for pair in np.flatnonzero(covered_words >= 2 * rules.seed_words):
            matches = list(
                map(
                    Fragment._make,
                    fragments[pair_offsets[pair] : pair_offsets[pair + 1]].tolist(),
                )
            )
            for score, chain in find_collinear_chains(
                matches, rules.seed_words, rules.gap_cost
            ):
                if score > rules.seed_words:
                    source_end = (
                        chain[-1].source_start + chain[-1].span + rules.seed_words
                    )
                    rows.append(fragment_offsets[pair_offsets[pair]])
                    excerpt_starts.append(
                        max(chain[0].source_start // margin - 1, 0) * margin
                    )
                    excerpt_ends.append((source_end // margin + 2) * margin)
                    chains.append(chain)
        if rows:
            yield *batch.select(_PAIR_KEY).take(
                rows
            ).columns, excerpt_starts, excerpt_ends, chains


def _extract_excerpts(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        words = tokenize_whitespace(batch["text"])
        rows, word_starts, word_ends, counts = flatten_struct_lists(
            batch["wanted"], "first", "last", "count"
        )
        byte_starts = words.starts[words.offsets[rows] + word_starts]
        byte_ends = words.ends[
            words.offsets[rows] + np.minimum(word_ends, words.counts[rows]) - 1
        ]
        for chunk in slices_by_size(byte_ends - byte_starts):
            keys = batch.select(KEY_COLUMNS).take(rows[chunk]).columns
            excerpts = gather_byte_ranges(
                words.data, byte_starts[chunk], byte_ends[chunk]
            )
            yield *keys, word_starts[chunk], word_ends[chunk], counts[chunk], excerpts


def _align_batches(batches: Batches, rules: PassageDedupConfig) -> Iterator[Columns]:
    for batch in split_batches(batches):
        words = tokenize_whitespace(batch["text"])
        alignments = np.array(
            list(_iter_alignments(words, batch["chains"], rules)), np.int64
        ).reshape(-1, 8)
        rows, *passage_columns = _select_maximal_passages(alignments).T
        yield *batch.select(KEY_COLUMNS).take(rows).columns, *passage_columns


def _remove_passages(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        words = tokenize_whitespace(batch["text"])
        alignments = np.column_stack(
            flatten_struct_lists(batch["found"], *_PASSAGE_COLUMNS)
        )
        rows, sources, starts, ends, source_starts, source_ends, matches, edits = (
            _select_maximal_passages(alignments).T
        )
        passages = to_struct_lists(
            np.bincount(rows, minlength=len(batch)),
            start=starts,
            end=ends,
            source_id=sources,
            source_start=source_starts,
            source_end=source_ends,
            identity=matches / (matches + edits),
        )
        rows, starts, ends = arrays.merge_intervals(rows, starts, ends)
        removed_counts = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        byte_starts = words.starts[words.offsets[rows] + starts] - words.borders[rows]
        byte_ends = words.ends[words.offsets[rows] + ends - 1] - words.borders[rows]
        cleaned_texts = remove_ranges(batch["text"], rows, byte_starts, byte_ends)
        yield batch["doc_id"], words.counts, removed_counts, passages, cleaned_texts


def _iter_alignments(
    words: TokenizedTexts, chains: pa.Array, rules: PassageDedupConfig
) -> Iterator[tuple]:
    """Yield ``(row, source_key, *alignment)`` for each passage of at least ``min_words`` words."""
    rows, source_keys, offsets = (
        column.tolist()
        for column in flatten_struct_lists(chains, "source_key", "first")
    )
    fragment_lists = chains.flatten().field("fragments").to_pylist()
    excerpts = tokenize_whitespace(chains.flatten().field("stretch"))
    sources = np.split(excerpts.hashes(), excerpts.offsets[1:-1])
    hashes = np.split(words.hashes(), words.offsets[1:-1])
    hashes_by_row = {row: hashes[row].tolist() for row in set(rows)}
    for row, source_key, offset, fragments, source in zip(
        rows, source_keys, offsets, fragment_lists, sources
    ):
        chain = [
            Fragment(f["start"], f["source_start"] - offset, f["span"])
            for f in fragments
        ]
        alignments = align_chain(
            hashes_by_row[row],
            source.tolist(),
            chain,
            rules.min_identity,
            rules.max_gap,
        )
        for start, end, source_start, source_end, *counts in alignments:
            if end - start >= rules.min_words:
                yield row, source_key, start, end, offset + source_start, offset + source_end, *counts


def _select_maximal_passages(passages: np.ndarray) -> np.ndarray:
    """Return the passages not contained in another, sorted. Ties go to the earliest source."""
    rows, sources, starts, ends, *tiebreakers = passages.T
    order = np.lexsort((*tiebreakers[::-1], sources, -ends, starts, rows))
    max_ends = np.maximum.accumulate((rows[order] << 32) + ends[order])
    return passages[order[arrays.mark_run_starts(max_ends)]]
