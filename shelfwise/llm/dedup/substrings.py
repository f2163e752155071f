"""Exact removal of repeated byte strings through a sharded suffix array.

Equal strings need to be neighbours in some suffix array, but not in one and the same. So suffixes
are dealt to shards by their content, and the difference-cover algorithm sorts each shard:

1. Every window of ``min_bytes`` picks a *seed*, a part of itself, by the minimizer rule. Equal
   windows pick equal seeds, and neighbouring windows mostly the same one.
2. Seeds are counted. A window whose seed occurs once can't repeat; the others go to their seed's
   shard, as pieces of text. Identical pieces travel once, with a count.
3. A task builds the suffix array of each shard and compares adjacent prefixes byte by byte.
4. A shard that is too large for that, as with a passage in millions of contexts, is sorted in
   chunks. Each chunk passes on one copy of every distinct window, and these are dealt out again by
   longer seeds. At the last level a seed is the whole window, so every shard is small.

Hashes only route windows. Whether they repeat is always decided on their bytes.

The same steps find repeated passages, with words in the place of bytes. Every row says in which
``unit`` it is searched, so both searches share their jobs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfwise.llm.dedup.cutting import remove_ranges
from shelfwise.llm.dedup.difference_cover import find_repeated_windows
from shelfwise.llm.dedup.units import ByteUnits, WordUnits
from shelfwise.llm.support import arrays
from shelfwise.llm.support.batches import (
    Batches,
    Columns,
    gather_byte_ranges,
    flatten_struct_lists,
    map_batches,
    to_struct_lists,
    split_batches,
    unpack_binary_array,
    rebatch_by_group,
)
from shelfwise.llm.support.corpus import KEY_COLUMNS, select_keyed_texts
from shelfwise.llm.support.scale import broadcast_if_small, salted_join
from shelfwise.llm.support.scratch import Scratch, materialize

MIN_BYTES = 400
PASSAGE_WORDS = 51
MAX_SHARD_BYTES = 1 << 20
SEGMENT_WINDOWS = 1 << 20

# A piece of text is known by its document, its unit and the byte at which it begins there.
_SOURCE_KEY = (*KEY_COLUMNS, "unit")
_LOCATION_COLUMNS = (*_SOURCE_KEY, "origin")
_LOCATION_SCHEMA = "doc_key long, text_hash long, unit int, origin int"
_SPANS_TYPE = "array<struct<start:long,end:long>>"
_RESULT_SCHEMA = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"

# Arrays over this much text stay in the processor's cache.
_CACHED_BYTES = 64 << 10
_REGION_BITS = 16


@dataclass(frozen=True)
class _Level:
    """How windows of ``length`` units are dealt out: each picks one of ``choices`` seeds."""

    units: type[ByteUnits | WordUnits]
    length: int
    choices: int
    max_shard_bytes: int
    is_first: bool = True

    @property
    def seed_length(self) -> int:
        return self.length - self.choices + 1

    @property
    def piece_windows(self) -> int:
        return 64 * self.choices

    def finer(self) -> "_Level":
        choices = max(self.choices // 8, 1) if self.is_first else 1
        return replace(self, choices=choices, is_first=False)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_shard_bytes: int = MAX_SHARD_BYTES,
    segment_windows: int = SEGMENT_WINDOWS,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte of any ``min_bytes`` string that also starts somewhere else.

    All occurrences go, whether in other documents or the same one, and even if they overlap.
    Strings never span two documents. Every input row gives one row, and repeated rows are repeats
    of each other. Null, empty and short texts lose nothing.
    Long texts count in full, other columns are ignored, and an empty table gives no rows.

    Args:
        docs: The documents, taken as UTF-8 bytes.
        min_bytes: The length of the shortest repeat.
        max_shard_bytes: How much text one task sorts at a time. The result doesn't depend on it.
        segment_windows: A long text is searched in overlapping segments of so many windows, which
            bounds the memory of a task. The result doesn't depend on this either.
        passage_words: Also report every run of so many words that starts somewhere else too, even
            if it has too few bytes to be removed. Words lie between ASCII white space, and the
            case of A-Z doesn't count. This takes a second search and removes nothing more.

    Returns:
        ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``end``),
        and ``kept``: the remaining bytes, whose cuts may fall inside a character. With
        ``passage_words`` also ``passages``: the maximal byte ranges of the input in such runs.
    """
    if min_bytes < 2:
        raise ValueError("A repeat is at least two bytes long")
    if passage_words is not None and passage_words < 2:
        raise ValueError("A passage is at least two words long")
    corpus = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    levels = {
        "spans": _Level(ByteUnits, min_bytes, 2 * min_bytes // 3, max_shard_bytes)
    }
    segments = _split_byte_segments(corpus, min_bytes, segment_windows)
    schema = _RESULT_SCHEMA
    if passage_words is not None:
        choices = 2 * passage_words // 3
        levels["passages"] = _Level(WordUnits, passage_words, choices, max_shard_bytes)
        split = partial(
            _split_word_segments, length=passage_words, windows=segment_windows
        )
        segments = segments.union(
            map_batches(corpus, split, f"{_LOCATION_SCHEMA}, text binary")
        )
        schema += f", passages {_SPANS_TYPE}"
    with Scratch(docs.sparkSession) as scratch:
        found = _find_repeated_ranges(segments, list(levels.values()), scratch)
        span = struct(
            *((col("origin") + col(end)).alias(end) for end in ("start", "end"))
        )
        collected = (
            collect_set(when(col("unit") == level.units.CODE, span)).alias(name)
            for name, level in levels.items()
        )
        spans = materialize(found.groupBy(*KEY_COLUMNS).agg(*collected))
    return map_batches(
        corpus.join(spans, list(KEY_COLUMNS), "left").drop(*KEY_COLUMNS),
        _remove_spans,
        schema,
    )


def _split_byte_segments(corpus: DataFrame, length: int, windows: int) -> DataFrame:
    """Parts of the texts that overlap so that each window of ``length`` bytes is in just one."""
    last_window = octet_length("text") - length
    origins = explode(sequence(lit(0), last_window, lit(windows)))
    part = substring("text", col("origin") + 1, windows + length - 1).alias("text")
    place = {"unit": lit(ByteUnits.CODE), "origin": origins}
    return (
        corpus.filter(last_window >= 0)
        .withColumns(place)
        .select(*_LOCATION_COLUMNS, part)
    )


def _split_word_segments(
    batches: Batches, length: int, windows: int
) -> Iterator[Columns]:
    """Like ``_segments``, for windows of ``length`` words."""
    for batch in split_batches(batches, max_bytes=4 * _CACHED_BYTES):
        units = WordUnits(batch["text"])
        counts = np.maximum((np.diff(units.offsets) - length) // windows + 1, 0)
        rows = arrays.segment_ids(counts)
        starts = units.offsets[rows] + arrays.concat_ranges(0, counts) * windows
        ends = np.minimum(starts + windows + length - 1, units.offsets[rows + 1])
        starts, ends = units.in_bytes(starts, ends)
        yield (
            *batch.select(KEY_COLUMNS).take(rows).columns,
            np.full(len(rows), WordUnits.CODE),
            starts - units.borders[rows],
            gather_byte_ranges(units.data, starts, ends),
        )


def _find_repeated_ranges(
    texts: DataFrame, levels: list[_Level], scratch: Scratch
) -> DataFrame:
    """Ranges, each counted from its ``origin``, that cover exactly the repeated windows."""
    pieces = _assign_shards(texts, levels, scratch)
    content = ["unit", "shard", "digest"]
    # Of identical pieces, any one stands for all.
    distinct = scratch.store(
        pieces.groupBy(*content, "text").agg(
            count("*").alias("copies"),
            *(F.first(name).alias(name) for name in (*KEY_COLUMNS, "origin")),
        )
    )
    twins = distinct.filter(col("copies") > 1).select(*content, "copies")
    found = salted_join(
        pieces.drop("text"), twins, content, "copies", _LOCATION_COLUMNS
    ).select(*_LOCATION_COLUMNS, lit(0).alias("start"), col("size").alias("end"))
    needed = ceil(F.sum(octet_length("text")) / levels[0].max_shard_bytes)
    sizes = distinct.groupBy("unit", "shard").agg(needed.alias("chunks"))
    divisible = col("unit").isin(
        [level.units.CODE for level in levels if level.choices > 1]
    )
    oversized = scratch.store(sizes.filter((col("chunks") > 1) & divisible))
    chunks = (
        distinct.join(broadcast_if_small(oversized), ["unit", "shard"], "left")
        .fillna({"chunks": 1})
        .withColumn("chunk", xxhash64("shard", pmod(xxhash64("digest"), col("chunks"))))
        .drop("shard", "digest")
        .repartition("chunk")
        .sortWithinPartitions("chunk")
    )
    schema = f"{_LOCATION_SCHEMA}, start int, end int, text binary"
    judged = scratch.store(
        map_batches(chunks, partial(_find_chunk_repeats, levels=levels), schema)
    )
    found = found.union(judged.filter(col("text").isNull()).drop("text"))
    if oversized.isEmpty():
        return found
    passed_on = judged.filter(col("text").isNotNull())
    origin = (col("origin") + col("start")).alias("origin")
    finer = [level.finer() for level in levels]
    return found.union(
        _find_repeated_ranges(
            passed_on.select(*_SOURCE_KEY, origin, "text"), finer, scratch
        )
    )


def _assign_shards(
    texts: DataFrame, levels: list[_Level], scratch: Scratch
) -> DataFrame:
    """The pieces that hold all windows with a shared seed, each under its ``shard``."""
    # At first a seed follows one region that has it. Long copied stretches then stay in one piece.
    stretch = shiftright(col("origin") + col("start"), _REGION_BITS)
    region = xxhash64("text_hash", "unit", stretch)
    shard = F.min(region if levels[0].is_first else col("seed")).alias("shard")
    with Scratch(texts.sparkSession) as own:
        schema = f"{_LOCATION_SCHEMA}, start int, end int, seed long, sites int"
        runs = own.store(
            map_batches(texts, partial(_extract_seed_runs, levels=levels), schema)
        )
        counted = runs.groupBy("seed").agg(F.sum("sites").alias("count"), shard)
        shared = own.store(counted.filter(col("count") > 1))
        wanted = own.store(
            salted_join(runs, shared, ["seed"], "count", _LOCATION_COLUMNS)
            .groupBy(*_LOCATION_COLUMNS)
            .agg(sort_array(collect_set(struct("start", "end", "shard"))).alias("runs"))
        )
        schema = f"{_LOCATION_SCHEMA}, shard long, text binary"
        cut = partial(_cut, levels=levels)
        pieces = map_batches(texts.join(wanted, list(_LOCATION_COLUMNS)), cut, schema)
        digest = unhex(sha2("text", 256))
        return scratch.store(
            pieces.withColumns({"digest": digest, "size": octet_length("text")})
        )


def _group_by_unit(
    batches: Batches, levels: list[_Level]
) -> Iterator[tuple[pa.RecordBatch, _Level]]:
    """The rows of each batch that have the same unit, with the level for that unit."""
    for batch in batches:
        for level in levels:
            if (chosen := batch["unit"].to_numpy() == level.units.CODE).any():
                yield batch if chosen.all() else batch.filter(chosen), level


def _extract_seed_runs(batches: Batches, levels: list[_Level]) -> Iterator[Columns]:
    """Runs of windows with the same seed, and at how many ``sites`` that seed begins in each."""
    for batch, level in _group_by_unit(
        split_batches(batches, max_bytes=4 * _CACHED_BYTES), levels
    ):
        units = level.units(batch["text"])
        picks = arrays.minimizers(units.ranks(level.seed_length), level.choices)
        heads = arrays.mark_run_starts(picks)
        heads[units.offsets[:-1]] = True

        edges = arrays.run_offsets(heads)
        rows = np.searchsorted(units.offsets, edges[:-1], "right") - 1
        ends = np.minimum(edges[1:], units.offsets[rows + 1] - level.length + 1)
        whole = edges[:-1] < ends
        rows = rows[whole]
        starts = edges[:-1][whole]
        ends = ends[whole]
        seeds = units.hashes(picks[starts], level.seed_length)

        runs = arrays.run_offsets(arrays.mark_run_starts(rows, seeds))
        first, last = runs[:-1], runs[1:] - 1
        shift = units.offsets[rows[first]]
        yield (
            *batch.select(_LOCATION_COLUMNS).take(rows[first]).columns,
            starts[first] - shift,
            ends[last] - shift,
            seeds[first].view(np.int64),
            np.diff(runs),
        )


def _cut(batches: Batches, levels: list[_Level]) -> Iterator[Columns]:
    """Join neighbouring runs of one shard, and cut out their text in pieces of a bounded size."""
    for batch, level in _group_by_unit(
        split_batches(batches, max_bytes=_CACHED_BYTES), levels
    ):
        units = level.units(batch["text"])
        rows, starts, ends, shards = flatten_struct_lists(
            batch["runs"], "start", "end", "shard"
        )
        heads = arrays.mark_run_starts(rows, shards)
        heads[1:] |= starts[1:] != ends[:-1]
        starts = starts[heads]
        ends = ends[arrays.run_offsets(heads)[1:] - 1]

        counts = -((starts - ends) // level.piece_windows)
        runs = arrays.segment_ids(counts)
        rows = rows[heads][runs]
        starts = starts[runs] + arrays.concat_ranges(0, counts) * level.piece_windows
        ends = np.minimum(ends[runs], starts + level.piece_windows) + level.length - 1
        starts, ends = units.in_bytes(
            units.offsets[rows] + starts, units.offsets[rows] + ends
        )
        yield (
            *batch.select(_SOURCE_KEY).take(rows).columns,
            batch["origin"].to_numpy()[rows] + starts - units.borders[rows],
            shards[heads][runs],
            gather_byte_ranges(units.data, starts, ends),
        )


def _find_chunk_repeats(batches: Batches, levels: list[_Level]) -> Iterator[Columns]:
    """The repeated ranges of each chunk, without a text, and the ranges to pass on, with theirs.

    Small chunks share a suffix array.
    """
    whole_chunks = rebatch_by_group(
        split_batches(batches, max_bytes=_CACHED_BYTES), ["chunk"]
    )
    for batch, level in _group_by_unit(whole_chunks, levels):
        chunk, chunks, copies = (
            batch[name].to_numpy() for name in ("chunk", "chunks", "copies")
        )
        # In a whole shard of pieces that each have a twin, there is nothing more to find.
        batch = batch.filter(np.isin(chunk, chunk[(copies == 1) | (chunks > 1)]))
        units = level.units(batch["text"])
        data, borders = units.data, units.borders
        repeated, leads = find_repeated_windows(
            units.symbols(), units.offsets, level.length
        )
        leads &= np.repeat(batch["chunks"].to_numpy() > 1, np.diff(units.offsets))
        for marks in (repeated, leads):
            starts, ends = (
                np.flatnonzero(np.diff(marks, prepend=False)).reshape(-1, 2).T
            )
            starts, ends = units.in_bytes(starts, ends + level.length - 1)
            rows = np.searchsorted(borders, starts, "right") - 1
            text = (
                gather_byte_ranges(data, starts, ends)
                if marks is leads
                else pa.nulls(len(rows))
            )
            places = batch.select(_LOCATION_COLUMNS).take(rows).columns
            yield *places, starts - borders[rows], ends - borders[rows], text


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        spans = _merge_spans(batch["spans"])
        passages = (
            [_merge_spans(batch["passages"])]
            if "passages" in batch.schema.names
            else []
        )
        yield (
            batch["doc_id"],
            np.diff(unpack_binary_array(batch["text"])[1]),
            spans,
            remove_ranges(batch["text"], *flatten_struct_lists(spans, "start", "end")),
            *passages,
        )


def _merge_spans(spans: pa.Array) -> pa.Array:
    rows, starts, ends = arrays.merge_intervals(
        *flatten_struct_lists(spans, "start", "end")
    )
    return to_struct_lists(
        np.bincount(rows, minlength=len(spans)), start=starts, end=ends
    )
