"""Test that sequence packing is a lossless round trip."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm.packing.sequences import TIERS, TOKENIZER_FILE, pack_documents
from shelfwise.llm.packing.tiers import pack_pool
from shelfwise.llm.packing.tokens import CACHE_BYTES, WordCachingEncoder
from tests.llm.samples import make_edge_case_rows, make_random_text, table

TEXT_FRAGMENTS = [*"ab  ..,,'s1\n\té  　\x85\x1c漢🙂", "'ll", " the", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.mark.parametrize(
    "name, cache_bytes",
    [
        (TOKENIZER_FILE, CACHE_BYTES),
        (TOKENIZER_FILE, 500),
        ("word_bpe_49k.json", CACHE_BYTES),
    ],
)
def test_word_caching_encoder_matches_tokenizer(name, cache_bytes):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = WordCachingEncoder(tokenizer_json, cache_bytes)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500)
    @given(TEXTS_STRATEGY)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


@given(st.lists(st.integers(1, 9) | st.integers(1, 70), max_size=40))
def test_packs_each_token_once_with_at_most_one_partial_window(lengths):
    windows = list(pack_pool(lengths, (4, 8, 16)))
    packed_tokens = [
        (doc, start + i) for w in windows for size, doc, start in w for i in range(size)
    ]
    assert sorted(packed_tokens) == [
        (doc, i) for doc, size in enumerate(lengths) for i in range(size)
    ]
    sizes = [sum(piece[0] for piece in window) for window in windows]
    assert (
        max(sizes, default=0) <= 16
        and sum(size not in (4, 8, 16) for size in sizes) <= 1
    )


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    assert list(pack_pool([13, 3, 6, 2, 4], (4, 8, 16))) == [
        [(13, 0, 0), (3, 1, 0)],
        [(6, 2, 0), (2, 3, 0)],
        [(4, 4, 0)],
    ]


def test_documents_round_trip_through_packing(spark):
    rows = [
        (i, make_random_text(i, i % 31 if i % 9 else i // 3)) for i in range(400)
    ] + make_edge_case_rows()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )

    packing = pack_documents(table(spark, rows), devices=2)
    actual, checksums = Counter(), Counter()
    for piece in packing.pieces().collect():
        ids = enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token) for indexed_token in ids
        )
        checksums[piece.doc_id, piece.start, zlib.crc32(piece.ids)] += 1
    assert actual == expected

    manifest = packing.manifest().orderBy("sequence_id", "offset").collect()
    assert (
        Counter((row.doc_id, row.start, row.ids_crc32) for row in manifest) == checksums
    )
    sequence_lengths = Counter()
    device_loads = Counter()
    steps_by_tier = defaultdict(set)
    for piece in manifest:
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= piece.tier - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
        device_loads[piece.step, piece.device] += piece.tier * (piece.offset == 0)
        steps_by_tier[piece.tier].add(piece.step)
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and len(steps_by_tier) > 1
    )
    assert sum(size not in TIERS for size in sequence_lengths.values()) <= 2
    steps = sorted(step for tier_steps in steps_by_tier.values() for step in tier_steps)
    assert steps == list(range(len(steps)))
    full_steps = set(steps) - set(map(max, steps_by_tier.values()))
    assert {device_loads[step, device] for step in full_steps for device in (0, 1)} == {
        1024
    }


def test_multi_megabyte_pool_preserves_document_token_ids(spark):
    samples = [make_random_text(i, 4000 + i) for i in range(3)]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encodings = tokenizer.encode_batch(samples, add_special_tokens=False)
    expected = [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]
    docs_df = table(spark, [(i, samples[i % 3]) for i in range(200)]).coalesce(1)
    actual = defaultdict(bytes)
    for piece in pack_documents(docs_df).pieces().orderBy("start").collect():
        actual[piece.doc_id] += piece.ids
    assert actual == {i: expected[i % 3] for i in range(200)}


def test_empty_table(spark):
    assert pack_documents(table(spark, [])).manifest().collect() == []
