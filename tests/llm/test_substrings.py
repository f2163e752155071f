"""Tests for suffix-array deduplication against a brute-force sliding-window count."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.dedup.difference_cover import build_suffix_array
from shelfwise.llm.dedup.substrings import remove_repeated_substrings
from shelfwise.llm.queries import suffix_array_dedup
from tests.llm.samples import mutate_text, make_edge_case_rows, make_random_text, table


def expected(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = Counter()
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removed = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed[start : start + length] = True
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed.tobytes()))
        result[
            doc_id, len(text), spans, np.frombuffer(text, np.uint8)[~removed].tobytes()
        ] += 1
    return result


def found(result_df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )


@settings(max_examples=400)
@given(
    st.lists(st.sampled_from([1, 2, 2, 2, 3]), max_size=60), st.sampled_from([1, 2**28])
)
def test_suffix_array_sorts_suffixes(symbols, scale):
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert (
        build_suffix_array(np.array(symbols, np.int64) * scale).tolist()
        == expected_order
    )


def test_removes_duplicate_substrings_of_at_least_400_bytes(spark):
    passage = make_random_text("passage", 90)
    other = make_random_text("other", 90)
    page = make_random_text("page", 4000, "aéz")
    rows = [
        (1, f"A{passage[:400]}A{other[:399]}A"),
        (2, f"B{passage[:400]}B{other[:399]}B"),
        (3, other[:250]),
        (4, other[250:]),
        (5, "y" * 400),
        (6, "z" * 401),
        (7, "abc" * 20_000),
        (8, page),
        (9, mutate_text(page, 70)),
        (10, f"{make_random_text('self', 80)} | {make_random_text('self', 80)}"),
        *make_edge_case_rows(),
    ]
    result = found(remove_repeated_substrings(table(spark, rows)))
    assert result == expected(rows, 400)
    spans = {row[0]: row[2] for row in result}
    assert [spans[doc_id] for doc_id in (1, 3, 5, 6)] == [
        ((1, 401),),
        (),
        (),
        ((0, 401),),
    ]


@pytest.mark.parametrize("length, max_shard_bytes", [(12, 1 << 20), (30, 200)])
def test_handles_frequent_passage_and_oversized_shards(spark, length, max_shard_bytes):
    rng = random.Random(length)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 50)))

    rows = [
        (i, make_noise() + make_random_text("hot", 7) * (i % 3) + make_noise())
        for i in range(90)
    ]
    result_df = remove_repeated_substrings(table(spark, rows), length, max_shard_bytes)
    assert found(result_df) == expected(rows, length)


def test_detects_duplicates_across_segment_boundaries(spark):
    passage = make_random_text("passage", 9)[:30]
    rows = [
        (
            i,
            f"{make_random_text(i, 30)[:i]}{passage}{make_random_text(-i, 30)[: i % 7]}",
        )
        for i in range(40)
    ]
    rows += [
        (40, make_random_text("unique", 200)),
        (41, "y" * 30),
        (42, "z" * 31),
        (43, "ab" * 100),
    ]
    assert found(
        remove_repeated_substrings(table(spark, rows), 30, segment_windows=16)
    ) == expected(rows, 30)


def test_empty_table(spark):
    assert remove_repeated_substrings(table(spark, [])).collect() == []


def test_summary_flags_documents_with_removed_duplicates(spark, tmp_path):
    shared_text = make_random_text("shared", 120)
    rows = [
        (1, f"a {shared_text}"),
        (2, f"{shared_text} b"),
        (3, make_random_text("own", 300)),
        (4, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    flags_df = suffix_array_dedup(spark, str(tmp_path)).select("doc_id", "has_repeat")
    assert dict(flags_df.collect()) == {1: True, 2: True, 3: False, 4: False}


def compute_expected_passages(rows, length):
    words = [
        list(re.finditer(rb"\S+", (text or "").encode().lower())) for _, text in rows
    ]
    windows = [
        [doc_words[i : i + length] for i in range(len(doc_words) - length + 1)]
        for doc_words in words
    ]

    def join_words(window):
        return b" ".join(word[0] for word in window)

    counts = Counter(
        join_words(window) for doc_windows in windows for window in doc_windows
    )
    result = Counter()
    for (doc_id, text), doc_windows in zip(rows, windows):
        covered = np.zeros(len((text or "").encode()), bool)
        for window in doc_windows:
            if counts[join_words(window)] > 1:
                covered[window[0].start() : window[-1].end()] = True
        result[
            doc_id,
            tuple(match.span() for match in re.finditer(b"\1+", covered.tobytes())),
        ] += 1
    return result


def collect_passages(result_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.passages))) for row in result_df.collect()
    )


def test_summary_reports_passages_below_removal_threshold(spark, tmp_path):
    passage = make_random_text("passage", 51)
    phrase = make_random_text("phrase", 50)
    assert len(passage) < 390 and len(phrase) < 390
    texts = [f"a {passage} b", f"c {passage} d", f"e {phrase} f", f"g {phrase} h", None]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(suffix_array_dedup(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in rows] == [0] * 5
    assert [row.n_passages for row in rows] == [1, 1, 0, 0, 0]
    assert [row.has_repeated_passage for row in rows] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_passage_detection_matches_on_words_without_removing_text(spark):
    passage = make_random_text("passage", 51)
    other = make_random_text("other", 60)
    page = make_random_text("page", 4000, "aéz")
    rows = [
        (1, passage),
        (2, "é " + passage.upper().replace(" ", " \n\t")),
        (3, f"x{passage}"),
        (4, other),
        (5, " ".join(other.split()[:30])),
        (6, " ".join(other.split()[30:])),
        (7, "y " * 51),
        (8, "z " * 52),
        (9, "a b c " * 5000),
        (10, page),
        (11, mutate_text(page, 70)),
        *make_edge_case_rows(),
    ]
    result_df = remove_repeated_substrings(table(spark, rows), passage_words=51)
    passages = collect_passages(result_df)
    assert passages == compute_expected_passages(rows, 51)
    assert found(result_df) == expected(rows, 400)
    spans = dict(passages.keys())
    assert [spans[doc_id] for doc_id in (1, 3, 4, 7, 8)] == [
        ((0, len(passage)),),
        (),
        (),
        (),
        ((0, 103),),
    ]


def test_detects_passages_in_oversized_shards_and_across_segments(spark):
    rng = random.Random(0)

    def make_noise():
        return " ".join(rng.choices(["a", "bb"], k=rng.randint(0, 50)))

    rows = [
        (
            i,
            " ".join(
                [make_noise(), *[make_random_text("hot", 15)] * (i % 3), make_noise()]
            ),
        )
        for i in range(90)
    ]
    result_df = remove_repeated_substrings(
        table(spark, rows), max_shard_bytes=200, segment_windows=16, passage_words=24
    )
    assert collect_passages(result_df) == compute_expected_passages(rows, 24)


def test_passage_detection_on_empty_table(spark):
    assert (
        remove_repeated_substrings(table(spark, []), passage_words=51).collect() == []
    )
