"""Test seeding, chaining and alignment with quadratic references and injected duplicates."""

from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm.dedup import passages
from shelfwise.llm.dedup.alignment import align_chain
from shelfwise.llm.dedup.chaining import Fragment, find_collinear_chains
from shelfwise.llm.dedup.passages import (
    PassageDedupConfig,
    _extract_seeds,
    _compute_sketches,
    remove_copied_passages,
)
from shelfwise.llm.queries import read_documents
from tests.llm.samples import (
    collect_multiset,
    mutate_text,
    make_edge_case_rows,
    make_random_text,
    table,
    split_words,
)
from tests.support.plans import rows_shuffled

FRAGMENT_STRATEGY = st.builds(
    Fragment, st.integers(0, 60), st.integers(0, 60), st.integers(1, 12)
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(st.lists(FRAGMENT_STRATEGY, min_size=1, max_size=25, unique=True))
def test_best_chain_matches_quadratic_chaining(fragments):
    best_scores = {}
    for start, source_start, length in sorted(fragments):
        candidate_scores = [
            score - 0.25 * (start + source_start - x - y - 2 * prev_length)
            for (x, y, prev_length), score in best_scores.items()
            if x + prev_length <= start and y + prev_length <= source_start
        ]
        best_scores[start, source_start, length] = (
            length + 4 + max([0, *candidate_scores])
        )
    chains = list(find_collinear_chains(fragments, 5, 0.25))
    assert chains[0][0] == max(best_scores.values())
    assert sorted(fragment for _, chain in chains for fragment in chain) == sorted(
        fragments
    )


@pytest.mark.parametrize("seed", range(10))
def test_alignment_edit_count_matches_edit_distance(seed):
    source = make_random_text(seed, 120).split()
    copy = mutate_text(" ".join(source), 12, seed).split()
    (alignment,) = align_chain(
        copy, source, [Fragment(2, 2, 1)], min_identity=0.8, max_gap=25
    )
    assert alignment[:4] == (0, len(copy), 0, 120)
    assert alignment.edits == edit_distance(copy, source)


def test_removes_injected_duplicates_with_edge_case_rows(spark):
    def pad_text(seed, text):
        return f"{make_random_text(f'{seed}a', 100)} {text} {make_random_text(f'{seed}b', 100)}"

    long_passage = make_random_text("p", 300)
    halves = (make_random_text("h1", 40), make_random_text("h2", 40))
    short_passage = make_random_text("c", 56)
    rows = [
        (1, pad_text(1, long_passage)),
        (2, pad_text(2, long_passage.upper())),
        (3, pad_text(3, mutate_text(long_passage, 12))),
        (4, pad_text(4, mutate_text(long_passage, 3))),
        (5, pad_text(5, make_random_text("fifty", 50))),
        (6, pad_text(6, make_random_text("fifty", 50))),
        (7, pad_text(7, make_random_text("fifty", 49))),
        (8, pad_text(8, " ".join(halves))),
        (9, pad_text(9, f" {make_random_text('inserted', 12)} ".join(halves))),
        (10, pad_text(10, " ".join(reversed(halves)))),
        (11, pad_text(11, make_random_text("c", 48))),
        (12, pad_text(12, short_passage)),
        (13, pad_text(13, short_passage)),
        (14, "ha " * 500),
        (15, "ha " * 500),
        (999, make_random_text("long", 40_000)),
        *make_edge_case_rows(),
    ]
    result = remove_copied_passages(table(spark, rows)).collect()
    assert len(result) == len(rows)
    changed_rows = {row.doc_id: row for row in result if row.passages}
    removed_counts = {doc_id: row.n_removed for doc_id, row in changed_rows.items()}
    mutated_length = len(mutate_text(long_passage, 12).split())
    assert removed_counts == {
        2: 300,
        3: mutated_length,
        6: 50,
        9: 92,
        13: 56,
        15: 500,
        999: 40_000,
    }
    assert list(map(tuple, changed_rows[2].passages)) == [(100, 400, 1, 100, 400, 1.0)]
    assert 0.9 < changed_rows[3].passages[0].identity < 0.95
    assert changed_rows[2].text == pad_text(2, "")
    unchanged_rows = {(row.doc_id, row.text) for row in result if not row.passages}
    assert unchanged_rows == {
        (doc_id, text or "") for doc_id, text in rows if doc_id not in changed_rows
    }


def test_removes_exact_duplicate_passages_from_sample_corpus(spark, medium_dir):
    docs_df = read_documents(spark, medium_dir)
    removed_positions = {
        row.doc_id: {
            position
            for passage in row.passages
            for position in range(passage.start, passage.end)
        }
        for row in remove_copied_passages(docs_df).collect()
    }
    first_doc_by_hash, num_duplicates = {}, 0
    for doc_id, text in sorted(docs_df.select("doc_id", "text").collect()):
        words = split_words(text)
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                num_duplicates += 1
                assert {start, start + 49} <= removed_positions[doc_id]
    assert num_duplicates > 1000


def test_detects_exact_duplicate_with_high_frequency_seeds(spark):
    originals = [make_random_text(f"common{i}", 52).split() for i in range(8)]
    phrases = [
        " ".join(words[start : start + 28])
        for start in (24, 12, 0)
        for words in originals
    ]
    # These documents come both before and after each original and contain all of its seeds,
    # but never a full duplicate passage.
    texts = {i: f" {i} {make_random_text(i, 26)} ".join(phrases) for i in range(1100)}
    for i, words in enumerate(originals):
        texts[300 + i] = texts[900 + i] = " ".join(words)
    docs_df = spark.createDataFrame(texts.items(), "doc_id long, text string")
    changed_df = (
        remove_copied_passages(docs_df)
        .filter("n_removed > 0")
        .select("doc_id", "n_removed")
    )
    assert dict(changed_df.collect()) == dict.fromkeys(range(900, 908), 52)


@pytest.mark.parametrize("size", [100, 300])
def test_detects_near_duplicate_with_high_frequency_seeds(spark, size):
    originals = [make_random_text(f"common{i}", 52).split() for i in range(8)]
    phrases = [
        " ".join(words[start : start + 28])
        for start in (24, 12, 0)
        for words in originals
    ]
    texts = {i: f" {i} {make_random_text(i, 26)} ".join(phrases) for i in range(size)}
    for i, words in enumerate(originals):
        texts[size // 4 + i] = " ".join(words)
        texts[size - 20 + i] = " ".join([*words[:26], "changed", *words[27:]])
    docs_df = spark.createDataFrame(texts.items(), "doc_id long, text string")
    changed_rows = remove_copied_passages(docs_df).filter("n_removed > 0").collect()
    assert {
        row.doc_id: [passage[:3] for passage in row.passages] for row in changed_rows
    } == {size - 20 + i: [(0, 52, size // 4 + i)] for i in range(8)}


def test_detects_short_near_duplicate_with_one_shared_seed(spark):
    def get_seeds(text):
        batch = pa.record_batch(
            {"doc_key": [0], "text_hash": [0], "text": [text.encode()]}
        )
        ((*_, seeds, _),) = _extract_seeds([batch], PassageDedupConfig())
        return set(seeds.tolist())

    rows = []
    for i in range(60):
        source = make_random_text(f"short{i}", 59)
        copy = " ".join(
            f"un{w}" if position % 6 == 5 else w
            for position, w in enumerate(source.split())
        )
        if len(get_seeds(source) & get_seeds(copy)) == 1:
            rows += [(i, source), (100 + i, copy)]
    assert len(rows) >= 20
    changed_rows = (
        remove_copied_passages(table(spark, rows)).filter("n_removed > 0").collect()
    )
    assert {row.doc_id: row.n_removed for row in changed_rows} == {
        doc_id: 59 for doc_id, _ in rows[1::2]
    }


def test_repeated_word_run_is_sketched_at_endpoints_and_once_per_window():
    text = (
        f"{make_random_text('before', 20)} {'ha ' * 44}{make_random_text('after', 20)}"
    )
    requested_positions = [
        {"start": start, "open": 1} for start in (70, 3, 4, 5, *range(20, 60))
    ]
    columns = {
        "doc_key": [0],
        "text_hash": [0],
        "text": [text.encode()],
        "wanted": [requested_positions],
    }
    ((_, _, starts, *_),) = _compute_sketches(
        [pa.record_batch(columns)], PassageDedupConfig()
    )
    assert sorted(starts) == [3, 4, 5, 20, 32, 44, 56, 59, 70]


def test_detects_near_duplicate_among_documents_sharing_repeated_word_runs(spark):
    # Synthetic low-quality text: every document has both runs, but they are adjacent in only two.
    texts = {
        i: f"{'ha ' * 30}{make_random_text(i, 60)} {'ho ' * 30}" for i in range(60)
    }
    texts[20] = f"{'ha ' * 30}first {'ho ' * 30}"
    texts[50] = f"{'ha ' * 30}second {'ho ' * 30}"
    docs_df = spark.createDataFrame(texts.items(), "doc_id long, text string")
    changed_df = (
        remove_copied_passages(docs_df)
        .filter("n_removed > 0")
        .select("doc_id", "n_removed")
    )
    assert dict(changed_df.collect()) == {50: 61}


@pytest.fixture
def no_automatic_broadcasts(spark):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_value)


def test_passage_removal_does_not_shuffle_unaffected_documents(
    spark, no_automatic_broadcasts
):
    rows = [(i, make_random_text(i % 398, 60)) for i in range(400)]
    result_df = remove_copied_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    actual = sorted((row.doc_id, row.text) for row in result_df.collect())
    assert actual == [*rows[:398], (398, ""), (399, "")]
    assert rows_shuffled(result_df) < 20


def test_detects_passages_when_broadcast_limit_is_exceeded(
    spark, monkeypatch, no_automatic_broadcasts
):
    monkeypatch.setattr(passages, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(passages, "sieve", partial(passages.sieve, words=1))
    rows = [(i, make_random_text(i % 60, 60)) for i in [*range(100), 0, 99]]
    result_df = remove_copied_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    removed_counts = collect_multiset(result_df, "doc_id", "n_removed")
    assert sorted(removed_counts.elements()) == sorted(
        (doc_id, 60 * (doc_id >= 60)) for doc_id, _ in rows
    )


def test_empty_table(spark):
    assert remove_copied_passages(table(spark, [])).collect() == []
