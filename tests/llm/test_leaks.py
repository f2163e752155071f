"""Test decontamination with injected leaks and brute-force references.

All benchmark items are synthetic.
"""

from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm.leaks import decontamination
from shelfwise.llm.leaks.checks import (
    Item,
    LeakDetectionConfig,
    CandidatePrefilter,
    longest_common_run_length,
    lcs_length,
)
from shelfwise.llm.leaks.decontamination import summarize_contamination, find_leaks
from shelfwise.llm.leaks.gram import BAND_BYTES, multiply_gram, compute_gram_strips
from shelfwise.llm.leaks.latent import (
    PASSAGE_WORDS,
    TERM_BITS,
    LatentIndex,
    Passages,
    TermSpace,
    randomised_svd,
)
from shelfwise.llm.queries import read_benchmark, read_documents
from shelfwise.llm.support.arrays import mix64
from tests.llm.samples import (
    collect_multiset,
    mutate_text,
    make_edge_case_rows,
    make_random_text,
    table,
)

WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=25)
ITEMS_SCHEMA = "item_id long, text string, answer string"


@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_bit_parallel_lcs_and_longest_run_match_references(item, text):
    row = [0] * (len(item) + 1)
    for word in text:
        prev_row, row = row, [0]
        for i, item_word in enumerate(item):
            row.append(
                prev_row[i] + 1 if word == item_word else max(prev_row[i + 1], row[-1])
            )
    match_masks = [
        sum((word == item_word) << i for i, item_word in enumerate(item))
        for word in text
    ]
    assert lcs_length(match_masks, len(item)) == row[-1]
    assert (
        longest_common_run_length(match_masks)
        == SequenceMatcher(None, item, text).find_longest_match().size
    )


def test_randomised_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    topics = np.repeat([0, 1, 2], [300, 150, 50])[:, None]
    columns = (topics * 40 + rng.integers(0, 50, (500, PASSAGE_WORDS))).astype(np.int32)
    weights = rng.random(columns.shape, np.float32)
    dense = np.zeros((500, 130))
    np.add.at(dense, (np.arange(500)[:, None], columns), weights)
    rows = [
        (row_columns.tobytes(), row_weights.tobytes())
        for row_columns, row_weights in zip(columns, weights)
    ]
    matrix_df = spark.createDataFrame(rows, "columns binary, weights binary")
    vectors, values = randomised_svd(matrix_df, 130, 3)
    exact = np.linalg.svd(dense, full_matrices=False)
    assert values == pytest.approx(exact.S[:3], rel=0.01)
    assert np.abs(np.diag(exact.Vh[:3] @ vectors)).min() > 0.99


def make_sparse_matrix(spark, num_rows, num_columns):
    """Return a random sparse matrix as both a DataFrame and a dense array.

    Rows vary in length and include zero weights and duplicate column indices.
    """
    rng = np.random.default_rng(1)
    columns = rng.integers(0, num_columns, (num_rows, PASSAGE_WORDS), np.int32)
    weights = rng.random(columns.shape, np.float32) * (rng.random(columns.shape) < 0.9)
    weights *= np.arange(PASSAGE_WORDS) < np.arange(num_rows)[:, None] % (
        PASSAGE_WORDS + 1
    )
    dense = np.zeros((num_rows, num_columns))
    np.add.at(dense, (np.arange(num_rows)[:, None], columns), weights)
    rows = [(columns[i::20].tobytes(), weights[i::20].tobytes()) for i in range(20)]
    return spark.createDataFrame(rows, "columns binary, weights binary"), dense


def test_randomised_svd_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    matrix_df, _ = make_sparse_matrix(spark, 100, 70)
    randomised_svd(matrix_df.mapInArrow(count_rows, matrix_df.schema), 70, 3)
    assert rows_read.value == matrix_df.count()


@pytest.mark.parametrize("band_bytes", [BAND_BYTES, 80_000])
def test_gram_strips_match_dense_product(spark, band_bytes):
    matrix_df, dense = make_sparse_matrix(spark, 400, 300)
    strips = compute_gram_strips(matrix_df, PASSAGE_WORDS, 300, band_bytes)
    np.testing.assert_allclose(
        multiply_gram(strips, np.eye(300)), dense.T @ dense, rtol=1e-6
    )


@pytest.mark.parametrize("min_cosine", [0, 0.25, 1.5, 100])
def test_index_search_matches_brute_force_cosine_similarity(min_cosine):
    def to_dense(passages):
        columns, weights = space.vectors(passages)
        rows = np.zeros((len(columns), len(basis)))
        np.add.at(rows, (np.arange(len(columns))[:, None], columns), weights)
        return rows

    rng = np.random.default_rng(2)
    hashes = mix64(rng.integers(1, 3000, 40_000))
    queries = Passages.of_queries(hashes[:320], np.full(10, 32))
    passages = Passages.of_corpus(hashes, np.full(200, 200))
    space = TermSpace.of(
        queries, np.append(np.ones(1 << TERM_BITS), 0).astype(np.float32)
    )
    basis = rng.standard_normal((space.columns.max() + 1, 4))
    index = LatentIndex.of(queries, space, basis, np.ones(4))
    cosines = to_dense(passages) @ index.basis @ index.probes.T
    rows, columns, scores = index.search(passages, np.full(20, min_cosine, np.float32))
    assert sorted(zip(rows, columns)) == list(zip(*np.nonzero(cosines >= min_cosine)))
    np.testing.assert_allclose(scores, cosines[rows, columns], atol=1e-5)


@given(
    st.lists(
        st.lists(st.integers(1, 14), min_size=1, max_size=12), min_size=1, max_size=6
    )
)
def test_prefilter_keeps_all_leaks_and_rejects_unrelated_span(texts):
    config = LeakDetectionConfig(min_run=3)
    hashed_texts = [mix64(np.array(text)).tolist() for text in texts]
    items = [Item(words, text, words[-1:]) for words, text in zip(hashed_texts, texts)]
    spans = [
        *hashed_texts,
        *(words[:3] for words in hashed_texts),
        mix64(np.arange(20, 40)).tolist(),
    ]
    hashes = np.array([word for span in spans for word in span], np.uint64)
    lengths = np.array(list(map(len, spans)))
    prefilter = CandidatePrefilter(items)
    for item_index, item in enumerate(items):
        item_indices = np.full(len(lengths), item_index)
        is_candidate = prefilter.may_leak(
            hashes, lengths.cumsum() - lengths, lengths, item_indices, config
        )
        assert is_candidate[
            [item.check(span, config) is not None for span in spans]
        ].all()
        assert not is_candidate[-1]


def test_detects_copies_paraphrases_and_answers_with_edge_case_rows(spark):
    def pad_text(seed, text):
        return f"{make_random_text(f'{seed}a', 37)} {text} {make_random_text(f'{seed}b', 60)}"

    def mutate_alternate_words(text):
        return " ".join(
            word if i % 2 else f"un{word}" for i, word in enumerate(text.split())
        )

    items = [(i, make_random_text(f"item{i}", 40), f"answer {i}") for i in range(1, 6)]
    items += [
        (6, "alpha beta gamma delta", None),
        (7, "One", ""),
        (8, None, None),
        items[0],
    ]
    items += [(None, make_random_text("second", 20), None)]
    rows = [
        (1, pad_text(1, items[0][1].upper().replace(" ", ", "))),
        (2, pad_text(2, mutate_text(items[1][1], 4))),
        (3, pad_text(3, f"{mutate_alternate_words(items[2][1])} answer 3")),
        (4, pad_text(4, f"{mutate_alternate_words(items[2][1])} answer 4")),
        (5, pad_text(5, " ".join(reversed(items[3][1].split())))),
        (6, pad_text(6, make_random_text("item5", 13))),
        (7, pad_text(7, make_random_text("item5", 12))),
        (8, pad_text(8, "Alpha beta gamma delta.")),
        (9, pad_text(9, "alpha beta or gamma delta")),
        (10, f"{make_random_text('long', 40_000)} {items[0][1]} {items[1][1]}"),
        *make_edge_case_rows(),
    ]
    docs_df = table(spark, rows)
    leaks_df = find_leaks(docs_df, table(spark, items, ITEMS_SCHEMA), block_bytes=1000)
    expected_pairs = [
        (1, 1),
        (2, 2),
        (3, 3),
        (6, 5),
        (8, 6),
        (10, 1),
        (10, 2),
        (907, None),
    ]
    assert collect_multiset(leaks_df, "doc_id", "item_id") == dict.fromkeys(
        expected_pairs, 1
    )
    report = collect_multiset(
        summarize_contamination(docs_df, leaks_df), "doc_id", "contaminated", "n_items"
    )
    assert report.total() == len(rows) and report[906, False, 0] == 2
    assert report[10, True, 2] == report[907, True, 1] == report[907, False, 0] == 1


def test_recall_on_sample_corpus_with_truncated_svd(spark, medium_dir):
    benchmark_df = read_benchmark(spark, medium_dir)
    items = benchmark_df.collect()
    rows = list(
        map(tuple, read_documents(spark, medium_dir).select("doc_id", "text").collect())
    )
    normalized_texts = {doc_id: " ".join(text.lower().split()) for doc_id, text in rows}
    verbatim_pairs = {
        (doc_id, item.item_id)
        for item in items
        for doc_id, text in normalized_texts.items()
        if " ".join(item.text.lower().split()) in text
    }
    clean_texts = [text for doc_id, text in rows if doc_id not in dict(verbatim_pairs)]
    paraphrased_pairs = {(-1 - i, item.item_id) for i, item in enumerate(items)}
    rows += [
        (-1 - i, f"{clean_texts[i]} {mutate_text(item.text, 6)}")
        for i, item in enumerate(items)
    ]
    detected_pairs = set(
        collect_multiset(
            find_leaks(table(spark, rows), benchmark_df, rank=32), "doc_id", "item_id"
        )
    )
    assert len(verbatim_pairs) > 10 and verbatim_pairs <= detected_pairs
    assert len(paraphrased_pairs & detected_pairs) >= 0.9 * len(paraphrased_pairs)
    assert len(detected_pairs - verbatim_pairs - paraphrased_pairs) <= 1


@pytest.mark.parametrize("kind", ["verbatim", "paraphrased", "near copies"])
def test_detects_leak_in_every_copy_of_heavily_duplicated_document(
    spark, medium_dir, kind
):
    benchmark_df = read_benchmark(spark, medium_dir)
    item = benchmark_df.orderBy("item_id").first()
    rows = sorted(
        map(tuple, read_documents(spark, medium_dir).select("doc_id", "text").collect())
    )
    context_words = next(words for _, text in rows if len(words := text.split()) > 100)
    leak = item.text if kind == "verbatim" else mutate_text(item.text, 6)
    text = " ".join([*context_words[:40], leak, *context_words[40:80]])
    copies = {-1 - i: text for i in range(len(rows) // 2)}
    if kind == "near copies":
        copies = {
            doc_id: f"{make_random_text(doc_id, doc_id % 3)} {mutate_text(text, 70, doc_id)}"
            for doc_id in copies
        }
    copies[10**9] = (
        f"{make_random_text('before', 40)} {leak} {make_random_text('after', 40)}"
    )
    leaks_df = find_leaks(table(spark, [*rows, *copies.items()]), benchmark_df)
    detected_ids = {
        row.doc_id for row in leaks_df.collect() if row.item_id == item.item_id
    }
    assert len(copies.keys() - detected_ids) == 0


def test_benchmark_blocks_share_corpus_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(i, make_random_text(f"item{i}", 40), None) for i in range(9)]
    rows = [(i, f"{make_random_text(i, 30)} {text}") for i, text, _ in items]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    leaks_df = find_leaks(docs_df, table(spark, items, ITEMS_SCHEMA), block_bytes=900)
    assert collect_multiset(leaks_df, "doc_id", "item_id") == {
        (i, i): 1 for i in range(9)
    }
    # One scan each for term counting, index fitting and search.
    assert rows_read.value == 3 * len(items)


def test_index_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    original_fit_index = decontamination.fit_index
    passage_counts = []

    def fit_index_spy(passages_df, *args, **kwargs):
        passage_counts.append(
            passages_df.selectExpr("sum(length(terms))").first()[0]
            // (4 * PASSAGE_WORDS)
        )
        return original_fit_index(passages_df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "fit_index", fit_index_spy)
    text_expr = "concat_ws(' ', 'made', id, 'up', id + 1, 'text', id + 2) AS text"
    docs_df = spark.range(150_000).selectExpr("id AS doc_id", text_expr)
    leaks_df = find_leaks(
        docs_df, table(spark, [(1, "made 7 up 8 text 9", None)], ITEMS_SCHEMA)
    )
    assert passage_counts == [150_000]
    assert collect_multiset(leaks_df, "doc_id", "item_id") == {(7, 1): 1}


def test_empty_tables(spark):
    docs = [(1, make_random_text(1, 20))]
    items = [(1, make_random_text(1, 20), None)]
    assert (
        find_leaks(table(spark, []), table(spark, items, ITEMS_SCHEMA)).collect() == []
    )
    assert (
        find_leaks(table(spark, docs), table(spark, [], ITEMS_SCHEMA)).collect() == []
    )
