"""Tests for language identification on synthetic languages and held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from shelfwise.llm.language.identify import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from shelfwise.llm.language.scripts import build_script_table, iter_script_words
from shelfwise.llm.language.viterbi import viterbi_decode
from shelfwise.llm.queries import language_id, read_documents
from tests.llm.samples import make_edge_case_rows, make_random_text, table

ALPHABETS = {"aa": "abcdefghi", "bb": "aiprstuvw", "cy": "абвгдежз", "hi": "कखगघचछ"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, make_random_text(lang, 3000, letters), lang)
        for lang, letters in ALPHABETS.items()
    ]
    return train_language_model(
        table(spark, [*rows, (2, None, "aa"), (3, "zzz", None)], LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("spread, penalty", [(9, 5), (2, 400), (3, 0)])
def test_viterbi_matches_sequential_optimum(spread, penalty):
    rng = np.random.default_rng(spread)
    scores = -rng.integers(0, spread, (3, 3000), np.int32)
    start_mask = rng.random(3000) < 0.002
    start_mask[0] = True
    best_scores = np.zeros(3)
    for step_scores, is_start in zip(scores.T, start_mask):
        best_scores = (
            np.maximum(best_scores, best_scores.max() - (0 if is_start else penalty))
            + step_scores
        )
    labels = viterbi_decode(scores, start_mask, penalty)
    num_switches = ((labels[1:] != labels[:-1]) & ~start_mask[1:]).sum()
    assert (
        scores[labels, np.arange(3000)].sum() - penalty * num_switches
        == best_scores.max()
    )


def test_tokenization_is_independent_of_chunk_size():
    scripts = build_script_table()

    def extract_word_features(texts, max_bytes):
        chunks = iter_script_words(pa.array(texts), scripts, max_bytes)
        columns = ((w.rows, w.starts, w.lengths, w.scripts, *w.grams) for w in chunks)
        return [np.concatenate(column).tolist() for column in zip(*columns)]

    @given(
        st.lists(st.text("aBİж漢\u0301 \n.", max_size=40), min_size=1),
        st.integers(1, 200),
    )
    def check_matches_unchunked(texts, max_bytes):
        assert extract_word_features(texts, max_bytes) == extract_word_features(
            texts, 1 << 20
        )

    check_matches_unchunked()


def test_spans_split_on_language_change_but_ignore_isolated_word(spark, model):
    aa_text = make_random_text(1, 40, ALPHABETS["aa"])
    bb_text = make_random_text(2, 20, "prstuvw")
    texts = [
        f"{aa_text}. {bb_text}",
        f"{aa_text} rstu {aa_text}",
        f"{aa_text} ГДЕ {aa_text}",
        "कि खी",
    ]
    rows = (
        identify_languages(table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    mixed_language, isolated_word, mixed_script, combining_marks = (
        [tuple(span) for span in row.spans] for row in rows
    )
    assert mixed_language == [
        (0, len(aa_text), "aa"),
        (len(aa_text) + 2, len(texts[0]), "bb"),
    ]
    assert isolated_word == [(0, len(texts[1]), "aa")]
    assert mixed_script[1] == (len(aa_text) + 1, len(aa_text) + 4, "cy")
    assert combining_marks == [(0, 5, "hi")]
    assert rows[0].lang == "aa" and 0.5 < rows[0].score < 0.8 and rows[1].score > 0.99


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = table(spark, [*make_edge_case_rows(), (1, "12 + 3 ́"), (2, "漢字")])
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang == "und"} == {900, 901, 902, None, 1}
    assert [(row.lang, row.score) for row in rows if row.doc_id == 2] == [("aa", 0)]
    assert identify_languages(table(spark, []), model).collect() == []


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    docs_df = table(spark, [(1, "word"), (2, "42"), (3, None)])
    assert {row.lang for row in identify_languages(docs_df, empty_model).collect()} == {
        "und"
    }
    assert [
        row[0] for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == [1]


def test_held_out_accuracy(spark, medium_dir):
    ground_truth_df = read_documents(spark, medium_dir)
    predictions_df = (
        language_id(spark, medium_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[
            0
        ]
        >= 0.97
    )
