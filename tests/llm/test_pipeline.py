"""Test the corpus pipeline end to end, from documents to packed sequences."""

import pytest

import corpus_pipeline
from shelfwise.llm.leaks import latent
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    make_random_text,
    table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_df = spark.createDataFrame(
        [(1, make_random_text("item", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir


def test_each_stage_filters_expected_documents(spark, data_dir):
    texts = {
        1: "123 456",
        2: make_random_text(2, 80),
        3: make_random_text(2, 80),
        4: make_random_text(4, 80),
    }
    texts |= {
        5: make_random_text(4, 80).upper(),
        6: f"{make_random_text(6, 80)} {make_random_text('item', 30)}",
        7: make_random_text(7, 900),
    }
    docs_df = spark.createDataFrame(
        [(*row, "xx") for row in texts.items()], LABELLED_SCHEMA
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    pieces_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    stage_dfs = [spark.read.parquet(f"{data_dir}/out/{name}") for name in STAGES][:-1]
    assert all(stage_df.columns == docs_df.columns for stage_df in stage_dfs)
    assert [
        sorted(row.doc_id for row in stage_df.collect()) for stage_df in stage_dfs
    ] == [
        [2, 3, 4, 5, 6, 7],
        [3, 4, 5, 6, 7],
        [3, 4, 6, 7],
        [3, 4, 7],
    ]
    assert {row.doc_id for row in pieces_df.collect()} == {3, 4, 7}


@pytest.mark.parametrize(
    "name, places",
    [
        ("language_id", [3, 4, 5, 6, 7, 8, 9, 10, 12]),
        ("exact_dedup", [1, 2, 3, 4, 5, 6, 8, 9, 10, 12]),
        ("simhash_dedup", [0, 3, 4, 5, 6, 8, 9, 10, 12]),
        ("decontamination", range(13)),
    ],
)
def test_stage_filters_edge_case_rows_without_modifying_them(
    spark, data_dir, name, places
):
    rows = [
        (*row, "xx" if i == 4 else None) for i, row in enumerate(make_edge_case_rows())
    ]
    docs_df = table(spark, rows, LABELLED_SCHEMA)
    filtered_df = STAGES[name](spark, docs_df, data_dir)
    assert filtered_df.columns == docs_df.columns
    expected = [(*rows[i], *CONFLICTING_COLUMN_NAMES) for i in places]
    assert sorted(map(tuple, filtered_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, data_dir, name):
    assert (
        STAGES[name](spark, table(spark, [], LABELLED_SCHEMA), data_dir).collect() == []
    )


def test_decontamination_fits_on_all_input_documents(spark, tmp_path, monkeypatch):
    original_svd = latent.randomised_svd
    matrix_byte_sizes = []

    def svd_spy(matrix_df, *args):
        matrix_byte_sizes.append(
            matrix_df.selectExpr("sum(length(weights))").first()[0]
        )
        return original_svd(matrix_df, *args)

    monkeypatch.setattr(latent, "randomised_svd", svd_spy)
    benchmark_df = spark.createDataFrame(
        [(1, "made 7 up 8 text 9")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    text_expr = "concat_ws(' ', 'made', id, 'up', id + 1, 'text', id + 2) AS text"
    docs_df = spark.range(120_000).selectExpr("id AS doc_id", text_expr)
    filtered_df = dict(corpus_pipeline.STAGES)["decontamination"](
        spark, docs_df, str(tmp_path)
    )
    assert matrix_byte_sizes == [(120_000 + 1) * 4 * latent.PASSAGE_WORDS]
    assert [row.doc_id for row in docs_df.subtract(filtered_df).collect()] == [7]
