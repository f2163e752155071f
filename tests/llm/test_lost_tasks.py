"""Test that results are unchanged when tasks fail after producing output and are retried."""

import uuid

import numpy as np
import pytest
from pyspark import TaskContext

from shelfwise.llm.language.identify import train_language_model
from shelfwise.llm.ngrams.model import train_and_score
from shelfwise.llm.packing.sequences import pack_documents
from shelfwise.llm.warc.reading import read_records, with_payloads
from shelfwise.llm.warc.writing import write_captures
from tests.llm.samples import collect_multiset, make_random_text, table


@pytest.fixture
def lose_first_attempts(spark, monkeypatch, tmp_path_factory):
    """Yield a callable that makes the first attempt of every mapInArrow task fail.

    The failure is injected after the task has emitted all its rows and written all its files.
    """
    dataframe_cls = type(spark.range(0))
    failure_marker_dir = tmp_path_factory.mktemp("losses")
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (failure_marker_dir / uuid.uuid4().hex).touch()
                raise InterruptedError("This attempt is lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    yield lambda: monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert any(failure_marker_dir.iterdir())


@pytest.fixture
def docs(spark):
    rows = [(i, make_random_text(i % 25, 60), f"language-{i % 2}") for i in range(40)]
    return table(spark, rows, "doc_id long, text string, lang string")


def test_retries_preserve_language_model_weights(docs, lose_first_attempts):
    expected = train_language_model(docs)
    lose_first_attempts()
    assert np.array_equal(train_language_model(docs).weights, expected.weights)


def test_retried_shard_writes_preserve_ngram_scores(docs, lose_first_attempts):
    expected = collect_multiset(
        train_and_score(docs), "doc_id", "train_tokens", "score"
    )
    lose_first_attempts()
    assert (
        collect_multiset(train_and_score(docs), "doc_id", "train_tokens", "score")
        == expected
    )


def test_retries_preserve_packing_manifest(docs, lose_first_attempts):
    expected = collect_multiset(pack_documents(docs).manifest())
    lose_first_attempts()
    assert collect_multiset(pack_documents(docs).manifest()) == expected


def test_retries_write_each_capture_exactly_once(spark, tmp_path, lose_first_attempts):
    captures_df = spark.range(20, numPartitions=2).selectExpr(
        "id AS precedence",
        "string(NULL) AS url",
        "cast(NULL AS timestamp_ntz) AS fetched_at",
        "'text/plain' AS media_type",
        "binary(string(id)) AS payload",
        "string(NULL) AS request",
        "cast(NULL AS map<string,string>) AS metadata",
    )
    lose_first_attempts()
    assert write_captures(captures_df, f"{tmp_path}/archives") == 20
    records = with_payloads(read_records(spark, f"{tmp_path}/archives")).collect()
    assert sorted(int(row.payload) for row in records) == list(range(20))
