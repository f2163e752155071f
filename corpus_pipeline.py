"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last are filters that preserve the input schema and values, regardless of column names. Long
texts are not truncated, and empty input produces empty output. Duplicate rows are treated
identically, except in the two deduplication stages, which keep one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.dedup.exact import drop_exact_duplicates
from shelfwise.llm.dedup.simhash import drop_near_duplicates
from shelfwise.llm.language.identify import (
    filter_by_language_score,
    train_language_model,
)
from shelfwise.llm.leaks.decontamination import drop_contaminated
from shelfwise.llm.packing.sequences import pack_documents
from shelfwise.llm.queries import read_benchmark, read_documents
from shelfwise.llm.support.scratch import new_scratch_path, materialize
from shelfwise.operators.skew import repartition_small_scan
from shelfwise.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and drop those matching no language.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from
    training.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each cluster (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that copy or paraphrase a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of at most 1,024 tokens and return the manifest."""
    return pack_documents(docs).manifest()


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is materialized in a subdirectory named after the stage, which must not
    already exist. ``out_dir`` defaults to a new directory under the shared scratch directory.
    """
    output_root = out_dir or new_scratch_path(spark, "corpus")
    docs = repartition_small_scan(read_documents(spark, sf_dir))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the stages' results"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
