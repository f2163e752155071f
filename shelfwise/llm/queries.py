"""Queries that run each operator on the tables in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    format_string,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from shelfwise.llm.dedup.exact import find_exact_duplicates
from shelfwise.llm.dedup.passages import remove_copied_passages
from shelfwise.llm.dedup.simhash import find_near_duplicates
from shelfwise.llm.dedup.substrings import PASSAGE_WORDS, remove_repeated_substrings
from shelfwise.llm.language.identify import identify_languages, train_language_model
from shelfwise.llm.leaks.decontamination import summarize_contamination, find_leaks
from shelfwise.llm.ngrams.model import train_and_score
from shelfwise.llm.packing.sequences import pack_documents
from shelfwise.llm.pii import RECOGNIZERS, detect_pii
from shelfwise.llm.support.corpus import KEY_COLUMNS, in_fold, select_exact_columns
from shelfwise.operators.skew import repartition_small_scan


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and additional columns such as ``lang``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passages each document copies from earlier ones, and hash the remaining text."""
    return remove_copied_passages(
        repartition_small_scan(read_documents(spark, data_dir))
    ).select(
        "doc_id",
        (col("n_removed") > 0).alias("has_repeat"),
        "n_words",
        "n_removed",
        size("passages").cast("long").alias("n_passages"),
        array_sort(array_distinct("passages.source_id")).alias("source_doc_ids"),
        to_json("passages").alias("passages"),
        sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document copies or paraphrases."""
    docs = repartition_small_scan(read_documents(spark, data_dir))
    return summarize_contamination(
        docs, find_leaks(docs, read_benchmark(spark, data_dir))
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    held_out = in_fold(col("doc_id"), folds=7, fold=2)
    scores = train_and_score(
        repartition_small_scan(read_documents(spark, data_dir)), learn=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document is retained."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop(*KEY_COLUMNS)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        repartition_small_scan(read_documents(spark, data_dir))
    )
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters.select("doc_id", hex_fingerprint, "component_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = repartition_small_scan(
        select_exact_columns(read_documents(spark, data_dir), "doc_id", "text", "lang")
    )
    held_out = in_fold(col("doc_id"), folds=5, fold=0)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        to_json("spans").alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a hash for the kinds marked ``certain``."""
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings, and hash the remaining text.

    Also counts repeated passages of over 50 words, including those with too few bytes to remove.
    """
    docs = repartition_small_scan(read_documents(spark, data_dir))
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_substrings(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("spans") > 0).alias("has_repeat"),
        size("passages").cast("long").alias("n_passages"),
        (size("passages") > 0).alias("has_repeated_passage"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the training sequences, with a checksum."""
    return pack_documents(
        repartition_small_scan(read_documents(spark, data_dir))
    ).manifest()
