"""Helpers for safely selecting documents from arbitrary tables and building document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    nullif,
    xxhash64,
)

# Identifies a document even when ids are null or duplicated. Only duplicate rows share a key.
KEY_COLUMNS = ("doc_key", "text_hash")

_NULL_ID_KEY = 2**63 - 1


def select_exact_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the first case-sensitive match for each name, even if others differ only in case."""
    return _rename_by_position(df).select(
        *(_positional_column(df, name).alias(name) for name in names)
    )


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text``, and any ``extra_columns``."""
    return select_exact_columns(docs, "doc_id", "text", *extra_columns).select(
        col("doc_id").cast("long"),
        _text_or_empty(col("text")).alias("text"),
        *extra_columns,
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``select_texts`` plus ``KEY_COLUMNS``. Keys sort in id order, with null ids last."""
    return select_texts(docs).select(
        "*", *_build_key_columns(col("doc_id"), col("text"))
    )


def key_to_doc_id(doc_key: Column) -> Column:
    """Convert a ``doc_key`` back to its document id."""
    return nullif(doc_key, lit(_NULL_ID_KEY))


def sanitize_utf8(text: Column) -> Column:
    """Make text decodable in Python: null becomes empty, and malformed bytes become U+FFFD."""
    return make_valid_utf8(_text_or_empty(text))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` is ``fold``. False for a null id."""
    return coalesce(crc32(doc_id.cast("string")) % folds == fold, lit(False))


def filter_by_text(docs: DataFrame, condition: Callable[[Column], Column]) -> DataFrame:
    """Return the rows whose text satisfies ``condition``, unchanged."""
    return (
        _rename_by_position(docs)
        .filter(condition(_positional_column(docs, "text")))
        .toDF(*docs.columns)
    )


def keep_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and semi-join to ``keys`` on ``KEY_COLUMNS``, leaving rows unchanged."""
    keyed_docs = _with_key_columns(docs).dropDuplicates(list(KEY_COLUMNS))
    return (
        keyed_docs.join(keys.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_semi")
        .drop(*KEY_COLUMNS)
        .toDF(*docs.columns)
    )


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``keys`` on ``KEY_COLUMNS``, leaving the remaining rows unchanged."""
    keyed_docs = _with_key_columns(docs)
    return (
        keyed_docs.join(keys.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_anti")
        .drop(*KEY_COLUMNS)
        .toDF(*docs.columns)
    )


def _with_key_columns(docs: DataFrame) -> DataFrame:
    return _rename_by_position(docs).select(
        "*",
        *_build_key_columns(
            _positional_column(docs, "doc_id"), _positional_column(docs, "text")
        ),
    )


def _build_key_columns(doc_id: Column, text: Column) -> tuple[Column, Column]:
    doc_key = coalesce(doc_id.cast("long"), lit(_NULL_ID_KEY))
    return doc_key.alias("doc_key"), xxhash64(_text_or_empty(text)).alias("text_hash")


def _text_or_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{index}" for index in range(len(df.columns))))


def _positional_column(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        raise ValueError(f"Expected a column {name!r} among {df.columns}")
    return col(f"_{df.columns.index(name)}")
