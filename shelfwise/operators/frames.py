"""Generic DataFrame helpers for selecting rows and columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, max_by, struct
from pyspark.sql.types import DecimalType


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``keep`` (all by default), excluding those in ``drop``."""
    return df.select(*(name for name in keep or df.columns if name not in drop))


def move_to_end(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the end, in the given order."""
    return df.select(*(name for name in df.columns if name not in columns), *columns)


def filter_by_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep rows where ``column`` starts with ``prefix``."""
    return df.filter(col(column).startswith(prefix))


def starts_with_any(text: Column, prefixes: Sequence[str]) -> Column:
    """Return whether ``text`` starts with any of ``prefixes``."""
    return reduce(
        lambda acc, prefix: acc | text.startswith(prefix), prefixes, lit(False)
    )


def exclude_prefixes(df: DataFrame, column: str, prefixes: Sequence[str]) -> DataFrame:
    """Drop rows where ``column`` starts with any of ``prefixes``. Nulls are kept."""
    return df.filter(col(column).isNull() | ~starts_with_any(col(column), prefixes))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    return reduce(lambda acc, name: acc.filter(col(name).isNotNull()), columns, df)


def fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in ``columns`` with 0. Non-numeric columns are ignored."""
    return df.fillna(0, list(columns))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the last step before returning a result."""
    decimal_columns = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. Strings sort by code point."""
    return df.orderBy(*(asc_nulls_last(key) for key in keys))


def union_with_source(column: str, **frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, tagging each row with its source in ``column``."""
    tagged = (
        frame.select(lit(source).alias(column), "*") for source, frame in frames.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_by``, summing ``sums`` over all the key's rows.

    Uses an aggregate rather than a window, so partial aggregation reduces a skewed key to one row
    per task before the shuffle. Select only the columns you need first, as all are aggregated.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *sums)]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest"),
        *(F.sum(name).alias(name) for name in sums),
    )
    return latest.select(
        *(f"_latest.{name}" if name in value_columns else name for name in df.columns)
    )


def merge_partial_aggregates(
    df: DataFrame, keys: Sequence[str], sums: Sequence[str], maxima: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates per key, taking the sum of ``sums`` and the max of ``maxima``."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
