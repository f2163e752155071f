"""Catalogue audits: unknown item numbers, conflicting records, prices and stock counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    posexplode,
    when,
)

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.numbers import nan_as_null, null_as_zero
from shelfwise.functions.prices import extract_price, plain_price
from shelfwise.functions.text import folded
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, orders
from shelfwise.operators.frames import drop_null_rows, union_with_source
from shelfwise.operators.skew import salted_join


def find_unknown_items(references_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Count the ``(source, item)`` references missing from the catalogue, and suggest a correction.

    Candidates are the catalogue numbers that differ only in case or leading and trailing spaces.
    """
    known_items_df = items_df.select("item").distinct()
    suggestions_df = known_items_df.groupBy(folded(col("item")).alias("folded")).agg(
        count("*").alias("candidates"), F.min("item").alias("suggestion")
    )
    return (
        drop_null_rows(references_df, "item")
        .groupBy("source", "item")
        .agg(count("*").alias("uses"))
        .join(known_items_df, "item", "left_anti")
        .withColumn("folded", folded(col("item")))
        .join(suggestions_df, "folded", "left")
        .select(
            "source",
            "item",
            "uses",
            null_as_zero("candidates").alias("candidates"),
            "suggestion",
        )
    )


def unknown_items(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report item numbers in sales, orders, quotes and rejects that are not in the catalogue.

    Returns the number of ``uses`` per source and item, with a ``suggestion`` if the number matches
    a catalogue item when case and leading and trailing spaces are ignored.
    """
    inputs = Inputs(spark, data_dir, rules)
    sources = {
        "sales": inputs.sales(),
        "orders": orders.explode_transaction_lines(inputs.table("purchase_orders")),
        "quotes": inputs.quote_lines(rules),
    }
    if inputs.has("reject_list"):
        sources["rejects"] = inputs.table("reject_list")
    references_df = union_with_source(
        "source", **{name: df.select("item") for name, df in sources.items()}
    )
    return find_unknown_items(references_df, inputs.items())


def find_conflicts(records_df: DataFrame) -> DataFrame:
    """Return one row per uid and field with conflicting values in the nested catalogue records.

    Only uids whose records differ are exploded for the field-by-field comparison.
    """
    fields = _build_comparable_fields()
    versions_df = records_df.select(
        "uid", "record_no", "item", array(*fields.values()).alias("values")
    )
    changed_df = (
        versions_df.groupBy("uid")
        .agg(
            min_by("values", "record_no").alias("first_values"),
            count("*").alias("records"),
            max_by("item", "record_no").alias("latest_item"),
            (F.min("values") != F.max("values")).alias("differs"),
        )
        .filter("differs")
    )
    field_index = col("index")
    return (
        salted_join(versions_df, changed_df, "uid", "inner")
        .select("*", posexplode("values").alias("index", "value"))
        .filter(col("value") != col("first_values")[field_index])
        .groupBy(
            "uid",
            lit(list(fields))[field_index].alias("field"),
            "records",
            "latest_item",
        )
        .agg(
            (count_distinct("value") + 1).alias("versions"),
            F.min("record_no").alias("changed_at"),
        )
        .select("uid", "field", "versions", "records", "latest_item", "changed_at")
    )


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that changed between catalogue extracts, causing duplicate item rows.

    Per uid and field, ``versions`` counts the distinct values, and ``changed_at`` is the first
    record that differs from the uid's earliest record.
    """
    return find_conflicts(Inputs(spark, data_dir).table("item_records"))


def price_text_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report prices of active items that the price pattern fails to parse or parses incorrectly.

    The ``verdict`` is ``no_number`` for ``POA``, ``unread`` for ``$5``, and ``misread`` for
    ``1,250.00``, which the pattern parses as 250.
    """
    current_items_df = Inputs(spark, data_dir, rules).current_items(
        "is_active", "price_text"
    )
    prices_df = drop_null_rows(
        catalogue.filter_active_items(current_items_df), "price_text"
    ).select(
        "item",
        "price_text",
        extract_price(col("price_text"), rules.price_pattern).alias("listed_price"),
        plain_price(col("price_text")).alias("plain_price"),
    )
    verdict = (
        when(col("plain_price").isNull(), "no_number")
        .when(col("listed_price").isNull(), "unread")
        .when(col("listed_price") != col("plain_price"), "misread")
    )
    return drop_null_rows(prices_df.withColumn("verdict", verdict), "verdict")


def _build_comparable_fields() -> dict[str, Column]:
    """Encode each field as a non-null string, so that strings are equal exactly when values are."""

    def encode_value(value: Column) -> Column:
        return coalesce(concat(lit("="), value.cast("string")), lit("null"))

    scalar_fields = {
        name: encode_value(col(name)) for name in ("item", "item_name", "is_active")
    }
    # Adding zero normalizes -0.0 to 0.0.
    count_fields = {
        name: encode_value(nan_as_null(col(name)) + 0.0)
        for name in catalogue.STOCK_COUNT_COLUMNS
    }
    custom_fields = {
        name: when(col(name).isNull(), "absent").otherwise(
            encode_value(col(name)["value"])
        )
        for name in catalogue.CUSTOM_FIELDS
    }
    return scalar_fields | count_fields | custom_fields
