"""Catalogue filters and derived columns, based on each item's latest record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, row_number, when

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.numbers import nan_as_null, extract_decimal_string
from shelfwise.functions.text import has_letters
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue
from shelfwise.operators.frames import filter_by_prefix, union_with_source
from shelfwise.operators.skew import salted_join


def catalogue_ends(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 1000,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the active items among the family's first and last ``page_size`` by item number.

    These are the items covered by fetching one ascending and one descending page. If no item is
    ``in_both``, such a fetch may miss the middle of the catalogue.
    """
    current_items = Inputs(spark, data_dir, rules).current_items(
        "item_name", "is_active"
    )
    family_items = filter_by_prefix(current_items, "item", rules.family_prefix)
    page_items = union_with_source(
        "direction",
        asc=catalogue.top_items(family_items, page_size),
        desc=catalogue.top_items(family_items, page_size, descending=True),
    )
    page_window = Window.partitionBy("direction")
    position = when(
        col("direction") == "asc", row_number().over(page_window.orderBy("item"))
    ).otherwise(row_number().over(page_window.orderBy(desc("item"))))
    in_both = count("*").over(Window.partitionBy("item")) == 2
    ranked_items = page_items.withColumns({"position": position, "in_both": in_both})
    return catalogue.filter_active_items(ranked_items).select(
        "direction", "position", "item", "item_name", "in_both"
    )


def items_without_rejects(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the active items not on the reject list. A missing list is treated as empty."""
    inputs = Inputs(spark, data_dir, rules)
    items = catalogue.filter_active_items(
        inputs.current_items("item_name", "is_active", "stock")
    )
    if inputs.has("reject_list"):
        items = catalogue.exclude_rejects(items, inputs.table("reject_list"))
    return items.select("item", "item_name", nan_as_null(col("stock")).alias("stock"))


def unit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's unit weight from its free-text bale weight and bale size.

    ``has_letters`` flags bale sizes like ``24 pcs``, which can't be used as a divisor.
    """
    weight_text = col("weight_text")
    bale_qty = col("bale_qty")
    current_items = Inputs(spark, data_dir).current_items("bale_qty", "weight_text")
    return current_items.select(
        "item",
        "bale_qty",
        has_letters(bale_qty).alias("has_letters"),
        extract_decimal_string(weight_text).cast("double").alias("weight"),
        catalogue.unit_weight(weight_text, bale_qty).alias("unit_weight"),
    )


def uppercase_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase item numbers and bins; ``spellings`` above 1 flags item number collisions."""
    codes = catalogue.add_uppercase_codes(
        Inputs(spark, data_dir).current_items("bin_loc")
    )
    spelling_counts = codes.groupBy("item_upper").agg(count("*").alias("spellings"))
    return salted_join(codes, spelling_counts, "item_upper", "inner").select(
        "item", "item_upper", "bin_upper", "spellings"
    )


def located_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active items that have both a bin location and a barcode for picking."""
    current_items = Inputs(spark, data_dir).current_items(
        "item_name", "bin_loc", "barcode", "is_active"
    )
    return catalogue.filter_located_items(
        catalogue.filter_active_items(current_items)
    ).drop("is_active")


def stocked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active items with stock movement under ``all_nonzero`` or ``sum_rule``."""
    current_items = Inputs(spark, data_dir).current_items(
        "is_active", "bin_loc", *catalogue.STOCK_COUNT_COLUMNS
    )
    return catalogue.filter_stocked_items(
        catalogue.filter_active_items(current_items)
    ).select(
        "item", "bin_loc", col("count_sum").cast("double"), "all_nonzero", "sum_rule"
    )
