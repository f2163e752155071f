"""Flatten, filter and price catalogue items."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    coalesce,
    col,
    desc,
    try_divide,
    upper,
    when,
)

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    finite_or_null,
    finite_or_zero,
    nan_as_null,
    extract_decimal_string,
)
from shelfwise.functions.prices import bale_price, currency_text, extract_price
from shelfwise.functions.text import as_text, custom_value
from shelfwise.operators.frames import (
    exclude_prefixes,
    filter_by_prefix,
    latest_by,
    project,
    drop_null_rows,
    sort_rows,
)

STOCK_COUNT_COLUMNS = ("stock", "committed", "on_order", "available")
CUSTOM_FIELDS = (
    "custom_field1",
    "custom_field2",
    "custom_field3",
    "custom_list2",
    "custom_list3",
)
STOCK_LIST_COLUMNS = (
    "item",
    "item_name",
    *STOCK_COUNT_COLUMNS,
    "bin_loc",
    "barcode",
    "wholesale_price",
    "bale_qty",
    "bale_price",
)
OUT_OF_STOCK_BIN = "O/S"


def flatten_items(records: DataFrame) -> DataFrame:
    """Flatten the five nested custom fields into string columns."""
    return records.withColumns(
        {
            "bin_loc": custom_value(col("custom_field1")),
            "barcode": custom_value(col("custom_field2")),
            "bale_qty": custom_value(col("custom_field3")),
            "price_text": col("custom_list2.value"),
            "weight_text": col("custom_list3.value"),
        }
    ).drop(*CUSTOM_FIELDS)


def current_items(items: DataFrame, *columns: str) -> DataFrame:
    """Return ``item`` and ``columns`` from the most recently received record for each item."""
    latest = latest_by(
        items.select("item", "record_no", *columns), ["item"], ["record_no"]
    )
    return latest.drop("record_no")


def filter_active_items(items: DataFrame) -> DataFrame:
    """Keep active items. A null ``is_active`` flag is treated as inactive."""
    return items.filter(col("is_active"))


def filter_listed_items(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the stock list items: active, with the family prefix and no unlisted prefix."""
    family_items = filter_by_prefix(
        filter_active_items(items), "item", rules.family_prefix
    )
    return exclude_prefixes(family_items, "item", rules.unlisted_prefixes)


def filter_named_items(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep listed items with a non-null name. Their sales determine which months a report shows."""
    return drop_null_rows(filter_listed_items(items, rules), "item_name")


def filter_planned_items(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep named items that are eligible for reordering, defaulting unknown stock to 0."""
    planned = exclude_prefixes(
        filter_named_items(items, rules), "item", rules.unplanned_prefixes
    )
    return planned.withColumn("stock", finite_or_zero(col("stock")))


def select_plan_rows(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct ``(item, item_name, stock)`` rows of the planned items."""
    return (
        filter_planned_items(items, rules)
        .select("item", "item_name", "stock")
        .distinct()
    )


def merge_item_pages(*passes: DataFrame) -> DataFrame:
    """Union and deduplicate catalogue passes. An item that changed between them appears twice."""
    return reduce(DataFrame.unionByName, passes).distinct()


def top_items(items: DataFrame, n: int, descending: bool = False) -> DataFrame:
    """Return the first ``n`` items by item number, or the last ``n`` if ``descending``."""
    return items.orderBy(desc("item") if descending else asc("item")).limit(n)


def override_bale_price(
    items: DataFrame, item_pattern: str, name_pattern: str
) -> DataFrame:
    """Remove the bale discount from items whose number or name matches the respective regex."""
    is_full_price = col("item").rlike(item_pattern) | col("item_name").rlike(
        name_pattern
    )
    price = when(is_full_price, col("wholesale_price")).otherwise(col("bale_price"))
    return items.withColumn("bale_price", price)


def add_prices(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add numeric ``wholesale_price`` and ``bale_price`` columns."""
    priced = items.withColumn(
        "wholesale_price", extract_price(col("price_text"), rules.price_pattern)
    ).withColumn("bale_price", bale_price(col("wholesale_price"), rules.bale_factor))
    return override_bale_price(priced, rules.full_price_items, rules.full_price_names)


def stock_list(
    records: DataFrame, rules: Rules = DEFAULT_RULES, per: Sequence[str] = ()
) -> DataFrame:
    """Build the priced stock list from nested catalogue records, sorted by item.

    If ``per`` is given, build a separate list for each group of those columns.
    """
    formatted = add_prices(
        filter_listed_items(flatten_items(records), rules), rules
    ).withColumns(
        {
            **{name: nan_as_null(col(name)) for name in STOCK_COUNT_COLUMNS},
            "bin_loc": as_text(col("bin_loc")),
            "wholesale_price": currency_text(col("wholesale_price")),
            "bale_price": currency_text(col("bale_price")),
        }
    )
    deduplicated = merge_item_pages(
        project(formatted, keep=[*per, "uid", *STOCK_LIST_COLUMNS])
    )
    # Sort by every column so a skewed item with many versions can be split across partitions.
    return sort_rows(project(deduplicated, drop=["uid"]), [*per, *STOCK_LIST_COLUMNS])


def exclude_rejects(items: DataFrame, rejects: DataFrame) -> DataFrame:
    """Drop items whose item number has an exact match in ``rejects``."""
    return items.join(rejects.select("item").distinct(), "item", "left_anti")


def add_uppercase_codes(items: DataFrame) -> DataFrame:
    """Add ``item_upper`` and ``bin_upper``, using full Unicode case mapping."""
    return items.withColumns(
        {"item_upper": upper("item"), "bin_upper": upper("bin_loc")}
    )


def filter_located_items(items: DataFrame) -> DataFrame:
    """Drop items whose bin or barcode is an empty string. Nulls are kept."""
    return items.filter(~col("bin_loc").eqNullSafe("") & ~col("barcode").eqNullSafe(""))


def unit_weight(weight_text: Column, bale_qty: Column) -> Column:
    """Divide bale weight by quantity; return the weight if the quantity is 0 or not numeric."""
    weight = extract_decimal_string(weight_text).cast("double")
    return coalesce(
        try_divide(weight, extract_decimal_string(bale_qty).cast("double")), weight
    )


def filter_stocked_items(items: DataFrame, rule: str = "either") -> DataFrame:
    """Keep items with stock movement, adding ``count_sum`` and a boolean column for each rule.

    ``all_nonzero`` is true unless one of the four stock counts is 0. ``sum_rule`` is true unless
    they sum to 0 or the item is in the out-of-stock bin. A missing count is never treated as 0.

    Args:
        items: Flattened catalogue records.
        rule: The rule to filter by: ``all_nonzero``, ``sum_rule`` or ``either``.
    """
    predicates = {
        "all_nonzero": col("all_nonzero"),
        "sum_rule": col("sum_rule"),
        "either": col("all_nonzero") | col("sum_rule"),
    }
    if rule not in predicates:
        raise ValueError(f"Unknown rule {rule!r}; use one of {', '.join(predicates)}")
    counts = [col(name) for name in STOCK_COUNT_COLUMNS]
    count_sum = sum(finite_or_null(count).cast(EXACT_DECIMAL_TYPE) for count in counts)
    return items.withColumns(
        {
            "count_sum": count_sum,
            "all_nonzero": ~array_contains(array(*map(F.abs, counts)), 0.0).eqNullSafe(
                True
            ),
            "sum_rule": ~count_sum.eqNullSafe(0)
            & ~col("bin_loc").eqNullSafe(OUT_OF_STOCK_BIN),
        }
    ).filter(predicates[rule])
