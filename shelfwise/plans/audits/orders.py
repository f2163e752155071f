"""Purchase order audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shelfwise.config import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from shelfwise.functions.numbers import (
    to_exact_decimal,
    exact_sum,
    finite_or_zero,
    null_as_zero,
)
from shelfwise.functions.text import folded
from shelfwise.inputs import Inputs
from shelfwise.operators import orders, quotes
from shelfwise.operators.catalogue import STOCK_COUNT_COLUMNS
from shelfwise.operators.frames import (
    cast_decimals_to_double,
    drop_null_rows,
    union_with_source,
)
from shelfwise.operators.skew import SemiJoinFilter
from shelfwise.plans.audits.sales import (
    REASON_COUNTED,
    REASON_UNKNOWN_ITEM,
    assign_item_reasons,
)


def find_repeated_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row per distinct quantity of each item that has multiple lines in one order."""
    quantity = finite_or_zero(col("quantity")).alias("quantity")
    # An order's lines are nested in a single source row, which bounds the window partition size.
    order_item_window = Window.partitionBy("uid", "item")
    return (
        lines_df.groupBy("uid", "item", quantity, "po_number")
        .agg(count("*").alias("copies"), exact_sum(col("quantity")).alias("subtotal"))
        .withColumn("item_lines", F.sum("copies").over(order_item_window))
        .withColumn("item_qty", F.sum("subtotal").over(order_item_window))
        .filter(col("item_lines") > 1)
        .drop("subtotal")
    )


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items repeated on a purchase order, which fan out in the plan unless summed.

    ``copies`` counts the lines with the same quantity; ``item_lines`` and ``item_qty`` cover all
    the item's lines in the order.
    """
    lines_df = orders.item_lines(Inputs(spark, data_dir).table("purchase_orders"))
    return cast_decimals_to_double(find_repeated_lines(lines_df))


def find_stock_count_mismatches(
    items_df: DataFrame, open_lines_df: DataFrame
) -> DataFrame:
    """Return items whose on-order count differs from open orders or whose counts don't balance."""
    stock, committed, on_order, available = (
        to_exact_decimal(col(name)) for name in STOCK_COUNT_COLUMNS
    )
    open_qty = null_as_zero("quantity")
    return (
        items_df.join(orders.ordered_quantities(open_lines_df), "item", "left")
        .select(
            "item",
            finite_or_zero(col("on_order")).alias("on_order"),
            open_qty.alias("open_qty"),
            (on_order - open_qty).alias("order_gap"),
            (available - (stock - committed + on_order)).alias("balance_gap"),
        )
        .filter((col("order_gap") != 0) | (col("balance_gap") != 0))
    )


def on_order_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report items whose stock counts don't reconcile with each other or with open orders.

    ``order_gap`` is the on-order count minus the quantity due on or after ``run_date``.
    ``balance_gap`` is ``available - (stock - committed + on_order)``.
    """
    inputs = Inputs(spark, data_dir)
    open_lines_df = orders.item_lines(
        inputs.dated_orders().filter(col("arrival") >= run_date)
    )
    return cast_decimals_to_double(
        find_stock_count_mismatches(
            inputs.current_items(*STOCK_COUNT_COLUMNS), open_lines_df
        )
    )


def validate_order_selection(orders_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Classify each selected order number as ``ok``, ``no_lines`` or ``unknown``.

    An unknown number gets a ``suggestion`` if an existing one differs only in case or leading and
    trailing spaces.
    """
    normalized_po_number = folded(col("po_number"))
    selected_keys_df = (
        drop_null_rows(selected_df, "po_number")
        .distinct()
        .withColumn("folded", normalized_po_number)
    )
    key_filter = SemiJoinFilter(selected_keys_df.select("folded"))
    is_item_line = (col("line_type") == orders.TRANSACTION_LINE_TYPE) & col(
        "item"
    ).isNotNull()
    matched_df = (
        orders.explode_order_lines(
            key_filter.matching(orders_df.withColumn("folded", normalized_po_number))
        )
        .groupBy("folded", "po_number")
        .agg(
            count_if(col("line_no") <= 1).alias("order_count"),
            count_if(is_item_line).alias("line_count"),
        )
    )
    suggestions_df = matched_df.groupBy("folded").agg(
        F.min("po_number").alias("suggestion")
    )
    is_unknown = col("order_count").isNull()
    verdict = (
        when(is_unknown, "unknown")
        .when(col("line_count") == 0, "no_lines")
        .otherwise("ok")
    )
    return (
        selected_keys_df.join(matched_df, ["folded", "po_number"], "left")
        .join(suggestions_df, "folded", "left")
        .select(
            "po_number",
            null_as_zero("order_count").alias("order_count"),
            null_as_zero("line_count").alias("line_count"),
            verdict.alias("verdict"),
            when(is_unknown, col("suggestion")).alias("suggestion"),
        )
    )


def order_selection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order numbers the buyer entered, since a mistyped one gets no report column."""
    inputs = Inputs(spark, data_dir)
    return validate_order_selection(
        inputs.table("purchase_orders"), inputs.table("selected_orders")
    )


def unplanned_supply(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List items on selected orders or quotes that are missing from the report, with the reason."""
    inputs = Inputs(spark, data_dir, rules)
    columns = ("item", col("quantity").cast("double"))
    lines_df = union_with_source(
        "source",
        order=orders.item_lines(inputs.selected_orders()).select(*columns),
        quote=quotes.filter_labelled_lines(inputs.quote_lines(rules)).select(*columns),
    )
    reason = coalesce("item_reason", lit(REASON_UNKNOWN_ITEM)).alias("reason")
    return (
        orders.ordered_quantities(lines_df, "source")
        .join(assign_item_reasons(inputs.items(), rules), "item", "left")
        .select("source", "item", reason, col("quantity").cast("double"), "line_count")
        .filter(col("reason") != REASON_COUNTED)
    )
