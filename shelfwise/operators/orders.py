"""Filter purchase orders, explode their lines and pivot the quantities by item."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_zip_with,
    posexplode,
    posexplode_outer,
    row_number,
)

from shelfwise.functions.dates import days_until, leading_iso_date, typed_date
from shelfwise.functions.numbers import (
    exact_sum,
    finite_or_null,
    finite_or_zero,
    nan_as_null,
)
from shelfwise.functions.text import order_label
from shelfwise.operators.frames import drop_null_rows
from shelfwise.operators.matrix import (
    PivotColumn,
    build_cell_map,
    collect_labels,
    make_column_names,
    pivot_cell_maps,
)
from shelfwise.operators.skew import salted_join

TRANSACTION_LINE_TYPE = "Transaction"


def select_orders(orders_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the orders whose ``po_number`` has an exact match in ``selected_df``."""
    return orders_df.join(selected_df, "po_number", "left_semi")


def with_order_dates(orders_df: DataFrame) -> DataFrame:
    """Add each order's parsed dates and the days between them, or null where parsing fails.

    Buyers enter ``ordered_on`` in the comment and the departure date in the memo. ``lead_days``
    and ``transit_days`` are the days from those dates, respectively, to the promised ``arrival``.
    """
    arrival = leading_iso_date(col("promised_date"))
    ordered_on = typed_date(col("comment"))
    return orders_df.withColumns(
        {"ordered_on": ordered_on, "arrival": arrival}
    ).withColumns(
        {
            "lead_days": days_until(col("ordered_on"), col("arrival")),
            "transit_days": days_until(typed_date(col("memo")), col("arrival")),
        }
    )


def with_caption(orders_df: DataFrame) -> DataFrame:
    """Add the ``caption`` used as each order's column header in the report."""
    caption_cols = ("po_number", "comment", "promised_date", "memo", "ship_via")
    return orders_df.withColumn("caption", order_label(*map(col, caption_cols)))


def explode_order_lines(orders_df: DataFrame) -> DataFrame:
    """Return one row per line of any type, numbered from 1. An order without lines gets line 0."""
    return _explode_lines(orders_df, posexplode_outer("order_lines"))


def explode_transaction_lines(orders_df: DataFrame) -> DataFrame:
    """Return one row per transaction line, keeping the order's header columns."""
    lines = _explode_lines(orders_df, posexplode("order_lines")).filter(
        col("line_type") == TRANSACTION_LINE_TYPE
    )
    return lines.drop("line_type").withColumn("quantity", nan_as_null(col("quantity")))


def item_lines(orders_df: DataFrame) -> DataFrame:
    """Return the transaction lines with a non-null ``item``."""
    return drop_null_rows(explode_transaction_lines(orders_df), "item")


def explode_supply_lines(orders_df: DataFrame) -> DataFrame:
    """Return the item lines that count as supply: those with a finite, positive quantity."""
    return item_lines(orders_df).filter(finite_or_null(col("quantity")) > 0)


def explode_distinct_items(orders_df: DataFrame) -> DataFrame:
    """Return one row per order and distinct transaction-line ``item``, without a shuffle."""
    transaction_lines = F.filter(
        "order_lines", lambda line: line["line_type"] == TRANSACTION_LINE_TYPE
    )
    items = explode(array_distinct(transaction_lines["item"]["number"]))
    return drop_null_rows(
        orders_df.withColumn("item", items).drop("order_lines"), "item"
    )


def compute_mean_lead_days(dated_orders_df: DataFrame) -> DataFrame:
    """Return each item's mean ``lead_days`` across the orders that contain it."""
    order_items_df = explode_distinct_items(
        drop_null_rows(dated_orders_df, "lead_days")
    )
    return order_items_df.groupBy("item").agg(avg("lead_days").alias("lead_days"))


def ordered_quantities(lines: DataFrame, *per: Column | str) -> DataFrame:
    """Return the exact total ``quantity`` and the ``line_count``, grouped by item and ``per``."""
    return lines.groupBy("item", *per).agg(
        exact_sum(col("quantity")).alias("quantity"), count("*").alias("line_count")
    )


def get_order_pivot_columns(orders_df: DataFrame) -> list[PivotColumn]:
    """Return one pivot column per order number, with or without lines, using its minimum caption."""
    captions_df = (
        with_caption(orders_df)
        .groupBy("po_number")
        .agg(F.min("caption").alias("caption"))
    )
    rows = collect_labels(captions_df)
    names = make_column_names("po", (row.po_number for row in rows))
    return [PivotColumn(name, "order", *row) for name, row in zip(names, rows)]


def order_cells(orders_df: DataFrame, on_duplicate: str = "sum") -> DataFrame:
    """Return each ordered ``item`` with ``orders``, a cell map from order number to quantity.

    Args:
        orders_df: Purchase orders with their nested lines.
        on_duplicate: How to handle an item with several lines under one order number. ``sum``
            sums the lines. ``fanout`` repeats the item instead: its n-th row holds the n-th
            smallest distinct quantity of each order number, or the largest if it has fewer.
    """
    lines = item_lines(orders_df)
    cell_map = build_cell_map(col("po_number"), col("quantity"))
    if on_duplicate == "sum":
        return (
            ordered_quantities(lines, "po_number")
            .groupBy("item")
            .agg(cell_map.alias("orders"))
        )
    if on_duplicate != "fanout":
        raise ValueError(f"on_duplicate is 'sum' or 'fanout', not {on_duplicate!r}")
    quantity = finite_or_zero(col("quantity")).alias("quantity")
    distinct_df = lines.select("item", "po_number", quantity).distinct()
    quantity_rank = row_number().over(
        Window.partitionBy("item", "po_number").orderBy("quantity")
    )
    ranked_df = (
        distinct_df.withColumn("nth", quantity_rank)
        .groupBy("item", "nth")
        .agg(cell_map.alias("own"))
    )
    max_qty_df = distinct_df.groupBy("item", "po_number").agg(
        F.max("quantity").alias("quantity")
    )
    filled_map = map_zip_with(
        "own", "largest", lambda _, ranked_qty, max_qty: coalesce(ranked_qty, max_qty)
    )
    joined_df = salted_join(
        ranked_df, max_qty_df.groupBy("item").agg(cell_map.alias("largest")), "item"
    )
    return joined_df.select("item", filled_map.alias("orders"))


def order_matrix(orders_df: DataFrame, on_duplicate: str = "sum") -> DataFrame:
    """Pivot to one row per ordered item and one column per order number, filling gaps with 0."""
    return pivot_cell_maps(
        order_cells(orders_df, on_duplicate), orders=get_order_pivot_columns(orders_df)
    )


def join_order_columns(
    report_df: DataFrame, orders_df: DataFrame, on_duplicate: str = "sum"
) -> DataFrame:
    """Add one column per order number in a single left join. Items only on orders are excluded."""
    joined_df = salted_join(report_df, order_cells(orders_df, on_duplicate), "item")
    return pivot_cell_maps(joined_df, orders=get_order_pivot_columns(orders_df))


def _explode_lines(orders_df: DataFrame, generator: Column) -> DataFrame:
    header_cols = [name for name in orders_df.columns if name != "order_lines"]
    return orders_df.select(*header_cols, generator.alias("index", "line")).select(
        *header_cols,
        coalesce(col("index") + 1, lit(0)).alias("line_no"),
        "line.line_type",
        col("line.item.number").alias("item"),
        "line.quantity",
    )
