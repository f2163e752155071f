"""Item-by-month, item-by-order and item-by-quote matrices.

Each job writes the wide matrix and returns its cells in long format, whose schema doesn't depend on
the data. Populated order and quote cells are written first, so they are available in full even if
there are too many labels to pivot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrays_zip, col, lit, posexplode

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, orders, quotes, sales
from shelfwise.operators.matrix import (
    build_cell_map,
    get_pivot_columns,
    cell_map_to_array,
    unpivot_measures,
    pivot_cell_maps,
)
from shelfwise.session import resolve_output_folder
from shelfwise.sources.tables import store, write_table


def sales_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot demand by named item and month with sales, filling unsold items and gaps with 0."""
    inputs = Inputs(spark, data_dir, rules)
    items = (
        catalogue.filter_named_items(inputs.items(), rules).select("item").distinct()
    )
    wide_df = sales.sales_matrix(inputs.family_demand(rules), items)
    stored = store(wide_df, f"{resolve_output_folder(spark, out_dir)}/sales_matrix")
    return unpivot_measures(stored, ["item"]).select(
        "item",
        col("label").cast("date").alias("month"),
        "column_name",
        col("measure_no").alias("column_no"),
        col("amount").alias("quantity"),
    )


def order_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot on-order quantities by item and selected PO number, including zeros.

    Lines are summed across orders that share a PO number. A number without lines still has a column.
    """
    selected_orders = Inputs(spark, data_dir).selected_orders()
    out_dir = resolve_output_folder(spark, out_dir)
    order_cells = orders.ordered_quantities(
        orders.item_lines(selected_orders), "po_number"
    )
    measures = ("quantity", "line_count")
    cell_maps = (
        build_cell_map(col("po_number"), col(name)).alias(name) for name in measures
    )
    item_rows = (
        store(order_cells, f"{out_dir}/order_cells").groupBy("item").agg(*cell_maps)
    )
    pivot_columns = orders.get_order_pivot_columns(selected_orders)
    write_table(
        pivot_cell_maps(item_rows.drop("line_count"), quantity=pivot_columns),
        f"{out_dir}/order_matrix",
    )

    po_numbers = lit([column.label for column in pivot_columns]).cast("array<string>")
    cells = arrays_zip(
        *(cell_map_to_array(name, pivot_columns).alias(name) for name in measures)
    )
    return item_rows.select("item", posexplode(cells).alias("index", "cell")).select(
        "item",
        po_numbers[col("index")].alias("po_number"),
        (col("index") + 1).alias("column_no"),
        "cell.quantity",
        col("cell.line_count").cast("long").alias("line_count"),
    )


def quote_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot quoted quantities by item and quote. Only cells with at least one line are returned."""
    inputs = Inputs(spark, data_dir, rules)
    out_dir = resolve_output_folder(spark, out_dir)
    quote_cells = store(
        quotes.aggregate_quoted_quantities(inputs.quote_lines(rules)),
        f"{out_dir}/quote_cells",
    )
    wide_df = quotes.quote_matrix(quote_cells, rules.repeated_quote_lines)
    write_table(wide_df, f"{out_dir}/quote_matrix")
    labels = lit([column.label for column in get_pivot_columns(wide_df)]).cast(
        "array<string>"
    )
    column_no = array_position(labels, col("label")).cast("int")
    return quote_cells.select(
        "item",
        "label",
        column_no.alias("column_no"),
        "mean_qty",
        "sum_qty",
        "line_count",
    )
