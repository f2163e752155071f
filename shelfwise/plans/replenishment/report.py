"""The daily run: a dated snapshot of the plan, and the published report.

Both have one row per planned item: its name and stock, one column per selected order, one per
month, then the five metrics. The report adds one column per open quote.

Every write fully overwrites its target, so an interrupted run can simply be rerun. A run that
exceeds the pivot column limit fails, but first writes the affected cells in long format.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
)

from shelfwise.config import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from shelfwise.functions.dates import run_stamp
from shelfwise.functions.numbers import EXACT_DECIMAL_TYPE, null_as_zero
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, demand, orders, quotes, sales
from shelfwise.operators.demand import METRIC_COLUMNS
from shelfwise.operators.frames import filter_by_prefix
from shelfwise.operators.matrix import (
    PivotColumn,
    PivotLimitError,
    get_pivot_columns,
    unpivot_measures,
    pivot_cell_maps,
)
from shelfwise.session import materialize, resolve_output_folder
from shelfwise.sources import reports
from shelfwise.sources.tables import write_table

ROW_KEY_COLUMNS = ("item", "item_name", "stock")


def build_plan(
    invoice_lines: DataFrame,
    items: DataFrame,
    selected_orders: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the replenishment plan in wide format.

    Args:
        invoice_lines: The invoice lines of the planning period. Scanned only once.
        items: Flattened catalogue records.
        selected_orders: The purchase orders to include. Evaluated only once.
        rules: The purchasing rules.
    """
    item_counts = catalogue.filter_named_items(items, rules).groupBy("item").count()
    monthly_sales = sales.monthly_sales(
        filter_by_prefix(invoice_lines, "item", rules.family_prefix)
    )
    sales_totals = demand.aggregate_sales_totals(
        monthly_sales, sales.build_month_cell_map()
    )
    item_sales = materialize(item_counts.join(sales_totals, "item", "left"))
    selected_orders = materialize(selected_orders)
    order_cells = orders.order_cells(selected_orders, rules.repeated_order_lines)
    measures = item_sales.join(order_cells, "item", "left")
    plan_rows = demand.join_item_demand(
        measures, catalogue.select_plan_rows(items, rules), sizes=item_sales
    )
    metrics = (
        PivotColumn(name, "metric", name, name).over(col(name))
        for name in METRIC_COLUMNS
    )
    return pivot_cell_maps(
        demand.add_metrics(plan_rows, rules).select(
            *ROW_KEY_COLUMNS, "orders", "months", *metrics
        ),
        orders=orders.get_order_pivot_columns(selected_orders),
        months=sales.get_month_pivot_columns(item_sales),
    )


def build_report(
    plan: DataFrame, quote_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add one column per quote to the plan and sort it by item."""
    quote_cells = materialize(quotes.aggregate_quoted_quantities(quote_lines))
    return quotes.join_quote_columns(
        plan, quote_cells, rules.repeated_quote_lines, sort_by=ROW_KEY_COLUMNS
    )


def write_plan_snapshot(
    invoice_lines: DataFrame,
    items: DataFrame,
    selected_orders: DataFrame,
    out_dir: str,
    run_date: date,
    rules: Rules,
) -> DataFrame:
    """Write the result of ``build_plan`` under ``snapshots`` and return the written table."""
    try:
        plan = build_plan(invoice_lines, items, selected_orders, rules)
    except PivotLimitError:
        order_cells = orders.ordered_quantities(
            orders.item_lines(selected_orders), "po_number"
        )
        write_table(order_cells, f"{out_dir}/order_cells")
        raise
    reports.write_snapshot(plan, f"{out_dir}/snapshots", run_date)
    return reports.read_snapshot(plan.sparkSession, f"{out_dir}/snapshots", run_date)


def snapshot_plan(
    inputs: Inputs, out_dir: str, run_date: date, rules: Rules
) -> DataFrame:
    """Run ``write_plan_snapshot`` on the tables of one input folder."""
    selected_orders = inputs.selected_orders()
    return write_plan_snapshot(
        inputs.period_sales(), inputs.items(), selected_orders, out_dir, run_date, rules
    )


@contextmanager
def keeping_quote_cells(quote_lines: DataFrame, out_dir: str) -> Iterator[None]:
    """Write ``quote_cells`` and re-raise if the block exceeds the pivot column limit."""
    try:
        yield
    except PivotLimitError:
        write_table(
            quotes.aggregate_quoted_quantities(quote_lines), f"{out_dir}/quote_cells"
        )
        raise


def _snapshot_and_build_report(inputs: Inputs, run_date: date) -> DataFrame:
    # Read quotes first, so that an unreadable workbook fails the run before it writes anything.
    quote_lines = inputs.quote_lines(inputs.rules)
    with keeping_quote_cells(quote_lines, inputs.out_dir):
        plan = snapshot_plan(inputs, inputs.out_dir, run_date, inputs.rules)
        return build_report(plan, quote_lines, inputs.rules)


def select_nonzero_and_reorder_cells(wide_df: DataFrame) -> DataFrame:
    """Unpivot a plan or report, keeping its non-zero cells and every reorder quantity."""
    cells = unpivot_measures(wide_df, ROW_KEY_COLUMNS)
    return cells.filter((col("amount") != 0) | (col("column_name") == "reorder_qty"))


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the daily snapshot, and return its non-zero cells and every reorder quantity."""
    out_dir = resolve_output_folder(spark, out_dir)
    plan = snapshot_plan(
        Inputs(spark, data_dir, rules, out_dir), out_dir, run_date, rules
    )
    return select_nonzero_and_reorder_cells(plan).select(
        run_stamp(run_date).alias("run_stamp"),
        *ROW_KEY_COLUMNS,
        (col("measure_no") + len(ROW_KEY_COLUMNS)).alias("column_no"),
        "section",
        "label",
        "amount",
    )


def replenishment_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the daily snapshot, overwrite ``report``, and return a summary of each report row."""
    out_dir = resolve_output_folder(spark, out_dir)
    report = _snapshot_and_build_report(
        Inputs(spark, data_dir, rules, out_dir), run_date
    )
    reports.write_report(report, f"{out_dir}/report")
    return summarise_rows(spark.read.schema(report.schema).parquet(f"{out_dir}/report"))


def summarise_rows(report: DataFrame) -> DataFrame:
    """Reduce a wide report to a fixed schema by summing each row's order, month and quote cells."""

    def sum_section(section: str, numeric_type: str) -> Column:
        column_names = (
            pivot_column.name for pivot_column in get_pivot_columns(report, section)
        )
        cells = array(*column_names).cast(f"array<{numeric_type}>")
        zero = lit(0).cast(numeric_type)
        return aggregate(cells, zero, lambda acc, x: (acc + x).cast(numeric_type)).cast(
            "double"
        )

    return report.select(
        *ROW_KEY_COLUMNS,
        sum_section("order", EXACT_DECIMAL_TYPE).alias("ordered_qty"),
        sum_section("month", EXACT_DECIMAL_TYPE).alias("sold_qty"),
        *METRIC_COLUMNS,
        sum_section("quote", "double").alias("quoted_qty"),
        lit(len(report.columns)).alias("column_count"),
    )


def replenishment_report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the report as CSV with captions as the header, and return control totals per column.

    Captions and totals are read back from the written files, so they verify what consumers get.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    report = _snapshot_and_build_report(
        Inputs(spark, data_dir, rules, out_dir), run_date
    )
    reports.write_report(report, f"{out_dir}/report_csv", "csv")
    return total_exported_columns(report, f"{out_dir}/report_csv")


def total_exported_columns(report: DataFrame, path: str) -> DataFrame:
    """Return the caption and control totals of each numeric column in the CSV files at ``path``."""
    spark = report.sparkSession
    first_numeric_column_no = report.columns.index("stock") + 1
    sections = lit(
        ["stock", *(pivot_column.section for pivot_column in get_pivot_columns(report))]
    )
    cells = posexplode(array(*report.columns[first_numeric_column_no - 1 :])).alias(
        "index", "amount"
    )
    totals = (
        reports.read_csv_report(spark, path, report.schema)
        .select(cells)
        .groupBy((col("index") + first_numeric_column_no).alias("column_no"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("amount") != 0).alias("nonzero_cells"),
            F.sum("amount").alias("total"),
        )
    )
    return (
        reports.read_csv_captions(spark, path, len(report.columns))
        .filter(col("column_no") >= first_numeric_column_no)
        .join(totals, "column_no", "left")
        .select(
            "column_no",
            get(sections, col("column_no") - first_numeric_column_no).alias("section"),
            "caption",
            *(
                null_as_zero(name).alias(name)
                for name in ("row_count", "nonzero_cells", "total")
            ),
        )
    )
