"""Monthly demand, order lines and quote lines in long format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.dates import invoice_year, month_label
from shelfwise.inputs import Inputs
from shelfwise.operators import orders, quotes
from shelfwise.operators.frames import sort_rows
from shelfwise.session import materialize, resolve_output_folder
from shelfwise.sources.tables import quarantine


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales per item and calendar month of the planning period, sorted by month and item.

    The two exports are unioned without deduplication, so a line in both counts twice. Items need
    not be in the catalogue.
    """
    monthly = sort_rows(Inputs(spark, data_dir).monthly_demand(), ["month", "item"])
    return monthly.select(
        "item",
        "month",
        invoice_year(col("month")).alias("year"),
        month_label(col("month")).alias("month_label"),
        col("quantity").cast("double"),
        "line_count",
    )


def selected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction lines of the buyer's selected orders, with their captions.

    All orders that share a selected PO number are included. ``line_no`` is the line's position
    within its order, counting header and subtotal lines.
    """
    lines = orders.explode_transaction_lines(
        orders.with_caption(Inputs(spark, data_dir).selected_orders())
    )
    return lines.select("uid", "line_no", "po_number", "item", "quantity", "caption")


def quote_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Parse the banded quote reports into one row per quote line, with its item and quote label.

    Rows with a status but no valid quantity are written to ``quarantine/quote_rows``.
    """
    raw_rows = Inputs(spark, data_dir, rules).table("quote_report")
    detail_rows = materialize(
        quotes.extract_detail_rows(raw_rows, rules.quote_preamble_rows)
    )
    quarantine(
        quotes.filter_invalid_quantities(detail_rows),
        resolve_output_folder(spark, out_dir),
        "quote_rows",
    )
    return quotes.parse_detail_rows(detail_rows).select(
        "source_file", "row_no", "item", "supplier", "promised", "quantity", "label"
    )
