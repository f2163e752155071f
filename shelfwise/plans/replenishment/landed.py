"""End-to-end replenishment pipeline that runs directly on landed workbooks and raw responses."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, orders, quotes, sales
from shelfwise.operators.frames import filter_by_prefix
from shelfwise.plans.ingest.upserts import newest_per_uid
from shelfwise.plans.ingest.workbooks import QUOTES_FOLDER, SALES_FOLDER
from shelfwise.plans.replenishment.report import (
    ROW_KEY_COLUMNS,
    build_report,
    keeping_quote_cells,
    write_plan_snapshot,
    select_nonzero_and_reorder_cells,
)
from shelfwise.session import materialize, resolve_output_folder
from shelfwise.sources.tables import quarantine, store

# Used when no run date is given. The responses extend four weeks past the standard default date.
DEFAULT_LANDED_RUN_DATE = date(2024, 10, 15)
LENIENT_RULES = replace(DEFAULT_RULES, on_unreadable="quarantine")


def publish_from_landed(inputs: Inputs, out_dir: str, run_date: date) -> DataFrame:
    """Write the snapshot for ``run_date``, then overwrite and return ``report``.

    All input is re-read and validated before anything is published. Unless ``inputs.rules`` enables
    quarantine, an unreadable page, file or sales row raises an error that identifies it. A run with
    too many labels for a wide table also fails, but first writes the cells in long format.
    """
    decoder = inputs.intake
    rules = inputs.rules
    period = inputs.period
    files = inputs.table("workbook_files")
    invoice_lines = decoder.table(
        filter_by_prefix(files, "source_file", SALES_FOLDER), "invoice_recent"
    )
    quote_rows = decoder.quote_report(
        filter_by_prefix(files, "source_file", QUOTES_FOLDER)
    )
    items = materialize(
        newest_per_uid(decoder.item_records(inputs.table("item_pages")))
    )
    purchase_orders = newest_per_uid(decoder.order_records(inputs.table("order_pages")))
    selected_orders = orders.select_orders(
        purchase_orders, inputs.table("selected_orders")
    )
    quarantine(
        quotes.find_invalid_rows(quote_rows, rules.quote_preamble_rows),
        out_dir,
        "quote_rows",
    )

    period_sales = sales.filter_by_period(invoice_lines, period)
    quote_lines = quotes.quote_lines(quote_rows, rules.quote_preamble_rows)
    with keeping_quote_cells(quote_lines, out_dir):
        plan = write_plan_snapshot(
            period_sales,
            catalogue.flatten_items(items),
            selected_orders,
            out_dir,
            run_date,
            rules,
        )
        return store(build_report(plan, quote_lines, rules), f"{out_dir}/report")


def raw_replenishment_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_LANDED_RUN_DATE,
    rules: Rules = LENIENT_RULES,
) -> DataFrame:
    """Publish the report from landed workbooks and responses, quarantining unreadable input.

    Returns the report's non-zero cells and every reorder quantity, each with the counts of pages,
    files and sales rows in ``quarantine``. With ``DEFAULT_RULES``, which the CLI uses, the run
    fails on the first unreadable input instead.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    inputs = Inputs(spark, data_dir, rules, out_dir)
    cells = select_nonzero_and_reorder_cells(
        publish_from_landed(inputs, out_dir, run_date)
    )
    counter_keys = {
        "bad_pages": "pages",
        "bad_files": "files",
        "bad_sales_rows": "rows",
    }
    return cells.select(*ROW_KEY_COLUMNS, "section", "label", "amount").withColumns(
        {
            name: lit(inputs.intake.set_aside[key]).cast("long")
            for name, key in counter_keys.items()
        }
    )
