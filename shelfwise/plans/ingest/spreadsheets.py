"""Ingestion of the buyer's spreadsheets into typed tables that all other jobs can reuse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    dayofmonth,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    to_date,
    when,
)

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.dates import month_bucket
from shelfwise.functions.numbers import exact_sum
from shelfwise.inputs import Inputs
from shelfwise.operators.frames import drop_null_rows, union_with_source
from shelfwise.operators.period import Period
from shelfwise.operators.sales import filter_by_period
from shelfwise.session import resolve_output_folder
from shelfwise.sources.intake import RawInputDecoder
from shelfwise.sources.schemas import WORKBOOK_HEADERS
from shelfwise.sources.tables import read_files, write_table


def load_workbooks(
    files_by_table: Mapping[str, DataFrame], folder: str, rules: Rules = DEFAULT_RULES
) -> Inputs:
    """Parse each table from its workbook files and write the tables as an input folder.

    Nothing is written unless every table is readable and ``report_window`` has exactly one row.
    """
    tables = {
        name: RawInputDecoder(rules).table(files, name)
        for name, files in files_by_table.items()
    }
    Period.from_table(tables["report_window"])
    for name, table in tables.items():
        write_table(table, f"{folder}/{name}.parquet")
    return Inputs(tables["report_window"].sparkSession, folder, rules)


def compute_ingest_totals(inputs: Inputs) -> DataFrame:
    """Compute control totals: the period's daily sales by source, and rows per order and reject."""
    lines = drop_null_rows(
        filter_by_period(inputs.sales_by_source(), inputs.period), "item"
    )
    daily_totals = _compute_daily_totals(lines)
    list_tables = {"orders": inputs.table("selected_orders").toDF("entry")}
    if inputs.has("reject_list"):
        list_tables["rejects"] = inputs.table("reject_list").toDF("entry")
    entries = drop_null_rows(
        union_with_source("source", **list_tables), "entry"
    ).groupBy("source", "entry")
    return daily_totals.unionByName(
        entries.agg(count("*").alias("row_count")), allowMissingColumns=True
    )


def spreadsheet_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the period, selected orders, rejects and sales from workbooks; return control totals.

    Overwrites the typed tables under ``tables``. The reject list is optional.
    """
    inputs = Inputs(spark, data_dir, rules)
    table_names = [
        name for name in WORKBOOK_HEADERS if name != "reject_list" or inputs.has(name)
    ]
    files_by_table = {
        name: read_files(spark, inputs.location(name), "xlsx") for name in table_names
    }
    return compute_ingest_totals(
        load_workbooks(
            files_by_table, f"{resolve_output_folder(spark, out_dir)}/tables", rules
        )
    )


def _compute_daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate row count, distinct items and quantity per source and day. Items must be non-null.

    A distinct count would shuffle a row of partial sums per item and day. Instead, each line is
    exploded into two groups: an item-month group that only tracks a bitmask of the days with
    sales, and a daily group (null item) that holds the sums.
    """
    invoice_date = to_date("invoice_ts")
    is_daily_total = col("item").isNull()
    partials = (
        lines.withColumns(
            {"month": month_bucket(invoice_date), "day": dayofmonth(invoice_date) - 1}
        )
        .withColumn("item", explode(array("item", lit(None))))
        .groupBy("source", when(is_daily_total, col("day")), "month", "item")
        .agg(
            count_if(is_daily_total).alias("row_count"),
            exact_sum(when(is_daily_total, col("quantity"))).alias("quantity"),
            expr("bit_or(shiftleft(1, day))").alias("days"),
        )
    )
    return (
        partials.withColumn("day", explode(sequence(lit(0), lit(30))))
        .filter(getbit("days", "day") == 1)
        .groupBy("source", date_add("month", "day").alias("entry"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("item").alias("item_count"),
            F.sum("quantity").cast("double").alias("quantity"),
        )
        .withColumn("entry", col("entry").cast("string"))
    )
