"""Parse and pivot banded supplier-quote reports.

A report is a print-formatted sheet: a preamble, then one band per item. A band has a header row
with the item number in the supplier column, detail rows with a quantity and a status, and a
subtotal. Rows are keyed by ``(source_file, row_no)``; their physical order is not significant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfwise.config import DEFAULT_RULES
from shelfwise.functions.numbers import whole_units
from shelfwise.functions.text import quote_label
from shelfwise.operators.frames import drop_null_rows, sort_rows
from shelfwise.operators.matrix import (
    PivotColumn,
    build_cell_map,
    collect_labels,
    pivot_cell_maps,
)
from shelfwise.operators.ordered import forward_fill
from shelfwise.operators.skew import salted_join

# The report's columns, left to right.
REPORT_COLUMNS = (
    "item",
    "supplier",
    "purchase_no",
    "date",
    "quantity",
    "status",
    "promised",
    "supplier_invoice_no",
    "memo",
    "comment",
    "ship_via",
)
_VALUE_COLUMN_BY_AGGREGATE = {"mean": "mean_qty", "sum": "sum_qty"}


def strip_report_preamble(
    raw_df: DataFrame,
    preamble_rows: int = DEFAULT_RULES.quote_preamble_rows,
    column_names: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Drop each file's preamble and rename columns ``c0``, ``c1``, ... to ``column_names``."""
    renamed_cols = (
        col(f"c{index}").alias(name) for index, name in enumerate(column_names)
    )
    return raw_df.filter(col("row_no") > preamble_rows).select(
        "source_file", "row_no", *renamed_cols
    )


def promote_group_key(report_df: DataFrame) -> DataFrame:
    """Set ``item`` from ``supplier`` on rows without a quantity, as band headers store it there."""
    resolved_item = when(col("quantity").isNull(), col("supplier")).otherwise(
        col("item")
    )
    return report_df.withColumn("item", resolved_item)


def extract_detail_rows(
    raw_df: DataFrame, preamble_rows: int = DEFAULT_RULES.quote_preamble_rows
) -> DataFrame:
    """Return the rows that have a status, with ``item`` forward-filled from the band header."""
    report_df = promote_group_key(strip_report_preamble(raw_df, preamble_rows))
    return drop_null_rows(
        forward_fill(report_df, "item", ["source_file"], "row_no"), "status"
    )


def quote_lines(
    raw_df: DataFrame, preamble_rows: int = DEFAULT_RULES.quote_preamble_rows
) -> DataFrame:
    """Return one row per quote line, with its ``item``, whole-unit ``quantity`` and ``label``."""
    return parse_detail_rows(extract_detail_rows(raw_df, preamble_rows))


def parse_detail_rows(details_df: DataFrame) -> DataFrame:
    """Parse ``quantity`` and add a ``label``, dropping rows whose quantity can't be parsed."""
    label_cols = ("supplier_invoice_no", "comment", "promised", "memo", "ship_via")
    lines_df = details_df.withColumns(
        {
            "quantity": whole_units(col("quantity")),
            "label": quote_label(*map(col, label_cols)),
        }
    )
    return drop_null_rows(lines_df, "quantity")


def find_invalid_rows(
    raw_df: DataFrame, preamble_rows: int = DEFAULT_RULES.quote_preamble_rows
) -> DataFrame:
    """Return rows that have a status, which marks them as quotes, but no parseable quantity."""
    return filter_invalid_quantities(
        drop_null_rows(strip_report_preamble(raw_df, preamble_rows), "status")
    )


def filter_invalid_quantities(details_df: DataFrame) -> DataFrame:
    """Return the detail rows that ``parse_detail_rows`` drops for an unparseable quantity."""
    return details_df.filter(whole_units(col("quantity")).isNull())


def filter_labelled_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``item`` and quote ``label``."""
    return drop_null_rows(lines_df, "item", "label")


def aggregate_quoted_quantities(lines_df: DataFrame) -> DataFrame:
    """Compute ``mean_qty``, ``sum_qty`` and ``line_count`` per item and quote label."""
    return (
        filter_labelled_lines(lines_df)
        .groupBy("item", "label")
        .agg(F.sum("quantity").alias("sum_qty"), count("*").alias("line_count"))
        .withColumn("mean_qty", col("sum_qty") / col("line_count"))
    )


def get_quote_pivot_columns(quantities_df: DataFrame) -> list[PivotColumn]:
    """Return one pivot column per label, named ``quote_1``, ``quote_2``, ... in label order."""
    labels = [
        row.label for row in collect_labels(quantities_df.select("label").distinct())
    ]
    return [
        PivotColumn(f"quote_{index}", "quote", label, label)
        for index, label in enumerate(labels, 1)
    ]


def quote_cells(quantities_df: DataFrame, agg: str = "mean") -> DataFrame:
    """Return each ``item`` with ``quotes``, a cell map from label to mean or summed quantity."""
    if agg not in _VALUE_COLUMN_BY_AGGREGATE:
        raise ValueError(f"agg is 'mean' or 'sum', not {agg!r}")
    cell_map = build_cell_map(col("label"), col(_VALUE_COLUMN_BY_AGGREGATE[agg]))
    return quantities_df.groupBy("item").agg(cell_map.alias("quotes"))


def quote_matrix(quantities_df: DataFrame, agg: str = "mean") -> DataFrame:
    """Pivot the output of ``aggregate_quoted_quantities`` by quote, filling gaps with 0."""
    return pivot_cell_maps(
        quote_cells(quantities_df, agg), quotes=get_quote_pivot_columns(quantities_df)
    )


def join_quote_columns(
    report_df: DataFrame,
    quantities_df: DataFrame,
    agg: str = "mean",
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Add one column per quote in a single left join. Items only on quotes are excluded.

    Any sorting happens before the pivot, while the quotes are still a sparse map.
    """
    joined_df = salted_join(report_df, quote_cells(quantities_df, agg), "item")
    return pivot_cell_maps(
        sort_rows(joined_df, sort_by) if sort_by else joined_df,
        quotes=get_quote_pivot_columns(quantities_df),
    )
