"""Decode raw API responses and workbooks into typed tables, without silently dropping data."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampNTZType

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.operators.skew import MAX_BROADCAST_KEYS
from shelfwise.session import materialize
from shelfwise.sources import pages, workbooks
from shelfwise.sources.schemas import (
    CONTROL_TABLES,
    QUOTE_REPORT_WIDTH,
    TABLE_SCHEMAS,
    WORKBOOK_HEADERS,
)
from shelfwise.sources.tables import store


class RawInputDecoder:
    """Decodes raw input, raising an error that identifies an unreadable page, file or row.

    If the rules enable quarantine and ``out_dir`` is set, the ``source`` and ``reason`` of each
    failure are written there instead. Control tables configure the run and are never quarantined.

    Attributes:
        set_aside: Counts of quarantined ``pages``, ``files`` and ``rows``.
    """

    def __init__(self, rules: Rules = DEFAULT_RULES, out_dir: str | None = None):
        self._rules = rules
        self._out_dir = out_dir if rules.on_unreadable == "quarantine" else None
        self.set_aside = Counter()

    def item_records(self, pages_df: DataFrame) -> DataFrame:
        """Return every record in the item pages."""
        return pages.item_records(self._sound(pages.parse_item_pages(pages_df), "item"))

    def order_records(self, pages_df: DataFrame) -> DataFrame:
        """Return every version of each order in the order pages."""
        return pages.order_records(
            self._sound(pages.parse_order_pages(pages_df), "order")
        )

    def quote_report(self, files_df: DataFrame) -> DataFrame:
        """Return the raw rows of the first sheet of each quote workbook."""
        decoded_df = materialize(
            workbooks.decode_workbooks(files_df, workbooks.FIRST_SHEET)
        )
        self._account_for_files(decoded_df, "quote_report")
        return workbooks.select_by_position(
            workbooks.get_sheet_rows(decoded_df), QUOTE_REPORT_WIDTH
        )

    def table(self, files_df: DataFrame, table_name: str) -> DataFrame:
        """Decode a sales or control table from its workbooks, using its declared schema.

        Sales are read from the first sheet, and control tables from ``rules.control_sheet``. Excel
        serial dates are interpreted in each workbook's own date system (1900 or 1904).
        """
        sheet = (
            self._rules.control_sheet
            if table_name in CONTROL_TABLES
            else workbooks.FIRST_SHEET
        )
        decoded_df = materialize(workbooks.decode_workbooks(files_df, sheet))
        headers = WORKBOOK_HEADERS[table_name]
        header_columns_df = materialize(
            workbooks.find_header_columns(decoded_df, headers)
        )
        self._account_for_files(header_columns_df, table_name)
        if header_columns_df.count() <= MAX_BROADCAST_KEYS:
            header_columns_df = broadcast(header_columns_df)

        schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
        cast_exprs = {
            f"typed_{column}": self._typed(schema[column]) for column in headers
        }
        cells = workbooks.select_by_header(
            workbooks.get_sheet_rows(decoded_df), header_columns_df
        ).withColumns(cast_exprs)
        typed_columns = dict(zip(headers, map(col, cast_exprs)))
        parse_errors = (
            when(
                value.isNull(),
                concat(lit(f"bad {headers[column]}: "), f"{column}.text"),
            )
            for column, value in typed_columns.items()
            if isinstance(schema[column].dataType, DoubleType | TimestampNTZType)
        )
        rows = materialize(
            cells.select(
                *(
                    typed_columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema
                ),
                concat_ws(", row ", "source_file", "row_no").alias("source"),
                coalesce(*parse_errors, lit(None).cast("string")).alias("reason"),
            )
        )
        self._account_for(rows.filter(col("reason").isNotNull()), table_name, "rows")
        return rows.filter(col("reason").isNull()).select(*schema.names)

    def _typed(self, field: StructField) -> Column:
        cell = col(field.name)
        match field.dataType:
            case TimestampNTZType():
                return workbooks.parse_cell_timestamp(
                    cell, col("is_1904"), self._rules.date_formats
                )
            case DoubleType():
                return workbooks.cell_number(cell)
            case _ if field.name == "po_number":
                integer_text = regexp_replace(cell["text"], r"\.0*$", "")
                return when(cell["kind"] == "number", integer_text).otherwise(
                    workbooks.cell_text(cell)
                )
            case _:
                return workbooks.cell_text(cell)

    def _sound(self, parsed_df: DataFrame, input_name: str) -> DataFrame:
        parsed_df = materialize(parsed_df)
        page_label = concat(lit("page "), "page_id")
        source = (
            col("source_file") if "source_file" in parsed_df.columns else page_label
        )
        error_columns = {"source": source, "reason": col("problem")}
        self._account_for(
            pages.filter_unreadable_pages(parsed_df).withColumns(error_columns),
            input_name,
            "pages",
        )
        return parsed_df

    def _account_for_files(self, workbooks_df: DataFrame, table_name: str) -> None:
        unreadable_df = workbooks.get_unreadable_files(workbooks_df).toDF(
            "source", "reason"
        )
        self._account_for(unreadable_df, table_name, "files")

    def _account_for(
        self, unreadable_df: DataFrame, input_name: str, kind: str
    ) -> None:
        errors_df = unreadable_df.select("source", "reason")
        if self._out_dir and input_name not in CONTROL_TABLES:
            path = f"{self._out_dir}/quarantine/{input_name}_{kind}"
            self.set_aside[kind] += store(errors_df, path).count()
        elif first_error := errors_df.orderBy("source").first():
            raise ValueError(
                f"Can't read {first_error.source} of the {input_name} {kind}: {first_error.reason}"
            )
