"""Read collections of xlsx workbooks as DataFrames. Files are decoded in parallel, exactly once."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    map_filter,
    map_keys,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.functions.dates import (
    formatted_timestamp,
    parse_iso_timestamp,
    serial_timestamp,
)
from shelfwise.functions.numbers import finite_or_null, extract_decimal_string
from shelfwise.operators.skew import repartition_small_scan
from shelfwise.session import materialize
from shelfwise.sources import xlsx
from shelfwise.sources.tables import read_files

# Pickle the decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

FIRST_SHEET = 1

# Epoch of Excel's 1904 date system, as a serial date in the default 1900 system.
_EPOCH_1904_OFFSET_DAYS = 1462


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet: int | str = FIRST_SHEET,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one sheet from every workbook at ``path``, failing fast on invalid files.

    Raises ``ValueError`` if a file is unreadable or lacks a header. Returns the output of
    ``select_by_header`` if ``headers`` is given, otherwise that of ``get_sheet_rows``.
    """
    decoded_df = materialize(decode_workbooks(read_files(spark, path, "xlsx"), sheet))
    checked_df = (
        decoded_df if headers is None else find_header_columns(decoded_df, headers)
    )
    if bad_file := get_unreadable_files(checked_df).first():
        raise ValueError(
            f"Can't read {bad_file.source_file} at {path}: {bad_file.problem}"
        )
    return (
        get_sheet_rows(decoded_df)
        if headers is None
        else select_by_header(get_sheet_rows(decoded_df), checked_df)
    )


def decode_workbooks(files_df: DataFrame, sheet: int | str | None = None) -> DataFrame:
    """Decode workbook files into one row per non-empty sheet row.

    ``cells`` maps each column number to the cell's ``kind`` and raw ``text``. A file with no such
    rows yields one placeholder row with a null ``row_no``, and ``problem`` set if it is unreadable.

    Args:
        files_df: DataFrame with ``source_file`` and ``content`` columns.
        sheet: 1-based sheet index or sheet name. Defaults to all sheets.
    """
    return repartition_small_scan(files_df.select("source_file", "content")).mapInArrow(
        partial(xlsx.decode_batches, sheet=sheet),
        from_arrow_schema(xlsx.SHEET_ROWS_SCHEMA),
    )


def get_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the sheet rows of the readable workbooks."""
    return decoded_df.where(col("row_no").isNotNull()).drop("problem")


def get_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return ``source_file`` and ``problem`` for the files that failed to decode."""
    return decoded_df.where(col("problem").isNotNull()).select("source_file", "problem")


def cells(rows: DataFrame) -> DataFrame:
    """Explode to one row per cell, with numbers in ``cell_number`` and the rest in ``cell_text``."""
    is_number = col("cell.kind") == "number"
    return rows.select("*", explode("cells").alias("col_no", "cell")).select(
        "source_file",
        "sheet_no",
        "row_no",
        "col_no",
        "sheet_name",
        "cell.kind",
        when(~is_number, col("cell.text")).alias("cell_text"),
        when(is_number, col("cell.text").try_cast("double")).alias("cell_number"),
    )


def select_by_position(rows: DataFrame, num_columns: int) -> DataFrame:
    """Select the first ``num_columns`` of one sheet per file as strings ``c0``, ``c1``, etc."""
    text_cols = (
        get_cell(lit(index + 1))["text"].alias(f"c{index}")
        for index in range(num_columns)
    )
    return rows.select("source_file", "row_no", *text_cols)


def find_header_columns(decoded_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Locate each header in row 1 of one sheet per file, using the leftmost exact match.

    Returns one row per file with a column number for each key of ``headers``. ``problem`` is set
    if the file is unreadable or any header is missing.
    """

    def find_leftmost_match(header: str) -> Column:
        matches = map_filter("cells", lambda _, cell: cell["text"] == header)
        return F.min(when(col("row_no") == 1, array_min(map_keys(matches))))

    header_columns_df = decoded_df.groupBy("source_file", "problem").agg(
        *(find_leftmost_match(header).alias(name) for name, header in headers.items())
    )
    missing_headers = concat_ws(
        ", ", *(when(col(name).isNull(), header) for name, header in headers.items())
    )
    header_error = when(
        missing_headers != "", concat(lit("missing header: "), missing_headers)
    )
    return header_columns_df.withColumn("problem", coalesce("problem", header_error))


def select_by_header(rows: DataFrame, header_columns_df: DataFrame) -> DataFrame:
    """Return the rows after row 1, with a cell for each header from ``find_header_columns``."""
    valid_df = header_columns_df.where(col("problem").isNull()).drop("problem")
    cell_cols = (
        get_cell(col(name)).alias(name)
        for name in valid_df.columns
        if name != "source_file"
    )
    data_df = rows.where(col("row_no") > 1)
    return data_df.join(valid_df, "source_file").select(
        "source_file", "row_no", "is_1904", *cell_cols
    )


def get_cell(col_no: Column) -> Column:
    """Return the row's cell at the given column number, or null if it is empty."""
    return try_element_at("cells", col_no)


def cell_text(cell: Column) -> Column:
    """Return the raw text of a text or numeric cell, or null for a boolean cell."""
    return when(cell["kind"] != "boolean", cell["text"])


def cell_number(cell: Column) -> Column:
    """Parse a numeric cell or a plain decimal string as a double; otherwise return null."""
    numeric_text = when(cell["kind"] == "number", cell["text"]).otherwise(
        extract_decimal_string(cell["text"])
    )
    return finite_or_null(numeric_text.try_cast("double"))


def parse_cell_timestamp(
    cell: Column, is_1904: Column | bool = False, formats: Sequence[str] = ()
) -> Column:
    """Parse an Excel serial date, an ISO date with optional time, or text in one of ``formats``.

    Returns null for any other value.
    """
    serial_days = cell["text"].try_cast("double") + when(
        lit(is_1904), _EPOCH_1904_OFFSET_DAYS
    ).otherwise(0)
    candidates = (formatted_timestamp(cell["text"], fmt) for fmt in formats)
    text_timestamp = coalesce(parse_iso_timestamp(cell["text"]), *candidates)
    return when(cell["kind"] == "number", serial_timestamp(serial_days)).otherwise(
        text_timestamp
    )
