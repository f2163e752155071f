"""Read input tables in any supported export format.

A table is ``<name>.parquet``, ``.csv``, ``.json`` or ``.xlsx``, or else a plain folder ``<name>``
of raw files: JSON responses for items and orders, and workbooks for the other tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from shelfwise.operators.frames import latest_by, drop_null_rows
from shelfwise.session import materialize
from shelfwise.sources import files, pages
from shelfwise.sources.intake import RawInputDecoder
from shelfwise.sources.schemas import TABLE_SCHEMAS
from shelfwise.sources.tables import READ_OPTIONS, read_files, read_table

# Tables with one row per raw file.
_RAW_FILE_TABLES = ("item_pages", "order_pages", "workbook_files")
_API_RESPONSE_TABLES = ("item_pages", "order_pages", "item_records", "purchase_orders")


def candidates(folder: str, table_name: str) -> list[str]:
    """Return the candidate paths of a table, in order of preference."""
    return [
        *(f"{folder}/{table_name}.{fmt}" for fmt in (*READ_OPTIONS, "xlsx")),
        f"{folder}/{table_name}",
    ]


def read_input(
    spark: SparkSession,
    path: str,
    table_name: str,
    decoder: RawInputDecoder,
    file_paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read an input table from one of its ``candidates``, using its declared schema.

    For a plain folder of raw files, pass ``file_paths`` to read only those files.
    """
    fmt = _infer_format(path)
    if fmt in READ_OPTIONS:
        return read_table(spark, [path], TABLE_SCHEMAS[table_name], fmt)
    files_df = read_files(spark, path, _get_raw_extension(table_name), only=file_paths)
    if table_name in _RAW_FILE_TABLES:
        return _to_raw_rows(files_df, table_name)
    return _decode_raw_input(files_df, table_name, decoder).select(
        *StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    )


def is_streamable(spark: SparkSession, path: str, table_name: str) -> bool:
    """Return whether the table is a folder in which new files only append rows."""
    return files.is_folder(spark, path) and (
        _infer_format(path) in READ_OPTIONS or table_name in _RAW_FILE_TABLES
    )


def read_input_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream of the existing and new files in its folder."""
    # By default Spark ignores files last modified more than a week before the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    fmt = _infer_format(path)
    if fmt in READ_OPTIONS:
        return (
            reader.schema(TABLE_SCHEMAS[table_name])
            .options(**READ_OPTIONS[fmt])
            .load(path, fmt)
        )
    return _to_raw_rows(
        read_files(spark, path, _get_raw_extension(table_name), reader), table_name
    )


def _infer_format(path: str) -> str:
    return path.rpartition(".")[2]


def _get_raw_extension(table_name: str) -> str:
    return "json" if table_name in _API_RESPONSE_TABLES else "xlsx"


def _to_raw_rows(files_df: DataFrame, table_name: str) -> DataFrame:
    return (
        pages.files_to_pages(files_df)
        if table_name in _API_RESPONSE_TABLES
        else files_df
    )


def _decode_raw_input(
    files_df: DataFrame, table_name: str, decoder: RawInputDecoder
) -> DataFrame:
    match table_name:
        case "item_records":
            records = drop_null_rows(
                decoder.item_records(pages.files_to_pages(files_df)), "uid", "item"
            )
            sorted_records = records.orderBy(*pages.RECORD_ORDER_COLUMNS)
            return materialize(
                sorted_records.withColumn("record_no", monotonically_increasing_id())
            )
        case "purchase_orders":
            orders = decoder.order_records(pages.files_to_pages(files_df))
            orders = drop_null_rows(orders, "uid", "po_number")
            return latest_by(orders, ["uid"], pages.RECORD_ORDER_COLUMNS)
        case "quote_report":
            return decoder.quote_report(files_df)
        case _:
            return decoder.table(files_df, table_name)
