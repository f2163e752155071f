"""Parse raw JSON responses from the accounting service into catalogue records and orders.

A page is a row of ``(page_id, fetched_at, body)``. Parsed records have the same fields as the
``item_records`` and ``purchase_orders`` tables, so the same operators work on either source.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    json_object_keys,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfwise.operators.skew import repartition_small_scan
from shelfwise.session import materialize
from shelfwise.sources.tables import read_files

# Sort key for record recency: fetch time, with ties broken by page id, then position in the page.
RECORD_ORDER_COLUMNS = ("fetched_at", "page_id", "position")
RECORD_ORDER_SCHEMA = "fetched_at timestamp_ntz, page_id bigint, position int"

_CUSTOM_FIELD_SCHEMA = "struct<Label: string, Value: string>"
_ITEM_SCHEMA = f"""struct<
    UID: string, Number: string, Name: string, IsActive: boolean,
    QuantityOnHand: double, QuantityCommitted: double,
    QuantityOnOrder: double, QuantityAvailable: double,
    CustomField1: {_CUSTOM_FIELD_SCHEMA}, CustomField2: {_CUSTOM_FIELD_SCHEMA}, CustomField3: {_CUSTOM_FIELD_SCHEMA},
    CustomList2: {_CUSTOM_FIELD_SCHEMA}, CustomList3: {_CUSTOM_FIELD_SCHEMA}
>"""
_ORDER_SCHEMA = """struct<
    UID: string, Number: string, Supplier: struct<Name: string>, Comment: string,
    PromisedDate: string, JournalMemo: string, ShippingMethod: string,
    Lines: array<struct<Type: string, Item: struct<Number: string>, BillQuantity: double>>
>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_END_SENTINEL = "shelfwise_end_of_page"
_PAGE_FILE_NAME_PATTERN = r"(?:\A|/)([0-9]{1,18})(?:_([0-9]{8}T[0-9]{6}))?\.json\z"


def files_to_pages(files_df: DataFrame) -> DataFrame:
    """Convert raw files, one response each, to pages. Supports batch and streaming input.

    The page id and fetch time are parsed from file names like ``<page_id>_<yyyyMMddTHHmmss>.json``.
    A missing id falls back to a hash of the path, and a missing fetch time to ``landed_at``.
    """
    page_id = regexp_extract("source_file", _PAGE_FILE_NAME_PATTERN, 1).try_cast("long")
    timestamp_text = regexp_extract("source_file", _PAGE_FILE_NAME_PATTERN, 2)
    fetched_at = regexp_replace(
        timestamp_text, "(....)(..)(..)T(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return files_df.select(
        coalesce(page_id, xxhash64("source_file")).alias("page_id"),
        coalesce(fetched_at.try_cast("timestamp_ntz"), "landed_at").alias("fetched_at"),
        col("content").cast("string").alias("body"),
        "source_file",
    )


def parse_item_pages(pages_df: DataFrame) -> DataFrame:
    """Parse item pages into ``records``. Only unreadable pages keep a body and get a ``problem``."""
    return _parse_pages(pages_df, _ITEM_SCHEMA).withColumn(
        "body", _body_if_unreadable()
    )


def parse_order_pages(pages_df: DataFrame) -> DataFrame:
    """Parse order pages into ``records``. Only unreadable pages keep a body and get a ``problem``."""
    return _parse_pages(pages_df, _ORDER_SCHEMA).withColumn(
        "body", _body_if_unreadable()
    )


def parse_envelopes(pages_df: DataFrame) -> DataFrame:
    """Validate pages of any type, keeping the body. Records are parsed just enough to be counted."""
    return _parse_pages(pages_df, "struct<UID: string>")


def filter_unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the unreadable pages: ``missing``, ``malformed`` or an ``error`` response."""
    return parsed_df.filter(col("problem").isNotNull()).drop("records")


def item_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed item pages into one row per record, with its page and position."""
    record = col("record")
    custom_field_type = "struct<label: string, value: string>"
    return _explode_records(parsed_df).select(
        "page_id",
        "position",
        "fetched_at",
        record["UID"].alias("uid"),
        record["Number"].alias("item"),
        record["Name"].alias("item_name"),
        record["IsActive"].alias("is_active"),
        record["QuantityOnHand"].alias("stock"),
        record["QuantityCommitted"].alias("committed"),
        record["QuantityOnOrder"].alias("on_order"),
        record["QuantityAvailable"].alias("available"),
        record["CustomField1"].cast(custom_field_type).alias("custom_field1"),
        record["CustomField2"].cast(custom_field_type).alias("custom_field2"),
        record["CustomField3"].cast(custom_field_type).alias("custom_field3"),
        record["CustomList2"].cast(custom_field_type).alias("custom_list2"),
        record["CustomList3"].cast(custom_field_type).alias("custom_list3"),
    )


def order_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed order pages into one row per order, with its page, position and nested lines."""
    record = col("record")
    order_lines_type = "array<struct<line_type: string, item: struct<number: string>, quantity: double>>"
    return _explode_records(parsed_df).select(
        "page_id",
        "position",
        "fetched_at",
        record["UID"].alias("uid"),
        record["Number"].alias("po_number"),
        record["Supplier"]["Name"].alias("supplier"),
        record["Comment"].alias("comment"),
        record["PromisedDate"].alias("promised_date"),
        record["JournalMemo"].alias("memo"),
        record["ShippingMethod"].alias("ship_via"),
        record["Lines"].cast(order_lines_type).alias("order_lines"),
    )


def with_earliest_record_order(rows: DataFrame) -> DataFrame:
    """Add null ``RECORD_ORDER_COLUMNS``, so rows from other sources sort before any page record."""
    fields = StructType.fromDDL(RECORD_ORDER_SCHEMA)
    return rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in fields}
    )


def read_item_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue records from a folder of raw item responses, failing if any is unreadable."""
    return item_records(
        _require_all_readable(
            parse_item_pages(files_to_pages(read_files(spark, path, "json")))
        )
    )


def read_order_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read purchase orders from a folder of raw order responses, failing if any is unreadable."""
    pages_df = files_to_pages(read_files(spark, path, "json"))
    return order_records(_require_all_readable(parse_order_pages(pages_df)))


def _require_all_readable(parsed_df: DataFrame) -> DataFrame:
    parsed_df = materialize(parsed_df)
    if (
        unreadable_page := filter_unreadable_pages(parsed_df)
        .select("source_file", "problem")
        .first()
    ):
        raise ValueError(
            f"Can't read {unreadable_page.source_file}: {unreadable_page.problem}"
        )
    return parsed_df


def _parse_pages(pages_df: DataFrame, record_type: str) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters don't parse the body again.
    envelope = explode(array(_parse_envelope(col("body"), record_type)))
    page = col("envelope.page")
    has_no_extra_keys = size(
        json_object_keys(_wrap_with_sentinel(col("body")))
    ).eqNullSafe(2)
    is_well_formed = (
        page.isNotNull()
        & col("envelope")[_END_SENTINEL].isNotNull()
        & has_no_extra_keys
    )
    # A non-object element makes the whole typed array null, so fall back to parsing each element.
    fallback_records = transform(
        _parse_envelope(col("body"), "string")["page"]["Items"],
        lambda element: from_json(element, record_type, _STRICT_JSON_OPTIONS),
    )
    problem = (
        when(col("body").isNull(), "missing")
        .when(col("records").isNotNull(), None)
        .when(is_well_formed, "error")
        .otherwise("malformed")
    )
    return (
        repartition_small_scan(pages_df)
        .withColumn("envelope", envelope)
        .withColumn(
            "records", when(is_well_formed, coalesce(page["Items"], fallback_records))
        )
        .withColumn("problem", problem)
        .drop("envelope")
    )


def _parse_envelope(body: Column, element_type: str) -> Column:
    """Parse a body wrapped in an outer object that ends with a sentinel field.

    ``from_json`` stops after the first value and would accept a body with trailing content.
    The sentinel is the outer object's second field only if the body is exactly one complete value.
    """
    schema = f"page struct<Items: array<{element_type}>>, {_END_SENTINEL} boolean"
    return from_json(_wrap_with_sentinel(body), schema, _STRICT_JSON_OPTIONS)


def _wrap_with_sentinel(body: Column) -> Column:
    return concat(lit('{"page":'), body, lit(f',"{_END_SENTINEL}":true}}'))


def _body_if_unreadable() -> Column:
    return when(col("problem").isNotNull(), col("body"))


def _explode_records(parsed_df: DataFrame) -> DataFrame:
    elements = posexplode("records").alias("index", "record")
    return parsed_df.select("page_id", "fetched_at", elements).withColumn(
        "position", col("index") + 1
    )
