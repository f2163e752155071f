"""Incremental upserts of response pages into the catalogue and purchase order tables.

Each row tracks its source page and is overwritten only by a newer record, so the result does not
depend on how pages are batched, ordered or replayed. A rerun parses only new pages, unless the
source table for the initial load has changed.
"""

import math
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, struct, when

from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, orders
from shelfwise.operators.frames import latest_by, drop_null_rows
from shelfwise.operators.skew import SemiJoinFilter
from shelfwise.session import cached, materialize
from shelfwise.sources import pages, schemas
from shelfwise.sources.keyed_table import KeyedTable
from shelfwise.sources.tables import quarantine
from shelfwise.state import state_folder

MAX_PAGES_PER_BATCH = 100_000

_COMPARED_FIELDS = ("item", "item_name", "is_active", "stock", "price_text")


def newest_per_uid(records: DataFrame) -> DataFrame:
    """Deduplicate by uid, keeping the latest record in full. Records with a null uid are dropped."""
    return latest_by(
        drop_null_rows(records, "uid"), ["uid"], pages.RECORD_ORDER_COLUMNS
    )


def get_catalogue_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the catalogue table, which holds the latest record per uid."""
    schema = f"{schemas.ITEM_FIELDS_SCHEMA}, {pages.RECORD_ORDER_SCHEMA}"
    return KeyedTable(spark, f"{out_dir}/catalogue", schema, ["uid"], newest_per_uid)


def get_orders_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the orders table. Lines stay nested, so upserting an order drops its deleted lines."""
    schema = f"{schemas.PURCHASE_ORDERS_SCHEMA}, {pages.RECORD_ORDER_SCHEMA}"
    return KeyedTable(spark, f"{out_dir}/orders", schema, ["uid"], newest_per_uid)


def catalogue_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the item responses into the catalogue table and return each uid's change type.

    The table is initialised from ``item_records``. Each uid is ``inserted``, ``updated`` or
    ``unchanged`` relative to that initial load. Unreadable pages go to ``quarantine``.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = state_folder(inputs, out_dir, at_rest=["item_records"])
    table = get_catalogue_table(spark, out_dir)
    initial_records = latest_by(
        inputs.table("item_records"), ["uid"], ["record_no"]
    ).drop("record_no")
    table.upsert("load", pages.with_earliest_record_order(initial_records))
    for batch_id, batch in _iter_new_page_batches(
        inputs.table("item_pages"), out_dir, batches
    ):
        with cached(pages.parse_item_pages(batch)) as parsed:
            quarantine(
                pages.filter_unreadable_pages(parsed), out_dir, "item_pages", batch_id
            )
            table.upsert(uuid4().hex, pages.item_records(parsed))

    fields = struct(*_COMPARED_FIELDS)
    baseline = catalogue.flatten_items(initial_records).select(
        "uid", fields.alias("loaded")
    )
    change_type = (
        when(col("loaded").isNull(), "inserted")
        .when(col("loaded") == fields, "unchanged")
        .otherwise("updated")
    )
    return (
        catalogue.flatten_items(table.read())
        .join(baseline, "uid", "left")
        .select("uid", *_COMPARED_FIELDS, "fetched_at", change_type.alias("change"))
    )


def purchase_order_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert new and amended orders into the orders table and return its transaction lines.

    The table is initialised from ``purchase_orders``. ``fetched_at`` is null for orders not updated
    since that initial load. Unreadable pages go to ``quarantine``.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = state_folder(inputs, out_dir, at_rest=["purchase_orders"])
    table = get_orders_table(spark, out_dir)
    table.upsert(
        "load", pages.with_earliest_record_order(inputs.table("purchase_orders"))
    )
    for batch_id, batch in _iter_new_page_batches(
        inputs.table("order_pages"), out_dir, batches
    ):
        with cached(pages.parse_order_pages(batch)) as parsed:
            quarantine(
                pages.filter_unreadable_pages(parsed), out_dir, "order_pages", batch_id
            )
            table.upsert(uuid4().hex, pages.order_records(parsed))
    return orders.explode_transaction_lines(table.read()).select(
        "uid", "line_no", "po_number", "promised_date", "item", "quantity", "fetched_at"
    )


def _iter_new_page_batches(
    pages_df: DataFrame, state_dir: str, batches: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield unprocessed pages as ``(batch_id, batch)`` pairs, split by ``page_id`` range.

    A batch is checkpointed only when the next one is requested. After an interruption its id is
    therefore reused, and its quarantine output is overwritten.
    """
    seen_pages = KeyedTable(
        pages_df.sparkSession, f"{state_dir}/seen_pages", "page_id bigint", ["page_id"]
    )
    page_id = col("page_id")
    pending_ids = materialize(
        pages_df.select(page_id).join(seen_pages.read(), "page_id", "left_anti")
    )
    count, start, max_id = pending_ids.agg(
        F.count(page_id), F.min(page_id), F.max(page_id)
    ).first()
    if not count:
        return
    batches = max(batches, math.ceil(count / MAX_PAGES_PER_BATCH))
    quantiles = [(i + 1) / batches for i in range(batches)]
    upper_bounds = pending_ids.agg(percentile_approx(page_id, quantiles)).first()[0]
    for end in sorted(
        {*(bound for bound in upper_bounds if start <= bound < max_id), max_id}
    ):
        batch_id = seen_pages.batch_count()
        page_ids = pending_ids.filter(page_id.between(start, end))
        yield batch_id, SemiJoinFilter(page_ids).matching(
            pages_df.filter(page_id.between(start, end))
        )
        seen_pages.upsert(batch_id, page_ids)
        start = end + 1
