"""Parsing of raw item and order responses into flat, typed rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, orders
from shelfwise.operators.frames import move_to_end
from shelfwise.session import materialize, resolve_output_folder
from shelfwise.sources import pages
from shelfwise.sources.tables import quarantine


def read_item_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per record in the item responses. Unreadable pages go to ``quarantine``."""
    parsed = materialize(
        pages.parse_item_pages(Inputs(spark, data_dir).table("item_pages"))
    )
    quarantine(
        pages.filter_unreadable_pages(parsed),
        resolve_output_folder(spark, out_dir),
        "item_pages",
    )
    return catalogue.flatten_items(pages.item_records(parsed))


def read_order_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per line in the order responses. Unreadable pages go to ``quarantine``."""
    parsed = materialize(
        pages.parse_order_pages(Inputs(spark, data_dir).table("order_pages"))
    )
    quarantine(
        pages.filter_unreadable_pages(parsed),
        resolve_output_folder(spark, out_dir),
        "order_pages",
    )
    lines = orders.explode_order_lines(pages.order_records(parsed)).drop("supplier")
    key_columns = ("page_id", "position", "line_no")
    return move_to_end(
        lines, [name for name in lines.columns if name not in key_columns]
    )
