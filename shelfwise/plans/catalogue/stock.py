"""Priced stock lists, stock valuation and price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    substring,
    to_date,
    upper,
    when,
)

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.dates import minute_index
from shelfwise.functions.numbers import finite_or_null, null_as_zero
from shelfwise.functions.prices import extract_price
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue
from shelfwise.operators.frames import latest_by, drop_null_rows
from shelfwise.operators.ordered import collapse_value_runs
from shelfwise.session import cached, resolve_output_folder
from shelfwise.sources import pages
from shelfwise.sources.tables import quarantine, replace_partitions, store


def stock_list(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the priced list of the family's active items from overlapping catalogue fetches.

    Prices are formatted like ``$12.5``: ``$0.0`` if missing, null if the text can't be parsed.
    An item that changed between fetches appears once per version.
    """
    return catalogue.stock_list(
        Inputs(spark, data_dir, rules).table("item_records"), rules
    )


def daily_stock_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one stock list per day of raw item responses and return all stored lists.

    Lists are written to ``stock_lists``, partitioned by ``list_date``. A run overwrites only the
    partitions with a valid page, and quarantines malformed pages in ``quarantine/item_pages``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    path = f"{out_dir}/stock_lists"
    with cached(
        pages.parse_item_pages(Inputs(spark, data_dir).table("item_pages"))
    ) as parsed_pages:
        quarantine(pages.filter_unreadable_pages(parsed_pages), out_dir, "item_pages")
        records = pages.item_records(parsed_pages).withColumn(
            "list_date", to_date("fetched_at")
        )
        stock_lists = catalogue.stock_list(records, rules, per=["list_date"])
        partition_dates = (
            parsed_pages.filter(col("problem").isNull())
            .select(to_date("fetched_at"))
            .distinct()
        )
        replace_partitions(
            stock_lists,
            path,
            "list_date",
            [str(row[0]) for row in partition_dates.collect()],
        )
    return (
        spark.read.schema(stock_lists.schema).parquet(path).select(*stock_lists.columns)
    )


def compute_stock_value_by_zone(items: DataFrame) -> DataFrame:
    """Aggregate item counts and stock value per warehouse zone, with a grand total as zone ``all``.

    A bin like ``C05-1`` maps to zone ``C``; bins in any other format map to zone ``other``.
    """
    zone_letter = substring("bin_loc", 1, 1)
    zone = when(col("bin_loc").rlike(r"\A[A-Za-z][0-9]"), upper(zone_letter)).otherwise(
        "other"
    )
    wholesale_price = null_as_zero("wholesale_price")
    bale_price = null_as_zero("bale_price")
    zone_totals = items.groupBy(zone.alias("zone")).agg(
        count("*").alias("item_count"),
        count_if(wholesale_price == 0).alias("unpriced_items"),
        F.sum("stock").alias("units"),
        F.sum(col("stock") * wholesale_price).alias("wholesale_value"),
        F.sum(col("stock") * bale_price).alias("bale_value"),
    )
    sums = (null_as_zero(F.sum(name)).alias(name) for name in zone_totals.columns[1:])
    return zone_totals.unionByName(zone_totals.agg(lit("all").alias("zone"), *sums))


def stock_valuation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Value the stock on hand at wholesale and bale prices, per zone and in total.

    Covers the listed items with positive stock. ``unpriced_items`` add units but no value.
    """
    current_items = Inputs(spark, data_dir, rules).current_items(
        "item_name", "is_active", "stock", "bin_loc", "price_text"
    )
    on_hand = catalogue.filter_listed_items(current_items, rules).filter(
        finite_or_null(col("stock")) > 0
    )
    return compute_stock_value_by_zone(catalogue.add_prices(on_hand, rules))


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Collapse one price per ``(uid, fetched_at)`` into contiguous SCD Type 2 validity periods."""
    first_item_number = min_by("item", "fetched_at").alias("item")
    minute_block = minute_index(col("fetched_at"))
    runs = collapse_value_runs(
        prices,
        ["uid"],
        "fetched_at",
        "wholesale_price",
        minute_block,
        [first_item_number],
    )
    return runs.select(
        "uid",
        col("run_no").cast("int").alias("version"),
        "item",
        "wholesale_price",
        col("previous_value").alias("previous_price"),
        col("run_start").alias("valid_from"),
        col("next_start").alias("valid_to"),
    )


def item_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build each item's wholesale price history from repeated fetches; write ``price_history``."""
    parsed_pages = pages.parse_item_pages(
        Inputs(spark, data_dir, rules).table("item_pages")
    )
    records = drop_null_rows(
        catalogue.flatten_items(pages.item_records(parsed_pages)), "uid"
    )
    price = extract_price(col("price_text"), rules.price_pattern).alias(
        "wholesale_price"
    )
    price_records = records.select("uid", *pages.RECORD_ORDER_COLUMNS, "item", price)
    with cached(
        latest_by(price_records, ["uid", "fetched_at"], pages.RECORD_ORDER_COLUMNS)
    ) as prices:
        return store(
            build_price_periods(prices),
            f"{resolve_output_folder(spark, out_dir)}/price_history",
        )
