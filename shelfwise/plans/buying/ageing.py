"""Ageing of the stock on hand, assuming first-in, first-out (FIFO) consumption."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc_nulls_last, least, lit, row_number

from shelfwise.config import DEFAULT_RUN_DATE
from shelfwise.functions.numbers import to_exact_decimal, null_as_zero
from shelfwise.inputs import Inputs
from shelfwise.operators import orders
from shelfwise.operators.frames import cast_decimals_to_double


def compute_stock_layers(
    items: DataFrame, dated_orders: DataFrame, run_date: date
) -> DataFrame:
    """Allocate each item's ``stock`` to its deliveries before ``run_date``, newest first.

    An item has at most one delivery per day, so the date range bounds each window partition's size.
    """
    delivered_lines = orders.explode_supply_lines(
        dated_orders.filter(col("arrival") < run_date)
    )
    deliveries = orders.ordered_quantities(delivered_lines, "arrival").drop(
        "line_count"
    )
    on_hand = items.select(
        "item", to_exact_decimal(col("stock")).alias("stock")
    ).filter(col("stock") > 0)

    # The stock row has a null arrival, so it sorts last and receives any unallocated stock.
    item_window = Window.partitionBy("item")
    newest_first = item_window.orderBy(desc_nulls_last("arrival"))
    newer_qty = F.sum("quantity").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deliveries.unionByName(on_hand, allowMissingColumns=True)
        .withColumn(
            "unassigned", F.max("stock").over(item_window) - null_as_zero(newer_qty)
        )
        .filter((col("unassigned") > 0) & ~col("quantity").eqNullSafe(0))
        .select(
            "item",
            row_number().over(newest_first).alias("layer"),
            "arrival",
            datediff(lit(run_date), "arrival").alias("age_days"),
            col("quantity").alias("delivered_qty"),
            least("quantity", "unassigned").alias("held_qty"),
        )
    )


def stock_ageing(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Split the stock on hand into FIFO layers, one per delivery, to identify the oldest stock.

    Layer 1 is the newest. Stock exceeding all known deliveries is a final layer with null arrival.
    """
    inputs = Inputs(spark, data_dir)
    layers = compute_stock_layers(
        inputs.current_items("stock"), inputs.dated_orders(), run_date
    )
    return cast_decimals_to_double(layers)
