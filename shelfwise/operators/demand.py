"""Join monthly demand to catalogue items and compute replenishment metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions import metrics
from shelfwise.operators.frames import fill_nulls_with_zero, drop_null_rows
from shelfwise.operators.skew import salted_join

METRIC_COLUMNS = (
    "total_sales",
    "active_months",
    "avg_per_month",
    "months_supply",
    "reorder_qty",
)
METRICS_SCHEMA = """
    item string, item_name string, stock double, total_sales bigint, active_months bigint,
    avg_per_month bigint, months_supply double, reorder_qty bigint
"""


def aggregate_sales_totals(monthly_sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``total_sales``, ``active_months`` and any extra ``aggregates`` per item."""
    return monthly_sales.groupBy("item").agg(
        metrics.total_sales(col("quantity")).alias("total_sales"),
        metrics.active_months(col("quantity")).alias("active_months"),
        *aggregates,
    )


def join_item_demand(
    demand: DataFrame, items: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Left join items that have a name to ``demand``. Unsold items get null demand columns.

    Pass ``sizes``, an upper bound on the row ``count`` per item, to avoid an extra scan.
    """
    return salted_join(drop_null_rows(items, "item_name"), demand, "item", sizes=sizes)


def reconcile_sales_items(monthly_sales: DataFrame, items: DataFrame) -> DataFrame:
    """Full outer join on item; ``status`` is ``both``, ``sales_only`` or ``catalogue_only``."""
    status = (
        when(col("listed").isNull(), "sales_only")
        .when(col("month").isNull(), "catalogue_only")
        .otherwise("both")
    )
    joined = salted_join(
        items.withColumn("listed", lit(True)), monthly_sales, "item", "full"
    )
    return joined.withColumn("status", status).drop("listed")


def add_metrics(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive the remaining metrics from ``stock``, ``total_sales`` and ``active_months``."""
    monthly_average = metrics.avg_per_month(col("total_sales"), col("active_months"))
    return (
        fill_nulls_with_zero(items, ["total_sales", "active_months"])
        .withColumn("avg_per_month", monthly_average)
        .withColumns(
            {
                "months_supply": metrics.months_supply(
                    col("stock"), col("avg_per_month")
                ),
                "reorder_qty": metrics.reorder_qty(
                    col("avg_per_month"), rules.cover_months
                ),
            }
        )
    )


def reorder_metrics(
    monthly_sales: DataFrame, items: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` to each row of ``items`` that has a name. Unsold items get zeros."""
    return add_metrics(
        join_item_demand(aggregate_sales_totals(monthly_sales), items), rules
    )
