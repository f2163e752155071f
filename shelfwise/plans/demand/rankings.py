"""Item rankings by quantity sold and by sales value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    desc,
    row_number,
    when,
)

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.prices import extract_price_token
from shelfwise.inputs import Inputs
from shelfwise.operators import sales
from shelfwise.operators.ordered import add_cumulative_ranking
from shelfwise.session import materialize


def rank_best_sellers(monthly: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` items with their share of sales and previous month's rank.

    Avoids sorting a whole month in one task: the top items are first selected within each input
    partition, and the previous rank is computed by counting the items ranked at or above the item.
    """
    quantity = col("quantity")
    threshold_qty = col("mark")
    active_months = sales.filter_active_months(monthly)
    item_sales = materialize(
        active_months.select("item", "month", quantity.cast("double"))
    )
    rank = row_number().over(
        Window.partitionBy("month").orderBy(desc("quantity"), "item")
    )
    top_items = item_sales.withColumn("place", rank).filter(col("place") <= top_n)
    month_totals = item_sales.groupBy("month").agg(
        F.sum("quantity").alias("month_total")
    )

    # Both broadcast tables hold at most ``top_n`` rows per calendar month.
    previous_month_keys = top_items.select(
        "item", add_months("month", -1).alias("month")
    )
    thresholds = item_sales.join(
        broadcast(previous_month_keys), ["item", "month"]
    ).select("month", col("item").alias("leader"), quantity.alias("mark"))
    ranks_at_or_above = (quantity > threshold_qty) | (
        (quantity == threshold_qty) & (col("item") <= col("leader"))
    )
    previous_ranks = (
        item_sales.join(broadcast(thresholds), "month")
        .filter(ranks_at_or_above)
        .groupBy(col("leader").alias("item"), add_months("month", 1).alias("month"))
        .agg(count("*").alias("previous_place"))
    )
    return (
        top_items.join(month_totals, "month")
        .join(previous_ranks, ["item", "month"], "left")
        .withColumn("share", quantity / col("month_total"))
        .select("month", "place", "item", quantity, "share", "previous_place")
    )


def top_sellers_by_month(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return the best-selling items for each month of the planning period.

    Ties are broken by ascending item number. ``previous_place`` may exceed ``top_n``.
    """
    return rank_best_sellers(Inputs(spark, data_dir).monthly_demand(), top_n)


def classify_by_value(
    monthly: DataFrame,
    items: DataFrame,
    rules: Rules = DEFAULT_RULES,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank priced items by sales value and classify each by the share of higher-ranked items."""
    item_totals = monthly.groupBy("item").agg(
        F.sum("quantity").cast("decimal(22,6)").alias("quantity")
    )
    price = extract_price_token(col("price_text"), rules.price_pattern).try_cast(
        "decimal(15,5)"
    )
    # These precisions keep every product below within 38 digits, which avoids rounding.
    sales_value = (col("quantity") * price).cast("decimal(33,11)").alias("sales_value")
    item_values = (
        item_totals.join(items, "item")
        .select("item", sales_value)
        .filter(col("sales_value") > 0)
    )

    running_total = col("running_total")
    grand_total = col("grand_total")
    scaled_preceding_total = (running_total - col("sales_value")) * 100
    abc_class = (
        when(scaled_preceding_total < grand_total * a_percent, "A")
        .when(scaled_preceding_total < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return add_cumulative_ranking(
        item_values, "sales_value", [desc("sales_value"), "item"]
    ).select(
        "item",
        col("sales_value").cast("double"),
        "place",
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc"),
    )


def abc_classes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify items as A, B or C by share of sales value, to help buyers prioritise.

    Class A covers the first 80% of the value and class B the next 15%. Items without a price or
    without positive sales are excluded.
    """
    inputs = Inputs(spark, data_dir, rules)
    return classify_by_value(
        inputs.monthly_demand(), inputs.current_items("price_text"), rules
    )
