"""Backtest of the reorder policy, measuring lost sales and stock carried."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    ceil,
    col,
    collect_list,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions import metrics
from shelfwise.functions.numbers import EXACT_DECIMAL_TYPE, truncate_int
from shelfwise.inputs import Inputs
from shelfwise.operators import orders, sales
from shelfwise.operators.period import Period
from shelfwise.plans.buying.positions import DAYS_PER_MONTH

# ``due`` is a queue of orders: the first arrives next month and the last was just placed.
_INVENTORY_STATE_SCHEMA = f"""struct<
    stock: {EXACT_DECIMAL_TYPE}, outstanding: {EXACT_DECIMAL_TYPE}, due: array<{EXACT_DECIMAL_TYPE}>, demand: {EXACT_DECIMAL_TYPE}, lost: {EXACT_DECIMAL_TYPE},
    ordered: {EXACT_DECIMAL_TYPE}, short_months: int, stock_sum: {EXACT_DECIMAL_TYPE}
>"""


def replay_policy(
    monthly_demand: DataFrame,
    lead_times: DataFrame,
    period: Period,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate each item from its second month on, ordering up to the target after each month.

    The target uses only sales to date, and the initial stock equals the first month's target. Each
    item's months are collected into one array and folded; the period bounds the array's size.
    """
    quantity = col("quantity")
    cumulative_window = Window.partitionBy("item").orderBy("month")
    total_qty = F.sum(quantity).over(cumulative_window)
    active_months = metrics.active_months(quantity).over(cumulative_window)
    avg_per_month = metrics.avg_per_month(truncate_int(total_qty), active_months)
    reorder_qty = metrics.reorder_qty(avg_per_month, rules.cover_months)
    month_struct = struct("month", greatest(quantity, lit(0)).alias("demand"), "target")
    histories = (
        sales.fill_missing_months(monthly_demand, period)
        .withColumn("target", greatest(reorder_qty, lit(0)))
        .groupBy("item")
        .agg(sort_array(collect_list(month_struct)).alias("history"))
        .join(lead_times, "item")
        .withColumn("lead_months", ceil(col("lead_days") / DAYS_PER_MONTH).cast("int"))
        .withColumn("months", size("history") - 1)
    )
    zero = lit(0)
    initial_due = array_repeat(zero, least("lead_months", "months") + 1)
    initial_state = struct(
        col("history")[0]["target"], zero, initial_due, *[zero] * 5
    ).cast(_INVENTORY_STATE_SCHEMA)
    final_state = aggregate(
        F.slice("history", 2, col("months")), initial_state, _simulate_month
    )

    def get_state_field(name: str) -> Column:
        return col("books")[name].cast("double")

    fulfilled_qty = (col("books.demand") - col("books.lost")).cast("double")
    return histories.withColumn("books", final_state).select(
        "item",
        "lead_months",
        "months",
        *(
            get_state_field(name).alias(f"{name}_qty")
            for name in ("demand", "lost", "ordered")
        ),
        "books.short_months",
        try_divide(get_state_field("stock_sum"), "months").alias("mean_stock"),
        try_divide(fulfilled_qty, get_state_field("demand")).alias("fill_rate"),
    )


def reorder_policy_replay(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest monthly ordering under the reorder policy, reporting lost sales and stock carried.

    Orders arrive after the item's mean lead time, rounded up to whole months. Unmet demand is
    lost; ``fill_rate`` is the fraction of demand that was fulfilled.
    """
    inputs = Inputs(spark, data_dir, rules)
    lead_times = orders.compute_mean_lead_days(inputs.dated_orders())
    return replay_policy(inputs.monthly_demand(), lead_times, inputs.period, rules)


def _simulate_month(books: Column, month: Column) -> Column:
    """Advance the inventory state one month: receive orders, fulfil demand, order up to target."""
    received_qty = books["due"][0]
    balance = books["stock"] + received_qty - month["demand"]
    stock = greatest(balance, lit(0))
    outstanding = books["outstanding"] - received_qty
    order_qty = greatest(month["target"] - stock - outstanding, lit(0)).cast(
        EXACT_DECIMAL_TYPE
    )
    return struct(
        stock,
        outstanding + order_qty,
        F.slice(array_append(books["due"], order_qty), 2, size(books["due"])),
        books["demand"] + month["demand"],
        books["lost"] + stock - balance,
        books["ordered"] + order_qty,
        books["short_months"] + (balance < 0).cast("int"),
        books["stock_sum"] + stock,
    ).cast(_INVENTORY_STATE_SCHEMA)
