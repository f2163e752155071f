"""Demand restated by netting returns against the original purchases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit

from shelfwise.functions.dates import month_bucket
from shelfwise.functions.numbers import exact_sum
from shelfwise.inputs import Inputs
from shelfwise.operators.frames import cast_decimals_to_double, drop_null_rows
from shelfwise.operators.skew import deal

LINES_PER_TASK = 500_000


def restate_returns(
    lines: DataFrame, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Offset each customer's net returns of an item against their earlier purchases in LIFO order.

    Uses the customer's running ``balance`` instead of iterative matching. A purchase retains the
    portion below the minimum balance from that month onward. A return is unmatched by the amount
    it takes the balance to a new minimum below zero. Each window partition holds at most one row
    per month, and each task about ``lines_per_task`` rows.
    """
    month = month_bucket(col("invoice_ts")).alias("month")
    lines = drop_null_rows(lines, "item", "invoice_ts")
    repartition_by = partial(deal, rows=lines.count(), rows_per_task=lines_per_task)
    group_keys = ["item", "customer_no", "month"]
    grouped_lines = repartition_by(
        lines.select("item", "customer_no", month, "quantity"), group_keys
    ).groupBy(*group_keys)
    customer_window = Window.partitionBy("item", "customer_no").orderBy("month")
    net = col("net")
    balance = col("balance")
    zero = lit(0)
    min_prior_balance = F.min(balance).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    min_onward_balance = F.min(balance).over(customer_window.orderBy(desc("month")))
    return (
        grouped_lines.agg(exact_sum(col("quantity")).alias("net"))
        .transform(repartition_by, ["item", "customer_no"])
        .withColumn("balance", F.sum(net).over(customer_window))
        .withColumn(
            "unmatched", greatest(least(min_prior_balance, zero) - balance, zero)
        )
        .withColumn("kept", greatest(min_onward_balance - (balance - net), zero))
        .transform(repartition_by, ["item", "month"])
        .groupBy("item", "month")
        .agg(
            F.sum(net).alias("booked_qty"),
            F.sum(greatest(net, zero) - col("kept")).alias("cancelled_qty"),
            F.sum("kept").alias("restated_qty"),
            F.sum("unmatched").alias("unmatched_qty"),
        )
    )


def returns_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly demand with returns applied to the purchase month, so it is never negative.

    Cash sales are treated as one customer. Returns that exceed a customer's earlier purchases in
    the period are reported as ``unmatched_qty``.
    """
    return cast_decimals_to_double(
        restate_returns(Inputs(spark, data_dir).period_sales())
    )
