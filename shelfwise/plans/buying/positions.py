"""Stock positions per item: expected stockouts, projections, and dead or excess stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    datediff,
    greatest,
    inline,
    lit,
    nullifzero,
    struct,
    to_date,
    when,
)

from shelfwise.config import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from shelfwise.functions.dates import months_apart, timestamp_literal
from shelfwise.functions.numbers import (
    to_exact_decimal,
    finite_or_null,
    null_as_zero,
    integer_divide,
)
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, demand, orders, sales
from shelfwise.operators.frames import cast_decimals_to_double, filter_by_prefix

DAYS_PER_MONTH = 30


def build_current_plan(
    inputs: Inputs, rules: Rules = DEFAULT_RULES, totals: DataFrame | None = None
) -> DataFrame:
    """The metrics of each item whose latest record is planned: exactly one row per item.

    ``totals`` replaces the period's ``sales_totals``, for callers that add columns to them.
    """
    if totals is None:
        totals = demand.aggregate_sales_totals(inputs.family_demand(rules))
    current_items = inputs.current_items("item_name", "is_active", "stock", "bale_qty")
    planned_items = catalogue.filter_planned_items(current_items, rules)
    return demand.add_metrics(planned_items.join(totals, "item", "left"), rules)


def find_stockouts(
    plan: DataFrame, order_lines: DataFrame, run_date: date, horizon_days: int = 90
) -> DataFrame:
    """Find items with positive demand that run out before their next arrival in ``order_lines``.

    An item with nothing on order is compared against ``horizon_days`` instead.
    """
    inbound_lines = order_lines.filter(
        (col("arrival") >= run_date) & (finite_or_null(col("quantity")) > 0)
    )
    next_arrivals = inbound_lines.groupBy("item").agg(
        F.min(struct("arrival", "po_number")).alias("next")
    )
    on_hand = greatest(to_exact_decimal(col("stock")), lit(0))
    cover_days = integer_divide(on_hand * DAYS_PER_MONTH, nullifzero("avg_per_month"))
    wait_days = coalesce(datediff("next.arrival", lit(run_date)), lit(horizon_days))
    return (
        plan.filter(col("avg_per_month") > 0)
        .join(next_arrivals, "item", "left")
        .select(
            "item",
            "stock",
            "avg_per_month",
            cover_days.alias("cover_days"),
            col("next.arrival").alias("next_arrival"),
            "next.po_number",
            (wait_days - cover_days).alias("gap_days"),
        )
        .filter(col("gap_days") > 0)
    )


def stockout_before_arrival(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report items that will run out before their next delivery, or soon if nothing is on order.

    ``cover_days`` is how long the stock lasts at average demand, and ``gap_days`` is the expected
    duration of the stockout.
    """
    inputs = Inputs(spark, data_dir, rules)
    order_lines = orders.item_lines(inputs.dated_orders())
    return find_stockouts(build_current_plan(inputs, rules), order_lines, run_date)


def project_stock(
    plan: DataFrame, order_lines: DataFrame, run_date: date, periods: int = 6
) -> DataFrame:
    """Project each item's stock over monthly periods from ``run_date``; unmet demand is lost."""
    period_numbers = range(1, periods + 1)
    start = lit(run_date)
    arrival = col("arrival")
    zero = lit(0)
    month_offset = months_apart(start, arrival)
    arrivals_by_period = (
        order_lines.withColumn(
            "period",
            month_offset + (arrival >= add_months(start, month_offset)).cast("int"),
        )
        .filter(col("period").between(1, periods))
        .transform(orders.ordered_quantities, "period")
        .groupBy("item")
        .agg(
            *(F.sum(when(col("period") == n, col("quantity"))) for n in period_numbers)
        )
        .toDF("item", *(f"due_{n}" for n in period_numbers))
    )
    projection = plan.join(arrivals_by_period, "item", "left").withColumn(
        "balance_0", to_exact_decimal(col("stock"))
    )
    demand_qty = greatest("avg_per_month", zero)
    period_structs = []
    for n in period_numbers:
        opening = greatest(f"balance_{n - 1}", zero)
        arrivals = null_as_zero(f"due_{n}")
        projection = projection.withColumn(
            f"balance_{n}", opening + arrivals - demand_qty
        )
        period_struct = struct(
            lit(n).alias("period"),
            opening.alias("opening"),
            arrivals.alias("arrivals"),
            demand_qty.alias("demand"),
            greatest(f"balance_{n}", zero).alias("closing"),
            greatest(-col(f"balance_{n}"), zero).alias("lost_qty"),
        )
        period_structs.append(period_struct)
    return projection.select("item", inline(array(*period_structs)))


def stock_projection(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Project six months of stock and lost sales per item from its orders and average demand.

    Each period's ``closing`` stock is the next period's ``opening`` stock. Unmet demand is reported
    as ``lost_qty`` and is not carried forward.
    """
    inputs = Inputs(spark, data_dir, rules)
    order_lines = orders.item_lines(inputs.dated_orders())
    return cast_decimals_to_double(
        project_stock(build_current_plan(inputs, rules), order_lines, run_date)
    )


def dead_and_excess_stock(
    spark: SparkSession, data_dir: str, months: int = 12, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report stock with no sales in the last ``months``, or exceeding that many months of demand.

    The plan shows 0 months of supply for stock without demand, which hides the dead stock.
    """
    inputs = Inputs(spark, data_dir, rules)
    period = inputs.period
    invoice_ts = col("invoice_ts")
    # Compute demand and the last sale in one scan: lines before the period only affect the latter.
    lines = (
        filter_by_prefix(inputs.sales(), "item", rules.family_prefix)
        .filter(invoice_ts <= timestamp_literal(period.end))
        .withColumn("sale_ts", when(finite_or_null(col("quantity")) > 0, invoice_ts))
        .withColumn("quantity", when(period.contains(invoice_ts), col("quantity")))
    )
    monthly_sales = sales.monthly_sales(lines, F.max("sale_ts").alias("sale_ts"))
    totals = demand.aggregate_sales_totals(
        monthly_sales, F.max("sale_ts").alias("last_sale_ts")
    )

    cutoff_date = add_months(lit(period.last_month), 1 - months)
    has_recent_sale = to_date("last_sale_ts") >= cutoff_date
    excess_qty = (
        to_exact_decimal(col("stock")) - greatest("avg_per_month", lit(0)) * months
    )
    return (
        build_current_plan(inputs, rules, totals)
        .select(
            "item",
            when(has_recent_sale, "excess").otherwise("dead").alias("status"),
            "stock",
            "avg_per_month",
            "last_sale_ts",
            when(has_recent_sale, excess_qty.cast("double"))
            .otherwise(col("stock"))
            .alias("surplus_qty"),
        )
        .filter((col("stock") > 0) & (col("surplus_qty") > 0))
    )
