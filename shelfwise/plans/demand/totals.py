"""Demand aggregates: rolling totals, product family rollups, returns and customer concentration."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    instr,
    lag,
    left,
    lit,
    month,
    struct,
    try_divide,
    when,
)

from shelfwise.functions.dates import invoice_year
from shelfwise.functions.numbers import exact_sum, finite_or_null, null_as_zero
from shelfwise.inputs import Inputs
from shelfwise.operators import sales
from shelfwise.operators.frames import cast_decimals_to_double, drop_null_rows
from shelfwise.operators.period import Period


def add_trailing_totals(monthly: DataFrame, period: Period) -> DataFrame:
    """Fill missing months, then add trailing 3- and 12-month totals and year-over-year growth."""
    item_window = Window.partitionBy("item").orderBy("month")
    prior_year_qty = col("year_ago")
    yoy_growth = (col("quantity") - prior_year_qty).cast(
        "double"
    ) / prior_year_qty.cast("double")

    def trailing_total(months: int) -> Column:
        lagged_total = null_as_zero(lag("so_far", months).over(item_window))
        return (col("so_far") - lagged_total).alias(f"trailing_{months}")

    return (
        sales.fill_missing_months(monthly, period)
        .withColumn("so_far", F.sum("quantity").over(item_window))
        .withColumn("year_ago", lag("quantity", 12).over(item_window))
        .select(
            "item",
            "month",
            "quantity",
            trailing_total(3),
            trailing_total(12),
            "year_ago",
        )
        .withColumn("growth", when(prior_year_qty > 0, yoy_growth))
    )


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing demand and year-over-year growth per item and month.

    Each item has a row for every month from its first sale onward. ``growth`` is null unless
    ``year_ago`` is positive.
    """
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        add_trailing_totals(inputs.monthly_demand(), inputs.period)
    )


def aggregate_monthly_returns(lines: DataFrame) -> DataFrame:
    """Extend ``monthly_sales`` with the quantity, line count and latest timestamp of returns."""
    is_return = finite_or_null(col("quantity")) < 0
    return sales.monthly_sales(
        lines,
        exact_sum(when(is_return, -col("quantity"))).alias("returned_qty"),
        count_if(is_return).alias("return_lines"),
        F.max(when(is_return, col("invoice_ts"))).alias("last_return_ts"),
    ).withColumn("sold_qty", col("quantity") + col("returned_qty"))


def roll_up_by_family(monthly: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_monthly_returns`` by family, year and month.

    The family is the item number's prefix up to the first dash. Flagging each item's first row per
    year and overall makes distinct item counts additive, so the rollup needs only one row per
    family and month.
    """
    dash_position = instr("item", "-")
    year = invoice_year(col("month"))
    previous_row_year = lag(year).over(Window.partitionBy("item").orderBy("month"))
    group_keys = {
        "family": when(dash_position > 0, left("item", dash_position)).otherwise(
            "none"
        ),
        "year": year,
        "month_no": month("month"),
    }
    first_row_flags = {
        "in_month": lit(1),
        "in_year": (~year.eqNullSafe(previous_row_year)).cast("int"),
        "ever": previous_row_year.isNull().cast("int"),
    }
    measure_cols = ("line_count", "sold_qty", "returned_qty", "quantity")
    sum_exprs = [F.sum(name).alias(name) for name in (*first_row_flags, *measure_cols)]
    level = (
        when(col("family").isNull(), "total")
        .when(col("year").isNull(), "family")
        .when(col("month_no").isNull(), "year")
        .otherwise("month")
    )
    item_count = (
        when(level == "month", col("in_month"))
        .when(level == "year", col("in_year"))
        .otherwise(col("ever"))
    )
    monthly_totals = (
        monthly.withColumns(group_keys | first_row_flags)
        .groupBy(*group_keys)
        .agg(*sum_exprs)
    )
    totals = monthly_totals.rollup(*group_keys).agg(*sum_exprs)
    return totals.select(
        level.alias("level"),
        *group_keys,
        "line_count",
        item_count.alias("item_count"),
        "sold_qty",
        "returned_qty",
        col("quantity").alias("net_qty"),
    )


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand by product family, year and month, with subtotals and a grand total.

    ``level`` is ``month``, ``year``, ``family`` or ``total``. Distinct item counts are exact at
    every level.
    """
    return cast_decimals_to_double(
        roll_up_by_family(
            aggregate_monthly_returns(Inputs(spark, data_dir).period_sales())
        )
    )


def summarise_returns(monthly: DataFrame) -> DataFrame:
    """Total the output of ``aggregate_monthly_returns`` for each item with at least one return."""
    sold_qty = F.sum("sold_qty").cast("double")
    returned_qty = F.sum("returned_qty").cast("double")
    is_fully_offset = (col("return_lines") > 0) & (col("quantity") <= 0)
    return (
        monthly.groupBy("item")
        .agg(
            sold_qty.alias("sold_qty"),
            returned_qty.alias("returned_qty"),
            F.sum("return_lines").alias("return_lines"),
            try_divide(returned_qty, sold_qty).alias("return_rate"),
            count_if(is_fully_offset).alias("wiped_months"),
            F.max("last_return_ts").alias("last_return_ts"),
        )
        .filter(col("return_lines") > 0)
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise returns per item, and count the months in which they equalled or exceeded sales.

    ``return_rate`` is the returned quantity divided by the sold quantity, and may exceed 1.
    """
    return summarise_returns(
        aggregate_monthly_returns(Inputs(spark, data_dir).period_sales())
    )


def find_dominant_customers(lines: DataFrame, min_percent: int = 50) -> DataFrame:
    """Find items where one customer accounts for at least ``min_percent`` of the quantity sold.

    Returns are ignored. Cash sales count toward an item's total but are not attributed to any
    customer.
    """
    positive_sales = drop_null_rows(lines, "item").filter(
        finite_or_null(col("quantity")) > 0
    )
    has_customer = col("customer_no").isNotNull()
    customer_sort_key = struct(-col("bought"), "customer_no", "bought")
    top_customer_qty = col("main.bought")
    total_qty = col("sold_qty")
    return (
        positive_sales.groupBy("item", "customer_no")
        .agg(exact_sum(col("quantity")).alias("bought"))
        .groupBy("item")
        .agg(
            F.sum("bought").alias("sold_qty"),
            count("customer_no").alias("customers"),
            F.min(when(has_customer, customer_sort_key)).alias("main"),
        )
        .filter(top_customer_qty * 100 >= total_qty * min_percent)
        .withColumn(
            "share",
            try_divide(top_customer_qty.cast("double"), total_qty.cast("double")),
        )
        .select("item", "sold_qty", "customers", "main.customer_no", "share")
    )


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose demand, and therefore reorder quantity, depends mostly on one customer."""
    return cast_decimals_to_double(
        find_dominant_customers(Inputs(spark, data_dir).period_sales())
    )
