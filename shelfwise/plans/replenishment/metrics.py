"""Months of supply, reorder quantities, and their month-over-month changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions import metrics
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, demand, sales
from shelfwise.operators.period import Period
from shelfwise.sources.reports import write_snapshot


def reorder_metrics(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute sales, monthly average, months of supply and reorder quantity per planned item.

    An item whose catalogue records differ in name or stock gets one row for each version.
    """
    inputs = Inputs(spark, data_dir, rules)
    rows = catalogue.select_plan_rows(inputs.items(), rules)
    return demand.reorder_metrics(inputs.family_demand(rules), rows, rules)


def write_metrics_snapshot(
    lines: DataFrame,
    items: DataFrame,
    path: str,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Compute metrics from the period's invoice ``lines`` and write the ``run_date`` snapshot."""
    rows = catalogue.select_plan_rows(items, rules)
    write_snapshot(
        demand.reorder_metrics(sales.monthly_sales(lines), rows, rules), path, run_date
    )


def compare_with_previous_month(
    monthly: DataFrame, rows: DataFrame, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the plan rows whose reorder quantity changes if the period's last month is excluded."""
    prior_quantity = when(col("month") < period.last_month, col("quantity"))
    totals = demand.aggregate_sales_totals(
        monthly,
        metrics.total_sales(prior_quantity).alias("old_total"),
        metrics.active_months(prior_quantity).alias("old_months"),
    )
    old_average = metrics.avg_per_month(col("old_total"), col("old_months"))
    old_reorder_qty = metrics.reorder_qty(old_average, rules.cover_months)
    difference = col("reorder_qty") - old_reorder_qty
    is_newly_active = (col("old_months") == 0) & (col("active_months") > 0)
    return (
        demand.add_metrics(demand.join_item_demand(totals, rows), rules)
        .filter(difference != 0)
        .select(
            *rows.columns,
            old_reorder_qty.alias("old_reorder_qty"),
            col("reorder_qty").alias("new_reorder_qty"),
            difference.alias("reorder_change"),
            metrics.months_supply(col("stock"), old_average).alias("old_months_supply"),
            col("months_supply").alias("new_months_supply"),
            when(is_newly_active, "started")
            .when(difference > 0, "up")
            .otherwise("down")
            .alias("change"),
        )
    )


def plan_changes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reorder quantities that changed since the previous month's plan, for buyer review.

    Both plans use the current catalogue and stock. ``change`` is ``started`` for an item with no
    prior active month, otherwise ``up`` or ``down``.
    """
    inputs = Inputs(spark, data_dir, rules)
    rows = catalogue.select_plan_rows(inputs.items(), rules)
    return compare_with_previous_month(
        inputs.family_demand(rules), rows, inputs.period, rules
    )
