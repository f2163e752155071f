"""Aggregate invoice lines into demand per item and month.

Lines are aggregated to one row per item and month before any further processing. The sum uses
map-side partial aggregation, so best-selling items don't skew downstream stages: from then on,
each item has at most one row per calendar month.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    map_keys,
    sequence,
    when,
)

from shelfwise.functions.dates import month_bucket, month_text, months_apart
from shelfwise.functions.numbers import exact_sum, null_as_zero
from shelfwise.operators.frames import drop_null_rows
from shelfwise.operators.matrix import (
    PivotColumn,
    build_cell_map,
    collect_labels,
    make_column_names,
    pivot_cell_maps,
)
from shelfwise.operators.period import Period
from shelfwise.session import materialize


def union_sales(*export_dfs: DataFrame) -> DataFrame:
    """Union sales exports by column name. Lines have no unique key, so duplicates are kept."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), export_dfs
    )


def filter_by_period(sales_df: DataFrame, period: Period) -> DataFrame:
    """Return the lines invoiced within the period."""
    return sales_df.filter(period.contains(col("invoice_ts")))


def monthly_sales(sales_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the exact net ``quantity`` and the ``line_count`` per ``item`` and ``month``.

    Lines with a null item or invoice timestamp are dropped. Any additional ``aggregates`` are
    computed over the same lines in the same pass.
    """
    return (
        drop_null_rows(sales_df, "item", "invoice_ts")
        .groupBy("item", month_bucket(col("invoice_ts")).alias("month"))
        .agg(
            exact_sum(col("quantity")).alias("quantity"),
            count("*").alias("line_count"),
            *aggregates,
        )
    )


def build_month_cell_map() -> Column:
    """Aggregate an item's rows of ``monthly_sales`` into the cell map ``months``."""
    return build_cell_map(month_text(col("month")), col("quantity")).alias("months")


def get_month_pivot_columns(rows: DataFrame) -> list[PivotColumn]:
    """Return one pivot column per distinct key of ``months``, ascending, named like ``m_2022_03``."""
    months_df = rows.select(explode(map_keys("months")).alias("month")).distinct()
    labels = [row.month for row in collect_labels(months_df)]
    names = make_column_names("m", labels)
    return [
        PivotColumn(name, "month", label, label) for name, label in zip(names, labels)
    ]


def sales_matrix(monthly_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add a column to ``items_df`` per month in which any of them has sales lines; gaps are 0."""
    rows = materialize(
        items_df.join(
            monthly_df.groupBy("item").agg(build_month_cell_map()), "item", "left"
        )
    )
    return pivot_cell_maps(rows, months=get_month_pivot_columns(rows))


def group_by_item(monthly_df: DataFrame) -> GroupedData:
    """Repartition and group by item, to shuffle an item's few rows instead of a wider aggregate."""
    return monthly_df.repartition("item").groupBy("item")


def build_demand_series(period: Period, num_months: int | None = None) -> Column:
    """Aggregate an item's rows of ``monthly_sales`` into an array of doubles, filling gaps with 0.

    The array covers the period's first ``num_months`` months, or the whole period by default.
    """
    quantity = col("quantity").cast("double")
    month = col("month")
    zero = lit(0.0)
    month_starts = period.month_starts[:num_months]
    monthly_totals = (
        F.sum(when(month == start, quantity).otherwise(zero)) for start in month_starts
    )
    return array(*monthly_totals).cast("array<double>")


def sum_by_month_of_year() -> Column:
    """Aggregate an item's rows of ``monthly_sales`` into twelve exact totals, January first."""
    quantity = col("quantity")
    month_of_year = F.month("month")
    return array(
        *(
            null_as_zero(F.sum(when(month_of_year == month, quantity)))
            for month in range(1, 13)
        )
    )


def fill_missing_months(monthly_df: DataFrame, period: Period) -> DataFrame:
    """Zero-fill missing months, from each item's first month to the period's last.

    Each row is exploded to cover the months before the item's next row. The result stays
    partitioned by item.
    """
    month = col("month")
    month_offset = col("step")
    next_month = lead("month").over(Window.partitionBy("item").orderBy("month"))
    end_exclusive = coalesce(next_month, add_months(lit(period.last_month), 1))
    return (
        monthly_df.withColumn("span", months_apart(month, end_exclusive))
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "item",
            add_months(month, month_offset).alias("month"),
            when(month_offset == 0, col("quantity")).otherwise(0).alias("quantity"),
        )
    )


def filter_active_months(monthly_df: DataFrame) -> DataFrame:
    """Return the months in which an item's net sales were positive."""
    return monthly_df.filter(col("quantity") > 0)
