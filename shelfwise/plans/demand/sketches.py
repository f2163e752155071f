"""Single-pass approximate aggregations over all invoice lines, using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from shelfwise.functions.dates import invoice_year, month_bucket, month_text
from shelfwise.functions.numbers import finite_or_null
from shelfwise.inputs import Inputs
from shelfwise.operators.frames import drop_null_rows
from shelfwise.session import resolve_output_folder
from shelfwise.sources.tables import store

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Quantile rank error is at most an item's line count divided by this value.
_QUANTILE_ACCURACY = 1000
# Count error is at most 3.5 times a year's line count divided by this value.
_FREQUENT_ITEMS_TRACKED = 10_000


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Compute each month's line count and mergeable HyperLogLog sketches of items and invoices."""
    # Hash items first because the sketch would ignore an empty item number.
    return (
        drop_null_rows(lines, "item", "invoice_ts")
        .groupBy(month_bucket(col("invoice_ts")).alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(xxhash64("item"), _HLL_LG_CONFIG_K).alias("items"),
            hll_sketch_agg("invoice_no", _HLL_LG_CONFIG_K).alias("invoices"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct-count estimates per month, per year and ``all`` time."""
    periods = array(month_text(col("month")), date_format("month", "yyyy"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("items")).alias("item_estimate"),
            hll_sketch_estimate(hll_union_agg("invoices")).alias("invoice_estimate"),
        )
    )


def approx_sales_breadth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches to ``sales_summaries`` and estimate distinct items and invoices from them."""
    sketches = build_monthly_sketches(Inputs(spark, data_dir).sales())
    return estimate_distinct_counts(
        store(sketches, f"{resolve_output_folder(spark, out_dir)}/sales_summaries")
    )


def estimate_line_quantiles(lines: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum of positive quantities per item."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "quantity", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        drop_null_rows(lines, "item")
        .filter(finite_or_null(col("quantity")) > 0)
        .groupBy("item")
        .agg(
            count("*").alias("line_count"),
            *(
                quantiles[index].alias(f"p{p}_qty")
                for index, p in enumerate(percentiles)
            ),
            F.max("quantity").alias("max_qty"),
        )
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line quantity percentiles per item, to choose pack sizes and detect bulk orders."""
    return estimate_line_quantiles(Inputs(spark, data_dir).sales())


def estimate_frequent_items(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return items whose estimated line count is at least ``min_share`` of the year's total.

    The default reports every item with at least 0.5% of the lines, and none with less than 0.4%.
    """
    k = lit(int(1 / min_share) + 1)
    top_k = call_function("approx_top_k", col("item"), k, lit(_FREQUENT_ITEMS_TRACKED))
    return (
        drop_null_rows(lines, "item", "invoice_ts")
        .groupBy(invoice_year(col("invoice_ts")).alias("year"))
        .agg(top_k.alias("top"), count("*").alias("year_lines"))
        .select("year", inline("top").alias("item", "line_estimate"), "year_lines")
        .filter(col("line_estimate") >= col("year_lines") * min_share)
    )


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most frequently invoiced items, with approximate line counts."""
    return estimate_frequent_items(Inputs(spark, data_dir).sales())
