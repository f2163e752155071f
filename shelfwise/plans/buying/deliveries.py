"""Inbound delivery schedules, supplier lead times and promised-date slippage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    max_by,
    min_by,
    struct,
    trunc,
)

from shelfwise.config import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from shelfwise.functions.dates import typed_date
from shelfwise.functions.numbers import exact_sum
from shelfwise.functions.text import normalize_container_size
from shelfwise.inputs import Inputs
from shelfwise.operators import orders, quotes
from shelfwise.operators.frames import drop_null_rows, union_with_source
from shelfwise.operators.ordered import assign_range_blocks, collapse_value_runs
from shelfwise.sources import pages


def schedule_inbound(
    order_lines: DataFrame, quote_lines: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate order and quote lines due from ``run_date`` on by week, source and container."""
    common_columns = ("item", "ship_via", col("quantity").cast("double"))
    inbound_lines = union_with_source(
        "source",
        order=order_lines.select(
            *common_columns, "arrival", col("uid").alias("document")
        ),
        quote=quotes.filter_labelled_lines(quote_lines).select(
            *common_columns,
            typed_date(col("promised")).alias("arrival"),
            col("label").alias("document"),
        ),
    )
    return (
        inbound_lines.filter(col("arrival") >= run_date)
        .groupBy(
            trunc("arrival", "week").alias("week"),
            "source",
            normalize_container_size(col("ship_via")).alias("container"),
        )
        .agg(
            count_distinct("document").alias("documents"),
            count_distinct("item").alias("item_count"),
            exact_sum(col("quantity")).cast("double").alias("quantity"),
        )
    )


def inbound_schedule(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the warehouse's weekly schedule of inbound goods from firm orders and quotes.

    Weeks start on Monday. ``documents`` counts the distinct orders or quotes in each row.
    """
    inputs = Inputs(spark, data_dir, rules)
    order_lines = orders.item_lines(inputs.dated_orders())
    return schedule_inbound(order_lines, inputs.quote_lines(rules), run_date)


def summarise_lead_times(dated_orders: DataFrame) -> DataFrame:
    """Compute exact lead-time percentiles and mean transit time per supplier and container.

    Percentiles are merged from counts per distinct number of days, so memory use depends on the
    cardinality of ``lead_days`` rather than on a supplier's order count.
    """

    def lead_days_percentile(fraction: float) -> Column:
        return expr(
            f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY lead_days)"
        ).cast("int")

    container = normalize_container_size(col("ship_via")).alias("container")
    return dated_orders.groupBy("supplier", container).agg(
        count("*").alias("order_count"),
        count("lead_days").alias("timed_orders"),
        lead_days_percentile(0.5).alias("median_days"),
        lead_days_percentile(0.9).alias("p90_days"),
        avg("transit_days").alias("mean_transit_days"),
    )


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead times per supplier and shipping method from manually entered order dates.

    ``timed_orders`` counts the orders whose order date and promised arrival can be parsed and are
    in chronological order.
    """
    return summarise_lead_times(Inputs(spark, data_dir).dated_orders())


def track_slippage(versions: DataFrame) -> DataFrame:
    """Track changes to each order's promised date across versions, skipping undated versions."""
    dated_versions = drop_null_rows(
        orders.with_order_dates(versions), "uid", "arrival"
    ).select(
        "uid",
        struct(*pages.RECORD_ORDER_COLUMNS).alias("version"),
        "po_number",
        "arrival",
    )
    blocks = assign_range_blocks(dated_versions, ["uid", "version"])
    latest_po_number = max_by("po_number", "version").alias("po_number")
    return (
        collapse_value_runs(
            blocks, ["uid"], "version", "arrival", col("block"), [latest_po_number]
        )
        .groupBy("uid")
        .agg(
            max_by("po_number", "run_no").alias("po_number"),
            min_by("arrival", "run_no").alias("first_promised"),
            max_by("arrival", "run_no").alias("last_promised"),
            (count("*") - 1).alias("moves"),
            count_if(col("arrival") > col("previous_value")).alias("delays"),
        )
        .filter(col("moves") > 0)
        .withColumn("slip_days", datediff("last_promised", "first_promised"))
    )


def order_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase orders whose promised date changed, with the change count and net slippage.

    ``moves`` counts all date changes and ``delays`` counts changes to a later date. ``slip_days``
    is the last promised date minus the first, so it may be 0 or negative.
    """
    inputs = Inputs(spark, data_dir)
    amendments = pages.order_records(
        pages.parse_order_pages(inputs.table("order_pages"))
    )
    originals = pages.with_earliest_record_order(inputs.table("purchase_orders"))
    return track_slippage(originals.unionByName(amendments))
