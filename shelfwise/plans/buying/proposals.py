"""Purchase proposals, quote allocation and reorder points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_extract,
    sqrt,
    struct,
    when,
)

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.dates import typed_date
from shelfwise.functions.numbers import to_exact_decimal, null_as_zero, integer_divide
from shelfwise.functions.series import series_mean, series_variance
from shelfwise.inputs import Inputs
from shelfwise.operators import orders, quotes
from shelfwise.operators.frames import cast_decimals_to_double
from shelfwise.operators.ordered import assign_range_blocks, running_sum
from shelfwise.operators.period import Period
from shelfwise.plans.buying.positions import DAYS_PER_MONTH, build_current_plan


def propose_purchases(plan: DataFrame, incoming_lines: DataFrame) -> DataFrame:
    """Compute the reorder quantity net of stock and incoming goods, rounded up to whole bales."""
    bale_size = col("bale_size")
    bales = integer_divide(ceil("shortfall") + bale_size - 1, bale_size)
    return (
        plan.join(orders.ordered_quantities(incoming_lines), "item", "left")
        .select(
            "item",
            "stock",
            "reorder_qty",
            null_as_zero("quantity").alias("incoming_qty"),
            (
                col("reorder_qty")
                - to_exact_decimal(col("stock"))
                - null_as_zero("quantity")
            ).alias("shortfall"),
            _parse_bale_size(col("bale_qty")).alias("bale_size"),
        )
        .filter(col("shortfall") > 0)
        .withColumns({"bales": bales, "buy_qty": bales * bale_size})
    )


def net_reorder_proposal(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Propose purchase quantities net of the stock on hand and the selected orders.

    Returns the items with a positive ``shortfall``; ``buy_qty`` rounds it up to whole bales.
    """
    inputs = Inputs(spark, data_dir, rules)
    incoming_lines = orders.item_lines(inputs.selected_orders())
    return cast_decimals_to_double(
        propose_purchases(build_current_plan(inputs, rules), incoming_lines)
    )


def allocate_quotes(proposals: DataFrame, quote_lines: DataFrame) -> DataFrame:
    """Allocate each item's ``buy_qty`` across its quotes, earliest arrival first.

    Any remainder is a final step with a null label, so an item's steps sum to its ``buy_qty``.
    """
    offers = (
        quotes.filter_labelled_lines(quote_lines)
        .groupBy("item", "label")
        .agg(
            F.min(typed_date(col("promised"))).alias("eta"),
            integer_divide(F.sum("quantity"), count("*")).alias("offered_qty"),
        )
        .filter(col("offered_qty") > 0)
    )
    # Compute a running balance per item: the opening row adds buy_qty, each offer subtracts its
    # quantity, and the closing row holds the unallocated remainder.
    opening_stage, offer_stage, closing_stage = (lit(stage) for stage in range(3))
    boundary_rows = proposals.select(
        "item", "buy_qty", explode(array(opening_stage, closing_stage)).alias("stage")
    )
    entries = offers.withColumn("stage", offer_stage).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    sort_key = struct("stage", col("eta").isNull(), "eta", "label")
    offered_qty = null_as_zero("offered_qty")
    balances = running_sum(
        assign_range_blocks(entries.withColumn("turn", sort_key), ["item", "turn"]),
        keys=["item"],
        order_by="turn",
        block=col("block"),
        step=(col("stage") != opening_stage).cast("int"),
        left_after=when(col("stage") == opening_stage, col("buy_qty")).otherwise(
            -offered_qty
        ),
    )
    take_qty = least("offered_qty", col("left_after") + offered_qty).alias("take_qty")
    step = col("step").cast("int")
    allocations = balances.select("item", step, "label", "eta", "offered_qty", take_qty)
    return allocations.filter((step > 0) & (col("take_qty") > 0))


def quote_allocation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate proposed purchases to open quotes and report any unallocated quantity.

    Returns one ``step`` per quote used, with its mean ``offered_qty`` and allocated ``take_qty``.
    """
    proposals = net_reorder_proposal(spark, data_dir, rules)
    return allocate_quotes(proposals, Inputs(spark, data_dir, rules).quote_lines(rules))


def compute_reorder_points(
    monthly_demand: DataFrame,
    dated_orders: DataFrame,
    period: Period,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute the safety stock and reorder point of each item with sales and a known lead time.

    The default ``safety_factor`` gives a 95% cycle service level for normally distributed demand.
    """
    lead_times = orders.compute_mean_lead_days(dated_orders)
    sold_qty = greatest(col("quantity").cast("double"), lit(0.0))
    month_count = period.months_from(F.min("month"))
    demand_stats = monthly_demand.groupBy("item").agg(
        series_mean(sold_qty, month_count).alias("mean_qty"),
        sqrt(series_variance(sold_qty, month_count)).alias("stddev_qty"),
    )
    lead_months = col("lead_days") / DAYS_PER_MONTH
    return (
        lead_times.join(demand_stats, "item")
        .withColumn(
            "safety_stock", safety_factor * col("stddev_qty") * sqrt(lead_months)
        )
        .withColumn(
            "reorder_point", col("mean_qty") * lead_months + col("safety_stock")
        )
    )


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's reorder point, based on its demand variability and lead time.

    Demand is measured from the item's first month, with missing and negative months treated as 0.
    The reorder point is the demand over one mean lead time plus the safety stock.
    """
    inputs = Inputs(spark, data_dir)
    return compute_reorder_points(
        inputs.monthly_demand(), inputs.dated_orders(), inputs.period
    )


def _parse_bale_size(bale_qty: Column) -> Column:
    """Parse the units per bale, defaulting to 1 unless the text is a plain positive integer."""
    parsed_size = regexp_extract(bale_qty, r"\A *([0-9]{1,9}) *\z", 1).try_cast("long")
    return greatest(parsed_size, lit(1))
