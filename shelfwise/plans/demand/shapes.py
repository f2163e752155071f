"""Per-item demand patterns, seasonality, gaps and spikes that a flat monthly average hides.

Every group and window partition holds one item's months, so its size is bounded by the calendar.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    lead,
    lit,
    month,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from shelfwise.functions.dates import months_apart
from shelfwise.inputs import Inputs
from shelfwise.operators import sales
from shelfwise.operators.frames import cast_decimals_to_double
from shelfwise.operators.period import Period

# Thresholds between the four demand patterns, from Syntetos, Boylan and Croston (2005).
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49


def classify_demand_patterns(monthly: DataFrame) -> DataFrame:
    """Classify items with at least two active months by demand frequency and variability."""
    quantity = col("quantity").cast("double")
    span_months = months_apart(F.min("month"), F.max("month"))
    variance = when(F.min(quantity) < F.max(quantity), var_pop(quantity)).otherwise(0.0)
    is_frequent = F.round("mean_interval", 9) < ADI_THRESHOLD
    is_stable = F.round("cv_squared", 9) < CV_SQUARED_THRESHOLD
    pattern = (
        when(is_frequent & is_stable, "smooth")
        .when(is_frequent, "erratic")
        .when(is_stable, "intermittent")
        .otherwise("lumpy")
    )
    return (
        sales.filter_active_months(monthly)
        .groupBy("item")
        .agg(
            F.count("*").alias("active_months"),
            try_divide(span_months, F.count("*") - 1).alias("mean_interval"),
            (variance / avg(quantity) ** 2).alias("cv_squared"),
        )
        .filter(col("active_months") >= 2)
        .withColumn("pattern", pattern)
    )


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item's demand as smooth, erratic, intermittent or lumpy.

    ``mean_interval`` is the average number of months between active months, and ``cv_squared`` is
    the squared coefficient of variation of their demand. The plan's monthly average is suitable
    only for smooth items.
    """
    return classify_demand_patterns(Inputs(spark, data_dir).monthly_demand())


def compute_seasonal_indices(
    monthly: DataFrame, period: Period, min_months: int = 24
) -> DataFrame:
    """Compute twelve seasonal indices for each item with at least ``min_months`` of history."""
    span_months = col("span")
    month_no = col("index") + 1
    # The first ``span_months % 12`` calendar months of the span occur once more than the others.
    has_extra_observation = pmod(month_no - month("first_month"), 12) < span_months % 12
    observations = floor(span_months / 12) + has_extra_observation.cast("int")
    return (
        sales.group_by_item(sales.filter_active_months(monthly))
        .agg(
            F.min("month").alias("first_month"),
            sales.sum_by_month_of_year().alias("totals"),
        )
        .withColumn("span", period.months_from(col("first_month")))
        .filter(span_months >= max(min_months, 12))
        .select("*", posexplode("totals").alias("index", "total"))
        .select(
            "item",
            month_no.alias("month_no"),
            observations.alias("observations"),
            (col("total").cast("double") / observations).alias("mean_qty"),
        )
        .withColumn(
            "seasonal_index",
            col("mean_qty") / avg("mean_qty").over(Window.partitionBy("item")),
        )
    )


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each calendar month's demand to the item's average month.

    Items with at least two years of history get twelve rows, whose indices sum to 12.
    """
    inputs = Inputs(spark, data_dir)
    return compute_seasonal_indices(inputs.monthly_demand(), inputs.period)


def find_gaps(monthly: DataFrame, period: Period, min_months: int = 3) -> DataFrame:
    """Find runs of inactive months that follow an active month, using only the active rows."""
    item_window = Window.partitionBy("item").orderBy("month")
    next_active_month = lead("month").over(item_window)
    gap_end = coalesce(add_months(next_active_month, -1), lit(period.last_month))
    return (
        sales.filter_active_months(monthly)
        .select(
            "item",
            add_months("month", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            months_apart(col("month"), gap_end).alias("gap_months"),
            col("quantity").alias("qty_before"),
            lead("quantity").over(item_window).alias("qty_after"),
            next_active_month.isNull().alias("is_open"),
        )
        .filter(col("gap_months") >= min_months)
    )


def demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of three or more months without sales: likely stockouts or discontinued items.

    ``is_open`` is true if the gap lasts until the end of the planning period.
    """
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(find_gaps(inputs.monthly_demand(), inputs.period))


def find_spikes(
    monthly: DataFrame, min_months: int = 6, mad_multiplier: int = 5
) -> DataFrame:
    """Find active months more than ``mad_multiplier`` MADs above the item's median demand.

    The median absolute deviation (MAD) is floored at one unit, so that noise in very stable items
    isn't flagged.
    """
    median = col("median_qty")
    abs_deviations = transform("quantities", lambda quantity: F.abs(quantity - median))
    return (
        sales.filter_active_months(monthly)
        .groupBy("item")
        .agg(collect_list(struct("month", "quantity")).alias("months"))
        .filter(size("months") >= min_months)
        .withColumn("quantities", sort_array("months.quantity"))
        .withColumn("median_qty", _exact_median("quantities"))
        .withColumn("distances", sort_array(abs_deviations))
        .withColumn("deviation", _exact_median("distances"))
        .withColumn(
            "ceiling_qty", median + greatest("deviation", lit(1)) * mad_multiplier
        )
        .select("item", inline("months"), "median_qty", "deviation", "ceiling_qty")
        .withColumn("excess_qty", col("quantity") - col("ceiling_qty"))
        .filter(col("excess_qty") > 0)
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months with outlier demand, which inflate an item's monthly average.

    ``ceiling_qty`` is the outlier threshold, and ``excess_qty`` is the quantity above it.
    """
    return cast_decimals_to_double(
        find_spikes(Inputs(spark, data_dir).monthly_demand())
    )


def _exact_median(sorted_array_col: str) -> Column:
    """Return the median of a sorted array as a decimal; Spark's ``median`` uses doubles."""
    count = size(sorted_array_col)
    middle_sum = get(sorted_array_col, shiftright(count - 1, 1)) + get(
        sorted_array_col, shiftright(count, 1)
    )
    return (middle_sum * lit(Decimal("0.5"))).cast("decimal(30,8)")
