"""Per-item demand forecasts and a backtest of the reorder rule."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions import metrics
from shelfwise.functions.dates import months_apart
from shelfwise.functions.numbers import truncate_int
from shelfwise.functions.series import series_covariance, series_mean, series_variance
from shelfwise.inputs import Inputs
from shelfwise.operators import sales
from shelfwise.operators.frames import cast_decimals_to_double
from shelfwise.operators.period import Period

SMOOTHING_ALPHAS = [tenths / 10 for tenths in range(1, 10)]

_EPSILON = 1e-9


def backtest_reorder_rule(
    monthly: DataFrame, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the reorder quantities at each cutoff month with the actual demand that followed."""
    horizon = rules.cover_months
    item_window = Window.partitionBy("item").orderBy("month")
    cumulative_window = item_window.rowsBetween(Window.unboundedPreceding, 0)
    average = metrics.avg_per_month(
        truncate_int(F.sum("quantity").over(cumulative_window)),
        metrics.active_months(col("quantity")).over(cumulative_window),
    )
    predicted = col("predicted")
    actual = col("actual")
    return (
        sales.fill_missing_months(monthly, period)
        .select(
            col("month").alias("cutoff"),
            metrics.reorder_qty(average, horizon).alias("predicted"),
            F.sum("quantity").over(item_window.rowsBetween(1, horizon)).alias("actual"),
        )
        .where(period.index_of(col("cutoff")) + horizon < period.months)
        .groupBy("cutoff")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(predicted).alias("predicted_qty"),
            F.sum(actual).alias("actual_qty"),
            F.sum(F.abs(predicted - actual)).alias("abs_error"),
            count_if(predicted < actual).alias("under_items"),
            count_if(predicted > actual).alias("over_items"),
        )
    )


def reorder_backtest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest the reorder rule at every past month end.

    Per ``cutoff`` month, ``under_items`` and ``over_items`` count under- and over-ordered items.
    """
    inputs = Inputs(spark, data_dir, rules)
    return cast_decimals_to_double(
        backtest_reorder_rule(inputs.monthly_demand(), inputs.period, rules)
    )


def fit_exponential_smoothing(
    monthly: DataFrame, period: Period, horizon: int = 3
) -> DataFrame:
    """Fit simple exponential smoothing per item, using the smallest alpha that minimises SSE."""
    alphas = np.array(SMOOTHING_ALPHAS)

    # Each alpha needs its own pass over the series, so vectorise the search per batch with NumPy.
    @pandas_udf("alpha double, level double")
    def fit_best_alpha(series: pd.Series) -> pd.DataFrame:
        levels, sse = np.zeros((2, len(series), len(alphas)))
        started = np.zeros((len(series), 1), dtype=bool)
        for demand in np.stack(series.values).T[:, :, None]:
            errors = np.where(started, demand - levels, 0.0)
            levels = np.where(started, levels + alphas * errors, demand)
            sse += errors * errors
            started |= demand > 0
        best_idx = (sse <= sse.min(axis=1, keepdims=True) * (1 + _EPSILON)).argmax(
            axis=1
        )
        return pd.DataFrame(
            {
                "alpha": alphas[best_idx],
                "level": levels[np.arange(len(best_idx)), best_idx],
            }
        )

    return (
        sales.group_by_item(sales.filter_active_months(monthly))
        .agg(
            period.months_from(F.min("month")).alias("months"),
            sales.build_demand_series(period).alias("series"),
        )
        .withColumn("fit", fit_best_alpha("series"))
        .select("item", "months", "fit.alpha", "fit.level")
        .withColumn("forecast_qty", col("level") * horizon)
    )


def smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of demand per item with exponential smoothing.

    ``alpha`` is the best-fitting smoothing factor, and ``level`` is the smoothed monthly demand.
    """
    inputs = Inputs(spark, data_dir)
    return fit_exponential_smoothing(inputs.monthly_demand(), inputs.period)


def fit_croston(monthly: DataFrame, alpha: float = 0.1, horizon: int = 3) -> DataFrame:
    """Fit Croston's method, smoothing demand sizes and inter-demand intervals separately."""

    def smooth(values: Column) -> Column:
        return aggregate(
            values, values[0], lambda level, value: level + alpha * (value - level)
        )

    months = col("history.month")
    count = size("history")
    intervals = zip_with(
        F.slice(months, 1, count - 1), F.slice(months, 2, count), months_apart
    )
    return (
        cast_decimals_to_double(sales.filter_active_months(monthly))
        .groupBy("item")
        .agg(sort_array(collect_list(struct("month", "quantity"))).alias("history"))
        .where(count >= 2)
        .withColumn("intervals", intervals.cast("array<double>"))
        .select(
            "item",
            count.cast("long").alias("active_months"),
            smooth(col("history.quantity")).alias("demand_size"),
            smooth(col("intervals")).alias("demand_interval"),
        )
        .withColumn("monthly_rate", col("demand_size") / col("demand_interval"))
        .withColumn("forecast_qty", col("monthly_rate") * horizon)
    )


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of demand per item with Croston's method, suited to intermittent demand.

    ``monthly_rate`` is the smoothed demand size divided by the smoothed interval in months.
    """
    return fit_croston(Inputs(spark, data_dir).monthly_demand())


def fit_trends(monthly: DataFrame, period: Period, min_months: int = 6) -> DataFrame:
    """Fit a least-squares trend to each item's demand, starting at its first invoice month."""
    demand = col("quantity").cast("double")
    month_index = period.index_of(col("month"))
    series_length = period.months_from(F.min("month"))
    months, slope = col("months"), col("slope")
    forecasts = (col("intercept") + slope * (months + step) for step in range(3))
    fitted = (
        monthly.groupBy("item")
        .agg(
            series_length.alias("months"),
            series_mean(demand, series_length).alias("mean"),
            series_variance(demand, series_length).alias("variance"),
            series_covariance(demand, month_index, series_length).alias("covariance"),
        )
        .where(months >= min_months)
        .withColumn("slope", try_divide(col("covariance") * 12, months * months - 1))
        .select(
            "item",
            "months",
            "slope",
            (col("mean") - slope * (months - 1) / 2).alias("intercept"),
            try_divide(slope * col("covariance"), "variance").alias("r_squared"),
        )
        .withColumn(
            "next_quarter_qty", sum(greatest(value, lit(0.0)) for value in forecasts)
        )
    )
    return fitted.withColumns(
        {
            name: when(F.abs(name) < _EPSILON, 0.0).otherwise(col(name))
            for name in ("slope", "intercept", "r_squared", "next_quarter_qty")
        }
    )


def demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's linear demand trend, to identify growing and declining items.

    ``slope`` is in units per month. ``next_quarter_qty`` extrapolates the trend over three months.
    """
    inputs = Inputs(spark, data_dir)
    return fit_trends(inputs.monthly_demand(), inputs.period)
