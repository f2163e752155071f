"""Demand models trained across all items and evaluated on the last months of the period.

Holdout months are removed before features and training labels are built, to prevent data leakage.
Training examples come from earlier cutoffs within the remaining history. If there is too little
training data, a simple heuristic is used instead; ``method`` in ``scores`` records which was used.
"""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from shelfwise.functions import metrics
from shelfwise.functions.numbers import null_as_zero
from shelfwise.inputs import Inputs
from shelfwise.operators import sales
from shelfwise.operators.period import Period
from shelfwise.plans.forecasting.scores import publish_scores
from shelfwise.session import materialize

MONTHS_PER_QUARTER = 3
MONTHS_PER_HALF_YEAR = 6

_LOOKBACK_MONTHS = 18


def forecast_quarter(monthly: DataFrame, period: Period) -> DataFrame:
    """Forecast the period's last quarter per item, alongside the reorder rule and actual demand.

    A single linear model combines recent demand with the same season a year earlier. Examples are
    down-weighted by sales volume, so that a few top sellers don't dominate the fit. If the period
    is too short for training, the recent sales rate is extrapolated instead.
    """
    holdout = period.months - MONTHS_PER_QUARTER
    history_qty = when(period.index_of(col("month")) < holdout, col("quantity"))
    monthly_avg = metrics.avg_per_month(
        metrics.total_sales(history_qty), metrics.active_months(history_qty)
    )
    actual_qty = null_as_zero(F.sum(when(history_qty.isNull(), col("quantity")))).cast(
        "double"
    )
    rule_qty = metrics.reorder_qty(monthly_avg, MONTHS_PER_QUARTER).alias("rule_qty")
    histories = _build_item_histories(
        monthly, period, holdout, actual_qty.alias("actual_qty"), rule_qty
    )

    prior_year_quarter_qty = _sum_past_demand(9, 12)
    # Smooth and cap year-over-year growth, since a ratio of small numbers is mostly noise.
    yoy_growth = least(
        (_sum_past_demand(0, 6) + 5) / (_sum_past_demand(12, 18) + 5), lit(2.0)
    )
    lag_ranges = [(0, 1), (1, 3), (3, 6), (6, 9), (9, 12), (12, 15)]
    features = _assemble_features(
        [
            *(_sum_past_demand(*lag_range) for lag_range in lag_ranges),
            prior_year_quarter_qty * yoy_growth,
        ]
    )
    train_df = _explode_cutoffs(
        histories, get_training_cutoffs(holdout, MONTHS_PER_QUARTER)
    ).select(
        features,
        _sum_future_demand(MONTHS_PER_QUARTER).alias("label"),
        (1 / (1 + _sum_past_demand(0, 12) / 4)).alias("weight"),
    )
    test_df = _explode_cutoffs(histories, [holdout]).select("*", features)
    if train_df.isEmpty():
        recent_rate = _sum_past_demand(0, MONTHS_PER_QUARTER) / least(
            "cutoff", lit(MONTHS_PER_QUARTER)
        )
        method = "recent_rate"
        predictions = test_df.withColumn("prediction", recent_rate * MONTHS_PER_QUARTER)
    else:
        regression = LinearRegression(
            solver="normal", weightCol="weight", regParam=1e-6
        )
        method = "linear_regression"
        predictions = regression.fit(train_df).transform(test_df)
    forecast_qty = greatest("prediction", lit(0.0)).alias("forecast_qty")
    forecasts = predictions.select("item", "actual_qty", "rule_qty", forecast_qty)
    return forecasts.withColumn("method", lit(method))


def demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast three months of demand, and write model and reorder rule errors to ``scores``."""
    inputs = Inputs(spark, data_dir)
    forecasts = forecast_quarter(inputs.monthly_demand(), inputs.period)
    scores = forecasts.agg(
        count("*").alias("items"),
        F.sum(F.abs(col("forecast_qty") - col("actual_qty"))).alias("model_abs_error"),
        F.sum(F.abs(col("rule_qty") - col("actual_qty"))).alias("rule_abs_error"),
        F.max("method").alias("method"),
    )
    publish_scores(scores, out_dir, "demand_forecast")
    return forecasts.drop("method")


def estimate_dormancy(monthly: DataFrame, period: Period) -> DataFrame:
    """Estimate the probability that an active item has no sales in the period's last six months.

    Fits a logistic regression on the frequency, recency and volume of past sales. If the training
    data doesn't contain both classes, every item gets the Laplace-smoothed base rate.
    """
    holdout = period.months - MONTHS_PER_HALF_YEAR
    sold_in_holdout = (period.index_of(col("month")) >= holdout) & (col("quantity") > 0)
    histories = _build_item_histories(
        monthly, period, holdout, (~bool_or(sold_in_holdout)).alias("went_dormant")
    )

    months_since_last_sale = sum(
        (_sum_past_demand(0, months) == 0).cast("int")
        for months in range(1, MONTHS_PER_HALF_YEAR)
    )
    lag_ranges = [(0, 3), (3, 6), (6, 12)]
    features = _assemble_features(
        [
            months_since_last_sale,
            *(_count_active_months(*lag_range) for lag_range in lag_ranges),
            *(log1p(_sum_past_demand(*lag_range)) for lag_range in lag_ranges),
        ]
    )
    is_active = _count_active_months(0, MONTHS_PER_HALF_YEAR) > 0
    cutoffs = get_training_cutoffs(holdout, MONTHS_PER_HALF_YEAR)
    label = (
        (_sum_future_demand(MONTHS_PER_HALF_YEAR) == 0).cast("double").alias("label")
    )
    train_df = (
        _explode_cutoffs(histories, cutoffs).filter(is_active).select(features, label)
    )
    test_df = (
        _explode_cutoffs(histories, [holdout]).filter(is_active).select("*", features)
    )
    num_examples, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        method = "overall_rate"
        predictions = test_df.withColumn(
            "risk", lit((num_positives + 1) / (num_examples + 2))
        )
    else:
        method = "logistic_regression"
        model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
            train_df
        )
        predictions = model.transform(test_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    recent_active_months = _count_active_months(0, MONTHS_PER_HALF_YEAR).alias(
        "recent_active_months"
    )
    return predictions.select(
        "item",
        recent_active_months,
        "went_dormant",
        "risk",
        lit(method).alias("method"),
    )


def dormancy_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score active items' risk of six months without sales, and write ROC AUC to ``scores``."""
    inputs = Inputs(spark, data_dir)
    risks = estimate_dormancy(inputs.monthly_demand(), inputs.period)
    labelled = risks.withColumn("label", col("went_dormant").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    scores = labelled.agg(
        count("*").alias("items"),
        count_if("went_dormant").alias("dormant_items"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.max("method").alias("method"),
    )
    publish_scores(scores, out_dir, "dormancy_risk")
    return risks.drop("method")


def get_training_cutoffs(holdout: int, horizon: int) -> list[int]:
    """Return the cutoff month indices whose next ``horizon`` months end before month ``holdout``.

    Cutoffs without a full lookback window would make the model treat unobserved months as zero
    demand, so they are used only if the period has no others.
    """
    last_cutoff = holdout - horizon
    return list(
        range(
            (
                _LOOKBACK_MONTHS
                if last_cutoff >= _LOOKBACK_MONTHS
                else min(last_cutoff, 1)
            ),
            last_cutoff + 1,
        )
    )


def _build_item_histories(
    monthly: DataFrame, period: Period, holdout: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each item's demand ``history`` before month ``holdout``, plus ``extra_aggs``."""
    history = sales.build_demand_series(period, max(holdout, 0)).alias("history")
    first_index = period.index_of(F.min("month")).alias("first_index")
    return materialize(
        sales.group_by_item(monthly).agg(history, first_index, *extra_aggs)
    )


def _explode_cutoffs(histories: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Return one row per item and cutoff after its first invoice line, with lag and lead demand.

    ``back_0`` is the last month before the cutoff and ``ahead_0`` the first month after it.
    Negative demand is clipped to zero.
    """
    offsets = {f"back_{i}": -1 - i for i in range(_LOOKBACK_MONTHS)}
    offsets |= {f"ahead_{i}": i for i in range(MONTHS_PER_HALF_YEAR)}
    demand_exprs = (
        f"greatest(get(history, cutoff + {offset}), 0) AS {name}"
        for name, offset in offsets.items()
    )
    exploded = histories.withColumn("cutoff", explode(lit(cutoffs)))
    return exploded.filter(col("first_index") < col("cutoff")).selectExpr(
        "*", *demand_exprs
    )


def _assemble_features(feature_cols: Iterable[Column]) -> Column:
    return array_to_vector(array(*feature_cols).cast("array<double>")).alias("features")


def _sum_past_demand(start_lag: int, end_lag: int) -> Column:
    """Sum demand over lags ``[start_lag, end_lag)``, where lag 0 is the month before the cutoff."""
    return expr(" + ".join(f"back_{i}" for i in range(start_lag, end_lag)))


def _count_active_months(start_lag: int, end_lag: int) -> Column:
    """Count the months with positive demand over lags ``[start_lag, end_lag)``."""
    return expr(" + ".join(f"int(back_{i} > 0)" for i in range(start_lag, end_lag)))


def _sum_future_demand(months: int) -> Column:
    return expr(" + ".join(f"ahead_{i}" for i in range(months)))
