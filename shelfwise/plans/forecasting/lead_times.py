"""Lead time forecasting for new purchase orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit

from shelfwise.functions.numbers import null_as_zero
from shelfwise.functions.text import normalize_container_size
from shelfwise.inputs import Inputs
from shelfwise.operators.frames import drop_null_rows
from shelfwise.operators.skew import salted_join
from shelfwise.plans.forecasting.scores import publish_scores
from shelfwise.session import materialize

# Shrinks each effect toward 0, as if this many additional average orders had been observed.
_PRIOR_ORDER_WEIGHT = 0.5


def forecast_lead_times(dated_orders: DataFrame, train_before: date) -> DataFrame:
    """Forecast lead times for orders since ``train_before`` whose supplier was seen in training.

    Lead time is modelled as the global mean plus a supplier effect and a shipping method effect.
    The effects are fitted alternately on each other's residuals and kept as DataFrames, so the
    number of suppliers is not limited by the memory of a single machine.
    """
    container = normalize_container_size(col("ship_via")).alias("container")
    labelled_orders = drop_null_rows(dated_orders, "lead_days").select(
        "uid", "supplier", container, "ordered_on", "lead_days"
    )
    train_df = materialize(
        labelled_orders.filter(col("ordered_on") < train_before)
        .groupBy("supplier", "container")
        .agg(count("*").alias("orders"), F.sum("lead_days").alias("days"))
    )
    baseline = lit(train_df.agg(F.sum("days") / F.sum("orders")).first()[0]).cast(
        "double"
    )

    def fit_effects(key: str, other_effects: DataFrame | None = None) -> DataFrame:
        df, expected_days = train_df, baseline
        if other_effects is not None:
            join_key, effect_col = other_effects.columns
            df = salted_join(df, other_effects, join_key)
            expected_days = baseline + null_as_zero(effect_col)
        residual = F.sum(col("days") - col("orders") * expected_days)
        effect = (residual / (F.sum("orders") + _PRIOR_ORDER_WEIGHT)).alias(
            f"{key}_days"
        )
        return df.groupBy(key).agg(effect)

    container_effects = materialize(
        fit_effects("container", other_effects=fit_effects("supplier"))
    )
    supplier_effects = fit_effects("supplier", other_effects=container_effects)
    test_df = labelled_orders.filter(col("ordered_on") >= train_before)
    with_container_effects = materialize(
        salted_join(test_df, container_effects, "container")
    )
    forecast = baseline + col("supplier_days") + null_as_zero("container_days")
    return salted_join(
        with_container_effects, supplier_effects, "supplier", "inner"
    ).select(
        "uid",
        "supplier",
        "lead_days",
        baseline.alias("baseline_days"),
        greatest(forecast, lit(0.0)).alias("forecast_days"),
    )


def lead_time_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Forecast recent orders' lead times, and write model and mean-baseline MAE to ``scores``."""
    dated_orders = Inputs(spark, data_dir).dated_orders()
    forecasts = materialize(forecast_lead_times(dated_orders, train_before))
    scores = forecasts.agg(
        count("*").alias("orders"),
        avg(F.abs(col("forecast_days") - col("lead_days"))).alias("model_mean_error"),
        avg(F.abs(col("baseline_days") - col("lead_days"))).alias(
            "baseline_mean_error"
        ),
    )
    publish_scores(scores, out_dir, "lead_time_forecast")
    return forecasts
