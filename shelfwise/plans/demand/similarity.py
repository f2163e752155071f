"""Similarity search for items with correlated monthly demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sqrt, transform

from shelfwise.functions.metrics import active_months
from shelfwise.functions.series import series_mean, series_variance
from shelfwise.inputs import Inputs
from shelfwise.operators import sales
from shelfwise.operators.neighbours import find_nearest_neighbours
from shelfwise.operators.period import Period


def build_demand_vectors(
    monthly: DataFrame, period: Period, min_active_months: int = 12
) -> DataFrame:
    """Build a mean-centred unit ``vector`` of demand per regularly sold item, keyed by ``id``.

    The dot product of two such vectors is the Pearson correlation of the two items' demand.
    """
    quantity = col("quantity").cast("double")
    num_months = lit(period.months)
    vector = transform("demand", lambda qty: (qty - col("mean")) / col("length"))
    return (
        sales.group_by_item(monthly)
        .agg(
            sales.build_demand_series(period).alias("demand"),
            active_months(quantity).alias("active_months"),
            series_mean(quantity, num_months).alias("mean"),
            sqrt(series_variance(quantity, num_months) * num_months).alias("length"),
        )
        .filter((col("active_months") >= min_active_months) & (col("length") > 0))
        .select(col("item").alias("id"), vector.alias("vector"))
    )


def similar_demand_items(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Return the most correlated items for each regularly sold item, to support joint purchasing.

    Correlations are exact. The nearest-neighbour search is approximate, and tuned for a recall of
    at least 90%.
    """
    inputs = Inputs(spark, data_dir)
    vectors = build_demand_vectors(inputs.monthly_demand(), inputs.period)
    nearest_neighbours = find_nearest_neighbours(vectors, neighbours, recall=0.9)
    return nearest_neighbours.toDF("item", "place", "neighbour", "correlation")
