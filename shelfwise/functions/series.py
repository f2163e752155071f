"""Aggregate statistics for sparse monthly time series.

Missing months count as 0. The formulas account for them, so Spark need not densify the series.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, var_pop, when


def series_mean(value: Column, num_months: Column) -> Column:
    """Return the mean over ``num_months`` months."""
    return F.sum(value) / num_months


def series_variance(value: Column, num_months: Column) -> Column:
    """Return the population variance over ``num_months`` months; exactly 0 if constant."""
    density = count(value) / num_months
    observed_variance = when(F.min(value) < F.max(value), var_pop(value)).otherwise(0.0)
    return density * (observed_variance + (1 - density) * avg(value) ** 2)


def series_covariance(value: Column, index: Column, num_months: Column) -> Column:
    """Return the population covariance with time. The series starts at its minimum ``index``."""
    midpoint = F.min(index) + (num_months - 1) / 2
    mean_correction = (avg(index) - midpoint) * avg(value)
    return count(value) / num_months * (covar_pop(value, index) + mean_correction)
