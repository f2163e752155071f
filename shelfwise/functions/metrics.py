"""Per-item replenishment metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, count_if, try_divide

from shelfwise.config import DEFAULT_RULES
from shelfwise.functions.numbers import null_as_zero, truncate_int


def total_sales(monthly_quantity: Column) -> Column:
    """Sum monthly quantities, including negative ones, and truncate to whole units."""
    return truncate_int(null_as_zero(F.sum(monthly_quantity)))


def active_months(monthly_quantity: Column) -> Column:
    """Count the months with positive net sales."""
    return count_if(monthly_quantity > 0)


def avg_per_month(total: Column, months: Column) -> Column:
    """Return average units per active month, rounded half-even; 0 if no month is active."""
    return _rounded_ratio(total, months).cast("long")


def months_supply(stock: Column, average: Column) -> Column:
    """Return the months of supply in stock, rounded half-even; 0 if there is no demand."""
    return _rounded_ratio(stock, average)


def reorder_qty(average: Column, months: int = DEFAULT_RULES.cover_months) -> Column:
    """Return demand over the coverage period, without subtracting stock, orders or quotes."""
    return average * months


def _rounded_ratio(dividend: Column, divisor: Column) -> Column:
    return bround(null_as_zero(try_divide(dividend, divisor)))
