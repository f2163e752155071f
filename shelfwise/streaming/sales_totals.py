"""Streaming sales totals per month and per four-week sliding window.

Aggregates are kept in Spark's state store, and each micro-batch emits only the updated totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import StreamingQuery

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.numbers import exact_sum
from shelfwise.inputs import Inputs
from shelfwise.operators import sales
from shelfwise.operators.frames import drop_null_rows
from shelfwise.sources.tables import quarantine
from shelfwise.state import Feed
from shelfwise.streaming.job import StreamJob

_MONTHLY_TOTALS_SCHEMA = """
    item string, month date, quantity double, line_count bigint, last_invoice_ts timestamp_ntz
"""
_WINDOW_TOTALS_SCHEMA = """
    item string, window_start date, window_end date, quantity double, line_count bigint
"""


class MonthlySales(StreamJob):
    """Maintains net sales per item and invoice month, quarantining lines with no item or date."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.totals = self._table(
            "monthly_sales", _MONTHLY_TOTALS_SCHEMA, ["item", "month"]
        )

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        totals_df = sales.monthly_sales(
            stream_df, F.max("invoice_ts").alias("last_invoice_ts")
        )
        invalid_df = stream_df.filter(col("item").isNull() | col("invoice_ts").isNull())
        quarantine_query = self._start_query(
            "quarantine", invalid_df, self._set_aside, every
        )
        return [*super().start(totals_df, every), quarantine_query]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _set_aside(self, invalid_df: DataFrame, batch_id: int) -> None:
        quarantine(invalid_df, self.out_dir, "sales_lines", batch_id)


class SlidingDemand(StreamJob):
    """Maintains net sales per item over 28-day sliding windows that start each Monday."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.totals = self._table(
            "sliding_demand", _WINDOW_TOTALS_SCHEMA, ["item", "window_start"]
        )

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        return super().start(compute_four_week_totals(stream_df), every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.totals.read()


def compute_four_week_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate sales per item over 28-day windows sliding weekly, for batch or streaming input."""
    # Windows are aligned to 1970-01-01, a Thursday; the four-day offset starts them on Mondays.
    window = F.window("invoice_ts", "28 days", "7 days", "4 days")
    return (
        drop_null_rows(lines_df, "item", "invoice_ts")
        .groupBy("item", window)
        .agg(
            exact_sum(col("quantity")).alias("quantity"), count("*").alias("line_count")
        )
        .select(
            "item",
            to_date("window.start").alias("window_start"),
            to_date("window.end").alias("window_end"),
            "quantity",
            "line_count",
        )
    )


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the stream of recent invoice lines into net sales per item and month."""
    feed = Feed(Inputs(spark, data_dir, rules), "invoice_recent", out_dir)
    return MonthlySales(spark, feed.state_dir).catch_up(feed.stream())


def stream_sliding_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the stream of recent invoice lines into four-week item demand, sliding weekly."""
    feed = Feed(Inputs(spark, data_dir, rules), "invoice_recent", out_dir)
    return SlidingDemand(spark, feed.state_dir).catch_up(feed.stream())
