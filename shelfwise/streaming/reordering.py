"""Reorder metrics and demand surge alerts, updated from the stream of invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions import metrics
from shelfwise.functions.dates import minute_index, month_bucket
from shelfwise.functions.numbers import EXACT_DECIMAL_TYPE, exact_sum, finite_or_null
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, demand, sales
from shelfwise.operators.frames import (
    merge_partial_aggregates,
    filter_by_prefix,
    drop_null_rows,
)
from shelfwise.operators.ordered import running_sum
from shelfwise.operators.period import Period
from shelfwise.operators.skew import SemiJoinFilter, salted_join
from shelfwise.session import cached, materialize
from shelfwise.state import Feed
from shelfwise.streaming.job import StreamJob

_MONTHLY_SALES_SCHEMA = f"item string, month date, quantity {EXACT_DECIMAL_TYPE}"
_SALES_BY_TIMESTAMP_SCHEMA = f"""
    item string, month date, invoice_ts timestamp_ntz, reorder_qty bigint, quantity {EXACT_DECIMAL_TYPE}
"""
_ALERTS_SCHEMA = "item string, month date, reorder_qty bigint, sold_qty double, crossed_at timestamp_ntz"


class ReorderMetrics(StreamJob):
    """Maintains the reorder plan, recomputing only the items sold in each micro-batch.

    Monthly totals are also stored, because a late return can make an active month inactive again.
    """

    def __init__(
        self,
        spark: SparkSession,
        period: Period,
        out_dir: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, out_dir)
        self.period, self.rules = period, rules
        self.monthly = self._table(
            "monthly_demand", _MONTHLY_SALES_SCHEMA, ["item", "month"], _sum_quantities
        )
        self.plan = self._table(
            "plan", demand.METRICS_SCHEMA, ["item", "item_name", "stock"]
        )

    def load(self, history_df: DataFrame, items_df: DataFrame) -> None:
        """Initialize the plan from invoice history and the catalogue, unless already loaded."""
        self.monthly.upsert("load", self._monthly_demand(history_df))
        plan_df = catalogue.select_plan_rows(items_df, self.rules)
        self.plan.upsert(
            "load", demand.reorder_metrics(self.monthly.read(), plan_df, self.rules)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._monthly_demand(batch_df)) as sales_df:
            self.monthly.upsert(batch_id, sales_df)
            item_filter = SemiJoinFilter(sales_df.select("item"))
            plan_df = self.plan.lookup(item_filter).drop(*demand.METRIC_COLUMNS)
            updated_df = demand.reorder_metrics(
                self.monthly.lookup(item_filter), plan_df, self.rules
            )
            self.plan.upsert(batch_id, updated_df)

    def result(self) -> DataFrame:
        return self.plan.read()

    def _monthly_demand(self, lines_df: DataFrame) -> DataFrame:
        family_df = filter_by_prefix(lines_df, "item", self.rules.family_prefix)
        return sales.monthly_sales(sales.filter_by_period(family_df, self.period)).drop(
            "line_count"
        )


class DemandSurges(StreamJob):
    """Emits an alert for each item and month whose sales exceed the item's full reorder quantity.

    Sales are stored per timestamp, because a late line can make the threshold crossing earlier.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, out_dir)
        self.rules = rules
        self.watched = self._table(
            "watched_items", "item string, reorder_qty bigint", ["item"]
        )
        keys = ["item", "month", "invoice_ts"]
        self.instants = self._table(
            "sales_by_instant",
            _SALES_BY_TIMESTAMP_SCHEMA,
            keys,
            _sum_quantities,
            slot="unix_date(month)",
        )
        self.alerts = self._table("alerts", _ALERTS_SCHEMA, ["item", "month"])

    def load(self, history_df: DataFrame) -> None:
        """Initialize the reorder quantities from invoice history, unless already loaded."""
        monthly_avg = metrics.avg_per_month(col("total_sales"), col("active_months"))
        thresholds_df = demand.aggregate_sales_totals(
            sales.monthly_sales(history_df)
        ).select(
            "item",
            metrics.reorder_qty(monthly_avg, self.rules.cover_months).alias(
                "reorder_qty"
            ),
        )
        self.watched.upsert("load", thresholds_df.filter(col("reorder_qty") > 0))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = materialize(
            drop_null_rows(batch_df, "item", "invoice_ts")
            .filter(finite_or_null(col("quantity")) > 0)
            .groupBy(
                "item", month_bucket(col("invoice_ts")).alias("month"), "invoice_ts"
            )
            .agg(exact_sum(col("quantity")).alias("quantity"))
        )
        # Look up existing sales before the upsert to avoid reading this batch back.
        if prior_batch_count := self.instants.batch_count():
            affected_df = self.instants.lookup(
                SemiJoinFilter(sales_df.select("item", "month"))
            )
        else:
            affected_df = self.instants.read()
        with cached(
            salted_join(sales_df, self.watched.read(), "item", "inner")
        ) as new_sales_df:
            self.instants.upsert(batch_id, new_sales_df)
            # A replayed batch that was committed before a restart is already in the existing sales.
            if self.instants.batch_count() > prior_batch_count:
                affected_df = affected_df.unionByName(new_sales_df)
            self.alerts.upsert(batch_id, find_surges(affected_df))

    def result(self) -> DataFrame:
        return self.alerts.read()


def find_surges(sales_df: DataFrame) -> DataFrame:
    """Return the item-months whose cumulative sales exceed ``reorder_qty``, with the crossing time.

    A timestamp may have several rows. Quantities are non-negative, so tie order doesn't matter.
    """
    minute_bucket = minute_index(col("invoice_ts"))
    keys = ["item", "month"]
    cumulative_df = running_sum(
        sales_df, keys, "invoice_ts", minute_bucket, so_far=col("quantity")
    )
    exceeded_ts = when(col("so_far") > col("reorder_qty"), col("invoice_ts"))
    monthly_df = cumulative_df.groupBy(*keys, "reorder_qty").agg(
        F.max("so_far").alias("sold_qty"), F.min(exceeded_ts).alias("crossed_at")
    )
    return drop_null_rows(monthly_df, "crossed_at")


def stream_reorder_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load invoice history, then update months of supply and reorder quantities from the stream."""
    inputs = Inputs(spark, data_dir, rules)
    static_tables = ("invoice_history", "item_records")
    feed = Feed(inputs, "invoice_recent", out_dir, static_tables, inputs.period)
    job = ReorderMetrics(spark, inputs.period, feed.state_dir, rules)
    job.load(inputs.table("invoice_history"), inputs.items())
    return job.catch_up(feed.stream())


def stream_demand_surges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Emit an alert when an item's sales in one month exceed its full reorder quantity."""
    inputs = Inputs(spark, data_dir, rules)
    feed = Feed(inputs, "invoice_recent", out_dir, at_rest=["invoice_history"])
    job = DemandSurges(spark, feed.state_dir, rules)
    job.load(inputs.table("invoice_history"))
    return job.catch_up(feed.stream())


def _sum_quantities(parts: DataFrame) -> DataFrame:
    return merge_partial_aggregates(
        parts, parts.drop("quantity").columns, sums=["quantity"]
    )
