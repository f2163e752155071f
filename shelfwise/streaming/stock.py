"""Stock positions and stockout periods, computed from the stream of raw item responses."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from shelfwise.functions.dates import minute_index
from shelfwise.inputs import Inputs
from shelfwise.operators.catalogue import STOCK_COUNT_COLUMNS
from shelfwise.operators.frames import latest_by, drop_null_rows
from shelfwise.operators.ordered import collapse_value_runs
from shelfwise.operators.skew import SemiJoinFilter
from shelfwise.session import cached
from shelfwise.sources import pages
from shelfwise.sources.tables import quarantine
from shelfwise.state import Feed
from shelfwise.streaming.job import StreamJob

_FETCH_KEY = ["uid", "fetched_at"]
_FETCHES_SCHEMA = "uid string, fetched_at timestamp_ntz"
_FETCH_DAY_EXPR = "unix_date(date(fetched_at))"
_POSITIONS_SCHEMA = f"""
    uid string, item string, is_active boolean, stock double, committed double, on_order double,
    available double, {pages.RECORD_ORDER_SCHEMA}, readings bigint
"""
_READINGS_SCHEMA = f"uid string, item string, stock double, {pages.RECORD_ORDER_SCHEMA}"
_STOCKOUT_PERIODS_SCHEMA = """
    uid string, out_at timestamp_ntz, back_at timestamp_ntz, item string, readings bigint,
    lowest_stock double
"""

_deduplicate_by_fetch = partial(
    latest_by, keys=_FETCH_KEY, order_by=pages.RECORD_ORDER_COLUMNS
)
_deduplicate_by_uid = partial(
    latest_by, keys=["uid"], order_by=pages.RECORD_ORDER_COLUMNS, sums=["readings"]
)


class _ItemPageJob(StreamJob):
    """Base job that parses each micro-batch of item pages once and quarantines unreadable pages."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(pages.parse_item_pages(batch_df)) as parsed_df:
            quarantine(
                pages.filter_unreadable_pages(parsed_df),
                self.out_dir,
                "item_pages",
                batch_id,
            )
            self.apply_records(
                drop_null_rows(pages.item_records(parsed_df), "uid"), batch_id
            )

    @abstractmethod
    def apply_records(self, records_df: DataFrame, batch_id: int) -> None:
        """Update the state tables with the records from one micro-batch."""


class CurrentStock(_ItemPageJob):
    """Maintains each uid's latest stock position and its count of distinct fetch timestamps."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.positions = self._table(
            "current_stock", _POSITIONS_SCHEMA, ["uid"], _deduplicate_by_uid
        )
        self.fetches = self._table(
            "fetches", _FETCHES_SCHEMA, _FETCH_KEY, slot=_FETCH_DAY_EXPR
        )

    def apply_records(self, records_df: DataFrame, batch_id: int) -> None:
        stock_df = records_df.select(
            "uid",
            "item",
            "is_active",
            *STOCK_COUNT_COLUMNS,
            *pages.RECORD_ORDER_COLUMNS,
        )
        fetches_df = records_df.select(*_FETCH_KEY)
        seen_df = self.fetches.lookup(SemiJoinFilter(fetches_df)).withColumn(
            "readings", lit(0)
        )
        updates_df = (
            _deduplicate_by_fetch(stock_df)
            .join(seen_df, _FETCH_KEY, "left")
            .fillna({"readings": 1})
        )
        # Upsert fetches last, so a batch retried after failing between the writes sees them as new.
        self.positions.upsert(batch_id, updates_df)
        self.fetches.upsert(batch_id, fetches_df.distinct())

    def result(self) -> DataFrame:
        is_oversold = (
            (col("committed") > col("stock")).eqNullSafe(True).alias("oversold")
        )
        return self.positions.read().select(
            "uid",
            "item",
            "is_active",
            *STOCK_COUNT_COLUMNS,
            "fetched_at",
            is_oversold,
            "readings",
        )


class StockoutPeriods(_ItemPageJob):
    """Maintains the periods during which each uid was out of stock.

    A late reading may split, extend or start a period, so all readings are stored and the periods
    are recomputed for the uids in each micro-batch.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.readings = self._table(
            "stock_readings", _READINGS_SCHEMA, _FETCH_KEY, _deduplicate_by_fetch
        )
        self.spells = self._table(
            "stockout_spells", _STOCKOUT_PERIODS_SCHEMA, ["uid", "out_at"]
        )

    def apply_records(self, records_df: DataFrame, batch_id: int) -> None:
        valid_df = drop_null_rows(records_df, "stock")
        new_readings_df = valid_df.select(
            "uid", "item", "stock", *pages.RECORD_ORDER_COLUMNS
        )
        self.readings.upsert(batch_id, new_readings_df)
        uid_filter = SemiJoinFilter(new_readings_df.select("uid"))
        with cached(self.readings.lookup(uid_filter)) as readings_df:
            self.spells.upsert(
                batch_id,
                find_stockout_periods(readings_df),
                self.spells.lookup(uid_filter),
            )

    def result(self) -> DataFrame:
        return self.spells.read()


def find_stockout_periods(readings_df: DataFrame) -> DataFrame:
    """Collapse consecutive out-of-stock readings. Expects one row per ``(uid, fetched_at)``."""
    aggregations = [
        min_by("item", "fetched_at").alias("item"),
        count("*").alias("readings"),
        F.min("stock").alias("lowest_stock"),
    ]
    flagged_df = readings_df.withColumn("is_out", col("stock") <= 0)
    minute_bucket = minute_index(col("fetched_at"))
    return (
        collapse_value_runs(
            flagged_df, ["uid"], "fetched_at", "is_out", minute_bucket, aggregations
        )
        .filter("is_out")
        .withColumnsRenamed({"run_start": "out_at", "next_start": "back_at"})
        .select("uid", "out_at", "back_at", "item", "readings", "lowest_stock")
    )


def stream_current_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each item's latest stock position from the stream of item responses."""
    feed = Feed(Inputs(spark, data_dir), "item_pages", out_dir)
    return CurrentStock(spark, feed.state_dir).catch_up(feed.stream())


def stream_stockout_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each item's stockout periods from the stream of item responses."""
    feed = Feed(Inputs(spark, data_dir), "item_pages", out_dir)
    return StockoutPeriods(spark, feed.state_dir).catch_up(feed.stream())
