"""Incrementally maintained tables of sales history and monthly totals."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, lit, to_date, trunc, xxhash64

from shelfwise.functions.dates import month_bucket
from shelfwise.functions.numbers import exact_sum
from shelfwise.inputs import Inputs
from shelfwise.operators import sales
from shelfwise.operators.frames import merge_partial_aggregates, drop_null_rows
from shelfwise.operators.skew import SemiJoinFilter
from shelfwise.session import cached, resolve_output_folder
from shelfwise.sources import files, schemas
from shelfwise.sources.keyed_table import KeyedTable
from shelfwise.sources.tables import quarantine, replace_partitions

_SALES_HISTORY_SCHEMA = f"{schemas.INVOICE_RECENT_SCHEMA}, source string, month date"
_MONTHLY_PARTIALS_SCHEMA = """
    batch string, item string, month date, quantity decimal(28,6), line_count bigint,
    last_posted_at timestamp_ntz
"""


class SalesHistory:
    """Invoice lines in a plain Parquet table partitioned by ``month``.

    A merge overwrites only the partitions present in the export. Their new content is staged under
    ``_journal`` first, so a merge interrupted during the overwrite is completed by the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = f"{path}/_journal"

    def read(self) -> DataFrame:
        """Return the stored invoice lines, each tagged with its ``source``."""
        return self._spark.read.schema(_SALES_HISTORY_SCHEMA).parquet(self._path)

    def load(self, history: DataFrame) -> None:
        """Initialise the table from the dated lines of ``history``, unless already loaded."""
        if not files.exists(self._spark, f"{self._path}/_LOADED"):
            self._write_months(_to_history_schema(with_posted_at(history), "history"))
            files.touch(self._spark, f"{self._path}/_LOADED")

    def replace_days(self, export: DataFrame) -> None:
        """Overwrite each invoice date present in ``export`` with the export's lines for that date."""
        self._finish_saved_merges()
        invoice_date = to_date("invoice_ts")
        export_dates = [
            row[0] for row in export.select(invoice_date).dropna().distinct().collect()
        ]
        months = sorted({export_date.replace(day=1) for export_date in export_dates})
        unchanged_lines = self.read().filter(
            col("month").isin(months) & ~invoice_date.isin(export_dates)
        )
        entry_path = f"{self._journal}/{uuid4().hex}"
        unchanged_lines.unionByName(_to_history_schema(export, "recent")).write.parquet(
            entry_path
        )
        files.touch(self._spark, f"{entry_path}.saved")
        self._finish_saved_merges()

    def _finish_saved_merges(self) -> None:
        names = set(files.list_names(self._spark, self._journal))
        for name in names:
            if f"{name}.saved" in names and f"{name}.done" not in names:
                entry_path = f"{self._journal}/{name}"
                self._write_months(
                    self._spark.read.schema(_SALES_HISTORY_SCHEMA).parquet(entry_path)
                )
                files.touch(self._spark, f"{entry_path}.done")

    def _write_months(self, lines: DataFrame) -> None:
        # Rebalance to avoid small files while still splitting skewed months across tasks.
        replace_partitions(lines.hint("rebalance", "month"), self._path, "month")


def sales_history_rollover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the recent export into the stored history without double-counting overlapping days.

    Returns line counts and quantity per item and month. Undated lines go to ``quarantine``.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    undated = inputs.sales_by_source().filter(col("invoice_ts").isNull())
    quarantine(undated, out_dir, "undated_sales")
    history = SalesHistory(spark, f"{out_dir}/sales_history")
    history.load(inputs.table("invoice_history"))
    history.replace_days(inputs.table("invoice_recent"))
    return (
        history.read()
        .groupBy("item", "month")
        .agg(
            count_if(col("source") == "history").alias("history_lines"),
            count_if(col("source") == "recent").alias("recent_lines"),
            exact_sum(col("quantity")).cast("double").alias("quantity"),
        )
    )


class MonthlyTotals:
    """Net sales per item and invoice month, stored as partial aggregates per batch."""

    def __init__(self, spark: SparkSession, out_dir: str):
        keys = ["batch", "item", "month"]
        self._parts = KeyedTable(
            spark, f"{out_dir}/monthly_parts", _MONTHLY_PARTIALS_SCHEMA, keys
        )

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Add a batch of lines to the totals by invoice month, however late they were posted.

        A replayed batch is skipped if unchanged; otherwise it replaces its previous aggregates.
        """
        last_posted = F.max("posted_at").alias("last_posted_at")
        monthly = sales.monthly_sales(with_posted_at(lines), last_posted)
        with cached(monthly.withColumn("batch", lit(batch_id))) as partials:
            checksum = partials.agg(bit_xor(xxhash64("*"))).first()[0]
            batch_key_df = lines.sparkSession.range(1).select(
                lit(batch_id).alias("batch")
            )
            self._parts.upsert(
                f"{batch_id}_{checksum}",
                partials,
                self._parts.lookup(SemiJoinFilter(batch_key_df)),
            )

    def read(self) -> DataFrame:
        """Return the totals across all batches."""
        sum_columns = ["quantity", "line_count"]
        return merge_partial_aggregates(
            self._parts.read(),
            ["item", "month"],
            sum_columns,
            maxima=["last_posted_at"],
        )


def split_into_quarterly_batches(lines: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Split lines into batches by posting quarter, oldest first and unposted lines last."""
    quarter = trunc("posted_at", "quarter")
    quarter_starts = [row[0] for row in lines.select(quarter).distinct().collect()]
    for start in sorted(quarter_starts, key=lambda start: (start is None, start)):
        yield f"posted_{start or 'never'}", lines.filter(quarter.eqNullSafe(lit(start)))


def with_posted_at(lines: DataFrame) -> DataFrame:
    """Add a null ``posted_at`` column if it is missing."""
    if "posted_at" in lines.columns:
        return lines
    return lines.withColumn("posted_at", lit(None).cast("timestamp_ntz"))


def _to_history_schema(lines: DataFrame, source: str) -> DataFrame:
    dated = drop_null_rows(lines, "invoice_ts")
    return dated.withColumns(
        {"source": lit(source), "month": month_bucket(col("invoice_ts"))}
    )
