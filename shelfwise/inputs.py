"""Access to a run's input tables and the derived views shared across jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.operators import catalogue, orders, quotes, sales
from shelfwise.operators.frames import filter_by_prefix, union_with_source
from shelfwise.operators.period import Period
from shelfwise.sources import files, folders
from shelfwise.sources.intake import RawInputDecoder
from shelfwise.sources.tables import find_first_existing_path


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in an input directory.

    Attributes:
        rules: Settings for parsing raw responses and workbooks.
        out_dir: Where unreadable input may be quarantined. If unset, it always fails the job.
    """

    spark: SparkSession
    folder: str
    rules: Rules = DEFAULT_RULES
    out_dir: str | None = None

    def location(self, name: str) -> str:
        """Resolve the path of a table."""
        return find_first_existing_path(
            self.spark, folders.candidates(self.folder, name)
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the input directory."""
        return any(
            files.exists(self.spark, path)
            for path in folders.candidates(self.folder, name)
        )

    def table(self, name: str, include_files: Sequence[str] | None = None) -> DataFrame:
        """Read a table with its declared schema; ``include_files`` limits the raw files read."""
        return folders.read_input(
            self.spark, self.location(name), name, self.intake, include_files
        )

    @cached_property
    def intake(self) -> RawInputDecoder:
        """The raw input decoder, which also counts quarantined input."""
        return RawInputDecoder(self.rules, self.out_dir)

    @cached_property
    def period(self) -> Period:
        """The planning period."""
        return Period.from_table(self.table("report_window"))

    def sales(self) -> DataFrame:
        """Return the union of historical and recent invoice lines, with no date filter."""
        return sales.union_sales(
            self.table("invoice_history"), self.table("invoice_recent")
        )

    def sales_by_source(self) -> DataFrame:
        """Return all invoice lines with a ``source`` column: ``history`` or ``recent``."""
        history_df = self.table("invoice_history")
        recent_df = self.table("invoice_recent")
        return union_with_source("source", history=history_df, recent=recent_df)

    def period_sales(self) -> DataFrame:
        """Return the invoice lines within the planning period."""
        return sales.filter_by_period(self.sales(), self.period)

    def monthly_demand(self) -> DataFrame:
        """Return net sales per item and month within the planning period."""
        return sales.monthly_sales(self.period_sales())

    def family_demand(self, rules: Rules) -> DataFrame:
        """Return ``monthly_demand`` filtered to the product family."""
        return filter_by_prefix(self.monthly_demand(), "item", rules.family_prefix)

    def items(self) -> DataFrame:
        """Return all catalogue records, flattened."""
        return catalogue.flatten_items(self.table("item_records"))

    def current_items(self, *columns: str) -> DataFrame:
        """Return ``item`` and ``columns`` from the latest record for each item number."""
        return catalogue.current_items(self.items(), *columns)

    def dated_orders(self) -> DataFrame:
        """Return all purchase orders with their free-text dates parsed."""
        return orders.with_order_dates(self.table("purchase_orders"))

    def selected_orders(self) -> DataFrame:
        """Return the purchase orders that the buyer selected for the plan."""
        return orders.select_orders(
            self.table("purchase_orders"), self.table("selected_orders")
        )

    def quote_lines(self, rules: Rules) -> DataFrame:
        """Return the line items from all quote reports."""
        return quotes.quote_lines(self.table("quote_report"), rules.quote_preamble_rows)
