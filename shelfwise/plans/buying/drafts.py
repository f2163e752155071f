"""Draft purchase orders that group proposed purchases by each item's most recent supplier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, unix_date

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.numbers import null_as_zero
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, orders
from shelfwise.operators.frames import drop_null_rows, sort_rows
from shelfwise.operators.ordered import assign_range_blocks, running_sum
from shelfwise.operators.skew import salted_join
from shelfwise.plans.buying.proposals import net_reorder_proposal
from shelfwise.session import resolve_output_folder
from shelfwise.sources.tables import store


def find_latest_suppliers(dated_orders: DataFrame) -> DataFrame:
    """Return the ``supplier`` and ``last_po_number`` of the latest order for each item.

    Undated orders are treated as the oldest, and ties are broken by the smallest uid.
    """
    lines = orders.explode_supply_lines(drop_null_rows(dated_orders, "supplier"))
    sort_key = struct(col("ordered_on").isNull(), -unix_date("ordered_on"), "uid")
    order_fields = struct("supplier", col("po_number").alias("last_po_number"))
    return (
        lines.groupBy("item")
        .agg(min_by(order_fields, sort_key).alias("last"))
        .select("item", "last.*")
    )


def number_draft_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, each item's position in its supplier's draft, and that draft's totals.

    Items with a null supplier form one draft. The data may be heavily skewed towards one supplier,
    so lines are numbered in range blocks.
    """
    # Wrap the supplier in a struct to make the join key null-safe.
    blocks = assign_range_blocks(
        lines.withColumn("draft", struct("supplier")), ["draft", "item"]
    )
    totals = blocks.groupBy("draft").agg(
        count("*").alias("draft_lines"),
        null_as_zero(F.sum("line_weight")).alias("draft_weight"),
    )
    numbered_lines = running_sum(
        blocks, ["draft"], "item", col("block"), line_no=lit(1)
    )
    key_counts = totals.select("draft", col("draft_lines").alias("count"))
    return salted_join(numbered_lines, totals, "draft", "inner", sizes=key_counts).drop(
        "draft"
    )


def supplier_order_drafts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one draft order per supplier from the proposed purchases, with its shipping weight.

    Rejected items are excluded, and lines of unknown weight add nothing to the draft's weight.
    Overwrites ``draft_lines`` with the lines and ``drafts`` with one row per supplier.
    """
    inputs = Inputs(spark, data_dir, rules)
    out_dir = resolve_output_folder(spark, out_dir)
    proposals = net_reorder_proposal(spark, data_dir, rules).select("item", "buy_qty")
    if inputs.has("reject_list"):
        proposals = catalogue.exclude_rejects(proposals, inputs.table("reject_list"))
    line_weight = col("buy_qty") * catalogue.unit_weight(
        col("weight_text"), col("bale_qty")
    )
    lines = (
        proposals.join(inputs.current_items("weight_text", "bale_qty"), "item")
        .join(find_latest_suppliers(inputs.dated_orders()), "item", "left")
        .select(
            "item",
            "supplier",
            "last_po_number",
            "buy_qty",
            line_weight.alias("line_weight"),
        )
    )
    numbered_lines = number_draft_lines(lines).select(
        "item",
        "supplier",
        col("line_no").cast("int"),
        *lines.columns[2:],
        "draft_lines",
        "draft_weight",
    )
    stored_lines = store(
        sort_rows(numbered_lines, ["supplier", "line_no"]), f"{out_dir}/draft_lines"
    )
    headers = stored_lines.filter(col("line_no") == 1).select(
        "supplier", "draft_lines", "draft_weight"
    )
    store(headers, f"{out_dir}/drafts")
    return stored_lines
