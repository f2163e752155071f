"""Invoice line audits that report counted, double-counted and excluded sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    last_day,
    least,
    length,
    lit,
    struct,
    to_date,
    when,
)

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.dates import month_bucket, month_text
from shelfwise.functions.numbers import (
    to_exact_decimal,
    exact_sum,
    finite_or_null,
    nan_as_null,
    null_as_zero,
)
from shelfwise.inputs import Inputs
from shelfwise.operators import catalogue, demand
from shelfwise.operators.frames import (
    cast_decimals_to_double,
    drop_null_rows,
    starts_with_any,
)
from shelfwise.operators.period import Period
from shelfwise.operators.skew import MAX_BROADCAST_KEYS, salted_join
from shelfwise.session import materialize, resolve_output_folder
from shelfwise.sources.tables import write_table

REASON_COUNTED = "counted"
REASON_UNKNOWN_ITEM = "unknown_item"


def compute_control_totals(lines: DataFrame, *per: str) -> DataFrame:
    """Compute control totals by ``source``, month and ``per`` to validate a copy of the lines."""
    month = month_bucket(col("invoice_ts")).alias("month")
    totals = lines.groupBy("source", month, *per).agg(
        count("*").alias("line_count"),
        count_if(col("item").isNull()).alias("null_items"),
        count_distinct("item").alias("item_count"),
        exact_sum(col("quantity")).cast("double").alias("quantity"),
        null_as_zero(F.sum(length("memo"))).alias("memo_chars"),
    )
    return totals.withColumn("month", month_text(col("month")))


def sales_item_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile monthly sales with the stock list, keeping unmatched sales and unsold items.

    Returns one row per listed item version and month; ``status`` shows which sides of the join
    contain it.
    """
    inputs = Inputs(spark, data_dir, rules)
    listed_items = catalogue.filter_listed_items(inputs.items(), rules)
    items = listed_items.select(
        "item", "item_name", nan_as_null(col("stock")).alias("stock")
    )
    return demand.reconcile_sales_items(
        inputs.monthly_demand(), items.distinct()
    ).select(
        "item", "item_name", "stock", "month", col("quantity").cast("double"), "status"
    )


def assign_item_reasons(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign each catalogue item an ``item_reason`` for including or excluding its sales."""
    item = col("item")
    is_active = col("is_active")
    has_excluded_prefix = starts_with_any(
        item, rules.unlisted_prefixes + rules.unplanned_prefixes
    )
    reason = (
        when(~item.startswith(rules.family_prefix), "other_family")
        .when(has_excluded_prefix, "excluded_prefix")
        .when(count_if(is_active) == 0, "inactive")
        .when(count_if(is_active & col("item_name").isNotNull()) == 0, "unnamed")
        .otherwise(REASON_COUNTED)
    )
    return items.groupBy("item").agg(reason.alias("item_reason"))


def with_line_reason(lines: DataFrame, period: Period) -> DataFrame:
    """Add a line-level exclusion ``reason`` from the checks that need no catalogue lookup."""
    reason = (
        when(col("item").isNull(), "no_item")
        .when(col("invoice_ts").isNull(), "no_date")
        .when(~period.contains(col("invoice_ts")), "outside_window")
    )
    return lines.withColumn("reason", reason)


def sales_line_disposition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify every invoice line as counted in the plan or excluded for a specific reason.

    Returns totals per source, month and reason, and writes the excluded lines to ``left_out``.
    """
    inputs = Inputs(spark, data_dir, rules)
    lines = with_line_reason(inputs.sales_by_source(), inputs.period)
    month = month_bucket(col("invoice_ts")).alias("month")
    item_totals = lines.groupBy("source", month, "item", "reason").agg(
        count("*").alias("line_count"),
        count_if(finite_or_null(col("quantity")).isNull()).alias("missing_quantities"),
        exact_sum(col("quantity")).alias("quantity"),
    )
    joined = item_totals.join(
        assign_item_reasons(inputs.items(), rules), "item", "left"
    )
    classified = materialize(joined.fillna({"item_reason": REASON_UNKNOWN_ITEM}))
    write_table(
        left_out_lines(lines, classified),
        f"{resolve_output_folder(spark, out_dir)}/left_out",
    )

    reason = coalesce("reason", "item_reason").alias("reason")
    sums = (
        F.sum(name).alias(name)
        for name in ("line_count", "missing_quantities", "quantity")
    )
    totals = classified.groupBy(
        "source", month_text(col("month")).alias("month"), reason
    ).agg(*sums)
    return cast_decimals_to_double(totals)


def left_out_lines(
    lines: DataFrame, judged: DataFrame, max_broadcast_items: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the lines excluded by a line-level ``reason`` or because their item is excluded.

    ``judged`` holds the ``line_count`` and ``item_reason`` per item and reason. A small set of
    excluded items is broadcast to avoid shuffling the lines; otherwise only the lines without a
    line-level reason are shuffled.
    """
    no_line_reason = col("reason").isNull()
    excluded_totals = judged.filter(
        no_line_reason & (col("item_reason") != REASON_COUNTED)
    )
    excluded_items = excluded_totals.select("item", "item_reason").distinct()
    if excluded_items.count() <= max_broadcast_items:
        joined = lines.join(broadcast(excluded_items), "item", "left")
    else:
        key_counts = (
            judged.filter(no_line_reason)
            .groupBy("item")
            .agg(F.sum("line_count").alias("count"))
        )
        joined = salted_join(
            lines.filter(no_line_reason),
            excluded_items,
            "item",
            "inner",
            sizes=key_counts,
        )
        joined = joined.unionByName(
            lines.filter(~no_line_reason), allowMissingColumns=True
        )
    classified = joined.withColumn("reason", coalesce("reason", "item_reason"))
    return drop_null_rows(classified, "reason").select(*lines.columns)


def find_double_counted_sales(lines: DataFrame) -> DataFrame:
    """Total the lines found in both the ``history`` and ``recent`` sources, per item and month.

    A line that occurs h times in one and r times in the other has min(h, r) duplicates. Only days
    present in both sources are compared line by line, and only their months are aggregated.
    """
    lines = drop_null_rows(lines, "item", "invoice_ts")
    day = to_date("invoice_ts")
    month = month_bucket(col("invoice_ts"))
    source_counts = lines.groupBy(day.alias("day")).agg(
        count_distinct("source").alias("sources")
    )
    overlap_days = sorted(
        row.day for row in source_counts.filter(col("sources") > 1).collect()
    )
    if overlap_days:
        # Unlike the isin conditions below, range predicates can be pushed down to skip files.
        lower_bound = lit(overlap_days[0].replace(day=1))
        upper_bound = add_months(lit(overlap_days[-1].replace(day=1)), 1)
        lines = lines.filter(col("invoice_ts") >= lower_bound.cast("timestamp_ntz"))
        lines = lines.filter(col("invoice_ts") < upper_bound.cast("timestamp_ntz"))

    is_recent = col("source") == "recent"
    quantity = finite_or_null(col("quantity")).alias("quantity")
    # Lines outside the overlap days get a null key, so they are pre-aggregated before the shuffle.
    line_key = struct("invoice_no", quantity, "invoice_ts", "customer_no", "memo")
    distinct_lines = (
        lines.filter(
            month.isin(
                sorted({overlap_day.replace(day=1) for overlap_day in overlap_days})
            )
        )
        .groupBy(
            "item",
            month.alias("month"),
            when(day.isin(overlap_days), line_key).alias("line"),
        )
        .agg(
            exact_sum(col("quantity")).alias("stacked"),
            least(count_if(is_recent), count_if(~is_recent)).alias("pairs"),
        )
    )
    duplicate_count = when(col("line").isNotNull(), col("pairs"))
    return (
        distinct_lines.groupBy("item", "month")
        .agg(
            F.sum(duplicate_count).alias("doubled_lines"),
            F.sum(to_exact_decimal(col("line.quantity")) * duplicate_count).alias(
                "doubled_qty"
            ),
            F.sum("stacked").alias("stacked_qty"),
        )
        .filter(col("doubled_lines") > 0)
        .withColumn("corrected_qty", col("stacked_qty") - col("doubled_qty"))
    )


def sales_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the demand that is double-counted where the historical and recent exports overlap.

    Per item and month, ``stacked_qty`` is the quantity used by the plan, ``doubled_qty`` is the
    duplicated part, and ``corrected_qty`` is the difference.
    """
    return cast_decimals_to_double(
        find_double_counted_sales(Inputs(spark, data_dir).sales_by_source())
    )


def measure_posting_delays(lines: DataFrame) -> DataFrame:
    """Total all posted lines, and those posted after month end, per invoice month."""
    days_late = datediff("posted_at", last_day("invoice_ts"))
    return (
        drop_null_rows(lines, "item", "invoice_ts", "posted_at")
        .groupBy(month_bucket(col("invoice_ts")).alias("month"))
        .agg(
            count("*").alias("line_count"),
            exact_sum(col("quantity")).alias("quantity"),
            count_if(days_late > 0).alias("late_lines"),
            exact_sum(when(days_late > 0, col("quantity"))).alias("late_qty"),
            greatest(F.max(days_late), lit(0)).alias("days_until_complete"),
        )
    )


def posting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving demand that a plan run at each month end would have missed."""
    lines = Inputs(spark, data_dir).table("invoice_recent")
    return cast_decimals_to_double(measure_posting_delays(lines))
