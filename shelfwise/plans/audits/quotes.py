"""Reconcile the quote reports against their printed subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from shelfwise.config import DEFAULT_RULES, Rules
from shelfwise.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    null_as_zero,
    extract_decimal_string,
)
from shelfwise.inputs import Inputs
from shelfwise.operators import quotes
from shelfwise.operators.frames import cast_decimals_to_double, drop_null_rows
from shelfwise.operators.ordered import forward_fill

_SUBTOTAL_MARKER = "Total:"


def reconcile_subtotals(report_df: DataFrame) -> DataFrame:
    """Compare the sum of each band's detail rows with its last subtotal.

    ``report_df`` is the output of ``quotes.strip_report_preamble``.
    """
    is_header = col("quantity").isNull() & col("supplier").isNotNull()
    band_header = struct(col("row_no").alias("band_row"), col("supplier").alias("item"))
    quantity = extract_decimal_string(col("quantity")).cast(EXACT_DECIMAL_TYPE)
    is_subtotal = col("status").isNull() & (col("date") == _SUBTOTAL_MARKER)
    classified_df = report_df.select(
        "source_file",
        "row_no",
        when(is_header, band_header).alias("band"),
        when(col("status").isNotNull(), quantity).alias("detail"),
        when(is_subtotal, quantity).alias("subtotal"),
    )
    subtotal_row_no = when(col("subtotal").isNotNull(), col("row_no"))
    verdict = (
        when(col("stated_qty").isNull(), "no_total")
        .when(col("stated_qty") == col("detail_qty"), "ok")
        .otherwise("mismatch")
    )
    return (
        drop_null_rows(
            forward_fill(classified_df, "band", ["source_file"], "row_no"), "band"
        )
        .groupBy("source_file", "band.band_row", "band.item")
        .agg(
            count("detail").alias("detail_lines"),
            null_as_zero(F.sum("detail")).alias("detail_qty"),
            max_by("subtotal", subtotal_row_no).alias("stated_qty"),
        )
        .withColumn("verdict", verdict)
    )


def quote_subtotal_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate each band of the quote reports to detect missing or misplaced lines.

    The ``verdict`` is ``ok`` if the band's detail rows sum to its printed subtotal, ``mismatch``
    if they don't, and ``no_total`` if it has no subtotal.
    """
    raw_df = Inputs(spark, data_dir, rules).table("quote_report")
    return cast_decimals_to_double(
        reconcile_subtotals(
            quotes.strip_report_preamble(raw_df, rules.quote_preamble_rows)
        )
    )
