"""Order-dependent calculations over groups that may be too large for one task.

A plain window sends a whole group to one task. Here each group is split into blocks of consecutive
rows. Blocks are scanned in parallel, and only one summary row per block goes through a window
over the whole group, to compute the state carried over from the preceding blocks.

A ``block`` argument must be a non-null expression that is non-decreasing in row order, and
group keys must not be null.
"""

import decimal
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shelfwise.functions.numbers import null_as_zero
from shelfwise.session import materialize

BLOCK_ROWS = 5_000


def assign_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into blocks of roughly equal size and add the ``block`` number.

    Spark samples the range boundaries, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: str, block: Column, **values: Column
) -> DataFrame:
    """Add the per-group running maximum of each of ``values``, including the current row."""
    return _add_running_aggregate(df, keys, order_by, block, values, F.max, greatest)


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: str, block: Column, **values: Column
) -> DataFrame:
    """Add the per-group running sum of each of ``values``, including the current row."""
    return _add_running_aggregate(
        df,
        keys,
        order_by,
        block,
        values,
        F.sum,
        lambda a, b: null_as_zero(a) + null_as_zero(b),
    )


def forward_fill(
    df: DataFrame,
    column: str,
    partition_by: Sequence[str],
    order_by: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fill nulls in ``column`` with the last non-null value. ``order_by`` must be a row number."""
    non_null_entry = when(col(column).isNotNull(), struct(order_by, column))
    block = floor(col(order_by) / block_rows)
    scanned_df = running_max(df, partition_by, order_by, block, _known=non_null_entry)
    return scanned_df.withColumn(column, col("_known")[column]).drop("_known")


def add_cumulative_ranking(
    df: DataFrame, value_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global rank ``place``, and the ``running_total`` and ``grand_total`` of ``value_col``.

    Only one count and one sum per shuffle partition are collected and broadcast.
    """
    blocks_df = assign_range_blocks(df, order_by)
    summaries = blocks_df.groupBy("block").agg(count("*"), F.sum(value_col)).collect()
    offsets, row_count, total = [], 0, 0
    with decimal.localcontext(prec=decimal.MAX_PREC):
        for block, block_rows, block_total in sorted(summaries):
            offsets.append({"block": block, "_rows": row_count, "_total": str(total)})
            row_count, total = row_count + block_rows, total + block_total
    schema = pa.schema(
        {"block": pa.int32(), "_rows": pa.int64(), "_total": pa.string()}
    )
    offsets_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))

    value_type = df.schema[value_col].dataType
    block_window = Window.partitionBy("block").orderBy(*order_by)
    block_running_sum = (
        F.sum(value_col)
        .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast(value_type)
    )
    return blocks_df.join(broadcast(offsets_df), "block").select(
        *df.columns,
        (col("_rows") + row_number().over(block_window)).alias("place"),
        (col("_total").cast(value_type) + block_running_sum)
        .cast(value_type)
        .alias("running_total"),
        lit(str(total)).cast(value_type).alias("grand_total"),
    )


def collapse_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    block: Column,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Collapse each group into maximal runs of equal ``value_col``, using null-safe equality.

    ``order_by`` must be unique within a group. ``df`` is read twice, so materialize it if it is
    expensive to compute.

    Returns:
        One row per run: the keys, a 1-based ``run_no``, ``value_col``, the previous run's value
        ``previous_value``, the run's first position ``run_start``, the next run's first position
        ``next_start``, and the ``aggregates`` over its rows.
    """
    blocks_df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(order_by)
    blocks_df = blocks_df.withColumns(
        {
            "_opens_block": row_number().over(block_window) == 1,
            "_previous": lag(value_col).over(block_window),
            "_next": lead(order_by).over(block_window),
        }
    )
    change_count = count_if(
        ~col("_opens_block") & ~col(value_col).eqNullSafe(col("_previous"))
    )
    summaries_df = blocks_df.groupBy(*block_keys).agg(
        change_count.alias("changes"),
        F.min(struct(order_by, value_col)).alias("first"),
        F.max(struct(order_by, value_col)).alias("last"),
    )
    previous_value = when(col("_opens_block"), col("_before_block")).otherwise(
        col("_previous")
    )
    return (
        blocks_df.withColumn(
            "_changes",
            change_count.over(block_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .join(
            _compute_run_boundaries(summaries_df, keys, order_by, value_col), block_keys
        )
        .groupBy(
            *keys, (col("_opening_run") + col("_changes")).alias("run_no"), value_col
        )
        .agg(
            min_by(previous_value, order_by).alias("previous_value"),
            F.min(order_by).alias("run_start"),
            max_by(coalesce("_next", "_after_block"), order_by).alias("next_start"),
            *aggregates,
        )
    )


def _compute_run_boundaries(
    summaries_df: DataFrame, keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Return each block's preceding value, following position and first run number.

    A block starts a new run unless its first value equals the previous block's last value.
    """
    group_window = Window.partitionBy(*keys).orderBy("_block")
    previous_block_last = lag("last").over(group_window)
    continues_run = previous_block_last.isNotNull() & previous_block_last[
        value_col
    ].eqNullSafe(col("first")[value_col])
    return summaries_df.withColumns(
        {
            "new_runs": col("changes") + (~continues_run).cast("long"),
            "_before_block": previous_block_last[value_col],
            "_after_block": lead("first").over(group_window)[order_by],
        }
    ).select(
        *keys,
        "_block",
        "_before_block",
        "_after_block",
        (F.sum("new_runs").over(group_window) - col("changes")).alias("_opening_run"),
    )


def _add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    values: dict[str, Column],
    agg_func: Callable[[Column | str], Column],
    merge_func: Callable[[str, str], Column],
) -> DataFrame:
    blocks_df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    frame_start = Window.unboundedPreceding
    block_window = (
        Window.partitionBy(*block_keys).orderBy(order_by).rowsBetween(frame_start, 0)
    )
    prefix_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(frame_start, -1)
    )
    prefix_aggs = (
        agg_func(name).over(prefix_window).alias(f"_before_{name}") for name in values
    )
    prefix_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .select(
            *block_keys,
            *prefix_aggs,
            count("*").over(prefix_window).alias("_earlier_blocks"),
        )
        .filter(col("_earlier_blocks") > 0)
    )
    return (
        blocks_df.withColumns(
            {name: agg_func(value).over(block_window) for name, value in values.items()}
        )
        .join(prefix_df, block_keys, "left")
        .select(
            *df.columns,
            *(merge_func(f"_before_{name}", name).alias(name) for name in values),
        )
    )
