"""Mitigate data skew when one key, or one input file, holds much of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from shelfwise.operators.frames import drop_null_rows

ROWS_PER_TASK = 200_000
GROUPS_PER_TASK = 1_000_000
MAX_BROADCAST_KEYS = 500_000

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_SKEWED_KEYS = 10_000
_MAX_SALT_BUCKETS = 10_000


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like ``rows.join(lookup_df, on, how)``, salting skewed keys across multiple tasks.

    Keys are counted first, and those with more than ``rows_per_task`` rows are treated as skewed.
    Their rows are salted by partition ID, which also spreads exact duplicates, and only their
    ``lookup_df`` rows are replicated per salt bucket. All other keys join as usual. Spark's own
    skew join handling doesn't apply when ``lookup_df`` comes directly from an aggregation, as it
    usually does.

    If the ``count`` per key is already available, pass it as ``sizes`` to save a scan.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"A salted join is 'inner', 'left' or 'full', not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    required_buckets = least(ceil(col("count") / rows_per_task), lit(_MAX_SALT_BUCKETS))
    skewed_keys_df = broadcast(
        drop_null_rows(rows.groupBy(*keys).count() if sizes is None else sizes, *keys)
        .select(*keys, required_buckets.cast("int").alias("_shards"))
        .filter(col("_shards") > 1)
        .orderBy(desc("_shards"), *keys)
        .limit(_MAX_SKEWED_KEYS)
    )
    num_buckets = coalesce("_shards", lit(1))
    partition_id = spark_partition_id()
    salt = when(col(keys[0]).isNull(), partition_id).otherwise(
        pmod(partition_id, num_buckets)
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_df = (
        rows.join(skewed_keys_df, keys, "left")
        .withColumn("_shard", salt)
        .drop("_shards")
    )
    replicated_df = lookup_df.join(skewed_keys_df, keys, "left").withColumn(
        "_shard", all_salts
    )
    joined_df = salted_df.withColumn("_dealt", lit(True)).join(
        replicated_df, [*keys, "_shard"], how
    )
    if how == "full":
        # Drop lookup replicas from empty salt buckets: a skewed key always matches in another one.
        joined_df = joined_df.filter(col("_dealt") | col("_shards").isNull())
    return joined_df.drop("_shard", "_shards", "_dealt")


class SemiJoinFilter:
    """A reusable semi-join filter that uses the distinct rows of ``wanted`` as join keys.

    The keys are counted once. A small key set is broadcast to avoid shuffling the filtered table;
    a larger one uses a salted join.
    """

    def __init__(self, wanted: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS):
        self._keys = wanted.distinct()
        self._is_small = self._keys.count() <= max_broadcast_keys

    def values_of(self, column: Column) -> list:
        """Collect the distinct non-null values of a bounded-cardinality expression over the keys."""
        return [
            row[0] for row in self._keys.select(column).dropna().distinct().collect()
        ]

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        if self._is_small:
            return rows.join(broadcast(self._keys), self._keys.columns, "left_semi")
        return salted_join(rows, self._keys, self._keys.columns, "inner")


def deal(
    df: DataFrame, keys: Sequence[Column | str], rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``rows`` rows, and at least one per core.

    Spark coalesces small shuffle partitions, but never splits those of an aggregation or a window.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, -(-rows // rows_per_task)), *keys)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to one partition per core.

    Useful before expensive per-row work. Streaming inputs and scans with more partitions than
    cores are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)
