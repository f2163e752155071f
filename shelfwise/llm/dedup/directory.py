"""The directory of an extendible hash table (Fagin et al., 1979), stored as a DataFrame.

A directory of global depth d has 2**d slots, and a key's leading d bits select its slot. A bucket
of local depth k serves all slots that share its k-bit prefix. Buckets are numbered like the nodes
of a binary heap: a 1 bit followed by that prefix.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    when,
)

from shelfwise.llm.support.scratch import Scratch

# Caps the size of all broadcasts. A bucket at this depth exceeds its capacity instead of splitting.
MAX_DEPTH = 22

# Levels allowed beyond the expected depth. Keys are uniformly distributed, so only buckets with a
# few very large texts would need more.
_DEPTH_HEADROOM = 3


@dataclass(frozen=True)
class Directory:
    """Mapping from hash keys to buckets.

    Attributes:
        slots: One row per ``slot``, with its bucket's ``local_depth`` and the ``generation`` in
            which that bucket's file was written (null if it has no file).
        depth: The global depth.
    """

    slots: DataFrame
    depth: int

    @classmethod
    def empty(cls, spark: SparkSession) -> "Directory":
        """Create a directory with a single slot and bucket."""
        columns = {"local_depth": lit(0), "generation": lit(None).cast("int")}
        return cls(spark.range(1, numPartitions=1).toDF("slot").withColumns(columns), 0)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Directory":
        """Load a directory from the Parquet slot table at ``path``."""
        slots_df = spark.read.parquet(path)
        return cls(slots_df, slots_df.agg(F.max("local_depth")).first()[0])

    def locate(self, rows: DataFrame) -> DataFrame:
        """Look up each row's ``key`` and add its ``bucket``, ``generation`` and ``first_slot``."""
        suffix_bits = self.depth - col("local_depth")
        first_slot = _shift_left(_shift_right(col("slot"), suffix_bits), suffix_bits)
        lookup_df = (
            self._with_buckets()
            .withColumn("first_slot", first_slot)
            .drop("local_depth")
        )
        keyed_df = rows.withColumn("slot", _key_prefix(col("key"), self.depth))
        return keyed_df.join(broadcast(lookup_df), "slot").drop("slot")

    def split_overfull(
        self, key_sizes_df: DataFrame, total_bytes: int, capacity: int, scratch: Scratch
    ) -> "Directory":
        """Split buckets until each is within ``capacity``, doubling the directory when needed.

        Args:
            key_sizes_df: The ``bytes`` of each distinct ``key`` in the buckets that may overflow.
            total_bytes: The sum of those bytes.
            capacity: Maximum size in bytes of a bucket with more than one key.
            scratch: Storage for intermediate tables that the result depends on.
        """
        expected_splits = math.ceil(math.log2(max(total_bytes / capacity, 1)))
        depth_limit = min(MAX_DEPTH, self.depth + expected_splits + _DEPTH_HEADROOM)
        overflow_df = scratch.store(
            _find_overflowing_buckets(key_sizes_df, capacity, depth_limit)
        )
        directory = self
        for (level,) in sorted(overflow_df.select("level").distinct().collect()):
            if level == directory.depth:
                directory = directory._doubled()
            to_split_df = overflow_df.select("bucket")
            directory = directory._updated(
                to_split_df, local_depth=col("local_depth") + 1
            )
        return directory

    def rewritten(self, buckets_df: DataFrame, generation: int) -> "Directory":
        """Return a directory in which the given buckets point to the files of ``generation``."""
        return self._updated(buckets_df, generation=lit(generation))

    def _doubled(self) -> "Directory":
        child_slots = explode(array(col("slot") * 2, col("slot") * 2 + 1))
        return Directory(self.slots.withColumn("slot", child_slots), self.depth + 1)

    def _updated(self, buckets_df: DataFrame, **values: Column) -> "Directory":
        targets_df = broadcast(buckets_df.select("bucket", lit(True).alias("listed")))
        updates = {
            name: when(col("listed"), value).otherwise(col(name))
            for name, value in values.items()
        }
        slots_df = (
            self._with_buckets().join(targets_df, "bucket", "left").withColumns(updates)
        )
        return Directory(slots_df.select(*self.slots.columns), self.depth)

    def _with_buckets(self) -> DataFrame:
        leaf = col("slot") + (1 << self.depth)
        bucket = _shift_right(leaf, self.depth - col("local_depth"))
        return self.slots.withColumn("bucket", bucket)


def _find_overflowing_buckets(
    key_sizes_df: DataFrame, capacity: int, depth_limit: int
) -> DataFrame:
    """Return every candidate ``bucket`` at a ``level`` < ``depth_limit`` that would overflow."""
    agg_exprs = [F.sum("bytes").alias("bytes"), F.sum("keys").alias("keys")]
    leaves_df = key_sizes_df.select(
        (_key_prefix(col("key"), depth_limit) + (1 << depth_limit)).alias("leaf"),
        "bytes",
        lit(1).alias("keys"),
    )
    levels = explode(sequence(lit(0), lit(depth_limit - 1)))
    return (
        leaves_df.groupBy("leaf")
        .agg(*agg_exprs)
        .withColumn("level", levels)
        .groupBy(
            "level",
            _shift_right(col("leaf"), depth_limit - col("level")).alias("bucket"),
        )
        .agg(*agg_exprs)
        .filter((col("bytes") > capacity) & (col("keys") > 1))
        .select("level", "bucket")
        .repartition(1)
    )


def _key_prefix(key: Column, bits: int) -> Column:
    # Shift in two steps, because a single shift by 64 bits is a no-op.
    return shiftrightunsigned(shiftrightunsigned(key, 1), 63 - bits)


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value, bits)


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)
