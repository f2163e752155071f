"""Exact deduplication using an extendible hash index on shared storage.

Each bucket is a directory of Parquet files, and each task owns a key range. Hash collisions are
resolved by chaining and comparing the texts byte for byte, so equal hashes alone never make two
texts duplicates. Only built-in Spark functions run on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    least,
    lit,
    octet_length,
    pmod,
    rank,
    row_number,
    sha2,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfwise.llm.dedup.directory import Directory
from shelfwise.llm.support.corpus import KEY_COLUMNS, select_keyed_texts, keep_by_keys
from shelfwise.llm.support.scale import MAX_HEAVY_KEYS, get_shuffle_partitions
from shelfwise.llm.support.scratch import Scratch, new_scratch_path, materialize
from shelfwise.sources import files

MAX_BUCKET_BYTES = 64 << 20
MIN_BUCKET_BYTES = 256 << 10

_ENTRY_OVERHEAD_BYTES = 64
_ENTRY_SCHEMA = "key long, text string, bytes long, keep_id long, group_size long"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical text using a new index. See ``HashIndex.add``."""
    spark = docs.sparkSession
    return HashIndex(
        spark, new_scratch_path(spark, "hash-index"), bucket_bytes=None
    ).add(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning the row with the largest ``doc_id`` unchanged."""
    return keep_by_keys(docs, find_exact_duplicates(docs).filter("kept"))


class HashIndex:
    """A persistent index of the distinct texts in all batches added so far.

    Each batch writes new files for the buckets it touches and then commits a new hash directory,
    so a failed batch leaves the index unchanged. Concurrent writes are not supported.

    Args:
        spark: The Spark session.
        folder: Root path of the index. Must be accessible to all executors.
        bucket_bytes: Size above which a bucket is split. If None, it is derived from the batch
            size so that even a small batch uses all tasks.
        key_of: Function returning the 64-bit hash of a text. Must be the same for all batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int | None = MAX_BUCKET_BYTES,
        key_of: Callable[[Column], Column] = xxhash64,
    ):
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self._key_of = key_of

    def directory(self) -> Directory:
        """Return the hash directory of the last committed batch."""
        for name in reversed(
            files.list_names(self._spark, f"{self._folder}/directory")
        ):
            path = f"{self._folder}/directory/{name}"
            if files.exists(self._spark, f"{path}/_COMMITTED"):
                return Directory.read(self._spark, path)
        return Directory.empty(self._spark)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch and map each of its rows to the row kept across all batches so far.

        Among duplicates, the largest ``doc_id`` is kept, with null ids ranked lowest. On a tie,
        exactly one row is kept, preferring earlier batches. Null text is treated as empty.
        Texts are never truncated, other columns are ignored, and empty input returns no rows.

        Returns:
            ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the key columns.
        """
        generation = self._next_generation()
        new_entries = select_keyed_texts(docs).withColumns(
            {
                "key": self._key_of(col("text")),
                "bytes": octet_length("text").cast("long") + _ENTRY_OVERHEAD_BYTES,
                "copies": lit(1),
            }
        )
        with Scratch(self._spark) as scratch:
            key_stats = scratch.store(
                new_entries.groupBy("key").agg(
                    F.max("bytes").alias("bytes"), count("*").alias("copies")
                )
            )
            old_directory = self.directory()
            touched_buckets = (
                old_directory.locate(key_stats)
                .select("bucket", "generation")
                .distinct()
            )
            touched_buckets = scratch.store(touched_buckets)
            existing_entries = self._entries(touched_buckets)
            key_sizes = existing_entries.select("key", "bytes").union(
                key_stats.select("key", "bytes")
            )
            key_sizes = key_sizes.groupBy("key").agg(F.max("bytes").alias("bytes"))
            total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
            capacity = self._bucket_bytes or _compute_bucket_capacity(
                total_bytes, get_shuffle_partitions(docs)
            )

            staged_directory = old_directory.rewritten(touched_buckets, generation)
            staged_directory = staged_directory.split_overfull(
                key_sizes, total_bytes, capacity, scratch
            )
            path = f"{self._folder}/directory/{generation:010d}"
            new_directory = Directory(
                materialize(staged_directory.slots, path), staged_directory.depth
            )

            entries = new_entries.unionByName(
                existing_entries, allowMissingColumns=True
            )
            chained = _build_collision_chains(
                _partition_by_key_range(entries, new_directory, key_stats, capacity)
            )
            written_entries = materialize(
                chained, f"{self._folder}/buckets/generation={generation}", "bucket"
            )
        files.touch(self._spark, f"{path}/_COMMITTED")
        return _resolve_duplicates(written_entries)

    def _next_generation(self) -> int:
        """Return a generation number not used by any earlier batch, including failed ones."""
        names = files.list_names(self._spark, f"{self._folder}/directory")
        return int(names[-1]) + 1 if names else 0

    def _entries(self, buckets: DataFrame) -> DataFrame:
        """Read the distinct texts in the given buckets, with their row counts in ``copies``.

        Only these buckets' paths are read. Their number is bounded by the hash directory's size.
        """
        paths = (
            f"{self._folder}/buckets/generation={row.generation}/bucket={row.bucket}"
            for row in buckets.dropna().collect()
        )
        entries = (
            self._spark.read.schema(_ENTRY_SCHEMA)
            .parquet(*paths)
            .filter("text IS NOT NULL")
        )
        return entries.withColumnsRenamed({"keep_id": "doc_id", "group_size": "copies"})


def _compute_bucket_capacity(total_bytes: int, num_tasks: int) -> int:
    return min(max(total_bytes // num_tasks, MIN_BUCKET_BYTES), MAX_BUCKET_BYTES)


def _partition_by_key_range(
    entries: DataFrame, directory: Directory, key_stats: DataFrame, capacity: int
) -> DataFrame:
    """Assign each row to the partition that owns its bucket's key range.

    A hot key whose rows alone would overflow a bucket is salted across consecutive partitions
    and flagged as ``shared``.
    """
    num_partitions = get_shuffle_partitions(entries)
    required_buckets = ceil(col("copies") * col("bytes") / capacity)
    hot_keys = (
        key_stats.select(
            "key",
            least(required_buckets, col("copies"), lit(num_partitions)).alias("lanes"),
        )
        .filter(col("lanes") > 1)
        .orderBy(desc("lanes"), "key")
        .limit(MAX_HEAVY_KEYS)
    )
    salt = pmod(xxhash64("doc_id", spark_partition_id()), coalesce("lanes", lit(1)))
    partition_id = (
        shiftright(col("first_slot") * num_partitions, directory.depth) + salt
    ) % num_partitions
    return (
        directory.locate(entries)
        .join(broadcast(hot_keys), "key", "left")
        .withColumns(
            {"owner": partition_id.cast("int"), "shared": col("lanes").isNotNull()}
        )
        .drop("generation", "first_slot", "lanes")
        .repartitionById(num_partitions, "owner")
    )


def _build_collision_chains(partitioned_entries: DataFrame) -> DataFrame:
    """Sort each key's rows by text into a collision chain with one ``link`` per distinct text.

    The first row of each link is marked as ``kept`` and is the only one that stores the text.
    """
    key_window = Window.partitionBy("bucket", "owner", "key")
    chain_window = key_window.orderBy("text")
    text_window = chain_window.rangeBetween(Window.currentRow, Window.currentRow)
    priority_window = key_window.orderBy(
        "text", desc_nulls_last("doc_id"), asc_nulls_first("doc_key")
    )
    ranked = partitioned_entries.withColumn(
        "place", row_number().over(priority_window)
    ).withColumns(
        {
            "link": dense_rank().over(chain_window),
            "kept": col("place") == rank().over(chain_window),
            "keep_id": F.max("doc_id").over(text_window),
            "group_size": F.sum("copies").over(text_window),
        }
    )
    hashed = ranked.withColumn("text_sha256", sha2("text", 256))
    return hashed.withColumn("text", when(col("kept"), col("text"))).drop(
        "place", "copies"
    )


def _resolve_duplicates(written_entries: DataFrame) -> DataFrame:
    """Merge the duplicate groups of salted keys across partitions and return the new batch's rows."""
    text_window = Window.partitionBy("key", "text")
    priority_window = text_window.orderBy(
        desc_nulls_last("keep_id"), asc_nulls_first("doc_key"), "owner"
    )
    join_keys = ["key", "owner", "link"]
    merged_groups = written_entries.filter(col("shared") & col("kept")).select(
        *join_keys,
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
        (row_number().over(priority_window) == 1).alias("wins"),
    )
    new_rows = written_entries.filter(col("doc_key").isNotNull())
    salted_rows = (
        new_rows.filter("shared")
        .drop("keep_id", "group_size")
        .join(merged_groups, join_keys)
    )
    salted_rows = salted_rows.withColumn("kept", col("kept") & col("wins"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", *KEY_COLUMNS]
    return (
        new_rows.filter(~col("shared"))
        .select(*columns)
        .union(salted_rows.select(*columns))
    )
