"""Intermediate tables and files, written to shared storage so that they survive executor loss."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import get_shared_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: dict[SparkSession, tuple[int, str]] = {}
_lock = threading.Lock()

_PARQUET_OPTIONS = {
    "compression": "zstd",
    # Rows can be megabytes in size. Small row groups and frequent size checks bound the buffers.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, path: str | None = None, *partition_by: str
) -> DataFrame:
    """Write ``df`` to a new Parquet table, clean up its shuffle files, and read the table back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(
            path, partitionBy=partition_by or None
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the original setting when the last thread exits."""
    with _lock:
        ref_count, original_value = _cleanup_ref_counts.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        )
        _cleanup_ref_counts[spark] = (ref_count + 1, original_value)
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            ref_count, original_value = _cleanup_ref_counts.pop(spark)
            if ref_count > 1:
                _cleanup_ref_counts[spark] = (ref_count - 1, original_value)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


class Scratch:
    """Context manager that stores intermediate tables in a temporary folder, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but the table is only readable inside the ``with`` block."""
        return materialize(df, f"{self._folder}/{uuid.uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )


def locate(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path, for use in tasks."""
    return arrow_fs.FileSystem.from_uri(quote(path, safe="/:@"))


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for a task to write, and move it to ``path`` once it is complete.

    A failed task attempt leaves a hidden temporary file, and a retry overwrites the target.
    """
    file_system, target_path = locate(path)
    folder, _, name = target_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, target_path)
