"""Read and write Parquet, CSV and JSON tables with options that round-trip values exactly."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfwise.sources import files

Reader = DataFrameReader | DataStreamReader

FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint"

_BINARY_FILE_SCHEMA = f"{FILE_LISTING_SCHEMA}, content binary"
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "__magic",
    ".part-",
    "._SUCCESS",
)
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {"header": "true", "escape": '"'}

WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_FORMAT_OPTIONS,
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_FORMAT_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Values may contain line breaks, so files aren't splittable: one task reads each file.
        "maxRecordsPerFile": "250000",
    },
}

READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        # An unquoted empty field is always null. With the default nullValue, "" would be null too.
        "nullValue": "\x00null\x00",
    },
}


def find_first_existing_path(spark: SparkSession, candidates: Sequence[str]) -> str:
    """Return the first path that exists, without validating its contents."""
    for candidate in candidates:
        if files.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"None of these locations exists: {', '.join(candidates)}")


def read_table(
    spark: SparkSession,
    candidates: Sequence[str],
    schema: StructType | str,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table from the first candidate path that exists.

    Only missing paths are skipped. A corrupt table fails the job, because silently planning
    from stale data would be worse than not planning at all.
    """
    reader = (
        spark.read.schema(schema)
        .format(fmt)
        .options(**_get_format_options(READ_OPTIONS, fmt))
    )
    return reader.load(find_first_existing_path(spark, candidates))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list non-hidden files as ``FILE_LISTING_SCHEMA`` rows, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).drop("content")


def read_files(
    spark: SparkSession,
    path: str,
    extension: str,
    reader: Reader | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read one ``(source_file, landed_at, content)`` row per matching file at or below ``path``.

    ``source_file`` is the path relative to the folder, or the name of a single file. Pass a
    ``readStream`` as ``reader`` to stream the folder, or full paths as ``only`` to read just those.
    """
    root = files.qualify_path(spark, path)
    if not files.is_folder(spark, path):
        root = root.rpartition("/")[0]
    binary_reader = (
        (reader or spark.read).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    )
    binary_reader = binary_reader.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
    )
    escaped_paths = (
        None
        if only is None
        else [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in only]
    )
    files_df = binary_reader.load(path if escaped_paths is None else escaped_paths)
    if not files_df.isStreaming:
        files_df = files_df.unionByName(
            _find_empty_files(files_df), allowMissingColumns=True
        )
    return files_df.select(
        substr("path", lit(len(root) + 2)).alias("source_file"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table to ``path``, overwriting any existing one.

    Spark's overwrite mode deletes the whole folder, so this fails if it contains non-Spark files.
    """
    for name in files.list_names(df.sparkSession, path):
        if not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"{path} is not a table that may be replaced: it holds {name}"
            )
    df.write.mode("overwrite").format(fmt).options(
        **_get_format_options(WRITE_OPTIONS, fmt)
    ).save(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps don't recompute it."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, column: str, covered: Sequence[str] = ()
) -> None:
    """Overwrite the partitions present in ``df``, leaving the other partitions unchanged.

    Partitions whose values are listed in ``covered`` are overwritten even if ``df`` has no such rows.
    """
    existing_names = set(files.list_names(df.sparkSession, path))
    if stale_values := {
        value for value in covered if f"{column}={value}" in existing_names
    }:
        incoming_partitions = df.select(col(column).cast("string")).distinct().collect()
        for value in stale_values - {row[0] for row in incoming_partitions}:
            write_table(df.drop(column).limit(0), f"{path}/{column}={value}")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)


def quarantine(
    rows: DataFrame, out_dir: str, name: str, batch_id: int | str | None = None
) -> None:
    """Write invalid input for inspection. A rerun or replayed batch overwrites its earlier output."""
    path = f"{out_dir}/quarantine/{name}"
    write_table(rows, path if batch_id is None else f"{path}/batch={batch_id}")


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte input files, which Spark's scan silently skips."""
    paths = pa.array([unquote(path) for path in files_df.inputFiles()], pa.string())
    paths_df = files_df.sparkSession.createDataFrame(pa.table({"path": paths}))
    paths_df = paths_df.select(
        regexp_replace("path", "^([^:/]+):///", "$1:/").alias("path")
    )
    return paths_df.join(files_df, "path", "left_anti").withColumn("content", lit(b""))


def _get_format_options(
    options_by_format: dict[str, dict[str, str]], fmt: str
) -> dict[str, str]:
    if fmt not in options_by_format:
        raise ValueError(
            f"Unknown format {fmt!r}; use one of {', '.join(options_by_format)}"
        )
    return options_by_format[fmt]
