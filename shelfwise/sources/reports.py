"""Read and write daily snapshots and the published report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode
from pyspark.sql.types import StructType

from shelfwise.sources.tables import READ_OPTIONS, write_table


def write_snapshot(df: DataFrame, path: str, run_date: date) -> None:
    """Write ``df`` as the snapshot for ``run_date``, overwriting only that partition.

    The partition folder is written directly, so that even an empty DataFrame overwrites it.
    """
    write_table(df, _get_snapshot_path(path, run_date))


def read_snapshot(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read the snapshot for ``run_date``, with the schema and captions it was written with."""
    return spark.read.parquet(_get_snapshot_path(path, run_date))


def read_snapshots(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from all snapshots, plus the ``run_date`` partition column."""
    return spark.read.schema(f"{schema}, run_date date").parquet(path)


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite the current report.

    Parquet keeps each caption in its column's metadata. CSV is meant to be human-readable, so it
    uses the captions as the header.
    """
    if fmt == "csv":
        df = df.toDF(
            *(field.metadata.get("caption", field.name) for field in df.schema)
        )
    write_table(df, path, fmt)


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report, applying ``schema`` by column position."""
    options = {**READ_OPTIONS["csv"], "enforceSchema": "true"}
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_captions(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read a CSV report's header as ``(column_no, caption)``; every part file starts with it."""
    column_names = [f"c{index}" for index in range(num_columns)]
    options = {**READ_OPTIONS["csv"], "header": "false", "enforceSchema": "true"}
    reader = spark.read.schema(", ".join(f"{name} string" for name in column_names))
    header = reader.options(**options).csv(path).limit(1)
    return header.select(posexplode(array(*column_names))).select(
        (col("pos") + 1).alias("column_no"), col("col").alias("caption")
    )


def _get_snapshot_path(path: str, run_date: date) -> str:
    return f"{path}/run_date={run_date.isoformat()}"
