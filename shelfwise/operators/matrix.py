"""Pivot and unpivot wide tables with dynamic columns: one per month, order or quote.

Labels may contain dots or line breaks, or differ only in case, so they can't be column names. Each
column gets a sanitized name, and its label and caption are stored in the column metadata.

Cells are shuffled and joined as one sparse map per row, and expanded into columns only at the end.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    struct,
)

_PIVOT_MAX_VALUES_KEY = "spark.sql.pivotMaxValues"


class PivotLimitError(ValueError):
    """Raised when a pivot would create more columns than ``spark.sql.pivotMaxValues`` allows."""


@dataclass(frozen=True)
class PivotColumn:
    """Metadata for one measure column of a wide table.

    Attributes:
        name: The column name.
        section: The column group it belongs to, such as ``order`` or ``month``.
        label: The pivot value that the column represents.
        caption: The header text shown in exports.
    """

    name: str
    section: str
    label: str
    caption: str

    def over(self, values: Column) -> Column:
        """Alias ``values`` with this column's name and metadata, which Parquet files preserve."""
        metadata = {
            "section": self.section,
            "label": self.label,
            "caption": self.caption,
        }
        return values.alias(self.name, metadata=metadata)


def get_pivot_columns(
    wide_df: DataFrame, section: str | None = None
) -> list[PivotColumn]:
    """Return a wide table's pivot columns in schema order, optionally filtered by ``section``."""
    return [
        PivotColumn(
            field.name, *map(field.metadata.get, ("section", "label", "caption"))
        )
        for field in wide_df.schema
        if "section" in field.metadata and section in (None, field.metadata["section"])
    ]


def collect_labels(labels: DataFrame) -> list[Row]:
    """Collect the sorted pivot labels to the driver, one row per output column.

    The collect is bounded by ``spark.sql.pivotMaxValues``. Exceeding it raises ``PivotLimitError``
    rather than silently dropping columns; the long format of each matrix has no such limit.
    """
    limit = int(labels.sparkSession.conf.get(_PIVOT_MAX_VALUES_KEY))
    rows = labels.orderBy(*labels.columns).limit(limit + 1).collect()
    if len(rows) > limit:
        raise PivotLimitError(
            f"More than {limit} values of {labels.columns[0]} would become columns; "
            f"raise {_PIVOT_MAX_VALUES_KEY}, or use the long tables order_cells and quote_cells "
            "that the matrix and report jobs leave in their output folder"
        )
    return rows


def make_column_names(prefix: str, labels: Iterable[str]) -> list[str]:
    """Sanitize labels into column names that are unique even when case is ignored."""
    names, seen = [], set()
    for label in labels:
        name = base_name = f"{prefix}_{re.sub('[^0-9A-Za-z]', '_', label)}"
        suffix = 1
        while name.lower() in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        seen.add(name.lower())
        names.append(name)
    return names


def build_cell_map(label: Column, amount: Column) -> Column:
    """Aggregate cells into a map from label to amount. Labels must be unique within a group."""
    return map_from_entries(collect_list(struct(label, amount.cast("double"))))


def pivot_cell_maps(df: DataFrame, **pivots_by_map: Sequence[PivotColumn]) -> DataFrame:
    """Expand each named ``build_cell_map`` column into its pivot columns; missing cells are 0."""
    columns = []
    for name in df.columns:
        if name in pivots_by_map:
            indexed_pivots = enumerate(pivots_by_map[name])
            columns += (
                pivot.over(expr(f"{name}[{index}]")) for index, pivot in indexed_pivots
            )
        else:
            columns.append(name)
    dense_arrays = {
        name: cell_map_to_array(name, pivots) for name, pivots in pivots_by_map.items()
    }
    return df.withColumns(dense_arrays).select(*columns)


def unpivot_measures(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the measure columns to long format, with one row per cell.

    Returns:
        The keys, ``measure_no`` (the column's 1-based position among the measures),
        ``column_name``, ``section``, ``label`` and ``amount``.
    """
    pivots = get_pivot_columns(wide_df)
    amounts = array(*(pivot.name for pivot in pivots)).cast("array<double>")

    def lookup_by_index(values: Iterable[str]) -> Column:
        return lit(list(values)).cast("array<string>")[col("_index")]

    return wide_df.select(*keys, posexplode(amounts).alias("_index", "amount")).select(
        *keys,
        (col("_index") + 1).alias("measure_no"),
        lookup_by_index(pivot.name for pivot in pivots).alias("column_name"),
        lookup_by_index(pivot.section for pivot in pivots).alias("section"),
        lookup_by_index(pivot.label for pivot in pivots).alias("label"),
        "amount",
    )


def cell_map_to_array(map_column: str, pivots: Sequence[PivotColumn]) -> Column:
    """Convert a cell map to an array in ``pivots`` order, in one pass with no per-column lookup."""
    labels = lit([pivot.label for pivot in pivots]).cast("array<string>")
    zeros = map_from_arrays(labels, array_repeat(lit(0.0), len(pivots)))
    cells = coalesce(map_column, create_map())
    return map_values(
        map_zip_with(zeros, cells, lambda _, zero, cell: coalesce(cell, zero))
    )
