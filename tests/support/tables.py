"""Writing small input folders, and comparing what jobs make of them."""

import math
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.sources.schemas import TABLE_SCHEMAS
from shelfwise.specs import build_spec_sql

DEFAULT_WINDOW = [{"start_ts": datetime(2021, 9, 1), "end_ts": datetime(2024, 8, 31)}]

_DUCKDB_TYPE_REPLACEMENTS = [
    ("timestamp_ntz", "timestamp"),
    ("array<struct<", "struct("),
    ("struct<", "struct("),
    (">>", ")[]"),
    (">", ")"),
    (":", ""),
]


def make_arrow_table(name, rows):
    """Rows given as dicts, under the declared schema of an input table."""
    return pa.Table.from_pylist(list(rows), _get_arrow_schema(name))


@cache
def _get_arrow_schema(name):
    columns = TABLE_SCHEMAS[name]
    for spelling, replacement in _DUCKDB_TYPE_REPLACEMENTS:
        columns = columns.replace(spelling, replacement)
    with duckdb.connect() as connection:
        return (
            connection.sql(f"SELECT unnest(NULL::struct({columns}))")
            .to_arrow_table()
            .schema
        )


def write_inputs(folder, report_window=DEFAULT_WINDOW, without=(), **tables):
    """Write an input folder in which every table that isn't given is empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    tables["report_window"] = report_window
    for name in TABLE_SCHEMAS.keys() - set(without):
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql):
    """Run SQL in DuckDB with the input tables as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def build_demand_pivot(data_dir):
    """Net sales in pandas, items down and months across; NaN where an item has no line."""
    monthly = run_sql(data_dir, build_spec_sql("monthly_demand")).to_pandas()
    return monthly.pivot(index="item", columns="month", values="qty").astype(float)


def collect_sorted_rows(table):
    """The rows of a DataFrame or an Arrow table as tuples, in a fixed order."""
    arrow = _to_arrow(table)
    floats = [pa.types.is_floating(field.type) for field in arrow.schema]

    def order(row):
        exact = [
            (value is None, value)
            for value, is_float in zip(row, floats)
            if not is_float
        ]
        rough = [
            _approx_sort_key(value) for value, is_float in zip(row, floats) if is_float
        ]
        return exact, rough

    return sorted(zip(*(column.to_pylist() for column in arrow.columns)), key=order)


def assert_tables_equal(result, expected):
    """Require equal names, types and rows; doubles may differ by rounding."""
    actual = _to_arrow(result)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _to_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def _approx_sort_key(number):
    if number is None or math.isnan(number):
        return str(number), 0
    return "", float(f"{number:.7g}")


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
