"""Tests for decoding correctness and per-row overhead on large worksheets."""

import cProfile
import pstats

import pyarrow as pa
from pyspark.sql.functions import col

from shelfwise.functions.dates import formatted_timestamp
from shelfwise.sources.xlsx import decode_batches
from tests.support.xlsx import make_workbook


def test_large_sheet_is_fully_decoded_with_bounded_calls_per_row():
    rows = [[f"item <{i}>", None, i] for i in range(12_000)]
    content = make_workbook({"Sales": rows}, shared=False)
    batch = pa.record_batch({"source_file": ["sales.xlsx"], "content": [content]})
    with cProfile.Profile() as profile:
        decoded = pa.Table.from_batches(list(decode_batches([batch], 1)))
    assert decoded["row_no"].to_pylist() == list(range(1, len(rows) + 1))
    assert decoded["cells"].to_pylist() == [
        [(1, {"kind": "text", "text": item}), (3, {"kind": "number", "text": str(i)})]
        for item, _, i in rows
    ]
    assert pstats.Stats(profile).total_calls < 45 * len(rows)


def test_date_string_parses_only_with_matching_format(spark):
    date_strings = [
        "02/03/2024",
        "02/03/2024 00:00:00",
        "2.3.24",
        "20240302",
        "2 Mar 2024",
    ]
    formats = ["dd/MM/yyyy", "dd/MM/yyyy HH:mm:ss", "d.M.yy", "yyyyMMdd", "d MMM yyyy"]
    parsed_cols = (
        formatted_timestamp(col("value"), fmt).cast("string") for fmt in formats
    )
    assert list(
        map(
            list,
            spark.createDataFrame(date_strings, "string")
            .select(*parsed_cols)
            .collect(),
        )
    ) == [
        ["2024-03-02 00:00:00" if fmt == row_fmt else None for fmt in formats]
        for row_fmt in formats
    ]
