"""Test workbook jobs on generated files and against a reference parse of the test dataset."""

import re
import zipfile
from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfwise.sources import xlsx
from tests.support.rows import at
from tests.support.tables import write_inputs
from tests.support.xlsx import parse_reference_cells, make_workbook

HEADERS = ["Item", "Quantity", "Invoice Date"]
DECIMAL_PATTERN = re.compile(r" *(-?[0-9]{1,15})(\.[0-9]+)? *")


def write_workbook_inputs(folder, contents_by_name):
    rows = [
        {"source_file": name, "landed_at": at("2024-09-17"), "content": content}
        for name, content in contents_by_name.items()
    ]
    return write_inputs(folder, workbook_files=rows)


def test_decoder_tolerates_single_byte_corruption():
    content = make_workbook({"Sales": [HEADERS, ["23-1", 2, 45000]]})
    rng = Random(7)
    # Simulate corruption by replacing one byte in each copy of the file.
    corrupted_copies = [
        content[:offset] + bytes([byte]) + content[offset + 1 :]
        for offset in range(len(content))
        for byte in (zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA, rng.randrange(256))
    ]
    filenames = [str(i) for i in range(len(corrupted_copies))]
    batch = pa.record_batch({"source_file": filenames, "content": corrupted_copies})
    decoded = pa.Table.from_batches(xlsx.decode_batches([batch], None))
    assert decoded["source_file"].unique().to_pylist() == filenames


@pytest.fixture(scope="module")
def landed(medium_dir):
    files = pq.read_table(f"{medium_dir}/workbook_files.parquet").to_pylist()
    return {file["source_file"]: file for file in files}


def read_first_sheets(files_by_name, folder):
    """Yield the name and first sheet of each file in ``folder``.

    Each sheet is a ``{row_no: {col_no: (kind, text)}}`` mapping.
    """
    for name in sorted(name for name in files_by_name if name.startswith(folder)):
        sheet = defaultdict(dict)
        for sheet_no, _, row_no, col_no, *cell in parse_reference_cells(
            files_by_name[name]["content"]
        ):
            if sheet_no == 1:
                sheet[row_no][col_no] = cell
        yield name, dict(sorted(sheet.items()))


def parse_reference_quote_lines(files_by_name):
    for name, sheet in read_first_sheets(files_by_name, "quotes/"):
        item = None
        for row_no, cells in sheet.items():
            row = [
                cells[col][1] if col in cells and row_no > 11 else None
                for col in range(1, 12)
            ]
            row_item = row[1] if row[4] is None else row[0]
            item = item if row_item is None else row_item
            if row[5] is not None and (
                quantity_match := DECIMAL_PATTERN.fullmatch(row[4] or "")
            ):
                label = f"{row[7]}\n Ordr Dt:{row[9]}\n ETA:{row[6]}\n ETD:{row[8]}\n Cont. Size{row[10]}"
                yield name, row_no, item, int(quantity_match[1]), (
                    None if None in row[6:] else label
                )


def parse_reference_sale(item_cell, quantity_cell, date_cell):
    quantity = invoice_ts = None
    if quantity_cell and (
        quantity_cell[0] == "number" or DECIMAL_PATTERN.fullmatch(quantity_cell[1])
    ):
        quantity = float(quantity_cell[1])
    if date_cell and date_cell[0] == "number":
        invoice_ts = datetime(1899, 12, 30) + timedelta(
            seconds=round(float(date_cell[1]) * 86400)
        )
    elif date_cell and re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", date_cell[1]):
        with suppress(ValueError):
            invoice_ts = at(date_cell[1])
    error = "bad_quantity" if quantity_cell and quantity is None else None
    return (
        item_cell and item_cell[1],
        quantity,
        invoice_ts,
        "bad_date" if date_cell and not invoice_ts else error,
    )
