"""Tests for jobs that ingest raw files. The corrupt responses and workbooks are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from shelfwise import Rules
from shelfwise.inputs import Inputs
from shelfwise.plans.ingest.spreadsheets import (
    compute_ingest_totals,
    spreadsheet_intake,
)
from shelfwise.plans.replenishment.landed import raw_replenishment_run
from shelfwise.plans.replenishment.report import replenishment_report
from shelfwise.sources.pages import read_item_pages
from tests.support.plans import count_scanned_rows, rows_shuffled
from tests.support.rows import at, band, detail, line
from tests.support.tables import collect_sorted_rows, write_inputs
from tests.support.xlsx import make_workbook

DAY_FIRST_RULES = Rules(date_formats=("dd/MM/yyyy", "dd/MM/yyyy HH:mm:ss"))


def sales(*rows, **options):
    return make_workbook(
        {"Sales": [["Item", "Quantity", "Invoice Date"], *rows]}, **options
    )


def make_control_workbook(*rows):
    return make_workbook({"Cover": [["Read me"]], "Sheet1": rows})


def response(*records):
    return json.dumps({"Items": records}).encode()


def item(number, stock):
    return {
        "UID": number,
        "Number": number,
        "Name": "N",
        "IsActive": True,
        "QuantityOnHand": stock,
    }


def write_landing_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


ORDER_LINES = [{"Type": "Transaction", "Item": {"Number": "23-1"}, "BillQuantity": 9}]
ORDER_RESPONSE = response({"UID": "o", "Number": "4417", "Lines": ORDER_LINES})
QUOTE_WORKBOOK = make_workbook(
    {"Q": [*[[]] * 11, band("23-1"), detail("Q", 5), detail("Q", "TBA")]}
)
PERIOD_HEADERS = ["StartDate YYYY-MM-DD", "EndDate YYYY-MM-DD"]
CONTROL_FILES = {
    "report_window.xlsx": make_control_workbook(
        PERIOD_HEADERS, ["2024-01-01", "2024-12-31"]
    ),
    "selected_orders.xlsx": make_control_workbook(["PurchaseOrderNumber"], [4417.0]),
}
EXPORT_FILES = CONTROL_FILES | {
    "invoice_history/a.xlsx": sales(["23-1", 2, 43834], is_1904=True),
    "invoice_recent/a.xlsx": sales(["23-1", 4, "2024-01-06"]),
    "item_records/1.json": response(item("23-1", 6)),
    "purchase_orders/1.json": ORDER_RESPONSE,
    "quote_report/a.xlsx": QUOTE_WORKBOOK,
}
CORRUPT_FILES = {
    "item_records/cut.json": response(item("23-2", 1))[:-3],
    "item_records/empty.json": b"",
    "purchase_orders/refused.json": b'{"Errors": []}',
    "invoice_recent/comma.xlsx": sales(["23-1", "1,200", "2024-01-06"]),
    "quote_report/cut.xlsx": QUOTE_WORKBOOK[:-40],
}


@pytest.mark.parametrize("name", CORRUPT_FILES)
def test_corrupt_input_raises_with_file_name_and_writes_no_output(
    spark, tmp_path, name
):
    data_dir = write_landing_files(tmp_path, EXPORT_FILES | {name: CORRUPT_FILES[name]})
    with pytest.raises(ValueError, match=name.partition("/")[2]):
        replenishment_report(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_corrupt_input_is_quarantined_when_configured(spark, tmp_path):
    data_dir = write_landing_files(tmp_path, EXPORT_FILES | CORRUPT_FILES)
    out_dir = f"{tmp_path}/out"
    report = replenishment_report(
        spark, data_dir, out_dir, rules=Rules(on_unreadable="quarantine")
    )
    quantities_df = report.select("item", "ordered_qty", "sold_qty", "quoted_qty")
    assert collect_sorted_rows(quantities_df) == [("23-1", 9, 6, 5)]
    quarantined = dict(
        collect_sorted_rows(spark.read.parquet(f"{out_dir}/quarantine/*"))
    )
    assert quarantined.pop("comma.xlsx, row 2") == "bad Quantity: 1,200"
    assert list(quarantined) == ["cut.json", "cut.xlsx", "empty.json", "refused.json"]
    with pytest.raises(ValueError, match="malformed"):
        read_item_pages(spark, f"{tmp_path}/item_records")


def test_ingests_workbooks_with_cover_sheets_day_first_dates_and_1904_epoch(
    spark, tmp_path
):
    # The second timestamp does not exist in the session time zone (DST gap).
    recent = sales(
        [" é", 1.5, "15/09/2024"], ["", None, "29/09/2024 02:30:00"], ["a", 1, None]
    )
    data_dir = write_landing_files(
        tmp_path, EXPORT_FILES | {"invoice_recent/a.xlsx": recent}
    )
    with pytest.raises(ValueError, match="a.xlsx, row 2.*15/09/2024"):
        spreadsheet_intake(spark, data_dir)
    assert collect_sorted_rows(
        spreadsheet_intake(spark, data_dir, f"{tmp_path}/out", DAY_FIRST_RULES)
    ) == [
        ("history", "2024-01-05", 1, 1, 2),
        ("orders", "4417", 1, None, None),
        ("recent", "2024-09-15", 1, 1, 1.5),
        ("recent", "2024-09-29", 1, 1, 0),
    ]
    loaded_df = Inputs(spark, f"{tmp_path}/out/tables").table("invoice_recent")
    assert collect_sorted_rows(loaded_df.select("item", "invoice_ts"))[0] == (
        "",
        at("2024-09-29 02:30"),
    )


def test_daily_totals_shuffle_one_row_per_item_and_month(spark, tmp_path):
    days = [f"2024-01-{day:02}" for day in range(1, 32)]
    history = [line(str(i), day, 1) for day in days for i in range(100)]
    totals = compute_ingest_totals(
        Inputs(spark, write_inputs(tmp_path, invoice_history=history))
    )
    assert sorted(totals.collect()) == [("history", day, 100, 100, 100) for day in days]
    assert count_scanned_rows(totals) == len(history)
    assert rows_shuffled(totals) < len(history) / 10


def test_daily_totals_handle_duplicate_lines_and_missing_values(spark, tmp_path):
    history = [
        *[line("a", "2023-12-31 23:59:59", 0.1)] * 3,
        *(line(code, "2024-02-29", None) for code in ("a", "A", "a ", "")),
        line("a", "2024-01-01", float("nan")),
        line("a", "2023-01-01", -2),
        line(None, "2024-01-01", 5),
        line(None, "2024-01-02", 5),
        line("a", None, 5),
    ]
    data_dir = write_inputs(
        tmp_path, invoice_history=history, invoice_recent=history[:1]
    )
    assert collect_sorted_rows(compute_ingest_totals(Inputs(spark, data_dir))) == [
        ("history", "2023-01-01", 1, 1, -2),
        ("history", "2023-12-31", 3, 1, 0.3),
        ("history", "2024-01-01", 1, 1, 0),
        ("history", "2024-02-29", 4, 4, 0),
        ("recent", "2023-12-31", 1, 1, 0.1),
    ]


def test_raw_run_ingests_new_files_on_rerun(spark, tmp_path):
    landing_files = CONTROL_FILES | {
        "workbook_files/sales/a.xlsx": sales(
            ["23-1", 4, "2024-01-06"], ["23-1", "TBA", 45300]
        ),
        "workbook_files/sales/no header.xlsx": make_workbook({"Sales": [["Item"]]}),
        "workbook_files/quotes/a.xlsx": QUOTE_WORKBOOK,
        "item_pages/1_20240920T080000.json": response(item("23-2", 1), item("23-1", 6)),
        "item_pages/2_20240921T080000.json": b"<html>",
        "order_pages/1.json": ORDER_RESPONSE,
    }
    data_dir = write_landing_files(tmp_path, landing_files)
    out_dir = f"{tmp_path}/out"
    with pytest.raises(ValueError, match="no header.xlsx"):
        raw_replenishment_run(spark, data_dir, out_dir, rules=Rules())
    raw_replenishment_run(spark, data_dir, out_dir)

    write_landing_files(
        tmp_path, {"item_pages/3_20240922T080000.json": response(item("23-1", 8))}
    )
    cells = raw_replenishment_run(spark, data_dir, out_dir)
    assert set(
        collect_sorted_rows(cells.select("bad_pages", "bad_files", "bad_sales_rows"))
    ) == {(1, 1, 1)}
    assert collect_sorted_rows(
        cells.selectExpr("item", "stock", "left(label, 7)", "amount")
    ) == [
        ("23-1", 8, "2024-01", 4),
        ("23-1", 8, "4417", 9),
        ("23-1", 8, "Q\n Ordr", 5),
        ("23-1", 8, "active_", 1),
        ("23-1", 8, "avg_per", 4),
        ("23-1", 8, "months_", 2),
        ("23-1", 8, "reorder", 12),
        ("23-1", 8, "total_s", 4),
        ("23-2", 1, "reorder", 0),
    ]
    assert pq.read_table(f"{out_dir}/report")["item"].to_pylist() == ["23-1", "23-2"]
    assert spark.read.parquet(f"{out_dir}/quarantine/quote_rows").count() == 1


def test_raw_run_writes_long_format_when_pivot_limit_is_exceeded(spark, tmp_path):
    two_quotes = make_workbook(
        {"Q": [*[[]] * 11, band("23-1"), detail("Q", 5), detail("R", 7)]}
    )
    landing_files = CONTROL_FILES | {
        "workbook_files/sales/a.xlsx": sales(["23-1", 4, "2024-01-06"]),
        "workbook_files/quotes/a.xlsx": two_quotes,
        "item_pages/1.json": response(item("23-1", 6)),
        "order_pages/1.json": ORDER_RESPONSE,
    }
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "1")
    with pytest.raises(ValueError, match="quote_cells"):
        raw_replenishment_run(
            session, write_landing_files(tmp_path, landing_files), f"{tmp_path}/out"
        )
    cells = spark.read.parquet(f"{tmp_path}/out/quote_cells")
    assert collect_sorted_rows(cells.select("item", "sum_qty")) == [
        ("23-1", 5),
        ("23-1", 7),
    ]
