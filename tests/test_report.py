"""End-to-end replenishment report tests on a small dataset with hand-calculated results."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from shelfwise import Rules
from shelfwise.operators.matrix import get_pivot_columns
from shelfwise.plans.replenishment import report
from shelfwise.plans.replenishment.metrics import reorder_metrics
from shelfwise.sources.reports import read_snapshot
from tests.support.rows import (
    band,
    catalogue,
    detail,
    line,
    order,
    make_quote_file,
    record,
    subtotal,
    window,
)
from tests.support.tables import collect_sorted_rows, write_inputs
from tests.support.xlsx import make_workbook

QUOTE_ROWS = [band("23-A"), detail("Q1", "10"), detail("Q1", "15.9"), subtotal("25.9")]
QUOTE_ROWS += [band("23-B"), detail("Q2", "8", memo=None)]
INPUT_TABLES = {
    "report_window": window("2021-01-01", "2021-03-31"),
    "item_records": catalogue(
        record("23-A", "Mug", 25),
        record("23-B", "Standard Lamp", 7),
        record("23-C", "Vase", 4),
        record("23-D", "Tray", 9, is_active=False),
        record("23-X1", "Old", 1),
        record("23-x2", "Older", 1),
        record("24-E", "Other", 1),
    ),
    "invoice_history": [line("23-A", "2020-12-31", 50), line("23-A", "2021-01-01", 4)],
    "invoice_recent": [
        line("23-A", "2021-01-01", 4),
        line("23-A", "2021-01-20", 1),
        line("23-A", "2021-03-31", 12),
        line("23-A", "2021-03-31 09:00", 99),
        line("23-B", "2021-02-10", 5.5),
        line("23-B", "2021-03-02", -2),
        line("23-D", "2021-02-10", 3),
        line("23-x2", "2021-02-10", 3),
        line(None, "2021-02-10", 3),
    ],
    "purchase_orders": [
        order("1", "P1", ("23-A", 100), ("23-Z", 5)),
        order("2", "P2", ("23-B", 40)),
    ],
    "selected_orders": [{"po_number": "P1"}],
    "quote_report": make_quote_file("quotes", *QUOTE_ROWS),
}

EXPECTED_COLUMNS = """
    item item_name stock po_P1 m_2021_01 m_2021_02 m_2021_03
    total_sales active_months avg_per_month months_supply reorder_qty quote_1
""".split()
EXPECTED_ROWS = [
    ("23-A", "Mug", 25, 100, 9, 0, 12, 21, 2, 10, 2, 30, 12.5),
    ("23-B", "Standard Lamp", 7, 0, 0, 5.5, -2, 3, 1, 3, 2, 9, 0),
    ("23-C", "Vase", 4, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
]
ORDER_CAPTION = "P1\n Ordr Dt:None\n ETA:None\n ETD:None\n Cont. Size:None"
QUOTE_CAPTION = "Q1\n Ordr Dt:c\n ETA:d\n ETD:m\n Cont. Size20ft"
RUN_DATE = date(2021, 4, 1)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def test_rerun_recovers_from_failure_after_snapshot_write(
    spark, tmp_path, out_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    data_dir = write_inputs(tmp_path, **INPUT_TABLES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report, "build_report", raise_interrupted)
        report.replenishment_report(spark, data_dir, out_dir, RUN_DATE)

    report.replenishment_report(spark, data_dir, out_dir, RUN_DATE)

    report_df = spark.read.parquet(f"{out_dir}/report")
    assert (report_df.columns, collect_sorted_rows(report_df)) == (
        EXPECTED_COLUMNS,
        EXPECTED_ROWS,
    )
    first, *_, last = get_pivot_columns(report_df)
    assert (first.caption, last.caption) == (ORDER_CAPTION, QUOTE_CAPTION)
    assert [partition.name for partition in Path(out_dir, "snapshots").iterdir()] == [
        "run_date=2021-04-01"
    ]
    snapshot = read_snapshot(spark, f"{out_dir}/snapshots", RUN_DATE)
    assert collect_sorted_rows(snapshot) == [row[:-1] for row in EXPECTED_ROWS]


def test_csv_export_is_sorted_uses_caption_headers_and_overwrites_output(
    spark, tmp_path, out_dir
):
    export_dir = Path(out_dir, "report_csv")
    export_dir.mkdir(parents=True)
    (export_dir / "part-99999.csv").write_text("item\nstale\n")

    report.replenishment_report_export(
        spark, write_inputs(tmp_path, **INPUT_TABLES), out_dir
    )

    file_lines = [
        path.read_text().splitlines(True) for path in sorted(export_dir.glob("*.csv"))
    ]
    csv_parts = [list(csv.reader(lines)) for lines in file_lines]
    header = [
        *EXPECTED_COLUMNS[:3],
        ORDER_CAPTION,
        "2021-01",
        "2021-02",
        "2021-03",
        *EXPECTED_COLUMNS[7:12],
    ]
    assert all(part[0] == [*header, QUOTE_CAPTION] for part in csv_parts)
    assert [
        (*row[:2], *map(float, row[2:])) for part in csv_parts for row in part[1:]
    ] == EXPECTED_ROWS


def test_report_reads_raw_workbooks_and_json_responses(spark, tmp_path, out_dir):
    def make_sales_sheet(lines):
        rows = ([row["quantity"], str(row["invoice_ts"]), row["item"]] for row in lines)
        return [["Quantity", "Invoice Date", "Item"], *rows]

    sheets = {
        "invoice_history": make_sales_sheet(INPUT_TABLES["invoice_history"]),
        "invoice_recent": make_sales_sheet(INPUT_TABLES["invoice_recent"]),
        "report_window": [
            ["StartDate YYYY-MM-DD", "EndDate YYYY-MM-DD"],
            [44197, "2021-03-31"],
        ],
        "selected_orders": [["PurchaseOrderNumber"], ["P1"]],
        "quote_report": [["Open quotes"], *[[]] * 10, *QUOTE_ROWS],
    }
    for name, rows in sheets.items():
        (tmp_path / f"{name}.xlsx").write_bytes(make_workbook({"Sheet1": rows}))
    field_map = {
        "UID": "uid",
        "Number": "item",
        "Name": "item_name",
        "IsActive": "is_active",
    }
    field_map["QuantityOnHand"] = "stock"
    items = [
        {key: row[name] for key, name in field_map.items()}
        for row in INPUT_TABLES["item_records"]
    ]
    order_lines = [
        {"Type": "Transaction", "Item": {"Number": "23-A"}, "BillQuantity": 100}
    ]
    responses = {
        "item_records/ascending.json": items[:4],
        "item_records/descending.json": items[:0:-1],
        "purchase_orders/1.json": [{"UID": "1", "Number": "P1", "Lines": order_lines}],
    }
    for name, records in responses.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(json.dumps({"Items": records}))

    report.replenishment_report(spark, str(tmp_path), out_dir)

    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/report")) == EXPECTED_ROWS


def test_zero_filled_month_column_is_added_for_unplanned_but_not_unlisted_items(
    spark, tmp_path, out_dir
):
    sales = [line("23-A", "2021-01-05", 1), line("23-x2", "2021-02-05", 1)]
    sales += [line("23-X1", "2021-03-05", 1), line("23-D", "2021-03-05", 1)]
    data_dir = write_inputs(tmp_path, **INPUT_TABLES | {"invoice_recent": sales})
    report.replenishment_plan(spark, data_dir, out_dir, RUN_DATE)
    snapshot = read_snapshot(spark, f"{out_dir}/snapshots", RUN_DATE)
    assert [column.label for column in get_pivot_columns(snapshot, "month")] == [
        "2021-01",
        "2021-02",
    ]
    assert collect_sorted_rows(snapshot.select("m_2021_02")) == [(0,)] * 3


def test_rules_configure_family_prefix_and_cover_months(spark, tmp_path):
    rules = Rules(family_prefix="23-x", unplanned_prefixes=(), cover_months=6)
    metrics_df = reorder_metrics(spark, write_inputs(tmp_path, **INPUT_TABLES), rules)
    assert collect_sorted_rows(metrics_df) == [("23-x2", "Older", 1, 3, 1, 3, 0, 18)]


def test_rules_configure_duplicate_line_handling(spark, tmp_path):
    purchases = [order("1", "P1", ("23-A", 5), ("23-A", 7))]
    data_dir = write_inputs(tmp_path, **INPUT_TABLES | {"purchase_orders": purchases})
    rules = Rules(repeated_order_lines="fanout", repeated_quote_lines="sum")
    item_df = report.replenishment_report(spark, data_dir, rules=rules).filter(
        "item = '23-A'"
    )
    quantities_df = item_df.select("ordered_qty", "total_sales", "quoted_qty")
    assert collect_sorted_rows(quantities_df) == [(5, 21, 25), (7, 21, 25)]


@pytest.mark.parametrize("rows", [0, 2])
def test_report_window_requires_exactly_one_row(spark, tmp_path, rows):
    data_dir = write_inputs(
        tmp_path, report_window=INPUT_TABLES["report_window"] * rows
    )
    with pytest.raises(ValueError, match="exactly one row"):
        report.replenishment_report(spark, data_dir)
