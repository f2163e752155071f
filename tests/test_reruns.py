"""Tests for rerunning incremental jobs into the same output directory after inputs change."""

from datetime import date

import pyarrow.parquet as pq
from shelfwise.plans.ingest.upserts import catalogue_upsert
from shelfwise.streaming.reordering import stream_reorder_metrics
from shelfwise.streaming.sales_totals import stream_monthly_sales
from tests.support.rows import (
    at,
    band,
    catalogue,
    detail,
    line,
    order,
    page,
    record,
    window,
)
from tests.support.tables import make_arrow_table, collect_sorted_rows, write_inputs
from tests.support.xlsx import make_workbook


def make_order_page(page_id, uid, promised_date, quantity):
    order_lines = [
        {"Type": "Transaction", "Item": {"Number": "23-1"}, "BillQuantity": quantity}
    ]
    return page(
        page_id,
        "2024-09-17",
        {"UID": uid, "PromisedDate": promised_date, "Lines": order_lines},
    )


def make_quote_workbook(file_no):
    content = make_workbook(
        {"Quotes": [*[[]] * 11, band("23-1"), detail("Q", file_no)]}
    )
    return {
        "source_file": f"quotes/{file_no}",
        "landed_at": at("2024-09-17"),
        "content": content,
    }


def replace_table(folder, table_name, rows):
    pq.write_table(make_arrow_table(table_name, rows), f"{folder}/{table_name}.parquet")


STATIC_TABLES = {
    "invoice_history": [line("23-1", "2024-01-05", 1)],
    "item_records": catalogue(record("23-1")),
}
STREAMING_TABLES = {
    "invoice_recent": [line("23-1", "2024-06-10", 5), line("23-1", "2024-06-11", 6)],
    "item_pages": [
        page(i, f"2024-09-2{i}", {"UID": "u", "QuantityOnHand": 0}) for i in (1, 2)
    ],
    "order_pages": [make_order_page(i, str(i), "2024-10-01", 5) for i in (1, 2)],
    "workbook_files": [make_quote_workbook(i) for i in (1, 2)],
}


def test_new_workbooks_load_incrementally_and_modified_workbook_triggers_rebuild(
    spark, tmp_path
):
    def run_job(**quantities):
        for name, quantity in quantities.items():
            sheet = [
                ["Item", "Quantity", "Invoice Date"],
                ["23-1", quantity, "2024-06-10"],
            ]
            (tmp_path / f"invoice_recent/{name} [1].xlsx").write_bytes(
                make_workbook({"Sales": sheet})
            )
        totals_df = stream_monthly_sales(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_sorted_rows(totals_df.select("quantity", "line_count"))

    (tmp_path / "invoice_recent").mkdir()
    assert run_job() == []
    assert run_job(north=1) == [(1, 1)]
    assert run_job(south=2) == run_job() == [(3, 2)]
    assert not list(tmp_path.glob("out/generation-*"))
    assert run_job(north=40) == [(42, 2)]


def test_rerun_applies_report_window_and_catalogue_changes(spark, tmp_path):
    def run_job():
        metrics_df = stream_reorder_metrics(spark, data_dir, f"{tmp_path}/out")
        return collect_sorted_rows(metrics_df.select("stock", "reorder_qty"))

    data_dir = write_inputs(
        tmp_path, **STATIC_TABLES, invoice_recent=STREAMING_TABLES["invoice_recent"][:1]
    )
    assert run_job() == [(0, 9)]
    replace_table(data_dir, "report_window", window("2024-02-01", "2024-08-31"))
    assert run_job() == [(0, 15)]
    replace_table(data_dir, "item_records", catalogue(record("23-1", stock=7.0)))
    assert run_job() == [(7, 15)]


def test_upsert_parses_and_writes_only_new_pages(spark, tmp_path):
    def count_stored_rows(folder):
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(f"{out_dir}/{folder}")
            .count()
        )

    pages = [
        page(page_id, "2024-09-17", {"UID": f"u{page_id}"})
        for page_id in (1, 3, -(2**62), 2**62 + 1, 2)
    ]
    # Simulate a malformed response with a synthetic body.
    pages[0]["body"] = "<html>"
    data_dir = write_inputs(tmp_path, item_pages=pages[:-1])
    out_dir = f"{tmp_path}/out"
    catalogue_upsert(spark, data_dir, out_dir)
    replace_table(data_dir, "item_pages", pages)
    assert catalogue_upsert(spark, data_dir, out_dir).count() == 4
    assert (count_stored_rows("catalogue"), count_stored_rows("quarantine")) == (4, 1)
