"""Test reruns, failure recovery and late-arriving data in jobs that maintain a stored table."""

from datetime import date
from functools import partial

import pytest

from shelfwise.plans.audits import sales as audits
from shelfwise.plans.catalogue.stock import daily_stock_list
from shelfwise.plans.ingest import sales
from shelfwise.plans.ingest.upserts import catalogue_upsert, purchase_order_upsert
from shelfwise.sources.schemas import INVOICE_RECENT_SCHEMA
from tests.support.rows import at, catalogue, line, order, page, record
from tests.support.tables import make_arrow_table, collect_sorted_rows, write_inputs

FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (2, 3, 4))


def test_rollover_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    history = [
        line("a", "2024-02-20", 1),
        line("a", "2024-03-01", 2),
        line("a", "2024-03-20", 4),
    ]
    recent = [line("a", "2024-03-20 09:00", 8)] * 2
    recent += [line(None, "2024-04-01", 1), line("a", None, 1)]
    data_dir = write_inputs(tmp_path, invoice_history=history, invoice_recent=recent)
    out_dir = f"{tmp_path}/out"
    replace_partitions = sales.replace_partitions

    def fail_after_partial_overwrite(lines_df, path, column):
        recent_df = lines_df.filter("source = 'recent'")
        if recent_df.isEmpty():
            return replace_partitions(lines_df, path, column)
        replace_partitions(recent_df, path, column)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sales, "replace_partitions", fail_after_partial_overwrite)
        sales.sales_history_rollover(spark, data_dir, out_dir)

    stored_df = sales.sales_history_rollover(spark, data_dir, out_dir)
    expected = [
        ("a", FEBRUARY, 1, 0, 1),
        ("a", MARCH, 1, 2, 18),
        (None, APRIL, 0, 1, 1),
    ]
    assert collect_sorted_rows(stored_df) == expected
    assert spark.read.parquet(f"{out_dir}/quarantine/undated_sales").count() == 1


def test_late_lines_update_invoice_month_and_batch_replay_is_idempotent(
    spark, tmp_path
):
    rows = [
        line("a", "2024-03-05", 0.1, posted_at=at("2024-03-05")),
        line("a", "2024-03-06", 0.2, posted_at=at("2024-07-01")),
        line("a", "2024-03-07", None),
    ]
    lines_df = spark.createDataFrame(
        make_arrow_table("invoice_recent", rows), INVOICE_RECENT_SCHEMA
    )
    batches = list(sales.split_into_quarterly_batches(lines_df))
    totals = sales.MonthlyTotals(spark, str(tmp_path))
    # Simulate an earlier run that processed the second batch before its quarter was complete.
    totals.add("posted_2024-07-01", lines_df.filter("quantity = 0.1"))
    for batch_id, batch_df in batches * 2:
        totals.add(batch_id, batch_df)
    expected_batch_ids = ["posted_2024-01-01", "posted_2024-07-01", "posted_never"]
    assert [batch_id for batch_id, _ in batches] == expected_batch_ids
    merged_df = totals.read().selectExpr(
        "month", "double(quantity)", "line_count", "last_posted_at"
    )
    assert collect_sorted_rows(merged_df) == [(MARCH, 0.3, 3, at("2024-07-01"))]


def test_upsert_of_late_page_does_not_overwrite_newer_record(spark, tmp_path):
    def run_upsert(*pages):
        data_dir = write_inputs(tmp_path, without=["item_records"], item_pages=pages)
        merged_df = catalogue_upsert(spark, data_dir, f"{tmp_path}/out", batches=1)
        return collect_sorted_rows(
            merged_df.select("uid", "item_name", "stock", "change")
        )

    write_inputs(tmp_path, item_records=catalogue(record("a")))
    newer_page = page(1, "2024-09-20", {"UID": "uid-a", "Name": "New"})
    late_page = page(
        2,
        "2024-09-18",
        {"UID": "uid-a", "Name": "Old"},
        {"UID": "uid-b", "Name": "Vase"},
    )
    updated_row = ("uid-a", "New", None, "updated")
    assert run_upsert(newer_page) == [updated_row]
    assert run_upsert(newer_page, late_page) == [
        updated_row,
        ("uid-b", "Vase", None, "inserted"),
    ]


def test_amendment_without_lines_deletes_stored_lines(spark, tmp_path):
    stored_orders = [order("emptied", "P1", ("a", 5)), order("kept", "P1", ("a", 7))]
    amendments = [page(1, "2024-09-20", {"UID": "emptied", "Lines": []})]
    data_dir = write_inputs(
        tmp_path, purchase_orders=stored_orders, order_pages=amendments
    )
    lines_df = purchase_order_upsert(spark, data_dir)
    assert collect_sorted_rows(lines_df) == [("kept", 2, "P1", None, "a", 7, None)]


def test_stock_list_rerun_overwrites_only_reprocessed_dates(spark, tmp_path):
    def run_stock_list(*fetches):
        pages = [
            page(page_id, day, {"UID": item, "Number": item, "IsActive": True})
            for page_id, (day, item) in enumerate(fetches)
        ]
        stock_df = daily_stock_list(
            spark, write_inputs(tmp_path, item_pages=pages), f"{tmp_path}/out"
        )
        return [
            (str(day), item)
            for day, item in collect_sorted_rows(stock_df.select("list_date", "item"))
        ]

    run_stock_list(
        ("2024-09-17", "23-1"), ("2024-09-18", "23-2"), ("2024-09-19", "23-2")
    )
    rows = run_stock_list(("2024-09-18", "23-3"), ("2024-09-19", "24-not listed"))
    assert rows == [("2024-09-17", "23-1"), ("2024-09-18", "23-3")]


@pytest.mark.parametrize("limit", [0, 1000])
def test_excluded_lines_are_written_with_reason(
    spark, awkward_dir, tmp_path, monkeypatch, limit
):
    with_broadcast_limit = partial(audits.left_out_lines, max_broadcast_items=limit)
    monkeypatch.setattr(audits, "left_out_lines", with_broadcast_limit)
    totals_df = audits.sales_line_disposition(spark, awkward_dir, str(tmp_path))
    expected = collect_sorted_rows(
        totals_df.filter("reason != 'counted'").groupBy("reason").sum("line_count")
    )
    assert len(expected) >= 6
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/left_out").groupBy("reason").count()
        )
        == expected
    )
