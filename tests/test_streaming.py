"""Test streaming jobs across stops, restarts and newly arriving input."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from shelfwise.sources import files
from shelfwise.sources.folders import read_input_stream
from shelfwise.streaming.reordering import DemandSurges, stream_demand_surges
from shelfwise.streaming.sales_totals import SlidingDemand, stream_monthly_sales
from shelfwise.streaming.stock import stream_current_stock, stream_stockout_spells
from tests.support.rows import at, line, page
from tests.support.tables import make_arrow_table, collect_sorted_rows, write_inputs


class LandingZone:
    """Input directory with static tables and one streaming table that files are appended to."""

    def __init__(self, tmp_path, stream_table, **at_rest):
        self.streamed = stream_table
        self.folder = tmp_path / f"{stream_table}.parquet"
        self.folder.mkdir()
        self.dirs = (
            write_inputs(tmp_path, without=[stream_table], **at_rest),
            f"{tmp_path}/out",
        )

    def add(self, *rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        pq.write_table(
            make_arrow_table(self.streamed, rows), self.folder / f"_{filename}"
        )
        (self.folder / f"_{filename}").rename(self.folder / filename)


def test_late_readings_split_stockout_period_and_update_its_start(spark, tmp_path):
    def make_stock_pages(stock_by_day):
        for day, stock in stock_by_day.items():
            yield page(day, f"2024-09-{day}", {"UID": "u", "QuantityOnHand": stock})

    def run_stockout_stream():
        result_df = stream_stockout_spells(spark, *landing.dirs)
        return collect_sorted_rows(
            result_df.selectExpr(
                "day(out_at)", "day(back_at)", "readings", "lowest_stock"
            )
        )

    landing = LandingZone(tmp_path, "item_pages")
    landing.add(*make_stock_pages({20: 0, 24: -2}))
    assert run_stockout_stream() == [(20, None, 2, -2)]
    landing.add(*make_stock_pages({18: -1, 22: 5}))
    assert run_stockout_stream() == [(18, 22, 2, -1), (24, None, 1, -2)]


def test_alert_is_written_immediately_and_updated_by_late_data(spark, tmp_path):
    landing = LandingZone(
        tmp_path, "invoice_recent", invoice_history=[line("a", "2024-01-05", 2)]
    )
    landing.add(
        line("a", "2024-06-10", 6),
        line("a", "2024-06-20", 1),
        line("a", "2024-07-01", 6),
    )
    alerts_df = stream_demand_surges(spark, *landing.dirs)
    assert collect_sorted_rows(alerts_df) == [
        ("a", date(2024, 6, 1), 6, 7, at("2024-06-20"))
    ]
    landing.add(line("a", "2024-06-02", 0.5), line("a", "2024-06-03", -9))
    alerts_df = stream_demand_surges(spark, *landing.dirs)
    assert collect_sorted_rows(alerts_df) == [
        ("a", date(2024, 6, 1), 6, 7.5, at("2024-06-10"))
    ]


def sales_lines(spark, *rows):
    return spark.createDataFrame(
        rows, "item string, invoice_ts timestamp_ntz, quantity double"
    )


def test_alerts_count_duplicates_but_skip_ineligible_lines_and_replayed_batches(
    spark, tmp_path
):
    job = DemandSurges(spark, str(tmp_path))
    job.load(
        sales_lines(spark, line("", "2024-01-05", 2.0), line(None, "2024-01-05", 1.0))
    )
    ineligible = [
        line(None, "2024-06-01", 9.0),
        line("", None, 9.0),
        line("new", "2024-06-01", 9.0),
    ]
    ineligible += [
        line("", "2024-06-01", value)
        for value in (None, float("nan"), float("inf"), -9.0)
    ]
    lines_df = sales_lines(spark, *ineligible, *[line("", "2024-06-10", 3.5)] * 2)
    for batch_id, batch_df in [(0, sales_lines(spark)), (1, lines_df), (1, lines_df)]:
        job.apply(batch_df, batch_id)
    assert collect_sorted_rows(job.result()) == [
        ("", date(2024, 6, 1), 6, 7, at("2024-06-10"))
    ]


def test_incomplete_lines_are_quarantined(spark, tmp_path):
    landing = LandingZone(tmp_path, "invoice_recent")
    landing.add(
        line("a", "2024-06-10", 1), line(None, "2024-06-10", 2), line("a", None, 3)
    )
    assert stream_monthly_sales(spark, *landing.dirs).count() == 1
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/sales_lines")
    assert collect_sorted_rows(quarantined_df.select("quantity")) == [(2,), (3,)]


def test_running_query_processes_new_files(spark, tmp_path):
    landing = LandingZone(tmp_path, "invoice_recent")
    job = SlidingDemand(spark, f"{tmp_path}/out")
    stream_df = read_input_stream(
        spark, str(landing.folder), "invoice_recent", files_per_batch=1
    )
    (query,) = job.start(stream_df, every="1 second")
    try:
        for expected in (1, 2):
            landing.add(line("a", "2024-09-16", 1))
            query.processAllAvailable()
            assert (
                collect_sorted_rows(job.result().select("quantity"))
                == [(expected,)] * 4
            )
    finally:
        query.stop()


def test_raw_response_files_are_ingested_regardless_of_file_age(spark, tmp_path):
    def write_response_file(filename, stock):
        path = tmp_path / "item_pages" / filename
        path.parent.mkdir(exist_ok=True)
        path.write_text(page(0, None, {"UID": "u", "QuantityOnHand": stock})["body"])
        return path

    write_response_file("1_20240920T080000.json", 5)
    stream_current_stock(spark, str(tmp_path), f"{tmp_path}/out")
    os.utime(write_response_file("2_20240918T080000.json", 9), (86400, 86400))
    stock_df = stream_current_stock(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_rows(stock_df.select("stock", "readings")) == [(5, 2)]
