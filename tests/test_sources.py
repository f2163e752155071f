"""Test reading and writing tables, snapshots, JSON pages and keyed tables."""

import math
from dataclasses import replace
from datetime import date, datetime

import pytest
from shelfwise.plans.catalogue.selections import items_without_rejects
from shelfwise.plans.ingest.pages import read_item_pages
from shelfwise.sources import files, pages, reports
from shelfwise.sources.tables import read_table, write_table
from tests.support.rows import catalogue, page, record
from tests.support.tables import (
    make_arrow_table,
    assert_tables_equal,
    collect_sorted_rows,
    write_inputs,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    '"',
    'a,"b"',
    "one\ntwo\r\nthree\r",
    "\\N",
    "ends\\",
]
EDGE_CASE_STRINGS += ["#", "箱\U0001f4e6"]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_table_round_trips_from_first_existing_path(spark, tmp_path, fmt):
    numbers = [None, math.nan, math.inf, -math.inf, 0.1, 1e-7, -3.0, 1e21, 0.0, 2.5]
    timestamps = [None, datetime(2024, 9, 29, 2, 30, 0, 1)] * 5
    df = spark.createDataFrame(
        zip(EDGE_CASE_STRINGS, numbers, timestamps),
        "t string, n double, m timestamp_ntz",
    )
    write_table(df, f"{tmp_path}/second", fmt)
    write_table(df.limit(1), f"{tmp_path}/third", fmt)
    candidate_paths = [f"{tmp_path}/{name}" for name in ("first", "second", "third")]
    assert_tables_equal(
        read_table(spark, candidate_paths, df.schema, fmt), df.toArrow()
    )


# The corrupt file contents are synthetic.
@pytest.mark.parametrize(
    ("fmt", "content"),
    [
        ("parquet", "junk"),
        ("csv", "id\nseven\n"),
        ("csv", "other\n7\n"),
        ("json", '{"id": '),
    ],
)
def test_corrupt_file_raises_instead_of_falling_back(spark, tmp_path, fmt, content):
    (tmp_path / "first").write_text(content)
    write_table(spark.range(1), f"{tmp_path}/second", fmt)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(
            spark, [f"{tmp_path}/first", f"{tmp_path}/second"], "id long", fmt
        ).collect()


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_report_does_not_overwrite_non_table_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        reports.write_report(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_missing_table_error_lists_all_candidate_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="here.*there"):
        read_table(spark, [f"{tmp_path}/here", f"{tmp_path}/there"], "id long")


def test_reads_json_input_and_tolerates_missing_reject_list(spark, tmp_path):
    records_df = spark.createDataFrame(
        make_arrow_table("item_records", catalogue(record("23-1")))
    )
    write_table(records_df, f"{tmp_path}/item_records.json", "json")
    assert collect_sorted_rows(items_without_rejects(spark, str(tmp_path))) == [
        ("23-1", "Mug", 0)
    ]


def test_rerun_overwrites_only_its_own_snapshot_even_when_empty(spark, tmp_path):
    monday, tuesday, wednesday = (date(2024, 9, day) for day in (16, 17, 18))
    for day, row_count in [
        (monday, 1),
        (tuesday, 3),
        (wednesday, 3),
        (tuesday, 1),
        (wednesday, 0),
    ]:
        reports.write_snapshot(spark.range(row_count), str(tmp_path), day)
    snapshots_df = reports.read_snapshots(spark, str(tmp_path), "id long")
    assert collect_sorted_rows(snapshots_df) == [(0, monday), (0, tuesday)]


# The invalid response bodies are synthetic.
EXPECTED_ERRORS_BY_BODY = {
    '{"Items": [{"UID": "a"}]}': None,
    ' {\n "\\u0049tems" : [ {"UID": "b", "QuantityOnHand": "many", "CustomField1": 7} ] } ': None,
    None: "missing",
    "": "malformed",
    '{"Items": [{"UID": "cut"}]': "malformed",
    '{"Items": [{"UID": "tail"}]}}': "malformed",
    '{"Items": [{"UID": "twice"}]}{"Items": []}': "malformed",
    '[{"Items": [{"UID": "wrapped"}]}]': "malformed",
    '{"Items": [{"UID": "stray member"}]}, "Count": 1': "malformed",
    '{"Errors": [{"Name": "TooManyCalls"}]}': "error",
    '{"Items": {"UID": "no array"}}': "error",
}


def test_invalid_pages_yield_no_records_and_are_quarantined(spark, tmp_path):
    raw_pages = [
        page(i, "2024-09-17") | {"body": body}
        for i, body in enumerate(EXPECTED_ERRORS_BY_BODY)
    ]
    records_df = read_item_pages(
        spark, write_inputs(tmp_path, item_pages=raw_pages), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(records_df.select("page_id", "uid")) == [
        (0, "a"),
        (1, "b"),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/item_pages")
    expected = [
        (i, body, error)
        for i, (body, error) in enumerate(EXPECTED_ERRORS_BY_BODY.items())
        if error
    ]
    assert (
        collect_sorted_rows(quarantined_df.select("page_id", "body", "problem"))
        == expected
    )


def test_page_id_and_fetch_time_are_parsed_from_filename(spark, tmp_path):
    body = '{"Items": [{"UID": "é", "Supplier": {"Name": "North"}}]}'
    (tmp_path / "0012_20240929T023000.json").write_text(body, encoding="utf-8")
    orders_df = pages.read_order_pages(spark, str(tmp_path))
    expected = [(12, datetime(2024, 9, 29, 2, 30), "é", "North")]
    assert (
        collect_sorted_rows(
            orders_df.select("page_id", "fetched_at", "uid", "supplier")
        )
        == expected
    )


@pytest.fixture
def totals(spark):
    return lambda **values: spark.createDataFrame(
        values.items(), "key string, total long"
    )


def test_large_csv_export_is_read_into_multiple_partitions(spark, tmp_path):
    source_df = spark.range(600_000, numPartitions=1).selectExpr(
        "id", "'two\\nlines' AS memo"
    )
    write_table(source_df, f"{tmp_path}/export", "csv")
    loaded_df = read_table(spark, [f"{tmp_path}/export"], source_df.schema, "csv")
    by_partition = loaded_df.selectExpr("spark_partition_id() AS task", "memo").groupBy(
        "task", "memo"
    )
    _, memos, counts = zip(*by_partition.count().collect())
    assert (
        set(memos) == {"two\nlines"}
        and sum(counts) == 600_000
        and max(counts) <= 250_000
    )
