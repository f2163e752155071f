"""Unit tests for the DataFrame, catalogue, order and quote operators."""

import pytest
from pyspark.sql.functions import col

from shelfwise.operators import catalogue, frames, matrix, orders, quotes, sales
from tests.support.rows import band, detail, line, order, make_quote_file, subtotal
from tests.support.tables import make_arrow_table, collect_sorted_rows


@pytest.fixture
def frame(spark):
    return lambda table_name, rows: spark.createDataFrame(
        make_arrow_table(table_name, rows)
    )


def test_column_selection(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c")
    assert frames.project(df, keep=["c", "a", "b"], drop=["b"]).columns == ["c", "a"]
    assert frames.move_to_end(df, ["b", "a"]).columns == ["c", "b", "a"]


def test_prefix_filters_are_case_sensitive_and_sorting_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("23-x",), ("23-X",), ("24-",)], "item string")
    assert collect_sorted_rows(frames.filter_by_prefix(df, "item", "23-")) == [
        ("23-X",),
        ("23-x",),
    ]
    filtered_df = frames.sort_rows(
        frames.exclude_prefixes(df, "item", ["23-X", "24"]), ["item"]
    )
    assert [row.item for row in filtered_df.collect()] == ["23-x", None]


def test_fill_nulls_with_zero_skips_string_columns(spark):
    df = spark.createDataFrame([(None, None, None)], "a double, b double, c string")
    assert collect_sorted_rows(frames.fill_nulls_with_zero(df, ["a", "c"])) == [
        (0, None, None)
    ]


def test_latest_by_keeps_latest_row_including_nulls(spark):
    rows = [("a", None, "oldest", 1), ("a", 1, "old", 1), ("a", 2, None, 1)]
    df = spark.createDataFrame(rows, "key string, no int, name string, seen int")
    assert collect_sorted_rows(
        frames.latest_by(df, ["key"], ["no"], sums=["seen"])
    ) == [("a", 2, None, 3)]


def test_merge_item_pages_removes_only_exact_duplicates(spark):
    first_df = spark.createDataFrame([("a", None), ("b", 1)], "item string, stock int")
    second_df = spark.createDataFrame([(None, "a"), (2, "b")], "stock int, item string")
    merged_df = catalogue.merge_item_pages(first_df, second_df)
    assert collect_sorted_rows(merged_df) == [("a", None), ("b", 1), ("b", 2)]
    assert collect_sorted_rows(
        catalogue.merge_item_pages(merged_df, second_df)
    ) == collect_sorted_rows(merged_df)


@pytest.mark.parametrize(
    ("rule", "kept"), [("all_nonzero", "ac"), ("sum_rule", "bc"), ("either", "abc")]
)
def test_filter_stocked_items_applies_each_rule(spark, rule, kept):
    rows = [
        ("a", "A1", 0.1, 0.2, -0.4, 0.1),
        ("b", "o/s", 5.0, 0.0, 0.0, 5.0),
        ("c", None, None, 1.0, 1.0, 1.0),
        ("d", "O/S", 5.0, -0.0, 1.0, 6.0),
    ]
    items = spark.createDataFrame(
        rows, ["item", "bin_loc", *catalogue.STOCK_COUNT_COLUMNS]
    )
    assert (
        "".join(
            row[0]
            for row in collect_sorted_rows(catalogue.filter_stocked_items(items, rule))
        )
        == kept
    )


def test_column_names_are_unique_ignoring_case():
    names = matrix.make_column_names("po", ["P1", "p1", "P.1", "P/1", "p1_2"])
    assert names == ["po_P1", "po_p1_2", "po_P_1", "po_P_1_2", "po_p1_2_2"]


def test_collect_labels_raises_when_pivot_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="pivotMaxValues"):
        matrix.collect_labels(spark.range(10_001))


@pytest.mark.parametrize(
    ("on_duplicate", "expected"),
    [
        ("sum", [("even", 10, 0), ("idle", 0, 0), ("uneven", 12, 0)]),
        (
            "fanout",
            [("even", 5, 0), ("idle", 0, 0), ("uneven", 5, 0), ("uneven", 7, 0)],
        ),
    ],
)
def test_join_order_columns_handles_duplicate_order_lines(
    spark, frame, on_duplicate, expected
):
    order_lines = [("even", 5), ("even", 5), ("uneven", 7), ("uneven", 5), ("stray", 1)]
    orders_df = frame(
        "purchase_orders", [order("u1", "P1", *order_lines), order("u2", "P2")]
    )
    report_df = spark.createDataFrame(
        [("even",), ("uneven",), ("idle",)], "item string"
    )
    joined_df = orders.join_order_columns(report_df, orders_df, on_duplicate)
    assert joined_df.columns == ["item", "po_P1", "po_P2"]
    assert collect_sorted_rows(joined_df) == expected


def test_fanout_repeats_other_order_quantity_on_each_row(frame):
    purchases = [order("u1", "P1", ("a", 5), ("a", 7)), order("u2", "P2", ("a", 3))]
    pivoted_df = orders.order_matrix(frame("purchase_orders", purchases), "fanout")
    assert collect_sorted_rows(pivoted_df) == [("a", 5, 3), ("a", 7, 3)]


def test_quantities_beyond_64_bits_are_summed_exactly(frame):
    rows = [
        line("a", "2024-01-01", quantity) for quantity in (1e19, 0.000001, -5e9 - 0.5)
    ]
    total = sales.monthly_sales(frame("invoice_history", rows)).first().quantity
    assert str(total) == "9999999994999999999.500001"


@pytest.mark.parametrize(("agg", "cell"), [("mean", 12.5), ("sum", 25)])
def test_duplicate_quote_quantities_are_truncated_before_aggregation(frame, agg, cell):
    rows = make_quote_file(
        "f", band("a"), detail("Q", "10"), detail("Q", "15.9"), subtotal("25.9")
    )
    quoted_df = quotes.aggregate_quoted_quantities(
        quotes.quote_lines(frame("quote_report", rows))
    )
    assert collect_sorted_rows(quotes.quote_matrix(quoted_df, agg)) == [("a", cell)]


def test_item_forward_fill_is_per_file_and_dropped_rows_still_start_groups(frame):
    rows = make_quote_file(
        "1", band("a"), detail("Q", "1"), detail("Q", None), detail("Q", "2")
    )
    raw_df = frame(
        "quote_report", reversed(rows + make_quote_file("2", detail("Q", "3")))
    )
    lines_df = quotes.quote_lines(raw_df).select("quantity", "item")
    assert collect_sorted_rows(lines_df) == [(1, "a"), (2, "Supplier"), (3, None)]
    assert collect_sorted_rows(
        quotes.find_invalid_rows(raw_df).select("source_file", "row_no")
    ) == [("1", 14)]
    short_preamble_df = quotes.quote_lines(raw_df, preamble_rows=10)
    assert short_preamble_df.filter(col("label").startswith("preamble")).count() == 2
