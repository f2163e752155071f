"""Test jobs on small synthetic inputs against hand-calculated results."""

from datetime import date

import pytest

from shelfwise.jobs import discover_jobs
from shelfwise.plans.demand.baskets import find_frequent_pairs
from tests.support.rows import (
    at,
    band,
    catalogue,
    detail,
    line,
    order,
    page,
    make_quote_file,
    record,
)
from tests.support.rows import window as period
from tests.support.tables import collect_sorted_rows, write_inputs

JOBS = discover_jobs()
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *columns, **tables):
        tables.setdefault("report_window", period("2024-01-01", "2024-05-31"))
        result_df = JOBS[name](spark, write_inputs(tmp_path, **tables))
        return collect_sorted_rows(result_df.selectExpr(*columns or ["*"]))

    return run_job


def make_monthly_sales(item, *quantities):
    return [
        line(item, f"2024-{month:02}-10", qty)
        for month, qty in enumerate(quantities, 1)
    ]


def due(uid, day, *order_lines, **more):
    return order(uid, f"P{uid}", *order_lines, promised_date=day, **more)


def test_stock_list(run):
    records = catalogue(
        record("23-1", price="$10.02 ea", bin_loc="A1"),
        record("23-1", price="$10.02 ea", bin_loc="A1"),
        record("23-2", "Standard Lamp", price="$1,250.00", bin_loc=None),
        record("23-PACK P", price="$5"),
        record("23-x", stock=1.0),
        record("23-x", stock=2.0),
        record("23-X"),
        record("23-3", is_active=None),
    )
    columns = ("item", "stock", "bin_loc", "wholesale_price", "bale_price")
    assert run("stock_list", *columns, item_records=records) == [
        ("23-1", 0, "A1", "$10.02", "$7.51"),
        ("23-2", 0, "None", "$250.0", "$250.0"),
        ("23-PACK P", 0, "", None, None),
        ("23-x", 1, "", "$0.0", "$0.0"),
        ("23-x", 2, "", "$0.0", "$0.0"),
    ]


def test_sales_matrix(run):
    lines = [line("23-1", "2024-01-01", 2), line("23-1", "2024-05-31", None)]
    lines += [
        line("23-1", "2024-05-31 00:00:01", 9),
        line("23-unnamed", "2024-03-01", 9),
    ]
    records = catalogue(record("23-1"), record("23-2"), record("23-unnamed", None))
    cells = run(
        "sales_matrix",
        item_records=records,
        invoice_history=lines,
        invoice_recent=lines,
    )
    assert cells == [
        ("23-1", JANUARY, "m_2024_01", 1, 4),
        ("23-1", MAY, "m_2024_05", 2, 0),
        ("23-2", JANUARY, "m_2024_01", 1, 0),
        ("23-2", MAY, "m_2024_05", 2, 0),
    ]


MATRIX_TABLES = {
    "purchase_orders": [
        order("1", "P1", ("a", 5), ("a", None), (None, 1)),
        order("2", "P1", ("a", 2)),
        order("3", "p1"),
        order("4", "P2", ("b", 1)),
    ],
    "selected_orders": [
        {"po_number": number} for number in ("P1", "P1", "p1", "P2 ", None)
    ],
    "quote_report": make_quote_file(
        "f",
        band("a"),
        detail("Q", "1"),
        detail("Q", "4.9"),
        band("b"),
        detail("R", "-2.5"),
    ),
}


def test_order_matrix(run):
    assert run("order_matrix", **MATRIX_TABLES) == [
        ("a", "P1", 1, 7, 3),
        ("a", "p1", 2, 0, 0),
    ]


def test_quote_matrix_returns_cells_and_writes_pivot_table(spark, tmp_path):
    cells_df = JOBS["quote_matrix"](
        spark, write_inputs(tmp_path, **MATRIX_TABLES), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(cells_df.drop("label")) == [
        ("a", 1, 2.5, 5, 2),
        ("b", 2, -2, -2, 1),
    ]
    pivoted_df = spark.read.parquet(f"{tmp_path}/out/quote_matrix")
    assert collect_sorted_rows(pivoted_df) == [("a", 2.5, 0), ("b", 0, -2)]


@pytest.mark.parametrize("job", ["{}_matrix", "replenishment_report"])
@pytest.mark.parametrize(("kind", "cells"), [("order", 1), ("quote", 2)])
def test_long_format_is_written_when_pivot_limit_is_exceeded(
    spark, tmp_path, job, kind, cells
):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "1")
    with pytest.raises(ValueError, match=f"{kind}_cells"):
        JOBS[job.format(kind)](
            session, write_inputs(tmp_path, **MATRIX_TABLES), f"{tmp_path}/out"
        )
    assert spark.read.parquet(f"{tmp_path}/out/{kind}_cells").count() == cells


PURCHASING_TABLES = {
    "item_records": catalogue(
        record("23-1", stock=4.5, bale_qty="12", weight="6"),
        record("23-2", stock=30.0),
        record("23-3", stock=None, bale_qty="24 pcs", weight="2"),
        record("23-4"),
        record("23-5"),
    ),
    "invoice_history": [
        row for i in range(1, 6) for row in make_monthly_sales(f"23-{i}", 10)
    ],
    "purchase_orders": [
        order("b", "P1", ("23-1", 1), supplier="South", comment="01/02/24"),
        order("a", "P2", ("23-1", 9), supplier="North", comment="01/02/2024"),
        order("c", "P3", ("23-1", 9), ("23-3", 9), supplier="North"),
        order(
            "d", "P4", ("23-1", 0), ("23-4", -1), supplier="West", comment="01/03/24"
        ),
    ],
    "selected_orders": [{"po_number": "P1"}],
    "reject_list": [{"item": item} for item in ("23-5", "23-5", "23-4 ", None)],
    "quote_report": make_quote_file(
        "f",
        band("23-1"),
        detail("late", "50", promised="TBA"),
        detail("soon", "20", promised="01/10/24"),
        band("23-3"),
        detail("soon", "10", promised="01/10/24"),
    ),
}


def test_net_reorder_proposal(run):
    assert run("net_reorder_proposal", **PURCHASING_TABLES) == [
        ("23-1", 4.5, 30, 1, 24.5, 12, 3, 36),
        *((f"23-{i}", 0, 30, 0, 30, 1, 30, 30) for i in (3, 4, 5)),
    ]


def test_quote_allocation(run):
    columns = ("item", "step", "left(label, 4)", "take_qty")
    assert run("quote_allocation", *columns, **PURCHASING_TABLES) == [
        ("23-1", 1, "soon", 20),
        ("23-1", 2, "late", 16),
        ("23-3", 1, "soon", 10),
        ("23-3", 2, None, 20),
        ("23-4", 1, None, 30),
        ("23-5", 1, None, 30),
    ]


def test_supplier_order_drafts(run):
    assert run("supplier_order_drafts", **PURCHASING_TABLES) == [
        ("23-1", "North", 1, "P2", 36, 18, 2, 78),
        ("23-3", "North", 2, "P3", 30, 60, 2, 78),
        ("23-4", None, 1, None, 30, None, 1, 0),
    ]


def test_reorder_points(run):
    purchases = [due("1", "2024-04-30", ("a", 1), ("a", 1), comment="01/01/24")]
    history = [line("a", "2024-04-01", 4), line("a", "2024-05-01", -3)]
    (row,) = run("reorder_points", invoice_history=history, purchase_orders=purchases)
    assert row == ("a", 120, 2, 2, pytest.approx(6.6), pytest.approx(14.6))


def test_reorder_policy_replay(run):
    # Target stock levels are 30, 60, 60, 48 and 42. February's order of 60 arrives in April.
    history = [
        *make_monthly_sales("a", 10, 30, 20, 4, 6),
        line("new", "2024-05-01", 1),
        *make_monthly_sales("unordered", 1),
    ]
    purchases = [due("1", "2024-01-31", ("a", 1), ("new", 1), comment="01/01/24")]
    assert run(
        "reorder_policy_replay", invoice_history=history, purchase_orders=purchases
    ) == [
        ("a", 1, 4, 60, 20, 60, 1, 26.5, 40 / 60),
        ("new", 1, 0, 0, 0, 0, 0, None, None),
    ]


POSITION_TABLES = {
    "item_records": catalogue(
        record("23-1", stock=10.0),
        record("23-2", stock=10.0),
        record("23-3", stock=30.0),
    ),
    "invoice_history": [
        row for i in range(1, 4) for row in make_monthly_sales(f"23-{i}", 10)
    ],
    "purchase_orders": [
        due("1", "2024-10-16", ("23-1", 25), ship_via="air "),
        due("2", "2024-10-17", ("23-2", 5), ship_via="AIR"),
        due(
            "3",
            "2024-09-15T23:00:00",
            ("23-2", 4),
            ("23-2", 3),
            ("23-3", 5),
            ("23-3", -2),
        ),
        due("4", "2024-08-17", ("23-2", 8)),
        due("5", "2024-01-01", ("23-2", 8)),
        due("6", "2024-09-16", ("23-9", 8)),
    ],
}


def test_stockout_before_arrival(run):
    assert run("stockout_before_arrival", "item", **POSITION_TABLES) == [("23-2",)]


def test_stock_projection(run):
    rows = run(
        "stock_projection", "item", "period", "closing", "lost_qty", **POSITION_TABLES
    )
    assert [row[2:] for row in rows[:6]] == [
        (0, 0),
        (15, 0),
        (5, 0),
        (0, 5),
        (0, 10),
        (0, 10),
    ]


def test_stock_ageing(run):
    assert run("stock_ageing", **POSITION_TABLES) == [
        ("23-1", 1, None, None, None, 10),
        ("23-2", 1, date(2024, 9, 15), 1, 7, 7),
        ("23-2", 2, date(2024, 8, 17), 30, 8, 3),
        ("23-3", 1, date(2024, 9, 15), 1, 5, 5),
        ("23-3", 2, None, None, None, 25),
    ]


def test_returns_restatement(run):
    lines = make_monthly_sales("a", 5, 3, -4, -6, 2) + [
        line("a", "2024-03-01", 7, customer_no=1)
    ]
    assert run("returns_restatement", invoice_history=lines) == [
        ("a", JANUARY, 5, 5, 0, 0),
        ("a", FEBRUARY, 3, 3, 0, 0),
        ("a", MARCH, 3, 0, 7, 0),
        ("a", APRIL, -6, 0, 0, 2),
        ("a", MAY, 2, 0, 2, 0),
    ]


def test_items_sold_together(run):
    invoices = {"": range(5), "b": range(10), "c": range(6, 10), "d": range(10, 20)}
    lines = [
        line(item, "2024-02-01", 1, invoice_no=number)
        for item in invoices
        for number in invoices[item]
    ]
    ineligible = [line("c", "2024-02-01", -1, invoice_no=5), line("c", "2024-02-01", 1)]
    pairs = run(
        "items_sold_together", invoice_history=lines + ineligible, invoice_recent=lines
    )
    assert pairs == [("", "b", 5, 5, 10, 1, 0.5, 2)]


def test_frequent_pairs_match_brute_force_for_large_tiled_baskets(spark):
    rows = [
        (basket, f"{i:02}")
        for basket in range(1, 9)
        for i in range(0, 40, basket % 4 + 1)
    ]
    baskets_df = spark.createDataFrame(rows, "basket long, item string")
    pairs_df = find_frequent_pairs(baskets_df, min_baskets=3, tile_items=4)
    item_baskets = {
        item: {basket for basket, row_item in rows if row_item == item}
        for _, item in rows
    }
    pairs = [
        (a, b, len(item_baskets[a] & item_baskets[b]))
        for a in item_baskets
        for b in item_baskets
        if a < b
    ]
    expected = sorted(pair for pair in pairs if pair[2] >= 3)
    assert (
        collect_sorted_rows(pairs_df.select("item_a", "item_b", "together")) == expected
    )


def test_posting_delays(run):
    lines = [
        line("a", "2024-01-31", quantity, posted_at=at(posted_at))
        for quantity, posted_at in [
            (1, "2024-01-31 23:59"),
            (2, "2024-02-01"),
            (4, None),
        ]
    ]
    assert run("posting_delays", invoice_recent=lines) == [(JANUARY, 2, 3, 1, 2, 1)]


def test_customer_concentration(run):
    sales = [
        ("tie", 2, 5),
        ("tie", 1, 5),
        ("tie", 1, -5),
        ("cash", None, 6),
        ("cash", 1, 5),
    ]
    lines = [
        line(item, "2024-02-01", qty, customer_no=customer)
        for item, customer, qty in sales
    ]
    assert run("customer_concentration", invoice_history=lines) == [
        ("tie", 10, 2, 1, 0.5)
    ]


def test_order_selection_audit(run):
    assert run("order_selection_audit", **MATRIX_TABLES) == [
        ("P1", 2, 3, "ok", None),
        ("P2 ", 0, 0, "unknown", "P2"),
        ("p1", 1, 0, "no_lines", None),
    ]


def test_unplanned_supply(run):
    records = catalogue(record("23-1", is_active=False), record("23-3"))
    assert run("unplanned_supply", **PURCHASING_TABLES | {"item_records": records}) == [
        ("order", "23-1", "inactive", 1, 1),
        ("quote", "23-1", "inactive", 70, 2),
    ]


def test_dead_and_excess_stock(run):
    stock_by_item = {"23-1": 24.0, "23-2": 24.5, "23-3": 1.0, "23-4": 1.0, "23-5": 0.0}
    records = catalogue(
        *(record(item, stock=stock) for item, stock in stock_by_item.items())
    )
    history = [*make_monthly_sales("23-1", 2), *make_monthly_sales("23-2", 2)]
    history += [line("23-3", "2023-06-01", 1), line("23-4", "2023-05-31", 1)]
    columns = ("item", "status", "surplus_qty")
    surplus = run(
        "dead_and_excess_stock", *columns, item_records=records, invoice_history=history
    )
    assert surplus == [
        ("23-2", "excess", 0.5),
        ("23-3", "excess", 1),
        ("23-4", "dead", 1),
    ]


def test_inbound_schedule(run):
    assert run("inbound_schedule", **POSITION_TABLES) == [
        (date(2024, 9, 16), "order", "UNKNOWN", 1, 1, 8),
        (date(2024, 10, 14), "order", "AIR", 2, 2, 30),
    ]


def test_supplier_lead_times(run):
    arrival_dates = ["2024-01-11", "2024-01-31", "2023-12-31", "soon"]
    order_fields = {"supplier": "North", "comment": "01/01/24", "memo": "21/01/24"}
    purchases = [
        due(str(i), arrival, **order_fields) for i, arrival in enumerate(arrival_dates)
    ]
    expected = [("North", "UNKNOWN", 4, 2, 10, 30, 10)]
    assert run("supplier_lead_times", purchase_orders=purchases) == expected


def test_order_slippage(run):
    promised_dates = ["2024-10-09", "TBA", "2024-10-09", "2024-10-04"]
    pages = [
        page(
            page_id,
            "2024-09-20",
            {"UID": "1", "Number": "P1", "PromisedDate": promised_date},
        )
        for page_id, promised_date in enumerate(promised_dates)
    ]
    purchases = [due("1", "2024-10-01"), due("2", "2024-10-01")]
    assert run("order_slippage", purchase_orders=purchases, order_pages=pages) == [
        ("1", "P1", date(2024, 10, 1), date(2024, 10, 4), 2, 1, 3)
    ]
