"""Tests for the physical plan properties that affect job scalability."""

import contextlib
import io
import re

import pytest

from shelfwise.inputs import Inputs
from shelfwise.jobs import discover_jobs
from shelfwise.plans.demand.returns import restate_returns
from shelfwise.plans.replenishment.report import build_plan
from tests.support.plans import rows_shuffled
from tests.support.rows import line
from tests.support.tables import write_inputs

JOBS = discover_jobs()


def explain(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def test_sales_scan_uses_column_pruning_filter_pushdown_and_partial_aggregation(
    spark, small_dir
):
    plan = explain(JOBS["reorder_metrics"](spark, small_dir))
    scans = re.findall(
        r"invoice_\w+\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert len(scans) == 2
    for filters, schema in scans:
        assert "GreaterThanOrEqual(invoice_ts" in filters
        assert "LessThanOrEqual(invoice_ts" in filters
        assert "StringStartsWith(item,23-)" in filters
        assert sorted(re.findall(r"(\w+):", schema)) == [
            "invoice_ts",
            "item",
            "quantity",
        ]
    assert "partial_sum" in plan and "custom_field" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "sales_item_reconciliation",
        "plan_changes",
        "dead_and_excess_stock",
        "demand_rollup",
    ],
)
def test_invoice_lines_are_scanned_once(spark, small_dir, name):
    assert explain(JOBS[name](spark, small_dir)).count("invoice_history.parquet") == 1


def test_overlap_audit_scans_only_overlapping_months(spark, small_dir):
    plan = explain(JOBS["sales_overlap_audit"](spark, small_dir))
    assert plan.count("GreaterThanOrEqual(invoice_ts,2024-03-01") == 2
    assert plan.count("LessThan(invoice_ts,2024-04-01") == 2


def test_overlap_audit_does_not_shuffle_full_history_for_outlier_date(spark, tmp_path):
    history = [
        line("a", f"2023-{i % 12 + 1:02}-02", 1, invoice_no=i) for i in range(2400)
    ]
    duplicate = line("a", "2023-12-31", 5)
    recent = [duplicate, line("a", "2023-01-01", 1)]
    data_dir = write_inputs(
        tmp_path, invoice_history=[*history, duplicate], invoice_recent=recent
    )
    audit_df = JOBS["sales_overlap_audit"](spark, data_dir)
    assert [row[2:] for row in audit_df.collect()] == [(1, 5, 210, 205)]
    assert rows_shuffled(audit_df) < 10


def test_build_plan_scans_item_records_once(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    plan_df = build_plan(
        inputs.period_sales(), inputs.items(), inputs.selected_orders()
    )
    assert explain(plan_df).count("item_records.parquet") == 1


def test_join_count_is_independent_of_order_count(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    orders = inputs.table("purchase_orders")
    few_orders_df, many_orders_df = (
        build_plan(
            inputs.period_sales(),
            inputs.items(),
            orders.filter(f"po_number LIKE '{pattern}'"),
        )
        for pattern in ("P2405%", "%_")
    )
    assert len(many_orders_df.columns) > len(few_orders_df.columns) + 10
    assert (
        explain(many_orders_df).count("Join type")
        == explain(few_orders_df).count("Join type")
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "abc_classes",
        "catalogue_ends",
        "order_slippage",
        "quote_allocation",
        "quote_subtotal_audit",
        "rolling_demand",
        "top_sellers_by_month",
    ],
)
def test_window_jobs_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, small_dir, name
):
    plan = explain(JOBS[name](spark, small_dir))
    assert "Window" in plan
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan
    )


@pytest.mark.parametrize(
    ("name", "keys"), [("monthly_sales", ["month", "item"]), ("stock_list", ["item"])]
)
def test_job_output_is_sorted(spark, small_dir, name, keys):
    rows = [
        [row[key] for key in keys] for row in JOBS[name](spark, small_dir).collect()
    ]
    assert rows and rows == sorted(rows)


def test_restate_returns_scales_all_shuffle_partitions_with_input_size(spark, tmp_path):
    history = [
        line(f"i{i % 7}", f"2023-{i % 12 + 1:02}-02", i % 5 - 2) for i in range(240)
    ]
    sales_df = Inputs(spark, write_inputs(tmp_path, invoice_history=history)).sales()
    restated_df = restate_returns(sales_df, lines_per_task=20)
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", explain(restated_df)) == ["12"] * 3
    )
    assert sorted(restated_df.collect()) == sorted(restate_returns(sales_df).collect())
