"""Tests for sketch estimates against exact counts, and similarity search against brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shelfwise.plans.demand import sketches
from shelfwise.plans.demand.similarity import similar_demand_items
from shelfwise.specs import build_spec_sql
from tests.support.tables import build_demand_pivot, run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines(data_dir):
    rows = run_sql(data_dir, build_spec_sql("invoice_lines")).to_pylist()
    return [row for row in rows if row["item"] is not None]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, lines):
    lines_by_period = defaultdict(list)
    for row in lines:
        if invoice_ts := row["invoice_ts"]:
            for period in (f"{invoice_ts:%Y-%m}", f"{invoice_ts:%Y}", "all"):
                lines_by_period[period].append(row)
    estimates = sketches.approx_sales_breadth(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(lines_by_period)
    for period, line_count, *distinct_counts in estimates:
        assert line_count == len(lines_by_period[period])
        for estimate, column in zip(distinct_counts, ("item", "invoice_no")):
            exact = len({row[column] for row in lines_by_period[period]} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir, lines
):
    quantities = defaultdict(list)
    for row in lines:
        if 0 < (row["quantity"] or 0) < math.inf:
            quantities[row["item"]].append(row["quantity"])
    estimates = sketches.approx_line_quantiles(spark, data_dir).collect()
    assert sorted(row.item for row in estimates) == sorted(quantities)
    for item, count, *quantiles, max_quantity in estimates:
        sorted_values = sorted(quantities[item])
        assert (count, max_quantity) == (len(sorted_values), sorted_values[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            assert (
                estimate
                in sorted_values[min_rank - 1 : math.ceil((probability + 0.01) * count)]
            )


def test_frequent_items_are_within_error_bounds(spark, data_dir, lines):
    counts = Counter(
        (row["invoice_ts"].year, row["item"]) for row in lines if row["invoice_ts"]
    )
    assert_frequency_estimates(sketches.approx_frequent_items(spark, data_dir), counts)


def test_frequent_items_are_within_error_bounds_when_sketch_overflows(spark):
    item_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    invoice_ts = expr("TIMESTAMP_NTZ '2024-01-01'").alias("invoice_ts")
    lines_df = spark.range(260_000).select(expr(item_expr).alias("item"), invoice_ts)
    counts = Counter((2024, item) for item in lines_df.toArrow()["item"].to_pylist())
    assert_frequency_estimates(sketches.estimate_frequent_items(lines_df), counts)


def assert_frequency_estimates(result_df, counts):
    estimates = {(row.year, row.item): row for row in result_df.collect()}
    year_totals = Counter(year for year, _ in counts.elements())
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.005 * year_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= set(estimates)
    for key, row in estimates.items():
        assert row.year_lines == year_totals[row.year]
        assert counts[key] >= 0.004 * row.year_lines
        assert abs(row.line_estimate - counts[key]) <= 0.001 * row.year_lines


def test_similarity_search_has_exact_correlations_and_high_recall(spark, data_dir):
    demand_pdf = build_demand_pivot(data_dir).fillna(0)
    eligible_pdf = demand_pdf[
        ((demand_pdf > 0).sum(axis=1) >= 12) & (demand_pdf.nunique(axis=1) > 1)
    ]
    correlations = np.corrcoef(eligible_pdf.values)
    np.fill_diagonal(correlations, -2)

    result_pdf = (
        similar_demand_items(spark, data_dir).toPandas().sort_values(["item", "place"])
    )

    assert list(result_pdf.item) == list(eligible_pdf.index.repeat(5))
    assert result_pdf.groupby("item").correlation.is_monotonic_decreasing.all()
    row_idx, col_idx = (
        eligible_pdf.index.get_indexer(result_pdf[name])
        for name in ("item", "neighbour")
    )
    np.testing.assert_allclose(
        result_pdf.correlation, correlations[row_idx, col_idx], atol=1e-9
    )
    assert (
        result_pdf.correlation >= np.sort(correlations)[row_idx, -5] - 1e-9
    ).mean() >= 0.9
