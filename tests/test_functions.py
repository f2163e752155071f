"""Unit tests for column expressions, using fixed and generated inputs."""

import math
import statistics
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from shelfwise.functions import dates, metrics, numbers, prices, series, text
from shelfwise.operators.catalogue import unit_weight


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, input_types, cases):
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        schema = ", ".join(
            f"c{i} {dtype}" for i, dtype in enumerate(input_types.split())
        )
        df = spark.createDataFrame(rows, schema).coalesce(1)
        results = [
            row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_extract_price_matches_single_zero_first_and_otherwise_requires_two_digits(
    check,
):
    parsed = {"$12.50": 12.5, "10": 10, "2 for 15.00": 15, "-12.50": 12.5}
    misparsed = {"0.75": 0, ".50": 50, "1,250.00": 250, "123456.78": 123456}
    check(
        prices.extract_price,
        "string",
        parsed | misparsed | {"$5": None, "POA": None, None: 0},
    )


def test_extract_price_accepts_custom_pattern(check):
    check(
        lambda price: prices.extract_price(price, "[0-9.]+"),
        "string",
        {"$5": 5, "0.75": 0.75},
    )


def test_plain_price_parses_common_price_formats(check):
    cases = {"$1,250.00": 1250, ".50": 0.5, "$5": 5, "12,50 €": 12, "POA": None}
    check(prices.plain_price, "string", cases)


def test_bale_price_matches_python_rounding(spark):
    price = col("id") / 100
    table = spark.range(100_001).select(price, prices.bale_price(price)).toArrow()
    wholesale, bale = (column.to_pylist() for column in table.columns)
    assert bale == [round(value * 0.75, 2) for value in wholesale]


def test_currency_text_has_no_padding_or_scientific_notation(check):
    cases = {12.5: "$12.5", 0.0: "$0.0", 9876543210.0: "$9876543210.0", None: None}
    check(prices.currency_text, "double", cases)


def test_whole_units_truncates_plain_decimals_only(check):
    valid = {
        "15.9": 15,
        " -3.9 ": -3,
        "-0.5": 0,
        "0.99999999999999999999": 0,
        "9" * 15: 10**15 - 1,
    }
    invalid = dict.fromkeys(
        ["1,200", "TBA", "5.", ".5", "+5", "1e3", "5\n", "", "9" * 16, None]
    )
    check(numbers.whole_units, "string", valid | invalid)


def test_truncate_int_rounds_toward_zero(check):
    check(numbers.truncate_int, "double", {15.9: 15, -2.5: -2, None: None})


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.decimals(-(10**8), 10**8, places=6), max_size=200), st.integers(1, 4)
)
def test_exact_sum_is_exact_under_any_partitioning(spark, values, num_partitions):
    rows = [(float(value),) for value in values] + [(None,), (math.nan,), (math.inf,)]
    df = spark.createDataFrame(rows, "q double").repartition(num_partitions)
    assert df.agg(numbers.exact_sum(col("q"))).first()[0] == sum(values, Decimal(0))


def test_exact_sum_handles_scaled_totals_beyond_long_range(spark):
    total = spark.range(1000).agg(numbers.exact_sum(lit(1e12 + 0.5))).first()[0]
    assert total == 10**15 + 500


def test_average_and_supply_round_half_even_and_handle_zero_divisor(check):
    average_cases = {(21, 2): 10, (23, 2): 12, (-6, 1): -6, (-4, 0): 0, (0, 0): 0}
    check(metrics.avg_per_month, "long long", average_cases)
    supply_cases = {(25.0, 10): 2, (35.0, 10): 4, (5.0, 0): 0, (-5.0, 0): 0}
    check(metrics.months_supply, "double long", supply_cases)
    check(metrics.reorder_qty, "long", {10: 30, -6: -18})


def test_series_statistics_treat_missing_months_as_zero(spark):
    demand = [4.0, 0, 0, 9.5, -2.0, 0, 7.0, 0]
    rows = [(i + 5, value) for i, value in enumerate(demand) if value]
    value = col("value")
    num_months = lit(len(demand))
    result = spark.createDataFrame(rows, "no int, value double").agg(
        series.series_mean(value, num_months),
        series.series_variance(value, num_months),
        series.series_covariance(value, col("no"), num_months),
    )
    covariance = statistics.covariance(range(8), demand) * 7 / 8
    expected = (statistics.mean(demand), statistics.pvariance(demand), covariance)
    assert tuple(result.first()) == pytest.approx(expected)


def test_constant_series_variance_is_exactly_zero(spark):
    assert spark.range(7).agg(series.series_variance(lit(0.1), lit(7))).first()[0] == 0


def test_typed_date_requires_exact_format_and_valid_date(check):
    valid = {"29/02/24": date(2024, 2, 29), "01/08/99": date(2099, 8, 1)}
    valid["01/08/1999"] = date(1999, 8, 1)
    invalid = dict.fromkeys(
        ["29/02/23", "1/8/24", "01/08/024", "01/08/24 ", "01/08/0000", None]
    )
    check(dates.typed_date, "string", valid | invalid)


def test_leading_iso_date_parses_first_ten_characters(check):
    cases = {
        "2024-10-23T09:00:00": date(2024, 10, 23),
        "2024-02-30": None,
        "2024-9-20 ": None,
    }
    check(dates.leading_iso_date, "string", cases)


def test_serial_timestamp_rounds_to_nearest_second(check):
    cases = {
        45000.5: datetime(2023, 3, 15, 12),
        0.999999999: datetime(1899, 12, 31),
        1e300: None,
    }
    check(dates.serial_timestamp, "double", cases)


def test_parse_timestamp_raises_on_invalid_input(check):
    check(
        dates.parse_timestamp,
        "string",
        {"2024-09-29": datetime(2024, 9, 29), None: None},
    )
    with pytest.raises(PySparkException, match="soon"):
        check(dates.parse_timestamp, "string", {"soon": None})


def test_date_buckets_and_labels(check):
    timestamp = datetime(2021, 3, 31, 23, 59)
    check(dates.month_bucket, "timestamp_ntz", {timestamp: date(2021, 3, 1)})
    check(dates.month_label, "timestamp_ntz", {timestamp: "Mar-2021"})
    check(dates.month_text, "timestamp_ntz", {timestamp: "2021-03", None: "none"})
    check(dates.invoice_year, "timestamp_ntz", {timestamp: 2021})
    check(dates.run_stamp, "date", {date(2024, 9, 6): "06092024"})


def test_order_and_quote_labels(check):
    input_types = "string " * 5
    order_label = "P1\n Ordr Dt:None\n ETA:d\n ETD:m\n Cont. Size:s"
    check(text.order_label, input_types, {("P1", None, "d", "m", "s"): order_label})
    quote_label = "Q1\n Ordr Dt:c\n ETA:d\n ETD:m\n Cont. Size20ft"
    cases = {
        ("Q1", "c", "d", "m", "20ft"): quote_label,
        ("Q1", "c", "d", None, "20ft"): None,
    }
    check(text.quote_label, input_types, cases)


def test_custom_value_is_empty_for_missing_field_and_preserves_null_value(check):
    cases = {(("A1",),): "A1", ((None,),): None, (None,): ""}
    check(text.custom_value, "struct<value:string>", cases)


def test_has_letters_matches_ascii_only(check):
    check(
        text.has_letters,
        "string",
        {"6 pcs": True, "12/48": False, "é": False, None: None},
    )


def test_unit_weight_divides_only_by_valid_bale_size(check):
    cases = {
        ("6", "12"): 0.5,
        ("6", "0"): 6,
        ("6", "6 pcs"): 6,
        ("6", None): 6,
        ("3kg", "2"): None,
    }
    check(unit_weight, "string string", cases)
