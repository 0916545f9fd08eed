"""Check that sketch estimates match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from tests.brute_force import parse_date
from tests.helpers import assert_rows, collect_dicts, load, run_sql
from tickerlake.operators import sketches
from tickerlake.plans import combined, combined_sql, prices


@pytest.fixture(params=["data_dir", "large_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_error_bounds(spark, folder):
    rows_by_period = defaultdict(list)
    full_table = run_sql(folder, combined_sql.COMBINE_PRICES_FILINGS)
    for row in full_table.select(["ticker", "date", "filing_url"]).to_pylist():
        for period in ("all", f"{row['date']:%Y-%m}" if row["date"] else "undated"):
            rows_by_period[period].append(row)
    estimates = collect_dicts(combined.approx_table_statistics(spark, folder))
    assert_rows(
        [(row["period"], row["records"]) for row in estimates],
        [(key, len(rows_by_period[key])) for key in rows_by_period],
    )
    for estimate in estimates:
        for column, source_column in (("tickers", "ticker"), ("filings", "filing_url")):
            exact_count = len(
                {row[source_column] for row in rows_by_period[estimate["period"]]}
                - {None}
            )
            assert abs(estimate[column] - exact_count) <= 0.05 * exact_count


def test_approx_quantiles_are_within_error_bounds(spark, folder):
    returns_by_month = defaultdict(list)
    for row in load(folder, "raw_prices"):
        if (
            row["daily_return"] is not None
            and math.isfinite(row["daily_return"])
            and (trade_date := parse_date(row["date"]))
        ):
            returns_by_month[trade_date.replace(day=1)].append(row["daily_return"])
    estimates = collect_dicts(prices.approx_return_quantiles(spark, folder))
    assert_rows(
        [(row["month"], row["records"]) for row in estimates],
        [(key, len(returns_by_month[key])) for key in returns_by_month],
    )
    for estimate in estimates:
        values = sorted(returns_by_month[estimate["month"]])
        rank_tolerance = 0.002 * len(values) + 1
        for column, quantile in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            min_rank = bisect_left(values, estimate[column]) + 1
            max_rank = bisect_right(values, estimate[column])
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def assert_heavy_hitters(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        symbol for symbol, count in exact_counts.items() if count >= 0.002 * total
    } <= {row["symbol"] for row in estimates}
    for row in estimates:
        assert exact_counts[row["symbol"]] >= 0.001 * total
        assert abs(row["records"] - exact_counts[row["symbol"]]) <= 0.001 * total
        assert row["total_records"] == total


def test_frequent_symbols_are_within_error_bounds(spark, folder):
    exact_counts = Counter(row["symbol"] for row in load(folder, "raw_prices"))
    assert_heavy_hitters(
        collect_dicts(prices.frequent_symbols(spark, folder)), exact_counts
    )


def test_frequent_symbols_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    symbol = when(row_id % 3 == 0, floor(sqrt(row_id % 90_001))).otherwise(-row_id)
    df = spark.range(0, 400_000, 1, 8).select(symbol.cast("string").alias("symbol"))
    estimates = collect_dicts(sketches.frequent_symbols(df))
    assert estimates
    assert_heavy_hitters(estimates, Counter(df.toArrow()["symbol"].to_pylist()))


def test_empty_tables(spark, empty_data_dir):
    assert_rows(
        combined.approx_table_statistics(spark, empty_data_dir), [("all", 0, 0, 0)]
    )
    assert_rows(prices.frequent_symbols(spark, empty_data_dir), [])
