from pyspark.sql.functions import lit, xxhash64

from tests.builders import make_raw_filing, request
from tests.helpers import assert_rows, day, make_df, table
from tickerlake.operators import filings, requests


def test_defaults_apply_only_to_missing_keys(spark):
    request_rows = [
        request(1, "prices"),
        request(2, "prices", symbols=["a", "a"], period=None, metrics=["ignored"]),
        request(3, "filings", symbols=[" B"]),
        request(4, "filings", symbols=[]),
        request(5, "filings", symbols=None),
    ]
    assert_rows(
        requests.work_items(table(spark, "ingest_requests", request_rows)).drop("job"),
        [
            (1, 0, "AAPL", "1d", None),
            (1, 1, "MSFT", "1d", None),
            (1, 2, "GOOGL", "1d", None),
            (2, 0, "a", None, None),
            (2, 1, "a", None, None),
            (3, 0, " B", None, "10-Q"),
        ],
    )


def test_work_items_round_trip_through_build_requests(spark):
    expected = [
        ("prices", 'A"B', "5d", None),
        ("prices", "007", None, None),
        ("filings", "^X", None, ""),
    ]
    items_df = make_df(
        spark,
        "job string, symbol string, period string, filing_type string",
        expected * 2,
    )
    requests_df = requests.build_requests(items_df).withColumn(
        "request_id", xxhash64("payload")
    )
    assert_rows(requests.work_items(requests_df).select(*items_df.columns), expected)


def test_backfill_uses_shortest_period_covering_earliest_gap(spark):
    gap_starts = [
        ("A", "2024-03-01"),
        ("B", "2024-02-29"),
        ("C", "2024-03-31"),
        ("D", "2024-03-05"),
        ("D", "2023-12-31"),
    ]
    gaps_df = make_df(
        spark,
        "symbol string, gap_start date",
        [(symbol, day(date_str)) for symbol, date_str in gap_starts],
    )
    items_df = requests.items_for_gaps(gaps_df, lit(day("2024-03-31")))
    assert_rows(
        items_df.select("symbol", "period"),
        [("A", "1mo"), ("B", "2mo"), ("C", "1mo"), ("D", "4mo")],
    )


def test_filter_by_form_matches_exactly_unless_prefix_is_enabled(spark):
    forms = ["10-Q", "10-Q/A", "10-q", "10-K", None]
    filings_df = table(
        spark,
        "raw_filings",
        [make_raw_filing("A", "2024-01-03", filing_type=form) for form in forms],
    )
    assert_rows(
        filings.filter_by_form(filings_df, "10-Q").select("filing_type"), [("10-Q",)]
    )
    assert_rows(
        filings.filter_by_form(filings_df, "10-Q", prefix=True).select("filing_type"),
        [("10-Q",), ("10-Q/A",)],
    )
