"""Tests for the physical plan properties that queries need to scale to a large cluster."""

import re

import pytest

from tests.helpers import get_physical_plan
from tickerlake.plans import combined, filings, ingest, pages, prices, raw_zone

CORE_QUERIES = [
    combined.combine_prices_filings,
    combined.combine_corrected,
    combined.unmatched_filings,
    filings.amendment_links,
    filings.bars_with_last_filing,
    filings.filing_event_returns,
    filings.filing_next_trading_day,
    ingest.ingest_run_summary,
    ingest.pack_json_batches,
    ingest.price_ingest_report,
    prices.missing_trading_days,
    prices.requested_period_bars,
    prices.smoothed_volatility,
    raw_zone.raw_field_drift,
]
# Substrings that appear in the physical plan once per document parse.
TABLE_SEARCH_MARKER = "(?is)^<table"
JSON_PARSE_MARKER = '{"envelope"'


@pytest.fixture
def plan_of(spark, small_data_dir, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )
    return lambda query: get_physical_plan(query(spark, small_data_dir))


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("query", CORE_QUERIES)
def test_no_python_udfs_or_keyless_joins(plan_of, query):
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan_of(query)
    )


def test_coverage_avoids_joins_and_scans_only_key_columns(plan_of):
    plan = plan_of(combined.ticker_coverage)
    assert "Join" not in plan
    assert get_scanned_columns(plan) == [
        ["symbol", "fetch_date"],
        ["symbol", "filing_date"],
    ]


@pytest.mark.parametrize(
    "query",
    [prices.full_history_returns, prices.smoothed_volatility, prices.max_drawdown],
)
def test_daily_bars_push_down_filters_and_deduplicate_before_shuffle(plan_of, query):
    plan = plan_of(query)
    assert "GreaterThan(close,0.0)" in plan
    assert get_scanned_columns(plan) == [
        ["record_id", "symbol", "date", "close", "fetch_timestamp"]
    ]
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert plan.count("Exchange") == 2


def test_combine_broadcasts_are_bounded(plan_of):
    plan = plan_of(combined.combine_prices_filings)
    assert (
        plan.count("BroadcastExchange")
        == plan.count("TakeOrderedAndProject(limit=100000")
        == 2
    )


@pytest.mark.parametrize(
    ("query", "parsing"),
    [
        (pages.extract_filings, TABLE_SEARCH_MARKER),
        (pages.reject_bad_pages, TABLE_SEARCH_MARKER),
        (ingest.expand_requests, JSON_PARSE_MARKER),
        (prices.sector_daily_returns, JSON_PARSE_MARKER),
        (raw_zone.raw_zone_audit, JSON_PARSE_MARKER),
        (raw_zone.raw_field_drift, JSON_PARSE_MARKER),
    ],
)
def test_documents_are_parsed_once(plan_of, query, parsing):
    assert plan_of(query).count(parsing) == 1


def test_prices_are_deduplicated_once_and_filings_before_the_join(plan_of):
    assert (
        len(re.findall("WindowGroupLimit.*Final", plan_of(combined.combine_corrected)))
        == 1
    )


def test_join_does_not_reparse_json_files(plan_of):
    assert JSON_PARSE_MARKER not in plan_of(combined.project_combined)
