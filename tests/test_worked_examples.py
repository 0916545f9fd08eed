"""Test each query on small synthetic inputs against hand-computed results, covering ties, nulls and limits."""

import json
import math
from datetime import timedelta

import pytest

from tests.builders import (
    make_provider_bars,
    make_file_version,
    page,
    make_raw_filing,
    make_raw_price,
    request,
)
from tests.helpers import INF, NAN, assert_rows, parse_datetime, day, write_table
from tickerlake import schemas
from tickerlake.plans import named_queries

JANUARY = {day_number: day(f"2024-01-{day_number:02}") for day_number in range(1, 32)}
PRICE_PATH_TEMPLATE = "raw/market_data/symbol=A/date=2024-01-0{}/hour={}/data.json"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for name in schemas.TABLE_SCHEMAS:
            write_table(tmp_path, name, tables.get(name, []))
        return named_queries()[query_name](spark, str(tmp_path))

    return run_query


def bar(symbol, day_number, close=1.0, **overrides):
    return make_raw_price(
        symbol, str(JANUARY[1] + timedelta(day_number - 1)), close, **overrides
    )


def series(symbol, closes):
    """Build daily bars starting on January 1, skipping days whose close is None."""
    return [
        bar(symbol, day_number, float(close))
        for day_number, close in enumerate(closes, 1)
        if close is not None
    ]


def filing(symbol, day_number, url, form="10-Q", **overrides):
    return make_raw_filing(
        symbol, str(JANUARY[day_number]), url, filing_type=form, **overrides
    )


def profile(fetch_id, symbol, hour=0, error=None, **fields):
    fetched_at = parse_datetime(f"2024-01-01 {hour:02}:00")
    return dict(
        fetch_id=fetch_id,
        symbol=symbol,
        payload=json.dumps(fields),
        fetch_error=error,
        fetched_at=fetched_at,
    )


def test_daily_bars(run):
    timestamp = "2024-01-02T10:00:00"
    rows = [
        bar("A", 1, 1.0, record_id=9, fetch_timestamp="unreadable"),
        *[bar("A", 1, 2.0, record_id=1, fetch_timestamp=timestamp)] * 2,
        bar("A", 1, 3.0, record_id=2, fetch_timestamp=timestamp, volume=7.9, open=NAN),
        bar("A", 1, 0.0, record_id=3, fetch_timestamp="2024-01-03"),
    ]
    assert_rows(
        run("daily_bars", raw_prices=rows),
        [("A", JANUARY[1], 2, NAN, None, None, 3.0, 7, parse_datetime(timestamp), 3)],
    )


def test_full_history_returns(run):
    result = run(
        "full_history_returns", raw_prices=series("A", [10, None, 20, 15])
    ).drop("symbol", "date")
    assert_rows(
        result,
        [
            (10.0, None, None, 0.0),
            (20.0, JANUARY[1], 100.0, 100.0),
            (15.0, JANUARY[3], -25.0, 50.0),
        ],
    )


def test_weekly_monthly_bars(run):
    sunday = bar("A", 7, 2.0, high=INF, volume=NAN)
    monday = bar("A", 8, 3.0, open=1.0, high=4.0, low=0.5, volume=6.0)
    assert_rows(
        run("weekly_monthly_bars", raw_prices=[sunday, monday]).drop("symbol"),
        [
            ("week", JANUARY[1], None, None, None, 2.0, None, 1),
            ("week", JANUARY[8], 1.0, 4.0, 0.5, 3.0, 6.0, 1),
            ("month", JANUARY[1], None, 4.0, 0.5, 3.0, 6.0, 2),
        ],
    )


def test_intraday_changes(run):
    snapshots = [(9, 10.0, 50.0), (12, 11.0, 40.0), (13, 22.0, NAN)]
    rows = [
        bar("A", 2, close, hour=hour, volume=volume)
        for hour, close, volume in snapshots
    ]
    result = run(
        "intraday_changes",
        raw_prices=[*rows, bar("A", 2, 5.0, hour=10, date="2024-01-01")],
    )
    expected = [
        (9, 10.0, None, None, None),
        (12, 11.0, 9, 10.0, -10.0),
        (13, 22.0, 12, 100.0, None),
    ]
    assert_rows(result.drop("symbol", "date"), expected)


def test_bar_revisions(run):
    def make_revisions(symbol, closes):
        return [
            bar(symbol, day_number, float(close), date="2024-01-01")
            for day_number, close in enumerate(closes, 1)
        ]

    result = run(
        "bar_revisions",
        raw_prices=make_revisions("A", [7, 10, 5, 5, 10]) * 2
        + make_revisions("B", [7, 8, 8]),
    )
    assert_rows(result, [("A", JANUARY[1], 4, 2, 10.0, 10.0, 0.0)])


def test_split_adjusted_history(run):
    # A 2-for-1 split took effect on day 4, and a later fetch restated day 3 only. Day 2 got a small correction.
    closes = {"2024-01-03": 55.0, "2024-01-02": 100.0}
    restated_bars = [
        bar("A", 5, close, date=date_str, fetch_timestamp="2024-01-05")
        for date_str, close in closes.items()
    ]
    result = run(
        "split_adjusted_history",
        raw_prices=series("A", [80, 125, 110, 66]) + restated_bars,
    ).drop("symbol", "date")
    assert_rows(
        result,
        [
            (80.0, False, 0.625, 50.0, None),
            (100.0, False, 0.625, 62.5, 25.0),
            (55.0, True, 1.0, 55.0, -12.0),
            (66.0, False, 1.0, 66.0, 20.0),
        ],
    )


def test_missing_trading_days(run):
    rows = series("M", [1, 1, 1, None, 1, 1, 1]) + series(
        "A", [None, 1, None, None, None, 1]
    )
    expected = [
        ("A", JANUARY[3], JANUARY[5], 2, False),
        ("A", JANUARY[7], JANUARY[7], 1, True),
    ]
    assert_rows(run("missing_trading_days", raw_prices=rows), expected)


def test_hourly_slot_gaps(run):
    rows = [bar("A", 1, None, hour=hour) for hour in (17, 17, 19, 23)] + [
        bar("A", 2, hour=5)
    ]
    expected = [("A", JANUARY[1], 3, 17, 23, 4, 3), ("A", JANUARY[2], 1, 5, 5, 0, 0)]
    assert_rows(run("hourly_slot_gaps", raw_prices=rows), expected)


def test_fetch_day_drift(run):
    rows = [
        bar("A", 1),
        bar("a", 1),
        bar("A", 1, date="2024-01-03"),
        bar("A", 1, date="n/a"),
    ]
    assert_rows(
        run("fetch_day_drift", raw_prices=rows),
        [(0, 2, 2, 0.5), (-2, 1, 1, 0.25), (None, 1, 1, 0.25)],
    )


def test_rolling_price_stats_at_window_boundary(run):
    result = run(
        "rolling_price_stats", raw_prices=series("A", [20] + [10] * 20)
    ).filter("date >= '2024-01-19'")
    expected = [(None, None, None), (10.5, 20.0, None), (10.0, 10.0, math.sqrt(125))]
    assert_rows(result.select("average_close", "highest_close", "volatility"), expected)


def test_max_drawdown(run):
    rows = (
        series("A", [10, 10, 5, 10, 5]) + series("UP", [1, 2]) + series("DOWN", [4, 1])
    )
    expected = [
        ("A", 50.0, JANUARY[1], JANUARY[3], JANUARY[4]),
        ("DOWN", 75.0, JANUARY[1], JANUARY[2], None),
    ]
    assert_rows(
        run("max_drawdown", raw_prices=rows), [*expected, ("UP", 0.0, None, None, None)]
    )


def test_top_movers(run):
    rows = [row for symbol in "aABCDEFGHIJ" for row in series(symbol, [1, 2])]
    result = run(
        "top_movers", raw_prices=rows + series("FLAT", [1, 1]) + series("DOWN", [2, 1])
    )
    gains = [
        ("gain", rank, symbol, 100.0) for rank, symbol in enumerate("ABCDEFGHIJ", 1)
    ]
    assert_rows(result.drop("date", "close"), [*gains, ("loss", 1, "DOWN", -50.0)])


def test_market_beta_requires_30_returns(run):
    def make_oscillating_series(symbol, amplitude, num_bars):
        closes = [100.0]
        for i in range(num_bars - 1):
            closes.append(closes[-1] * (1 + amplitude * (-1) ** i))
        return series(symbol, closes)

    series_specs = [
        ("FLAT", 0, 31),
        ("MID", 0.01, 31),
        ("SHORT", 0.01, 30),
        ("WILD", 0.03, 31),
    ]
    result = run(
        "market_beta",
        raw_prices=[
            row for spec in series_specs for row in make_oscillating_series(*spec)
        ],
    )
    assert_rows(
        result,
        [
            ("FLAT", 30, 0.0, 0.0, None),
            ("MID", 30, 1.0, 0.0, 1.0),
            ("WILD", 30, 3.0, 0.0, 1.0),
        ],
    )


def test_sector_daily_returns(run):
    prices = (
        series("A", [10, 11])
        + series("B", [10, 8])
        + series("C", [10, 10])
        + series("D", [1, 2])
    )
    market_caps = {"A": 3, "B": 1, "C": 0}
    profiles = [
        profile(fetch_id, symbol, sector="S", marketCap=cap)
        for fetch_id, (symbol, cap) in enumerate(market_caps.items())
    ]
    result = run(
        "sector_daily_returns",
        raw_prices=prices,
        profile_payloads=[*profiles, profile(9, "A", 5, "failed")],
    )
    assert_rows(
        result.drop("date"),
        [("S", 3, 1, 1, -10 / 3, 2.5), (None, 1, 1, 0, 100.0, None)],
    )


def test_sector_valuation(run):
    profiles = [
        profile(1, "A", sector="old"),
        profile(
            2,
            "A",
            sector="S",
            industry="I",
            marketCap=1,
            trailingPE=10,
            dividendYield=2,
        ),
        profile(3, "B", sector="S", trailingPE=20),
    ]
    rollup_metrics = (2, 1.0, 15.0, 2.0)
    industry_rows = [
        ("industry", "S", "I", 1, 1.0, 10.0, 2.0),
        ("industry", "S", None, 1, None, 20.0, None),
    ]
    expected = [
        *industry_rows,
        ("sector", "S", None, *rollup_metrics),
        ("total", None, None, *rollup_metrics),
    ]
    assert_rows(run("sector_valuation", profile_payloads=profiles), expected)


def test_recent_filings(run):
    rows = [filing("A", 1, url) for url in "aABCDEFGHI"] * 2 + [
        filing("A", 2, "z"),
        filing("A", 9, "x", "10-Q/A"),
    ]
    result = run(
        "recent_filings",
        raw_filings=[*rows, make_raw_filing("B", "n/a", "a"), filing("B", 1, "b")],
    )
    expected = [("A", rank, url) for rank, url in enumerate("zABCDEFGHI", 1)] + [
        ("B", 1, "b"),
        ("B", 2, "a"),
    ]
    assert_rows(result.select("symbol", "place", "filing_url"), expected)


def test_filing_cadence(run):
    forms = ["10-Q", "10-K", "10-K/A", "10-q", None]
    rows = [filing("A", 31, str(form), form) for form in forms] + [
        make_raw_filing("A", "2023-09-30")
    ]
    expected = [
        (day("2023-07-01"), 1, 0, 0, 0),
        (day("2023-10-01"), 0, 0, 0, 0),
        (JANUARY[1], 1, 1, 1, 2),
    ]
    assert_rows(run("filing_cadence", raw_filings=rows).drop("symbol"), expected)


def test_amendment_links(run):
    originals = [
        filing("A", 1, "old"),
        filing("A", 3, "b"),
        filing("A", 3, "B"),
        filing("A", 9, "later"),
    ]
    amendments = [
        filing("A", 3, "same", "10-Q/A"),
        filing("A", 8, "next", "10-Q/A"),
        filing("A", 8, "no", "8-K/A"),
    ]
    result = run("amendment_links", raw_filings=originals + amendments)
    expected = [("same", "B", 0), ("next", "B", 5), ("no", None, None)]
    assert_rows(result.select("filing_url", "original_url", "days_after"), expected)


def test_filing_discovery_lag(run):
    observations = [
        (1, "backlog", 5),
        (5, "a", 6),
        (5, "a", 20),
        (9, "b", 8),
        (10, "c", 12),
        (10, "d", 20),
    ]
    rows = [
        filing("A", filing_day, url, fetch_date=str(JANUARY[fetch_day]))
        for filing_day, url, fetch_day in observations
    ]
    assert_rows(
        run("filing_discovery_lag", raw_filings=rows), [("10-Q", 4, 2, 3.0, 1.5, 10)]
    )


def test_company_name_history(run):
    names = [
        (1, " Straße "),
        (2, "STRASSE"),
        (2, "strasse"),
        (2, "New"),
        (3, " "),
        (4, None),
    ]
    rows = [
        filing("A", 1, "/", fetch_date=str(JANUARY[fetch_day]), company_name=name)
        for fetch_day, name in names
    ]
    expected = [
        ("A", "STRASSE", JANUARY[1], JANUARY[2], 2, False),
        ("A", "NEW", JANUARY[2], JANUARY[2], 1, True),
    ]
    assert_rows(run("company_name_history", raw_filings=rows), expected)


def test_issuer_groups(run):
    symbol_urls = [
        ("a", "1"),
        ("B", "1"),
        ("B", "2"),
        ("C", "2"),
        ("D", ""),
        ("E", ""),
        ("E", None),
        ("a", None),
    ]
    result = run(
        "issuer_groups",
        raw_filings=[filing(symbol, 1, url) for symbol, url in symbol_urls],
    )
    assert_rows(
        result,
        [("a", "B", 3), ("B", "B", 3), ("C", "B", 3), ("D", "D", 1), ("E", "E", 1)],
    )


def test_filing_next_trading_day_limits_lookahead_to_7_days(run):
    filings = [
        filing("A", 1, "8"),
        filing("A", 2, "7"),
        filing("A", 9, "0"),
        make_raw_filing("A", "n/a", "undated"),
    ]
    result = run(
        "filing_next_trading_day",
        raw_filings=filings,
        raw_prices=[bar("A", 9, 5.0), bar("A", 10)],
    )
    expected = [
        ("8", None, None),
        ("7", 5.0, 7),
        ("0", 5.0, 0),
        ("undated", None, None),
    ]
    assert_rows(result.select("filing_url", "close", "days_waited"), expected)


def test_filing_event_returns(run):
    prices = (
        series("A", [10, None, 20, 10])
        + series("B", [10, 10, 5])
        + [bar("C", 1), bar("C", 10, 9.0)]
    )
    filings = [
        filing("A", 2, "1"),
        filing("A", 2, "2"),
        filing("B", 3, "3"),
        filing("C", 2, "4"),
    ]
    result = run("filing_event_returns", raw_filings=filings, raw_prices=prices).drop(
        "filing_type"
    )
    assert_rows(result, [(-1, 1, 0.0, 0.0), (0, 2, 25.0, 75.0), (1, 1, -50.0, 50.0)])


def test_bars_with_last_filing(run):
    filings = [
        filing("A", 2, "b"),
        filing("A", 2, "B", "10-K"),
        filing("A", 3, "other", "8-K"),
    ]
    result = run(
        "bars_with_last_filing",
        raw_filings=filings,
        raw_prices=series("A", [1, 2, None, 4]),
    )
    expected = [(1.0, None, None, None), (2.0, "10-K", "B", 0), (4.0, "10-K", "B", 2)]
    assert_rows(
        result.select("close", "filing_type", "filing_url", "days_since"), expected
    )


def test_company_snapshot(run):
    result = run(
        "company_snapshot",
        raw_prices=series("A", [1, 2]),
        raw_filings=[
            filing("F", 2, "b"),
            filing("F", 2, "B", "8-K"),
            make_raw_filing("UNDATED", "n/a"),
        ],
        profile_payloads=[
            profile(1, "A", longName="Acme"),
            profile(2, "FAILED", error="timed out"),
        ],
    )
    priced_symbol_row = ("A", "Acme", None, None, JANUARY[2], 2.0, 0, None, None)
    assert_rows(result, [priced_symbol_row, ("F", *[None] * 5, 2, JANUARY[2], "8-K")])


def test_latest_snapshot(run):
    bars = make_provider_bars(1, "A", "2024-01-06 09:59", [1.0] * 3)
    bars += make_provider_bars(2, "A", "2024-01-06 09:59", [1.0] * 2, first_day=3) * 2
    result = run(
        "latest_snapshot",
        provider_bars=bars + make_provider_bars(0, "A", "2024-01-06 10:00", [None]),
    )
    expected = [
        (PRICE_PATH_TEMPLATE.format(6, "09"), 2, 2, 1, 2),
        (PRICE_PATH_TEMPLATE.format(6, "10"), 0, 1, 0, 0),
    ]
    assert_rows(result.drop("symbol", "fetch_date", "hour"), expected)


def test_profile_history(run):
    fetch_results = [
        ("S", None),
        ("other", "failed"),
        ("S", None),
        (None, None),
        ("S", None),
    ]
    rows = [
        profile(hour, "A", hour, error, sector=sector)
        for hour, (sector, error) in enumerate(fetch_results)
    ]
    result = run("profile_history", profile_payloads=rows * 2)
    actual_df = result.selectExpr(
        "version", "sector", "hour(valid_from)", "hour(valid_to)", "fetches"
    )
    assert_rows(
        actual_df, [(1, "S", 0, 3, 2), (2, None, 3, 4, 1), (3, "S", 4, None, 1)]
    )


def test_request_reconciliation(run):
    attempts = [(1, 0, "A", None)] * 2 + [
        (2, 1, "B", "x"),
        (3, 1, "B", None),
        (4, 2, "C", ""),
        (5, 3, "d", None),
    ]
    fetches = [
        dict(fetch_id=n, request_id=1, symbol_pos=pos, symbol=s, fetch_error=e)
        for n, pos, s, e in attempts
    ]
    tables = {
        "ingest_requests": [request(1, "prices", symbols=list("ABCD"))],
        "price_fetches": fetches,
    }
    result = run(
        "request_reconciliation",
        **tables,
        filing_pages=[page(1, "A", "2024-01-06", "")],
    )
    requested_rows = [
        ("A", 1, 0, "fetched"),
        ("B", 2, 1, "repeated"),
        ("C", 1, 1, "failed"),
        ("D", 0, 0, "never_fetched"),
    ]
    unrequested_rows = [("d", 1, 0, "unrequested"), ("A", 1, 0, "unrequested")]
    assert_rows(
        result.select("symbol", "attempts", "failures", "outcome"),
        requested_rows + unrequested_rows,
    )


def test_raw_zone_audit(run):
    bodies = [
        ("09", "old"),
        ("09", '[{"é":NaN},{}]'),
        ("10", " "),
        ("11", "[1]"),
        ("24", "[]"),
    ]
    versions = [
        make_file_version(PRICE_PATH_TEMPLATE.format(1, hour), body, "2024-01-01")
        for hour, body in bodies
    ]
    expected = [
        ("prices", JANUARY[1], 3, 1, 19, 1, 1, 2),
        ("other", None, 1, 0, 2, 1, 0, 0),
    ]
    assert_rows(run("raw_zone_audit", raw_objects=versions), expected)


def test_raw_field_drift(run):
    bodies = [
        '[{"x":"1","x":NaN},{"x":1,"X":{"y":1}}]',
        '[{"x":2},{"x":null}]',
        '[{"x":true}',
    ]
    versions = [
        make_file_version(PRICE_PATH_TEMPLATE.format(n, "09"), body, "2024-01-09")
        for n, body in enumerate(bodies, 1)
    ]
    result = run("raw_field_drift", raw_objects=versions)
    actual_df = result.selectExpr(
        "field", "json_type", "records", "files", "day(first_day)", "day(last_day)"
    )
    assert_rows(
        actual_df,
        [
            ("x", "number", 3, 2, 1, 2),
            ("X", "object", 1, 1, 1, 1),
            ("x", "null", 1, 1, 2, 2),
        ],
    )


ARCHIVE = {
    "raw_prices": [bar("A", 2), bar("A", 2, None, date="n/a"), bar("A", 4, None)],
    "raw_filings": [
        *[filing("A", 2, "paired")] * 2,
        *[filing("A", 3, "gap")] * 2,
        filing("A", 5, "after"),
        filing("F", 3, None),
        make_raw_filing("F", "n/a"),
    ],
}


def test_source_mix_rollup(run):
    detail_rows = [
        ("detail", JANUARY[1], *row)
        for row in (("yahoo", 2, 2), ("edgar", 6, 2), ("unknown", 1, 0))
    ]
    null_date_rows = [("detail", None, "edgar", 1, 0), ("month", None, None, 1, 0)]
    totals = [("month", JANUARY[1], None, 9, 4), ("total", None, None, 10, 4)]
    assert_rows(
        run("source_mix_rollup", **ARCHIVE), detail_rows + null_date_rows + totals
    )


def test_join_fanout_audit(run):
    assert_rows(run("join_fanout_audit", **ARCHIVE), [("A", JANUARY[2], 2, 2, 4, 1, 1)])


def test_unmatched_filings(run):
    priced_symbol_rows = [
        ("A", "no_fetch_that_day", 2, 1),
        ("A", "outside_history", 1, 1),
    ]
    assert_rows(
        run("unmatched_filings", **ARCHIVE),
        [*priced_symbol_rows, ("F", "no_prices", 1, 0), ("F", "bad_date", 1, 1)],
    )


def test_partition_inventory(run):
    null_ticker_partitions = [
        (None, JANUARY[3], 3),
        (None, JANUARY[5], 1),
        (None, None, 1),
    ]
    assert_rows(
        run("partition_inventory", **ARCHIVE),
        [("A", JANUARY[2], 4), ("A", JANUARY[4], 1), *null_ticker_partitions],
    )


def test_ticker_counts_limit(run):
    prices = [bar(symbol, 1) for symbol in ("a", "a", "Z", "B", "A", "A", "9", "10")]
    result = run(
        "ticker_counts_limit",
        raw_prices=prices,
        raw_filings=[make_raw_filing("F", "n/a")],
    )
    assert_rows(result, [("10", 1), ("9", 1), ("A", 2), ("B", 1), ("Z", 1)])
