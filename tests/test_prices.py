import json
import math
import random
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import make_provider_bars
from tests.helpers import (
    NAN,
    assert_rows,
    parse_datetime,
    day,
    collect_dicts,
    make_df,
    run_sql,
    table,
)
from tickerlake.operators import history, market, peers, prices
from tickerlake.plans import ingest, ingest_sql


def make_bars_df(spark, closes_by_symbol):
    """Build a DataFrame of daily bars from each symbol's closing prices. A None value skips that day."""
    rows = [
        (symbol, day("1980-01-01") + timedelta(offset), float(close))
        for symbol, closes in closes_by_symbol.items()
        for offset, close in enumerate(closes)
        if close is not None
    ]
    return make_df(spark, "symbol string, date date, close double", rows)


@pytest.mark.parametrize(
    ("closes", "returns"),
    [
        ([100.0, 110.0, 0.0, 50.0, 50.0], [None, 10.0, -100.0, None, 0.0]),
        ([10.0, NAN, 20.0, None, 5.0], [None, NAN, NAN, None, None]),
    ],
)
def test_returns_are_computed_per_fetch(spark, closes, returns):
    bars = make_provider_bars(1, "AAA", "2024-01-06", closes) * 2 + make_provider_bars(
        2, "AAA", "2024-01-06", [20.0], first_day=9
    )
    result = prices.price_history(table(spark, "provider_bars", bars)).select(
        "bar_time", "daily_return"
    )
    assert_rows(
        result,
        [(bar["bar_time"], value) for bar, value in zip(bars, returns)]
        + [(parse_datetime("2024-01-09"), None)],
    )


def test_batch_bodies_are_valid_json_sorted_by_date(spark, data_dir):
    records = []
    for batch in collect_dicts(ingest.pack_json_batches(spark, data_dir)):
        body = json.loads(batch.pop("body"))
        assert [record["date"] for record in body] == sorted(
            record["date"] for record in body
        )
        for record in body:
            assert record.pop("symbol") == batch["symbol"]
            records.append(
                {
                    **batch,
                    **record,
                    "fetch_timestamp": parse_datetime(record["fetch_timestamp"]),
                }
            )
    assert_rows(records, run_sql(data_dir, ingest_sql.SINK_PRICES_JSON).to_pylist())


def test_month_offsets_are_clamped_to_month_end(spark):
    dates = ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-31", "2024-04-01"]
    bars = make_df(
        spark,
        "symbol string, date date, close double",
        [("A", day(date_str), 1.0) for date_str in dates],
    )
    as_of = day("2024-03-31")
    requests = make_df(
        spark,
        "symbol string, as_of date, period string",
        [("A", as_of, "1mo"), ("A", as_of, "3d")],
    )
    expected = [("1mo", day(date_str)) for date_str in dates[2:4]] + [
        ("3d", day(date_str)) for date_str in dates[1:4]
    ]
    assert_rows(history.period_bars(requests, bars).select("period", "date"), expected)


@pytest.mark.parametrize("decay", [0.94, 0.3])
def test_ewma_volatility_is_accurate_over_long_history(spark, decay):
    rng = random.Random(4)
    closes = [rng.uniform(90, 110) for _ in range(13_000)] + [100] * 300
    variance, expected = None, []
    for prev_close, close in zip(closes, closes[1:]):
        squared_return = ((close - prev_close) / prev_close * 100) ** 2
        variance = (
            squared_return
            if variance is None
            else decay * variance + (1 - decay) * squared_return
        )
        expected.append(math.sqrt(variance))
    result = market.ewma_volatility(make_bars_df(spark, {"A": closes}), decay).orderBy(
        "date"
    )
    np.testing.assert_allclose(result.toArrow()["volatility"], expected, rtol=1e-10)


@pytest.mark.parametrize("block_symbols", [2, 1024])
def test_correlated_peers_are_independent_of_block_size(spark, block_symbols):
    rng = random.Random(5)
    closes = {
        f"S{n:02}": [
            rng.uniform(9, 11) if rng.random() < 0.85 else None for _ in range(48)
        ]
        for n in range(14)
    }
    closes |= {f"twin{n}": closes["S00"] for n in range(7)}
    closes |= {
        "flat": [5] * 48,
        "flat in common": [2**n for n in range(48)]
        + [rng.uniform(9, 11) for _ in range(70)],
    }
    bars = make_bars_df(spark, closes)
    returns = {symbol: {} for symbol in closes}
    for row in collect_dicts(history.daily_returns(bars)):
        returns[row["symbol"]][row["date"]] = row["daily_return"]
    expected = []
    for symbol, symbol_returns in returns.items():
        pairs = {
            peer: np.array(
                [
                    (symbol_returns[d], peer_returns[d])
                    for d in symbol_returns
                    if d in peer_returns
                ]
            ).T
            for peer, peer_returns in returns.items()
        }
        correlations = [
            (symbol, peer, pair.shape[1], float(np.corrcoef(pair)[0, 1]))
            for peer, pair in pairs.items()
            if peer != symbol and pair.shape[1] >= 30 and np.ptp(pair, axis=1).all()
        ]
        expected += sorted(correlations, key=lambda row: (-round(row[3], 9), row[1]))[
            :5
        ]
    profiles = make_df(
        spark,
        "symbol string, industry string",
        [(symbol, "Pumps") for symbol in closes],
    )
    assert_rows(
        peers.correlated_peers(bars, profiles, block_symbols=block_symbols), expected
    )
