"""DuckDB reference queries for ``plans.prices``."""

from tickerlake.plans.common_sql import (
    BARS,
    PROFILES,
    RETURNS,
    USABLE_PRICES,
    parse_date_sql,
    percent,
    query,
    truncate_to_bigint_sql,
)

_PERIOD_BARS = rf"""known AS (
    SELECT a.*, b.date, b.close, regexp_extract(period, '\d+')::INTEGER AS n,
           row_number() OVER (PARTITION BY ask ORDER BY b.date DESC) AS age
    FROM (SELECT * FROM asks WHERE regexp_full_match(period, '\d{{1,3}}(d|mo|y)')) a
    JOIN bars b ON a.symbol = b.symbol AND b.date <= a.as_of
), period_bars AS (
    SELECT *, {percent("close", "lag(close) OVER days")} AS daily_return
    FROM known
    WHERE CASE WHEN period LIKE '%d' THEN age <= n WHEN period LIKE '%mo' THEN date > as_of - to_months(n)
               ELSE date > as_of - to_months(12 * n) END
    WINDOW days AS (PARTITION BY ask ORDER BY date))"""

DAILY_BARS = query(
    BARS,
    select=f"""
    SELECT symbol, date, record_id, open, high, low, close, {truncate_to_bigint_sql("volume")} AS volume, fetch_timestamp, versions
    FROM bars""",
)

FULL_HISTORY_RETURNS = query(
    RETURNS,
    select=f"""
    SELECT symbol, date, close, lag(date) OVER days AS previous_date, daily_return,
           {percent("close", "first_value(close) OVER days")} AS total_return
    FROM bar_returns WINDOW days AS (PARTITION BY symbol ORDER BY date)""",
)

FILTER_PERIOD = query(
    BARS,
    "asks AS (SELECT symbol AS ask, symbol, max(fetch_date) AS as_of, '1mo' AS period FROM raw_prices GROUP BY symbol)",
    _PERIOD_BARS,
    select="SELECT symbol, as_of, period, date, close, daily_return FROM period_bars",
)

REQUESTED_PERIOD_BARS = query(
    BARS,
    "asks AS (SELECT DISTINCT fetch_id AS ask, symbol, fetched_at::DATE AS as_of, period FROM price_fetches)",
    _PERIOD_BARS,
    select="SELECT ask AS fetch_id, date, symbol, close, daily_return FROM period_bars",
)

WEEKLY_MONTHLY_BARS = query(
    BARS,
    select="""
    SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, first(open ORDER BY date) AS open,
           max(high) FILTER (isfinite(high)) AS high, min(low) FILTER (isfinite(low)) AS low,
           last(close ORDER BY date) AS close, sum(volume) FILTER (isfinite(volume)) AS volume, count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM bars) GROUP BY ALL""",
)

INTRADAY_CHANGES = query(
    USABLE_PRICES,
    """snapshots AS (
        SELECT *, CASE WHEN isfinite(volume) THEN volume END AS finite_volume
        FROM usable_prices WHERE date = fetch_date
        QUALIFY row_number() OVER (
            PARTITION BY symbol, date, hour ORDER BY fetch_timestamp DESC NULLS LAST, record_id DESC) = 1)""",
    select=f"""
    SELECT symbol, date, hour, close, lag(hour) OVER w AS previous_hour,
           {percent("close", "lag(close) OVER w")} AS price_change,
           finite_volume - lag(finite_volume) OVER w AS volume_change
    FROM snapshots WINDOW w AS (PARTITION BY symbol, date ORDER BY hour)""",
)

BAR_REVISIONS = query(
    USABLE_PRICES,
    """finished AS (
        SELECT *, close <> lag(close) OVER w AS changed, row_number() OVER w AS sighting
        FROM usable_prices WHERE fetch_date > date
        WINDOW w AS (PARTITION BY symbol, date ORDER BY fetch_timestamp NULLS FIRST, record_id))""",
    select=f"""
    SELECT symbol, date, count(*) AS sightings, count(*) FILTER (changed) AS changes,
           min_by(close, sighting) AS first_close, max_by(close, sighting) AS last_close,
           {percent("last_close", "first_close")} AS change_pct
    FROM finished GROUP BY symbol, date HAVING count(DISTINCT close) > 1""",
)

MISSING_TRADING_DAYS = query(
    BARS,
    "market_days AS (SELECT date, row_number() OVER (ORDER BY date) AS position FROM bars GROUP BY date)",
    """missed AS (
        SELECT s.symbol, m.date, position - row_number() OVER (PARTITION BY s.symbol ORDER BY m.date) AS gap
        FROM (SELECT symbol, min(date) AS first_day FROM bars GROUP BY symbol) s
        JOIN market_days m ON m.date > s.first_day
        ANTI JOIN bars b ON b.symbol = s.symbol AND b.date = m.date)""",
    select="""
    SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
           max(date) = (SELECT max(date) FROM bars) AS ongoing
    FROM missed GROUP BY symbol, gap""",
)

BACKFILL_REQUESTS = f"""
    SELECT 'prices' AS job, symbol, json_object('symbols', [symbol], 'period', min(months) || 'mo')::VARCHAR AS payload
    FROM (SELECT symbol, min(gap_start) AS start, unnest(range(1, 1000)) AS months
          FROM ({MISSING_TRADING_DAYS}) GROUP BY symbol)
    WHERE start > (SELECT max(fetch_date) FROM raw_prices) - to_months(months::INTEGER)
    GROUP BY symbol"""

HOURLY_SLOT_GAPS = """
    SELECT symbol, fetch_date, count(*)::INTEGER AS slots, min(hour) AS first_hour, max(hour) AS last_hour,
           (max(hour) - min(hour) + 1 - count(*))::INTEGER AS missed_hours, coalesce(max(step) - 1, 0) AS longest_gap
    FROM (SELECT *, hour - lag(hour) OVER (PARTITION BY symbol, fetch_date ORDER BY hour) AS step
          FROM (SELECT DISTINCT symbol, fetch_date, hour FROM raw_prices))
    GROUP BY symbol, fetch_date"""

FETCH_DAY_DRIFT = f"""
    SELECT (fetch_date - {parse_date_sql("date")})::INTEGER AS lag_days, count(*) AS records,
           count(DISTINCT symbol) AS symbols, count(*) / (SELECT count(*) FROM raw_prices) AS share
    FROM raw_prices GROUP BY lag_days"""

ROLLING_PRICE_STATS = query(
    RETURNS,
    select="""
    SELECT symbol, date, close,
           CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS average_close,
           CASE WHEN count(close) OVER w = 20 THEN max(close) OVER w END AS highest_close,
           CASE WHEN count(daily_return) OVER w = 20 THEN stddev_samp(daily_return) OVER w END AS volatility
    FROM bar_returns WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)""",
)

SMOOTHED_VOLATILITY = query(
    RETURNS,
    """smoothed AS (
        SELECT symbol, date, bar_number, daily_return, daily_return * daily_return AS variance
        FROM returns WHERE bar_number = 2
        UNION ALL
        SELECT r.symbol, r.date, r.bar_number, r.daily_return,
               0.94 * s.variance + 0.06 * r.daily_return * r.daily_return
        FROM smoothed s JOIN returns r ON r.symbol = s.symbol AND r.bar_number = s.bar_number + 1)""",
    select="SELECT symbol, date, daily_return, sqrt(variance) AS volatility FROM smoothed",
)

MAX_DRAWDOWN = query(
    BARS,
    """falls AS (
        SELECT *, (peak - close) / peak * 100 AS drawdown
        FROM (SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM bars))""",
    "troughs AS (FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, date) = 1)",
    select="""
    SELECT symbol, drawdown AS max_drawdown,
           (SELECT min(b.date) FROM bars b
            WHERE b.symbol = t.symbol AND drawdown > 0 AND b.close = t.peak) AS peak_date,
           CASE WHEN drawdown > 0 THEN date END AS trough_date,
           (SELECT min(b.date) FROM bars b
            WHERE b.symbol = t.symbol AND drawdown > 0 AND b.date > t.date AND b.close >= t.peak) AS recovery_date
    FROM troughs t""",
)

TOP_MOVERS = query(
    RETURNS,
    select="""
    SELECT date, side,
           (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, symbol))::INTEGER AS place,
           symbol, close, daily_return
    FROM (SELECT *, if(daily_return > 0, 'gain', 'loss') AS side FROM returns WHERE daily_return <> 0)
    QUALIFY place <= 10""",
)

MARKET_BETA = query(
    RETURNS,
    select="""
    SELECT symbol, count(*) AS days,
           CASE WHEN min(market) < max(market) THEN regr_slope(daily_return, market) END AS beta,
           CASE WHEN min(market) < max(market) THEN regr_intercept(daily_return, market) END AS alpha,
           CASE WHEN min(market) < max(market) AND min(daily_return) < max(daily_return)
                THEN corr(daily_return, market) END AS correlation
    FROM (SELECT *, median(daily_return) OVER (PARTITION BY date) AS market FROM returns)
    GROUP BY symbol HAVING count(*) >= 30""",
)

SECTOR_DAILY_RETURNS = query(
    RETURNS,
    PROFILES,
    select="""
    SELECT sector, date, count(*) AS symbols, count(*) FILTER (daily_return > 0) AS advancing,
           count(*) FILTER (daily_return < 0) AS declining, avg(daily_return) AS mean_return,
           sum(daily_return * market_cap) FILTER (market_cap > 0)
               / sum(market_cap) FILTER (market_cap > 0) AS weighted_return
    FROM returns LEFT JOIN current_profiles USING (symbol) GROUP BY sector, date""",
)

SECTOR_VALUATION = query(
    PROFILES,
    select="""
    SELECT CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'total' END AS level,
           sector, industry, count(*) AS symbols, sum(market_cap) AS total_market_cap,
           median(pe_ratio) AS median_pe, avg(dividend_yield) AS mean_dividend_yield
    FROM current_profiles GROUP BY ROLLUP (sector, industry)""",
)

CORRELATED_PEERS = query(
    RETURNS,
    PROFILES,
    "members AS (SELECT symbol, industry, date, daily_return FROM returns JOIN current_profiles USING (symbol))",
    """pairs AS (
        SELECT a.symbol, b.symbol AS peer, count(*) AS days, corr(a.daily_return, b.daily_return) AS correlation
        FROM members a JOIN members b ON a.industry = b.industry AND a.date = b.date AND a.symbol <> b.symbol
        GROUP BY ALL
        HAVING count(*) >= 30 AND min(a.daily_return) < max(a.daily_return)
           AND min(b.daily_return) < max(b.daily_return))""",
    select="""
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 10) DESC, peer) <= 5""",
)
