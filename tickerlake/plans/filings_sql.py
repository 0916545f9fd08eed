"""DuckDB SQL equivalents of ``plans.filings``."""

from tickerlake.plans.common_sql import (
    BARS,
    FILINGS,
    PROFILES,
    RETURNS,
    query,
    parse_timestamp_sql,
)

FILTER_FILING_TYPE = "SELECT * FROM raw_filings WHERE filing_type = '10-Q'"

DISTINCT_FILINGS = query(FILINGS, select="SELECT * FROM filings")

RECENT_FILINGS = query(
    FILINGS,
    select="""
    SELECT symbol,
           (row_number() OVER (PARTITION BY symbol ORDER BY filing_date DESC NULLS LAST, filing_url))::INTEGER AS place,
           filing_date, filing_url, company_name
    FROM filings WHERE filing_type = '10-Q' QUALIFY place <= 10""",
)

FILING_CADENCE = query(
    FILINGS,
    """quarters AS (
        SELECT symbol, unnest(generate_series(
                   date_trunc('quarter', min(filing_date)), max(filing_date), INTERVAL 3 MONTH))::DATE AS quarter_start
        FROM dated_filings GROUP BY symbol)""",
    select="""
    SELECT q.symbol, quarter_start, count(*) FILTER (filing_type = '10-Q') AS quarterly_reports,
           count(*) FILTER (filing_type = '10-K') AS annual_reports,
           count(*) FILTER (filing_type LIKE '%/A') AS amendments,
           count(filing_url) - quarterly_reports - annual_reports - amendments AS other_filings
    FROM quarters q
    LEFT JOIN dated_filings f ON f.symbol = q.symbol AND date_trunc('quarter', filing_date) = quarter_start
    GROUP BY q.symbol, quarter_start""",
)

AMENDMENT_LINKS = query(
    FILINGS,
    select="""
    SELECT a.symbol, a.filing_url, a.filing_type, a.filing_date, o.filing_url AS original_url,
           (a.filing_date - o.filing_date)::INTEGER AS days_after
    FROM dated_filings a
    LEFT JOIN dated_filings o
      ON o.symbol = a.symbol AND o.filing_type || '/A' = a.filing_type AND o.filing_date <= a.filing_date
    WHERE a.filing_type LIKE '%/A'
    QUALIFY row_number() OVER (PARTITION BY a.symbol, a.filing_url ORDER BY o.filing_date DESC, o.filing_url) = 1""",
)

FILING_DISCOVERY_LAG = query(
    FILINGS,
    """lags AS (
        SELECT filing_type, (first_seen - filing_date)::INTEGER AS lag FROM dated_filings f
        WHERE filing_date >= (SELECT min(fetch_date) FROM raw_filings r WHERE r.symbol = f.symbol))""",
    select="""
    SELECT filing_type, count(*) AS filings, count(*) FILTER (lag <= 1) AS within_one_day,
           avg(lag) AS mean_lag, median(lag) AS median_lag, max(lag) AS max_lag
    FROM lags GROUP BY filing_type""",
)

# DuckDB uses one-to-one case mapping, so the common exception (German sharp s to "ss") is handled explicitly.
COMPANY_NAME_HISTORY = query(
    f"""named AS (
        SELECT symbol, upper(replace(trim(company_name, ' '), 'ß', 'ss')) AS name, fetch_date,
               row_number() OVER (PARTITION BY symbol ORDER BY fetch_date DESC,
                                  {parse_timestamp_sql("fetch_timestamp")} DESC NULLS LAST, record_id DESC) AS age
        FROM raw_filings WHERE trim(company_name, ' ') <> '')""",
    select="""
    SELECT symbol, name, min(fetch_date) AS first_seen, max(fetch_date) AS last_seen,
           count(DISTINCT fetch_date) AS days_seen, min(age) = 1 AS is_current
    FROM named GROUP BY symbol, name""",
)

ISSUER_GROUPS = query(
    "listed AS (SELECT DISTINCT symbol, filing_url FROM raw_filings WHERE filing_url <> '')",
    "links AS (SELECT DISTINCT a.symbol, b.symbol AS other FROM listed a JOIN listed b USING (filing_url))",
    """reaches AS (
        SELECT symbol, symbol AS other FROM raw_filings
        UNION SELECT r.symbol, l.other FROM reaches r JOIN links l ON l.symbol = r.other)""",
    select="SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reaches GROUP BY symbol",
)

FILING_NEXT_TRADING_DAY = query(
    BARS,
    FILINGS,
    select="""
    SELECT f.symbol, filing_url, filing_type, filing_date, b.date AS trade_date, b.close,
           (b.date - filing_date)::INTEGER AS days_waited
    FROM filings f LEFT JOIN bars b ON b.symbol = f.symbol AND b.date BETWEEN filing_date AND filing_date + 7
    QUALIFY row_number() OVER (PARTITION BY f.symbol, filing_url ORDER BY b.date) = 1""",
)

FILING_EVENT_RETURNS = query(
    RETURNS,
    FILINGS,
    """filing_events AS (
        SELECT f.symbol, filing_type, filing_date, min(bar_number) AS bar_zero
        FROM dated_filings f
        JOIN bar_returns b ON b.symbol = f.symbol AND b.date BETWEEN filing_date AND filing_date + 7
        WHERE filing_type IS NOT NULL GROUP BY ALL)""",
    select="""
    SELECT filing_type, (bar_number - bar_zero)::INTEGER AS bar_offset, count(*) AS events,
           avg(daily_return) AS mean_return, avg(abs(daily_return)) AS mean_abs_return
    FROM filing_events e JOIN returns r ON r.symbol = e.symbol AND bar_number BETWEEN bar_zero - 5 AND bar_zero + 5
    GROUP BY ALL""",
)

BARS_WITH_LAST_FILING = query(
    BARS,
    FILINGS,
    select="""
    SELECT b.symbol, date, close, filing_type, filing_date, filing_url, (date - filing_date)::INTEGER AS days_since
    FROM bars b
    LEFT JOIN dated_filings f ON f.symbol = b.symbol AND filing_date <= date AND filing_type IN ('10-Q', '10-K')
    QUALIFY row_number() OVER (PARTITION BY b.symbol, date ORDER BY filing_date DESC, filing_url) = 1""",
)

COMPANY_SNAPSHOT = query(
    BARS,
    FILINGS,
    PROFILES,
    "last_bars AS (SELECT symbol, max(date) AS last_date, max_by(close, date) AS last_close FROM bars GROUP BY symbol)",
    """last_filings AS (
        SELECT symbol, count(*) AS counted, max(filing_date) AS last_filing_date,
               first(filing_type ORDER BY filing_date DESC, filing_url) AS last_filing_type
        FROM dated_filings GROUP BY symbol)""",
    select="""
    SELECT symbol, name, sector, market_cap, last_date, last_close, coalesce(counted, 0) AS filings,
           last_filing_date, last_filing_type
    FROM current_profiles FULL JOIN last_bars USING (symbol) FULL JOIN last_filings USING (symbol)""",
)
