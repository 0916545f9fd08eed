"""DuckDB SQL equivalents of ``plans.ingest``."""

from tickerlake.plans.common_sql import (
    PROFILES,
    WRITABLE_SYMBOL,
    json_object,
    json_string,
    percent,
    query,
    truncate_to_bigint_sql,
)

_BAR_TIME_TEXT = "strftime(bar_time, '%Y-%m-%d %H:%M:%S')"
_FETCH_TIME_TEXT = "strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f')"
_SLOT_COLUMNS = "fetched_at::DATE AS fetch_date, hour(fetched_at)::INTEGER AS hour"
_PRICE_PATH = "'raw/market_data/symbol=' || symbol || strftime(fetched_at, '/date=%Y-%m-%d/hour=%H/data.json')"

_ITEMS = f"""requests AS (
    SELECT *, CASE WHEN NOT json_exists(settings, '$.symbols') THEN json_extract('["AAPL", "MSFT", "GOOGL"]', '$[*]')
                   WHEN json_type(settings, '$.symbols') = 'ARRAY' THEN json_extract(settings, '$.symbols[*]')
              END AS symbols
    FROM (SELECT DISTINCT request_id, job, {json_object("payload")} AS settings FROM ingest_requests)
), items AS (
    SELECT request_id, unnest(range(len(symbols)))::INTEGER AS symbol_pos, job,
           json_extract_string(unnest(symbols), '$') AS symbol,
           CASE WHEN job <> 'prices' THEN NULL WHEN NOT json_exists(settings, '$.period') THEN '1d'
                ELSE {json_string("settings", "period")} END AS period,
           CASE WHEN job <> 'filings' THEN NULL WHEN NOT json_exists(settings, '$.filing_type') THEN '10-Q'
                ELSE {json_string("settings", "filing_type")} END AS filing_type
    FROM requests
    WHERE len([s FOR s IN symbols IF json_type(s) IS DISTINCT FROM 'VARCHAR']) = 0
), requested_bars AS (
    SELECT * FROM provider_bars b
    WHERE EXISTS (FROM items i WHERE i.job = 'prices' AND i.request_id = b.request_id AND i.symbol = b.symbol))"""


def _fetch_returns_cte(bars_table: str) -> str:
    return f"""fetch_returns AS (
        SELECT *, {percent("close", "lag(close) OVER in_fetch")} AS daily_return
        FROM (SELECT DISTINCT * FROM {bars_table})
        WINDOW in_fetch AS (PARTITION BY fetch_id, symbol, fetched_at ORDER BY bar_time))"""


_SELECT_LANDED_RECORDS = f"""
    SELECT symbol, {_SLOT_COLUMNS}, {_BAR_TIME_TEXT} AS date, open, high, low, close, volume, daily_return,
           fetched_at AS fetch_timestamp
    FROM fetch_returns WHERE {WRITABLE_SYMBOL}
    QUALIFY rank() OVER (
        PARTITION BY symbol, date_trunc('hour', fetched_at) ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

EXPAND_REQUESTS = query(_ITEMS, select="SELECT * FROM items")

FILTER_SYMBOLS = query(_ITEMS, select="SELECT * FROM requested_bars")

NORMALIZE_BARS = f"""
    SELECT symbol, {_BAR_TIME_TEXT} AS date, open, high, low, close, volume, {_FETCH_TIME_TEXT} AS fetch_timestamp
    FROM provider_bars"""

FORMAT_BAR_TIME = (
    f"SELECT fetch_id, bar_time, {_BAR_TIME_TEXT} AS date FROM provider_bars"
)

STAMP_FETCH_TIME = f"SELECT fetch_id, fetched_at, {_FETCH_TIME_TEXT} AS fetch_timestamp FROM price_fetches"

DAILY_RETURN = query(
    _fetch_returns_cte("provider_bars"),
    select="SELECT fetch_id, bar_time, symbol, close, daily_return FROM fetch_returns",
)

PRICE_HISTORY = query(
    _fetch_returns_cte("provider_bars"),
    select=f"""
    SELECT fetch_id, bar_time, symbol, {_BAR_TIME_TEXT} AS date, open, high, low, close,
           {truncate_to_bigint_sql("volume")} AS volume, daily_return, {_FETCH_TIME_TEXT} AS fetch_timestamp
    FROM fetch_returns""",
)

VALIDATE_BARS = """
    SELECT DISTINCT fetch_id, bar_time, symbol,
           CASE WHEN len([v FOR v IN [open, high, low, close, volume] IF isfinite(v)]) < 5 THEN 'missing_value'
                WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'price_not_positive'
                WHEN volume < 0 THEN 'negative_volume'
                WHEN open > high OR close > high OR open < low OR close < low THEN 'outside_range' END AS reason
    FROM provider_bars WHERE reason IS NOT NULL"""

COMPANY_PROFILES = query(PROFILES, select="SELECT * FROM profiles")

PROFILE_HISTORY = query(
    PROFILES,
    """marked AS (
        SELECT *, [name, sector, industry] IS DISTINCT FROM lag([name, sector, industry]) OVER w AS changed
        FROM profiles WHERE NOT failed WINDOW w AS (PARTITION BY symbol ORDER BY fetch_timestamp, fetch_id))""",
    """numbered AS (
        SELECT *, (count_if(changed) OVER (PARTITION BY symbol ORDER BY fetch_timestamp, fetch_id))::INTEGER AS version
        FROM marked)""",
    select="""
    SELECT symbol, version, name, sector, industry, min(fetch_timestamp) AS valid_from,
           lead(min(fetch_timestamp)) OVER (PARTITION BY symbol ORDER BY version) AS valid_to, count(*) AS fetches
    FROM numbered GROUP BY symbol, version, name, sector, industry""",
)

LANDING_KEYS = f"""
    SELECT * REPLACE (CASE WHEN {WRITABLE_SYMBOL} THEN path END AS path) FROM (
        SELECT 'prices' AS zone, fetched_at, {_PRICE_PATH} AS path, symbol, {_SLOT_COLUMNS} FROM price_fetches
        UNION ALL
        SELECT 'filings', fetched_at,
               'raw/company_financials/symbol=' || symbol || strftime(fetched_at, '/date=%Y-%m-%d/filings.json'),
               symbol, fetched_at::DATE, NULL
        FROM filing_pages)"""

LATEST_SNAPSHOT = query(
    f"""ranked AS (
        SELECT DISTINCT symbol, {_SLOT_COLUMNS}, {_PRICE_PATH} AS path, fetch_id, bar_time,
               dense_rank() OVER (
                   PARTITION BY symbol, date_trunc('hour', fetched_at) ORDER BY fetched_at DESC, fetch_id DESC) AS age
        FROM provider_bars)""",
    select="""
    SELECT symbol, fetch_date, hour, path, min_by(fetch_id, age) AS fetch_id,
           count(*) FILTER (age = 1) AS records, max(age) - 1 AS replaced_fetches,
           count(DISTINCT bar_time) - count(*) FILTER (age = 1) AS lost_bars
    FROM ranked GROUP BY symbol, fetch_date, hour, path""",
)

SINK_PRICES_JSON = query(
    _fetch_returns_cte("provider_bars"), select=_SELECT_LANDED_RECORDS
)

PRICE_INGEST_JOB = query(
    _ITEMS, _fetch_returns_cte("requested_bars"), select=_SELECT_LANDED_RECORDS
)

PRICE_INGEST_REPORT = query(
    _ITEMS,
    PROFILES,
    """last_fetches AS (
        SELECT * FROM price_fetches
        QUALIFY row_number() OVER (PARTITION BY request_id, symbol_pos ORDER BY fetched_at DESC, fetch_id DESC) = 1)""",
    select="""
    SELECT i.request_id, i.symbol_pos, i.symbol, 'success' AS status,
           (SELECT count(DISTINCT bar_time) FROM provider_bars b WHERE b.fetch_id = f.fetch_id) AS records,
           f.fetch_error AS detail, p.name, p.sector, p.industry, p.market_cap, p.pe_ratio, p.dividend_yield,
           p.failed AS profile_failed
    FROM items i
    LEFT JOIN last_fetches f USING (request_id, symbol_pos)
    LEFT JOIN profiles p ON p.fetch_id = f.fetch_id
    WHERE i.job = 'prices'""",
)

REQUEST_RECONCILIATION = query(
    _ITEMS,
    """calls AS (
        SELECT job, request_id, symbol_pos, symbol, count(*) AS made, count(fetch_error) AS failed
        FROM (SELECT DISTINCT 'prices' AS job, * FROM price_fetches
              UNION ALL BY NAME SELECT DISTINCT 'filings' AS job, * FROM filing_pages)
        GROUP BY ALL)""",
    select="""
    SELECT job, request_id, symbol_pos, symbol, coalesce(made, 0) AS attempts, coalesce(failed, 0) AS failures,
           CASE WHEN items.job IS NULL THEN 'unrequested' WHEN made IS NULL THEN 'never_fetched'
                WHEN failed = made THEN 'failed' WHEN made > 1 THEN 'repeated' ELSE 'fetched' END AS outcome
    FROM items FULL JOIN calls USING (job, request_id, symbol_pos, symbol)""",
)

RETRY_REQUESTS = f"""
    SELECT DISTINCT job, symbol,
           if(job = 'prices', json_object('symbols', [symbol], 'period', period),
              json_object('symbols', [symbol], 'filing_type', filing_type))::VARCHAR AS payload
    FROM ({EXPAND_REQUESTS}) JOIN ({REQUEST_RECONCILIATION}) USING (job, request_id, symbol_pos, symbol)
    WHERE outcome IN ('failed', 'never_fetched') AND job IN ('prices', 'filings')"""
