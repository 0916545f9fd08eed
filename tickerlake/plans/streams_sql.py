"""DuckDB reference queries for the final results of ``plans.streams``, computed as a single batch."""

from tickerlake.plans.common_sql import RAW_FILES, parse_date_sql, percent, query
from tickerlake.plans.ingest_sql import SINK_PRICES_JSON

_CALLS = """calls AS (
    SELECT 'prices' AS feed, fetch_id AS call_id, symbol, fetch_error, fetched_at FROM price_fetches
    UNION SELECT 'profiles', fetch_id, symbol, fetch_error, fetched_at FROM profile_payloads
    UNION SELECT 'filings', page_id, symbol, fetch_error, fetched_at FROM filing_pages)"""

STREAM_PRICE_INGEST = SINK_PRICES_JSON

STREAM_RAW_FILES = query(
    RAW_FILES,
    select="""
    SELECT path, zone, version_id, f.records IS NULL AS damaged, coalesce(len(f.records), 0) AS records
    FROM raw_files f WHERE zone <> 'other'""",
)

STREAM_NEW_FILINGS = f"""
    SELECT DISTINCT symbol, filing_url, filing_type, day AS filing_date
    FROM (SELECT *, {parse_date_sql("filing_date")} AS day FROM raw_filings)
    WHERE filing_url IS NOT NULL AND filing_type IS NOT NULL AND day IS NOT NULL"""

STREAM_FILING_DAY_PRICES = f"""
    SELECT DISTINCT p.record_id, f.filing_url, p.symbol AS ticker, p.fetch_date AS date, p.hour, p.close
    FROM raw_prices p JOIN raw_filings f ON f.symbol = p.symbol AND {parse_date_sql("f.filing_date")} = p.fetch_date
    WHERE f.filing_url IS NOT NULL"""

STREAM_LATEST_QUOTES = f"""
    SELECT symbol, bar_time, fetch_id, fetched_at, close, volume,
           CASE WHEN isfinite(open) AND open > 0 THEN {percent("close", "open")} END AS change_from_open
    FROM provider_bars WHERE isfinite(close) AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, fetched_at DESC, fetch_id DESC) = 1"""

STREAM_FETCH_HEALTH = query(
    _CALLS,
    select="""
    SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls, count(fetch_error) AS failures,
           count(fetch_error) / count(*) AS failure_rate
    FROM calls GROUP BY feed, hour_start""",
)

STREAM_OUTAGE_SESSIONS = query(
    _CALLS,
    """failed AS (
        SELECT *, fetched_at >= lag(fetched_at) OVER (PARTITION BY feed, symbol ORDER BY fetched_at)
                                + INTERVAL 2 HOUR AS after_gap
        FROM calls WHERE fetch_error IS NOT NULL AND feed <> 'profiles')""",
    select="""
    SELECT feed, symbol, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY feed, symbol ORDER BY fetched_at) AS incident
          FROM failed)
    GROUP BY feed, symbol, incident""",
)
