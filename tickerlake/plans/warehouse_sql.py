"""DuckDB reference queries for ``plans.warehouse``, computed without writing any tables."""

from tickerlake.plans.common_sql import (
    BARS,
    COMBINED,
    COMBINED_ROWS,
    FILES_COMBINED,
    percent,
    query,
    truncate_to_bigint_sql,
)

_PARTITION_SIZES = "SELECT ticker, date, count(*) AS records FROM combined GROUP BY ALL"

COMBINE_JOB = query(FILES_COMBINED, select=COMBINED_ROWS)

SINK_COMBINED_PARQUET = query(FILES_COMBINED, select=_PARTITION_SIZES)

CATALOG_REFRESH_JOB = f"""
    WITH early_versions AS (SELECT * FROM raw_objects WHERE written_at < TIMESTAMP '2024-07-30 15:00:00'),
    first_build AS (WITH raw_objects AS (FROM early_versions) SELECT * FROM ({SINK_COMBINED_PARQUET})),
    second_build AS ({SINK_COMBINED_PARQUET})
    SELECT coalesce(b.ticker, a.ticker) AS ticker, coalesce(b.date, a.date) AS date,
           CASE WHEN a.records IS NULL THEN 'added' WHEN b.records IS NULL THEN 'gone' ELSE 'kept' END AS status,
           coalesce(b.records, 0) AS records
    FROM first_build a FULL JOIN second_build b
      ON a.ticker IS NOT DISTINCT FROM b.ticker AND a.date IS NOT DISTINCT FROM b.date"""

CATALOG_TABLE_SCAN = query(
    COMBINED,
    select="""
    SELECT ticker, data_source, count(*) AS records, count(filing_url) AS filing_records,
           min(date) AS earliest, max(date) AS latest
    FROM combined GROUP BY ALL""",
)

SQL_REPORT_JOB = query(
    FILES_COMBINED,
    select="""
    SELECT 'date_range_per_ticker' AS report, ticker, NULL::VARCHAR AS records,
           min(date)::VARCHAR AS earliest, max(date)::VARCHAR AS latest
    FROM combined GROUP BY ticker
    UNION ALL SELECT 'records_per_ticker', ticker, count(*)::VARCHAR, NULL, NULL FROM combined GROUP BY ticker
    UNION ALL SELECT 'total_records', NULL, count(*)::VARCHAR, NULL, NULL FROM combined""",
)

SINK_QUERY_RESULT = f"SELECT COLUMNS(*)::VARCHAR FROM ({CATALOG_TABLE_SCAN})"

COMBINE_INCREMENTAL = query(COMBINED, select=COMBINED_ROWS)

COMPACT_COMBINED_TABLE = query(
    COMBINED,
    select="""
    SELECT date_trunc('month', date)::DATE AS month, count(*) AS records, count(DISTINCT ticker) AS tickers,
           count(DISTINCT (ticker, date)) AS ticker_days, count(filing_url) AS filing_records
    FROM combined GROUP BY ALL""",
)

WATCHLIST_LOOKUP = query(
    COMBINED,
    select=f"""{COMBINED_ROWS}
    WHERE date BETWEEN DATE '2024-04-15' AND DATE '2024-05-15'
      AND ticker IN (SELECT symbol FROM price_fetches WHERE fetched_at::DATE = DATE '2024-08-05')""",
)

PRICE_HISTORY_UPSERT = query(
    BARS,
    """incoming AS (
        SELECT *, bar_time::DATE AS date FROM provider_bars WHERE isfinite(close) AND close > 0
        QUALIFY row_number() OVER (
            PARTITION BY symbol, bar_time::DATE ORDER BY fetched_at DESC, fetch_id DESC, bar_time DESC) = 1)""",
    """merged AS (
        SELECT symbol, date,
               CASE WHEN s.close IS NULL THEN 'inserted'
                    WHEN i.fetched_at > s.fetch_timestamp OR (i.close IS NOT NULL AND s.fetch_timestamp IS NULL)
                        THEN 'updated'
                    ELSE 'kept' END AS action,
               if(action = 'kept', s.close, i.close) AS close, if(action = 'kept', s.volume, i.volume) AS volume,
               if(action = 'kept', s.fetch_timestamp, i.fetched_at) AS fetch_timestamp
        FROM bars s FULL JOIN incoming i USING (symbol, date))""",
    select=f"""
    SELECT symbol, date, close, {truncate_to_bigint_sql("volume")} AS volume,
           {percent("close", "lag(close) OVER days")} AS daily_return, fetch_timestamp, action
    FROM merged WINDOW days AS (PARTITION BY symbol ORDER BY date)""",
)

SPLIT_ADJUSTED_HISTORY = query(
    BARS,
    """originals AS (
        SELECT symbol, date, close AS original FROM usable_prices
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetch_date, hour DESC, record_id DESC) = 1)""",
    """steps AS (
        SELECT symbol, date, close, (close / original) / lag(close / original) OVER days AS step,
               close / lag(close) OVER days AS move, original / lag(original) OVER days AS original_move
        FROM bars JOIN originals USING (symbol, date) WINDOW days AS (PARTITION BY symbol ORDER BY date))""",
    """breaks AS (
        SELECT *, coalesce(greatest(step, 1 / step) > 1.4 AND greatest(step, 1 / step) < 25
                           AND greatest(move, 1 / move) > greatest(original_move, 1 / original_move), false) AS is_break
        FROM steps)""",
    """factors AS (
        SELECT symbol, date, close, is_break, coalesce(product(CASE WHEN is_break THEN step END) OVER (
            PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
        FROM breaks)""",
    select=f"""
    SELECT *, close * factor AS adjusted_close,
           {percent("close * factor", "lag(close * factor) OVER days")} AS adjusted_return
    FROM factors WINDOW days AS (PARTITION BY symbol ORDER BY date)""",
)
