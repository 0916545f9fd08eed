"""DuckDB SQL for the results of ``plans.combined``. Unlike the queries, it always builds the whole join."""

from tickerlake.plans.common_sql import (
    COMBINED,
    COMBINED_ROWS,
    FILES_COMBINED,
    combined,
    parse_date_sql,
    query,
    parse_timestamp_sql,
    truncate_to_bigint_sql,
)

_LATEST_FIRST = (
    f"ORDER BY {parse_timestamp_sql('fetch_timestamp')} DESC NULLS LAST, record_id DESC"
)

PROJECT_PRICES = f"""
    SELECT symbol AS ticker, fetch_date AS date, open, high, low, close, {truncate_to_bigint_sql("volume")} AS volume,
           daily_return, {parse_timestamp_sql("fetch_timestamp")} AS fetch_timestamp, hour
    FROM raw_prices"""

PROJECT_FILINGS = f"""
    SELECT symbol AS ticker, {parse_date_sql("filing_date")} AS date, company_name, filing_type, filing_url,
           {parse_timestamp_sql("fetch_timestamp")} AS fetch_timestamp
    FROM raw_filings"""

_SIDES = f"prices AS ({PROJECT_PRICES}), filings AS ({PROJECT_FILINGS})"

NORMALIZE_DATES = f"""
    SELECT 'prices' AS dataset, record_id, date AS written, {parse_date_sql("date")} AS day FROM raw_prices
    UNION ALL SELECT 'filings', record_id, filing_date, {parse_date_sql("filing_date")} FROM raw_filings"""

COALESCE_DATES = query(
    _SIDES,
    select="""
    SELECT p.ticker AS price_ticker, f.ticker AS filing_ticker, p.date AS price_date, f.date AS filing_date,
           coalesce(p.date, f.date) AS date
    FROM prices p FULL JOIN filings f ON p.ticker = f.ticker AND p.date = f.date""",
)

COMBINE_PRICES_FILINGS = query(COMBINED, select=COMBINED_ROWS)

COMBINE_CORRECTED = query(
    f"""kept_prices AS (
        SELECT * FROM (SELECT *, {parse_date_sql("date")} AS day FROM raw_prices) WHERE day IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, day {_LATEST_FIRST}) = 1)""",
    f"""kept_filings AS (
        SELECT * FROM raw_filings WHERE filing_url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, filing_url {_LATEST_FIRST}) = 1)""",
    combined(
        "kept_prices",
        "kept_filings",
        price_date="p.day",
        ticker="coalesce(p.symbol, f.symbol)",
    ),
    select=COMBINED_ROWS,
)

PROJECT_COMBINED = query(FILES_COMBINED, select=COMBINED_ROWS)

TAG_DATA_SOURCE = query(
    COMBINED,
    select="SELECT ticker, date, close, filing_type, data_source FROM combined",
)

PREVIEW_ROWS = query(
    _SIDES,
    COMBINED,
    """datasets AS (
        SELECT 'combined' AS dataset, ticker, date, close, filing_url FROM combined
        UNION ALL SELECT 'prices', ticker, date, close, NULL FROM prices
        UNION ALL SELECT 'filings', ticker, date, NULL, filing_url FROM filings)""",
    select="""
    SELECT dataset,
           (row_number() OVER (PARTITION BY dataset ORDER BY ticker, date, close, filing_url))::INTEGER AS place,
           ticker, date, close, filing_url
    FROM datasets QUALIFY place <= 5""",
)

COMBINE_STATISTICS = query(
    COMBINED,
    select="""
    SELECT count(*) AS total_records,
           (SELECT count(*) FROM (SELECT DISTINCT ticker FROM combined)) AS unique_companies,
           min(date) AS earliest, max(date) AS latest
    FROM combined""",
)
TOTAL_RECORDS = f"SELECT total_records FROM ({COMBINE_STATISTICS})"
UNIQUE_COMPANIES = f"SELECT unique_companies FROM ({COMBINE_STATISTICS})"
DATE_RANGE = f"SELECT earliest, latest FROM ({COMBINE_STATISTICS})"

TICKER_COVERAGE = query(
    COMBINED,
    select="""
    SELECT ticker, count(*) AS records, min(date) AS earliest, max(date) AS latest
    FROM combined GROUP BY ticker""",
)
RECORDS_PER_TICKER = f"SELECT ticker, records FROM ({TICKER_COVERAGE})"
DATE_RANGE_PER_TICKER = f"SELECT ticker, earliest, latest FROM ({TICKER_COVERAGE})"
TICKER_COUNTS_LIMIT = f"SELECT ticker, records AS count FROM ({TICKER_COVERAGE}) ORDER BY ticker NULLS LAST LIMIT 5"

PARTITION_INVENTORY = query(
    COMBINED,
    select="SELECT ticker, date, count(*) AS records FROM combined GROUP BY ALL",
)

SOURCE_MIX_ROLLUP = query(
    COMBINED,
    select="""
    SELECT CASE grouping(month, data_source) WHEN 0 THEN 'detail' WHEN 1 THEN 'month' ELSE 'total' END AS level,
           month, data_source, count(*) AS records, count(*) FILTER (paired) AS paired_records
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM combined)
    GROUP BY ROLLUP (month, data_source)""",
)

JOIN_FANOUT_AUDIT = query(
    _SIDES,
    f"""price_keys AS (
        SELECT symbol, fetch_date, count(*) AS price_rows, count(DISTINCT {parse_date_sql("date")}) AS distinct_bars
        FROM raw_prices GROUP BY ALL)""",
    """filing_keys AS (
        SELECT ticker, date, count(*) AS filing_rows, count(DISTINCT filing_url) AS distinct_urls
        FROM filings GROUP BY ALL)""",
    select="""
    SELECT ticker, date, price_rows, filing_rows, price_rows * filing_rows AS joined_rows, distinct_bars, distinct_urls
    FROM price_keys JOIN filing_keys ON symbol = ticker AND fetch_date = date
    WHERE joined_rows > 1""",
)

UNMATCHED_FILINGS = query(
    _SIDES,
    "spans AS (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM prices GROUP BY ticker)",
    select="""
    SELECT ticker AS symbol,
           CASE WHEN date IS NULL THEN 'bad_date' WHEN first_day IS NULL THEN 'no_prices'
                WHEN date < first_day OR date > last_day THEN 'outside_history' ELSE 'no_fetch_that_day' END AS reason,
           count(*) AS records, count(DISTINCT filing_url) AS filings
    FROM filings ANTI JOIN prices USING (ticker, date) LEFT JOIN spans USING (ticker)
    GROUP BY ALL""",
)
