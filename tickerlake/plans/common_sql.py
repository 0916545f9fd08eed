"""Shared DuckDB SQL expressions and CTEs, written for clarity rather than scale."""


def query(*ctes: str, select: str) -> str:
    """Build a statement from ``name AS (...)`` CTEs and a final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def parse_date_sql(expr: str) -> str:
    padded_date = (
        rf"regexp_extract(regexp_extract({expr}, '[\d-]+') || '-1-1', '^\d+-\d+-\d+')"
    )
    is_valid_format = (
        rf"regexp_full_match({expr}, '(?s)\s*\d{{4}}(-\d\d?(-\d\d?([ T].*)?)?)?\s*')"
    )
    return f"(CASE WHEN {is_valid_format} THEN try_cast({padded_date} AS DATE) END)"


def parse_timestamp_sql(expr: str) -> str:
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_valid_format = rf"regexp_full_match({expr}, '\s*[\d-]+([ T]{time_pattern})?\s*')"
    time_expr = f"coalesce(try_cast(regexp_extract({expr}, '{time_pattern}') AS TIME), TIME '00:00:00')"
    return (
        f"(CASE WHEN {is_valid_format} THEN {parse_date_sql(expr)} + {time_expr} END)"
    )


def truncate_to_bigint_sql(expr: str) -> str:
    return f"try_cast(trunc({expr}) AS BIGINT)"


def percent(value: str, base: str) -> str:
    return f"(({value} - {base}) / nullif({base}, 0) * 100)"


def json_string(document: str, key: str) -> str:
    is_string = f"json_type({document}, '$.{key}') = 'VARCHAR'"
    return (
        f"(CASE WHEN {is_string} THEN json_extract_string({document}, '$.{key}') END)"
    )


def json_number(document: str, key: str) -> str:
    is_number = f"json_type({document}, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"(CASE WHEN {is_number} THEN try_cast(json_extract_string({document}, '$.{key}') AS DOUBLE) END)"


def json_object(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END)"


def combined(
    prices_table: str,
    filings_table: str,
    price_date: str = "p.fetch_date",
    ticker: str = "p.symbol",
) -> str:
    return f"""combined AS (
        SELECT {ticker} AS ticker, coalesce({price_date}, f.day) AS date, p.open, p.high, p.low, p.close,
               {truncate_to_bigint_sql("p.volume")} AS volume, p.daily_return,
               {parse_timestamp_sql("p.fetch_timestamp")} AS market_data_timestamp, p.hour,
               f.company_name, f.filing_type, f.filing_url, {parse_timestamp_sql("f.fetch_timestamp")} AS filing_timestamp,
               CASE WHEN p.close IS NOT NULL THEN 'yahoo' WHEN f.filing_type IS NOT NULL THEN 'edgar'
                    ELSE 'unknown' END AS data_source,
               p.symbol IS NOT NULL AND f.symbol IS NOT NULL AS paired
        FROM {prices_table} p
        FULL JOIN (SELECT *, {parse_date_sql("filing_date")} AS day FROM {filings_table}) f
          ON p.symbol = f.symbol AND {price_date} = f.day)"""


WRITABLE_SYMBOL = (
    "(symbol <> '' AND NOT contains(symbol, '/') AND strlen(symbol) <= 248)"
)

COMBINED = combined("raw_prices", "raw_filings")
COMBINED_ROWS = "SELECT * EXCLUDE (paired) FROM combined"

USABLE_PRICES = f"""usable_prices AS (
    SELECT * FROM (
        SELECT DISTINCT * REPLACE ({parse_date_sql("date")} AS date, {parse_timestamp_sql("fetch_timestamp")} AS fetch_timestamp)
        FROM raw_prices WHERE isfinite(close) AND close > 0)
    WHERE date IS NOT NULL)"""

BARS = f"""{USABLE_PRICES}, bars AS (
    SELECT * EXCLUDE (daily_return), count(*) OVER (PARTITION BY symbol, date) AS versions
    FROM usable_prices
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY fetch_timestamp DESC NULLS LAST, record_id DESC) = 1)"""

RETURNS = f"""{BARS}, bar_returns AS (
    SELECT *, {percent("close", "lag(close) OVER days")} AS daily_return, row_number() OVER days AS bar_number
    FROM bars WINDOW days AS (PARTITION BY symbol ORDER BY date)
), returns AS (SELECT * FROM bar_returns WHERE daily_return IS NOT NULL)"""

FILINGS = f"""filings AS (
    SELECT symbol, filing_url, company_name, filing_type, {parse_date_sql("filing_date")} AS filing_date,
           min(fetch_date) OVER filing AS first_seen, max(fetch_date) OVER filing AS last_seen,
           count(*) OVER filing AS sightings
    FROM (SELECT DISTINCT * FROM raw_filings WHERE filing_url IS NOT NULL)
    WINDOW filing AS (PARTITION BY symbol, filing_url)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, filing_url ORDER BY {parse_timestamp_sql("fetch_timestamp")} DESC NULLS LAST, record_id DESC) = 1
), dated_filings AS (SELECT * FROM filings WHERE filing_date IS NOT NULL)"""

PROFILES = f"""profiles AS (
    SELECT fetch_id, symbol, {json_string("document", "longName")} AS name,
           {json_string("document", "sector")} AS sector, {json_string("document", "industry")} AS industry,
           {json_number("document", "marketCap")} AS market_cap, {json_number("document", "trailingPE")} AS pe_ratio,
           {json_number("document", "dividendYield")} AS dividend_yield,
           fetched_at AS fetch_timestamp, document IS NULL AS failed,
           coalesce(fetch_error, CASE WHEN document IS NULL THEN 'The payload is not a JSON object' END) AS error
    FROM (SELECT DISTINCT *, CASE WHEN fetch_error IS NULL THEN {json_object("payload")} END AS document
          FROM profile_payloads)
), current_profiles AS (
    SELECT * FROM profiles WHERE NOT failed
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC, fetch_id DESC) = 1)"""

RAW_FILES = rf"""current_versions AS (
    SELECT *, count(*) OVER (PARTITION BY path) AS versions,
           try_cast(regexp_extract(path, '/date=(\d{{4}}-\d\d-\d\d)/', 1) AS DATE) AS day,
           CASE WHEN regexp_full_match(body, '\s*') THEN []::JSON[]
                WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
           END AS elements
    FROM raw_objects
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY written_at DESC, version_id DESC) = 1
), raw_files AS (
    SELECT path, version_id, versions, body,
           CASE WHEN day IS NULL THEN 'other'
                WHEN regexp_full_match(path, 'raw/market_data/symbol=[^/]+/date=[^/]+/hour=([01]\d|2[0-3])/data\.json')
                    THEN 'prices'
                WHEN regexp_full_match(path, 'raw/company_financials/symbol=[^/]+/date=[^/]+/filings\.json')
                    THEN 'filings'
                ELSE 'other' END AS zone,
           regexp_extract(path, 'symbol=([^/]+)', 1) AS symbol,
           CASE WHEN zone <> 'other' THEN day END AS fetch_date,
           try_cast(regexp_extract(path, '/hour=(\d\d)/', 1) AS INTEGER) AS hour,
           CASE WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0
                THEN elements END AS records
    FROM current_versions)"""

FILE_RECORDS = f"""{RAW_FILES}, file_records AS (
    SELECT zone, symbol, fetch_date, hour, records IS NULL AS damaged,
           unnest(coalesce(records, ['{{}}'::JSON])) AS record
    FROM raw_files
), file_prices AS (
    SELECT symbol, fetch_date, hour, {json_string("record", "date")} AS date, {json_number("record", "open")} AS open,
           {json_number("record", "high")} AS high, {json_number("record", "low")} AS low,
           {json_number("record", "close")} AS close, {json_number("record", "volume")} AS volume,
           {json_number("record", "daily_return")} AS daily_return,
           {json_string("record", "fetch_timestamp")} AS fetch_timestamp, damaged
    FROM file_records WHERE zone = 'prices'
), file_filings AS (
    SELECT symbol, fetch_date, {json_string("record", "company_name")} AS company_name,
           {json_string("record", "filing_type")} AS filing_type, {json_string("record", "filing_date")} AS filing_date,
           {json_string("record", "filing_url")} AS filing_url,
           {json_string("record", "fetch_timestamp")} AS fetch_timestamp, damaged
    FROM file_records WHERE zone = 'filings')"""

FILES_COMBINED = f"{FILE_RECORDS}, {combined('file_prices', 'file_filings')}"
