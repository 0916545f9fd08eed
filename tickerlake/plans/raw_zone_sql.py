"""DuckDB reference queries for ``plans.raw_zone``."""

from tickerlake.plans.common_sql import (
    FILE_RECORDS,
    RAW_FILES,
    parse_date_sql,
    query,
    parse_timestamp_sql,
    truncate_to_bigint_sql,
)

SCAN_PRICES_JSON = query(
    FILE_RECORDS,
    select=f"""
    SELECT symbol, fetch_date, hour, {parse_timestamp_sql("date")} AS bar_time, open, high, low, close,
           {truncate_to_bigint_sql("volume")} AS volume, daily_return, {parse_timestamp_sql("fetch_timestamp")} AS fetch_timestamp, damaged
    FROM file_prices""",
)

SCAN_FILINGS_JSON = query(
    FILE_RECORDS,
    select=f"""
    SELECT symbol, fetch_date, company_name, filing_type, filing_date, {parse_date_sql("filing_date")} AS filing_day,
           filing_url, {parse_timestamp_sql("fetch_timestamp")} AS fetch_timestamp, damaged
    FROM file_filings""",
)

SCAN_PARTITION_COLUMNS = query(
    RAW_FILES,
    select="SELECT zone, symbol, fetch_date, hour FROM raw_files WHERE zone <> 'other'",
)

RAW_ZONE_AUDIT = query(
    RAW_FILES,
    select="""
    SELECT zone, fetch_date, count(*) AS files, sum(versions - 1)::BIGINT AS overwritten,
           sum(strlen(body))::BIGINT AS bytes, count(*) FILTER (len(f.records) = 0) AS empty_files,
           count(*) FILTER (f.records IS NULL) AS damaged_files, coalesce(sum(len(f.records)), 0)::BIGINT AS records
    FROM raw_files f GROUP BY zone, fetch_date""",
)

RAW_FIELD_DRIFT = query(
    RAW_FILES,
    """elements AS (
        SELECT zone, path, fetch_date, unnest(records) AS record, unnest(range(len(records))) AS position
        FROM raw_files WHERE zone <> 'other')""",
    """fields AS (
        SELECT e.zone, e.path, e.fetch_date, member.key AS field, max_by(member.type, member.id) AS kind
        FROM elements e, json_each(e.record) member
        GROUP BY e.zone, e.path, e.fetch_date, e.position, member.key)""",
    select="""
    SELECT zone, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS records, count(DISTINCT path) AS files, min(fetch_date) AS first_day, max(fetch_date) AS last_day
    FROM fields GROUP BY ALL""",
)
