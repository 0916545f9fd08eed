"""Schema definitions. Symbols are always strings to preserve leading zeros in numeric tickers."""

TABLE_SCHEMAS = {
    "ingest_requests": "request_id bigint, job string, payload string, received_at timestamp_ntz",
    "price_fetches": (
        "fetch_id bigint, request_id bigint, symbol_pos int, symbol string, period string,"
        " fetch_error string, fetched_at timestamp_ntz"
    ),
    "provider_bars": (
        "fetch_id bigint, request_id bigint, symbol string, bar_time timestamp_ntz, open double,"
        " high double, low double, close double, volume double, fetched_at timestamp_ntz"
    ),
    "profile_payloads": (
        "fetch_id bigint, symbol string, payload string, fetch_error string, fetched_at timestamp_ntz"
    ),
    "filing_pages": (
        "page_id bigint, request_id bigint, symbol_pos int, symbol string, filing_type string,"
        " html string, fetch_error string, fetched_at timestamp_ntz"
    ),
    "malformed_pages": (
        "page_id bigint, symbol string, filing_type string, html string, fetch_error string, fetched_at timestamp_ntz"
    ),
    "raw_objects": "version_id bigint, path string, body string, written_at timestamp_ntz",
    "raw_prices": (
        "record_id bigint, symbol string, date string, open double, high double, low double,"
        " close double, volume double, daily_return double, fetch_timestamp string,"
        " fetch_date date, hour int"
    ),
    "raw_filings": (
        "record_id bigint, symbol string, company_name string, filing_type string,"
        " filing_date string, filing_url string, fetch_timestamp string, fetch_date date"
    ),
}

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = (*PRICE_COLUMNS, "volume")

# Raw JSON record fields, in serialization order.
PRICE_RECORD_FIELDS = {
    "symbol": "string",
    "date": "string",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "daily_return": "double",
    "fetch_timestamp": "string",
}
FILING_RECORD_FIELDS = {
    "symbol": "string",
    "company_name": "string",
    "filing_type": "string",
    "filing_date": "string",
    "filing_url": "string",
    "fetch_timestamp": "string",
}

COMBINED_SCHEMA = (
    "ticker string, date date, open double, high double, low double, close double, volume bigint,"
    " daily_return double, market_data_timestamp timestamp_ntz, hour int, company_name string,"
    " filing_type string, filing_url string, filing_timestamp timestamp_ntz, data_source string"
)
COMBINED_COLUMNS = tuple(field.split()[0] for field in COMBINED_SCHEMA.split(","))
