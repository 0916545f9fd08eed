"""Builders for input rows with sensible defaults. All values are synthetic test data."""

import json
from itertools import count

from tests.helpers import parse_datetime, day

_id_counter = count(1)


def request(request_id, job, **payload):
    return {
        "request_id": request_id,
        "job": job,
        "payload": json.dumps(payload),
        "received_at": parse_datetime("2024-01-06"),
    }


def make_provider_bars(fetch_id, symbol, fetched_at, closes, request_id=1, first_day=1):
    """Build one provider response, with consecutive daily bars starting on ``first_day`` of January 2024."""
    response = {
        "fetch_id": fetch_id,
        "request_id": request_id,
        "symbol": symbol,
        "fetched_at": parse_datetime(fetched_at),
    }
    return [
        {
            **response,
            "bar_time": parse_datetime(f"2024-01-{day_of_month:02}"),
            "close": close,
            "volume": 1200.0,
        }
        for day_of_month, close in enumerate(closes, first_day)
    ]


def make_index_html(*links, filing_date="2024-01-03"):
    row_template = (
        '<tr><td>10-Q</td><td><a href="{}">Open</a></td><td></td><td>{}</td></tr>'
    )
    rows = "".join(row_template.format(link, filing_date) for link in links)
    return f'<span class="companyName">ACME [1]</span><table class="tableFile2"><tr></tr>{rows}</table>'


def page(page_id, symbol, fetched_at, html, request_id=1, **overrides):
    keys = {
        "page_id": page_id,
        "request_id": request_id,
        "symbol_pos": 0,
        "symbol": symbol,
    }
    return {**keys, "html": html, "fetched_at": parse_datetime(fetched_at), **overrides}


def make_raw_price(symbol, fetch_date, close=1.0, hour=14, **overrides):
    record = {
        "record_id": next(_id_counter),
        "symbol": symbol,
        "date": f"{fetch_date} 00:00:00",
        "close": close,
    }
    return {**record, "fetch_date": day(fetch_date), "hour": hour, **overrides}


def make_raw_filing(
    symbol, filing_date, url="/1", fetch_date="2024-01-03", **overrides
):
    record = {
        "record_id": next(_id_counter),
        "symbol": symbol,
        "filing_type": "10-Q",
        "filing_date": filing_date,
    }
    return {**record, "filing_url": url, "fetch_date": day(fetch_date), **overrides}


def make_file_version(path, body, written_at):
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "version_id": next(_id_counter),
        "path": path,
        "body": text,
        "written_at": parse_datetime(written_at),
    }
