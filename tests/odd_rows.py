"""Generate edge-case rows for the input tables: ties, nulls, duplicates, unusual symbols and malformed text.

All data is synthetic, including the malformed JSON and HTML.
"""

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import partial

from tests.helpers import INF, NAN

FILE_SYMBOLS = [
    "ODD",
    "odd",
    "007",
    "^IDX",
    "EUR=X",
    "A.B-C",
    " PAD ",
    "50%41",
    "A+B",
    "X:Y",
    "_HIDDEN",
    "a*[b]",
]
EDGE_CASE_SYMBOLS = [*FILE_SYMBOLS, "A/B", "..", "ÅBC", "Ａ", "\U0001f600", ""]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -3.5, 1e19, 2.0**63, -(2.0**63), 1200.9]
DATE_STRINGS = [
    None,
    "",
    "n/a",
    "2024",
    "2024-5",
    "2024-5-3",
    " 2024-05-02\t",
    "2024-05-01Tnoon",
    "2024-05-04 whenever",
    "2024-02-30",
    "05/03/2024",
    "+2024-05-01",
    "12024-05-01",
    "2024-05 10:00:00",
    "2024-005-01",
    "2024-05-01x",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2024-05-03",
    "2024-5",
    " 2024-5-3T10:00:00 ",
    "2024-05-03 10:00:00.5",
    "2024-05-03T10:00",
    "2024-05-03T10:00:00Z",
    "2024-05-03T10:00:00.12345Z",
    "2024-05-03T10:00:00.1234567",
    "2024-05-03T24:00:00",
    "2024-05-03T1:00:00",
    "2024-03-10T02:30:00.000000",
    "2024-08-02T09:30:00",
]
FILING_TYPES = [
    "10-Q",
    "10-Q",
    "10-K",
    "8-K",
    "10-Q/A",
    "10-K/A",
    "10-Q/A/A",
    "10-q",
    "10-Q ",
    "/A",
    "",
    None,
]
COMPANY_NAMES = [
    "Acme",
    "ACME ",
    " acme",
    "Ac me",
    "Straße AG",
    "STRASSE AG",
    "\tAcme",
    "  ",
    "",
    None,
]
PERIODS = [
    "1d",
    "5d",
    "0d",
    "999d",
    "001d",
    "1mo",
    "3mo",
    "0mo",
    "1y",
    "1D",
    "1000d",
    "d",
    "5d\n",
    " 5d",
    "max",
    None,
]
# The first timestamp falls in a daylight saving time gap, so it does not exist in affected time zones.
FETCH_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 31, 23, 59, 59, 999999),
    datetime(2024, 8, 2, 9, 0),
    datetime(2024, 8, 2, 9, 30),
    datetime(2024, 8, 2, 11, 29, 59, 999999),
    datetime(2024, 8, 2, 11, 30),
    datetime(2024, 8, 5, 0, 0, 0, 250000),
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    "{'a': 1}",
    '{}, "end": 1',
]
MALFORMED_BODIES = [
    "",
    " \n",
    "[]",
    " [ ] ",
    "[{}]",
    "{}",
    "null",
    "[1]",
    "[{}, null]",
    "[[]]",
    "[{}] [{}]",
    "[{}]]",
    '[{"a": ',
]
LINK_TEMPLATES = [
    '<a href="/doc/{}">',
    "<A id=x HREF=/doc/{}>",
    "<a title='href=no > <td>' href = '/doc/{}?a&amp;b'>",
]
EDGE_CASE_LINK_TEMPLATES = [
    "<abbr>",
    '<a name="x" data-href="/no">',
    "<a href>",
    '<a href="https://other.example/{}">',
]
FORM_CELLS = [
    "10-Q",
    " <b>10&#45;K</b>\n",
    "8&#x2D;K&nbsp;",
    "\u2003S&hearts;&#150;&#128512;&unknown; < 1",
    "",
]
TABLE_CLASSES = ["'a tableFile2\tb'", "tableFile2", '"tablefile2"', '"x-tableFile2"']


def make_edge_case_tables(seed=0):
    rng = random.Random(seed)
    ids = iter(rng.sample(range(-(2**62), 2**62 - 1), 20_000))
    tables = defaultdict(list)
    for _ in range(70):
        _add_request(rng, ids, tables)
    tables["raw_prices"] = [
        {"record_id": next(ids), **record} for record in _generate_price_records(rng)
    ]
    tables["raw_filings"] = [
        {"record_id": next(ids), **_make_filing_record(rng)} for _ in range(500)
    ]
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    tables["raw_objects"] = [_make_file_version(rng, next(ids)) for _ in range(150)]
    tables["malformed_pages"] = []
    return tables


def _maybe_edge_case(rng, default, edge_cases, probability=0.15):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_bar(rng):
    close = float(rng.randint(8, 14))
    prices = {
        "open": close - 1,
        "high": close + rng.randint(-1, 9),
        "low": close - 2,
        "close": close,
    }
    prices = {
        name: _maybe_edge_case(rng, value, EDGE_CASE_NUMBERS[:6], 0.08)
        for name, value in prices.items()
    }
    return {
        **prices,
        "volume": _maybe_edge_case(rng, close * 100, EDGE_CASE_NUMBERS, 0.08),
    }


def _add_request(rng, ids, tables):
    request_id = next(ids)
    job = rng.choice(["prices", "prices", "filings", "filings", "other"])
    symbols = rng.choices(EDGE_CASE_SYMBOLS, k=rng.randint(0, 6))
    params = {
        "symbols": _maybe_edge_case(
            rng,
            symbols,
            [None, "ODD", ["ODD", 7], ["ODD", None], [["ODD"]], {"a": "ODD"}],
        ),
        "period": rng.choice([*PERIODS, 5, "", ["1d"]]),
        "filing_type": rng.choice([*FILING_TYPES, True]),
        "Symbols": ["WRONG"],
        "note": {"symbols": None, "period": 'say "1y"'},
    }
    sampled_params = {
        key: value for key, value in params.items() if rng.random() < 0.85
    }
    payload = _maybe_edge_case(
        rng, json.dumps(sampled_params, indent=rng.choice([None, 2])), MALFORMED_JSON
    )
    request = {
        "request_id": request_id,
        "job": job,
        "payload": payload,
        "received_at": FETCH_TIMES[0],
    }
    tables["ingest_requests"].append(request)
    for position, symbol in enumerate(symbols):
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            fetch = {
                "request_id": request_id,
                "symbol_pos": position,
                "symbol": _maybe_edge_case(rng, symbol, EDGE_CASE_SYMBOLS, 0.05),
                "fetch_error": _maybe_edge_case(rng, None, ["timed out", ""], 0.3),
                "fetched_at": rng.choice(FETCH_TIMES),
            }
            if job == "filings":
                tables["filing_pages"].append(
                    {**fetch, "page_id": next(ids), "html": _make_page(rng)}
                )
            else:
                _add_price_fetch(rng, {**fetch, "fetch_id": next(ids)}, tables)


def _add_price_fetch(rng, fetch, tables):
    tables["price_fetches"].append({**fetch, "period": rng.choice(PERIODS)})
    for step in rng.sample(range(24), rng.randint(0, 6)):
        bar_time = datetime(2024, 5, 28) + timedelta(
            days=step // 3, milliseconds=400 * (step % 3)
        )
        tables["provider_bars"].append(
            {**fetch, **_make_bar(rng), "bar_time": bar_time}
        )
    profile = {
        "longName": rng.choice(["Odd Inc", "Odd Inc", 'Ödd "Works"\n', "", None, 7]),
        "sector": rng.choice(["Oddities", "Oddities", "oddities", None, ["Oddities"]]),
        "industry": rng.choice(["Curios"] * 5 + ["", None]),
        "marketCap": rng.choice([1000, 2.5e9, 0, -5, 10**30, "12", "NaN", True, None]),
        "trailingPE": rng.choice([1, 2.5, 40, "n/a", {"raw": 3}]),
        "dividendYield": rng.choice([0.02, 0, None]),
        "longBusinessSummary": rng.choice(["It collects curios.", "", "?!", None, 3]),
        "parent": {"longName": "Wrong", "marketCap": 1},
        "SECTOR": "Wrong",
    }
    payload = json.dumps(
        {key: value for key, value in profile.items() if rng.random() < 0.9}
    )
    tables["profile_payloads"].append(
        {**fetch, "payload": _maybe_edge_case(rng, payload, MALFORMED_JSON)}
    )


def _make_page(rng):
    def make_row():
        link = _maybe_edge_case(
            rng, rng.choice(LINK_TEMPLATES), EDGE_CASE_LINK_TEMPLATES, 0.06
        )
        cells = [
            rng.choice(FORM_CELLS),
            link.format(rng.randint(0, 40)) + "Open</a>",
            "<!-- </td> -->",
            rng.choice(DATE_STRINGS[1:] + ["2024-08-02"] * 9),
        ]
        return (
            "<tr>"
            + "".join(
                f"<td>{cell}</td>"
                for cell in _maybe_edge_case(rng, cells, [cells[:3], cells * 2])
            )
            + "</tr>"
        )

    def make_filing_table():
        classes = _maybe_edge_case(rng, '"tableFile2"', TABLE_CLASSES, 0.4)
        return (
            f"<table class={classes}>"
            + "".join(make_row() for _ in range(rng.randint(0, 6)))
            + "</table>"
        )

    company = _maybe_edge_case(
        rng,
        '<span class="companyName"> ODD &amp;amp; <span>S&Ouml;NS</span> [1] [2]</span>',
        [
            "",
            '<span class="companyName"></span>',
            "<SPAN CLASS=companyName>A &#91;1]</SPAN>",
        ],
    )
    ignored_markup = (
        f"<!-- {make_filing_table()} --><script>'{make_filing_table()}'</script>"
    )
    page = f"{ignored_markup}<table><tr><td>{make_filing_table()}</td></tr></table>{company}{make_filing_table()}"
    return _maybe_edge_case(rng, page, [None, "", page.removesuffix("</table>")])


def _generate_price_records(rng):
    for symbol in EDGE_CASE_SYMBOLS[1:]:
        for _ in range(rng.choice([3, 150, 150])):
            yield {**_make_price_record(rng, days=60), "symbol": symbol}


def _make_price_record(rng, days):
    trading_day = date(2024, 4, 20) + timedelta(rng.randrange(days))
    fetch_date = trading_day + timedelta(rng.choice([-1, 0, 0, 1, 2]))
    hour = rng.choice([0, 9, 10, 14, 23])
    return {
        **_make_bar(rng),
        "date": _maybe_edge_case(rng, f"{trading_day} 00:00:00", DATE_STRINGS),
        "daily_return": _maybe_edge_case(rng, rng.uniform(-3, 3), EDGE_CASE_NUMBERS),
        "fetch_timestamp": _maybe_edge_case(
            rng, f"{fetch_date}T{hour:02}:00:00.500000", TIMESTAMP_STRINGS, 0.3
        ),
        "fetch_date": fetch_date,
        "hour": hour,
    }


def _make_filing_record(rng):
    symbol = rng.choice(EDGE_CASE_SYMBOLS[:3] + EDGE_CASE_SYMBOLS[6:])
    return {
        "symbol": symbol,
        "company_name": rng.choice(COMPANY_NAMES),
        "filing_type": rng.choice(FILING_TYPES),
        "filing_date": _maybe_edge_case(
            rng,
            str(date(2024, 4, 5) + timedelta(5 * rng.randrange(24))),
            DATE_STRINGS,
            0.3,
        ),
        "filing_url": _maybe_edge_case(
            rng,
            f"/{symbol}/{rng.randrange(20)}",
            [None, "", f"https://filings.example/doc/{rng.randrange(20)}"],
        ),
        "fetch_timestamp": rng.choice(TIMESTAMP_STRINGS),
        "fetch_date": date(2024, 4, 1) + timedelta(9 * rng.randrange(16)),
    }


def _make_file_version(rng, version_id):
    symbol = rng.choice(FILE_SYMBOLS)
    partition_date = _maybe_edge_case(
        rng, "2024-05-05", ["2024-07-29", "2024-02-30", "2024-5-5"], 0.3
    )
    if rng.random() < 0.6:
        hour = _maybe_edge_case(rng, "09", ["23", "24", "9"], 0.3)
        path = f"raw/market_data/symbol={symbol}/date={partition_date}/hour={hour}/data.json"
        make_record = partial(_make_price_record, rng, days=5)
    else:
        path = (
            f"raw/company_financials/symbol={symbol}/date={partition_date}/filings.json"
        )
        make_record = partial(_make_filing_record, rng)
    mixed_type_values = ["NaN", "12", 2024, True, [1], {"close": 1}]
    records = [
        {
            key: _maybe_edge_case(rng, value, mixed_type_values, 0.05)
            for key, value in make_record().items()
            if rng.random() < 0.95
        }
        for _ in range(rng.randint(1, 4))
    ]
    body = json.dumps(records, default=str, ensure_ascii=rng.random() < 0.5)
    return {
        "version_id": version_id,
        "path": _maybe_edge_case(
            rng,
            path,
            [f"temporary/{path}", f"{path}.bak", path.replace(symbol, "", 1)],
            0.1,
        ),
        "body": _maybe_edge_case(
            rng, body, [*MALFORMED_BODIES, body[:-1], body[: len(body) // 2]], 0.35
        ),
        "written_at": rng.choice(
            [datetime(2024, 7, 29), datetime(2024, 7, 30, 15), datetime(2024, 7, 31)]
        ),
    }
