"""Row-by-row Python reference implementations of steps that SQL cannot express, using standard library parsers."""

import json
import re
from dataclasses import dataclass, field
from datetime import date
from html.parser import HTMLParser

BASE_URL = "https://filings.example"


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def find_all(self, tag, css_class=None):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and css_class in (
                    None,
                    *(child.attributes.get("class") or "").split(),
                ):
                    matches.append(child)
                matches += child.find_all(tag, css_class)
        return matches

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("page", {})
        self.open = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        element = Element(tag, dict(attributes))
        self.open[-1].children.append(element)
        self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_pages(pages):
    """Deduplicate and parse pages, adding ``company``, data ``rows``, rejection ``reason`` and ``filings``."""
    return [
        _parse_page(page) for page in {page["page_id"]: page for page in pages}.values()
    ]


def _parse_page(page):
    if page["fetch_error"] is not None:
        return {
            **page,
            "company": None,
            "rows": [],
            "reason": "fetch_failed",
            "filings": [],
        }
    root = TreeBuilder(page["html"] or "").root
    spans = root.find_all("span", "companyName")
    company = spans[0].text().partition("[")[0].strip() if spans else None
    cells = [
        row.find_all("td")
        for table in root.find_all("table", "tableFile2")
        for row in table.find_all("tr")[1:]
    ]
    rows = [_parse_row(row) for row in cells if len(row) >= 4]
    rejection_checks = {
        "no_company": rows and company is None,
        "no_link": any(not row["links"] for row in rows),
        "no_href": any(row["url"] is None for row in rows),
    }
    reason = next((name for name, failed in rejection_checks.items() if failed), None)
    filings = (
        []
        if reason
        else [(company, row["texts"][0], row["texts"][3], row["url"]) for row in rows]
    )
    return {
        **page,
        "company": company,
        "rows": rows,
        "reason": reason,
        "filings": filings,
    }


def _parse_row(cells):
    links = cells[1].find_all("a")
    url = (
        BASE_URL + (links[0].attributes["href"] or "")
        if links and "href" in links[0].attributes
        else None
    )
    return {
        "texts": [cell.text().strip() for cell in cells],
        "links": links,
        "url": url,
    }


class TableParser(HTMLParser):
    """Parse filing table rows as a browser does, where a start tag implicitly closes the previous cell or row."""

    def __init__(self, html):
        super().__init__()
        self.tables, self.open = [], []
        self.feed(html)
        self.close()

    def data_rows(self):
        return [
            row
            for table in self.tables
            if table["wanted"]
            for row in table["rows"][1:]
            if len(row) >= 4
        ]

    def handle_starttag(self, tag, attributes):
        attributes = dict(attributes)
        if tag == "table":
            is_filing_table = "tableFile2" in (attributes.get("class") or "").split()
            self.open.append({"wanted": is_filing_table, "rows": [], "cell": None})
            self.tables.append(self.open[-1])
        elif self.open and tag in ("tr", "th"):
            self.open[-1]["cell"] = None
            self.open[-1]["rows"] += [[]] if tag == "tr" else []
        elif self.open and tag == "td":
            self.open[-1]["cell"] = {"text": "", "links": []}
            self.open[-1]["rows"][-1].append(self.open[-1]["cell"])
        elif tag == "a" and (cell := self._cell()):
            cell["links"].append(attributes.get("href"))

    def handle_endtag(self, tag):
        if self.open and tag == "table":
            self.open.pop()
        elif self.open and tag in ("td", "tr", "thead", "tbody", "tfoot"):
            self.open[-1]["cell"] = None

    def handle_data(self, data):
        if cell := self._cell():
            cell["text"] += data

    def _cell(self):
        return next(
            (table["cell"] for table in reversed(self.open) if table["wanted"]), None
        )


def parse_requested_symbols(payload):
    """Return the symbols in a request payload, or None if the payload is invalid."""
    try:
        symbols = json.loads(payload).get("symbols", ["AAPL", "MSFT", "GOOGL"])
    except (TypeError, ValueError, AttributeError):
        return None
    return (
        symbols
        if isinstance(symbols, list)
        and all(isinstance(symbol, str) for symbol in symbols)
        else None
    )


def get_work_items(requests, job):
    return {
        (request["request_id"], position, symbol)
        for request in requests
        if request["job"] == job
        for position, symbol in enumerate(
            parse_requested_symbols(request["payload"]) or []
        )
    }


def get_latest_calls(calls, id_column, key_func):
    return {
        key_func(call): call
        for call in sorted(
            calls, key=lambda call: (call["fetched_at"], call[id_column])
        )
    }


def is_valid_partition_value(symbol):
    return "/" not in symbol and 0 < len(symbol.encode()) <= 248


def get_landed_filings(pages):
    landed_pages = [
        page
        for page in pages
        if page["filings"] and is_valid_partition_value(page["symbol"])
    ]
    latest_pages = get_latest_calls(
        landed_pages, "page_id", lambda p: (p["symbol"], p["fetched_at"].date())
    )
    return [
        (*partition_key, position, *filing, page["fetched_at"])
        for partition_key, page in latest_pages.items()
        for position, filing in enumerate(page["filings"])
    ]


def parse_date(text):
    pattern = r"(?as)\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*"
    match = re.fullmatch(pattern, text or "")
    try:
        return date(*map(int, match.groups("1"))) if match else None
    except ValueError:
        return None
