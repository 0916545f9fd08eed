"""Tests for parsing individual pages. All pages, including the malformed variants, are synthetic."""

import re
import time

import pytest

from tests.builders import make_index_html, page
from tests.helpers import collect_dicts, table
from tickerlake.operators.pages import parse_pages

COMPANY_SPAN = '<span class="companyName"> ACME &amp; SONS [0000000001] </span>'
HEADER = "<tr><th>Form</th><th>Link</th><th>About</th><th>Filed</th></tr>"
TABLE = f"""<table class="tableFile2">{HEADER}
  <tr><td> 10-Q </td><td><a href="/1">Open</a> <a href="/x">Data</a></td><td>Q3<br>report</td><td>2024-01-03</td></tr>
  <tr><td>too</td><td>short</td></tr>
  <tr><td><b>10-Q/A</b></td><td><a href="/2">Open</a></td><td></td><td>
    2023-11-01&nbsp;</td><td>extra</td></tr>
</table>"""
PAGE = f'{COMPANY_SPAN}<table class="other"><tr><td>ignored</td></tr></table>{TABLE}'
INNER_TABLE_TEMPLATE = (
    "<table><tr></tr><tr><td>a</td><td>b</td><td>c</td><td>{}</td></tr></table>"
)

FIRST_FILING = ("ACME & SONS", "10-Q", "2024-01-03", "host/1")
SECOND_FILING = ("ACME & SONS", "10-Q/A", "2023-11-01", "host/2")
BOTH_FILINGS = [FIRST_FILING, SECOND_FILING]


def wrap_in_nested_tables(content, depth):
    return "<table><tr><td>" * depth + content + "</td></tr></table>" * depth


CASES = {
    "plain": (PAGE, BOTH_FILINGS, None),
    "no link": (PAGE.replace('<a href="/2">', ""), [], "no_link"),
    "no href": (PAGE.replace('href="/2"', 'name="2"'), [], "no_href"),
    "no company": (PAGE.replace(COMPANY_SPAN, ""), [], "no_company"),
    "no header": (PAGE.replace(HEADER, ""), [SECOND_FILING], None),
    "two tables": (PAGE + TABLE, BOTH_FILINGS * 2, None),
    "nothing to lose": ("<p>No match</p>", [], None),
    "no html": (None, [], None),
    "no bracket": (
        PAGE.replace("[", ""),
        [("ACME & SONS 0000000001]", *row[1:]) for row in BOTH_FILINGS],
        None,
    ),
    "inside a layout": (
        "<table><tr><td>" * 20 + PAGE + "</td></tr></table>" * 20,
        BOTH_FILINGS,
        None,
    ),
    "rows after the table": (PAGE + INNER_TABLE_TEMPLATE, BOTH_FILINGS, None),
    "cut off": (PAGE[: PAGE.index("</td><td>extra") + 3], BOTH_FILINGS, None),
    "unclosed cells and rows": (re.sub("</t[dhr]>", "", PAGE), BOTH_FILINGS, None),
    "unclosed first table": (
        COMPANY_SPAN + TABLE.replace("</table>", "") + TABLE,
        BOTH_FILINGS * 2,
        None,
    ),
    "misnested tags": (
        PAGE.replace("<b>10-Q/A</b></td>", "<b><i>10-Q/A</b></td></i>"),
        BOTH_FILINGS,
        None,
    ),
    "tables inside a cell": (
        PAGE.replace(
            "Q3",
            INNER_TABLE_TEMPLATE.format(
                INNER_TABLE_TEMPLATE.format(INNER_TABLE_TEMPLATE)
            ),
        ),
        BOTH_FILINGS,
        None,
    ),
    **{
        f"tables {depth} deep": (
            PAGE.replace("2024-01-03", wrap_in_nested_tables("2024-01-03", depth)),
            BOTH_FILINGS,
            None,
        )
        for depth in (7, 50, 500)
    },
    **{
        f"spans {depth} deep": (
            PAGE.replace("ACME", f"{'<span>' * depth}ACME{'</span>' * depth}"),
            BOTH_FILINGS,
            None,
        )
        for depth in (7, 50, 500)
    },
    "a filing table in a cell of another": (
        PAGE.replace("Q3", wrap_in_nested_tables(TABLE, 2)),
        BOTH_FILINGS * 2,
        None,
    ),
    "stray end tags": (
        "</table></span>" * 3 + PAGE.replace("2024-01", "2024</th>-01") + "</table>",
        BOTH_FILINGS,
        None,
    ),
    "tags in an attribute": (
        PAGE.replace("<br>", '<br title="</td></tr></table>">'),
        BOTH_FILINGS,
        None,
    ),
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [
        page(page_id, name, "2024-01-06", html)
        for page_id, (name, (html, *_)) in enumerate(CASES.items())
    ]
    return {
        row["symbol"]: row
        for row in collect_dicts(
            parse_pages(table(spark, "filing_pages", rows), "host")
        )
    }


@pytest.mark.parametrize("name", CASES)
def test_parses_page(parsed, name):
    _, expected_filings, expected_reason = CASES[name]
    assert [
        tuple(filing.values()) for filing in parsed[name]["filings"]
    ] == expected_filings
    assert parsed[name]["reason"] == expected_reason


def test_failed_fetch_is_rejected_regardless_of_body(spark):
    [result] = collect_dicts(
        parse_pages(
            table(
                spark,
                "filing_pages",
                [page(1, "A", "2024-01-06", PAGE, fetch_error="")],
            )
        )
    )
    assert (result["reason"], result["data_rows"], result["filings"]) == (
        "fetch_failed",
        None,
        [],
    )


def test_large_page_is_parsed_without_truncation(spark):
    links = [f"/{i}" for i in range(30_000)]
    html = "<span></span>" * 50_000 + make_index_html(*links).replace(
        "10-Q", "10" + " " * 100_000 + "Q", 1
    )
    [result] = collect_dicts(
        parse_pages(
            table(spark, "filing_pages", [page(1, "A", "2024-01-06", html)]), ""
        )
    )
    assert [filing["filing_url"] for filing in result["filings"]] == links


def test_parse_time_scales_linearly_with_unclosed_tables(spark):
    def measure_parse_seconds(num_tables):
        html = COMPANY_SPAN + TABLE.replace("</table>", "") * num_tables
        start_time = time.perf_counter()
        [result] = collect_dicts(
            parse_pages(
                table(spark, "filing_pages", [page(1, "A", "2024-01-06", html)])
            )
        )
        assert result["data_rows"] == 2 * num_tables
        return time.perf_counter() - start_time

    assert measure_parse_seconds(8_000) < 24 * measure_parse_seconds(1_000)
