"""Compare the HTML queries with a row-by-row reference implementation using the standard library parser."""

import re
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.helpers import assert_rows, load, run_sql
from tickerlake.plans import filings_sql, ingest, ingest_sql, pages, streams, warehouse


@pytest.fixture(scope="module")
def read(data_dir):
    return brute_force.parse_pages(load(data_dir, "filing_pages"))


@pytest.fixture(scope="module")
def items(data_dir):
    return brute_force.get_work_items(load(data_dir, "ingest_requests"), "filings")


@pytest.fixture(scope="module")
def landed(read, items):
    requested_keys = {(request_id, symbol) for request_id, _, symbol in items}
    return brute_force.get_landed_filings(
        [
            page
            for page in read
            if (page["request_id"], page["symbol"]) in requested_keys
        ]
    )


@pytest.fixture(scope="module")
def results(read, items):
    latest_pages = brute_force.get_latest_calls(
        read, "page_id", lambda page: (page["request_id"], page["symbol_pos"])
    )
    rows = []
    for item in items:
        page = latest_pages.get(item[:2], {"filings": [], "reason": None})
        detail = (
            page["fetch_error"] if page["reason"] == "fetch_failed" else page["reason"]
        )
        rows.append((*item, "success", len(page["filings"]), detail, page["filings"]))
    return rows


def enumerate_page_rows(read):
    return [
        (page["page_id"], position, row)
        for page in read
        for position, row in enumerate(page["rows"])
    ]


def test_extracts_company_names(spark, data_dir, read):
    expected = [
        (page["page_id"], page["symbol"], page["company"])
        for page in read
        if page["fetch_error"] is None
    ]
    assert_rows(pages.extract_company_name(spark, data_dir), expected)


def test_filters_filing_rows(spark, data_dir, read):
    expected = [
        (page_id, position, row["texts"])
        for page_id, position, row in enumerate_page_rows(read)
    ]
    assert_rows(pages.filter_filing_rows(spark, data_dir), expected)


def test_extracts_filing_fields(spark, data_dir, read):
    expected = [
        (*row_key, row["texts"][0], row["texts"][3])
        for *row_key, row in enumerate_page_rows(read)
    ]
    assert_rows(pages.extract_filing_fields(spark, data_dir), expected)


def test_builds_filing_urls(spark, data_dir, read):
    assert_rows(
        pages.build_filing_url(spark, data_dir),
        [(*row_key, row["url"]) for *row_key, row in enumerate_page_rows(read)],
    )


def test_extracts_filings(spark, data_dir, read):
    expected = [
        (page["page_id"], position, page["symbol"], *filing)
        for page in read
        for position, filing in enumerate(page["filings"])
    ]
    assert_rows(pages.extract_filings(spark, data_dir), expected)


def test_rejects_invalid_pages(spark, data_dir, read):
    expected = [
        (p["page_id"], p["symbol"], p["reason"], len(p["rows"]) or None)
        for p in read
        if p["reason"]
    ]
    assert {row[2] for row in expected} == {
        "fetch_failed",
        "no_company",
        "no_link",
        "no_href",
    }
    assert_rows(pages.reject_bad_pages(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [pages.sink_filings_json, streams.stream_filing_ingest]
)
def test_ingests_all_pages(spark, data_dir, read, query):
    assert_rows(query(spark, data_dir), brute_force.get_landed_filings(read))


def test_ingests_requested_pages(spark, data_dir, landed):
    assert_rows(pages.filing_ingest_job(spark, data_dir), landed)


def test_results_per_symbol(spark, data_dir, results):
    assert_rows(pages.filing_ingest_report(spark, data_dir), results)


def test_statuses_per_request(spark, data_dir, results):
    record_counts = Counter()
    for request_id, _, _, _, count, *_ in results:
        record_counts[request_id] += count
    for row in run_sql(data_dir, ingest_sql.PRICE_INGEST_REPORT).to_pylist():
        record_counts[row["request_id"]] += row["records"]
    expected = set()
    for request in load(data_dir, "ingest_requests"):
        request_id = request["request_id"]
        symbols = brute_force.parse_requested_symbols(request["payload"])
        if symbols is None:
            expected.add((request_id, request["job"], 500, None, None, True))
        else:
            message = f"Processed {len(symbols)} symbols"
            expected.add(
                (
                    request_id,
                    request["job"],
                    200,
                    message,
                    record_counts[request_id],
                    None,
                )
            )
    summary = ingest.ingest_run_summary(spark, data_dir)
    assert_rows(summary.withColumn("error", summary.error != ""), expected)


def test_filing_index_upsert(spark, data_dir, read):
    index = {
        (row["symbol"], row["filing_url"]): (*list(row.values())[2:7], "kept")
        for row in run_sql(data_dir, filings_sql.DISTINCT_FILINGS).to_pylist()
    }
    for page in sorted(read, key=lambda page: (page["fetched_at"], page["page_id"])):
        fetch_date = page["fetched_at"].date()
        for company, form, filing_date, url in page["filings"]:
            *attributes, first_seen, last_seen, action = index.get(
                (page["symbol"], url), (fetch_date, fetch_date, "inserted")
            )
            if fetch_date >= last_seen:
                attributes = (company, form, brute_force.parse_date(filing_date))
            action = "matched" if action == "kept" else action
            index[page["symbol"], url] = (
                *attributes,
                min(first_seen, fetch_date),
                max(last_seen, fetch_date),
                action,
            )
    assert_rows(
        warehouse.filing_index_upsert(spark, data_dir),
        [(*key, *row) for key, row in index.items()],
    )


def test_end_to_end_refresh(spark, data_dir, landed):
    filing_counts = Counter(
        (symbol, brute_force.parse_date(filing_date))
        for symbol, *_, filing_date, _, _ in landed
    )
    prices = run_sql(data_dir, ingest_sql.PRICE_INGEST_JOB).to_pylist()
    groups = defaultdict(list)
    for price in prices:
        match_count = filing_counts[price["symbol"], price["fetch_date"]]
        source = (
            "yahoo"
            if price["close"] is not None
            else "edgar" if match_count else "unknown"
        )
        groups[price["symbol"], source] += [
            (price["fetch_date"], match_count > 0)
        ] * max(match_count, 1)
    for symbol, filing_date in set(filing_counts) - {
        (price["symbol"], price["fetch_date"]) for price in prices
    }:
        groups[None, "edgar"] += [(filing_date, True)] * filing_counts[
            symbol, filing_date
        ]
    expected = []
    for key, rows in groups.items():
        days = [day for day, _ in rows if day]
        rows_with_filing = sum(has_filing for _, has_filing in rows)
        expected.append(
            (
                *key,
                len(rows),
                rows_with_filing,
                min(days, default=None),
                max(days, default=None),
            )
        )
    assert_rows(warehouse.end_to_end_refresh(spark, data_dir), expected)


def test_failure_log(spark, data_dir, read):
    requests = load(data_dir, "ingest_requests")
    requested_keys = {
        (job, request_id, symbol)
        for job in ("prices", "filings")
        for request_id, _, symbol in brute_force.get_work_items(requests, job)
    }
    fetch_ids_with_bars = {bar["fetch_id"] for bar in load(data_dir, "provider_bars")}
    failed_fetch_ids = {
        row["fetch_id"]
        for row in run_sql(data_dir, ingest_sql.COMPANY_PROFILES).to_pylist()
        if row["failed"]
    }
    failed_profiles = {
        row["fetch_id"]: row
        for row in load(data_dir, "profile_payloads")
        if row["fetch_id"] in failed_fetch_ids
    }
    expected = {
        (
            "request",
            row["request_id"],
            row["request_id"],
            None,
            "unusable",
            None,
            row["received_at"],
        )
        for row in requests
        if brute_force.parse_requested_symbols(row["payload"]) is None
    }
    price_calls = [
        ("prices", row["fetch_id"], row, row["fetch_id"] in fetch_ids_with_bars)
        for row in load(data_dir, "price_fetches")
    ]
    for stage, call_id, call, has_data in price_calls + [
        ("filings", page["page_id"], page, page["filings"]) for page in read
    ]:
        request_key = call["request_id"], call["symbol"]
        if (stage, *request_key) not in requested_keys:
            continue
        reasons = [
            call["fetch_error"] is not None and "fetch_failed",
            not brute_force.is_valid_partition_value(call["symbol"]) and "bad_symbol",
            call.get("reason"),
            not has_data and "no_data",
        ]
        if any(reasons):
            expected.add(
                (
                    stage,
                    call_id,
                    *request_key,
                    next(filter(None, reasons)),
                    call["fetch_error"],
                    call["fetched_at"],
                )
            )
        if stage == "prices" and (profile := failed_profiles.get(call_id)):
            expected.add(
                (
                    "profile",
                    call_id,
                    *request_key,
                    "profile_failed",
                    profile["fetch_error"],
                    profile["fetched_at"],
                )
            )
    assert {"unusable", "bad_symbol", "no_data", "no_link", "profile_failed"} <= {
        row[4] for row in expected
    }
    assert_rows(warehouse.refresh_failure_log(spark, data_dir), expected)


def test_malformed_page_parsing_matches_browser_behavior(spark, large_data_dir):
    expected = set()
    for page in load(large_data_dir, "malformed_pages"):
        html = (
            re.sub(r"<[^>]*\Z", "", page["html"] or "")
            if page["fetch_error"] is None
            else ""
        )
        rows = brute_force.TableParser(html).data_rows()
        company_match = re.search(
            r"companyName[\s'\">]", re.sub("(?s)<!--.*?-->", "", html)
        )
        if company_match and all(
            row[1]["links"] and row[1]["links"][0] is not None for row in rows
        ):
            cells = [
                (row[0]["text"].strip(), row[3]["text"].strip(), row[1]["links"][0])
                for row in rows
            ]
            expected |= {
                (page["page_id"], n, *row[:2], brute_force.BASE_URL + row[2])
                for n, row in enumerate(cells)
            }
    assert_rows(
        pages.extract_malformed_filings(spark, large_data_dir).drop(
            "symbol", "company_name"
        ),
        expected,
    )
