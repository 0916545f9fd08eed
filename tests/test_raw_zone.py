"""Tests for writing and reading raw zone files. The corrupt file is synthetic."""

import json

import pytest

from tests.builders import (
    make_provider_bars,
    make_file_version,
    make_index_html,
    page,
    request,
)
from tests.helpers import (
    NAN,
    assert_rows,
    parse_datetime,
    snapshot_data_files,
    day,
    table,
    write_table,
)
from tickerlake.functions.slots import FILINGS, PRICES
from tickerlake.jobs import ingest, raw_zone
from tickerlake.jobs.refresh import Traffic
from tickerlake.operators.raw_files import typed_prices
from tickerlake.plans.ingest import landing_keys
from tickerlake.sources.raw_zone import read_slots
from tickerlake.sources.trees import FileTree

SLOT_PATH_TEMPLATE = "raw/market_data/symbol={}/date=2024-01-06/hour={}/data.json"


def land_bars(spark, root, bars):
    requests = table(
        spark,
        "ingest_requests",
        [request(1, "prices", symbols=["^IDX", "EUR=X", "007"])],
    )
    return ingest.land_prices(requests, table(spark, "provider_bars", bars), str(root))


def put(root, path, text):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text(text)


def test_latest_fetch_per_hour_lands_as_one_file_under_unescaped_symbol(
    spark, tmp_path
):
    root = tmp_path / "a zone 100%"
    bars = [
        *make_provider_bars(3, "^IDX", "2024-01-06 09:05", [1.0, 2.0, 3.0]),
        *make_provider_bars(2, "^IDX", "2024-01-06 09:40", [4.0, NAN]),
        *make_provider_bars(1, "EUR=X", "2024-01-06 10:05", [6.0]),
        *make_provider_bars(4, "UNASKED", "2024-01-06 10:05", [7.0]),
    ]
    assert land_bars(spark, root, bars) == 2
    assert set(snapshot_data_files(root)) == {
        SLOT_PATH_TEMPLATE.format("^IDX", "09"),
        SLOT_PATH_TEMPLATE.format("EUR=X", "10"),
    }
    text = (root / SLOT_PATH_TEMPLATE.format("^IDX", "09")).read_text()
    first, second = json.loads(text, parse_constant=lambda name: f"bare {name}")
    assert first == {
        "symbol": "^IDX",
        "date": "2024-01-01 00:00:00",
        "open": None,
        "high": None,
        "low": None,
        "close": 4.0,
        "volume": 1200.0,
        "daily_return": None,
        "fetch_timestamp": "2024-01-06T09:40:00.000000",
    }
    assert second["close"] == second["daily_return"] == "bare NaN"
    assert raw_zone.landed_prices(spark, str(root)).count() == 3


def test_landing_overwrites_only_affected_slots(spark, tmp_path):
    hour_09_bars = make_provider_bars(1, "007", "2024-01-06 09:05", [1.0, 2.0])
    land_bars(
        spark,
        tmp_path,
        hour_09_bars + make_provider_bars(2, "007", "2024-01-06 10:05", [3.0]),
    )
    files_before = snapshot_data_files(tmp_path)
    assert land_bars(spark, tmp_path, []) == 0
    land_bars(spark, tmp_path, make_provider_bars(3, "007", "2024-01-06 09:40", [9.0]))
    assert [
        path
        for path, fingerprint in snapshot_data_files(tmp_path).items()
        if files_before[path] != fingerprint
    ] == [SLOT_PATH_TEMPLATE.format("007", "09")]
    landed_df = raw_zone.landed_prices(spark, str(tmp_path))
    assert_rows(
        landed_df.select("symbol", "hour", "close"), [("007", 9, 9.0), ("007", 10, 3.0)]
    )


def test_read_keeps_fetch_and_bar_dates_and_tolerates_misplaced_and_corrupt_files(
    spark, tmp_path
):
    record = {
        "symbol": "other",
        "date": "2024-01-05 00:00:00",
        "close": 100,
        "volume": 1200.0,
        "open": "n/a",
        "new": 1,
    }
    put(tmp_path, SLOT_PATH_TEMPLATE.format("007", "09"), json.dumps([record]))
    put(
        tmp_path,
        SLOT_PATH_TEMPLATE.format("007", "10"),
        json.dumps([record, record])[:-9],
    )
    put(tmp_path, SLOT_PATH_TEMPLATE.format("007", "11"), "[]")
    for invalid_path in (
        "raw/market_data/data.json",
        "raw/market_data/old/data.json",
        SLOT_PATH_TEMPLATE.format("007", "24"),
    ):
        put(tmp_path, invalid_path, json.dumps([record]))
    records = typed_prices(raw_zone.read_records(spark, str(tmp_path), PRICES))
    assert_rows(
        records.select(
            "symbol",
            "fetch_date",
            "hour",
            "bar_time",
            "open",
            "close",
            "volume",
            "damaged",
        ),
        [
            (
                "007",
                day("2024-01-06"),
                9,
                parse_datetime("2024-01-05"),
                None,
                100.0,
                1200,
                False,
            ),
            ("007", day("2024-01-06"), 10, None, None, None, None, True),
        ],
    )
    assert raw_zone.read_records(spark, str(tmp_path), FILINGS).count() == 0


def test_only_slots_matching_filters_are_listed_and_opened(
    spark, tmp_path, monkeypatch
):
    put(tmp_path, SLOT_PATH_TEMPLATE.format("AAA", "09"), "[{}]")
    put(tmp_path, SLOT_PATH_TEMPLATE.format("BBB", "09").replace("01-06", "01-07"), "")
    original_read = FileTree.read

    def read_or_fail_if_empty(tree, path, reader, result_type):
        return original_read(
            tree, path, lambda source: reader(source) or 1 / 0, result_type
        )

    monkeypatch.setattr(FileTree, "read", read_or_fail_if_empty)
    slots = read_slots(spark, str(tmp_path), PRICES)
    assert slots.inputFiles() == []
    assert_rows(slots.select("symbol"), [("AAA",), ("BBB",)])
    assert_rows(slots.filter("symbol = 'AAA'").select("body"), [("[{}]",)])
    for filters in (
        {"symbols": ["AAA"]},
        {"fetched": (day("2024-01-01"), day("2024-01-06"))},
    ):
        assert_rows(
            raw_zone.read_records(spark, str(tmp_path), PRICES, **filters).select(
                "symbol"
            ),
            [("AAA",)],
        )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        slots.collect()


def test_invalid_symbols_are_reported_and_valid_symbols_land_at_planned_paths(
    spark, tmp_path
):
    valid = ["AAA", "株" * 28, "BRK:B", "50%41", "ZZZ"]
    invalid = ["", "A/B", "株" * 83]
    tables = {
        "ingest_requests": [
            request(1, "prices", symbols=valid + invalid),
            request(2, "filings", symbols=valid + invalid),
        ],
        "provider_bars": [
            bar
            for n, s in enumerate(valid + invalid)
            for bar in make_provider_bars(n, s, "2024-01-06", [1.0])
        ],
        "filing_pages": [
            page(n, s, "2024-01-06", make_index_html("/1"), 2)
            for n, s in enumerate(valid + invalid)
        ],
        "profile_payloads": [],
    }
    for name, rows in (tables | {"price_fetches": tables["provider_bars"]}).items():
        write_table(tmp_path, name, rows)
    requests, fetches, bars, payloads, pages = Traffic.read(spark, str(tmp_path))
    root = str(tmp_path / "zone")
    for report in (
        ingest.ingest_prices(
            requests, fetches, bars, payloads, root, str(tmp_path / "prices")
        ),
        ingest.ingest_filings(requests, pages, root, str(tmp_path / "filings")),
    ):
        errors = report.results.filter("status = 'error'").select("symbol", "detail")
        assert_rows(errors, [(symbol, "bad_symbol") for symbol in invalid])
    assert_rows(
        raw_zone.landed_prices(spark, root).select("symbol"),
        [(symbol,) for symbol in valid],
    )
    assert_rows(
        landing_keys(spark, str(tmp_path)).select("path").dropna(),
        [(path,) for path in snapshot_data_files(root)],
    )


def test_restore_files_supports_point_in_time_restore(spark, tmp_path):
    path = SLOT_PATH_TEMPLATE.format("AAA", "09")
    version_rows = [
        make_file_version(path, "old", "2024-01-06 09:00"),
        make_file_version(path, "new", "2024-01-06 09:30"),
    ]
    versions = table(spark, "raw_objects", version_rows)
    raw_zone.restore_files(
        versions, str(tmp_path), before=parse_datetime("2024-01-06 09:30")
    )
    assert (tmp_path / path).read_text() == "old"
    raw_zone.restore_files(versions, str(tmp_path))
    assert (tmp_path / path).read_text() == "new"


def test_price_ingest_reports_failures_and_continues(spark, tmp_path):
    common_fields = {"request_id": 1, "fetched_at": parse_datetime("2024-01-06")}
    requests = [
        request(1, "prices"),
        request(2, "prices", symbols=None),
        request(3, "filings"),
    ]
    fetches = [
        {**common_fields, "fetch_id": 1, "symbol_pos": 0, "symbol": "AAPL"},
        {
            **common_fields,
            "fetch_id": 2,
            "symbol_pos": 1,
            "symbol": "MSFT",
            "fetch_error": "timed out",
        },
    ]
    ingest.ingest_prices(
        table(spark, "ingest_requests", requests),
        table(spark, "price_fetches", fetches),
        table(
            spark,
            "provider_bars",
            make_provider_bars(1, "AAPL", "2024-01-06", [1.0, 2.0]),
        ),
        table(
            spark,
            "profile_payloads",
            [{**fetch, "payload": '{"longName": "Acme"}'} for fetch in fetches],
        ),
        str(tmp_path),
        str(tmp_path / "reports"),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "reports/results")).select(
            "symbol", "status", "records", "detail", "name"
        ),
        [
            ("AAPL", "success", 2, None, "Acme"),
            ("MSFT", "success", 0, "timed out", None),
            ("GOOGL", "success", 0, None, None),
        ],
    )
    fetched_at = common_fields["fetched_at"]
    results = spark.read.parquet(str(tmp_path / "reports/results"))
    assert_rows(
        results.select("fetched_at", "profile_fetched_at", "profile_error"),
        [
            (fetched_at, fetched_at, None),
            (fetched_at, fetched_at, "timed out"),
            (None, None, None),
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "reports/statuses")).drop("job", "error"),
        [(1, 200, "Processed 3 symbols", 2), (2, 500, None, None)],
    )


def test_filing_ingest_records_page_rejection_reason(spark, tmp_path):
    pages = [
        page(1, "AAA", "2024-01-06 09:00", make_index_html("/2", "/1")),
        page(
            2, "AAA", "2024-01-06 10:00", make_index_html("/3").replace("href", "name")
        ),
    ]
    requests_df = table(
        spark, "ingest_requests", [request(1, "filings", symbols=["AAA"])]
    )
    pages_df = table(spark, "filing_pages", pages)
    report = ingest.ingest_filings(
        requests_df, pages_df, str(tmp_path), str(tmp_path / "reports"), "host"
    )
    body = json.loads(
        (
            tmp_path / "raw/company_financials/symbol=AAA/date=2024-01-06/filings.json"
        ).read_text()
    )
    assert [record["filing_url"] for record in body] == ["host/2", "host/1"]
    assert list(body[0]) == list(FILINGS.record)
    assert_rows(
        spark.read.parquet(str(tmp_path / "reports/rejected_pages")),
        [(2, "AAA", "no_href", 1)],
    )
    assert_rows(report.results.select("records", "detail"), [(0, "no_href")])


def test_every_distinct_bar_is_accepted_or_quarantined(spark, tmp_path):
    closes = [2.0, 4.0, 0.0, NAN]
    bars = [
        {**bar, "open": 2.0, "high": 3.0, "low": 1.0}
        for bar in make_provider_bars(1, "AAA", "2024-01-06", closes)
    ]
    accepted, quarantined = ingest.screen_bars(
        table(spark, "provider_bars", bars * 2), str(tmp_path / "bars")
    )
    assert_rows(accepted, table(spark, "provider_bars", bars[:1]))
    assert_rows(
        quarantined.select("close", "reason"),
        [(4.0, "outside_range"), (0.0, "price_not_positive"), (NAN, "missing_value")],
    )
