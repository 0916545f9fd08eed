"""Tests for late, split and duplicate input. Each job stops after every delivery and resumes from its checkpoint."""

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import (
    make_provider_bars,
    make_file_version,
    make_index_html,
    page,
    make_raw_filing,
    make_raw_price,
)
from tests.helpers import (
    NAN,
    assert_rows,
    parse_datetime,
    snapshot_data_files,
    day,
    table,
)
from tickerlake.functions.slots import PRICES
from tickerlake.jobs.raw_zone import landed_filings, landed_prices
from tickerlake.streaming import dedupe, feeds, inbox, ingest, monitoring, raw_files


class StreamHarness:
    def __init__(self, spark, base_dir, job, tables):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.tables = tables
        self.output = str(base_dir / "output")

    def run(self, **deliveries):
        """Write each named table's rows to the inbox and process all available data."""
        for name, rows in deliveries.items():
            inbox.write_to_inbox(
                table(self.spark, name, rows).coalesce(1),
                str(self.folder / "inbox"),
                name,
            )
        streams = [
            inbox.read_inbox_stream(self.spark, str(self.folder / "inbox"), name)
            for name in self.tables
        ]
        inbox.process_available(
            self.job(*streams, self.output), str(self.folder / "checkpoint")
        )

    def forget_last_commit(self):
        """Delete the latest commit so the next run replays its batch, simulating a crash between write and commit."""
        last_commit = max((self.folder / "checkpoint/commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def stored(self, *columns):
        return self.spark.read.parquet(self.output).select(*columns)


@pytest.fixture
def start(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    return lambda job, *tables: StreamHarness(spark, tmp_path, job, tables)


def make_fetch(fetch_id, fetched_at, error="failed"):
    return {
        "fetch_id": fetch_id,
        "symbol": "A",
        "fetched_at": parse_datetime(f"2024-01-06 {fetched_at}"),
        "fetch_error": error,
    }


def test_price_stream_merges_split_fetch_and_ignores_stale_fetch(spark, start):
    harness = start(ingest.land_price_stream, "provider_bars")
    latest_bars = make_provider_bars(2, "A", "2024-01-06 09:40", [10.0, 20.0, 30.0])
    harness.run(
        provider_bars=latest_bars[::2]
        + make_provider_bars(5, "B", "2024-01-06 09:00", [1.0])
    )
    prices_dir = f"{harness.output}/{PRICES.folder}"
    files_before = snapshot_data_files(prices_dir)
    harness.run(provider_bars=latest_bars[:2])
    harness.forget_last_commit()
    harness.run(provider_bars=make_provider_bars(1, "A", "2024-01-06 09:40", [7.0] * 5))
    assert_rows(
        landed_prices(spark, harness.output).select("symbol", "close", "daily_return"),
        [("A", 10.0, None), ("A", 20.0, 100.0), ("A", 30.0, 50.0), ("B", 1.0, None)],
    )
    assert [
        "symbol=B" in path
        for path, _ in files_before.items() & snapshot_data_files(prices_dir).items()
    ] == [True]
    assert_rows(
        spark.read.parquet(f"{harness.output}/journal/prices").select("fetch_id"),
        [(2,), (2,), (2,), (5,)],
    )


def test_micro_batch_is_read_once(spark, tmp_path):
    inbox.write_to_inbox(
        table(
            spark, "provider_bars", make_provider_bars(1, "A", "2024-01-06", [1.0] * 3)
        ),
        tmp_path,
        "provider_bars",
    )
    writer = ingest.land_price_stream(
        inbox.read_inbox_stream(spark, tmp_path, "provider_bars"), str(tmp_path)
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 3


@pytest.mark.parametrize("zone", ["prices", "filings"])
def test_invalid_symbol_does_not_block_stream(spark, start, zone):
    symbols = list(enumerate(["", "A/B", "X" * 249, "FINE"]))
    if zone == "prices":
        harness = start(ingest.land_price_stream, "provider_bars")
        read_landed = landed_prices
        harness.run(
            provider_bars=[
                bar
                for n, symbol in symbols
                for bar in make_provider_bars(n, symbol, "2024-01-06", [1.0])
            ]
        )
    else:
        harness = start(ingest.land_filing_stream, "filing_pages")
        read_landed = landed_filings
        harness.run(
            filing_pages=[
                page(n, symbol, "2024-01-06", make_index_html("/1"))
                for n, symbol in symbols
            ]
        )
    assert_rows(read_landed(spark, harness.output).select("symbol"), [("FINE",)])
    assert_rows(
        spark.read.parquet(f"{harness.output}/bad_symbols/{zone}").drop(
            "fetched_at", "batch"
        ),
        symbols[:3],
    )


def test_filing_stream_ignores_stale_page_and_rejects_malformed_page(spark, start):
    harness = start(ingest.land_filing_stream, "filing_pages")
    harness.run(
        filing_pages=[page(2, "A", "2024-01-06 10:00", make_index_html("/new"))]
    )
    harness.run(
        filing_pages=[
            page(
                3,
                "A",
                "2024-01-06 11:00",
                make_index_html("/bad").replace("href", "id"),
            )
        ]
    )
    harness.forget_last_commit()
    harness.run(
        filing_pages=[
            page(9, "A", "2024-01-06 09:00", make_index_html("/old", "/older"))
        ]
    )
    assert_rows(
        landed_filings(spark, harness.output).select("filing_url"),
        [("https://filings.example/new",)],
    )
    assert_rows(
        spark.read.parquet(f"{harness.output}/rejected_pages").select(
            "page_id", "reason"
        ),
        [(3, "no_href")],
    )


def test_emptied_file_stays_empty_when_older_version_arrives(spark, start):
    harness = start(raw_files.mirror_raw_files, "raw_objects")
    path_a, path_b = (
        f"raw/market_data/symbol={symbol}/date=2024-01-06/hour=09/data.json"
        for symbol in "AB"
    )
    initial_versions = [
        make_file_version(path, [{"volume": 1.0}] * 3, "2024-01-06 09:10")
        for path in (path_a, path_b)
    ]
    latest_versions = [
        make_file_version(path_a, "", "2024-01-06 09:30"),
        make_file_version(path_b, [{"volume": 2.0}], "2024-01-06 09:30"),
    ]
    harness.run(raw_objects=initial_versions)
    harness.run(raw_objects=latest_versions)
    harness.forget_last_commit()
    harness.run(
        raw_objects=[make_file_version(path_a, [{"volume": 3.0}], "2024-01-06 09:20")]
    )
    assert_rows(
        raw_files.read_records(spark, harness.output, PRICES).select(
            "symbol", "volume"
        ),
        [("B", 2)],
    )
    assert_rows(
        raw_files.read_inventory(spark, harness.output).select("path", "records"),
        [(path_a, 0), (path_b, 1)],
    )


def test_deduplicates_within_partitions_before_shuffle(spark):
    close = when(col("id") % 2 == 0, NAN).alias("close")
    duplicates_df = spark.range(0, 20_000, 1, 4).select(close, lit("A").alias("symbol"))
    assert_rows(
        dedupe.deduplicate_locally(duplicates_df), [(NAN, "A"), (None, "A")] * 4
    )


def test_new_filing_is_emitted_once(start):
    harness = start(feeds.announce_new_filings, "raw_filings")
    harness.run(
        raw_filings=[make_raw_filing("A", "2024-01-03"), make_raw_filing("A", "n/a")]
    )
    harness.forget_last_commit()
    harness.run(
        raw_filings=[
            make_raw_filing("A", "2024-1-3", fetch_date="2025-01-01"),
            make_raw_filing("A", "2024-01-04"),
        ]
    )
    assert_rows(
        harness.stored("filing_date"), [(day("2024-01-03"),), (day("2024-01-04"),)]
    )


def test_join_match_is_appended_once_regardless_of_arrival_order(start):
    harness = start(feeds.match_filing_day_prices, "raw_prices", "raw_filings")
    prices = [make_raw_price("A", "2020-01-03"), make_raw_price("B", "2024-01-03")]
    harness.run(
        raw_prices=prices[:1], raw_filings=[make_raw_filing("B", "2024-01-03", "/b")]
    )
    harness.run(
        raw_prices=prices, raw_filings=[make_raw_filing("A", "2020-01-03", "/a")]
    )
    harness.forget_last_commit()
    harness.run(raw_prices=prices, raw_filings=[make_raw_filing("A", "2020-1-3", "/a")])
    assert_rows(harness.stored("ticker", "filing_url"), [("A", "/a"), ("B", "/b")])
    assert not (harness.folder / "checkpoint/state").exists()


def test_late_quote_does_not_overwrite_newer_quote(spark, start):
    harness = start(feeds.keep_latest_quotes, "provider_bars")
    harness.run(provider_bars=make_provider_bars(1, "A", "2024-01-06", [1.0, 2.0, 0.0]))
    harness.forget_last_commit()
    late_bars = make_provider_bars(
        2, "A", "2024-01-05", [8.0, 9.0]
    ) + make_provider_bars(3, "B", "2024-01-05", [5.0])
    harness.run(provider_bars=late_bars)
    assert_rows(
        feeds.get_quote_table(spark, harness.output).read().select("symbol", "close"),
        [("A", 2.0), ("B", 5.0)],
    )


def test_late_fetch_updates_its_hourly_window_once(start):
    harness = start(
        monitoring.track_fetch_health,
        "price_fetches",
        "profile_payloads",
        "filing_pages",
    )
    harness.run(price_fetches=[make_fetch(1, "09:00"), make_fetch(2, "10:00", None)])
    harness.forget_last_commit()
    harness.run(
        price_fetches=[make_fetch(1, "09:00"), make_fetch(3, "09:59:59.999999", None)]
    )
    assert_rows(
        harness.stored("hour_start", "calls", "failure_rate"),
        [
            (parse_datetime("2024-01-06 09:00"), 2, 0.5),
            (parse_datetime("2024-01-06 10:00"), 1, 0.0),
        ],
    )


def test_late_failure_merges_two_incidents(spark, start):
    harness = start(monitoring.track_incidents, "price_fetches", "filing_pages")
    harness.run(
        price_fetches=[
            make_fetch(1, "09:00"),
            make_fetch(2, "11:00"),
            make_fetch(3, "13:00"),
            make_fetch(4, "12:00", None),
        ]
    )
    incidents = monitoring.get_incident_table(spark, harness.output)
    assert_rows(incidents.read().select("failures"), [(1,)] * 3)
    harness.forget_last_commit()
    harness.run(
        price_fetches=[make_fetch(5, "10:59:59.999999"), make_fetch(1, "09:00")]
    )
    assert_rows(
        incidents.read().select("started_at", "ended_at", "failures"),
        [
            (parse_datetime("2024-01-06 09:00"), parse_datetime("2024-01-06 11:00"), 3),
            (parse_datetime("2024-01-06 13:00"), parse_datetime("2024-01-06 13:00"), 1),
        ],
    )
