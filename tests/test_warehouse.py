import os
import uuid
from dataclasses import astuple

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    make_provider_bars,
    make_file_version,
    make_index_html,
    page,
    make_raw_filing,
    make_raw_price,
    request,
)
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    snapshot_data_files,
    day,
    collect_dicts,
    make_df,
    stop,
    table,
)
from tickerlake.jobs import combine as combine_jobs
from tickerlake.jobs import raw_zone, refresh
from tickerlake.jobs.sql_reports import run_reports
from tickerlake.operators import coverage
from tickerlake.sources import catalog, combined_table, partitioned
from tickerlake.sources.sql_results import read_result, write_result

PRICE_PATH_TEMPLATE = "raw/market_data/symbol={}/date=2024-01-06/hour={}/data.json"
FILING_PATH = "raw/company_financials/symbol=F/date=2024-01-06/filings.json"


@pytest.fixture
def name():
    return f"table_{uuid.uuid4().hex}"


def build_combined_table(spark, tmp_path, files, **options):
    versions_df = table(
        spark,
        "raw_objects",
        [make_file_version(path, body, "2024-01-06") for path, body in files.items()],
    )
    raw_zone.restore_files(versions_df, str(tmp_path / "zone"))
    return combine_jobs.rebuild_table(
        spark, str(tmp_path / "zone"), str(tmp_path / "table"), **options
    )


def test_rebuild_deletes_stale_partitions_but_catalog_only_logs_them(
    spark, tmp_path, name, caplog
):
    first_path = PRICE_PATH_TEMPLATE.format("007", "09")
    second_path = PRICE_PATH_TEMPLATE.format("^X", "09")
    statistics = build_combined_table(
        spark,
        tmp_path,
        {first_path: [{"close": 1}] * 2, FILING_PATH: [{"filing_date": "n/a"}]},
    )
    assert tuple(statistics) == (3, 2, day("2024-01-06"), day("2024-01-06"))
    refresh.refresh_catalog(spark, str(tmp_path / "table"), name)

    build_combined_table(spark, tmp_path, {first_path: [], second_path: [{"close": 2}]})
    assert not (tmp_path / "table/ticker=007").exists()
    refresh_result = refresh.refresh_catalog(spark, str(tmp_path / "table"), name)
    expected = [
        ("007", day("2024-01-06"), "gone", 0),
        ("^X", day("2024-01-06"), "added", 1),
        (None, None, "kept", 1),
    ]
    assert_rows(refresh_result.partitions, expected)
    assert (len(refresh_result.columns), refresh_result.partition_keys) == (
        13,
        ["ticker", "date"],
    )
    assert "'007'" in caplog.text
    assert_rows(
        spark.read.parquet(str(tmp_path / "table_vanished")).select("ticker", "table"),
        [("007", name)],
    )

    rerun_result = refresh.refresh_catalog(spark, str(tmp_path / "table"), name)
    assert (
        rerun_result.added_columns == []
        and rerun_result.partitions.filter("status = 'added'").isEmpty()
    )
    ticker_partitions = [
        row.partition.partition("/")[0]
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    ]
    assert sorted(ticker_partitions) == [
        "ticker=%5EX",
        "ticker=007",
        "ticker=__HIVE_DEFAULT_PARTITION__",
    ]


def test_rebuild_applies_correction_options_to_raw_files(spark, tmp_path):
    files = {
        PRICE_PATH_TEMPLATE.format("A", hour): [
            {"date": "2024-01-05", "close": int(hour)}
        ]
        for hour in ("09", "10")
    }
    files[FILING_PATH] = [{"filing_date": "2024-01-02", "filing_url": "/1"}] * 2
    build_combined_table(
        spark, tmp_path, files, date_source="bar", coalesce_ticker=True, dedupe=True
    )
    combined_df = combined_table.read_by_ticker_day(spark, str(tmp_path / "table"))
    expected = [("A", day("2024-01-05"), 10.0), ("F", day("2024-01-02"), None)]
    assert_rows(combined_df.select("ticker", "date", "close"), expected)


def test_schema_evolution_adds_columns_without_rewriting_files(spark, tmp_path, name):
    make_df(spark, "old int, both string", [(1, "a")]).write.parquet(
        str(tmp_path / "part=01")
    )
    catalog.register_table(spark, name, str(tmp_path), "part string")
    files_before = snapshot_data_files(tmp_path)
    make_df(spark, "both string, new double", [("b", 2.0)]).write.parquet(
        str(tmp_path / "part=02")
    )
    assert catalog.refresh_table(
        spark, name, str(tmp_path), "part string"
    ).added_columns == ["new"]
    assert_rows(
        spark.table(name).select("part", "old", "both", "new"),
        [("01", 1, "a", None), ("02", None, "b", 2.0)],
    )
    assert files_before.items() <= snapshot_data_files(tmp_path).items()


def test_register_table_is_idempotent_and_rejects_a_different_location(
    spark, tmp_path, name
):
    for folder in ("one table", "another"):
        make_df(spark, "x int", [(1,)]).write.parquet(str(tmp_path / folder / "part=1"))
    for _ in range(2):
        catalog.register_table(spark, name, str(tmp_path / "one table"), "part int")
    assert_rows(spark.table(name), [(1, 1)])
    with pytest.raises(ValueError, match="already stands for"):
        catalog.register_table(spark, name, str(tmp_path / "another"), "part int")


@pytest.mark.parametrize("files", [1, 40])
def test_schema_conflict_reports_column_and_types(spark, tmp_path, name, files):
    for data_type in ("double", "string"):
        df = spark.range(0, files, 1, files).withColumn(
            "daily_return", col("id").cast(data_type)
        )
        df.write.parquet(str(tmp_path / "part=1"), "append")
    with pytest.raises(catalog.SchemaConflictError) as exc_info:
        catalog.register_table(spark, name, str(tmp_path), "part int")
    [(column, data_types)] = exc_info.value.columns.items()
    assert (column, set(data_types)) == ("daily_return", {"double", "string"})


def test_failed_report_does_not_block_later_reports(spark, tmp_path, name):
    make_df(spark, "ticker string", [("007",), ("007",)]).createTempView(name)
    statements = {
        "misspelled": "SELEC 1",
        "fails_while_running": "SELECT raise_error(ticker) FROM IDENTIFIER(:table)",
        "fine": f"SELECT ticker, count(*) AS count FROM {name} GROUP BY ticker LIMIT 5;",
    }
    outcomes = run_reports(spark, str(tmp_path), statements, name)
    assert [bool(outcome.error) for outcome in outcomes] == [True, True, False]
    assert collect_dicts(read_result(spark, outcomes[2].location)) == [
        {"ticker": "007", "count": "2"}
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "+outcomes")),
        [astuple(outcome) for outcome in outcomes],
    )


def test_reports_support_double_quoted_database_names(spark, tmp_path, name):
    make_df(spark, "x int", [(1,)]).write.parquet(str(tmp_path / "table/part=1"))
    catalog.register_table(
        spark, f"markets.{name}", str(tmp_path / "table"), "part int"
    )
    [outcome] = run_reports(
        spark, str(tmp_path), {"rows": f'SELECT count(*) AS n FROM "markets".{name};'}
    )
    assert_rows(read_result(spark, outcome.location), [("1",)])


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        combine_jobs.rebuild_table(spark, str(tmp_path), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    with pytest.raises(ValueError, match="name of a folder"):
        run_reports(spark, str(tmp_path), {"..": "SELECT 1"})


@pytest.mark.parametrize(
    "cells",
    [
        [
            None,
            "",
            " 007 ",
            r"\N",
            r"\\N",
            'a,"b"\\',
            "two\r\nlines",
            "#x",
            "é",
            "the.cell",
        ],
        [],
    ],
)
def test_result_round_trip_preserves_values(spark, tmp_path, cells):
    write_result(
        make_df(spark, "cell string", [(cell,) for cell in cells]).toDF("the.cell"),
        str(tmp_path / "result"),
    )
    result = read_result(spark, str(tmp_path / "result"))
    assert result.columns == ["the.cell"]
    assert_rows(result, [(cell,) for cell in cells])


def test_refresh_all_can_be_rerun_after_a_crash(spark, tmp_path, name, monkeypatch):
    bars = make_provider_bars(1, "AAPL", "2024-01-03", [1.0, 2.0]) + make_provider_bars(
        2, "", "2024-01-03", [3.0]
    )
    valid_html = make_index_html("/1", "/2", "/3")
    invalid_html = make_index_html("/4").replace("href", "id")
    inputs = refresh.Traffic(
        table(
            spark,
            "ingest_requests",
            [request(1, "prices", symbols=["AAPL", ""]), request(2, "filings")],
        ),
        table(spark, "price_fetches", bars[1:]),
        table(spark, "provider_bars", bars),
        table(spark, "profile_payloads", []),
        table(
            spark,
            "filing_pages",
            [
                page(1, "AAPL", "2024-01-06", valid_html, 2),
                page(2, "MSFT", "2024-01-06", invalid_html, 2),
            ],
        ),
    )
    locations = [str(tmp_path / folder) for folder in ("zone", "table", "reports")]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "refresh_catalog", stop)
        refresh.refresh_all(inputs, *locations, name)
    result = refresh.refresh_all(inputs, *locations, name)
    assert_rows(result, [("AAPL", "yahoo", 6, 6, day("2024-01-03"), day("2024-01-03"))])
    failures_df = refresh.read_failure_log(spark, locations[2]).select(
        "stage", "source_id", "reason"
    )
    assert_rows(failures_df, [("prices", 2, "bad_symbol"), ("filings", 2, "no_href")])
    for report in ("prices/statuses", "filings/statuses", "filings/rejected_pages"):
        assert spark.read.parquet(f"{locations[2]}/{report}").count() == 1


def test_refresh_table_reads_only_new_files(spark, tmp_path, name, monkeypatch):
    monkeypatch.setattr(catalog, "PARTITIONS_PER_CALL", 2)
    location = tmp_path / "table"
    partition_values = ["it's", "${x}\\", "a/b=c", "50%41", None]
    df = make_df(
        spark, "x int, part string", [(1, value) for value in partition_values]
    )
    df.write.parquet(str(location), partitionBy="part")
    catalog.register_table(spark, name, str(location), "part string")
    assert_rows(spark.table(name), [(1, value) for value in partition_values])
    for path, mtime_ns in snapshot_data_files(location).items():
        # Corrupt the file so that reading it would fail, preserving its size and modification time.
        (location / path).write_bytes(bytes((location / path).stat().st_size))
        os.utime(location / path, ns=(mtime_ns, mtime_ns))
    make_df(spark, "x int", [(2,), (3,)]).write.parquet(str(location / "part=new"))
    refresh_result = catalog.refresh_table(spark, name, str(location), "part string")
    assert_rows(
        refresh_result.partitions,
        [("new", "added", 2), *((value, "kept", 1) for value in partition_values)],
    )


def test_watchlist_lookup_prunes_ticker_buckets(spark, tmp_path):
    prices_df = table(
        spark, "raw_prices", [make_raw_price(f"S{i}", "2024-04-15") for i in range(40)]
    )
    combine_jobs.compact(
        prices_df, table(spark, "raw_filings", []), str(tmp_path), ticker_buckets=16
    )
    [(bucket,)] = (
        spark.read.parquet(str(tmp_path))
        .filter("ticker = 'S7'")
        .select("ticker_bucket")
        .collect()
    )
    other_bucket_files = [
        path
        for path in snapshot_data_files(tmp_path)
        if f"ticker_bucket={bucket}/" not in path
    ]
    for path in other_bucket_files:
        (tmp_path / path).write_text("made-up damage: reading this file would fail")
    result = combine_jobs.read_watchlist_rows(
        str(tmp_path),
        make_df(spark, "symbol string", [("S7",)]),
        *[day("2024-04-15")] * 2,
    )
    assert_rows(result.select("ticker"), [("S7",)])
    assert len(other_bucket_files) > 8


def test_watchlist_lookup_prunes_month_partitions(spark, tmp_path):
    dates = ["2024-03-31", "2024-04-14", "2024-04-15", "2024-05-15", "2024-06-01"]
    prices_df = table(
        spark,
        "raw_prices",
        [make_raw_price(symbol, date_str) for symbol in "AB" for date_str in dates],
    )
    combine_jobs.compact(
        prices_df,
        table(spark, "raw_filings", [make_raw_filing("A", "n/a")]),
        str(tmp_path / "table"),
    )
    for path in snapshot_data_files(tmp_path):
        if "month=2024-04" not in path and "month=2024-05" not in path:
            (tmp_path / path).write_text("made-up damage: reading this file would fail")
    watchlist_df = make_df(spark, "symbol string", [("A",), ("A",), ("unknown",)])
    result = combine_jobs.read_watchlist_rows(
        str(tmp_path / "table"), watchlist_df, day("2024-04-15"), day("2024-05-15")
    )
    assert_rows(
        result.select("ticker", "date"),
        [("A", day("2024-04-15")), ("A", day("2024-05-15"))],
    )


def test_compaction_detects_row_count_mismatch(spark):
    summary_df = make_df(spark, "month date, records bigint", [(day("2024-01-01"), 1)])
    prices_df = table(spark, "raw_prices", [make_raw_price("A", "2024-01-05")] * 2)
    with pytest.raises(combine_jobs.RowCountMismatchError, match="2024-01-01: -1 rows"):
        combine_jobs.check_monthly_counts(
            summary_df,
            coverage.expected_records(prices_df, table(spark, "raw_filings", [])),
        )


def test_partitioned_write_minimizes_file_count_within_row_limit(spark, tmp_path):
    df = spark.range(0, 260, 1, 16).withColumn("part", col("id") < 250)
    partitioned.write_partitioned(
        df, str(tmp_path / "table"), ["part"], rows_per_file=100
    )
    assert [
        len(snapshot_data_files(tmp_path / f"table/part={part}"))
        for part in ("true", "false")
    ] == [3, 1]
