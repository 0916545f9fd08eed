"""Tests for the table partitioned by ticker and date. The unusual tickers are synthetic test data."""

import posixpath
import threading
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tests.builders import make_raw_filing, make_raw_price
from tests.helpers import (
    NAN,
    SimulatedCrash,
    assert_rows,
    snapshot_data_files,
    stop,
    table,
)
from tickerlake.jobs import sql_reports
from tickerlake.operators.combine import combine
from tickerlake.sources import catalog, combined_table, files, partitioned
from tickerlake.sources.sql_results import read_result


def test_custom_writer_matches_spark_with_one_file_per_partition(spark, tmp_path):
    symbols = [
        "007",
        "",
        "株 式",
        "a+b",
        "50%41",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    prices = [
        make_raw_price(
            symbol, "2024-01-05", NAN, fetch_timestamp="1500-03-10 02:30:00.5"
        )
        for symbol in symbols * 2
    ]
    filings = [
        make_raw_filing("007", "2024-01-05"),
        make_raw_filing("F", "n/a"),
        make_raw_filing("F", "0900-01-02"),
    ]
    df = combine(
        table(spark, "raw_prices", prices), table(spark, "raw_filings", filings)
    )
    custom_dir = tmp_path / "a table 100%"
    native_dir = tmp_path / "plain"
    combined_table.write_by_ticker_day(df, str(custom_dir))
    partitioned.write_partitioned(df, str(native_dir), ["ticker", "date"])
    assert sorted(map(posixpath.dirname, snapshot_data_files(custom_dir))) == sorted(
        map(posixpath.dirname, snapshot_data_files(native_dir))
    )
    assert (
        spark.read.parquet(str(custom_dir)).schema
        == spark.read.parquet(str(native_dir)).schema
    )
    assert_rows(
        *(
            combined_table.read_by_ticker_day(spark, str(location))
            for location in (custom_dir, native_dir)
        )
    )
    assert {
        str(path.relative_to(custom_dir)) for path in custom_dir.glob("*/*/*")
    } == set(snapshot_data_files(custom_dir))
    assert (custom_dir / "_SUCCESS").exists()


def test_large_partition_spans_batches_and_tasks(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    df = spark.range(0, 200_000, 1, 8).selectExpr("id", "if(id < 3, id, 3) AS part")
    partitioned.write_many_partitions(df, str(tmp_path), ["part"])
    stored_df = spark.read.schema(df.schema).parquet(str(tmp_path))
    assert stored_df.count() == 200_000 and df.exceptAll(stored_df).isEmpty()
    assert (
        len(snapshot_data_files(tmp_path / "part=0"))
        == 1
        < len(snapshot_data_files(tmp_path / "part=3"))
        <= 8
    )


def test_reports_can_share_one_table_scan(spark, tmp_path, monkeypatch):
    table_name = f"table_{uuid.uuid4().hex}"
    location = tmp_path / "table"
    write_result = sql_reports.write_result
    df = spark.range(3).selectExpr(
        "id", "'007' AS ticker", "date_add('2024-01-01', int(id)) AS date"
    )
    combined_table.write_by_ticker_day(df, str(location))
    catalog.register_table(
        spark, table_name, str(location), combined_table.TICKER_DAY_PARTITION_SCHEMA
    )

    def write_and_corrupt_source(result, output_dir):
        write_result(result, output_dir)
        for path in snapshot_data_files(location):
            (location / path).write_text(
                "made-up damage: reading this file again would fail"
            )

    monkeypatch.setattr(sql_reports, "write_result", write_and_corrupt_source)
    outcomes = sql_reports.run_reports(
        spark, str(tmp_path / "reports"), table=table_name, read_once=True
    )
    assert [outcome.error for outcome in outcomes] == [None] * 3
    for outcome, row in zip(
        outcomes, [("3",), ("007", "3"), ("007", "2024-01-01", "2024-01-03")]
    ):
        assert_rows(read_result(spark, outcome.location), [row])
    assert not spark.catalog.isCached(table_name)


def test_rebuild_syncs_catalog_and_leaves_one_file_per_partition(spark, tmp_path):
    table_name = f"table_{uuid.uuid4().hex}"
    location = tmp_path / "table"
    for start_id in (0, 1):
        df = spark.range(start_id, start_id + 2).selectExpr(
            "id", "string(id) AS ticker", "date(NULL) AS date"
        )
        combined_table.write_by_ticker_day(df, str(location))
        refreshed = catalog.refresh_table(
            spark, table_name, str(location), combined_table.TICKER_DAY_PARTITION_SCHEMA
        )
    assert_rows(
        refreshed.partitions,
        [("0", None, "gone", 0), ("1", None, "kept", 1), ("2", None, "added", 1)],
    )
    assert len(list(location.glob("*/*/*"))) == 2


def test_files_need_no_commit_and_success_marker_is_written_last(
    spark, tmp_path, monkeypatch
):
    df = spark.range(5).selectExpr(
        "id", "string(id) AS ticker", "date('2024-01-01') AS date"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "touch", stop)
        combined_table.write_by_ticker_day(df, str(tmp_path))
    assert (
        len(snapshot_data_files(tmp_path)) == 5 and not (tmp_path / "_SUCCESS").exists()
    )
    combined_table.write_by_ticker_day(df, str(tmp_path))
    assert (tmp_path / "_SUCCESS").exists()
    assert_rows(spark.read.schema(df.schema).parquet(str(tmp_path)), df)


def test_partitions_are_registered_concurrently(spark, tmp_path, monkeypatch):
    table_name = f"table_{uuid.uuid4().hex}"
    location = str(tmp_path / "table")
    original_sql = SparkSession.sql
    barrier = threading.Barrier(2, timeout=30)

    def sql_with_barrier(session, statement, *args):
        if "ADD IF NOT EXISTS" in statement:
            barrier.wait()
        return original_sql(session, statement, *args)

    monkeypatch.setattr(SparkSession, "sql", sql_with_barrier)
    monkeypatch.setattr(catalog, "PARTITIONS_PER_CALL", 3)
    df = spark.range(35).selectExpr("id", "id AS part")
    partitioned.write_many_partitions(df, location, ["part"])
    catalog.register_table(spark, table_name, location, "part bigint")
    assert_rows(spark.table(table_name), df)


def test_only_large_files_have_dictionary_encoding_and_statistics(spark, tmp_path):
    df = spark.range(0, 100, 1, 1).selectExpr("id", "id < 2 AS few")
    partitioned.write_many_partitions(df, str(tmp_path), ["few"])
    columns = [
        pq.read_metadata(tmp_path / path).row_group(0).column(0)
        for path in sorted(snapshot_data_files(tmp_path))
    ]
    assert [
        (column.has_dictionary_page, column.is_stats_set) for column in columns
    ] == [(True, True), (False, False)]
    assert_rows(
        spark.read.schema(df.schema).parquet(str(tmp_path)).filter("id IN (1, 2)"),
        [(1, True), (2, False)],
    )


@pytest.mark.parametrize(
    "write", [partitioned.write_many_partitions, partitioned.write_partitioned]
)
def test_custom_reader_matches_spark_without_full_file_listing(spark, tmp_path, write):
    symbols = [
        "007",
        "",
        "株 式",
        "a+b",
        "50%41",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    symbols += [f"S{i}" for i in range(1000)] + ["LONG"] * 5000
    fetched_at = "1500-03-10 02:30:00.5"
    prices = [
        make_raw_price(
            symbol, "2024-01-05", float(n) or NAN, fetch_timestamp=fetched_at
        )
        for n, symbol in enumerate(symbols)
    ]
    filings = [
        make_raw_filing("007", "2024-01-05"),
        make_raw_filing("F", "n/a"),
        make_raw_filing("F", "0900-01-02"),
    ]
    df = combine(
        table(spark, "raw_prices", prices), table(spark, "raw_filings", filings)
    )
    location = str(tmp_path / "a table 100%")
    write(df, location, ["ticker", "date"])
    stored_df = combined_table.read_by_ticker_day(spark, location)
    expected_df = spark.read.schema(df.schema).parquet(location).select(*df.columns)
    assert stored_df.inputFiles() == [] and stored_df.schema == expected_df.schema
    assert_rows(stored_df, expected_df)
    assert_rows(
        combined_table.read_by_ticker_day(spark, location, ["date"]),
        expected_df.select("date"),
    )


def test_partitions_are_pruned_and_missing_columns_are_null(spark, tmp_path):
    df = spark.range(2).selectExpr(
        "double(id) AS close", "string(id) AS ticker", "date(NULL) AS date"
    )
    combined_table.write_by_ticker_day(df, str(tmp_path))
    for path in tmp_path.glob("ticker=0/*/*"):
        path.write_text("made-up damage: reading this file would fail")
    stored_df = combined_table.read_by_ticker_day(
        spark, str(tmp_path), ["hour", "close"], col("ticker") == "1"
    )
    assert_rows(stored_df, [(None, 1.0)])
    assert_rows(
        combined_table.read_by_ticker_day(spark, str(tmp_path / "not built yet")), []
    )
