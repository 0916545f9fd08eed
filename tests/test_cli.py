import pytest

from tests.helpers import assert_matches_sql, assert_rows, run_sql
from tickerlake.cli import main
from tickerlake.jobs.raw_zone import landed_prices
from tickerlake.jobs.upserts import FilingIndex
from tickerlake.plans import (
    combined_sql,
    ingest_sql,
    named_queries,
    pages,
    warehouse_sql,
)
from tickerlake.sources.combined_table import read_by_ticker_day
from tickerlake.sources.sql_results import read_result
from tickerlake.sources.tables import read_table
from tickerlake.streaming.inbox import write_to_inbox


def run(command, *args, **options):
    return main(
        [command, *args, *[f"--{name}={value}" for name, value in options.items()]]
    )


def test_restore_combine_and_report_end_to_end(spark, small_data_dir, tmp_path):
    raw_dir, combined_dir, reports_dir = (
        tmp_path / name for name in ("raw", "combined", "reports")
    )
    assert run("restore-raw", data=small_data_dir, raw=raw_dir) == 0
    assert run("build-combined", raw=raw_dir, combined=combined_dir) == 0
    combined_df = read_by_ticker_day(spark, str(combined_dir))
    assert_matches_sql(combined_df, small_data_dir, warehouse_sql.COMBINE_JOB)
    assert run("report", combined=combined_dir, reports=reports_dir) == 0
    assert_rows(
        read_result(spark, str(reports_dir / "total_records")),
        [(str(combined_df.count()),)],
    )
    assert (
        run(
            "report",
            "--sql",
            "broken",
            "SELECT nothing",
            combined=combined_dir,
            reports=reports_dir,
        )
        == 1
    )


def test_refresh_all_after_raw_zone_repair(spark, small_data_dir, tmp_path):
    assert run("repair-raw", data=small_data_dir, raw=tmp_path) == 0
    assert (
        run(
            "refresh-all",
            data=small_data_dir,
            raw=tmp_path,
            combined=tmp_path / "combined",
            table="repaired",
        )
        == 0
    )
    assert spark.table("repaired").count() > 0
    assert spark.read.parquet(str(tmp_path / "reports/failures")).count() > 0


def test_stream_ingests_prices_from_inbox(spark, small_data_dir, tmp_path):
    # Each of the two files is a separate micro-batch, and most fetches span both.
    write_to_inbox(
        read_table(spark, small_data_dir, "provider_bars").repartition(2),
        str(tmp_path),
        "provider_bars",
    )
    paths = {
        "inbox": tmp_path,
        "output": tmp_path,
        "checkpoint": tmp_path / "checkpoint",
    }
    assert run("stream", "prices", "--batch-bytes=1", **paths) == 0
    assert_matches_sql(
        landed_prices(spark, str(tmp_path)), small_data_dir, ingest_sql.SINK_PRICES_JSON
    )


def test_merge_index_creates_missing_table(spark, small_data_dir, tmp_path):
    assert run("merge-index", data=small_data_dir, output=tmp_path / "index") == 0
    expected_df = (
        pages.extract_filings(spark, small_data_dir)
        .select("symbol", "filing_url")
        .distinct()
    )
    assert_rows(
        FilingIndex(spark, str(tmp_path / "index"))
        .read()
        .select("symbol", "filing_url"),
        expected_df,
    )


@pytest.mark.parametrize(
    ("arguments", "stored", "statement"),
    [
        (["screen-bars"], "", ingest_sql.PRICE_HISTORY),
        (["adjust-splits"], "", warehouse_sql.SPLIT_ADJUSTED_HISTORY),
        (["compact"], "", combined_sql.COMBINE_PRICES_FILINGS),
        (["apply-increment", "first"], "table", combined_sql.COMBINE_PRICES_FILINGS),
        (["merge-history", "--create"], "", warehouse_sql.PRICE_HISTORY_UPSERT),
    ],
    ids=["screen", "splits", "compact", "increment", "history"],
)
def test_table_jobs_write_expected_row_count(
    spark, small_data_dir, tmp_path, arguments, stored, statement
):
    assert run(*arguments, data=small_data_dir, output=tmp_path) == 0
    assert (
        spark.read.parquet(str(tmp_path / stored)).count()
        == run_sql(small_data_dir, statement).num_rows
    )


def test_named_queries(spark, small_data_dir, tmp_path, capsys):
    assert run("queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )
    assert (
        run("query", "ticker_coverage", data=small_data_dir, save=tmp_path / "out") == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        small_data_dir,
        combined_sql.TICKER_COVERAGE,
    )
    with pytest.raises(SystemExit):
        run("query", "no_such_query", data=small_data_dir)
