"""Build, register, query and update warehouse tables. Each query reads back and returns its persisted output."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerlake import schemas
from tickerlake.jobs import combine as combine_jobs
from tickerlake.jobs import raw_zone, refresh, sql_reports, upserts
from tickerlake.jobs.incremental import IncrementalTable
from tickerlake.operators import coverage, filings, history, pages, splits
from tickerlake.plans.combined import combine_prices_filings, project_combined
from tickerlake.sources import catalog, combined_table
from tickerlake.sources.scratch import materialize, create_scratch_dir
from tickerlake.sources.sql_results import read_result, write_result
from tickerlake.sources.tables import read_table, read_tables, overwrite_and_reload


def combine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON files, join prices with filings, and overwrite the partitioned combined table."""
    return combined_table.read_by_ticker_day(
        spark, _build_combined_table(spark, data_dir)
    )


def sink_combined_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw zone's combined rows partitioned by ticker and date, and count the rows per partition."""
    location = _create_scratch_location(spark)
    combined_table.write_by_ticker_day(project_combined(spark, data_dir), location)
    stored_df = combined_table.read_by_ticker_day(spark, location, ["ticker", "date"])
    return coverage.partition_sizes(coverage.stored_records(stored_df))


def catalog_refresh_job(
    spark: SparkSession,
    data_dir: str,
    initial_cutoff: datetime = datetime(2024, 7, 30, 15),
) -> DataFrame:
    """Build the table as of ``initial_cutoff``, rebuild it in full, and report partitions as added, kept or gone."""
    raw_objects_df = read_table(spark, data_dir, "raw_objects")
    raw_root = create_scratch_dir(spark, "raw-zone")
    location = _create_scratch_location(spark)
    with _temporary_table_name(spark) as table_name:
        for cutoff in (initial_cutoff, None):
            raw_zone.restore_files(raw_objects_df, raw_root, before=cutoff)
            combine_jobs.rebuild_table(spark, raw_root, location)
            refresh_result = refresh.refresh_catalog(spark, location, table_name)
    return refresh_result.partitions


def catalog_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's combined rows, register them as a catalog table, and query its coverage."""
    location = _create_scratch_location(spark)
    combined_table.write_by_month(combine_prices_filings(spark, data_dir), location)
    with _temporary_table_name(spark) as table_name:
        catalog.register_table(
            spark,
            table_name,
            location,
            combined_table.MONTH_PARTITION_SCHEMA,
            schemas.COMBINED_SCHEMA,
        )
        return materialize(
            spark.sql(refresh.COVERAGE_BY_SOURCE_SQL, {"table": table_name}), "coverage"
        )


def sql_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the predefined SQL reports on the registered combined table and read the results back as strings."""
    location = _build_combined_table(spark, data_dir)
    with _temporary_table_name(spark) as table_name:
        catalog.register_table(
            spark,
            table_name,
            location,
            combined_table.TICKER_DAY_PARTITION_SCHEMA,
            schemas.COMBINED_SCHEMA,
        )
        outcomes = sql_reports.run_reports(
            spark,
            create_scratch_dir(spark, "reports"),
            table=table_name,
            read_once=True,
        )
    if errors := [
        f"{outcome.name}: {outcome.error}" for outcome in outcomes if outcome.error
    ]:
        raise RuntimeError(
            f"The other reports are stored, but these failed: {'; '.join(errors)}"
        )
    report_dfs = [
        read_result(spark, outcome.location)
        .withColumnRenamed("total_records", "records")
        .withColumn("report", lit(outcome.name))
        for outcome in outcomes
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return union_df.select("report", "ticker", "records", "earliest", "latest")


def sink_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's coverage by ticker and source to CSV and read it back as strings."""
    location = _create_scratch_location(spark)
    with _temporary_table_name(spark) as view_name:
        combine_prices_filings(spark, data_dir).createTempView(view_name)
        write_result(
            spark.sql(refresh.COVERAGE_BY_SOURCE_SQL, {"table": view_name}), location
        )
    return read_result(spark, location)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both ingestion jobs, the combine job and the catalog refresh, and report coverage by ticker and source."""
    root = create_scratch_dir(spark, "refresh")
    with _temporary_table_name(spark) as table_name:
        coverage_df = refresh.refresh_all(
            refresh.Traffic.read(spark, data_dir),
            root,
            f"{root}/table",
            root,
            table_name,
        )
        return materialize(coverage_df, "coverage")


def refresh_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh, continuing on errors, and return the logged failures with reasons and timestamps."""
    root = create_scratch_dir(spark, "refresh")
    with _temporary_table_name(spark) as table_name:
        refresh.refresh_all(
            refresh.Traffic.read(spark, data_dir),
            root,
            f"{root}/table",
            root,
            table_name,
        )
    return refresh.read_failure_log(spark, root)


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's split-adjusted daily closes, removing discontinuities caused by partial restatements."""
    return overwrite_and_reload(
        splits.adjusted_history(read_table(spark, data_dir, "raw_prices")),
        _create_scratch_location(spark),
    )


def combine_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2024, 5, 1), date(2024, 7, 22)),
) -> DataFrame:
    """Build the combined table incrementally, using each cutoff as a batch's exclusive upper bound on fetch date."""
    archive_dfs = read_tables(spark, data_dir, "raw_prices", "raw_filings")
    table = IncrementalTable(spark, _create_scratch_location(spark))
    for start, end in zip([None, *cutoffs], [*cutoffs, None]):
        start_filter = col("fetch_date") >= start if start else lit(True)
        end_filter = col("fetch_date") < end if end else lit(True)
        table.apply(
            f"from-{start or 'start'}",
            *[df.filter(start_filter & end_filter) for df in archive_dfs],
        )
    return table.read()


def compact_combined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the combined table into monthly partitions to avoid small files, and return reconciliation counts."""
    return combine_jobs.compact(
        *read_tables(spark, data_dir, "raw_prices", "raw_filings"),
        _create_scratch_location(spark),
    )


def watchlist_lookup(
    spark: SparkSession,
    data_dir: str,
    fetch_date: date = date(2024, 8, 5),
    start_date: date = date(2024, 4, 15),
    end_date: date = date(2024, 5, 15),
) -> DataFrame:
    """Return the stored combined rows in an inclusive date range for symbols fetched on ``fetch_date``."""
    location = _create_scratch_location(spark)
    combined_table.write_by_month_and_bucket(
        combine_prices_filings(spark, data_dir), location, ticker_buckets=16
    )
    watchlist_df = read_table(spark, data_dir, "price_fetches").filter(
        col("fetched_at").cast("date") == fetch_date
    )
    return combine_jobs.read_watchlist_rows(
        location, watchlist_df, start_date, end_date
    )


def price_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched bars into the daily history table and recompute the affected returns."""
    archive_df, fetched_df = read_tables(spark, data_dir, "raw_prices", "provider_bars")
    table = upserts.PriceHistory(spark, _create_scratch_location(spark))
    table.create(history.daily_bars(archive_df))
    actions = table.merge(fetched_df)
    return upserts.with_actions(table.read(), actions)


def filing_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert filings from newly fetched pages into the filing index, preserving when each was first seen."""
    table = upserts.FilingIndex(spark, _create_scratch_location(spark))
    table.create(filings.filing_index(read_table(spark, data_dir, "raw_filings")))
    actions = table.merge(
        pages.page_filings(
            pages.parse_pages(read_table(spark, data_dir, "filing_pages"))
        )
    )
    return upserts.with_actions(table.read(), actions)


def _build_combined_table(spark: SparkSession, data_dir: str) -> str:
    location = _create_scratch_location(spark)
    combine_jobs.rebuild_table(
        spark,
        raw_zone.restore_to_temp_dir(read_table(spark, data_dir, "raw_objects")),
        location,
    )
    return location


def _create_scratch_location(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'warehouse')}/table"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, leaving the catalog unchanged."""
    table_name = f"{combined_table.TABLE_NAME}_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
