"""Run SQL reports against catalog tables and write each result separately."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import astuple, dataclass

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tickerlake.session import with_default_settings
from tickerlake.sources import files
from tickerlake.sources.combined_table import TABLE_NAME
from tickerlake.sources.sql_results import write_result
from tickerlake.sources.tables import overwrite_and_reload

log = logging.getLogger(__name__)

OUTCOMES_SCHEMA = "name string, location string, error string"
# Not a valid report name, so it cannot collide with a report's output directory.
OUTCOMES_FOLDER = "+outcomes"

_SPARK_CONF = {
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    # The default open cost limits a task to 32 files, however small they are.
    "spark.sql.files.openCostInBytes": "512k",
}

DEFAULT_REPORTS = {
    "total_records": "SELECT count(*) AS total_records FROM IDENTIFIER(:table)",
    "records_per_ticker": "SELECT ticker, count(*) AS records FROM IDENTIFIER(:table) GROUP BY ticker",
    "date_range_per_ticker": (
        "SELECT ticker, min(date) AS earliest, max(date) AS latest FROM IDENTIFIER(:table) GROUP BY ticker"
    ),
}


@dataclass(frozen=True)
class ReportOutcome:
    """A report's output location, or its error message if it failed."""

    name: str
    location: str | None = None
    error: str | None = None


def run_reports(
    spark: SparkSession,
    output_dir: str,
    statements: Mapping[str, str] = DEFAULT_REPORTS,
    table: str = TABLE_NAME,
    read_once: bool = False,
) -> list[ReportOutcome]:
    """Write each statement's result to ``<output_dir>/<name>``. A failed statement does not stop the others.

    A statement may reference any table, or use ``IDENTIFIER(:table)`` to refer to ``table``. In ANSI
    mode, which is Spark's default, double quotes delimit identifiers as in standard SQL. The outcomes are also
    written to the Parquet table ``<output_dir>/+outcomes``.

    ``read_once`` caches ``table`` so that it is scanned only once, which helps when it has many small files.
    """
    for name in statements:
        files.validate_path_segment(name)
    session = with_default_settings(files.with_batched_listing(spark), _SPARK_CONF)
    with _cached_table(session, table) if read_once else nullcontext():
        outcomes = [
            _run_report(session, name, statement, table, output_dir)
            for name, statement in statements.items()
        ]
    outcomes_df = spark.createDataFrame(
        [astuple(outcome) for outcome in outcomes], OUTCOMES_SCHEMA
    )
    overwrite_and_reload(outcomes_df.coalesce(1), f"{output_dir}/{OUTCOMES_FOLDER}")
    return outcomes


def _run_report(
    spark: SparkSession, name: str, statement: str, table: str, output_dir: str
) -> ReportOutcome:
    location = f"{output_dir}/{name}"
    try:
        write_result(spark.sql(statement, {"table": table}), location)
    except (PySparkException, Py4JJavaError) as error:
        log.error("Report %s failed: %s", name, error)
        return ReportOutcome(name, error=str(error))
    return ReportOutcome(name, location)


@contextmanager
def _cached_table(spark: SparkSession, table: str) -> Iterator[None]:
    """Lazily cache a table on executor disks for the duration of the block, unless it is already cached."""
    should_cache = spark.catalog.tableExists(table) and not spark.catalog.isCached(
        table
    )
    if should_cache:
        spark.catalog.cacheTable(table, StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        if should_cache:
            spark.catalog.uncacheTable(table)
