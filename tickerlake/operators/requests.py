"""Parse, reconcile and build ingest requests, the JSON payloads that list the symbols to fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    format_string,
    greatest,
    lit,
    map_contains_key,
    months_between,
    posexplode,
    struct,
    to_json,
    trunc,
    when,
)

from tickerlake.functions import json_text
from tickerlake.functions.binding import let, evaluate_once
from tickerlake.operators.joins import skew_splittable_join

PRICE_JOB = "prices"
FILING_JOB = "filings"

# Defaults for keys missing from the request payload.
DEFAULT_SYMBOLS = ["AAPL", "MSFT", "GOOGL"]
DEFAULT_PERIOD = "1d"
DEFAULT_FILING_TYPE = "10-Q"

_ITEM_COLUMNS = ["job", "request_id", "symbol_pos", "symbol"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into one row with its ``symbols`` and job-specific option, or an ``error``.

    Defaults apply only to missing keys: a null period stays null, and null symbols are an error.
    """
    settings = col("settings")

    def get_setting(key: str, parser, default) -> Column:
        return when(map_contains_key(settings, key), parser(settings[key])).when(
            settings.isNotNull(), lit(default)
        )

    error = when(settings.isNull(), "The payload is not a JSON object").when(
        col("symbols").isNull(), "symbols is not an array of strings"
    )
    period = get_setting("period", json_text.as_string, DEFAULT_PERIOD)
    filing_type = get_setting("filing_type", json_text.as_string, DEFAULT_FILING_TYPE)
    return (
        requests.select("request_id", "job", "payload")
        .distinct()
        .withColumn(
            "settings",
            evaluate_once(
                let(json_text.parse_object(col("payload")), json_text.members)
            ),
        )
        .withColumn(
            "symbols",
            evaluate_once(
                get_setting("symbols", json_text.as_strings, DEFAULT_SYMBOLS)
            ),
        )
        .select(
            "request_id",
            "job",
            "symbols",
            when(col("job") == PRICE_JOB, period).alias("period"),
            when(col("job") == FILING_JOB, filing_type).alias("filing_type"),
            error.alias("error"),
        )
    )


def work_items(requests: DataFrame, job: str | None = None) -> DataFrame:
    """Explode valid requests into one work item per listed symbol, optionally filtered by ``job``."""
    if job is not None:
        requests = requests.filter(col("job") == job)
    items = parse_requests(requests).select(
        "*", posexplode("symbols").alias("symbol_pos", "symbol")
    )
    return items.select(
        "request_id", "symbol_pos", "job", "symbol", "period", "filing_type"
    )


def filter_requested(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Keep provider responses whose symbol is listed in the originating request."""
    join_keys = ["request_id", "symbol"]
    return skew_splittable_join(
        responses, items.select(*join_keys).distinct(), join_keys, "left_semi"
    ).select(*responses.columns)


def reconcile(
    items: DataFrame, price_fetches: DataFrame, filing_pages: DataFrame
) -> DataFrame:
    """Match work items to provider calls and classify the ``outcome`` of each."""

    def normalize_calls(df: DataFrame, job: str, id_column: str) -> DataFrame:
        failed = col("fetch_error").isNotNull().alias("failed")
        return df.withColumn("job", lit(job)).select(
            *_ITEM_COLUMNS, col(id_column).alias("call_id"), failed
        )

    all_calls = normalize_calls(price_fetches, PRICE_JOB, "fetch_id").union(
        normalize_calls(filing_pages, FILING_JOB, "page_id")
    )
    attempts = count("call_id")
    failures = count_if("failed")
    outcome = (
        when(count("requested") == 0, "unrequested")
        .when(attempts == 0, "never_fetched")
        .when(failures == attempts, "failed")
        .when(attempts > 1, "repeated")
        .otherwise("fetched")
    )
    return (
        all_calls.distinct()
        .unionByName(
            items.select(*_ITEM_COLUMNS, lit(True).alias("requested")),
            allowMissingColumns=True,
        )
        .groupBy(*_ITEM_COLUMNS)
        .agg(
            attempts.alias("attempts"),
            failures.alias("failures"),
            outcome.alias("outcome"),
        )
    )


def find_unfulfilled_items(
    items: DataFrame, price_fetches: DataFrame, filing_pages: DataFrame
) -> DataFrame:
    """Return work items that were never attempted or whose provider calls all failed."""
    successful_fetches, successful_pages = (
        calls.filter(col("fetch_error").isNull())
        .withColumn("job", lit(job))
        .select(*_ITEM_COLUMNS)
        for calls, job in ((price_fetches, PRICE_JOB), (filing_pages, FILING_JOB))
    )
    return items.join(
        successful_fetches.union(successful_pages).distinct(),
        _ITEM_COLUMNS,
        "left_anti",
    )


def build_requests(items: DataFrame) -> DataFrame:
    """Build one request ``payload`` per distinct job, symbol and option in the work items."""

    def build_payload(option: str) -> Column:
        # Serialize null options explicitly, since a missing key would fall back to the default.
        return to_json(
            struct(array("symbol").alias("symbols"), option),
            {"ignoreNullFields": "false"},
        )

    payload = when(col("job") == PRICE_JOB, build_payload("period")).otherwise(
        build_payload("filing_type")
    )
    supported_items = items.filter(col("job").isin(PRICE_JOB, FILING_JOB))
    return supported_items.select("job", "symbol", payload.alias("payload")).distinct()


def items_for_gaps(gaps: DataFrame, as_of: Column) -> DataFrame:
    """Build one price backfill item per symbol, for the fewest months before ``as_of`` covering every ``gap_start``."""
    earliest_start = F.min("gap_start")
    month_diff = months_between(
        trunc("as_of", "month"), trunc(earliest_start, "month")
    ).cast("int")
    lookback_months = when(
        add_months("as_of", -month_diff) < earliest_start, month_diff
    ).otherwise(month_diff + 1)
    return (
        gaps.withColumn("as_of", as_of)
        .groupBy("symbol", "as_of")
        .agg(format_string("%dmo", greatest(lookback_months, lit(1))).alias("period"))
        .select(
            lit(PRICE_JOB).alias("job"),
            "symbol",
            "period",
            lit(None).cast("string").alias("filing_type"),
        )
    )
