"""Non-fatal ingestion failures, normalized to a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, when

from tickerlake.functions.slots import can_name_folder
from tickerlake.operators.requests import filter_requested, parse_requests

SCHEMA = (
    "stage string, source_id bigint, request_id bigint, symbol string, reason string, fetch_error string,"
    " occurred_at timestamp_ntz"
)
KEY = ["stage", "source_id"]
BAD_SYMBOL = "bad_symbol"


def failed_requests(requests: DataFrame) -> DataFrame:
    """Return failure records for requests with an invalid payload."""
    received_times = requests.select(
        "request_id", col("received_at").alias("fetched_at")
    ).distinct()
    invalid_requests = (
        parse_requests(requests)
        .filter(col("error").isNotNull())
        .join(received_times, "request_id")
    )
    null_padded = invalid_requests.withColumns(
        dict.fromkeys(["symbol", "fetch_error"], lit(None).cast("string"))
    )
    return _build_failure_records(null_padded, "request", "request_id", lit("unusable"))


def failed_price_calls(
    items: DataFrame, fetches: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return failure records for requested price fetches that failed, had an invalid symbol, or returned no bars."""
    fetches_with_bars = bars.select("fetch_id", lit(True).alias("has_bars")).distinct()
    requested_fetches = filter_requested(fetches.distinct(), items).join(
        fetches_with_bars, "fetch_id", "left"
    )
    return _build_failure_records(
        requested_fetches,
        "prices",
        "fetch_id",
        _call_failure_reason().when(col("has_bars").isNull(), "no_data"),
    )


def failed_profiles(
    items: DataFrame, fetches: DataFrame, payloads: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return profile failure records for requested price fetches, using each fetch's request ID and symbol."""
    requested_fetches = filter_requested(
        fetches.select("fetch_id", "request_id", "symbol").distinct(), items
    )
    attempts = payloads.select("fetch_id", "fetch_error", "fetched_at").distinct()
    failed_attempts = attempts.join(
        profiles.filter("failed"), "fetch_id", "left_semi"
    ).join(requested_fetches, "fetch_id")
    return _build_failure_records(
        failed_attempts, "profile", "fetch_id", lit("profile_failed")
    )


def failed_pages(items: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Return failure records for requested pages that failed, had an invalid symbol, were rejected, or had no filings."""
    reason = _call_failure_reason().otherwise(
        coalesce("reason", when(size("filings") == 0, "no_data"))
    )
    return filter_requested(
        _build_failure_records(parsed_pages, "filings", "page_id", reason).distinct(),
        items,
    )


def _call_failure_reason() -> Column:
    return when(col("fetch_error").isNotNull(), "fetch_failed").when(
        ~can_name_folder(col("symbol")), BAD_SYMBOL
    )


def _build_failure_records(
    df: DataFrame, stage: str, source_id_col: str, reason: Column
) -> DataFrame:
    return df.filter(reason.isNotNull()).select(
        lit(stage).alias("stage"),
        col(source_id_col).alias("source_id"),
        "request_id",
        "symbol",
        reason.alias("reason"),
        "fetch_error",
        col("fetched_at").alias("occurred_at"),
    )
