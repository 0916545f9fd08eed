"""Ingestion reports: one result per requested symbol and one status per request.

A failed fetch does not mark its symbol as failed. The status is still ``success``, with zero records and
the error message in ``detail``.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    format_string,
    lit,
    size,
    when,
)

from tickerlake.functions.slots import can_name_folder
from tickerlake.operators.failures import BAD_SYMBOL
from tickerlake.operators.profiles import ATTRIBUTES
from tickerlake.operators.ranking import latest_per_key

_ITEM_KEY = ["request_id", "symbol_pos"]
# Fetch timestamps and profile errors are stored with the results but not returned to the caller.
AUDIT_COLUMNS = ("fetched_at", "profile_fetched_at", "profile_error")


def price_results(
    items: DataFrame,
    fetches: DataFrame,
    bars: DataFrame,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return the bar count, error and optional profile from the latest fetch of each price work item."""
    bar_counts = bars.groupBy("fetch_id").agg(
        count_distinct("bar_time").alias("records")
    )
    responses = (
        latest_per_key(fetches, _ITEM_KEY, ["fetched_at", "fetch_id"])
        .select(
            *_ITEM_KEY, "fetch_id", "fetched_at", col("fetch_error").alias("detail")
        )
        .join(bar_counts, "fetch_id", "left")
    )
    if profiles is None:
        return _build_item_results(items, responses)
    rename_map = {
        "failed": "profile_failed",
        "fetch_timestamp": "profile_fetched_at",
        "error": "profile_error",
    }
    profile_details = profiles.select(
        "fetch_id", *ATTRIBUTES, *rename_map
    ).withColumnsRenamed(rename_map)
    return _build_item_results(
        items,
        responses.join(profile_details, "fetch_id", "left"),
        *ATTRIBUTES,
        *rename_map.values(),
    )


def filing_results(items: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Return the filings from the latest page of each filing work item, or the reason there are none."""
    responses = latest_per_key(
        parsed_pages, _ITEM_KEY, ["fetched_at", "page_id"]
    ).select(
        *_ITEM_KEY,
        "fetched_at",
        size("filings").cast("bigint").alias("records"),
        coalesce("fetch_error", "reason").alias("detail"),
        "filings",
    )
    return _build_item_results(
        items, responses, coalesce("filings", array()).alias("filings")
    )


def mark_unwritable_symbols(results: DataFrame) -> DataFrame:
    """Mark symbols that are invalid directory names as ``error``, since their records were fetched but not written."""
    is_unwritable = ~can_name_folder(col("symbol"))
    overrides = {"status": "error", "detail": BAD_SYMBOL}
    return results.withColumns(
        {
            name: when(is_unwritable, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def request_statuses(parsed_requests: DataFrame, *results: DataFrame) -> DataFrame:
    """Return one response per request: 200 with symbol and record counts, or 500 with an error."""
    record_counts = reduce(
        DataFrame.union, [result.select("request_id", "records") for result in results]
    )
    totals = record_counts.groupBy("request_id").agg(F.sum("records").alias("records"))
    is_valid = col("error").isNull()
    return parsed_requests.join(totals, "request_id", "left").select(
        "request_id",
        "job",
        when(is_valid, 200).otherwise(500).alias("status_code"),
        when(is_valid, format_string("Processed %d symbols", size("symbols"))).alias(
            "message"
        ),
        when(is_valid, coalesce("records", lit(0))).alias("records"),
        "error",
    )


def _build_item_results(
    items: DataFrame, responses: DataFrame, *extra_columns
) -> DataFrame:
    return items.join(responses, _ITEM_KEY, "left").select(
        *_ITEM_KEY,
        "symbol",
        lit("success").alias("status"),
        coalesce("records", lit(0)).alias("records"),
        "detail",
        *extra_columns,
        "fetched_at",
    )
