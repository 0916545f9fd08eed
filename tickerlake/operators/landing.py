"""Serialize provider responses into raw file bodies. The latest response in each slot overwrites earlier ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    max_by,
    sort_array,
    struct,
    transform,
)

from tickerlake.functions.dates import format_fetch_time
from tickerlake.functions.json_text import serialize_records
from tickerlake.functions.slots import FILINGS, PRICES, Zone
from tickerlake.operators.pages import FILING_FIELDS, filter_pages_with_filings
from tickerlake.operators.prices import (
    FETCH_KEY,
    distinct_bars,
    normalize_bars,
    with_fetch_returns,
)
from tickerlake.operators.ranking import latest_per_key


def with_slot_keys(responses: DataFrame, zone: Zone) -> DataFrame:
    """Add the time partition keys of each response's slot, derived from ``fetched_at``."""
    return responses.withColumns(zone.slot_of(col("fetched_at")))


def latest_bars_per_slot(bars: DataFrame) -> DataFrame:
    """Return the deduplicated bars of the latest fetch in each hourly slot."""
    latest_fetches = (
        with_slot_keys(bars, PRICES)
        .groupBy(*PRICES.keys)
        .agg(F.max(struct("fetched_at", "fetch_id")).alias("fetch"))
        .select("symbol", "fetch.*")
    )
    return distinct_bars(bars).join(latest_fetches, list(FETCH_KEY), "left_semi")


def surviving_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest parsed page with filings in each daily slot, regardless of the requested form type."""
    return latest_per_key(
        with_slot_keys(filter_pages_with_filings(parsed), FILINGS),
        FILINGS.keys,
        ["fetched_at", "page_id"],
    )


def price_files(bars: DataFrame) -> DataFrame:
    """Build one JSON array per hourly slot, sorted by bar time. Its size is bounded by a single provider response."""
    return price_bodies(latest_bars_per_slot(bars))


def price_bodies(survivors: DataFrame) -> DataFrame:
    """Build one sorted JSON array per hourly slot from bars already deduplicated to one fetch per slot."""
    records = with_slot_keys(normalize_bars(with_fetch_returns(survivors)), PRICES)
    sorted_records = sort_array(
        collect_list(struct("bar_time", struct(*PRICES.record).alias("record")))
    )
    # Each slot has a single fetch. Grouping by the fetch key too reuses the shuffle from the returns calculation.
    slots = records.groupBy(*FETCH_KEY, *PRICES.keys[1:]).agg(
        _serialize_body(sorted_records["record"], PRICES)
    )
    return slots.select(*PRICES.keys, "body")


def filing_files(parsed: DataFrame) -> DataFrame:
    """Build one JSON array of filings per daily slot, in page order."""
    records = transform(
        "filings",
        lambda filing: struct(
            "symbol",
            *[filing[name].alias(name) for name in FILING_FIELDS],
            "fetch_timestamp"
        ),
    )
    timestamped_pages = surviving_pages(parsed).withColumn(
        "fetch_timestamp", format_fetch_time(col("fetched_at"))
    )
    return timestamped_pages.select(*FILINGS.keys, _serialize_body(records, FILINGS))


def slot_overwrites(bars: DataFrame) -> DataFrame:
    """Report each hourly slot's latest fetch and the number of fetches and bar times lost to overwrites."""
    bars_with_slots = with_slot_keys(bars, PRICES).withColumn(
        "fetch", struct("fetched_at", "fetch_id")
    )
    # Attribute each bar time to the last fetch containing it, so the slot's latest fetch counts exactly its own bars.
    bar_counts = (
        bars_with_slots.groupBy(*PRICES.keys, "bar_time")
        .agg(F.max("fetch").alias("fetch"))
        .unionByName(
            bars_with_slots.select(*PRICES.keys, "fetch"), allowMissingColumns=True
        )
        .groupBy(*PRICES.keys, "fetch")
        .agg(count("bar_time").alias("bars"))
    )
    retained_count = max_by("bars", "fetch")
    return bar_counts.groupBy(*PRICES.keys).agg(
        PRICES.path(col("symbol")).alias("path"),
        F.max("fetch")["fetch_id"].alias("fetch_id"),
        retained_count.alias("records"),
        (count("*") - 1).alias("replaced_fetches"),
        (F.sum("bars") - retained_count).alias("lost_bars"),
    )


def _serialize_body(records: Column, zone: Zone) -> Column:
    return serialize_records(
        records, [name for name, dtype in zone.record.items() if dtype == "double"]
    ).alias("body")
