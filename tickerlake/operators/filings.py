"""Deduplicate raw filing records to one current record per symbol and URL, and analyze the filing archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc_nulls_last,
    explode,
    floor,
    lead,
    left,
    length,
    lit,
    make_date,
    max_by,
    percentile,
    sequence,
    struct,
    trim,
    upper,
    when,
    year,
)

from tickerlake.functions.dates import read_day, read_time
from tickerlake.operators.components import connected_components
from tickerlake.operators.history import RECORD_RECENCY_COLUMNS
from tickerlake.operators.joins import as_of_join, skew_splittable_join
from tickerlake.operators.ranking import latest_per_key, top_per_key

FILING_KEY = ("symbol", "filing_url")
DESCRIPTION_COLUMNS = ("company_name", "filing_type", "filing_date")

# Form types and the suffix that marks an amendment.
QUARTERLY_REPORT = "10-Q"
ANNUAL_REPORT = "10-K"
AMENDMENT_SUFFIX = "/A"


def current_filings(records: DataFrame) -> DataFrame:
    """Return the latest raw record per symbol and URL, with ``filing_date`` parsed to a date (null if invalid)."""
    records_with_url = _with_fetch_time(records).filter(col("filing_url").isNotNull())
    return _with_filing_day(
        latest_per_key(records_with_url, FILING_KEY, RECORD_RECENCY_COLUMNS).select(
            *FILING_KEY, *DESCRIPTION_COLUMNS
        )
    )


def dated_filings(records: DataFrame) -> DataFrame:
    """Return the current filings that have a valid filing date."""
    return current_filings(records).filter(col("filing_date").isNotNull())


def filing_index(records: DataFrame) -> DataFrame:
    """Return the current filings with their first and last fetch dates and distinct record counts."""
    fetch_stats = records.groupBy(*FILING_KEY).agg(
        F.min("fetch_date").alias("first_seen"),
        F.max("fetch_date").alias("last_seen"),
        count_distinct("record_id").alias("sightings"),
    )
    return current_filings(records).join(fetch_stats, list(FILING_KEY))


def filter_by_form(
    filings: DataFrame, filing_type: str, prefix: bool = False
) -> DataFrame:
    """Filter filings by exact form type or, if ``prefix`` is set, by prefix (e.g. to include amendments)."""
    form = col("filing_type")
    return filings.filter(
        form.startswith(filing_type) if prefix else form == filing_type
    )


def newest_filings(filings: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most recent current filings per symbol, ranking null dates last."""
    top_filings = top_per_key(
        filings, ["symbol"], [desc_nulls_last("filing_date"), "filing_url"], count
    )
    return top_filings.select(
        "symbol", "place", "filing_date", "filing_url", "company_name"
    )


def cadence(filings: DataFrame) -> DataFrame:
    """Count dated filings by symbol, quarter and form category, zero-filling gaps between quarters."""
    form = coalesce("filing_type", lit(""))
    form_categories = {
        "quarterly_reports": form == QUARTERLY_REPORT,
        "annual_reports": form == ANNUAL_REPORT,
        "amendments": form.endswith(AMENDMENT_SUFFIX),
        "other_filings": ~(
            form.isin(QUARTERLY_REPORT, ANNUAL_REPORT) | form.endswith(AMENDMENT_SUFFIX)
        ),
    }
    quarter = col("quarter")
    next_quarter = lead(quarter).over(Window.partitionBy("symbol").orderBy(quarter))
    return (
        filings.groupBy(
            "symbol",
            (year("filing_date") * 4 + F.quarter("filing_date") - 1).alias("quarter"),
        )
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in form_categories.items()
            ]
        )
        .withColumn("until", coalesce(next_quarter - 1, quarter))
        .withColumn("shown", explode(sequence(quarter, "until")))
        .select(
            "symbol",
            make_date(floor(col("shown") / 4), col("shown") % 4 * 3 + 1, lit(1)).alias(
                "quarter_start"
            ),
            *[
                when(col("shown") == quarter, col(name)).otherwise(0).alias(name)
                for name in form_categories
            ],
        )
    )


def amendment_links(filings: DataFrame) -> DataFrame:
    """Link each dated amendment to the latest filing of its base form on or before the amendment date."""
    form = col("filing_type")
    join_keys = ["symbol", "base_form"]
    amendments = filings.filter(form.endswith(AMENDMENT_SUFFIX)).withColumn(
        "base_form", left(form, length(form) - len(AMENDMENT_SUFFIX))
    )
    originals = filings.groupBy("symbol", form.alias("base_form"), "filing_date").agg(
        F.min("filing_url").alias("original_url"),
        col("filing_date").alias("original_date"),
    )
    links = as_of_join(
        amendments.select(*join_keys, "filing_date").distinct(),
        originals,
        join_keys,
        "filing_date",
    )
    return skew_splittable_join(amendments, links, [*join_keys, "filing_date"]).select(
        *FILING_KEY,
        "filing_type",
        "filing_date",
        "original_url",
        datediff("filing_date", "original_date").alias("days_after"),
    )


def discovery_lag(records: DataFrame) -> DataFrame:
    """Summarize days from filing to first fetch by form type, excluding filings before a symbol's first fetch."""
    first_fetch_dates = records.groupBy("symbol").agg(
        F.min("fetch_date").alias("followed_since")
    )
    lag, filing_count = col("lag"), col("count")
    return (
        skew_splittable_join(filing_index(records), first_fetch_dates, ["symbol"])
        .filter(col("filing_date") >= col("followed_since"))
        # Lags are whole days, so pre-aggregating lets the median run on a small histogram instead of every filing.
        .groupBy("filing_type", datediff("first_seen", "filing_date").alias("lag"))
        .count()
        .groupBy("filing_type")
        .agg(
            F.sum(filing_count).alias("filings"),
            F.sum(when(lag <= 1, filing_count).otherwise(0)).alias("within_one_day"),
            (F.sum(lag * filing_count) / F.sum(filing_count)).alias("mean_lag"),
            percentile(lag, 0.5, filing_count).alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def name_history(records: DataFrame) -> DataFrame:
    """Return the company names each symbol has filed under (case-insensitive) and flag the current one."""
    recency = struct("fetch_date", *RECORD_RECENCY_COLUMNS)
    names = (
        _with_fetch_time(records)
        .withColumn("name", upper(trim("company_name")))
        .filter(trim("company_name") != "")
        .groupBy("symbol", "name")
        .agg(
            F.min("fetch_date").alias("first_seen"),
            F.max("fetch_date").alias("last_seen"),
            count_distinct("fetch_date").alias("days_seen"),
            F.max(recency).alias("recency"),
        )
    )
    current_names = names.groupBy("symbol").agg(
        max_by("name", "recency").alias("name"), lit(True).alias("is_current")
    )
    return (
        names.drop("recency")
        .join(current_names, ["symbol", "name"], "left")
        .fillna({"is_current": False})
    )


def issuer_groups(records: DataFrame) -> DataFrame:
    """Group symbols into connected components by shared filing URL, each labeled with its minimum symbol."""
    symbol_urls = records.filter(col("filing_url") != "").select(*FILING_KEY).distinct()
    # An edge from each symbol to its URL's minimum symbol connects them all without generating every pair.
    shared_urls = (
        symbol_urls.groupBy("filing_url")
        .agg(F.min("symbol").alias("smallest"), F.count("*").alias("symbols"))
        .filter(col("symbols") > 1)
    )
    non_root_nodes = connected_components(
        skew_splittable_join(symbol_urls, shared_urls, ["filing_url"]).select(
            "symbol", "smallest"
        )
    )
    group_sizes = non_root_nodes.groupBy("root").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = skew_splittable_join(non_root_nodes, group_sizes, ["root"]).unionByName(
        group_sizes.withColumn("node", col("root"))
    )
    return (
        records.select("symbol")
        .distinct()
        .join(members, col("symbol") == col("node"), "left")
        .select(
            "symbol",
            coalesce("root", "symbol").alias("group_symbol"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _with_fetch_time(records: DataFrame) -> DataFrame:
    return records.withColumn("fetch_timestamp", read_time(col("fetch_timestamp")))


def _with_filing_day(filings: DataFrame) -> DataFrame:
    return filings.withColumn("filing_date", read_day(col("filing_date")))
