"""Build company profiles from the JSON payloads that follow each price fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, when

from tickerlake.functions.binding import evaluate_once
from tickerlake.functions.json_text import as_number, as_string, field, parse_object
from tickerlake.operators.medians import exact_median
from tickerlake.operators.ranking import latest_per_key
from tickerlake.operators.runs import number_runs
from tickerlake.sources.scratch import materialize

# Maps each profile column to the provider's key and the parser for its expected JSON type.
ATTRIBUTES = {
    "name": ("longName", as_string),
    "sector": ("sector", as_string),
    "industry": ("industry", as_string),
    "market_cap": ("marketCap", as_number),
    "pe_ratio": ("trailingPE", as_number),
    "dividend_yield": ("dividendYield", as_number),
}
SUMMARY = {"summary": ("longBusinessSummary", as_string)}

_RECENCY_COLUMNS = ("fetch_timestamp", "fetch_id")


def parse_profiles(payloads: DataFrame, with_summary: bool = False) -> DataFrame:
    """Parse profile attributes from each payload, setting ``error`` for failed fetches and malformed payloads."""
    attributes = ATTRIBUTES | SUMMARY if with_summary else ATTRIBUTES
    payload = when(col("fetch_error").isNull(), col("payload"))
    parsed = col("parsed")
    return payloads.withColumn(
        "parsed",
        evaluate_once(parse_object(payload, [key for key, _ in attributes.values()])),
    ).select(
        "fetch_id",
        "symbol",
        *[
            parser(field(parsed, key)).alias(column)
            for column, (key, parser) in attributes.items()
        ],
        col("fetched_at").alias("fetch_timestamp"),
        parsed.isNull().alias("failed"),
        coalesce(
            "fetch_error", when(parsed.isNull(), "The payload is not a JSON object")
        ).alias("error"),
    )


def company_profiles(payloads: DataFrame) -> DataFrame:
    """Return one profile per fetch, deduplicating after parsing to avoid shuffling raw payloads."""
    return parse_profiles(payloads).distinct()


def current_profiles(payloads: DataFrame, with_summary: bool = False) -> DataFrame:
    """Return the latest successfully parsed profile for each symbol."""
    return latest_per_key(
        parse_profiles(payloads, with_summary).filter(~col("failed")),
        ["symbol"],
        _RECENCY_COLUMNS,
    )


def profile_versions(payloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name, sector and industry per symbol. Current rows have a null ``valid_to``."""
    tracked_columns = ("name", "sector", "industry")
    profiles = (
        parse_profiles(payloads)
        .filter(~col("failed"))
        .select("symbol", *_RECENCY_COLUMNS, *tracked_columns)
    )
    versions = number_runs(
        profiles.distinct(), ["symbol"], _RECENCY_COLUMNS, tracked_columns
    ).select(
        "symbol",
        col("run").cast("int").alias("version"),
        *tracked_columns,
        col("start.fetch_timestamp").alias("valid_from"),
        col("rows").alias("fetches"),
    )
    end_times = versions.select(
        "symbol",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["symbol", "version"], "left").select(
        "symbol", "version", *tracked_columns, "valid_from", "valid_to", "fetches"
    )


def valuation(profiles: DataFrame) -> DataFrame:
    """Roll up market cap, P/E ratio and dividend yield of current profiles by industry, sector and grand total."""
    keys = ["level", "sector", "industry"]
    metric_columns = ["market_cap", "pe_ratio", "dividend_yield"]
    level = col("level")
    profiles_by_level = (
        materialize(profiles.select("sector", "industry", *metric_columns), "profiles")
        .withColumn("level", explode(lit(["industry", "sector", "total"])))
        .withColumn("sector", when(level != "total", col("sector")))
        .withColumn("industry", when(level == "industry", col("industry")))
    )
    # Emit the total row even when there are no profiles.
    total_row = profiles.sparkSession.range(0, 1, 1, 1).select(
        lit("total").alias("level")
    )
    return (
        profiles_by_level.withColumn("is_member", lit(True))
        .unionByName(
            exact_median(profiles_by_level, keys, "pe_ratio"), allowMissingColumns=True
        )
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("is_member").alias("symbols"),
            F.sum("market_cap").alias("total_market_cap"),
            F.max("median").alias("median_pe"),
            avg("dividend_yield").alias("mean_dividend_yield"),
        )
    )
