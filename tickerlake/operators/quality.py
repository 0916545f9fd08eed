"""Data quality checks for the price archive: revisions, gaps, missed fetches and fetch date drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    element_at,
    get,
    lag,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tickerlake.functions.dates import read_day
from tickerlake.functions.numbers import percent_change
from tickerlake.operators.history import (
    BAR_KEY,
    RECORD_RECENCY_COLUMNS,
    symbol_date_window,
    filter_valid_prices,
)
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.operators.runs import count_changes


def bar_revisions(prices: DataFrame) -> DataFrame:
    """Find completed daily bars whose close changed between fetches, e.g. after a split or correction."""
    completed_bars = filter_valid_prices(prices).filter(col("fetch_date") > col("date"))
    revised_keys = (
        completed_bars.groupBy(*BAR_KEY)
        .agg((F.min("close") < F.max("close")).alias("revised"))
        .filter("revised")
    )
    observations = skew_splittable_join(
        completed_bars.select(*BAR_KEY, *RECORD_RECENCY_COLUMNS, "close"),
        revised_keys,
        BAR_KEY,
        "left_semi",
    )
    return count_changes(
        observations.distinct(), BAR_KEY, RECORD_RECENCY_COLUMNS, "close"
    ).select(
        *BAR_KEY,
        col("rows").alias("sightings"),
        "changes",
        col("first").alias("first_close"),
        col("last").alias("last_close"),
        percent_change(col("last"), col("first")).alias("change_pct"),
    )


def missing_trading_days(prices: DataFrame) -> DataFrame:
    """Find ranges of missing trading days per symbol. A trading day is a date on which any symbol has a bar."""
    bar_dates = filter_valid_prices(prices).select(*BAR_KEY).distinct()
    next_bar = lead(struct("position", "day_before")).over(symbol_date_window())
    return (
        # The calendar has only one row per trading day, so it is safe to broadcast.
        bar_dates.join(broadcast(_market_calendar(bar_dates)), "date")
        .withColumn("next_bar", next_bar)
        .select(
            "symbol",
            col("day_after").alias("gap_start"),
            coalesce("next_bar.day_before", "last_day").alias("gap_end"),
            (coalesce("next_bar.position", "days") - col("position") - 1)
            .cast("bigint")
            .alias("missing_days"),
            col("next_bar").isNull().alias("ongoing"),
        )
        .filter(col("missing_days") > 0)
    )


def _market_calendar(bar_dates: DataFrame) -> DataFrame:
    position = col("position")
    return (
        bar_dates.select("date")
        .distinct()
        .agg(sort_array(collect_list("date")).alias("calendar"))
        .select("calendar", posexplode("calendar").alias("position", "date"))
        .select(
            "date",
            "position",
            get("calendar", position - 1).alias("day_before"),
            get("calendar", position + 1).alias("day_after"),
            element_at("calendar", -1).alias("last_day"),
            size("calendar").alias("days"),
        )
    )


def hourly_slot_gaps(prices: DataFrame) -> DataFrame:
    """Count the ingested hourly slots and the missing hours between them, per symbol and fetch date."""
    hour_window = Window.partitionBy("symbol", "fetch_date").orderBy("hour")
    return (
        prices.select("symbol", "fetch_date", "hour")
        .distinct()
        .withColumn(
            "missed", coalesce(col("hour") - lag("hour").over(hour_window) - 1, lit(0))
        )
        .groupBy("symbol", "fetch_date")
        .agg(
            count("*").cast("int").alias("slots"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.sum("missed").cast("int").alias("missed_hours"),
            F.max("missed").alias("longest_gap"),
        )
    )


def fetch_day_drift(prices: DataFrame) -> DataFrame:
    """Return the distribution of records by lag in days between trading date and fetch date."""
    total_records = prices.agg(count("*")).scalar()
    return (
        prices.groupBy(datediff("fetch_date", read_day(col("date"))).alias("lag_days"))
        .agg(count("*").alias("records"), count_distinct("symbol").alias("symbols"))
        .withColumn("share", col("records") / total_records)
    )
