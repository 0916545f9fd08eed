"""Deduplicate, normalize and validate bars from the price provider."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, greatest, lag, least, when

from tickerlake.functions.dates import format_bar_time, format_fetch_time
from tickerlake.functions.numbers import finite_or_null, percent_change, whole_number
from tickerlake.schemas import BAR_COLUMNS, PRICE_COLUMNS

FETCH_KEY = ("fetch_id", "symbol", "fetched_at")


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars within each fetch."""
    return bars.select(*FETCH_KEY, "bar_time", *BAR_COLUMNS).distinct()


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Add the ``date`` and ``fetch_timestamp`` string columns used in price records."""
    return bars.withColumns(
        {
            "date": format_bar_time(col("bar_time")),
            "fetch_timestamp": format_fetch_time(col("fetched_at")),
        }
    )


def with_fetch_returns(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and add ``daily_return``, the percent change from the previous close in the same fetch.

    The return is null for the first bar of each fetch and when the previous close is zero or null.
    """
    previous_close = lag("close").over(
        Window.partitionBy(*FETCH_KEY).orderBy("bar_time")
    )
    return distinct_bars(bars).withColumn(
        "daily_return", percent_change(col("close"), previous_close)
    )


def price_history(bars: DataFrame) -> DataFrame:
    """Convert fetched bars to price records with integer volumes."""
    return normalize_bars(with_fetch_returns(bars)).select(
        "fetch_id",
        "bar_time",
        "symbol",
        "date",
        *PRICE_COLUMNS,
        whole_number(col("volume")).alias("volume"),
        "daily_return",
        "fetch_timestamp",
    )


def check_bars(bars: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each bar's first validation failure, or null if it passes all checks."""
    is_complete = reduce(
        and_, [finite_or_null(col(column)).isNotNull() for column in BAR_COLUMNS]
    )
    is_outside_range = (greatest("open", "close") > col("high")) | (
        least("open", "close") < col("low")
    )
    return bars.withColumn(
        "reason",
        when(~is_complete, "missing_value")
        .when(least(*PRICE_COLUMNS) <= 0, "price_not_positive")
        .when(col("volume") < 0, "negative_volume")
        .when(is_outside_range, "outside_range"),
    )
