"""Deduplicate raw price records to one current bar per symbol and trading day, and derive returns and rollups."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    first,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from tickerlake.functions.dates import read_day, read_time
from tickerlake.functions.numbers import (
    finite_or_null,
    is_positive,
    percent_change,
    whole_number,
)
from tickerlake.operators.joins import salted_lookup_join
from tickerlake.operators.ranking import latest_per_key
from tickerlake.schemas import BAR_COLUMNS

BAR_KEY = ("symbol", "date")
RECORD_RECENCY_COLUMNS = ("fetch_timestamp", "record_id")


def symbol_date_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. One bar per day bounds the partition size, even for hot symbols."""
    return Window.partitionBy("symbol").orderBy("date")


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep the raw price records that have a parseable trading date and a finite, positive close."""
    return (
        prices.filter(is_positive(col("close")))
        .withColumns(
            {
                "date": read_day(col("date")),
                "fetch_timestamp": read_time(col("fetch_timestamp")),
            }
        )
        .filter(col("date").isNotNull())
    )


def daily_bars(prices: DataFrame) -> DataFrame:
    """Return the latest valid record per symbol and date, so a refetch without a close never replaces valid data."""
    return latest_per_key(filter_valid_prices(prices), BAR_KEY, RECORD_RECENCY_COLUMNS)


def daily_bars_with_versions(prices: DataFrame) -> DataFrame:
    """Return daily bars with an integer volume and ``versions``, the count of distinct valid records per bar."""
    version_counts = (
        filter_valid_prices(prices)
        .groupBy(*BAR_KEY)
        .agg(count_distinct("record_id").alias("versions"))
    )
    bars = daily_bars(prices).select(
        *BAR_KEY, "record_id", *BAR_COLUMNS, "fetch_timestamp"
    )
    return bars.join(version_counts, list(BAR_KEY)).withColumn(
        "volume", whole_number(col("volume"))
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Set ``daily_return`` to the percent change from the symbol's previous bar, regardless of date gaps."""
    return bars.withColumn(
        "daily_return",
        percent_change(col("close"), lag("close").over(symbol_date_window())),
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return the symbol, date, close and daily return of every bar except each symbol's first."""
    return (
        with_returns(bars)
        .filter(col("daily_return").isNotNull())
        .select(*BAR_KEY, "close", "daily_return")
    )


def cumulative_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's daily return and its cumulative return since the symbol's first bar."""
    return with_returns(bars).select(
        *BAR_KEY,
        "close",
        lag("date").over(symbol_date_window()).alias("previous_date"),
        "daily_return",
        percent_change(col("close"), first("close").over(symbol_date_window())).alias(
            "total_return"
        ),
    )


def roll_up(bars: DataFrame, grains: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Aggregate daily bars to each of ``grains``, which must be units ``trunc`` supports. Weeks start on Monday."""
    periods = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in grains
    ]
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open", "date").alias("open"),
            F.max(finite_or_null(col("high"))).alias("high"),
            F.min(finite_or_null(col("low"))).alias("low"),
            max_by("close", "date").alias("close"),
            F.sum(finite_or_null(col("volume"))).alias("volume"),
            count("*").alias("bars"),
        )
    )


def intraday_changes(prices: DataFrame) -> DataFrame:
    """Compute close and volume changes between consecutive hourly snapshots fetched on the bar's own date."""
    intraday_prices = filter_valid_prices(prices).filter(
        col("date") == col("fetch_date")
    )
    hourly_window = Window.partitionBy(*BAR_KEY).orderBy("hour")
    volume = finite_or_null(col("volume"))
    return latest_per_key(
        intraday_prices, [*BAR_KEY, "hour"], RECORD_RECENCY_COLUMNS
    ).select(
        *BAR_KEY,
        "hour",
        "close",
        lag("hour").over(hourly_window).alias("previous_hour"),
        percent_change(col("close"), lag("close").over(hourly_window)).alias(
            "price_change"
        ),
        (volume - lag(volume).over(hourly_window)).alias("volume_change"),
    )


def period_bars(
    requests: DataFrame, bars: DataFrame, requests_per_task: int = 1_000
) -> DataFrame:
    """Expand each request (``symbol``, ``as_of`` date, ``period``) into the daily bars in its lookback period.

    ``5d`` means the last five bars up to that date, regardless of age; ``3mo`` and ``1y`` mean calendar months
    and years. Any other period format yields no rows. The first bar of each period has a null return.
    """
    requests = requests.filter(col("period").rlike(r"^\d{1,3}(d|mo|y)\z"))
    series_cols = ("date", "close", "daily_return")
    sorted_bars = sort_array(collect_list(struct(*series_cols)))
    series = (
        with_returns(bars)
        .groupBy("symbol")
        .agg(*[sorted_bars[name].alias(name) for name in series_cols])
    )
    period_length = regexp_extract("period", r"\d+", 0).cast("int")
    months = when(col("period").endswith("y"), 12 * period_length).otherwise(
        period_length
    )
    available_bar_count = col("known")
    period_bar_count = col("covered")

    def count_bars_up_to(date_col: str) -> Column:
        return size(F.filter("date", lambda date: date <= col(date_col)))

    bars_in_period = arrays_zip(
        *[
            F.slice(
                name, available_bar_count - period_bar_count + 1, period_bar_count
            ).alias(name)
            for name in series_cols
        ]
    )
    return (
        salted_lookup_join(
            requests,
            series.withColumnRenamed("symbol", "owner"),
            {"symbol": "owner"},
            requests_per_task,
        )
        .withColumns(
            {
                "known": count_bars_up_to("as_of"),
                "day_before": add_months("as_of", -months),
            }
        )
        .withColumn(
            "covered",
            when(
                col("period").endswith("d"), least(period_length, available_bar_count)
            ).otherwise(available_bar_count - count_bars_up_to("day_before")),
        )
        .select(*requests.columns, posexplode(bars_in_period).alias("position", "bar"))
        .withColumn("daily_return", when(col("position") > 0, col("bar.daily_return")))
        .select(*requests.columns, "bar.date", "bar.close", "daily_return")
    )
