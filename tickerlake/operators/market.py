"""Risk and performance metrics over daily bars."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    covar_pop,
    floor,
    lit,
    min_by,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickerlake.operators.history import (
    BAR_KEY,
    symbol_date_window,
    daily_returns,
    with_returns,
)
from tickerlake.operators.medians import exact_median
from tickerlake.operators.ranking import top_per_key
from tickerlake.sources.scratch import materialize

MIN_RETURNS = 30


def rolling_stats(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute rolling mean close, maximum close and return volatility. Each is null until its window is full."""
    rolling_window = symbol_date_window().rowsBetween(1 - window_size, 0)
    row_number = F.row_number().over(symbol_date_window())
    return with_returns(bars).select(
        *BAR_KEY,
        "close",
        when(row_number >= window_size, avg("close").over(rolling_window)).alias(
            "average_close"
        ),
        when(row_number >= window_size, F.max("close").over(rolling_window)).alias(
            "highest_close"
        ),
        when(
            row_number > window_size, stddev_samp("daily_return").over(rolling_window)
        ).alias("volatility"),
    )


def ewma_volatility(bars: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the square root of ``variance = decay * previous + (1 - decay) * return ** 2`` over each symbol's history.

    Dividing the n-th term by ``decay ** n`` turns the recurrence into a running sum. To avoid overflow,
    the exponent resets for each block of bars, and the totals of earlier blocks are carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_length = max(1, int(math.log(1e-30, decay)))
    position = col("position")
    block_offset = col("position") % block_length
    weight = when(position == 0, 1.0).otherwise(1 - decay)
    block_window = Window.partitionBy("symbol", "block").orderBy("date")
    block_variance = F.sum(
        weight * col("daily_return") ** 2 / F.pow(decay, block_offset)
    ).over(block_window) * F.pow(decay, block_offset)
    block_totals = collect_list(
        when(block_offset == block_length - 1, col("own_block"))
    ).over(symbol_date_window().rowsBetween(Window.unboundedPreceding, -1))
    prior_variance = aggregate(
        "block_totals",
        lit(0.0),
        lambda acc, block_total: acc * decay**block_length + block_total,
    )
    return (
        daily_returns(bars)
        .withColumn("position", F.row_number().over(symbol_date_window()) - 1)
        .withColumn("block", floor(position / block_length))
        .withColumn("own_block", block_variance)
        .withColumn("block_totals", block_totals)
        .select(
            *BAR_KEY,
            "daily_return",
            sqrt(
                col("own_block") + prior_variance * F.pow(decay, block_offset + 1)
            ).alias("volatility"),
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown in percent, with its peak, trough and recovery dates."""
    close = col("close")
    date = col("date")
    peak = col("peak")
    drawdown = (peak - close) / peak * 100
    full_history_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_drawdown_row = min_by(
        struct(drawdown.alias("drawdown"), date, peak), struct(-drawdown, date)
    )
    trough = col("trough")

    def find_first_date(condition):
        return F.min(when((trough.drawdown > 0) & condition, date))

    return (
        bars.withColumn("peak", F.max(close).over(symbol_date_window()))
        .withColumn("trough", max_drawdown_row.over(full_history_window))
        .groupBy("symbol")
        .agg(
            F.max(trough.drawdown).alias("max_drawdown"),
            find_first_date(close == trough.peak).alias("peak_date"),
            find_first_date(date == trough.date).alias("trough_date"),
            find_first_date((date > trough.date) & (close >= trough.peak)).alias(
                "recovery_date"
            ),
        )
    )


def top_movers(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` gainers and top ``count`` losers for each date."""
    movers = (
        daily_returns(bars)
        .filter(col("daily_return") != 0)
        .withColumn("side", when(col("daily_return") > 0, "gain").otherwise("loss"))
    )
    ranked = top_per_key(
        movers, ["date", "side"], [F.abs("daily_return").desc(), "symbol"], count
    )
    return ranked.select("date", "side", "place", "symbol", "close", "daily_return")


def sector_returns(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute market breadth and the equal-weighted and cap-weighted mean returns per sector and date."""
    daily_return = col("daily_return")
    weight = when(col("market_cap") > 0, col("market_cap"))
    return (
        daily_returns(bars)
        .join(profiles.select("symbol", "sector", "market_cap"), "symbol", "left")
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("symbols"),
            count_if(daily_return > 0).alias("advancing"),
            count_if(daily_return < 0).alias("declining"),
            avg(daily_return).alias("mean_return"),
            (F.sum(weight * daily_return) / F.sum(weight)).alias("weighted_return"),
        )
    )


def market_beta(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the market return, defined as the daily median."""
    returns = materialize(daily_returns(bars).drop("close"), "returns")
    symbol_return = col("daily_return")
    market_return = col("median")
    # Comparing min and max detects a constant series exactly; rounding can leave its variance slightly above 0.
    market_variance = when(
        F.min(market_return) < F.max(market_return), var_pop(market_return)
    )
    symbol_variance = when(
        F.min(symbol_return) < F.max(symbol_return), var_pop(symbol_return)
    )
    covariance = covar_pop(symbol_return, market_return)
    beta = try_divide(covariance, market_variance)
    return (
        # The medians have one row per date, so they are small enough to broadcast.
        returns.join(broadcast(exact_median(returns, ["date"], "daily_return")), "date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            beta.alias("beta"),
            (avg(symbol_return) - beta * avg(market_return)).alias("alpha"),
            try_divide(covariance, sqrt(market_variance * symbol_variance)).alias(
                "correlation"
            ),
        )
        .filter(col("days") >= min_returns)
    )
