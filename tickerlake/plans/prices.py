"""Price archive queries: daily bars, data quality checks, and risk and performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerlake.operators import (
    history,
    market,
    peers,
    profiles,
    quality,
    requests,
    sketches,
)
from tickerlake.sources.tables import read_table


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping hourly and longer fetches to the latest bar per symbol and trading day."""
    return history.daily_bars_with_versions(_read_raw_prices(spark, data_dir))


def full_history_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over each symbol's full history, avoiding nulls at fetch boundaries."""
    return history.cumulative_returns(_load_daily_bars(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str, period: str = "1mo") -> DataFrame:
    """Return each symbol's daily bars for the period ending on its latest fetch date."""
    requests_df = (
        _read_raw_prices(spark, data_dir)
        .groupBy("symbol")
        .agg(F.max("fetch_date").alias("as_of"))
    )
    return history.period_bars(
        requests_df.withColumn("period", lit(period)), _load_daily_bars(spark, data_dir)
    )


def requested_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored bars in each price fetch's lookback period and compute their returns."""
    as_of = col("fetched_at").cast("date").alias("as_of")
    requests_df = (
        read_table(spark, data_dir, "price_fetches")
        .select("fetch_id", "symbol", as_of, "period")
        .distinct()
    )
    period_bars_df = history.period_bars(requests_df, _load_daily_bars(spark, data_dir))
    return period_bars_df.select("fetch_id", "date", "symbol", "close", "daily_return")


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly and monthly bars."""
    return history.roll_up(_load_daily_bars(spark, data_dir))


def intraday_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and volume changes between hourly snapshots of the in-progress daily bar."""
    return history.intraday_changes(_read_raw_prices(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed trading days whose close was later revised by the provider."""
    return quality.bar_revisions(_read_raw_prices(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges to backfill per symbol, including trailing gaps for stale symbols."""
    return quality.missing_trading_days(_read_raw_prices(spark, data_dir))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price requests whose lookback from the archive's latest fetch date covers each symbol's gaps."""
    latest_fetch_date = (
        _read_raw_prices(spark, data_dir).agg(F.max("fetch_date")).scalar()
    )
    return requests.build_requests(
        requests.items_for_gaps(
            missing_trading_days(spark, data_dir), latest_fetch_date
        )
    )


def hourly_slot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gaps in the hourly fetch schedule per symbol and fetch date."""
    return quality.hourly_slot_gaps(_read_raw_prices(spark, data_dir))


def fetch_day_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between the trading date and the fetch date, which the combined table uses as its date."""
    return quality.fetch_day_drift(_read_raw_prices(spark, data_dir))


def frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter symbols that cause join skew, using bounded memory."""
    return sketches.frequent_symbols(_read_raw_prices(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of ingested returns per month."""
    return sketches.return_quantiles(_read_raw_prices(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's average close, highest close and volatility over a rolling 20-bar window."""
    return market.rolling_stats(_load_daily_bars(spark, data_dir))


def smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted (EWMA) volatility over each symbol's full history."""
    return market.ewma_volatility(_load_daily_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return market.max_drawdown(_load_daily_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return market.top_movers(_load_daily_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the market return."""
    return market.market_beta(_load_daily_bars(spark, data_dir))


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return and breadth of each sector."""
    return market.sector_returns(
        _load_daily_bars(spark, data_dir), _load_current_profiles(spark, data_dir)
    )


def sector_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market cap, P/E ratio and dividend yield by industry, by sector and overall."""
    return profiles.valuation(_load_current_profiles(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five industry peers by return correlation."""
    return peers.correlated_peers(
        _load_daily_bars(spark, data_dir), _load_current_profiles(spark, data_dir)
    )


def _read_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_prices")


def _load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_bars(_read_raw_prices(spark, data_dir))


def _load_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.current_profiles(read_table(spark, data_dir, "profile_payloads"))
