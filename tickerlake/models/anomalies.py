"""Anomaly scores for daily bars, with a classification of the likely cause.

Per-symbol baselines use medians, which are robust to the anomalies themselves. For a symbol with a short
history, the spread estimate is shrunk towards the market's.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    exp,
    get,
    greatest,
    last,
    least,
    lit,
    log,
    median,
    shiftright,
    size,
    sort_array,
    when,
)

from tickerlake.functions.numbers import finite_or_null, is_positive
from tickerlake.operators.history import BAR_KEY, symbol_date_window
from tickerlake.operators.joins import as_of_join
from tickerlake.sources.scratch import materialize

ANOMALY_THRESHOLD = 4.0
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 8, 10, 20)

_FEATURES = ("move", "log_volume")
# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# Shrinkage weight of the market spread, as an equivalent number of bars.
_MARKET_WEIGHT = 10
_MIN_SPREAD = 1e-4
# A close is a spike if it is off by over 1.5x from otherwise stable neighbours, or suggests a unit mismatch.
_SPIKE_THRESHOLD = math.log(1.5)
_UNIT_MISMATCH_THRESHOLD = math.log(30)
# Bars on each side of the rolling median window. Tolerates errors lasting up to half this many bars.
_NEIGHBOURS = 10
_FILING_DAYS = 4


def score_bars(
    bars: DataFrame,
    filings: DataFrame,
    restated: DataFrame | None = None,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute robust z-scores of price move and volume for each daily bar, and assign a ``verdict``.

    * ``glitch``: the bar is internally inconsistent, or its close is a spike relative to the rolling median;
    * ``split``: a level shift where the provider ``restated`` closes (a table of symbols and dates), or one that
      matches a common split ratio. Near a filing, a ratio match also requires an inverse shift in volume;
    * ``filing_move``: an anomalous bar on or shortly after a known filing date;
    * ``unexplained``: any other anomalous bar;
    * ``normal``: all remaining bars. The move after a spike is measured from the last non-spike close.
    """
    is_restated = lit(False)
    if restated is not None:
        bars = bars.join(
            restated.select(*BAR_KEY, lit(True).alias("restated")).distinct(),
            list(BAR_KEY),
            "left",
        )
        is_restated = col("restated").eqNullSafe(True)
    features = materialize(
        _with_baseline_stats(
            _build_features(bars.withColumn("restated", is_restated), filings)
        ),
        "bar-features",
    )
    spreads = {name: _spread(features, name) for name in _FEATURES}
    move_score, volume_score = (
        F.abs(col(name) - col(f"{name}_centre")) / spreads[name] for name in _FEATURES
    )
    abs_move = F.abs("move")
    ratio_distance = least(
        *[F.abs(abs_move - math.log(ratio)) for ratio in SPLIT_RATIOS]
    )
    ratio_matches = ratio_distance <= least(threshold * spreads["move"], abs_move / 5)
    volume_matches = F.abs(col("volume_shift") + col("move")) <= abs_move / 2
    is_split = col("restated") | ratio_matches & (~col("near_filing") | volume_matches)
    verdict = (
        when(col("inconsistent") | col("spike"), "glitch")
        .when((col("move_score") >= threshold) & is_split, "split")
        .when(col("score") < threshold, "normal")
        .when(col("near_filing"), "filing_move")
        .otherwise("unexplained")
    )
    min_score = when(col("inconsistent") | col("spike"), threshold).otherwise(0.0)
    return (
        features.withColumns({"move_score": move_score, "volume_score": volume_score})
        .withColumn("score", greatest("move_score", "volume_score", min_score))
        .select(
            *BAR_KEY,
            "close",
            "move_score",
            "volume_score",
            "score",
            "near_filing",
            verdict.alias("verdict"),
        )
    )


def _build_features(bars: DataFrame, filings: DataFrame) -> DataFrame:
    filing_dates = filings.select(
        "symbol", col("filing_date").alias("date"), "filing_date"
    ).distinct()
    high, low, volume = (
        finite_or_null(col(name)) for name in ("high", "low", "volume")
    )
    is_inconsistent = (
        (high < low) | (col("close") > high) | (col("close") < low) | (volume < 0)
    )
    base_features = bars.select(
        *BAR_KEY,
        "close",
        "restated",
        when(is_positive(col("volume")), log("volume")).alias("log_volume"),
        is_inconsistent.eqNullSafe(True).alias("inconsistent"),
    )
    log_close = log("close")
    log_volume = col("log_volume")
    jump = F.abs(log_close - _rolling_median(log_close, -_NEIGHBOURS, _NEIGHBOURS))
    drift = F.abs(
        _rolling_median(log_close, 1, _NEIGHBOURS)
        - _rolling_median(log_close, -_NEIGHBOURS, -1)
    )
    last_valid_log_close = last(when(~col("spike"), log_close), ignorenulls=True).over(
        symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        as_of_join(base_features, filing_dates, ["symbol"], "date")
        .withColumns(
            {
                "near_filing": (
                    datediff("date", "filing_date") <= _FILING_DAYS
                ).eqNullSafe(True),
                "spike": (
                    (jump > _UNIT_MISMATCH_THRESHOLD)
                    | (jump > _SPIKE_THRESHOLD) & (drift < jump / 2)
                ).eqNullSafe(True),
                "volume_shift": _rolling_median(log_volume, 1, _NEIGHBOURS)
                - _rolling_median(log_volume, -_NEIGHBOURS, -1),
            }
        )
        .withColumn("move", log_close - last_valid_log_close)
        .drop("filing_date")
    )


def _rolling_median(value: Column, start: int, end: int) -> Column:
    """Return the rolling lower median, which avoids interpolating between a valid value and an outlier."""
    window_values = collect_list(value).over(
        symbol_date_window().rowsBetween(start, end)
    )
    return get(sort_array(window_values), shiftright(size(window_values) - 1, 1))


def _with_baseline_stats(features: DataFrame) -> DataFrame:
    by_symbol = Window.partitionBy("symbol")
    with_stats = features.withColumns(
        {f"{name}_centre": median(name).over(by_symbol) for name in _FEATURES}
    )
    for name in _FEATURES:
        deviation = F.abs(col(name) - col(f"{name}_centre"))
        with_stats = with_stats.withColumns(
            {
                f"{name}_spread": median(deviation).over(by_symbol) / _NORMAL_MAD,
                f"{name}_count": count(name).over(by_symbol),
            }
        )
    return with_stats


def _spread(features: DataFrame, feature_name: str) -> Column:
    """Shrink each symbol's spread towards the market's, more strongly for symbols with fewer bars."""
    symbol_spread = col(f"{feature_name}_spread")
    bar_count = col(f"{feature_name}_count")
    market_spread = features.agg(F.round(exp(avg(log(symbol_spread))), 6)).scalar()
    shrunk_spread = (bar_count * symbol_spread + _MARKET_WEIGHT * market_spread) / (
        bar_count + _MARKET_WEIGHT
    )
    return greatest(shrunk_spread, lit(_MIN_SPREAD))
