"""Find the most correlated symbols within each industry.

Exact results require comparing every pair in an industry, but the pairs are never materialized as rows.
Each industry is hashed into blocks of symbols. Each task multiplies the return matrices of two blocks and
emits only the top peers per symbol, so even the largest industry is spread evenly across many tasks.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    unix_date,
)

from tickerlake.functions.numbers import hash_bucket
from tickerlake.operators.history import daily_returns
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.operators.market import MIN_RETURNS
from tickerlake.operators.ranking import top_per_key
from tickerlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SYMBOLS = 1024
# Round correlations before ranking so that identical series tie despite floating-point error.
_RANK_DECIMALS = 10


def correlated_peers(
    bars: DataFrame,
    profiles: DataFrame,
    count: int = 5,
    min_days: int = MIN_RETURNS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's top ``count`` peers by Pearson correlation of returns on overlapping days."""
    symbol_industries = profiles.where(col("industry").isNotNull()).select(
        "symbol", "industry"
    )
    block_counts = symbol_industries.groupBy("industry").agg(
        ceil(F.count("*") / block_symbols).cast("int").alias("blocks")
    )
    series = (
        daily_returns(bars)
        .groupBy("symbol")
        .agg(
            collect_list(struct(unix_date("date").alias("day"), "daily_return")).alias(
                "series"
            )
        )
        .where(size("series") >= min_days)
        .select(
            "symbol",
            col("series.day").alias("days"),
            col("series.daily_return").alias("returns"),
        )
    )
    tiles = (
        series.join(
            skew_splittable_join(symbol_industries, block_counts, ["industry"]),
            "symbol",
        )
        .withColumn("block", hash_bucket(col("blocks"), "symbol"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "first_block": least("block", "partner"),
                "second_block": greatest("block", "partner"),
            }
        )
        .groupBy("industry", "first_block", "second_block")
    )
    candidates = tiles.applyInPandas(
        lambda tile: _top_peers_in_tile(tile, count, min_days),
        "symbol string, peer string, days bigint, correlation double, rank_value double",
    )
    return top_per_key(
        candidates, ["symbol"], [desc("rank_value"), "peer"], count
    ).drop("rank_value", "place")


def _top_peers_in_tile(tile: pd.DataFrame, count: int, min_days: int) -> pd.DataFrame:
    tile = tile.sort_values("symbol")
    symbols = tile["symbol"].to_numpy()
    matrix = _build_returns_matrix(tile)
    first_mask = (tile["block"] == tile["first_block"]).to_numpy()
    second_mask = (tile["block"] == tile["second_block"]).to_numpy()
    days, correlation = _correlate(matrix[first_mask], matrix[second_mask], min_days)
    select_top_peers = partial(_top_peers_per_row, count=count)
    if (first_mask & second_mask).any():
        np.fill_diagonal(correlation, np.nan)
        return select_top_peers(symbols, symbols, days, correlation)
    return pd.concat(
        [
            select_top_peers(
                symbols[first_mask], symbols[second_mask], days, correlation
            ),
            select_top_peers(
                symbols[second_mask], symbols[first_mask], days.T, correlation.T
            ),
        ]
    )


def _build_returns_matrix(tile: pd.DataFrame) -> np.ndarray:
    """Build a symbol-by-day matrix with NaN for missing returns, centring each row for numerical stability."""
    days, col_indices = np.unique(
        np.concatenate(tile["days"].to_list()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(tile)), tile["days"].map(len))
    matrix = np.full((len(tile), len(days)), np.nan)
    matrix[row_indices, col_indices] = np.concatenate(tile["returns"].to_list())
    return matrix - np.nanmedian(matrix, axis=1, keepdims=True)


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise overlapping day counts and correlations (NaN for too few days or zero variance)."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    with np.errstate(all="ignore"):
        days = has_x @ has_y
        sum_x, sum_y = x @ has_y, has_x @ y
        sum_sq_x, sum_sq_y = x**2 @ has_y, has_x @ y**2
        sum_sq_dev_x = sum_sq_x - sum_x**2 / days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / days
        correlation = (x @ y - sum_x * sum_y / days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    eligible = (days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation[~eligible] = np.nan
    # Recompute pairs with catastrophic cancellation, where a series is (nearly) constant on the overlapping days.
    for i, j in np.argwhere(
        eligible & ((sum_sq_dev_x < 1e-4 * sum_sq_x) | (sum_sq_dev_y < 1e-4 * sum_sq_y))
    ):
        pair = np.stack([left[i], right[j]])
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        correlation[i, j] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return days, np.clip(correlation, -1, 1)


def _top_peers_per_row(
    symbols: np.ndarray,
    peers: np.ndarray,
    days: np.ndarray,
    correlation: np.ndarray,
    count: int,
) -> pd.DataFrame:
    rank_value = correlation.round(_RANK_DECIMALS)
    # Peers are in ascending order and NaN sorts last, so a stable sort breaks ties by peer symbol.
    top_indices = np.argsort(-rank_value, axis=1, kind="stable")[:, :count]
    row_indices = np.repeat(np.arange(len(symbols)), top_indices.shape[1])
    col_indices = top_indices.ravel()
    return pd.DataFrame(
        {
            "symbol": symbols[row_indices],
            "peer": peers[col_indices],
            "days": days[row_indices, col_indices].astype("int64"),
            "correlation": correlation[row_indices, col_indices],
            "rank_value": rank_value[row_indices, col_indices],
        }
    ).dropna()
