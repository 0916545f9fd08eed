"""The market factor: the first principal component of all symbols' standardized daily returns.

With A the days-by-symbols matrix, the factor is the leading eigenvector of the Gram matrix A A'. That product
is a sum over symbols, so the executors compute it, and only matrices with one row per day are ever collected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
)

from tickerlake.operators.history import daily_returns
from tickerlake.operators.market import MIN_RETURNS
from tickerlake.session import register_pickle_by_value
from tickerlake.sources.scratch import materialize
from tickerlake.sources.tables import create_empty_df

register_pickle_by_value(__name__)

SCHEMA = "date date, symbols bigint, score double, explained_share double"
# Size budget for matrices that are broadcast, collected, or built inside a task: 16 MB.
MATRIX_CELLS = 2**21
_TOLERANCE = 1e-11
MAX_PASSES = 1000


class NoDominantFactor(RuntimeError):
    """Raised when the iteration does not converge because the leading eigenvalues are nearly equal."""


def market_factor(
    bars: DataFrame,
    min_returns: int = MIN_RETURNS,
    matrix_cells: int = MATRIX_CELLS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Compute the daily factor ``score``. The factor has unit norm and is positive when most symbols rise.

    Raises ``NoDominantFactor`` if the scores do not converge within ``max_passes`` iterations.
    """
    series = materialize(_standardized_series(bars, min_returns), "standardized")
    daily_stats = (
        series.select(inline("series"))
        .groupBy("day")
        .agg(
            count("*").alias("symbols"),
            F.sum("z").alias("total"),
            F.sum(col("z") ** 2).alias("squares"),
        )
        .toArrow()
        .sort_by("day")
    )
    if not daily_stats.num_rows:
        return create_empty_df(bars.sparkSession, SCHEMA)
    eigenvalue, eigenvector = _leading_eigenpair(
        series, daily_stats["day"].to_numpy(), matrix_cells, max_passes
    )
    result = {
        "date": daily_stats["day"].cast(pa.date32()),
        "symbols": daily_stats["symbols"],
        "score": (
            eigenvector
            if eigenvector @ daily_stats["total"].to_numpy() >= 0
            else -eigenvector
        ),
        "explained_share": np.full(
            len(eigenvector), eigenvalue / daily_stats["squares"].to_numpy().sum()
        ),
    }
    return bars.sparkSession.createDataFrame(pa.table(result), SCHEMA)


def _standardized_series(bars: DataFrame, min_returns: int) -> DataFrame:
    returns = col("daily_return")
    window = Window.partitionBy("symbol")
    is_valid = (count("*").over(window) >= min_returns) & (
        F.min(returns).over(window) < F.max(returns).over(window)
    )
    z_score = try_divide(
        returns - avg(returns).over(window), stddev_pop(returns).over(window)
    )
    return (
        daily_returns(bars)
        .select(
            "symbol",
            unix_date("date").alias("day"),
            z_score.alias("z"),
            is_valid.alias("usable"),
        )
        .filter("usable")
        .groupBy("symbol")
        .agg(collect_list(struct("day", "z")).alias("series"))
        .select("series")
    )


def _leading_eigenpair(
    series: DataFrame, days: np.ndarray, matrix_cells: int, max_passes: int
) -> tuple[float, np.ndarray]:
    """Run subspace iteration. Up to about 1,400 days, the basis spans the full space and one iteration is exact."""
    subspace_dim = min(len(days), max(2, matrix_cells // len(days)))
    product = np.random.default_rng(0).standard_normal((len(days), subspace_dim))
    for _ in range(max_passes):
        basis = np.linalg.qr(product).Q
        product = _apply_gram(series, days, basis, matrix_cells)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = eigenvalues[-1]
        eigenvector = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * eigenvector)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, eigenvector
    raise NoDominantFactor(f"The factor has not converged after {max_passes} passes")


def _apply_gram(
    series: DataFrame, days: np.ndarray, basis: np.ndarray, matrix_cells: int
) -> np.ndarray:
    broadcast = series.sparkSession.sparkContext.broadcast((days, basis))
    cells = (
        series.mapInArrow(
            partial(_partial_product, broadcast, matrix_cells),
            "cell bigint, value double",
        )
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    broadcast.destroy()
    return cells.sort_by("cell")["value"].to_numpy().reshape(basis.shape)


def _partial_product(
    shared: Broadcast, matrix_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    days, basis = shared.value
    total = np.zeros_like(basis)
    chunk_size = max(1, matrix_cells // len(days))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.column("series").slice(start, chunk_size)
            entries = chunk.flatten()
            row_indices = np.repeat(np.arange(len(chunk)), chunk.value_lengths())
            dense = np.zeros((len(chunk), len(days)))
            dense[row_indices, np.searchsorted(days, entries.field("day"))] = (
                entries.field("z")
            )
            total += dense.T @ (dense @ basis)
    yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})
