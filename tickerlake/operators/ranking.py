"""Top-N and latest-row selection that scales to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, struct


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in ``place``.

    For counts up to 1,000 Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``recency_columns``. Nulls are treated as oldest."""
    return top_per_key(df, keys, [desc(column) for column in recency_columns], 1).drop(
        "place"
    )


def latest(columns: Sequence[str], recency_columns: Sequence[str]) -> Column:
    """Return a struct of ``columns`` from the latest row. This is the aggregate form of ``latest_per_key``."""
    return max_by(struct(*columns), struct(*recency_columns))
