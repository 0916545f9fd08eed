"""Detect runs of equal values (gaps and islands) in ordered groups that may be too large for one task.

Rows are split into range partitions of roughly equal size. Each partition is scanned independently, and
runs are then merged across partition boundaries using one summary row per group and partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tickerlake.sources.scratch import materialize


def count_changes(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Count ``rows`` and ``changes`` in a non-null column per key, and return its ``first`` and ``last`` values."""
    range_summaries = _link_runs_across_ranges(
        _runs_within_ranges(df, keys, order_by, col(value_column)), keys
    )
    return range_summaries.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        (F.sum(col("runs") - col("continues")) - 1).alias("changes"),
        min_by("first", "range").alias("first"),
        max_by("last", "range").alias("last"),
    )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one row per run with its non-null keys, 1-based ``run`` number, values, ``start`` and row count."""
    # Range boundaries are sampled, so materialize to ensure both uses below see the same partitioning.
    partial_runs = materialize(
        _runs_within_ranges(df, keys, order_by, struct(*value_columns)), "runs"
    )
    cumulative_runs = F.sum(col("runs") - col("continues")).over(
        _range_order_window(keys)
    )
    offsets = _link_runs_across_ranges(partial_runs, keys).select(
        *keys, "range", (cumulative_runs - col("runs")).alias("offset")
    )
    return (
        partial_runs.join(offsets, [*keys, "range"])
        .groupBy(*keys, (col("offset") + col("piece")).alias("run"), "value")
        .agg(F.min("start").alias("start"), F.sum("rows").alias("rows"))
        .select(*keys, "run", "value.*", "start", "rows")
    )


def _runs_within_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    partition_window = Window.partitionBy(*keys, "range").orderBy(*order_by)
    starts_run = ~col("value").eqNullSafe(lag("value").over(partition_window))
    return (
        df.select(*keys, *order_by, value.alias("value"))
        .repartitionByRange(*keys, *order_by)
        .withColumn("range", spark_partition_id())
        .withColumn("starts_run", starts_run)
        .withColumn(
            "piece",
            count_if("starts_run").over(
                partition_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "range", "piece", "value")
        .agg(F.min(struct(*order_by)).alias("start"), count("*").alias("rows"))
    )


def _link_runs_across_ranges(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize runs per key and range. ``continues`` is 1 if the first run continues from the previous range."""
    continues_run = col("first").eqNullSafe(lag("last").over(_range_order_window(keys)))
    return (
        partial_runs.groupBy(*keys, "range")
        .agg(
            min_by("value", "piece").alias("first"),
            max_by("value", "piece").alias("last"),
            count("*").alias("runs"),
            F.sum("rows").alias("rows"),
        )
        .withColumn("continues", continues_run.cast("int"))
    )


def _range_order_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("range")
