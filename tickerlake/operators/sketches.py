"""Approximate aggregations that use a fixed amount of memory per group, regardless of archive size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    trunc,
    when,
    xxhash64,
)

from tickerlake.functions.dates import read_day
from tickerlake.functions.numbers import is_finite
from tickerlake.operators.combine import prepare_filing_side
from tickerlake.operators.coverage import expected_records

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256


def table_statistics(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Count records and estimate distinct tickers and filings in the combined table, per month and overall."""
    facts = expected_records(prices, filings).unionByName(
        prepare_filing_side(filings).select("date", "filing_url"),
        allowMissingColumns=True,
    )
    monthly_stats = facts.groupBy(trunc("date", "month").alias("month")).agg(
        F.sum("records").alias("records"),
        _distinct_sketch(col("ticker")).alias("tickers"),
        _distinct_sketch(col("filing_url")).alias("filings"),
    )
    month_label = coalesce(substring(col("month").cast("string"), 1, 7), lit("undated"))
    # Emit the total row even when the table is empty.
    total_row = prices.sparkSession.range(0, 1, 1, 1).select(lit("all").alias("period"))
    return (
        monthly_stats.withColumn("period", explode(array(month_label, lit("all"))))
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            coalesce(F.sum("records"), lit(0)).alias("records"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("tickers", "filings")
            ],
        )
    )


def _distinct_sketch(value: Column) -> Column:
    # Hash values first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_BITS)


def return_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of stored returns per trading month, within 0.01% rank error."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = percentile_approx(
        "daily_return", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        prices.filter(is_finite(col("daily_return")))
        .groupBy(trunc(read_day(col("date")), "month").alias("month"))
        .agg(
            count("*").alias("records"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
        .filter(col("month").isNotNull())
    )


def frequent_symbols(prices: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters in one pass: all symbols with at least ``min_share`` of rows and none below half that.

    A frequent-items sketch tracking n symbols has a maximum error of 3.5 / n of the row count. It is sized
    for an error below a quarter of ``min_share``, and the threshold is set midway between the two bounds.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        # Merge in two stages so the final task does not receive one sketch per input partition.
        prices.select(
            "symbol", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(symbol, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant so empty input yields no rows rather than an empty sketch, which Spark cannot merge.
        .groupBy(lit(True).alias("everything"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("total_records"),
        )
        .withColumn("candidates", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(inline("candidates").alias("symbol", "records"), "total_records")
        .filter(col("records") >= 0.75 * min_share * col("total_records"))
    )
