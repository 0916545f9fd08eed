"""Detect and adjust for stock splits where a refetch restated only part of a symbol's history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    product,
    struct,
    try_divide,
    unix_date,
    when,
)

from tickerlake.functions.numbers import percent_change
from tickerlake.operators.history import (
    BAR_KEY,
    RECORD_RECENCY_COLUMNS,
    symbol_date_window,
    filter_valid_prices,
)

# Split ratio bounds. Smaller restatements indicate dividends or corrections; larger ones indicate unit errors.
SMALLEST_SPLIT, LARGEST_SPLIT = 1.4, 25


def detect_basis_breaks(prices: DataFrame) -> DataFrame:
    """Return each daily bar's ``close``, ``step`` (restatement factor over the previous bar's) and ``is_break`` flag.

    The restatement factor is the latest close divided by the original close, the last one on the first fetch date.
    A bar is a break if its step is within the split ratio bounds and its close moves more than the original did.
    """
    original_order = struct(-unix_date("fetch_date"), "hour", "record_id")
    latest_close = max_by("close", struct(*RECORD_RECENCY_COLUMNS))
    original_close = max_by("close", original_order)
    bars = (
        filter_valid_prices(prices)
        .groupBy(*BAR_KEY)
        .agg(latest_close.alias("close"), original_close.alias("original"))
    )
    step = _ratio_to_previous(col("close") / col("original"))
    exceeds_original_move = _symmetric_ratio(
        _ratio_to_previous(col("close"))
    ) > _symmetric_ratio(_ratio_to_previous(col("original")))
    is_break = (
        (_symmetric_ratio(step) > SMALLEST_SPLIT)
        & (_symmetric_ratio(step) < LARGEST_SPLIT)
        & exceeds_original_move
    )
    return bars.select(
        *BAR_KEY,
        "close",
        step.alias("step"),
        is_break.eqNullSafe(True).alias("is_break")
    )


def adjusted_history(prices: DataFrame) -> DataFrame:
    """Back-adjust daily closes to each symbol's latest price basis. Splits that were never restated go undetected.

    ``factor`` is the product of ``step`` over all later breaks.
    """
    later_bars_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = coalesce(
        product(when(col("is_break"), col("step"))).over(later_bars_window), lit(1.0)
    )
    adjusted_close = col("adjusted_close")
    return (
        detect_basis_breaks(prices)
        .select(*BAR_KEY, "close", "is_break", factor.alias("factor"))
        .withColumn("adjusted_close", col("close") * col("factor"))
        .withColumn(
            "adjusted_return",
            percent_change(
                adjusted_close, lag(adjusted_close).over(symbol_date_window())
            ),
        )
    )


def _ratio_to_previous(value: Column) -> Column:
    return try_divide(value, lag(value).over(symbol_date_window()))


def _symmetric_ratio(ratio: Column) -> Column:
    return greatest(ratio, try_divide(lit(1), ratio))
