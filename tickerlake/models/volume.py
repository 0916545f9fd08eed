"""One-step-ahead forecasts of each symbol's daily log volume."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    log,
    sqrt,
)

from tickerlake.functions.numbers import is_positive
from tickerlake.operators.history import BAR_KEY, symbol_date_window
from tickerlake.sources.scratch import materialize

MIN_EARLIER_BARS = 5
_LOOKBACKS = (1, 2, 5, 20)
# Volumes more than about 20x above or below the long-run level are treated as data errors and clipped.
_MAX_DEVIATION = 3.0


def forecast_volume(bars: DataFrame, holdout_from: date) -> DataFrame:
    """Fit on the bars before ``holdout_from`` and predict each holdout bar from its preceding bars.

    A single linear model is fitted across all symbols. It learns how much of a symbol's recent deviation from
    its long-run level persists into the next bar. ``baseline`` is the naive forecast, the previous value.
    """
    examples = materialize(_build_examples(bars), "volume")
    training = examples.filter(col("date") < holdout_from)
    predicted = col("level")
    if not training.isEmpty():
        regression = LinearRegression(
            solver="normal", regParam=1e-6, labelCol="deviation"
        )
        model = regression.fit(
            training.withColumn("features", array_to_vector(col("recent")))
        )
        # Round the weights to remove floating-point noise caused by distributed summation order.
        predicted += round(model.intercept, 8)
        for index, weight in enumerate(model.coefficients.toArray()):
            predicted += round(float(weight), 8) * col("recent")[index]
    holdout = examples.filter(col("date") >= holdout_from)
    return holdout.select(*BAR_KEY, "actual", "baseline", predicted.alias("predicted"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the root mean squared errors of the model and the baseline."""

    def rmse(column: str) -> Column:
        return sqrt(avg((col(column) - col("actual")) ** 2))

    return forecasts.agg(
        count("*").alias("forecasts"),
        rmse("predicted").alias("model_error"),
        rmse("baseline").alias("baseline_error"),
    )


def _build_examples(bars: DataFrame) -> DataFrame:
    history_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)

    def clipped_deviation(value: Column) -> Column:
        return least(
            greatest(value - col("level"), lit(-_MAX_DEVIATION)), lit(_MAX_DEVIATION)
        )

    features = [
        clipped_deviation(avg("actual").over(symbol_date_window().rowsBetween(-n, -1)))
        for n in _LOOKBACKS
    ]
    return (
        bars.filter(is_positive(col("volume")))
        .select(*BAR_KEY, log("volume").alias("actual"))
        .withColumn("level", avg("actual").over(history_window))
        .withColumns(
            {
                "baseline": lag("actual").over(symbol_date_window()),
                "recent": array(*features),
                "deviation": clipped_deviation(col("actual")),
                "earlier_bars": count("*").over(history_window),
            }
        )
        .filter(col("earlier_bars") >= MIN_EARLIER_BARS)
    )
