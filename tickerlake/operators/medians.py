"""Exact medians of groups that are too large for ``median``, which holds a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, percentile_approx, struct

from tickerlake.operators.joins import skew_splittable_join

SKETCH_ACCURACY = 10_000


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """The ``median`` of each group's non-null values; for an even count the mean of the middle two.

    A quantile sketch, whose rank error is at most 1 / ``accuracy``, gives two values that enclose the
    middle. Clamping all values to them leaves the median as it is, but leaves so few distinct values
    that they can be counted and ranked. ``rows`` is read twice, and null keys form groups.
    """
    values = rows.filter(col(value).isNotNull()).select(
        struct(*keys).alias("group"), col(value).alias("value")
    )
    margin = min(0.5, 4 / accuracy)
    brackets = values.groupBy("group").agg(
        percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        )
    )
    clamped = least(greatest("value", col("bracket")[0]), col("bracket")[1])
    group = Window.partitionBy(*keys)
    up_to, half = col("up_to"), col("total") / 2
    return (
        skew_splittable_join(values, brackets, ["group"])
        .select("group.*", clamped.alias("value"))
        .groupBy(*keys, "value")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(group.orderBy("value")),
                "total": F.sum("count").over(group),
            }
        )
        .filter(half.between(up_to - col("count"), up_to))
        .groupBy(*keys)
        .agg(avg("value").alias("median"))
    )
