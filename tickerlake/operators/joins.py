"""As-of joins, which Spark lacks, and joins for skew that Spark cannot handle automatically."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode_outer,
    greatest,
    last,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

ROWS_PER_CELL = 250_000
# Maximum number of hot keys to broadcast. Any remaining keys are joined without salting.
MAX_BUSY_KEYS = 100_000


def skew_splittable_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one equi-join whose skewed partitions adaptive query execution (AQE) can split.

    AQE does not split a skewed join that shares its shuffle with an upstream or downstream aggregation, as when
    rows are joined to their own totals. Adding a hash as an extra join key forces a separate shuffle.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(row_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides to hash alike"
        )
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    how: str,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Perform a many-to-many equi-join, salting hot keys to distribute them across tasks.

    AQE cannot split a full outer join, and it detects skew by input size, although m left rows and n
    matching right rows produce m * n output rows. A first pass over the join keys finds the keys with
    large outputs and splits each into a grid of salt cells. A left row is replicated across one grid row
    and a right row across one grid column, so every pair is joined exactly once.

    ``on`` maps left key columns to right ones. The two sides must not share a column name.
    """
    return _salted_grid_join(
        left, right, on, how, _hot_key_grids(left, right, on, rows_per_cell)
    )


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Mapping[str, str], rows_per_cell: int
) -> DataFrame:
    """Perform a salted inner join to a lookup table with one row per key, so only ``rows`` needs counting.

    Use it when per-row processing is so expensive that a key causes compute skew long before data skew.
    """
    return _salted_grid_join(
        rows,
        lookup,
        on,
        "inner",
        _hot_key_grids(rows, lookup.limit(0), on, rows_per_cell),
    )


def spread_one_to_many(
    one: DataFrame,
    many: DataFrame,
    on: Mapping[str, str],
    how: str,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Perform ``spread_join`` with at most one left row per key. The left side is not counted, so it is read once."""
    grids = _hot_key_grids(one.limit(0), many, on, rows_per_cell).withColumn(
        "_has_partners", lit(True)
    )
    # The left row is replicated to all cells of its key, so a right row unmatched in its cell has no match at all.
    return _salted_grid_join(one, many, on, how, grids, left_in_all_cells=True)


def _salted_grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    how: str,
    grids: DataFrame,
    left_in_all_cells=False,
) -> DataFrame:
    salted_left = _assign_salt_cells(left, list(on), grids, "left", "right")
    salted_right = _assign_salt_cells(right, list(on.values()), grids, "right", "left")
    join_conditions = [
        col(left_key) == col(right_key)
        for left_key, right_key in {**on, "_left_cell": "_right_cell"}.items()
    ]
    # If a key exists on both sides, a row with no match in its own cell must not be emitted as unmatched.
    is_matched = col("_left_cell") == col("_right_cell")
    may_be_unmatched = coalesce("_left_cell", "_right_cell") >= 0
    if left_in_all_cells:
        may_be_unmatched |= col("_left_cell").isNull()
    # Force a sort-merge join: a broadcast join would skip the shuffle that distributes a key's cells across tasks.
    joined = salted_left.join(salted_right.hint("merge"), join_conditions, how)
    return joined.filter(may_be_unmatched | is_matched).drop(
        "_left_cell", "_right_cell"
    )


def _hot_key_grids(
    left: DataFrame, right: DataFrame, on: Mapping[str, str], rows_per_cell: int
) -> DataFrame:
    """Compute the number of salt buckets per side for each hot key, chosen to minimize row replication."""
    keys = [f"_key_{index}" for index in range(len(on))]
    tagged_keys = (
        left.select(*on, lit(True))
        .union(right.select(*on.values(), lit(False)))
        .toDF(*keys, "is_left")
    )
    key_counts = (
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(
            count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
        )
    )
    left_count, right_count = (
        greatest(col(side), lit(1)).cast("double") for side in ("left", "right")
    )
    cell_count = ceil(left_count * right_count / rows_per_cell)
    left_bucket_count = least(
        ceil(sqrt(cell_count * left_count / right_count)), cell_count
    )
    return (
        key_counts.filter(cell_count > 1)
        .orderBy(cell_count.desc(), *keys)
        .limit(MAX_BUSY_KEYS)
        .select(
            *keys,
            left_bucket_count.cast("int").alias("_left_parts"),
            ceil(cell_count / left_bucket_count).cast("int").alias("_right_parts"),
            (least("left", "right") > 0).alias("_has_partners"),
        )
    )


def _assign_salt_cells(
    rows: DataFrame, keys: Sequence[str], grids: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Replicate hot-key rows and add a salt cell: 0 for unsalted keys, negative for hot keys with matches."""
    # The partition ID spreads out exact duplicates. Unlike a random salt, it is deterministic across task retries.
    row_hash = F.hash(*rows.columns, spark_partition_id())
    bucket_by_side = {
        side: pmod(row_hash, col(f"_{side}_parts")),
        other_side: col("_copy"),
    }
    cell_index = (
        bucket_by_side["left"].cast("bigint") * col("_right_parts")
        + bucket_by_side["right"]
    )
    salt_cell = (
        when(col("_has_partners"), -1 - cell_index)
        .when(~col("_has_partners"), cell_index)
        # Null join keys never match, so these rows can go to any partition.
        .when(
            reduce(or_, [col(key).isNull() for key in keys]),
            F.abs(row_hash.cast("bigint")),
        )
        .otherwise(0)
    )
    hot_key_conditions = [
        col(key) == col(f"_key_{index}") for index, key in enumerate(keys)
    ]
    return (
        rows.join(broadcast(grids), hot_key_conditions, "left")
        .withColumn(
            "_copy", explode_outer(sequence(lit(0), col(f"_{other_side}_parts") - 1))
        )
        .select(*rows.columns, salt_cell.alias(f"_{side}_cell"))
    )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Join each left row to the latest right row with the same keys and a ``day`` on or before its own.

    Both sides are unioned and forward-filled per key, which avoids a range join. Deduplicate them to one row
    per key and day first: that resolves ties and bounds each window partition by the number of days.
    """
    right_value_cols = [
        column for column in right.columns if column not in (*keys, day)
    ]
    timeline = left.withColumn("_asks", lit(True)).unionByName(
        right.select(
            *keys,
            day,
            struct(*right_value_cols).alias("_answer"),
            lit(False).alias("_asks"),
        ),
        allowMissingColumns=True,
    )
    forward_fill_window = (
        Window.partitionBy(*keys)
        .orderBy(day, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_answer", last("_answer", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_asks")
        .select(*left.columns, "_answer.*")
    )


def days_leading_to(day: Column, previous_day: Column, tolerance_days: int) -> Column:
    """Return the dates after ``previous_day`` up to and including ``day``, going back at most ``tolerance_days``.

    Exploding them turns a forward as-of join ("the first row on or after") into a plain equi-join.
    """
    max_offset = least(datediff(day, previous_day) - 1, lit(tolerance_days))
    return transform(sequence(lit(0), max_offset), lambda offset: date_sub(day, offset))
