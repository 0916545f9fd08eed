"""Tests for operators that handle groups too large for one task, with splitting forced on small inputs."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, spark_partition_id, when

from tests.helpers import assert_rows, collect_dicts, make_df, get_physical_plan
from tickerlake.operators import joins
from tickerlake.operators.components import connected_components
from tickerlake.operators.medians import exact_median
from tickerlake.operators.runs import count_changes, number_runs


@pytest.fixture
def many_partitions(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in collect_dicts(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def make_skewed_join_inputs(spark):
    sizes = {"both": (40, 30), "left": (90, 1), "right": (2, 70)}
    sizes |= {"only_left": (50, 0), "only_right": (0, 50), None: (20, 20)}
    sizes |= {f"small{i}": (i % 3, i % 2) for i in range(12)}
    left_rows, right_rows = (
        [(key, n % 7) for key, size in sizes.items() for n in range(size[side])]
        for side in (0, 1)
    )
    return make_df(spark, "a string, x int", left_rows), make_df(
        spark, "b string, y int", right_rows
    )


def test_aqe_splits_skewed_join_with_own_aggregate(spark, many_partitions, settings):
    aqe_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    settings({f"spark.sql.adaptive.{key}": value for key, value in aqe_conf.items()})
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 80_000, 1, 16).select(
        key, sha1(col("id").cast("string"))
    )
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key", "count").agg(F.max(skewed_df[1]))
        result_df.collect()
        return "skew=true" in get_physical_plan(result_df)

    assert not uses_skew_join(skewed_df.join(counts_df, "key"))
    assert uses_skew_join(joins.skew_splittable_join(skewed_df, counts_df, ["key"]))


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        joins.skew_splittable_join(
            make_df(spark, "id int", [(1,)]), spark.range(2), ["id"]
        )


@pytest.mark.parametrize("how", ["full_outer", "left", "inner"])
def test_salted_join_matches_standard_join(spark, how):
    left_df, right_df = make_skewed_join_inputs(spark)
    joined_df = joins.spread_join(left_df, right_df, {"a": "b"}, how, rows_per_cell=5)
    assert_rows(joined_df, left_df.join(right_df, left_df.a == right_df.b, how))


def test_hot_keys_beyond_broadcast_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BUSY_KEYS", 2)
    left_df, right_df = make_skewed_join_inputs(spark)
    joined_df = joins.spread_join(
        left_df, right_df, {"a": "b"}, "full_outer", rows_per_cell=5
    )
    assert_rows(
        joined_df, left_df.join(right_df, left_df.a == right_df.b, "full_outer")
    )


@pytest.mark.parametrize("key", ["busy", None])
def test_salted_join_distributes_duplicate_rows(spark, many_partitions, key):
    left_df = spark.range(0, 6400, 1, 64).select(lit(key).cast("string").alias("a"))
    right_df = make_df(spark, "b string", [("busy",)])
    assert (
        get_max_partition_fraction(
            joins.spread_join(
                left_df, right_df, {"a": "b"}, "full_outer", rows_per_cell=20
            )
        )
        < 0.25
    )


def test_salted_join_partitioning_is_deterministic_after_executor_loss(
    spark, many_partitions
):
    left_df, right_df = (
        df.repartition(5, df.columns[1]) for df in make_skewed_join_inputs(spark)
    )
    joined_df = joins.spread_join(
        left_df, right_df, {"a": "b"}, "full_outer", rows_per_cell=5
    )
    with_partition_id_df = joined_df.withColumn("task", spark_partition_id())
    rows_before_loss = with_partition_id_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(with_partition_id_df.collect(), rows_before_loss)


def test_salted_lookup_join_distributes_hot_key(spark, many_partitions):
    skewed_df = make_df(
        spark,
        "a string, x int",
        [("busy" if n % 10 else f"k{n}", n) for n in range(2000)],
    )
    lookup_df = make_df(
        spark, "b string, y int", [("busy", 1), ("k10", 2), ("unused", 3)]
    )
    joined_df = joins.salted_lookup_join(
        skewed_df, lookup_df, {"a": "b"}, rows_per_cell=20
    )
    assert_rows(joined_df, skewed_df.join(lookup_df, skewed_df.a == lookup_df.b))
    assert get_max_partition_fraction(joined_df) < 0.25


def test_runs_are_merged_across_range_partitions(spark, many_partitions):
    rng = random.Random(1)
    series = {
        "flapping": [rng.choice(["x", "y"]) for _ in range(300)],
        "steady": ["x"] * 300,
        "long runs": [value for value in "xyxz" for _ in range(100)],
        "single": ["x"],
    }
    rows = [
        (key, time, value)
        for key, values in series.items()
        for time, value in enumerate(values)
    ]
    unordered_df = make_df(
        spark, "key string, time int, state string", rng.sample(rows, len(rows))
    )
    runs = {
        key: [
            list(run)
            for _, run in groupby(enumerate(series[key]), lambda item: item[1])
        ]
        for key in series
    }
    assert_rows(
        number_runs(unordered_df, ["key"], ["time"], ["state"]),
        [
            (key, n, run[0][1], (run[0][0],), len(run))
            for key in runs
            for n, run in enumerate(runs[key], 1)
        ],
    )
    assert_rows(
        count_changes(unordered_df, ["key"], ["time"], "state"),
        [
            (key, len(values), len(runs[key]) - 1, values[0], values[-1])
            for key, values in series.items()
        ],
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    sizes = [*range(1, 45), 20_000, 20_001]
    groups = {
        f"size {size}": [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in sizes
    }
    groups |= {"ties": [1.0] * 500 + [2.0] * 500, None: [5.0, -1.0]}
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("ties", None),
        ("only nulls", None),
    ]
    medians_df = exact_median(
        make_df(spark, "key string, x double", rng.sample(rows, len(rows))),
        ["key"],
        "x",
        accuracy,
    )
    assert {row["key"]: row["median"] for row in collect_dicts(medians_df)} == {
        k: statistics.median(v) for k, v in groups.items()
    }


def test_connected_components_of_long_chains_cycles_and_stars(spark):
    nodes = random.Random(3).sample(range(1000), 400)
    chain = nodes[:300]
    cycle = nodes[300:320]
    star = nodes[320:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((star[0], node) for node in star),
        (5000, 5000),
    ]
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
        if node != min(component)
    ]
    assert_rows(
        connected_components(make_df(spark, "one int, other int", edges)), expected
    )
