"""Mix data sources using a curriculum: weights that change over the course of training.

Training runs from position 0 to 1. A source's schedule is an array of ``weights`` at evenly spaced positions,
linearly interpolated. Its integral determines the source's target word count, and its running integral gives the
cumulative demand for those words. Inverting the demand gives each document's position in training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickerlake.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_PATTERN,
    CheckpointFn,
    text_or_empty,
    working_tables,
)
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.sources.scratch import materialize

# Schedules with integrals 1, 2 and 3. They start at similar weights; the first ramps down and the last ramps up.
RAMP_SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))


@dataclass(frozen=True)
class MixResult:
    """A source mix. ``shares`` assigns a ``row`` id to each input row, and ``draws`` has one row per use of it."""

    docs: DataFrame
    shares: DataFrame
    draws: DataFrame

    def per_document(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, words ``taken``, and first draw."""
        draw_stats = self.draws.groupBy("row").agg(
            F.sum("taken").alias("taken"),
            F.min("position").alias("first_position"),
            F.min("stream_offset").alias("first_stream_offset"),
        )
        return (
            self.shares.join(draw_stats, "row", "left")
            .fillna(0, "taken")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "first_position",
                "first_stream_offset",
            )
        )

    def training_order(self, keep: Sequence[str] = DOCUMENT_COLUMNS) -> DataFrame:
        """Return the ``keep`` columns once per draw, globally sorted by ``position``.

        ``epoch`` counts a document's earlier draws, ``taken`` the words to read, and ``stream_offset`` the
        preceding words in the mix. Rows with the same id, source and text are all represented by the minimum row.
        """
        # Cast to the stored key's exact type so the join reuses the aggregation's shuffle of the texts.
        join_key = _document_key().cast(self.draws.schema["identity"].dataType)
        keyed_docs = self.docs.select(
            join_key.alias("identity"), struct(*keep).alias("document")
        )
        unique_docs = keyed_docs.groupBy("identity").agg(
            F.min("document").alias("document")
        )
        sampled_docs = unique_docs.join(self.draws, "identity")
        return sampled_docs.select(
            "document.*", "epoch", "position", "stream_offset", "taken"
        ).orderBy("stream_offset")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = RAMP_SCHEDULES
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    sources = (
        docs.select(col("source").cast("string"))
        .distinct()
        .withColumn("is_null", isnull("source"))
    )
    with working_tables(docs.sparkSession, "sources") as checkpoint:
        ranked = _with_exclusive_prefix_sum(
            sources, [], ["is_null", "source"], lit(1), "rank", checkpoint
        )
        weights = schedule_array[(col("rank") % len(schedules)).cast("int")]
        return materialize(
            ranked.select("source", weights.alias("weights")), "schedules"
        )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    whole_documents: bool = True,
    seed: int = 0,
) -> MixResult:
    """Sample ``budget`` times the corpus word count, using the ``weights`` of each ``source`` in ``schedules``.

    Each source is read at most ``max_epochs`` times; any shortfall is redistributed to the others by weight.
    Null is treated as a regular source. Sources without a schedule and documents without words are never sampled.
    Within a source, documents are ordered by a hash of ``seed``, id and text, so runs are reproducible. The document
    crossing a source's target is included if at least half fits, or truncated if ``whole_documents`` is false.
    Null text has size 0, duplicate rows count as separate documents, and empty input produces an empty mix.
    """
    doc_sizes = docs.select(
        "doc_id",
        _null_safe_source_key().alias("origin"),
        _document_key().alias("identity"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    with working_tables(docs.sparkSession, "mixing") as checkpoint:
        doc_sizes = checkpoint(
            doc_sizes.withColumn("lot", xxhash64(lit(seed), "identity"))
        )
        targets = _with_targets(
            checkpoint(_join_source_weights(doc_sizes, schedules)), budget, max_epochs
        )
        doc_offsets = _with_exclusive_prefix_sum(
            doc_sizes,
            ["origin"],
            ["lot", "identity"],
            col("size"),
            "before",
            checkpoint,
        )
        with_row_ids = skew_splittable_join(
            doc_offsets, targets, ["origin"]
        ).withColumn("row", monotonically_increasing_id())
        shares = materialize(with_row_ids, "mix-shares")
        draws = _build_draws(shares, max_epochs, whole_documents)
        draw_offsets = _with_exclusive_prefix_sum(
            draws,
            [],
            ["position", "origin", "demand"],
            col("taken"),
            "stream_offset",
            checkpoint,
        )
        return MixResult(docs, shares, materialize(draw_offsets, "mix-draws"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _document_key() -> Column:
    return struct(
        "doc_id",
        xxhash64(text_or_empty(), isnull("source"), text_or_empty("source")).alias(
            "content"
        ),
    )


def _integrate_schedule(weights: Column) -> Column:
    """Return the cumulative integral of a schedule at each of its points, using the trapezoidal rule."""
    n_segments = F.size(weights) - 1

    def append_integral(acc: Column, index: Column) -> Column:
        return array_append(
            acc, acc[index - 1] + (weights[index - 1] + weights[index]) / 2 / n_segments
        )

    return aggregate(sequence(lit(1), n_segments), array(lit(0.0)), append_integral)


def _join_source_weights(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Join each source's word count to its schedule, taking the maximum schedule if it has several.

    A single weight is a constant schedule. Null and negative weights are treated as 0.
    """
    source_schedules = schedules.groupBy(_null_safe_source_key().alias("origin")).agg(
        F.max("weights").cast("array<double>").alias("weights")
    )
    padded_weights = when(F.size("weights") > 1, col("weights")).otherwise(
        array_repeat(get("weights", 0), 2)
    )
    return (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_schedules, "origin", "left")
        .withColumn(
            "weights",
            transform(padded_weights, lambda weight: greatest(weight, lit(0.0))),
        )
        .withColumn("integrals", _integrate_schedule(col("weights")))
        .withColumn("weight", element_at("integrals", -1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise words per unit weight until no more sources are exhausted."""
    capacity = col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_exhausted = capacity <= rate * col("weight")
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_exhausted, capacity).otherwise(0)
        )
        [(next_rate,)] = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_exhausted, col("weight"))))
        ).collect()
        if next_rate is None or next_rate <= rate:
            return sources.withColumn(
                "target", least(capacity.cast("double"), rate * col("weight"))
            )
        rate = next_rate


def _build_draws(
    shares: DataFrame, max_epochs: int, whole_documents: bool
) -> DataFrame:
    """Return one row per document draw, positioned where its source's cumulative ``demand`` reaches its midpoint."""
    size = col("size")
    start_offset = col("epoch") * col("source_size") + col("before")
    remaining_words = F.round("target").cast("long") - start_offset
    words_taken = (
        when(2 * remaining_words >= size, size)
        if whole_documents
        else least(remaining_words, size)
    )
    return (
        shares.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("taken", words_taken)
        .filter("taken > 0")
        .withColumn("demand", start_offset + col("taken") / 2)
        .withColumn(
            "area", col("weight") * least(col("demand") / col("target"), lit(1.0))
        )
        .select(
            "row",
            "identity",
            "origin",
            "epoch",
            "taken",
            "demand",
            _invert_schedule_integral(col("area")).alias("position"),
        )
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return the position where the schedule's integral reaches ``area``, by solving a quadratic in one segment."""
    weights = col("weights")
    integrals = col("integrals")
    n_segments = F.size(weights) - 1
    segment = F.size(F.filter(integrals, lambda integral: integral < area)) - 1
    remaining_area = (area - integrals[segment]) * n_segments
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    segment_fraction = (
        2
        * remaining_area
        / (
            intercept
            + sqrt(
                greatest(intercept * intercept + 2 * slope * remaining_area, lit(0.0))
            )
        )
    )
    return (segment + least(segment_fraction, lit(1.0))) / n_segments


def _with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, without shuffling the group into one task.

    Each range partition is summed independently, then offset by the totals of the preceding partitions. Partition
    boundaries come from sampling, so the partitioned data is checkpointed to keep its two reads consistent.
    """

    def limit_to_preceding_rows(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    partition_cols = [*group_cols, "_range"]
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    offset = F.sum("_total").over(
        limit_to_preceding_rows(Window.partitionBy(*group_cols).orderBy("_range"))
    )
    partition_offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum(value).alias("_total"))
        .select(*partition_cols, offset.alias("_shift"))
    )
    local_sum = F.sum(value).over(
        limit_to_preceding_rows(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
    )
    prefix_sum = coalesce("_shift", lit(0)) + coalesce(local_sum, lit(0))
    return partitioned.join(partition_offsets, partition_cols).select(
        *df.columns, prefix_sum.alias(output_col)
    )
