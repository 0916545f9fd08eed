"""Sector classification from business summaries, for profiles with a missing sector.

The model is multinomial naive Bayes. Its counts stay in a table and summaries are scored by a join, so there
is no limit on the vocabulary size or the number of sectors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    when,
)

from tickerlake.operators.joins import skew_splittable_join
from tickerlake.operators.ranking import top_per_key
from tickerlake.sources.scratch import materialize

_TEST_EVERY = 5


def classify_sectors(profiles: DataFrame) -> DataFrame:
    """Predict a sector for every current profile that has a ``summary``.

    A fifth of the labelled profiles is held out as the ``test`` split, and the model is fitted only on ``train``.
    Candidates are the sectors that share a word with the summary, falling back to the most common sector.
    Ties are broken by ascending sector name.
    """
    split = (
        when(col("sector").isNull(), "unlabelled")
        .when(col("fetch_id") % _TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    words = regexp_extract_all(lower("summary"), lit(r"[\p{L}\p{N}]+"), 0).alias(
        "words"
    )
    tokenized = materialize(
        profiles.filter(col("summary") != "").select(
            "symbol", "sector", split.alias("split"), words
        ),
        "summaries",
    )
    training = tokenized.filter(col("split") == "train").withColumnRenamed(
        "sector", "choice"
    )
    sectors = training.groupBy("choice").agg(
        count("*").alias("profiles"), F.sum(size("words")).alias("total")
    )
    most_common = (
        sectors.orderBy(desc("profiles"), "choice").limit(1).select("choice").scalar()
    )
    return tokenized.join(
        _predict_naive_bayes(tokenized, training, sectors), "symbol", "left"
    ).select(
        "symbol",
        "sector",
        "split",
        coalesce("choice", most_common).alias("predicted_sector"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the size of the ``test`` split and the prediction accuracy on it."""
    is_correct = (col("predicted_sector") == col("sector")).cast("double")
    test_predictions = predictions.filter(col("split") == "test")
    return test_predictions.agg(
        count("*").alias("test_profiles"), avg(is_correct).alias("accuracy")
    )


def _predict_naive_bayes(
    tokenized: DataFrame, training: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return the highest-scoring sector for each symbol.

    With add-one smoothing, a word unseen in a sector affects only the denominator, so the join stays sparse.
    """
    word = explode("words").alias("word")
    word_counts = materialize(
        training.select("choice", word).groupBy("word", "choice").count(), "word-counts"
    )
    vocab = word_counts.select("word").distinct()
    term_freqs = (
        tokenized.select("symbol", word)
        .groupBy("symbol", "word")
        .agg(count("*").alias("uses"))
    )
    doc_lengths = (
        skew_splittable_join(term_freqs, vocab, ["word"])
        .groupBy("symbol")
        .agg(F.sum("uses").alias("known"))
    )
    numerators = (
        skew_splittable_join(term_freqs, word_counts, ["word"])
        .groupBy("symbol", "choice")
        .agg(F.sum(col("uses") * _fixed_point_log(col("count") + 1)).alias("evidence"))
    )
    denominator = _fixed_point_log(col("total") + vocab.agg(count("*")).scalar())
    score = (
        _fixed_point_log(col("profiles")) + col("evidence") - col("known") * denominator
    )
    scored = skew_splittable_join(
        numerators.join(doc_lengths, "symbol"), sectors, ["choice"]
    ).withColumn("score", score)
    return top_per_key(scored, ["symbol"], [desc("score"), "choice"], 1).select(
        "symbol", "choice"
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log as an integer scaled by 1e9, so that sums do not depend on summation order."""
    return F.round(log(value) * 1e9).cast("long")
