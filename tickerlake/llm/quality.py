"""Document quality scoring with heuristic filters and a likelihood ratio of a trusted target to the raw corpus.

Both distributions are multinomials over hashed unigrams and bigrams, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). The corpus is read twice, once to count n-grams and once to
score documents, and only the counts are shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from tickerlake.functions.binding import let, evaluate_once
from tickerlake.llm.corpus import WORD_PATTERN, text_or_empty

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The model stores one weight per hash bucket, regardless of corpus size.
NUM_BUCKETS = 2**14
# In nats per n-gram. Text similar to the target scores about 0.
MIN_SCORE = -0.4
# Above this many trusted ids, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_IDS = 2_000_000

# Tokenize alphanumeric and punctuation runs separately, so that "word$$$" shares a token with "other$$$".
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Additive smoothing to downweight rare n-grams: added to each raw count, and proportionally to the target count.
_PSEUDO_COUNT = 20
# Weights are fixed-point integers in thousandths of a nat, so scores are exact and deterministic.
_UNITS_PER_NAT = 1000


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled good and never labelled poor or toxic. Null labels are ignored."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels.filter(
        "doc_id IS NOT NULL AND quality = 1 AND NOT toxic <=> 1"
    ).select("doc_id")


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    min_score: float = MIN_SCORE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each document and flag whether it passes the quality filters.

    Returns the ``keep`` columns, the ``compute_text_statistics`` fields, ``base_failed``, ``kept`` and ``score``.

    ``trusted_ids`` lists the ``doc_id`` of each target document. ``score`` is the mean log-likelihood ratio of
    a text's n-grams, or 0 if there are no n-grams or the target is empty. ``base_failed`` flags texts that are
    too short or too repetitive. The others are ``kept`` if they score at least ``min_score``. Null or empty text
    has zero counts and fails. Duplicate rows each contribute to the model and each produce an output row.
    """
    weights = _log_probability_ratios(_bucket_counts(docs, trusted_ids))
    metrics = struct(
        compute_text_statistics(text_or_empty()).alias("counts"),
        _importance_score(text_or_empty(), weights).alias("score"),
    )
    scored = docs.select(*keep, evaluate_once(metrics).alias("_measures"))
    n_words = col("_measures.counts.n_words")
    n_repeat_words = col("_measures.counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    passes_filters = ~base_failed & (col("_measures.score") >= min_score)
    return scored.select(
        *keep,
        "_measures.counts.*",
        base_failed.alias("base_failed"),
        passes_filters.alias("kept"),
        "_measures.score",
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct counting words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": when(
                size(words) > 3, _count_words_in_repeated_trigrams(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_counts)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is cheap, so candidates are found by hash and only those are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    keys = transform(
        starts,
        lambda start: shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start,
    )
    candidates = transform(
        _find_values_with_shared_prefix(keys, lambda key: shiftright(key, 32)),
        decode_key,
    )
    repeated = _find_values_with_shared_prefix(
        candidates, lambda candidate: candidate["words"]
    )
    positions = transform(
        repeated,
        lambda ngram: array(ngram["start"], ngram["start"] + 1, ngram["start"] + 2),
    )
    return size(array_distinct(flatten(positions)))


def _find_values_with_shared_prefix(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values that share a prefix with another value. The prefix must be their leading sort key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def matches_neighbour(value: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_values, index + step)) for step in (-1, 1)
            )
            return (get_prefix(value) == prev_prefix) | (
                get_prefix(value) == next_prefix
            )

        return F.filter(sorted_values, matches_neighbour)

    return let(sort_array(values), filter_duplicates)


def _ngram_buckets(text: Column) -> Column:
    def to_buckets(token_hashes: Column) -> Column:
        unigrams = transform(
            token_hashes, lambda token_hash: token_hash.bitwiseAND(NUM_BUCKETS - 1)
        )
        bigrams = transform(
            F.slice(token_hashes, 2, size(token_hashes)),
            lambda token_hash, prev_index: F.hash(
                token_hashes[prev_index], token_hash
            ).bitwiseAND(NUM_BUCKETS - 1),
        )
        return concat(unigrams, bigrams)

    return let(
        transform(
            regexp_extract_all(text, lit(_TOKEN_PATTERN), 0),
            lambda token: F.hash(token),
        ),
        to_buckets,
    )


def _bucket_counts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    target = trusted_ids.select("doc_id", lit(1).alias("in_target")).distinct()
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        target = broadcast(target)
    flagged_docs = docs.select("doc_id", "text").join(target, "doc_id", "left")
    ngrams = flagged_docs.select(
        "in_target", explode(_ngram_buckets(text_or_empty())).alias("bucket")
    )
    return ngrams.groupBy("bucket").agg(
        count("*").alias("raw"), count("in_target").alias("target")
    )


def _log_probability_ratios(counts: DataFrame) -> Column:
    """Return a constant array of each bucket's smoothed log(target probability / raw probability)."""
    dense_counts = (
        counts.sparkSession.range(NUM_BUCKETS)
        .toDF("bucket")
        .join(counts, "bucket", "left")
        .fillna(0)
    )
    summary = dense_counts.agg(
        sort_array(collect_list(struct("bucket", "raw", "target"))).alias("buckets"),
        try_divide(F.sum("target"), F.sum("raw")).alias("share"),
    )

    def compute_weight(bucket: Column) -> Column:
        ratio = (try_divide(bucket["target"], col("share")) + _PSEUDO_COUNT) / (
            bucket["raw"] + _PSEUDO_COUNT
        )
        return coalesce(F.round(_UNITS_PER_NAT * log(ratio)).cast("long"), lit(0))

    [(weights_json,)] = summary.select(
        to_json(transform("buckets", compute_weight))
    ).collect()
    return from_json(lit(weights_json), "array<long>")


def _importance_score(text: Column, weights: Column) -> Column:
    def compute_mean_weight(buckets: Column) -> Column:
        total = aggregate(
            buckets, lit(0).cast("long"), lambda acc, bucket: acc + weights[bucket]
        )
        return total / _UNITS_PER_NAT / greatest(size(buckets), lit(1))

    return let(_ngram_buckets(text), compute_mean_weight)
