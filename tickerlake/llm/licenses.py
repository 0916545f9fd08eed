"""Detect licenses by matching digests of canonicalized text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tickerlake.functions.binding import let
from tickerlake.llm.corpus import digest, text_or_empty
from tickerlake.llm.license_texts import (
    CATEGORIES,
    HOLDER_NAME_DELIMITERS,
    LIABILITY_PHRASE,
    LICENSES,
    LICENSE_BOUNDARY_PHRASES,
    License,
)
from tickerlake.operators.joins import skew_splittable_join

# Require a copyright symbol, year or placeholder, since wrapped license lines can start with "copyright notice".
_COPYRIGHT_PATTERN = r"(?:copyright[ \t:]*(?:\(c\)|©|[\d\[<{])|©|\(c\)[ \t]*\d).*?(?=all rights reserved|$)"
_LIST_NUMBER_PATTERN = r"\d{1,2}[.)](?=[ \t])"
_VARIABLE_LINE_PREFIX_PATTERN = (
    rf"(?md)^[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)
_ALL_RIGHTS_RESERVED = "allrightsreserved"
# Maps spelling variants to their canonical form, as stems without spaces or hyphens.
_CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "copyright\nowner": "copyright\nholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Maximum number of characters in a copyright holder's name, and between the boundary phrases of a short license.
_NAME_LETTERS, _TEXT_LETTERS = 100, 1500


def canonicalize_lines(text: Column) -> Column:
    """Normalize case and spelling, strip copyright lines and list numbers, and keep only alphanumerics and newlines."""
    text = regexp_replace(lower(text), _VARIABLE_LINE_PREFIX_PATTERN, "")
    # Replace the article so that "under a GPL" does not match "under AGPL" once spaces are removed.
    text = regexp_replace(text, r"under\s+a\s", "under the ")
    text = regexp_replace(text, r"[^\p{L}\p{N}\n&]+", "")
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"v(?:ersion)?(?=\n?\d)", "")


def build_license_digests(
    spark: SparkSession, licenses: Sequence[License] = LICENSES
) -> DataFrame:
    """Build a lookup table from each wording's canonical ``digest`` to its ``license_id`` and category ``rank``."""
    rows = [
        (lic.license_id, CATEGORIES.index(lic.category), [*lic.wordings()], lic.digests)
        for lic in licenses
    ]
    df = spark.createDataFrame(
        rows,
        "license_id string, rank int, wordings array<string>, digests array<string>",
    )
    computed = transform(
        "wordings",
        lambda wording: digest(_join_and_normalize_lines(canonicalize_lines(wording))),
    )
    digests = array_union(
        computed, transform("digests", lambda hex_digest: unhex(hex_digest))
    )
    return df.select(explode(digests).alias("digest"), "license_id", "rank")


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Detect the licenses that match all or part of each document.

    Looks up the full text and, to find embedded notices and headers, each paragraph, each line and each span
    delimited by a short license's boundary phrases. Copyright holder names are ignored.

    Returns the ``keep`` columns, the sorted ``license_ids``, their most restrictive ``category`` (or
    ``unknown``), the match ``scope`` (``text``, ``notice`` or null) and the full text's ``canonical_sha256``.
    A full-text match takes precedence over notices, and "all rights reserved" applies only if no license is
    granted. Matching is exact after canonicalization, and null or empty text never matches. Duplicate rows
    are preserved, and empty input gives empty output.
    """
    segments = docs.select(
        digest(text_or_empty()).alias("text_id"),
        inline(let(canonicalize_lines(text_or_empty()), _hash_segments)),
    )
    # The license lookup table is safe to broadcast because its size does not depend on the data.
    joined = segments.join(
        broadcast(build_license_digests(docs.sparkSession, licenses)), "digest", "left"
    )
    is_full_text = col("is_entire")
    is_matched = col("license_id").isNotNull()
    match = struct("license_id", "rank")
    matches_by_text = (
        joined.filter(is_full_text | is_matched)
        .groupBy("text_id")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            collect_set(when(is_matched & is_full_text, match)).alias("entire"),
            collect_set(when(is_matched, match)).alias("notices"),
        )
    )
    grants = F.filter(
        "notices", lambda notice: notice["rank"] != CATEGORIES.index("proprietary")
    )
    matches = (
        when(size("entire") > 0, col("entire"))
        .when(size(grants) > 0, grants)
        .otherwise(col("notices"))
    )
    keyed_docs = docs.select(*keep, digest(text_or_empty()).alias("text_id"))
    return skew_splittable_join(keyed_docs, matches_by_text, ["text_id"]).select(
        *keep,
        sort_array(matches["license_id"]).alias("license_ids"),
        coalesce(
            get(lit(list(CATEGORIES)), array_max(matches["rank"])), lit("unknown")
        ).alias("category"),
        when(size("entire") > 0, "text")
        .when(size("notices") > 0, "notice")
        .alias("scope"),
        lower(F.hex("digest")).alias("canonical_sha256"),
    )


def _join_and_normalize_lines(lines: Column) -> Column:
    """Remove line breaks, copyright holder names and "all rights reserved", unless that phrase is the entire text."""

    def normalize(text: Column) -> Column:
        without_names = stripped = replace(text, lit(_ALL_RIGHTS_RESERVED))
        for prefix, suffix in HOLDER_NAME_DELIMITERS:
            without_names = regexp_replace(
                without_names,
                _build_span_pattern(prefix, suffix, _NAME_LETTERS),
                _remove_spaces(prefix + suffix),
            )
        return (
            when(text == _ALL_RIGHTS_RESERVED, text)
            .when(_has_liability_clause(text), without_names)
            .otherwise(stripped)
        )

    return let(replace(lines, lit("\n")), normalize)


def _hash_segments(lines: Column) -> Column:
    """Hash the full text, each paragraph, each line and each candidate short license."""
    license_pattern = lit(
        "|".join(
            _build_span_pattern(prefix, suffix, _TEXT_LETTERS)
            for prefix, suffix in LICENSE_BOUNDARY_PHRASES
        )
    )
    candidates = let(
        replace(lines, lit("\n")),
        lambda text: when(
            _has_liability_clause(text), regexp_extract_all(text, license_pattern, 0)
        ).otherwise(array()),
    )
    segments = array_distinct(
        concat(array(lines), split(lines, "\n\n+"), split(lines, "\n"), candidates)
    )
    return transform(
        segments,
        lambda segment, i: struct(
            digest(_join_and_normalize_lines(segment)).alias("digest"),
            (i == 0).alias("is_entire"),
        ),
    )


def _has_liability_clause(text: Column) -> Column:
    """Check for the liability phrase, a cheap prefilter that avoids running the regexes on most texts."""
    return text.contains(_remove_spaces(LIABILITY_PHRASE))


def _build_span_pattern(prefix: str, suffix: str, max_chars: int) -> str:
    return f"{_remove_spaces(prefix)}.{{1,{max_chars}}}?{_remove_spaces(suffix)}"


def _remove_spaces(phrase: str) -> str:
    return phrase.replace(" ", "")
