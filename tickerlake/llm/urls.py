"""URL filtering: explicit rules first, then a per-host tree of path templates scored from labelled examples."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    when,
    xxhash64,
)

from tickerlake.llm.corpus import text_or_empty, working_tables
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.sources.scratch import materialize

# Terms that indicate gambling, drug, adult and advertising sites when matched as whole words in a host name.
SPAM_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_BRANCH_KEY = ["host", "parent", "segment"]
_COUNT_COLUMNS = ("labelled", "bad")


class UrlRule(NamedTuple):
    """A rule matching a host, its subdomains and a ``path`` prefix. ``verdict`` is allow or block."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Settings for building and scoring path templates."""

    # A segment becomes a wildcard if it occurs in fewer than ``min_paths`` paths, at a depth where the host
    # has at least ``min_variety`` distinct segments.
    min_paths: int = 3
    min_variety: int = 5
    # Sibling branches merge if their bad-page rate is within this many standard errors of the pooled rate.
    max_deviation: float = 2.0
    # Pseudo-count that smooths a template's purity towards its host's, and the host's towards ``prior``.
    smoothing: float = 2.0
    prior: float = 0.2
    reject_purity: float = 0.75


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty without a ``://``."""
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def weak_labels(pages: DataFrame, max_noise: float = 0.02) -> DataFrame:
    """Label a crawl heuristically: a page is ``bad`` if its host contains a spam term or its HTML is noisy.

    HTML is noisy if it has more than ``max_noise`` pipe separators and symbol runs per character. Pages without
    HTML can only be labelled by their host.
    """
    host, _ = host_and_path(text_or_empty("url"))
    html = col("html").cast("string")
    is_spam = host.rlike(f"(?<![a-z])(?:{'|'.join(SPAM_TERMS)})(?![a-z])")
    noise_count = regexp_count(html, lit(r"[#*$%!]{2,}|&amp;&amp;| \| "))
    return pages.select(
        "url", (is_spam | (noise_count > max_noise * length(html))).alias("bad")
    )


def path_templates(
    urls: DataFrame, labels: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the ``template`` and its ``purity`` (smoothed bad-page rate) for each distinct ``host`` and ``path``.

    ``labels`` has a ``url`` and a ``bad`` flag; each row with a non-null flag counts once. In a template,
    ``{n}`` stands for digits, ``{id}`` for a long hexadecimal id, ``{any}`` for a variable segment, and
    ``{like:x}`` for x and the siblings that were merged with it.
    """
    url_labels = urls.select("url", lit(None).cast("boolean").alias("bad")).union(
        labels.select("url", "bad")
    )
    with working_tables(urls.sparkSession, "urls") as save:
        paths = save(
            url_labels.groupBy(*host_and_path(text_or_empty("url")))
            .agg(count("bad").alias("labelled"), count_if("bad").alias("bad"))
            .withColumn("path_id", monotonically_increasing_id())
        )
        branches = save(_generalised_branches(paths, settings))
        segments = sort_array(
            collect_list(struct("depth", coalesce("merged", "segment").alias("name")))
        )["name"]
        templates = (
            skew_splittable_join(
                branches,
                _merge_similar_siblings(branches, settings),
                _BRANCH_KEY,
                "left",
            )
            .groupBy("path_id")
            .agg(array_join(segments, "/").alias("template"))
        )
        leaves = save(paths.join(templates, "path_id"))
        scored = skew_splittable_join(
            leaves, _template_purities(leaves, settings), ["host", "template"]
        )
        return materialize(
            scored.select("host", "path", "template", "purity"), "url-templates"
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labels: DataFrame,
    settings: TreeSettings = TreeSettings(),
    keep_cols: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return ``keep_cols`` plus ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` per page.

    The longest matching rule applies, with ties broken by rule order. If none matches, a URL is blocked when
    its template's purity reaches ``reject_purity``. Null and unparseable URLs get an empty host and path.
    Without labels, every purity equals the prior. Duplicate rows are preserved, and empty input returns no rows.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    template_verdict = when(col("purity") >= settings.reject_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce(best_match[1], template_verdict)
    parsed_urls = pages.select(*keep_cols, *host_and_path(text_or_empty("url")))
    return skew_splittable_join(
        parsed_urls, path_templates(pages, labels, settings), ["host", "path"]
    ).select(
        *keep_cols,
        host,
        path,
        best_match[0].alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(column).alias(prefix + column) for column in _COUNT_COLUMNS]


def _generalised_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return one row per path and ``depth``, with its ``segment`` or wildcard and an ancestor hash, ``parent``."""
    patterns = regexp_replace(
        "path", r"(?<![\p{Alnum}])(?=[a-f]*+\d)[\da-f][\da-f-]{15,}+", "{id}"
    )
    patterns = split(regexp_replace(patterns, r"\d+", "{n}"), "/")
    segments = paths.select(
        "path_id", "host", *_COUNT_COLUMNS, posexplode(patterns).alias("depth", "shape")
    )
    support = segments.groupBy("host", "depth", "shape").agg(count("*").alias("paths"))
    high_cardinality_depths = (
        support.groupBy("host", "depth")
        .count()
        .filter(col("count") >= settings.min_variety)
    )
    is_rare = (col("paths") < settings.min_paths) & ~col("shape").isin(
        "", "{n}", "{id}"
    )
    wildcards = skew_splittable_join(
        support.filter(is_rare), high_cardinality_depths, ["host", "depth"], "left_semi"
    )
    ancestors = (
        Window.partitionBy("path_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        skew_splittable_join(segments, wildcards, ["host", "depth", "shape"], "left")
        .withColumn(
            "segment", when(col("paths").isNotNull(), "{any}").otherwise(col("shape"))
        )
        .withColumn(
            "parent",
            coalesce(bit_xor(xxhash64("depth", "segment")).over(ancestors), lit(0)),
        )
        .select("path_id", "depth", *_BRANCH_KEY, *_COUNT_COLUMNS)
    )


def _merge_similar_siblings(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Pool siblings by majority label and merge those whose bad-page rate matches the pool's under a z-test.

    Unlabelled branches are never merged, as there is no evidence that they are similar.
    """
    pool_key = ["host", "parent", "mostly_bad"]
    nodes = branches.groupBy(*_BRANCH_KEY).agg(*_sum_counts()).filter("labelled > 0")
    nodes = nodes.withColumn("mostly_bad", 2 * col("bad") > col("labelled"))
    pooled_rates = nodes.groupBy(*pool_key).agg(
        (F.sum("bad") / F.sum("labelled")).alias("rate")
    )
    expected = col("labelled") * col("rate")
    is_similar = F.abs(col("bad") - expected) <= settings.max_deviation * sqrt(
        expected * (1 - col("rate"))
    )
    similar = skew_splittable_join(nodes, pooled_rates, pool_key).filter(is_similar)
    merged_name = format_string("{like:%s}", F.min("segment")).alias("merged")
    merged_groups = (
        similar.groupBy(*pool_key)
        .agg(merged_name, count("*").alias("siblings"))
        .filter("siblings > 1")
    )
    return skew_splittable_join(similar, merged_groups, pool_key).select(
        *_BRANCH_KEY, "merged"
    )


def _template_purities(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth_rate(prefix: str, prior: Column | float) -> Column:
        bad_count = col(f"{prefix}bad")
        labelled_count = col(f"{prefix}labelled")
        return (bad_count + settings.smoothing * prior) / (
            labelled_count + settings.smoothing
        )

    templates = leaves.groupBy("host", "template").agg(*_sum_counts())
    hosts = templates.groupBy("host").agg(*_sum_counts("host_"))
    purity = smooth_rate("", prior=smooth_rate("host_", prior=settings.prior))
    return skew_splittable_join(templates, hosts, ["host"]).select(
        "host", "template", purity.alias("purity")
    )
