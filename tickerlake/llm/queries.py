"""Queries that run each corpus operator on a full table. Each takes ``(spark, data_dir)`` and has a flat schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tickerlake.llm import language, main_text, mixing, quality, secret_scan, urls
from tickerlake.llm.corpus import read_corpus
from tickerlake.llm.decontamination import find_contamination
from tickerlake.llm.licenses import scan_licenses
from tickerlake.llm.minhash import MinHash
from tickerlake.llm.near_duplicates import near_duplicate_groups
from tickerlake.llm.repeats import find_repeats
from tickerlake.sources.scratch import create_scratch_dir

URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences, whether it is itself a licence text or contains one."""
    licenses = scan_licenses(read_corpus(spark, data_dir, "documents"))
    return licenses.withColumn("license_ids", array_join("license_ids", ","))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    docs = read_corpus(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHash(width=3, percent=85)).drop("text_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, matched items and spans."""
    overlap = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out from training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model, keep=("doc_id", "held_out"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the label statistics of its URL template."""
    pages = read_corpus(spark, data_dir, "pages")
    return urls.classify_urls(pages, URL_RULES, urls.weak_labels(pages))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and score its similarity to the documents labelled good."""
    trusted_ids = quality.get_trusted_ids(read_corpus(spark, data_dir, "labels"))
    return quality.score_quality(read_corpus(spark, data_dir, "documents"), trusted_ids)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials using a new ledger. The counts and digest cover only the base rules."""
    ledger = secret_scan.SecretLedger(
        spark, f"{create_scratch_dir(spark, 'secrets')}/ledger"
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return ledger.scan(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            _format_spans(filter_secrets(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeats of at least 400 bytes and summarize each document's removed and remaining content.

    Passages of over 50 words shared with another document are reported even if they are too short to be removed.
    """
    deduped = find_repeats(
        read_corpus(spark, data_dir, "documents"), min_bytes=400, min_words=51
    ).removed()
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remainder")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
        "n_shared_words",
        _format_spans(col("shared_spans"), "start", "end").alias("shared_spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_block_classifier(pages))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and position in the mix, weighting sources 1, 2, 3 round-robin."""
    docs = read_corpus(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.assign_schedules_round_robin(docs), whole_documents=False
    ).per_document()


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
