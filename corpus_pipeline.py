"""Corpus pipeline that filters, deduplicates, decontaminates, redacts and mixes raw documents into a training order.

Each stage takes the output of the previous stage and ``sf_dir``, the directory containing the auxiliary tables
``labels`` and ``benchmark``. Every stage except the last returns only the columns of ``documents``. Nulls
pass through, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tickerlake.llm import mixing, quality, secret_scan
from tickerlake.llm.corpus import DOCUMENT_COLUMNS, read_corpus, working_tables
from tickerlake.llm.decontamination import find_contamination
from tickerlake.llm.minhash import MinHash
from tickerlake.llm.near_duplicates import drop_near_duplicates
from tickerlake.sources.scratch import materialize, create_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike those labelled good. Duplicate rows get the same result."""
    trusted_ids = quality.get_trusted_ids(read_corpus(spark, sf_dir, "labels"))
    return (
        quality.score_quality(docs, trusted_ids, keep=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the smallest ID in each near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs, MinHash(width=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark passage."""
    contamination_df = find_contamination(
        docs, read_corpus(spark, sf_dir, "benchmark"), keep=DOCUMENT_COLUMNS
    )
    return contamination_df.filter("n_hit = 0").select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    ledger = secret_scan.SecretLedger(
        spark, f"{create_scratch_dir(spark, 'secrets')}/ledger"
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return (
        ledger.scan(docs, keep=DOCUMENT_COLUMNS)
        .withColumn("text", secret_scan.redact(col("text"), col("secrets")))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return whole documents in training order, one row per use, with source weights 1, 2, 3 assigned round-robin."""
    return mixing.mix_sources(
        docs, mixing.assign_schedules_round_robin(docs)
    ).training_order()


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to the shared directory and read back."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_tables(spark, "pipeline") as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "training-order")
