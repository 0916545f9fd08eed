"""Builders for small test corpora. All texts, pages and credentials in these tests are synthetic."""

import random
from itertools import product

import pyarrow as pa

from tickerlake.llm.corpus import parse_arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use themselves, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "text_id node bucket row identity size kept score spans secrets item_ids host path rule bad lot count rank n_bytes"
    " covered weights origin target position digest _hash _argument_0 _measures"
).split()

_VOCABULARY = [
    "".join(parts)
    for parts in product(
        ["ba", "ko", "li", "mu", "ne", "ra", "so", "ti", "vü"], repeat=3
    )
]


def make_text(seed, n_words=80):
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=n_words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_df(spark, schema, rows):
    fields = parse_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text, ...)`` tuples, adding columns with conflicting names."""
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).repartition(
        2
    )


def pages(spark, rows):
    df = make_df(spark, "page_id long, url string, html string", rows)
    return with_conflicting_columns(df).selectExpr("*", "1 AS text", "'x' AS n_chars")
