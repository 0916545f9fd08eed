"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from tests.helpers import assert_rows, collect_dicts
from tests.llm.builders import documents, replace_random_words, make_text, make_df
from tickerlake.llm.corpus import DOCUMENT_COLUMNS

CLEAN_DOCS = [(doc_id, make_text(doc_id, 120), "xx", "web", 7) for doc_id in range(40)]
QUESTION = make_text(99, 20)
ODD = [(None, make_text(60), None, None, None)] * 2 + [
    (61, None),
    (62, ""),
    (63, make_text(63, 60_000), None, "web"),
]
BAD_DOCS = [
    (50, make_text(50).replace(" ", "### "), "xx", "web"),
    (51, replace_random_words(CLEAN_DOCS[0][1], 1, 1), "xx", "web"),
    (52, f"{make_text(52)} {QUESTION}", "xx", "web"),
    (53, f"{make_text(53)} password: madeup123", "xx", "web"),
]


def write_corpus(spark, output_dir, rows):
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels = [(doc_id, 1, 0) for doc_id in range(20)]
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS + BAD_DOCS)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality", [50, 61, 62]),
        ("near_duplicates", [51, None]),
        ("decontamination", [52]),
        ("secrets", []),
    ],
)
def test_each_stage_drops_only_expected_documents(spark, folder, stage, dropped):
    rows = CLEAN_DOCS + BAD_DOCS + ODD
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents(spark, rows), folder
    )
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert_rows(
        [(row["doc_id"],) for row in collect_dicts(result_df)]
        + [(doc_id,) for doc_id in dropped],
        [row[:1] for row in rows],
    )


def test_mix_stage_handles_edge_case_rows(spark, folder):
    mixed_df = corpus_pipeline.mix(spark, documents(spark, ODD), folder)
    assert_rows(mixed_df.select("doc_id"), [(None,)] * 6 + [(63,)])


def test_pipeline_end_to_end(spark, folder):
    redacted = f"{make_text(53)} [REDACTED]"
    result_df = corpus_pipeline.run(spark, folder)
    assert_rows(
        result_df.select(*DOCUMENT_COLUMNS),
        [*CLEAN_DOCS, (53, redacted, "xx", "web", len(redacted))],
    )


def test_empty_input(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])), [])
