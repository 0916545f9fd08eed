"""Validate queries on the sample corpus against brute-force results or held-out rows."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from tests.helpers import assert_rows, collect_dicts, load
from tests.llm import brute_force
from tickerlake.llm import queries
from tickerlake.llm.__main__ import main


@pytest.fixture(scope="module")
def docs(corpus_dir):
    return {row["doc_id"]: row for row in load(corpus_dir, "documents")}


@pytest.fixture(scope="module")
def texts(docs):
    return {doc_id: row["text"] for doc_id, row in docs.items()}


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_licenses(spark, corpus_dir, texts):
    licensed_df = (
        queries.document_licenses(spark, corpus_dir)
        .filter("license_ids <> ''")
        .select("doc_id")
    )
    assert_rows(
        licensed_df,
        [
            (doc_id,)
            for doc_id, text in texts.items()
            if re.search("License|rights reserved", text)
        ],
    )


def test_near_duplicates(spark, corpus_dir, texts):
    groups = brute_force.near_duplicates(texts, 3, 85)
    expected = [
        (doc_id, size, component_id, doc_id == component_id)
        for doc_id, (size, component_id) in groups.items()
    ]
    assert_rows(queries.near_duplicate_classes(spark, corpus_dir), expected)


def test_benchmark_overlap(spark, corpus_dir, texts):
    overlaps = brute_force.contamination(
        texts, [(row["item_id"], row["text"]) for row in load(corpus_dir, "benchmark")]
    )
    expected = [
        (
            doc_id,
            word_count,
            overlap_count,
            len(items),
            digest(items),
            overlap_count > 0,
        )
        for doc_id, (word_count, overlap_count, items) in overlaps.items()
    ]
    assert_rows(queries.benchmark_overlap(spark, corpus_dir).drop("spans"), expected)


def test_language_accuracy_on_held_out_documents(spark, corpus_dir, docs):
    held_out = collect_dicts(
        queries.document_languages(spark, corpus_dir).filter("held_out")
    )
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    assert sum(
        row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out
    ) >= 0.97 * len(held_out)


def test_only_spam_hosts_are_blocked_when_no_rule_matches(spark, large_data_dir):
    unmatched_rows = collect_dicts(
        queries.url_verdicts(spark, large_data_dir).filter("rule IS NULL")
    )
    assert {("-" in row["host"], row["verdict"]) for row in unmatched_rows} == {
        (True, "block"),
        (False, "allow"),
    }


def test_quality(spark, corpus_dir, texts):
    quality_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.document_quality(spark, corpus_dir))
    }
    assert {
        doc_id: tuple(row.values())[1:6] for doc_id, row in quality_by_id.items()
    } == {
        doc_id: brute_force.compute_text_statistics(text)
        for doc_id, text in texts.items()
    }
    scored_ids = [
        doc_id for doc_id, row in quality_by_id.items() if not row["base_failed"]
    ]
    assert all(
        quality_by_id[doc_id]["kept"] != bool(re.search(r"\||!!|\$\$\$", texts[doc_id]))
        for doc_id in scored_ids
    )


def test_secrets(spark, corpus_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        secrets = brute_force.find_base_secrets(text)
        counts = Counter(kind for kind, _, _ in secrets)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in secrets]
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest(spans),
                ",".join(spans),
            )
        )
    assert_rows(queries.document_secrets(spark, corpus_dir), expected)


def test_repeated_passages(spark, corpus_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (spans, deduplicated) in zip(
            texts.items(), brute_force.remove_repeated_spans(texts.values(), 400)
        )
    ]
    expected = [
        (*row, word_count, ",".join(f"{start}:{end}" for start, end in spans))
        for row, (word_count, spans) in zip(
            expected, brute_force.find_shared_passages(texts.values(), 51)
        )
    ]
    assert_rows(queries.repeated_passages(spark, corpus_dir).drop("spans"), expected)


def test_page_texts(spark, corpus_dir):
    def extract_article(page):
        markup = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = [
        (
            page["page_id"],
            page["url"],
            extract_article(page),
            len(extract_article(page)),
        )
        for page in load(corpus_dir, "pages")
    ]
    assert_rows(queries.page_texts(spark, corpus_dir), expected)


def test_source_mix(spark, corpus_dir, docs):
    sampled_words, targets = Counter(), {}
    for row in collect_dicts(queries.source_mix(spark, corpus_dir)):
        document = docs[row["doc_id"]]
        assert (
            row["taken"]
            <= 3 * row["size"]
            == 3 * len(brute_force.words(document["text"]))
        )
        sampled_words[document["source"]] += row["taken"]
        targets[document["source"]] = row["target"]
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted(targets))}
    words_per_weight = sum(
        len(brute_force.words(row["text"])) for row in docs.values()
    ) / sum(weights.values())
    assert targets == pytest.approx(
        {source: weight * words_per_weight for source, weight in weights.items()}
    )
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_cli_saves_query_result(spark, small_data_dir, tmp_path):
    main(
        [
            "benchmark_overlap",
            "--data",
            small_data_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        load(small_data_dir, "documents")
    )
