import random

from tests.helpers import assert_rows, collect_dicts
from tests.llm import brute_force
from tests.llm.builders import documents, make_text, make_df
from tickerlake.llm.quality import score_quality, get_trusted_ids


def make_doc_ids_df(spark, doc_ids):
    return make_df(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "x\n \nx\n \nx ",
        make_text(1, 150_000),
        "again " * 100_000,
    ]
    stats_df = score_quality(
        documents(spark, enumerate(texts)), make_doc_ids_df(spark, [])
    ).drop("base_failed", "kept", "score")
    assert_rows(
        stats_df,
        [
            (doc_id, *brute_force.compute_text_statistics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_base_rule_boundary_values(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(30) + " x" * 30,
        make_distinct_words(30) + " x" * 31,
        None,
    ]
    scored_df = score_quality(
        documents(spark, [*enumerate(texts), *[(None, texts[1])] * 2]),
        make_doc_ids_df(spark, []),
    )
    expected = [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
        (4, True),
        (None, False),
        (None, False),
    ]
    assert_rows(
        scored_df.select("doc_id", "base_failed", "kept", "score"),
        [(doc_id, failed, not failed, 0.0) for doc_id, failed in expected],
    )


def test_rejects_out_of_distribution_text_regardless_of_length(spark, monkeypatch):
    clean_texts = [make_text(seed, 60 + 5 * seed) for seed in range(80)]
    noisy_texts = [
        make_text(seed, word_count).replace(" ", separator)
        for seed, word_count in ((90, 60), (91, 900))
        for separator in (" | ", "$$$ ")
    ]
    docs_df = documents(spark, enumerate(clean_texts + noisy_texts))
    trusted_ids_df = make_doc_ids_df(spark, [*range(0, 80, 3), 0, None])
    scored_rows = collect_dicts(score_quality(docs_df, trusted_ids_df))
    assert sorted(row["doc_id"] for row in scored_rows if not row["kept"]) == [
        80,
        81,
        82,
        83,
    ]
    monkeypatch.setattr("tickerlake.llm.quality.MAX_BROADCAST_IDS", 0)
    assert_rows(score_quality(docs_df.repartition(5), trusted_ids_df), scored_rows)


def test_trusted_ids_require_consistently_positive_labels(spark):
    labels = [
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
        (None, 1, 0),
    ]
    assert_rows(
        get_trusted_ids(make_df(spark, "doc_id long, quality int, toxic int", labels)),
        [(1,), (2,)],
    )


def test_empty_input(spark):
    assert_rows(score_quality(documents(spark, []), make_doc_ids_df(spark, [1])), [])
