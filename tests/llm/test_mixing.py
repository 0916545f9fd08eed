from collections import Counter
from itertools import accumulate

import pytest

from tests.helpers import assert_rows, collect_dicts
from tests.llm.builders import documents, make_text, make_df
from tickerlake.llm.mixing import mix_sources, assign_schedules_round_robin


def corpus(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [
            (n, make_text(n, size), None, source)
            for n, (source, size) in enumerate(doc_specs)
        ],
    )


def schedules(spark, rows):
    return make_df(spark, "source string, weights array<double>", rows)


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark):
    # In code point order, the weights are B 1, a 2, ｚ 3, 😀 1 and null 2. Source a reaches the cap only after ｚ does.
    docs = corpus(
        spark,
        {None: [50] * 8, "😀": [20] * 10, "ｚ": [4, 6], "a": [35, 35], "B": [11] * 20},
    )
    mixed_df = mix_sources(
        docs, assign_schedules_round_robin(docs), whole_documents=False
    ).per_document()
    rows = collect_dicts(mixed_df.join(docs.select("doc_id", "source"), "doc_id"))
    targets = {"B": 165, "a": 210, "ｚ": 30, "😀": 165, None: 330}
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert {
        source: sum(row["taken"] for row in rows if row["source"] == source)
        for source in targets
    } == targets
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
    repartitioned_df = docs.repartition(5)
    assert_rows(
        mix_sources(
            repartitioned_df,
            assign_schedules_round_robin(repartitioned_df),
            whole_documents=False,
        ).per_document(),
        mixed_df,
    )


def test_training_order_follows_weight_schedules(spark):
    docs = corpus(
        spark,
        {
            "early": [10] * 200,
            "late": [10] * 200,
            "peak": [10] * 100,
            "unlisted": [10] * 100,
        },
    )
    schedule_rows = [
        ("early", [2.0, 0.0]),
        ("late", [None, 2.0]),
        ("peak", [0.0, 0.0, 4.0, 0.0, -1.0]),
        ("absent", [9.0]),
    ]
    order = collect_dicts(
        mix_sources(docs, schedules(spark, schedule_rows)).training_order()
    )
    assert [row["position"] for row in order] == sorted(
        row["position"] for row in order
    )
    assert [row["stream_offset"] for row in order] == [
        0,
        *accumulate(row["taken"] for row in order),
    ][:-1]
    quarter_counts = Counter((row["source"], int(4 * row["position"])) for row in order)
    expected = {
        "early": [87.5, 62.5, 37.5, 12.5],
        "late": [12.5, 37.5, 62.5, 87.5],
        "peak": [0, 100, 100, 0],
    }
    for source, counts in (expected | {"unlisted": [0] * 4}).items():
        assert [
            quarter_counts[source, quarter] for quarter in range(4)
        ] == pytest.approx(counts, abs=0.6)
    assert [row["epoch"] for row in order if row["source"] == "peak"] == [0] * 100 + [
        1
    ] * 100


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            (1, None),
            (2, " "),
            *[(None, "a b")] * 2,
            (3, make_text(1, 100_000)),
            (4, "", "", "x"),
        ],
    )
    mix = mix_sources(docs, schedules(spark, [(None, [1.0]), ("x", [5.0])]))
    assert_rows(
        mix.per_document().select("doc_id", "size", "taken"),
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 2, 2),
            (None, 2, 2),
            (3, 100_000, 100_000),
            (4, 0, 0),
        ],
    )
    assert_rows(mix.training_order().select("doc_id"), [(None,), (None,), (3,)])


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert_rows(
        mix_sources(docs, assign_schedules_round_robin(docs)).per_document(), []
    )
