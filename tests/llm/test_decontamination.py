import pytest

from tests.helpers import assert_rows, collect_dicts
from tests.llm import brute_force
from tests.llm.builders import documents, make_text, make_df
from tickerlake.llm.decontamination import MAX_PATTERN_BYTES, find_contamination

QUESTION = make_text(1, 25)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Short one?"),
    (4, "..."),
    (5, None),
    (None, "no name"),
]
TEXTS = [
    f"{make_text(2)} {QUESTION} {make_text(3)}",
    " ".join(QUESTION.split()[3:12]),
    " ,\n".join(QUESTION.split()[3:13]).replace("a", "A"),
    "SHORT-one short_one",
    "ashort one, short ones, short\u00a0one",
    "it has no name",
    f"{make_text(4, 100_000)} short one",
    "",
    None,
]


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize(
    "max_pattern_bytes", [MAX_PATTERN_BYTES, 1500], ids=["one automaton", "several"]
)
def test_matches_brute_force(spark, max_pattern_bytes):
    docs = documents(spark, [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0])])
    result_df = find_contamination(
        docs, benchmark(spark, BENCHMARK_ITEMS), max_pattern_bytes=max_pattern_bytes
    )
    expected = brute_force.contamination(dict(enumerate(TEXTS)), BENCHMARK_ITEMS)
    assert expected[0] == (185, 25, ["10", "9"])
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        [
            (doc_id, *result)
            for doc_id, result in [
                *expected.items(),
                (0, expected[0]),
                (None, expected[0]),
            ]
        ],
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Größe:  WHAT,is\tπ? — then; about…no, about 3"
    items = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "what is π", "About 3.")],
    )
    [row] = collect_dicts(
        find_contamination(
            documents(spark, [(1, text)]), items, item_texts=["question", "answer"]
        )
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "WHAT,is\tπ",
        "about 3",
    ]


def test_handles_empty_inputs(spark):
    assert_rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [], [], [])],
    )
    assert_rows(
        find_contamination(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)), []
    )
