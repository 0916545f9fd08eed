import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_rows, collect_dicts
from tests.llm.builders import documents
from tickerlake.llm.language import codewords, fit_language_model, identify_languages

LANGUAGES = [f"l{index}" for index in range(9)]


def make_sentence(language, seed, n_words=40):
    """Generate a sentence in a synthetic language. Languages share an alphabet but use different syllables."""
    language_rng = random.Random(language)
    syllables = [
        "".join(language_rng.choices("abcdeéfghiklmnoöprstu", k=2)) for _ in range(25)
    ]
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    counts = dict.fromkeys(LANGUAGES, 20) | {"l0": 2000}
    rows = [
        (n, make_sentence(language, n), language)
        for language, count in counts.items()
        for n in range(count)
    ]
    return fit_language_model(
        documents(
            spark,
            [*rows, (1, "unlabelled", None), (2, "123", "digits"), (3, None, "no")],
        ),
        450,
    )


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 40, 150])
def test_codewords_differ_in_at_least_half_their_bits(count):
    codebook = codewords(count)
    assert (
        min((left != right).mean() for left, right in combinations(codebook, 2)) >= 0.5
    )
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_learns_rare_languages_despite_class_imbalance(spark, model):
    rows = [
        (n, make_sentence(language, -n, 12).upper(), language)
        for language in LANGUAGES
        for n in range(5000, 5020)
    ]
    predictions = collect_dicts(
        identify_languages(documents(spark, rows), model, keep=["lang"])
    )
    assert model.languages == LANGUAGES
    assert np.mean([row["lang"] == row["lang_pred"] for row in predictions]) >= 0.98


def test_decode_corrects_single_bit_error(model):
    margins = 3 * model.codewords[4]
    margins[0] *= -1
    assert model.decode(margins).argmax() == 4


def test_mixed_language_text_is_ambiguous(spark, model):
    mixed_rows = [
        (
            pct,
            f"{make_sentence('l1', 7000, pct)} {make_sentence('l2', 7001, 100 - pct)}",
        )
        for pct in range(101)
    ]
    predictions = collect_dicts(identify_languages(documents(spark, mixed_rows), model))
    ambiguous = [row for row in predictions if row["ambiguous"]]
    assert ambiguous and all(25 < row["doc_id"] < 75 for row in ambiguous)
    assert all(
        {row["lang_pred"], row["runner_up"]} == {"l1", "l2"} for row in ambiguous
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_handles_edge_case_texts(spark, model):
    long_text = f"{make_sentence('l1', 1, 2000)} {make_sentence('l3', 1, 100_000)}"
    rows = [(1, None), (2, ""), (3, "12 ½ ?!"), (None, long_text), (None, long_text)]
    predictions = identify_languages(documents(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    assert_rows(
        predictions,
        [(doc_id, "und", False) for doc_id in (1, 2, 3)] + [(None, "l3", True)] * 2,
    )
    assert_rows(identify_languages(documents(spark, []), model), [])


@pytest.mark.parametrize("section_bytes", [1, 2, 3, 50])
def test_prediction_is_independent_of_chunk_size_and_separators(
    model, monkeypatch, section_bytes
):
    text = make_sentence("l2", 1)
    expected = model.predict(text.encode())
    monkeypatch.setattr("tickerlake.llm.language._SECTION_BYTES", section_bytes)
    assert model.predict(f"(1) {text.replace(' ', ',  ')}...".encode()) == expected


def test_peak_memory_is_bounded_relative_to_text_size(model):
    text = f"{make_sentence('l2', 1, 1000)} ".encode() * 500
    tracemalloc.start()
    language, *_ = model.predict(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert language == "l2" and peak_bytes < 20 * len(text)


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], ("und", 0.0)),
        ([(1, "abc", "x")], ("x", 1.0)),
        ([(1, "abc", "y"), (2, "abc", "x")], ("x", 0.5)),
    ],
    ids=["no language", "one", "a tie"],
)
def test_handles_insufficient_training_data(spark, training, expected):
    predictions = identify_languages(
        documents(spark, [(1, "abc")]), fit_language_model(documents(spark, training))
    )
    assert_rows(predictions.select("lang_pred", "score"), [expected])
