import numpy as np
import pytest

from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.builders import documents, replace_random_words, make_text
from tickerlake.llm import near_duplicates
from tickerlake.llm.minhash import MinHash, ShingleSets
from tickerlake.llm.near_duplicates import near_duplicate_groups


def assert_matches_brute_force(spark, texts, width, percent, **options):
    expected = brute_force.near_duplicates(dict(enumerate(texts)), width, percent)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), MinHash(width, percent), **options
    )
    assert_rows(
        groups_df.drop("text_id"),
        [
            (doc_id, size, component_id, doc_id == component_id)
            for doc_id, (size, component_id) in expected.items()
        ],
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(3, 85, 2**18), (5, 80, 4096)]
)
def test_clustered_and_chained_duplicates_match_brute_force(
    spark, width, percent, block_shingles
):
    cluster = [
        replace_random_words(make_text(1, 150), seed, seed % 9) for seed in range(200)
    ]
    words = make_text(2, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    boilerplate = [
        f"{make_text(3, 30)} {make_text(seed, 12)}" for seed in range(100, 140)
    ]
    assert_matches_brute_force(
        spark,
        cluster + chain + boilerplate,
        width,
        percent,
        block_shingles=block_shingles,
    )


def test_highly_similar_documents_skip_tiled_comparison(spark, monkeypatch):
    candidate_counts = []
    original_compare = near_duplicates._compare_in_tiles

    def compare_spy(candidates_df, minhash):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, minhash)

    monkeypatch.setattr(near_duplicates, "_compare_in_tiles", compare_spy)
    groups_df = near_duplicate_groups(
        documents(spark, [(n, f"{make_text(1, 300)} end{n}") for n in range(1500)])
    )
    assert_rows(groups_df.select("component_id").distinct(), [(0,)])
    assert candidate_counts == [0]


def test_short_empty_and_very_long_texts(spark):
    long_text = make_text(1, 120_000)
    short_texts = [
        "a b",
        "A\x0bB ",
        "a b c",
        "a",
        "É",
        "é",
        "a\u00a0b",
        "a a a",
        "a a a a a",
    ]
    assert_matches_brute_force(
        spark,
        [
            None,
            "",
            " \n",
            "",
            *short_texts,
            long_text,
            replace_random_words(long_text, 1, 500),
            long_text[:300_000],
        ],
        3,
        85,
    )


def test_null_ids_ties_and_duplicate_rows(spark):
    rows = [
        (None, make_text(1)),
        (7, make_text(1)),
        (7, make_text(1)),
        (None, make_text(2)),
        (None, None),
        (3, "a b"),
        (3, "A B"),
    ]
    assert_rows(
        near_duplicate_groups(documents(spark, rows)).select(
            "doc_id", "component_id", "kept"
        ),
        [(None, 7, False), (3, 3, True), (3, 3, False)]
        + [(7, 7, True), (None, None, True)] * 2,
    )


def test_empty_input(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])), [])


def test_similarity_threshold_is_inclusive():
    texts = [" ".join(map(str, range(size))).encode() for size in (100, 85, 84)]
    assert ShingleSets(MinHash(1, 85), texts).similar(0, np.array([1, 2])).tolist() == [
        1
    ]


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = MinHash(1, 85)
    rng = np.random.default_rng(0)
    hash_match_rates, band_match_rates = [], []
    for _ in range(200):
        words = [str(word).encode() for word in rng.integers(0, 2**60, 100)]
        signature_a, signature_b = (
            minhash.signature(minhash.shingle_hashes(tokens))
            for tokens in (words, words[:85])
        )
        hash_match_rates.append((signature_a == signature_b).mean())
        band_match_rates.append(
            (signature_a == signature_b).reshape(minhash.bands, -1).all(axis=1).mean()
        )
    assert np.mean(hash_match_rates) == pytest.approx(0.85, abs=0.01)
    assert np.mean(band_match_rates) == pytest.approx(0.85**6, abs=0.03)
