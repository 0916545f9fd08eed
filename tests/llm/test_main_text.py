import random
from itertools import product

import pytest

from tests.helpers import assert_rows, collect_dicts
from tests.llm.builders import pages, make_text
from tickerlake.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
)
from tickerlake.llm.min_cut import find_source_side

ONE, TWO, OTHER = (make_text(seed, 40) + "." for seed in range(3))
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>So.</p><p>{TWO}</p>"
TEXT = f"Title {ONE} So. {TWO}"
LINKS = "<ul>" + '<li><a href="/x">Some other page</a>' * 5 + "</ul>"

CASES = {
    "landmarks": (
        f"<head><title>T</title></head><header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}"
        f'</article><section id="comments"><article><p>{OTHER * 9}</p></article></section></main>'
        f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
        TEXT,
    ),
    "class names": (
        f'<div class="cookie-bar">{OTHER}</div><div id=pageHeader>Site</div><div class="post">{ARTICLE}</div>'
        f"<div class='right sidebar'><p>{OTHER}</p></div>",
        TEXT,
    ),
    "no marks": (
        f"<div>{LINKS}</div><div><div>{ARTICLE}</div></div><div><div>© Site, 2031</div></div>",
        TEXT,
    ),
    "flat": (
        f"<body><div>Site</div><div>{LINKS}</div><div>{ARTICLE}</div><div>© Site.</div></body>",
        TEXT,
    ),
    "unmarked comments": (
        f"<body><div>{ARTICLE}</div><div><h3>Replies</h3>"
        + f"<div><b>Reader</b><p>{make_text(5, 12)}.</p></div>" * 3
        + "</div></body>",
        TEXT,
    ),
    "comments longer than the article": (
        f"<div>{ARTICLE}</div><div><h3>30 Comments</h3>"
        + f"<p>{OTHER}</p>" * 30
        + "</div>",
        TEXT,
    ),
    "comments in the article": (
        f"<article>{ARTICLE}<div><h2>Kommentare (1)</h2><p>{OTHER}</div></article>",
        TEXT,
    ),
    "a chapter on comments": (
        f"<article>{ARTICLE}<h2>Comments</h2><p>{OTHER}<h2>Strings</h2><p>{ONE}</article>",
        f"{TEXT} Comments {OTHER} Strings {ONE}",
    ),
    "a long unmarked sidebar": (
        f"<div>{ARTICLE}</div><div>" + f"<div><p>{OTHER}</p></div>" * 4 + "</div>",
        TEXT,
    ),
    "a box beside the article": (
        f"<div id=content><div>{ARTICLE}</div><div><h3>About</h3><p>{OTHER}</div>",
        TEXT,
    ),
    "classes that qualify": (
        f'<div class="no-sidebar"><article class="has-comments tag-social">{ARTICLE}</article></div>'
        f"<div id=comments>{OTHER * 9}</div>",
        TEXT,
    ),
    "a linked headline": (
        f'<article><header><h1><a href="/">Title</a></h1></header><div><p>{ONE}<p>So.<p>{TWO}</div></article>',
        TEXT,
    ),
    "a headline above the text": (
        f"<div>{LINKS}</div><div><h1>Title</h1><div><p>{ONE}<p>So.<p>{TWO}</div>",
        TEXT,
    ),
    "an article's header": (
        f'<div class="post-header"><h1>Title</h1></div><div class="post-body"><p>{ONE}<p>So.<p>{TWO}</div>',
        TEXT,
    ),
    "a summary above the text": (
        f"<main><div><h1>Title</h1><p>{OTHER}</div><div><p>{ONE}<p>{TWO}</div></main>",
        f"Title {OTHER} {ONE} {TWO}",
    ),
    "the site's name as a headline": (
        f"<div><h1>Site</h1></div>{LINKS}<div><p>{ONE}<p>{TWO}</div>",
        f"{ONE} {TWO}",
    ),
    "divisions as paragraphs": (
        f"<div>{LINKS}</div><div><h1>Title</h1><div>{ONE}</div><div>{TWO * 4}</div></div>",
        f"Title {ONE} {TWO * 4}",
    ),
    "a heading's id": (
        f'<article>{ARTICLE}<h2 id="related-work">Related work</h2></article>',
        f"{TEXT} Related work",
    ),
    "a listing": (
        f'<article>{ARTICLE}<pre>x = 1 <span class="comment"># one</span></pre>',
        f"{TEXT} x = 1 # one",
    ),
    "fallback text": (
        f'<article>{ARTICLE}<video>Cannot play.</video><p style="DISPLAY: NONE">x</article>',
        TEXT,
    ),
    "an article in a wider main": (
        f"<main><header>Site</header><article>{ARTICLE}</article><div><p>Nice one!</p></div></main>",
        TEXT,
    ),
    "sections": (
        "<div>" + f"<div><h2>Part</h2><p>{ONE}</p></div>" * 3 + "</div>",
        " ".join([f"Part {ONE}"] * 3),
    ),
    "a layout table": (
        f"<table><tr><td>{LINKS}<td>{ONE}<br><br>{TWO}<tr><td>© Site</table>",
        f"{ONE} {TWO}",
    ),
    "inserts": (
        f'<article><p>{ONE}</p><div class="ad">{OTHER}</div><p>So.</p><form>Sign up <button>Now</button></form>'
        f"{LINKS}<p hidden>x</p><p>{TWO}</p></article>",
        f"{ONE} So. {TWO}",
    ),
    "a link amid the article": (
        f'<div><p>{ONE}<p><a href="/">So.</a><p>{TWO}</div>',
        f"{ONE} So. {TWO}",
    ),
    "a wrapping form": (
        f'<form><div class="with-sidebar"><main>{ARTICLE}</main></div></form>',
        TEXT,
    ),
    "an unclosed menu": (f"<nav>{LINKS}<article>{ARTICLE}", TEXT),
    "references and space": (
        "<article><p> a&amp;lt;\n\t&#x1F600;<b>b</b>old&nbsp;1 < 2<br>x</article>",
        "a&lt; 😀bold 1 < 2 x",
    ),
    "scripts and comments": (
        '<article><script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>no</p> --><p title="a>b">Yes</P></div><!-- open',
        "Yes",
    ),
    "endless references": (
        f"<article>&#{'0' * 5000}65; &#{'9' * 5000};",
        "A \N{REPLACEMENT CHARACTER}",
    ),
    "plain text": (ONE, ONE),
    "only a menu": (f"<nav>{LINKS}</nav>", ""),
    "very long and deep": (
        "<div>" * 5000 + "<article>" + "<p>Word." * 30_000,
        " ".join(["Word."] * 30_000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def extracted(request, spark, corpus_dir):
    pages_df = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    weights = (
        PRIOR_WEIGHTS if request.param == "prior" else fit_block_classifier(pages_df)
    )
    rows = [
        (page_id, name, html) for page_id, (name, (html, _)) in enumerate(CASES.items())
    ]
    return {
        row["url"]: row
        for row in collect_dicts(extract_main_text(pages(spark, rows), weights))
    }


@pytest.mark.parametrize("name", CASES)
def test_extracts_expected_main_text(extracted, name):
    assert (extracted[name]["text"], extracted[name]["n_chars"]) == (
        CASES[name][1],
        len(CASES[name][1]),
    )


def test_preserves_word_order_in_malformed_html(spark):
    tags = "p div h1 h2 article main nav header pre td video span a".split()
    markup = [
        f"<{slash}{tag}{attrs}>"
        for tag in tags
        for slash, attrs in (("", ""), ("/", ""), ("", " class=ad href"))
    ]

    def make_random_html(rng):
        return "".join(
            rng.choice(markup) + rng.choice(["", "Comments", f" {position} "])
            for position in range(40)
        )

    rows = collect_dicts(
        extract_main_text(
            pages(
                spark,
                [
                    (seed, None, make_random_html(random.Random(seed)))
                    for seed in range(2000)
                ],
            )
        )
    )
    positions_by_page = [
        [int(word) for word in row["text"].split() if word.isdigit()] for row in rows
    ]
    assert len(rows) == 2000 and any(positions_by_page)
    assert all(positions == sorted(set(positions)) for positions in positions_by_page)


def test_classifier_learns_from_semantic_markup(spark):
    html = f"<article><p>{ONE[:-1]}</p></article><footer><p>{OTHER}</p></footer>"
    assert (
        fit_block_classifier(pages(spark, [(1, "u", html)])).ends_sentence
        < PRIOR_WEIGHTS.ends_sentence
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    assert_rows(
        extract_main_text(pages(spark, [(None, None, ARTICLE)] * 2)),
        [(None, None, TEXT, len(TEXT))] * 2,
    )
    assert fit_block_classifier(pages(spark, [])) == PRIOR_WEIGHTS
    assert_rows(extract_main_text(pages(spark, [])), [])


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    gains = [rng.randint(-9, 9) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(1, 5)) for _ in range(12)]

    def score_labels(labels):
        cut_cost = sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_cost, -sum(labels)

    assert tuple(find_source_side(gains, edges)) == max(
        product([False, True], repeat=8), key=score_labels
    )
