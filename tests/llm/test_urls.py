from tests.helpers import assert_rows, collect_dicts
from tests.llm.builders import pages, make_text, make_df
from tickerlake.llm.queries import URL_RULES
from tickerlake.llm.urls import classify_urls, weak_labels


def run_url_filter(spark, urls, labels=(), rules=()):
    return classify_urls(
        pages(spark, enumerate(urls)),
        rules,
        make_df(spark, "url string, bad boolean", labels),
    )


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/x" * 3000
    cases = {
        "http://a.NET/x?q=/en/": ("a.net", "/x", "net/", "block"),
        "https://Blog.Example.net/en/1#a": (
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://org/fr/?u=http://a.net/": ("org", "/fr/", "org/fr/", "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://É.net:80/": ("É.net:80", "/", None, "allow"),
        f"http://planet{deep_path}": ("planet", deep_path, None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = run_url_filter(spark, cases, rules=URL_RULES).drop(
        "template", "purity"
    )
    assert_rows(
        classified_df,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_templates_generalise_merge_and_classify_unlabelled_urls(spark):
    names = sorted(set(make_text(1, 40).split()))
    labels = [
        (f"http://a.com/u/{name}/{'shop' if n % 2 else 'blog'}", n % 2 == 1)
        for n, name in enumerate(names)
    ]
    labels += [
        (f"http://a.com/{segment}/{n}", n != 0)
        for segment in ("tag", "print")
        for n in range(15)
    ]
    labels += [(f"http://a.com/news/{n}", n == 0) for n in range(30)]
    labels += [
        ("http://b.com/once/1", True),
        ("http://b.com/once/2", None),
        (None, None),
    ]
    expected = {
        "http://a.com/u/newcomer/shop": ("/u/{any}/shop", "block"),
        "http://a.com/u/stranger/blog": ("/u/{any}/blog", "allow"),
        "http://a.com/tag/999": ("/{like:print}/{n}", "block"),
        "http://a.com/news/999": ("/news/{n}", "allow"),
        "http://b.com/tag/999": ("/tag/{n}", "allow"),
        "http://b.com/once/3": ("/once/{n}", "allow"),
        "http://c.com/f/0123abcd-4567-89ef-0123-456789abcdef.pdf": (
            "/f/{id}.pdf",
            "allow",
        ),
    }
    classified_rows = sorted(
        collect_dicts(run_url_filter(spark, expected, labels)),
        key=lambda row: row["page_id"],
    )
    assert [(row["template"], row["verdict"]) for row in classified_rows] == list(
        expected.values()
    )
    assert abs(classified_rows[5]["purity"] - (1 + 2 * (1 + 2 * 0.2) / 3) / 3) < 1e-12


def test_weak_labels_and_duplicate_rows(spark):
    spam_page = (None, "http://big-casino.com/1", "<p>Welcome</p>")
    rows = [spam_page] * 5 + [
        (2, "http://roads.com/", "<p>Fine</p>"),
        (3, "http://x.com/", "a$$$ b###"),
        (4, None, None),
    ]
    pages_df = pages(spark, rows)
    assert_rows(
        weak_labels(pages_df).select("bad"), [(True,)] * 6 + [(False,), (None,)]
    )
    classified_df = classify_urls(pages_df, [], weak_labels(pages_df)).select(
        "page_id", "verdict"
    )
    assert_rows(
        classified_df,
        [(None, "block")] * 5 + [(2, "allow"), (3, "allow"), (4, "allow")],
    )


def test_empty_input(spark):
    assert_rows(run_url_filter(spark, []), [])
