"""URL rules, trees on made-up URLs kept from learning, and odd rows."""

import math
import random
from collections import Counter

from formtable.llm.url_filter import judge_urls, learn_url_filter, with_features


def url(i):
    """A made-up URL; those of parked pages carry long numbers and many parameters."""
    draw = random.Random(i)
    if i % 3 == 0:
        return f"https://park.test/{draw.randrange(10**12)}?a={draw.random()}&b={draw.random()}", 1
    return f"https://news.test/{draw.choice('abc')}/story-of-{draw.choice(['rain', 'sun', 'wind'])}", 0


def test_trees_learn_and_rules_win(spark):
    model = learn_url_filter(spark.createDataFrame([*map(url, range(300)), (None, 0), ("x", None)], "url string, unwanted int"))
    rows = [(i, *url(i)) for i in range(1000, 1100)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host int"), model).collect()
    assert all((r.verdict == "block") == (r.page_id is not None and url(r.page_id)[1] == 1) for r in got)

    cases = {"http://a.EXAMPLE.net/en/x": ("a.example.net", "/en/x", "example.net/en/", "allow"),
             "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"), "ftp://net": ("net", "", None, None),
             "x://y.org/fr/?q": ("y.org", "/fr/", "org/fr/", "allow"), "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
             "http://example.com/de/#f": ("example.com", "/de/", "example.com/de/", "block"), "example.net/en/": ("", "", None, None),
             None: ("", "", None, None), "": ("", "", None, None), "http://h?u=http://a.net/": ("h", "", None, None)}
    got = judge_urls(spark.createDataFrame([(u, "own") for u in cases], "url string, chars string"), model).collect()
    assert len(got) == len(cases) and {r.chars for r in got} == {"own"}
    for r in got:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])


def test_every_suffix_has_statistics_from_all_pages(spark):
    # Made-up hosts: 12,000 with two pages each, and every third host is unwanted.
    pages = spark.range(24_000).selectExpr("id as page_id", "concat('http://h', id % 12000, '.test/', id) as url",
                                           "cast(id % 3 = 0 as int) as unwanted")
    model = learn_url_filter(pages, sample=1000)
    seen = model.suffixes.selectExpr("count(*) n", "min(suffix_pages) least", "max(suffix_pages) most").first()
    assert seen.n == 12_000 and abs(seen.least - math.log(3)) < 1e-9 and seen.least == seen.most
    assert model.share == 1 / 3
    judged = judge_urls(pages.select("page_id", "url"), model)
    assert judged.count() == 24_000 and judged.where("(verdict = 'block') != (page_id % 3 = 0)").count() == 0


def test_nothing_to_learn_from(spark):
    model = learn_url_filter(spark.createDataFrame([], "url string, unwanted int"))
    assert judge_urls(spark.createDataFrame([("http://a.b/",)], "url string"), model).first().verdict == "allow"
    assert judge_urls(spark.createDataFrame([], "url string"), model).count() == 0


def plain_features(text):
    text = text or ""
    rest = text.split("://", 1)[1] if "://" in text else ""
    host = min((rest.split(c, 1)[0] for c in "/?#"), key=len)
    path = min((rest[len(host):].split(c, 1)[0] for c in "?#"), key=len)
    query = text.split("?", 1)[1].split("#", 1)[0] if "?" in text else ""
    n = max(1, len(text))
    return (len(text), path.count("/"), sum(c in "0123456789" for c in text) / n,
            -sum(k / n * math.log2(k / n) for k in Counter(text).values()), query.count("="), text.count("-"),
            ".".join(host.lower().split(".")[-2:]))


def test_features_equal_plain_ones(spark):
    urls = [url(i)[0] for i in range(40)] + [None, "", "x", "http://A.b.C/d//e-f/?a=1&b=2#c=3", "http://h?x=/y", "s://h#?a=b",
                                             "http://\u00fc.test/\U0001f600/1", "a=b?c=d"]
    names = ["chars", "depth", "digits", "entropy", "parameters", "hyphens", "suffix"]
    for r in with_features(spark.createDataFrame([(u,) for u in urls], "url string")).collect():
        *numbers, suffix = plain_features(r.url)
        assert r.suffix == suffix
        assert all(math.isclose(r[name], want, abs_tol=1e-9) for name, want in zip(names, numbers)), r.url
