"""Urls are split and judged by the longest rule, else by the model."""

import pytest

from roadspeed.llm import urls

RULES = {"com/": "allow", "a.com/en/": "block", "www.a.com/en/": "allow", "net/es/": "block"}
CASES = [
    ("http://A.com/en/x?y=1#z", "a.com", "/en/x", "a.com/en/", "block"),
    ("https://www.a.com/en/", "www.a.com", "/en/", "www.a.com/en/", "allow"),
    ("https://ba.com/en/", "ba.com", "/en/", "com/", "allow"),
    ("https://m.a.com/EN/", "m.a.com", "/EN/", "com/", "allow"),
    ("http://x.net/es/1", "x.net", "/es/1", "net/es/", "block"),
    ("http://x.net?es/1", "x.net", "", None, "allow"),
    ("http://x.com", "x.com", "", None, "allow"),
    ("a://b://c/d", "b:", "//c/d", None, "allow"),
    ("x.com/a", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("://", "", "", None, "allow"),
    ("http://casino-spins.org/free-bets", "casino-spins.org", "/free-bets", None, "block"),
    ("http://ÄB.org/é\nf", "Äb.org", "/é\nf", None, "allow"),
]


@pytest.fixture(scope="module")
def model(spark):
    return urls.train(spark)


def test_verdicts(spark, model):
    pages = spark.createDataFrame([(u, "x", "y") for u, *_ in CASES] * 2 + [("h://q.org/" + "n" * 100_000, "", "")], "url string, host string, rule string")
    rows = urls.judge_urls(pages, RULES, model).collect()
    assert len(rows) == 2 * len(CASES) + 1
    got = {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in rows}
    for url, *want in CASES:
        assert got[url] == tuple(want), url
    assert urls.judge_urls(pages.limit(0), RULES, model).count() == 0


def test_held_out_urls(spark):
    """A model that has not seen every fourth url still judges most of them."""
    parts = [[u for i, u in enumerate(x) if i % 4] for x in (urls.BLOCKED, urls.ALLOWED)]
    rest = [(f"http://{u}", v) for x, v in ((urls.BLOCKED, "block"), (urls.ALLOWED, "allow")) for u in x[::4]]
    rows = urls.judge_urls(spark.createDataFrame(rest, "url string, want string"), {"none/": "allow"}, urls.train(spark, *parts)).collect()
    assert sum(r.verdict == r.row.want for r in rows) >= 0.8 * len(rows)
