"""URL verdicts against the rules read one by one, and combinations mined from labels."""

import re

from fieldflow.llm.url_filters import judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/")]
URLS = ["https://A.Example.org/es/7?x=1", "http://example.org/en/12", "http://example.org/en/2", "http://notexample.org/es/1", "http://x.com/fr/",
        "http://x.com", "http://org", "http://org/", "no scheme", None, "", "://", "ftp://h?q=/es/", "http://É.ORG/a#b", "http://a.org\n/x", "http://x.com/fr//y://z/",
        "http://q.net/" + "a/" * 5000]


def judged(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(r), r, v) for v, r in RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_rules_decide(spark):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS)] + [(None, URLS[0], "x")], "page_id long, url string, rule string")
    labels = spark.createDataFrame([], "url string, blocked boolean")
    rows = judge_urls(pages, RULES, labels=labels).collect()
    assert len(rows) == len(URLS) + 1
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == judged(URLS[row.page_id or 0])
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_combinations_block(spark):
    bad = [(f"http://shop{k}.win.net/bets/{k}", True) for k in range(40)]
    good = [(f"http://shop{k}.win.net/news/{k}", False) for k in range(40)] + [(f"http://club{k}.org/bets/{k}", False) for k in range(40)]
    pages = spark.createDataFrame([(1, "https://new.win.net/bets/99"), (2, "https://new.win.net/news/99"), (3, "https://new.org/bets/1")],
                                  "page_id long, url string")
    rows = judge_urls(pages, [], labels=spark.createDataFrame([*bad, *good, (None, None)], "url string, blocked boolean")).collect()
    assert {r.page_id: r.verdict for r in rows} == {1: "block", 2: "allow", 3: "allow"}


def test_undecided_pages_count_against_a_combination(spark):
    urls = [f"http://{host}/{path}/{k}" for k in range(30) for host, path in (
        ("example.org", "es"), ("news.net", "es"), ("shop.net", "es"), ("example.org", "en"), ("example.org", "bets"), ("win.net", "en"))]
    urls.append("http://win.net/bets/1")
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    rows = judge_urls(pages, [("block", "example.org/es/"), ("block", "example.org/bets/"), ("allow", "example.org/")]).collect()
    blocked = {urls[r.page_id].rsplit("/", 1)[0] for r in rows if r.verdict == "block"}
    assert blocked == {"http://example.org/es", "http://example.org/bets", "http://win.net/bets"}
