"""URL verdicts against a plain loop over the rules."""

from ratelens.llm import url_filter

URLS = [
    "http://Example.COM/en/1?x=/de/", "https://www.example.com/en/a", "https://a.www.example.com/en/", "https://badexample.com/en/",
    "http://x.net/es/1", "http://net/fr/", "http://x.net/de/", "http://x.org", "x.com/en/", "http://a.com", "http://a.com?u=http://b.net/es/",
    "http://a.com#/", "://b.net/fr/x\ny", "", None, "http://", "http://..com/", "http://É.COM/É", "http://x.net/fr", "http://x.net/FR/",
]


def judge(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def judged(spark, urls, rules, **options):
    pages = spark.createDataFrame([(u, 1, "mine") for u in urls], "url string, page_id long, host string")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return [(r.page.url, r["host"], r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, **options).collect()]


def test_verdicts_match_a_plain_loop(spark):
    out = judged(spark, URLS + URLS[:3], url_filter.RULES)
    assert sorted(map(str, out)) == sorted(str((u, *judge(u, url_filter.RULES))) for u in URLS + URLS[:3])


def test_a_full_filter_still_gives_exact_verdicts(spark):
    rules = [(f"h{i}.org", f"/{'p' * (i % 5)}", "block") for i in range(2000)]
    urls = [f"http://w.h{i}.org/{'p' * (i % 4)}/x" for i in range(0, 4000, 7)]
    out = judged(spark, urls, rules, max_blocks=2)
    assert sorted(map(str, out)) == sorted(str((u, *judge(u, rules))) for u in urls)


def test_empty_tables(spark):
    assert judged(spark, [], url_filter.RULES) == []
    assert judged(spark, ["http://a.b/c"], []) == [("http://a.b/c", "a.b", "/c", None, "allow")]


def test_hosts_of_very_many_labels(spark):
    urls = ["http://" + "a." * n + "net/es/x" for n in (0, 1, 20_000, 200_000)]
    assert sorted(r[3] for r in judged(spark, urls, url_filter.RULES)) == ["net/es/"] * 4
