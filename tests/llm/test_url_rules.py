"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import random

from lexirank.llm.url_rules import judge_urls

PAGES = "page_id long, url string, host string"


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut], rest[cut:]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_match_trying_every_rule(spark):
    rng = random.Random(2)
    labels = ["a", "b", "net", "É", "a-b"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/a/b/c", "/ab", "/\U0010ffff", "/a/\U0010ffffx"]
    host = lambda: ".".join(rng.choices(labels, k=rng.choice([1, 2, 3])))
    rules = list({(host(), rng.choice(paths)): None for _ in range(60)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules]
    urls = [f"{rng.choice(['http', 'x'])}://{host()}{rng.choice(paths)}{rng.choice(['', '?q=/a', '#f?', '/z'])}" for _ in range(400)]
    urls += [None, "", "no scheme/a", "://", "http://NET/a", "a://b://net/a", "http://" + "a." * 3000 + "net/a", "http://a.net?x://b"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls)], PAGES)
    ruled = spark.createDataFrame(rules, "host string, path string, verdict string")
    # In one sweep for each domain, and in many.
    got = judge_urls(pages, ruled).collect() + judge_urls(pages, ruled, swept_together=7).collect()
    assert len(got) == 4 * len(urls)
    for row in got:
        assert tuple(row)[1:] == plain_verdict(urls[row.page_id % len(urls)], rules), urls[row.page_id % len(urls)]


def test_no_pages_no_rules_and_conflicting_rules(spark):
    pages = spark.createDataFrame([(None, "http://a.net/x", None), (1, None, None)], PAGES)
    rules = spark.createDataFrame([("net", "/", "allow"), ("net", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    assert {(r.page_id, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == {(None, "net/", "block"), (1, None, "allow")}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0
