"""Rules against a search in plain Python, and learned verdicts on held-out addresses."""

import random
import re

from tablemigrate.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("b.a.org", "/", "allow"), ("a.org", "/x/y", "allow"), ("com", "", "block")]


def brute_rule(url):
    scheme, there, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups() if there else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_the_longest_fitting_rule_wins(spark):
    hosts = ["a.org", "B.A.org", "ba.org", "org", "x.com", "É.Com", "com.net", "", ".", "a..org"]
    urls = [f"http{s}://{h}{p}" for s in ("", "s") for h in hosts for p in ("", "/", "/x/y?b=/x", "/x/z#q", "?a://b.com/", "#/")]
    urls += [None, "", "no address", "://", "a.org/x/", "http://a.org/" + "y" * 50_000, urls[0]]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, score string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    labelled = pages.select("url").selectExpr("url", "cast(null as int) as label")
    found = judge_urls(pages, labelled, rules, ["page_id"]).collect()
    assert len(found) == len(urls)
    for row in found:
        host, path, rule, verdict = brute_rule(urls[row.page_id])
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict or "allow")
    assert judge_urls(pages.where("false"), labelled, rules.where("false"), ["page_id"]).count() == 0


def test_verdicts_on_held_out_addresses(spark):
    rng = random.Random(2)

    def address(bad):  # made-up hosts: unwanted ones have more hyphens, digits and parameters
        name = "-".join("".join(rng.choice("aeiomnrst") for _ in range(5)) for _ in range(rng.randint(2, 4) if bad else 1))
        tail = "&".join(f"p{k}={rng.randrange(10**6)}" for k in range(rng.randint(1, 5))) if bad else ""
        return f"http://{name}.{rng.choice(['biz', 'com'] if bad else ['com', 'net'])}/{rng.randrange(99)}?{tail}"

    rows = [(i, address(i % 3 == 0), int(i % 3 == 0)) for i in range(1500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label int")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    found = judge_urls(pages.where("page_id >= 1000"), pages.where("page_id < 1000"), rules, ["page_id", "label"]).collect()
    assert len(found) == 500 and sum((r.verdict == "block") == r.label for r in found) >= 490
