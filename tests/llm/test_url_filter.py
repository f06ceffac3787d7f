import random
import re

from tillroll.llm.url_filter import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]


def split(url):
    """Host and path as their definition reads."""
    if url is None or "://" not in url:
        return "", ""
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path


def rule_of(host, path):
    fits = [(len(h + p), v, h + p) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else None


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")


def test_rules_and_parts(spark):
    urls = [
        None, "", "no scheme", "http://", "https://A.Example.ORG/es/x?q=/en/1#y", "http://example.org/en/1", "http://example.org",
        "http://notexample.com/de/", "https://x.com/de/?a://b", "ftp://org/", "http://a.org?x/", "http://b.org#/", "x://y://z/p", "http://a.org/\nb/c", "//:/",
        "http://ÄB.org/ÄB",
    ]
    got = {r.page_id: r for r in judge_urls(pages(spark, urls), RULES).collect()}
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path) == split(url), url
        rule = rule_of(*split(url))
        assert got[i].rule == (rule and rule[1])
        assert got[i].verdict == rule[0] if rule else got[i].verdict in ("allow", "block")
    assert judge_urls(pages(spark, urls).limit(0), RULES).count() == 0


def test_models_learn_the_style_of_ruled_urls(spark):
    r = random.Random(4)
    good = lambda: "/".join(r.choices(["garden", "history", "museum", "letters"], k=3))
    bad = lambda: "-".join(r.choices(["cheap", "pills", "casino", "xxx"], k=4)) + str(r.randint(0, 999))
    urls = [f"http://a{i % 7}.org/{good()}" for i in range(300)] + [f"http://b{i % 7}.com/de/{bad()}" for i in range(300)]
    urls += [f"http://c.net/{good()}" for _ in range(50)] + [f"http://c.net/{bad()}" for _ in range(50)]
    got = {x.page_id: x.verdict for x in judge_urls(pages(spark, urls), RULES).collect()}
    right = sum(got[i] == ("allow" if i < 650 else "block") for i in range(600, 700))
    assert right >= 95


def test_models_read_every_script(spark):
    r = random.Random(5)
    good = lambda: "/".join(r.choices(["сад", "история", "музей", "письма"], k=3))
    bad = lambda: "/".join(r.choices(["казино", "ставки", "займы", "выигрыш"], k=3))
    urls = [f"http://a{i % 7}.org/{good()}" for i in range(300)] + [f"http://a{i % 7}.com/de/{bad()}" for i in range(300)]
    urls += [f"http://c.net/{good()}" for _ in range(50)] + [f"http://c.net/{bad()}" for _ in range(50)]
    got = {x.page_id: x.verdict for x in judge_urls(pages(spark, urls), RULES).collect()}
    assert sum(got[i] == ("allow" if i < 650 else "block") for i in range(600, 700)) >= 95


def test_models_read_queries_and_urls_without_scheme(spark):
    r = random.Random(6)
    good = lambda: "index.php?show=" + "+".join(r.choices(["garden", "history", "museum", "letters"], k=3))
    bad = lambda: "index.php?show=" + "+".join(r.choices(["cheap", "pills", "casino", "xxx"], k=3))
    urls = [f"http://a{i % 7}.org/{good()}" for i in range(300)] + [f"http://a{i % 7}.com/de/{bad()}" for i in range(300)]
    urls += [f"{s}c.net/{good()}" for s in ("http://", "") for _ in range(25)]
    urls += [f"{s}c.net/{bad()}" for s in ("http://", "") for _ in range(25)]
    got = {x.page_id: x.verdict for x in judge_urls(pages(spark, urls), RULES).collect()}
    assert sum(got[i] == ("allow" if i < 650 else "block") for i in range(600, 700)) >= 95
