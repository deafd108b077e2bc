from __future__ import annotations

import random

from tickwise.llm import urls


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    return rest[:end].lower(), path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]


def brute_force(url, rules):
    host, path = parts(url)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_judge_equals_brute_force(spark):
    rng = random.Random(2)
    labels, dirs = ["com", "org", "a", "b", "ab"], ["", "/", "/a", "/a/", "/a/b", "/ab", "/é"]
    host = lambda n: ".".join(rng.choice(labels) for _ in range(n))
    rules = [(host(rng.randint(1, 3)), rng.choice(dirs), rng.choice(["allow", "block"])) for _ in range(60)]
    pages = [(i, f"http{rng.choice(['', 's'])}://{host(rng.randint(1, 5))}{rng.choice(dirs)}{rng.choice(['', '/x', '?q=://', '#t'])}")
             for i in range(1500)]
    pages += [(1500, None), (1501, ""), (1502, "no scheme"), (1503, "x://A.COM/a"), (1504, "://com/a"), (1504, "://com/a"),
              (1505, "http://"), (1506, "x://org/" + "a" * 100_000)]
    pages += [(2000 + i, "http://a.com/a/b") for i in range(500)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, host string")
    out = urls.judge(df, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = sorted((r.page.page_id, r.host, r.path, r.rule or "", r.verdict) for r in out.collect())
    assert got == sorted((i, h, p, r or "", v) for i, u in pages for h, p, r, v in [brute_force(u, rules)])


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in urls.judge(pages, none, default="block").collect()] == [(None, "block")]
    assert urls.judge(pages.limit(0), none).count() == 0
