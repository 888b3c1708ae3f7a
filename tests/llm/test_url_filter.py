"""URL rules against a plain reading of them, and trees against labels that follow from how URLs look."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from blotter.llm.jobs import URL_RULES
from blotter.llm.url_filter import Rule, entropy, judge, score, train

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/x")]
SCHEMA = "page_id long, url string, host string, blocked string, suffix string"


def plain(url: str | None) -> tuple[str, str, str | None]:
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.text)).text if fits else None


def test_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://com/", "http://COM", "https://a.Example.com/en/1?x#y", "x://telecom/en/",
            "http://www.example.com/en/", "http://a.www.example.com/en/#z", "http://www.example.com/EN/", "http://n.net/x/2",
            "http://n.net?/x", "http://a.com#/b", "http://É.com/q://z", "http://b.org/one\ntwo?three", "http://n.net/x/2"]
    df = spark.createDataFrame([(i, u, "used", "used", "used") for i, u in enumerate(urls)], SCHEMA)
    verdicts = {r.text: r.verdict for r in RULES}
    rows = judge(df, RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdicts[rule] if rule else r.verdict in ("allow", "block")


def test_trees_learn_from_rules(spark):
    """Made-up sites: blocked ones have long paths full of digits, and so have some that no rule names."""
    digits = lambda i: "/".join(str(i * 7919 + k) for k in range(6))
    urls = [f"http://bad{i}.net/x{digits(i)}?a={i}&b=2" for i in range(200)] + [f"http://good{i % 9}.com/about" for i in range(200)]
    open_ones = [f"http://n{i}.org/y{digits(i)}?a={i}&b=3" for i in range(20)] + [f"http://site{i % 9}.org/about" for i in range(20)]
    df = spark.createDataFrame([(i, u, "", "", "") for i, u in enumerate(urls + open_ones)], SCHEMA)
    got = {r.page_id: r.verdict for r in judge(df, RULES).where("rule is null").collect()}
    assert [got[400 + i] for i in range(40)] == ["block"] * 20 + ["allow"] * 20


def test_statistics(spark):
    """Made-up sites: suffixes are counted over all URLs, sections over labelled ones, and few of them are sampled."""
    rows = [(f"http://s{i}.{s}/{s}/", f"s{i}.{s}", f"/{s}/", b) for s, b, n in (("com", 0.0, 300), ("net", 1.0, 100), ("org", None, 600))
            for i in range(n)]
    model = train(spark.createDataFrame(rows, "url string, host string, path string, blocked double"), max_rows=100)
    assert {tuple(r) for r in model.suffixes.collect()} == {("com", 1.0), ("net", 3.0), ("org", 0.0)}
    blocked = dict(map(tuple, model.sections.collect()))
    assert blocked.keys() == {"com", "net"} and blocked["com"] < 0.1 and 0.8 < blocked["net"] < 1


def test_hosts_left_out_of_training(spark, data_root):
    """Sites that rules decide, but that training did not see, mostly get the rules' verdict."""
    pages = spark.read.parquet(os.path.join(data_root, "sf0.1", "pages.parquet")).select("page_id", "url")
    judged = judge(pages, URL_RULES)
    verdicts = {(r.suffix, r.verdict): r["count"] for r in judged.where("rule is null").groupBy(
        F.substring_index("host", ".", -1).alias("suffix"), "verdict").count().collect()}
    assert all(verdicts.get((s, v), 0) > 50 for s in ("net", "org") for v in ("allow", "block"))
    blocked = F.when(F.col("rule").isNotNull(), (F.col("verdict") == "block").cast("double"))
    known = judged.select("url", "host", "path", blocked.alias("blocked"))
    left_out = F.crc32("host") % 4 == 0
    model = train(known.withColumn("blocked", F.when(~left_out, F.col("blocked"))))
    rows = score(known.where(left_out & F.col("blocked").isNotNull()), model)
    recall = {r.blocked: r.right for r in rows.groupBy("blocked").agg(
        F.avg((F.col("prediction") == F.col("blocked")).cast("int")).alias("right")).collect()}
    print(verdicts, recall)
    assert (recall[0.0] + recall[1.0]) / 2 > 0.7  # guessing gives 0.5


def test_entropy(spark):
    texts = ["", "aaaa", "abab", "a.b$*é🙂"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", entropy(F.col("t")).alias("e")).collect()
    for r in rows:
        n = len(r.t)
        assert math.isclose(r.e, -sum(c / n * math.log2(c / n) for c in Counter(r.t).values()), abs_tol=1e-9)


def test_empty_table_and_no_rules(spark):
    assert judge(spark.createDataFrame([], SCHEMA), RULES).count() == 0
    one = spark.createDataFrame([(1, "http://a.b/c", "", "", "")], SCHEMA)
    assert [(r.rule, r.verdict) for r in judge(one, []).collect()] == [(None, "allow")]
