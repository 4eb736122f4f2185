"""Rules mined from labelled URLs."""

from pyspark.sql import functions as F

from rosterflow.llm.url_filter import filter_urls


def test_a_bad_host_is_found_among_any_number_of_urls(spark):
    number = F.col("id").cast("string")
    host = (F.when(F.col("id") < 25, "casino.example").when(F.col("id") < 44, "rare.net")
            .otherwise(F.concat(F.lit("h"), number, F.lit(".org"))))
    labelled = spark.range(40_000).select(F.concat(F.lit("http://"), host, F.lit("/"), number).alias("url"),
                                          (F.col("id") < 44).alias("bad"))
    pages = spark.createDataFrame([(1, "http://casino.example/new"), (2, "http://h77.org/"), (3, "http://rare.net/")],
                                  "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in filter_urls(pages, labelled, []).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "allow"}


def test_listed_rules(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]
    urls = [None, "", "example.org/es/", "HTTP://www.Example.ORG/es/a?b#c", "http://example.org/en/12", "x://example.org/en/2",
            "http://notexample.org/es/", "http://example.org?/es/", "http://a.com#x", "a://b.org/c://d.com/", "http://org/",
            "http://example.org/es/", "http://example.org/es/"]
    want = []
    for url in urls:
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in rules if f".{host}".endswith("." + r[0].split("/")[0])
                and path.startswith("/" + r[0].split("/", 1)[1])]
        rule, verdict = max(fits, key=lambda r: len(r[0]), default=(None, "allow"))
        want.append((host, path, rule, verdict))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS tokens")
    labelled = spark.createDataFrame([("http://a.com", None), (None, True)], "url string, bad boolean")
    rows = sorted(filter_urls(pages, labelled, rules).collect())
    assert [tuple(r)[1:] for r in rows] == want
    assert filter_urls(pages.limit(0), labelled, rules).collect() == []
