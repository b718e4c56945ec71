"""Page verdicts on hand-made addresses, and host reputations on made-up labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import url_reputation as U


def judge(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    none = spark.createDataFrame([], "page_id long, bad boolean")
    return {r.page_id: r.v for r in U.judged(pages, none, "v", **options).collect()}


def test_rules(spark):
    """The expected rules are worked out by hand."""
    cases = [
        ("https://WWW.Example.com/en/1?a=/x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://a.example.com/en/1#top", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://x.net/es/a://b/c", "x.net", "/es/a://b/c", "net/es/", "block"),
        ("http://x.net?/es/", "x.net", "", None, "allow"),
        ("http://É.net/ES/", "É.net", "/ES/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("x" * 200_000 + "://a.net/fr/" + "y" * 200_000, "a.net", "/fr/" + "y" * 200_000, "net/fr/", "block"),
        ("a\n://b.net/\n?", "b.net", "/\n", None, "allow"),
    ]
    found = judge(spark, [c[0] for c in cases])
    assert [tuple(found[i])[:4] for i in range(len(cases))] == [c[1:] for c in cases]


def test_site_levels(spark):
    hosts = ["a.b.example.co.uk", "user:pw@www.example.org.:8080", "10.1.2.3:80", "localhost", "", "co.uk", "[::1]:80"]
    rows = spark.createDataFrame([(h,) for h in hosts], "h string").select(F.array(*U.site_levels(F.col("h"))).alias("x"))
    assert [r.x for r in rows.collect()] == [
        ["a.b.example.co.uk", "example.co.uk", "co.uk"], ["www.example.org", "example.org", "org"], ["10.1.2.3", "10.1.2.3", ""],
        ["localhost", "localhost", "localhost"], ["", "", ""], ["co.uk", "co.uk", "co.uk"], ["[::1]", "[::1]", ""]]


def test_lower_bound_matches_sampled_quantiles(spark):
    rng = np.random.default_rng(4)
    cases = [(0.05, 9.0), (0.6, 3.0), (2.0, 8.0), (9.5, 1.2), (40.0, 60.0), (300.0, 20.0)]
    rows = spark.createDataFrame(cases, "a double, b double").select(U.lower_bound(F.col("a"), F.col("b")).alias("low")).collect()
    for (a, b), row in zip(cases, rows):
        assert abs(row.low - np.quantile(rng.beta(a, b, 400_000), 0.05)) < 0.012


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up labels. Hosts of farm.org serve 90% bad pages and others 10%, apart from the bad site40.info."""
    rng = np.random.default_rng(8)
    rows = []
    for host in range(60):
        domain = "farm.org" if host < 12 else "blogs.org" if host < 36 else f"site{host}.info"
        rate = 0.9 if host < 12 or host == 40 else 0.1
        for _ in range(3 if host % 4 else 40):
            rows.append((len(rows), f"https://h{host}.{domain}/p", bool(rng.random() < rate)))
    rows += [(len(rows), "https://new.farm.org/", None), (len(rows) + 1, "https://new.blogs.org/", None)]
    rows += [rows[0], (None, "https://h3.farm.org/", None), (None, None, True)]
    return spark.createDataFrame(rows, "page_id long, url string, bad boolean")


def test_reputation_is_borrowed_from_the_domain(labelled):
    known = {r.name: r for r in U.host_reputations(labelled, labelled.select("page_id", "bad")).collect()}
    blocked = {name for name, r in known.items() if r.bad_rate_low > U.MAX_BAD_RATE}
    assert blocked == {f"h{i}.farm.org" for i in range(12)} | {"new.farm.org", "h40.site40.info"}
    assert known["new.farm.org"].n == 0 and known["h0.farm.org"].n == 41 and known["h1.farm.org"].n == 3
    own = known["h40.site40.info"]
    assert own.bad_rate_low < own.bad_rate < own.bad / own.n


def test_large_lookups_give_the_same_verdicts(labelled):
    """Beyond the broadcast bound the joins are spread; rows, repeated ones too, and clashing columns stay."""
    pages = labelled.select("page_id", "url", F.lit(1).alias("name"), F.lit(2).alias("Share"), F.lit(3).alias("Bad_rate_low"))
    outcomes = labelled.select("page_id", "bad")
    one, other = (U.judged(pages, outcomes, "v", max_broadcast_rows=n) for n in (100, 0))
    assert one.columns == [*pages.columns, "v"]
    assert sorted(map(str, one.collect())) == sorted(map(str, other.collect())) and one.count() == labelled.count()
    kept = U.allowed_pages(pages, outcomes)
    assert kept.columns == pages.columns and kept.where("url like '%farm.org%'").count() == 0 < kept.count()
    assert U.judged(pages.limit(0), outcomes.limit(0), "v").count() == 0
