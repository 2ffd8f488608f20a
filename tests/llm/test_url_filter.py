"""Rules against a plain Python version, and the classifier on unlisted addresses."""

from __future__ import annotations

import re

from urbanpulse.llm import url_filter as uf

URLS = [None, "", "no-scheme.example.net/en/", "http://", "http://a.example.NET/en/1?x=/de/",
        "https://example.net", "https://example.net/en", "https://notexample.net/en/7#/fr/",
        "http://m.example.com/de/5", "http://example.com.evil.org/fr/", "http://org/fr/9",
        "x://ÄB.example.org?/fr/", "http://a.com/?u=http://b.net/", "http://h.example.com\n.net/a"]


def plain(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in uf.RULES
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_parts_and_rules_match_plain_version(spark):
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)],
                                 "page_id long, url string, host string")
    for row in uf.filter_urls(rows, uf.RULES, uf.labelled_urls(spark)).collect():
        host, path, rule, verdict = plain(URLS[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), URLS[row.page_id]
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def test_classifier_learns_from_labelled_addresses(spark):
    def row(i, bad):
        return ("spam-casino.test" if bad else "library.test", f"/{'win' if bad else 'book'}/{i}",
                "block" if bad else "allow")
    labelled = spark.createDataFrame([row(i, i % 2) for i in range(200)],
                                     "host string, path string, verdict string")
    unseen = spark.createDataFrame([row(i, i % 2) for i in range(1000, 1100)],
                                   "host string, path string, verdict string")
    judged = uf.UrlClassifier(labelled).judge(unseen, needed=uf.F.lit(True)).collect()
    assert all(r._judged == r.verdict for r in judged)


def test_starter_table_blocks_unlisted_sites_of_its_kinds(spark):
    hosts = {"www.win-casino.example.org": "block", "best-pills.example.com": "block",
             "m.garden-notes.example.com": "allow", "www.thering.example.org": "allow"}
    rows = spark.createDataFrame([(f"https://{h}/en/4711?x=1",) for h in hosts], "url string")
    judged = uf.filter_urls(rows, uf.RULES, uf.labelled_urls(spark)).collect()
    assert {r.host: r.verdict for r in judged} == hosts


def test_topic_in_the_path_decides_on_a_neutral_host(spark):
    paths = {"/casino-slots/": "block", "/de/best-viagra/77": "block", "/museum-garden/": "allow", "/en/77": "allow"}
    rows = spark.createDataFrame([(f"https://www.neutral.example.org{p}",) for p in paths], "url string")
    judged = uf.filter_urls(rows, uf.RULES, uf.labelled_urls(spark)).collect()
    assert {r.path: r.verdict for r in judged} == paths


def test_labelled_tables_without_both_verdicts(spark):
    rows = spark.createDataFrame([(1, "http://plain.test/"), (1, "http://plain.test/")],
                                 "page_id long, url string")
    labelled = uf.labelled_urls(spark)
    for part, expected in ((labelled.limit(0), "allow"), (labelled.filter("verdict = 'block'"), "block")):
        judged = uf.filter_urls(rows, uf.RULES, part).collect()
        assert [r.verdict for r in judged] == [expected] * 2
    assert uf.filter_urls(rows.limit(0), uf.RULES, labelled).count() == 0
