"""Rule counts against a plain Python version, and the effect of host rates."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from urbanpulse.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


TEXTS = [None, "", "   \n\t", "one", "one two", "a b c a b c", "a a a a a", "x\x1fy\u00a0z \x0b w",
         "same line\nsame line\n\n \nother\nsame line ", "### | <b> 100% naïve 😀 text ###",
         "a b c d a b c e b c d", "w " * 5000, "long" * 50_000]


def test_counts_match_plain_version(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    measured = qr.measure_documents(
        spark.createDataFrame(rows, "doc_id long, text string, n_words string"))
    got = {r.doc_id: tuple(r[c] for c in qr.COUNTS) for r in measured.collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(TEXTS)}


def test_counts_match_plain_version_on_corpus(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: tuple(r[c] for c in qr.COUNTS)
           for r in qr.measure_documents(documents).drop("text").collect()}
    assert got == {r.doc_id: plain_counts(r.text) for r in documents.collect()}


def measured_rows(spark, hosts: dict):
    """Documents of 100 words; the given number of each host is full of symbols."""
    rows = [(h, 100, 500, 90 if k < bad else 0, 0, 0)
            for h, (n, bad) in hosts.items() for k in range(n)]
    return spark.createDataFrame(
        rows, "source string, " + ", ".join(f"{c} long" for c in qr.COUNTS))


def test_host_with_many_failures_loses_its_clean_documents(spark):
    measured = measured_rows(spark, {"good": (400, 4), "other": (400, 8), "bad": (200, 180),
                                     None: (50, 0)})
    kept = {r.source: r.n for r in qr.judge_documents(measured).filter("kept")
            .groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert kept == {"good": 396, "other": 392, None: 50}


def test_small_host_is_judged_mostly_by_the_others(spark):
    hosts = {f"h{i}": (100, i % 3) for i in range(20)} | {"tiny": (1, 1)}
    rates = {r.host: r for r in qr.host_failure_rates(measured_rows(spark, hosts)).collect()}
    assert rates["tiny"].n_failed == 1
    assert rates["tiny"].failure_rate < 0.9


def test_suspect_host_is_held_to_stricter_limits(spark):
    hosts = {f"h{i}": (200, 2) for i in range(10)} | {"suspect": (200, 40)}
    measured = measured_rows(spark, hosts)
    borderline = spark.createDataFrame(  # 7 symbols in 100 words are within the usual limit only
        [(h, 100, 500, 7, 0, 0) for h in ("h0", "suspect")], measured.schema)
    judged = qr.judge_documents(measured.union(borderline))
    kept = {r.source: r.n for r in judged.filter("kept").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert kept == {f"h{i}": 198 + (i == 0) for i in range(10)} | {"suspect": 160}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    measured = qr.measure_documents(empty)
    assert qr.judge_documents(measured).count() == 0
