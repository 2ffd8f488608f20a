"""Weights, cutoff and ranks against a plain version over all documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from urbanpulse.llm import importance_resampling as resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(documents, targets, percent=10, min_words=20, seed=2024, n_buckets=10_000, max_run=1):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k:k + size]) for size in range(1, max_run + 1) for k in range(len(words) - size + 1)]
        return [zlib.crc32(run.encode()) % n_buckets for run in runs], len(words)

    corpus = [(key, *features(text)) for key, text in documents]
    s = Counter(bucket for _, own, _ in corpus for bucket in own)
    t = Counter(bucket for text in targets for bucket in features(text)[0])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + n_buckets)
                                          / ((s[b] + 1) * (t.total() + n_buckets)))) for b in s}
    rows = []
    for key, own, n_words in corpus:
        drawn = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows.append((key, len(own), weight, weight + noise, n_words))
    best = sorted((-score, key) for key, _, _, score, n_words in rows if n_words >= min_words)
    rank = {key: k for k, (_, key) in enumerate(best[:len(best) * percent // 100], 1)}
    return sorted((*row[:4], rank.get(row[0], 0)) for row in rows)


def ranked(df):
    return sorted((*row[:4], row[4] or 0) for row in df.collect())


def test_corpus_matches_plain_version(spark, sf0001, monkeypatch):
    monkeypatch.setattr(resampling, "SETTLED_AT_ONCE", 10)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    targets = [row.text for row in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    assert ranked(resampling.resample_towards_benchmark(spark, sf0001)) == plain(documents, targets)


def test_runs_of_words_and_other_settings(spark):
    draw = random.Random(5)
    words = ["Hello", "über", "x1", "the", "a-b", "<br>", "漢字"]
    documents = [(k, " ".join(draw.choices(words, k=draw.randint(0, 30)))) for k in range(300)]
    settings = {"percent": 37, "min_words": 3, "seed": 7, "n_buckets": 50, "max_run": 3}
    got = resampling.resample(spark.createDataFrame(documents, "doc_id long, text string"),
                              spark.createDataFrame([("hello the x1",), (None,)], "text string"), **settings)
    assert ranked(got) == plain(documents, ["hello the x1"], **settings)


@pytest.mark.parametrize("distinct", [1, 5, 10**6])
def test_cutoff_is_exact(spark, monkeypatch, distinct):
    monkeypatch.setattr(resampling, "SETTLED_AT_ONCE", 3)
    draw = random.Random(distinct)
    rows = [(draw.randrange(distinct) - 3, key) for key in range(500)]
    scored = spark.createDataFrame(rows, "score long, key long").repartition(5).persist()
    order = sorted(rows, key=lambda row: (-row[0], row[1]))
    for n in (1, 77, 500):
        assert resampling.find_cutoff(scored, n) == order[n - 1]
    assert resampling.find_cutoff(scored, 0) is None
    assert resampling.find_cutoff(scored, 501) is None


def test_odd_rows(spark):
    text = "word " * 25
    rows = [(1, text, 9), (1, text, 9), (None, text, 9), (2, None, 9), (3, "", 9)] + [(k, text, 9) for k in range(4, 30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rank long")
    got = resampling.resample(documents, documents.limit(0), percent=100).collect()
    assert len(got) == len(rows)
    assert sorted(row["rank"] for row in got if row["rank"]) == list(range(1, 29))
    assert all(row["rank"] is None for row in got if row.doc_id is None or row.n_features == 0)
    assert resampling.resample(documents.limit(0), documents).collect() == []
