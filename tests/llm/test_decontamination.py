"""Leaks against the full edit-distance matrix."""

from __future__ import annotations

import random
import re
import time

from urbanpulse.llm import decontamination as dc


def plain_distance(pattern: str, text: str) -> int:
    column = list(range(len(pattern) + 1))
    best = column[-1]
    for letter in text:
        above, column[0] = column[0], 0
        for k, own in enumerate(pattern, 1):
            above, column[k] = column[k], min(above + (own != letter), column[k] + 1, column[k - 1] + 1)
        best = min(best, column[-1])
    return best


def edited(draw: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", "x", "yz"]) + text[at + draw.randint(0, 1):]
    return text


def test_distance_matches_matrix():
    draw = random.Random(1)
    for _ in range(300):
        pattern = "".join(draw.choices("abc ", k=draw.randint(1, 90)))
        text = "".join(draw.choices("abc ", k=draw.randint(0, 50))) + edited(draw, pattern, 3)
        assert dc.PatternDistance(pattern)(text) == plain_distance(pattern, text)


def test_leaks_match_matrix(spark, sf0001, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_CHARS", 2000)  # several passes
    draw = random.Random(2)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").limit(25).collect()]
    texts = ["lorem ipsum " * 5 + edited(draw, draw.choice(items)[1], draw.randint(0, 30)).upper() + "\n dolor"
             for _ in range(60)] + [None, "", "a"]
    rows = [(k % 50, t, "clash") for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*items, (1, None), (2, ""), (-3, "a"), (None, texts[0])],
                                      "item_id long, text string")
    got = [(r.doc_id, r.text, {x.item_id: x.distance for x in r.leaks})
           for r in dc.benchmark_leaks(documents, benchmark).collect()]
    assert len(got) == len(rows)
    for (key, text, leaks), row in zip(sorted(got, key=lambda g: str(g[:2])), sorted(rows, key=lambda r: str(r[:2]))):
        want = {}
        for item, content in items:
            least = plain_distance(dc.normalized(content), dc.normalized(text))
            if least <= int(len(dc.normalized(content)) * dc.MAX_ERROR_RATE):
                want[item] = least
        if re.search(r"\ba\b", dc.normalized(text)):
            want[-3] = 0  # a short item counts as a whole word
        assert (key, text, leaks) == (*row[:2], want)
    assert sum(bool(g[2].keys() - {-3}) for g in got) > 20
    clean = dc.without_leaks(documents, benchmark)
    assert clean.columns == documents.columns
    assert clean.count() == sum(not g[2] for g in got)


def test_short_items_match_whole_words_only():
    search = dc.ItemSearch([(1, "what is tea?"), (2, "tea")])
    assert search.leaks("so what is tea? a leaf") == [{"item_id": 1, "distance": 0}, {"item_id": 2, "distance": 0}]
    assert search.leaks("a teapot, what is teal?") == []


def test_repetitive_items_and_texts_stay_cheap():
    draw = random.Random(3)
    item = "ab " * 700
    text = "ab " * 300 + "xy" + "ab " * 20_000
    began = time.monotonic()
    assert dc.ItemSearch([(1, item.strip())]).leaks(text.strip()) == [{"item_id": 1, "distance": 0}]
    changed = edited(draw, item, 20)
    (leak,) = dc.ItemSearch([(1, item.strip())]).leaks(changed)
    assert leak["distance"] == plain_distance(item.strip(), changed)
    assert time.monotonic() - began < 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a text that is long enough to search")], none.schema)
    assert dc.benchmark_leaks(none, some).count() == 0
    assert [r.leaks for r in dc.benchmark_leaks(some, none).collect()] == [[]]
