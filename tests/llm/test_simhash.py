"""Fingerprints and groups against all pairs, and connected components."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
import xxhash

from urbanpulse.llm import simhash as sh
from urbanpulse.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(links: list[tuple], nodes: list) -> dict:
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


TEXTS = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "one two", 6: "a b c d e", 7: "A B C D E",
         8: "ÀB c d e f", 9: "w " * 3000, 10: "x\x1fy z w"}


def test_fingerprints_match_plain_version(spark):
    rows = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    got = {r.doc_id: r.f % 2**64 for r in rows.select("doc_id", sh.simhash("text").alias("f")).collect()}
    assert got == {k: plain_fingerprint(t) for k, t in TEXTS.items()}


def near(draw: random.Random, value: int, bits: int) -> int:
    for bit in draw.sample(range(64), bits):
        value ^= 1 << bit
    return value


@pytest.mark.parametrize("max_shard", [4096, 16])
def test_groups_match_all_pairs(spark, monkeypatch, max_shard):
    """A dense group, chains and unrelated values; a low limit splits all shards."""
    monkeypatch.setattr(sh, "MAX_SHARD", max_shard)
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(400)}
    centre = draw.getrandbits(64)
    values |= {near(draw, centre, draw.randint(0, 4)) for _ in range(400)}
    for _ in range(20):
        step = draw.getrandbits(64)
        for _ in range(6):
            values.add(step := near(draw, step, draw.randint(1, 5)))
    values = sorted(v - (v >> 63 << 64) for v in values)
    pairs = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) % 2**64).bit_count() <= 3]
    rows = spark.createDataFrame([(v,) for v in values], "f long")
    found = {r.node: r.component for r in connected_components(sh.linked_fingerprints(rows, 3)).collect()}
    assert {v: found.get(v, v) for v in values} == plain_groups(pairs, values)


def test_documents_match_all_pairs(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    marked = [(r.doc_id, plain_fingerprint(r.text)) for r in documents.collect()]
    values = sorted({f for _, f in marked})
    pairs = [(a, b) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= 3]
    groups = plain_groups(pairs, values)
    keys = defaultdict(list)
    for key, f in marked:
        keys[groups[f]] += [] if key is None else [key]
    want = [(key, min(keys[groups[f]], default=None)) for key, f in marked]
    got = [(r.doc_id, r.component_id) for r in sh.similar_documents(documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert sh.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_match_plain_union_find(spark):
    draw = random.Random(9)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(200, 400)]
    links += [(draw.randint(500, 900), draw.randint(500, 900)) for _ in range(250)] + [(3, 3)]
    nodes = sorted({n for link in links for n in link})
    rows = spark.createDataFrame([*links, (1, None), (None, 2)], "a long, b long")
    found = {r.node: r.component for r in connected_components(rows).collect()}
    assert {n: found.get(n, n) for n in nodes} == plain_groups(links, nodes)
