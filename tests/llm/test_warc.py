"""Exact round trip of payloads through archives that are read in small ranges."""

from __future__ import annotations

import hashlib
import random

from urbanpulse.llm import warc


def test_round_trip_in_small_ranges(spark, tmp_path):
    draw = random.Random(4)
    payloads = [draw.randbytes(draw.randint(0, 5000)) for _ in range(80)]
    payloads += [warc.GZIP_MAGIC * 50, b"short", b"short", b"x" * 100, b"x" * 100, b"x" * 99, b"x" * 99, None,
                 b"\0" * (17 << 20)]
    urls = ["http://a.test/ä b\r\nc", None]
    rows = [(k, f"urn:page:{k}", urls[k % 2], p) for k, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "order_key long, record_id string, url string, payload binary")
    warc.write_archives(pages.repartition(3), str(tmp_path / "archives"))
    files = sorted((tmp_path / "archives").glob("part-*"))
    read = [warc.parse_record(r) for f in files for size in [f.stat().st_size]
            for at in range(0, size, 777) for r in warc.records_in_range(f"file:{f}", at, min(at + 777, size))]
    first = {}
    for k, p in enumerate(payloads):
        first.setdefault(p, k)
    want = {}
    for k, p in enumerate(payloads):
        p, revisit = p or b"", p and len(p) >= 100 and first[p] != k
        want[f"urn:page:{k}"] = (
            "revisit" if revisit else "response", "http://a.test/ä%20b%0D%0Ac" if k % 2 == 0 else None,
            f"urn:page:{first[p]}" if revisit else None, hashlib.sha256(p).hexdigest(), len(p),
            None if revisit else p)
    assert len(read) == len(want)
    assert {r[0]: r[1:] for r in read} == want
    assert warc.read_archives(spark, str(tmp_path / "archives")).count() == len(want)


def test_ranges_are_read_by_tasks_of_their_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 4096)
    draw = random.Random(5)
    rows = [(k, f"urn:page:{k}", None, draw.randbytes(3000)) for k in range(40)]
    pages = spark.createDataFrame(rows, "order_key long, record_id string, url string, payload binary")
    path = str(tmp_path / "archives")
    warc.write_archives(pages.repartition(2), path)
    n_ranges = sum(f.stat().st_size // 4096 + 1 for f in (tmp_path / "archives").glob("part-*"))
    assert warc.read_archives(spark, path).rdd.getNumPartitions() == n_ranges > 20


def test_pages_with_odd_rows(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    got = warc.archive_and_read_pages(spark, odd).collect()
    digests = [hashlib.sha256((p.html or "").encode()).hexdigest() for p in pages]
    assert sorted((r.page_id, r.payload_digest) for r in got if r.page_id is not None) == sorted(
        (p.page_id, d) for p, d in zip(pages, digests) if p.page_id is not None)
    assert len(got) == len(pages)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "order_key long, record_id string, url string, payload binary")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
