"""Personal data against plain regular expressions. All of it is made up."""

from __future__ import annotations

import hashlib
import re

from urbanpulse.llm import personal_data as pd

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes(kind: int, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return [True, kind != 1 or all(int(p) <= 255 for p in value.split(".")),
            14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15][kind]


def plain_spans(text: str | None) -> list[tuple]:
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS)
                  for m in re.finditer(p, text or "") if passes(k, m[0]))


CARD = "4153192775449566"
TEXTS = [None, "", "a@b.c_d@e.f x@y a.b@c-d.e.f. @z.z", "1.2.3.4.5.6.7.8 256.1.1.1 00255.0.0.1.9 1.2.3",
         f"{CARD} 4153-1927 7544 9566 1{CARD} {CARD}  4 {CARD}12345 4111111111111111-", "é😀+1 (314) 555-2671, +12 x +1234567890123456",
         "9" * 3000 + ".1.1.1", "a" * 50_000 + "@", "mail me: x.y@example.test\n+49 30 1234567. " * 200, "no data"]


def test_spans_match_plain_version(spark, tmp_path, odd):
    rows = [(k % 7, t) for k, t in enumerate(TEXTS)] + [(None, "a@b.test")]
    rows += [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in pd.find_personal_data(spark, str(tmp_path)).drop("spans").collect()]
    want = []
    for key, text in rows:
        spans = plain_spans(text)
        joined = ",".join(f"{pd.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        counts = [sum(s[1] == k for s in spans) for k in range(4)]
        want.append((key, *counts, hashlib.sha256(joined.encode()).hexdigest()))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_contexts_discover_other_shapes(spark):
    texts = [f"Please write an e-mail to: user{k}@example.test today" for k in range(12)]
    texts += ["Please write an E-mail to: someone(at)example7 today", "we sold 12 of them", "room 5b"]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, known string")
    found = {r.doc_id: [(s.value, pd.KINDS[s.kind]) for s in r.discovered]
             for r in pd.personal_data(rows).collect() if r.discovered}
    assert found == {12: [("someone(at)example7", "email")]}


def test_text_with_very_many_matches(spark):
    text = "".join(f"write to u{k}@a.test " for k in range(20_000))
    (row,) = pd.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.start, s.stop) for s in row.known] == [(a, b) for a, _, b in plain_spans(text)]
    assert row.discovered == []


def test_contexts_reach_back_over_other_identifiers(spark):
    text = "call room 5b  +49 30 1234567 or\nX9"
    rows = spark.createDataFrame([(0, text)], "row long, text string").withColumn("known", pd.known_spans(pd.F.col("text")))
    found = {r.value: (r.kind, sorted(r.contexts)) for r in pd.mentions(rows).collect()}
    assert found == {"5b": (None, ["call room", "room"]), "+49": (3, ["5b", "room 5b"]), "30": (3, ["+49", "5b  +49"]),
                     "1234567": (3, ["+49 30", "30"]), "X9": (None, ["1234567 or", "or"])}


def test_empty_table(spark):
    assert pd.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
