"""Line removal against plain comparisons of all lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from urbanpulse.llm import line_dedup as ld


def grams(line: str) -> set[str]:
    return {line[k:k + 5] for k in range(len(line) - 4)}


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(n))


def test_near_copies_go_and_others_stay(spark):
    draw = random.Random(6)
    rows, expected = [], {}
    for k in range(60):
        line = sentence(draw, 40)
        words = line.split()
        words[draw.randrange(40)] += "xy"  # far above the similarity limit
        other = sentence(draw, 40)
        rows += [(k, f"{line}\n{k:04} unique\n"), (1000 + k, f"{other}\n\n{' '.join(words)}")]
        expected |= {k: rows[-2][1], 1000 + k: f"{other}\n"}
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in ld.without_repeated_lines(documents).collect()}
    assert sum(got[k] == t for k, t in expected.items()) >= 118  # banding may miss a rare pair
    assert all(got[k] == expected[k] for k in range(60))


def test_all_lines_of_a_band_are_compared(spark, monkeypatch):
    monkeypatch.setattr(ld, "MAX_CELL", 4)  # so that this band is dealt into several cells
    draw = random.Random(8)
    lines = []
    for _ in range(12):
        line = sentence(draw, 30)
        lines += [line, line + "xy"]
    rows = [(k, line, [1, 2]) for k, line in enumerate(lines)]
    keyed = spark.createDataFrame(rows, "hash long, line string, keys array<long>")
    links = ld.similar_lines(keyed.select("hash", "line"), keyed.select("hash", "keys")).collect()
    assert {(r.other, r.hash) for r in links} == {(k, k + 1) for k in range(0, 24, 2)}


def test_links_of_near_copies_grow_with_their_number(spark):
    draw = random.Random(10)
    line = sentence(draw, 30)
    # The smallest hash of the band is of a line that resembles none of the others.
    rows = [(0, sentence(draw, 30), [1])] + [(k, f"{line} {k}", [1]) for k in range(1, 61)]
    keyed = spark.createDataFrame(rows, "hash long, line string, keys array<long>")
    links = ld.similar_lines(keyed.select("hash", "line"), keyed.select("hash", "keys")).collect()
    assert sorted((r.other, r.hash) for r in links) == [(1, k) for k in range(2, 61)]


def test_short_and_unspaced_lines_match_brute_force(spark):
    draw = random.Random(9)
    lines = ["Read more here", "Read more here.", "-" * 80, "-" * 81, "abcd", "abcde"]
    for _ in range(60):
        short = sentence(draw, 5)[:draw.randint(5, 30)]
        unspaced = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(draw.choice((12, 25, 200))))
        lines += [short, short + "!", unspaced, unspaced + "。", "「" + unspaced]
    lines = sorted(set(lines))
    group = list(range(len(lines)))  # by the first line that links of similar lines reach
    sets = [grams(line) for line in lines]
    for b in range(len(lines)):
        for a in range(b):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r.doc_id for r in ld.without_repeated_lines(documents).collect() if r.text}
    assert kept == set(group)


def test_exact_lines_keep_their_first_place(spark):
    rows = [(2, "same line\nb\nb", "x"), (1, "a\nsame line", "y"), (3, None, "z"), (4, "", None), (5, " \n \n", "w"),
            (None, "a", "v"), (6, "same line", "u"), (7, "q\rq\nq", "t")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = ld.without_repeated_lines(documents)
    assert got.columns == documents.columns
    assert {r.doc_id: r.text for r in got.collect()} == {
        None: "a", 1: "same line", 2: "b", 3: None, 4: "", 5: " \n \n", 6: "", 7: "q\rq\nq"}
    assert ld.without_repeated_lines(documents.limit(0)).count() == 0


def test_every_removed_line_resembles_another(spark, sf0001):
    documents = {r.doc_id: r.text.split("\n") for r in
                 spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    removed = {r.doc_id: set(r.removed_lines) for r in ld.repeated_lines(spark, sf0001).collect()}
    assert removed.keys() == documents.keys()
    kept = [line for k, lines in documents.items() for i, line in enumerate(lines) if i not in removed[k]]
    seen = [line for line in kept if line.strip()]
    assert len(seen) == len(set(seen))
    everything = [line for lines in documents.values() for line in lines]
    sets = [(line, grams(line)) for line in set(everything)]
    for key, lines in documents.items():
        for k in removed[key]:
            own = grams(lines[k])
            assert everything.count(lines[k]) > 1 or any(
                line != lines[k] and len(own & g) >= 0.8 * len(own | g) for line, g in sets)


def test_shingle_hashes_are_those_of_spark(spark):
    lines = ["plain text of a line", "äöü and 中文字符 mixed with 😀 and ASCII", "short", "exactly12byt"]
    rows = spark.createDataFrame([(line[k:k + 12],) for line in lines for k in range(len(line) - 11)], "s string")
    hashed = spark.createDataFrame([(line,) for line in lines], "line string").select(
        ld.run_hashes(F.col("line"), 12).alias("hashes"))
    got = [h for r in hashed.collect() for h in r.hashes]
    assert got == [r.h for r in rows.selectExpr("xxhash64(encode(s, 'UTF-32')) AS h").collect()]


def test_lines_are_compared_without_python_workers(spark):
    lines = spark.createDataFrame([(1, "one line of text")], "hash long, line string")
    compared = lines.withColumn("other", F.col("line")).select(ld.similarity("line", "other"))
    for made in (ld.keyed_lines(lines), ld.gram_profiles(lines), compared):
        plan = made._jdf.queryExecution().executedPlan().toString()
        assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_lines_near_the_limit_are_found(spark):
    draw = random.Random(12)
    rows, similar = [], set()
    for k in range(300):
        words = sentence(draw, 50).split()
        changed = words.copy()
        for at in draw.sample(range(50), 4):
            changed[at] = sentence(draw, 1)
        one, other = " ".join(words), " ".join(changed)
        shared = len(grams(one) & grams(other)) / len(grams(one) | grams(other))
        rows += [(k, one), (1000 + k, other)]
        if 0.8 <= shared < 0.85:
            similar.add(1000 + k)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {r.doc_id for r in ld.without_repeated_lines(documents).collect() if not r.text}
    assert len(similar) > 50
    assert len(similar & removed) >= 0.9 * len(similar)


def test_sketches_hold_the_smallest_hashes_of_all(spark):
    draw = random.Random(14)
    # In the last two of these, too few lie below the limit.
    rows = [[], [5], [5, 5, 3], [7] * 100, [2 ** 63 - 1 - k for k in range(100)]]
    rows += [[draw.randrange(-2 ** 63, 2 ** 63) for _ in range(n)] for n in (3, 31, 32, 33, 60, 500, 5000)]
    hashes = spark.createDataFrame(list(enumerate(rows)), "id long, hashes array<long>")
    got = {r.id: r.found for r in hashes.select("id", ld.smallest(F.col("hashes"), 4).alias("found")).collect()}
    assert got == {k: sorted(set(row))[:4] for k, row in enumerate(rows)}


def test_a_text_is_hashed_once_and_not_for_each_of_its_lines(spark):
    documents = spark.createDataFrame([(1, "one\ntwo")], "doc_id long, text string")
    plan = ld.document_lines(documents, "doc_id", "text")._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(text" not in plan.split("Generate")[0]
