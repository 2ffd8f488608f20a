"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Each line gets a MinHash sketch: the smallest hashes of its pairs of neighbouring
words. Long stretches without a space count with all their runs of characters, so
that scripts without spaces are covered too. Lines that share two hashes of their
sketches become candidates, unless they are connected already. Short lines have
too few pairs of words for that and are found by pairs of n-grams.
Candidates are verified with the Jaccard similarity of all their character
5-grams. Connected components join what is similar, and the first line of each
component stays: that of the smallest document key, then the highest up.

Equal lines share a hash, so only distinct lines are compared.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.components import connected_components
from urbanpulse.llm.scratch import written
from urbanpulse.llm.spans import once
from urbanpulse.sources.tables import read_table

MIN_SIMILARITY = 0.8
GRAM = 5
#: Smallest hashes in a sketch; each pair of them is a band.
SKETCH = 4
#: Bytes from which a word counts as text without spaces, and the length of its runs.
LONG_WORD = 32
RUN = 12
#: Up to so many characters, a line is also found by its n-grams.
SHORT_LINE = 43
#: So many of a line's features are expected below the limit under which its sketch is sought first.
LIKELY = 16
#: Words of 64 bits that hold the parities of a line's grams; a power of two.
PARITIES = 16
#: Lines of a band with which all others are compared before every pair is.
PIVOTS = 8
#: Lines of a crowded band in one part; a cell holds two parts.
MAX_CELL = 256


def run_hashes(text: Column, size: int) -> Column:
    """The hash of the ``size`` characters from each character on, as far as there are so many.

    In UTF-32, unlike in UTF-8, each run is found without counting characters from the start.
    """
    hashes = once(F.encode(text, "UTF-32"), lambda codes: F.transform(
        F.sequence(F.lit(1), F.octet_length(codes) - (4 * size - 1), F.lit(4)),
        lambda k: F.xxhash64(F.substring(codes, k, F.lit(4 * size)))))
    return F.when(F.length(text) >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def grams(line: Column) -> Column:
    """The hashes of the different character n-grams of a line."""
    return F.array_distinct(run_hashes(line, GRAM))


def pair_keys(hashes: Column) -> Column:
    """One key for each two elements of an array."""
    return F.flatten(F.transform(hashes, lambda a, k: F.transform(
        F.slice(hashes, k + 2, F.size(hashes)), lambda b: F.xxhash64(a, b))))


def gram_keys(line: Column) -> Column:
    """One key for each pair of a line's smallest gram hashes, two more than it can lack in a similar line.

    So two similar lines always share a key.
    """
    def of_grams(found: Column) -> Column:
        prefix = F.slice(found, 1, F.floor(F.size(found) * (1 - MIN_SIMILARITY) + 1e-9).cast("int") + 2)
        return F.when(F.size(found) == 1, found).otherwise(once(prefix, pair_keys))

    return once(F.sort_array(grams(line)), of_grams)


def smallest(hashes: Column, n: int) -> Column:
    """The ``n`` smallest different hashes, in order.

    Sorting all of them is rarely needed: most often enough lie below a limit.
    """
    def in_order(found: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(found)), 1, n)

    def of_all(found: Column) -> Column:
        limit = (F.lit(2.0 ** 64) * LIKELY / F.size(found) - F.lit(2.0 ** 63)).cast("long")
        low = once(limit, lambda most: in_order(F.filter(found, lambda h: h <= most)))
        return F.when(F.size(found) <= 2 * LIKELY, in_order(found)).otherwise(
            once(low, lambda few: F.when(F.size(few) == n, few).otherwise(in_order(found))))

    return once(hashes, of_all)


def keyed_lines(lines: DataFrame) -> DataFrame:
    """The lines with the ``keys`` of the bands in which similar ones meet, in place of their ``line``.

    Features are the pairs of neighbouring words and the runs of characters in long words.
    There is a band for each pair of the smallest hashes of a line's features. Short lines,
    and those with too few features, have bands for their grams too.
    """
    line, words, features, sketch = F.col("line"), F.col("_words"), F.col("_features"), F.col("_sketch")
    neighbours = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                            lambda a, b: F.xxhash64(a, b))
    long_words = F.filter(words, lambda w: F.octet_length(w) >= LONG_WORD)
    runs = F.flatten(F.transform(long_words, lambda w: run_hashes(w, RUN)))
    sketched = lines.withColumn("_words", F.split(line, " ")).withColumn(
        "_features", F.when(F.exists(words, lambda w: F.octet_length(w) >= LONG_WORD), F.concat(neighbours, runs))
        .otherwise(neighbours)).withColumn("_sketch", smallest(features, SKETCH))
    pairs = F.array(*[F.xxhash64(F.get(sketch, F.lit(a)), F.get(sketch, F.lit(b)))
                      for a, b in itertools.combinations(range(SKETCH), 2)])
    few = F.size(sketch) < SKETCH
    keys = (F.when(few, F.concat(pair_keys(sketch), gram_keys(line)))
            .when(F.length(line) <= SHORT_LINE, F.concat(pairs, gram_keys(line))).otherwise(pairs))
    return sketched.withColumn("keys", keys).drop("line", "_words", "_features", "_sketch")


def document_lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Every line with a word: ``doc``, its ``position``, the ``line`` and its hash.

    ``doc`` is the key and a hash of the text, so that rows with one key but
    different texts are told apart; equal rows count as one document.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    # The text is hashed before it is split, so once and not for each line.
    return (documents.select(doc.alias("doc"), F.col(text).alias("text"))
            .select("doc", F.posexplode(F.split("text", "\n")).alias("position", "line"))
            .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("hash", F.xxhash64("line")))


def similarity(a: str, b: str) -> Column:
    """Jaccard similarity of the character n-grams of two lines; 0 where neither has any.

    The grams are made row by row, after the joins, so that only lines are shuffled.
    """
    def of_sets(sets: Column) -> Column:
        n = F.size(sets["a"]) + F.size(sets["b"])
        return once(F.size(F.array_intersect(sets["a"], sets["b"])),
                    lambda shared: shared / F.greatest(n - shared, F.lit(1)))

    return once(F.struct(grams(F.col(a)).alias("a"), grams(F.col(b)).alias("b")), of_sets)


def gram_profiles(texts: DataFrame) -> DataFrame:
    """``hash``, the number ``n`` of distinct grams and their parities ``p0``, ``p1``, ...

    Every gram flips one bit of the parities. So two lines differ in at least as
    many grams as their parities differ in bits. Lines without grams are left out.
    """
    gram = F.col("gram")
    word, bit = gram.bitwiseAND(F.lit(PARITIES - 1)), F.expr("shiftleft(1L, cast(shiftright(gram, 8) & 63 AS int))")
    return texts.select("hash", F.explode(grams(F.col("line"))).alias("gram")).groupBy("hash").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.bit_xor(F.when(word == k, bit).otherwise(F.lit(0))).alias(f"p{k}") for k in range(PARITIES)])


def may_be_similar(a: str, b: str) -> Column:
    """False only for pairs of profiles whose lines can't reach the similarity."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.p{k}").bitwiseXOR(F.col(f"{b}.p{k}"))) for k in range(PARITIES)), F.lit(0))
    # Of the n + m grams of two lines, (1 - s) / (1 + s) are in one line only at similarity s.
    slack = 1e-9
    return ((F.least(n, m) >= (MIN_SIMILARITY - slack) * F.greatest(n, m))
            & (apart <= (n + m) * ((1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) + slack)))


def similar_lines(lines: DataFrame, keyed: DataFrame) -> DataFrame:
    """Links that connect all lines of a band whose similarity is verified, by their hashes.

    First each line is compared with the smallest hash of its band, then with some
    further lines of it. That connects nearly all of a large group of near copies, and
    lines connected already need no further comparison. All others of a band are compared
    with each other, those of a crowded band in cells of bounded size that together hold
    every pair. ``keyed`` has the ``hash`` and the band ``keys`` of lines; copies do no harm.
    """
    bands = keyed.select("hash", F.explode("keys").alias("band"))
    shared = written(bands.groupBy("band").agg(F.min("hash").alias("first"), F.max("hash").alias("last"))
                     .filter("first < last").drop("last"), "shared-bands")
    members = written(bands.join(shared, "band").distinct(), "band-members")
    texts = written(lines.select("hash", "line").join(members.select("hash").distinct(), "hash", "left_semi")
                    .dropDuplicates(["hash"]), "candidate-texts")
    profiles = written(gram_profiles(texts), "gram-profiles")

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts, "hash").join(texts.toDF("other", "other_line"), "other")
        return written(both.filter(similarity("line", "other_line") >= MIN_SIMILARITY).select("hash", "other"),
                       "similar-lines")

    def compared(pairs: DataFrame) -> DataFrame:
        found = pairs.select("hash", "other").distinct().join(profiles.alias("a"), "hash").join(
            profiles.withColumnRenamed("hash", "other").alias("b"), "other").filter(may_be_similar("a", "b"))
        return verified(found.select("hash", "other"))

    def open_members(groups: DataFrame, *found: Column) -> DataFrame:
        """The members of bands whose lines are not all connected, their components and what is found of the band."""
        grouped = members.join(groups.withColumnRenamed("node", "hash"), "hash", "left").withColumn(
            "component", F.coalesce("component", "hash"))
        bands = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), *found)
        return written(grouped.join(bands.filter("low < high").drop("low", "high"), "band"), "open-bands")

    links = compared(members.filter("hash > first").select("hash", F.col("first").alias("other")))
    groups = connected_components(links)
    # A band's own order of its lines, from which the hash can be told again.
    order = F.col("hash").bitwiseXOR(F.xxhash64("band"))
    chosen = [F.when(F.pmod("hash", F.lit(PIVOTS)) == k, order) for k in range(PIVOTS)]
    pivots = open_members(groups, *[F.min(of).alias(f"pivot{k}") for k, of in enumerate(chosen)],
                          *[F.min_by("component", of).alias(f"component{k}") for k, of in enumerate(chosen)])
    to_pivots = pivots.select("hash", "component", F.xxhash64("band").alias("mask"), F.explode(F.array(*[
        F.struct(F.col(f"pivot{k}").alias("order"), F.col(f"component{k}").alias("component"))
        for k in range(PIVOTS)])).alias("pivot")).filter("component != pivot.component").withColumn(
        "pivot", F.col("pivot.order").bitwiseXOR(F.col("mask"))).select(
        F.greatest("hash", "pivot").alias("hash"), F.least("hash", "pivot").alias("other"))
    links = groups.toDF("hash", "other").union(compared(to_pivots))
    groups = connected_components(links)

    parts = F.ceil(F.col("size") / MAX_CELL).cast("int")
    cells = open_members(groups, F.count(F.lit(1)).alias("size")).select(
        "hash", "component", "band", F.pmod("hash", parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other_part"))
    cells = written(cells.select("hash", "component", F.xxhash64(
        "band", F.least("part", "other_part"), F.greatest("part", "other_part")).alias("cell"))
        .join(profiles, "hash"), "line-cells")
    a, b = cells.alias("a"), cells.alias("b")
    rest = a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.hash") > F.col("b.hash"))
                  & (F.col("a.component") != F.col("b.component")) & may_be_similar("a", "b"))
    pairs = written(rest.select("a.hash", F.col("b.hash").alias("other")).distinct(), "line-candidates")
    return groups.toDF("hash", "other").union(verified(pairs))


def lines_to_remove(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and the ``positions`` of its lines that repeat a line kept elsewhere."""
    lines = document_lines(documents, key, text)
    places = written(keyed_lines(lines), "lines")
    linked = connected_components(similar_lines(lines, places.select("hash", "keys")))
    groups = linked.select(F.col("node").alias("hash"), "component").union(
        linked.select("component", "component").distinct())
    copied = places.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    # Only lines with a copy or a similar line can go.
    repeated = written(copied.join(groups, "hash", "full").select(
        "hash", F.coalesce("component", "hash").alias("component")), "repeated-hashes")
    found = written(places.join(repeated, "hash").select("component", "doc", "position"), "repeated-places")
    kept = found.groupBy("component").agg(F.min(F.struct("doc", "position")).alias("kept"))
    repeats = found.join(kept, "component").filter(~F.struct("doc", "position").eqNullSafe(F.col("kept")))
    return repeats.groupBy("doc").agg(F.array_sort(F.collect_set("position")).alias("positions"))


def without_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with their own columns, less the lines that repeat.

    Every document stays, if only with an empty text. Lines without a word stay,
    and a null text stays null.
    """
    removed = written(lines_to_remove(documents, key, text), "repeated-lines").select(
        F.col("doc.key").alias("_key"), F.col("doc.text").alias("_hash"), F.col("positions").alias("_positions"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains("_positions", k)), "\n")
    columns = [F.when(F.col("_positions").isNull(), F.col(text)).otherwise(left).alias(text)
               if c == text else F.col(f"`{c}`") for c in documents.columns]
    return documents.join(removed, same, "left").select(*columns)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus with the positions of its repeated lines."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    removed = written(lines_to_remove(documents), "repeated-lines").select(
        F.col("doc.key").alias("doc_id"), "positions").groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"))
    none = F.array().cast("array<int>")
    return documents.select("doc_id").join(removed, "doc_id", "left").select(
        "doc_id", F.coalesce("positions", none).alias("removed_lines"),
        F.size(F.coalesce("positions", none)).alias("n_removed"))
