"""Choose documents that resemble a target text collection, by importance resampling.

Words, or runs of a few words, are hashed into buckets. How much more often a
bucket occurs in the target than in the corpus gives its gain (:func:`learn_gains`),
and a document's weight is the sum of the gains of its features. With Gumbel noise
added, taking the highest scores draws documents in proportion to their weights,
without replacement (Xie et al., "Data selection for language models via importance
resampling", 2023).

The lowest score that is still drawn is found exactly, without a global sort: in each
round every partition names the median of its remaining scores, and the median of
these medians, weighted by how many scores remain, splits the rest. At least a
quarter of what remains is settled each time. Only the drawn documents are sorted.

A null text has no words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.scratch import written
from urbanpulse.sources.tables import read_table

#: Letters A-Z become small; white space, punctuation and control characters part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
#: Hashed features that a task remembers at most; then it starts anew.
REMEMBERED_FEATURES = 300_000
#: So many scores left are compared in one place instead of by another round.
SETTLED_AT_ONCE = 1_000


class Buckets(dict):
    """The bucket of each feature, computed when first asked for."""

    def __init__(self, n_buckets: int):
        super().__init__()
        self.n_buckets = n_buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED_FEATURES:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.n_buckets
        return bucket

    def of_text(self, text: str | None, max_run: int) -> tuple[np.ndarray, int]:
        """The buckets of all runs of 1 to ``max_run`` words, and the number of words."""
        words = (text or "").encode().translate(WORD_BYTES).split()
        features = [map(self.__getitem__, words)]
        for size in range(2, max_run + 1):
            runs = zip(*[words[k:] for k in range(size)])
            features.append(map(self.__getitem__, map(b" ".join, runs)))
        return np.concatenate([np.fromiter(f, np.int64) for f in features]), len(words)


def count_buckets(texts: DataFrame, text: str = "text", n_buckets: int = 10_000, max_run: int = 1) -> DataFrame:
    """How many features of all texts fall into each ``bucket``, as ``n``; empty buckets are left out."""
    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, counts = Buckets(n_buckets), np.zeros(n_buckets, np.int64)
        for batch in batches:
            for value in batch["text"]:
                counts += np.bincount(buckets.of_text(value, max_run)[0], minlength=n_buckets)
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": filled, "n": counts[filled]})

    counted = texts.select(F.col(text).alias("text")).mapInPandas(per_task, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def learn_gains(corpus: DataFrame, target: DataFrame, text: str = "text", n_buckets: int = 10_000,
                max_run: int = 1) -> np.ndarray:
    """The gain of each bucket, in thousandths of a natural logarithm.

    This is the log ratio of the bucket's shares in target and corpus, with one
    feature added to every bucket. The result has ``n_buckets`` entries.
    """
    counts = []
    for texts in (corpus, target):
        found = count_buckets(texts, text, n_buckets, max_run).toPandas()
        counts.append(np.zeros(n_buckets))
        counts[-1][found["bucket"]] = found["n"]
    s, t = counts
    ratios = (t + 1) * (s.sum() + n_buckets) / ((s + 1) * (t.sum() + n_buckets))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def text_weigher(spark: SparkSession, gains: np.ndarray, max_run: int = 1) -> Callable[[str | Column], Column]:
    """A column function from texts to ``n_words``, ``n_features`` and ``weight``, the sum of gains."""
    shared = spark.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        buckets = Buckets(len(shared.value))
        for texts in batches:
            rows = []
            for text in texts:
                features, n_words = buckets.of_text(text, max_run)
                rows.append((n_words, len(features), int(shared.value[features].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(key: str | Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the key's text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key) if isinstance(key, str) else key), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def find_cutoff(scored: DataFrame, n: int) -> tuple[int, int] | None:
    """The ``n``-th of the rows (score, key), highest scores first, ties by smaller key.

    ``scored`` is read once per round, so it should be a written table. Keys and
    scores are whole numbers, never null. None if there are fewer rows.
    """
    rows = scored.select("score", "key")
    left, low, high = rows.count(), None, None  # what remains lies strictly between low and high
    if not 0 < n <= left:
        return None
    while left > SETTLED_AT_ONCE:
        medians = _between(rows, low, high).mapInPandas(_task_median, "score long, key long, n long").toPandas()
        medians = medians.sort_values(["score", "key"], ascending=[False, True])
        middle = int(np.searchsorted(medians["n"].cumsum(), medians["n"].sum() / 2))
        pivot = tuple(int(medians[c].iloc[middle]) for c in ("score", "key"))
        above, equal = _between(rows, low, high).agg(
            F.count_if(comes_before(pivot)), F.count_if(_same(pivot))).first()
        if above < n <= above + equal:
            return pivot
        if n <= above:
            high, left = pivot, above
        else:
            low, left, n = pivot, left - above - equal, n - above - equal
    rest = _between(rows, low, high).toPandas().sort_values(["score", "key"], ascending=[False, True])
    return tuple(int(v) for v in rest.iloc[n - 1])


def _same(place: tuple[int, int]) -> Column:
    return (F.col("score") == place[0]) & (F.col("key") == place[1])


def comes_before(place: tuple[int, int]) -> Column:
    """Rows of a higher score, or of the same score and a smaller key."""
    return (F.col("score") > place[0]) | ((F.col("score") == place[0]) & (F.col("key") < place[1]))


def _between(rows: DataFrame, after: tuple[int, int] | None, before: tuple[int, int] | None) -> DataFrame:
    if after is not None:
        rows = rows.filter(~comes_before(after) & ~_same(after))
    return rows if before is None else rows.filter(comes_before(before))


def _task_median(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The median of a task's rows, with their number."""
    batches = [batch for batch in batches if len(batch)]
    if batches:
        score, key = (np.concatenate([batch[c] for batch in batches]) for c in ("score", "key"))
        middle = np.lexsort((key, -score))[len(score) // 2]
        yield pd.DataFrame({"score": [score[middle]], "key": [key[middle]], "n": [len(score)]})


def rank_rows(rows: DataFrame) -> DataFrame:
    """Add ``rank``, from 1 for the highest score on, ties by smaller key.

    Rows are sorted in ranges and written, so that each range can be numbered
    from the count of the ranges before it.
    """
    order = [F.desc("score"), F.asc("key")]
    number = F.monotonically_increasing_id()  # the range above the lower 33 bits, the place in it below
    ranges = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.shiftright(number, 33).alias("_range"), number.bitwiseAND(2**33 - 1).alias("_place")), "ranked")
    sizes = dict(ranges.groupBy("_range").count().orderBy("_range").collect())
    before = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
    starts = ranges.sparkSession.createDataFrame(list(before.items()), "_range long, _before long")
    return (ranges.join(F.broadcast(starts), "_range")
            .withColumn("rank", F.col("_before") + F.col("_place") + 1).drop("_range", "_place", "_before"))


def resample(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
             percent: int = 10, min_words: int = 20, seed: int = 2024, n_buckets: int = 10_000,
             max_run: int = 1) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, those like the target first.

    Returns every row's ``key``, ``n_features``, ``weight``, ``score`` and ``rank``, which is null for
    rows that are not drawn. ``key`` is a whole number. Rows without one are never drawn, and rows that
    share one and are otherwise equal are drawn together.
    """
    spark = documents.sparkSession
    weigh = text_weigher(spark, learn_gains(documents, target, text, n_buckets, max_run), max_run)
    weighed = documents.select(F.col(key).cast("long").alias("key"), weigh(text).alias("found"))
    scored = written(weighed.select(
        "key", "found.*", (F.col("found.weight") + gumbel_noise(F.col("key").cast("string"), seed)).alias("score")),
        "resampling-scores")
    may_be_drawn = (F.col("n_words") >= min_words) & F.col("key").isNotNull()
    eligible = scored.filter(may_be_drawn)
    cutoff = find_cutoff(eligible, eligible.count() * percent // 100)
    drawn = F.lit(False) if cutoff is None else may_be_drawn & (comes_before(cutoff) | _same(cutoff))
    others = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return rank_rows(scored.filter(drawn)).unionByName(others).select(
        F.col("key").alias(key), "n_features", "weight", "score", "rank")


def resample_towards_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark texts first."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
