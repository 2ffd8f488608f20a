"""Host-level quality rules.

Every document is measured by a few counts and checked against document rules.
The share of documents that break a rule is then estimated per host. Small
hosts say little about themselves, so each rate is shrunk towards the rate of
all hosts with a beta prior fitted to the hosts' own rates (empirical Bayes).
A host that fails mostly is rejected as a whole. A host that fails far more often
than the others is suspect: its documents are held to stricter limits, so that
its clean documents stay.

Everything runs as DataFrame expressions: one pass over the texts, one
map-side combined aggregation per host, and a join of the small host table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.scratch import written
from urbanpulse.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_HOST_FAILURE_RATE = 0.5
#: A host is suspect from this multiple of the failure rate of all documents on.
SUSPECT_FACTOR = 2.0
#: Part of the limits on symbols and repeated words that documents of suspect hosts may use.
SUSPECT_SHARE = 0.5

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the rule counts of every text; a null text has no words.

    ``n_words`` and ``word_chars``: words between white space and their code
    points. ``n_symbols``: characters of ``#*$%&|<>``. ``n_dup_lines``: lines with
    a word that equal an earlier line. ``n_repeat_words``: words inside a
    three-word window that occurs more than once in the text. Columns of these
    names that the input already has are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in COUNTS]
    content = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        *kept,
        F.array_remove(F.split(content, WHITE_SPACE + "+"), "").alias("_words"),
        F.filter(F.split(content, "\n"), _has_word).alias("_lines"),
        F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    hashed = split.select(
        *kept, "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes("_words").alias("_hashes"),
    )
    # Only texts with a repeated window need their window positions sorted.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    by_hash = hashed.select(
        *kept, *COUNTS[:4],
        F.when(repeats, F.sort_array(F.transform(
            "_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_windows"))
    positions = by_hash.select(
        *kept, *COUNTS[:4],
        F.sort_array(F.transform(F.filter("_windows", _same_as_neighbour("_windows")),
                                 lambda w: w["i"])).alias("_starts"))
    covered = F.transform("_starts", lambda start, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - start, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return positions.select(*kept, *COUNTS[:4],
                            F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _window_hashes(words: str) -> Column:
    """A hash per window of three words; the last two words start no window."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def _same_as_neighbour(windows: str):
    return lambda w, k: ((k > 0) & (w["h"] == F.get(windows, k - 1)["h"])) | (
        w["h"] == F.get(windows, k + 1)["h"])


def too_short_or_repetitive() -> Column:
    """The two rules that no host can outweigh."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))


def breaks_a_rule(share: float = 1.0) -> Column:
    """Whether a document breaks a rule when it may use this share of the limits."""
    return (too_short_or_repetitive()
            | (F.col("n_repeat_words") > share * MAX_REPEATED_SHARE * F.col("n_words"))
            | (F.col("n_symbols") > share * MAX_SYMBOLS_PER_WORD * F.col("n_words")))


def host_failure_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures and the shrunken failure rate of every host.

    The prior is a beta distribution with the mean and variance of the raw host
    rates, weighted by documents so that tiny hosts don't widen it. Without any
    variance between hosts (or with a single host) all hosts get the overall rate.
    Documents without a host form a host of their own.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(breaks_a_rule()).alias("n_failed"))
    total, rate = F.sum("n_documents"), F.col("n_failed") / F.col("n_documents")
    prior = hosts.agg(
        (F.sum("n_failed") / total).alias("mean"),
        (F.sum(rate * F.col("n_failed")) / total).alias("mean_square"))
    prior = prior.withColumn("variance", F.col("mean_square") - F.col("mean") ** 2)
    weight = F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1
    strength = F.when(F.col("variance") > 0, F.greatest(weight, F.lit(0.0)))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (
        F.col("n_documents") + F.col("strength"))
    return (hosts.join(F.broadcast(prior.withColumn("strength", strength)))  # one row
            .select("host", "n_documents", "n_failed",
                    F.coalesce(shrunk, F.col("mean")).alias("failure_rate"),
                    F.col("mean").alias("overall_rate")))


def host_verdicts(rates: DataFrame) -> DataFrame:
    """``host`` and ``host_verdict`` (rejected or suspect) of the hosts that stand out."""
    verdict = F.when(F.col("failure_rate") > MAX_HOST_FAILURE_RATE, "rejected").when(
        F.col("failure_rate") > SUSPECT_FACTOR * F.col("overall_rate"), "suspect")
    return rates.select("host", verdict.alias("host_verdict")).filter("host_verdict IS NOT NULL")


def judge_documents(measured: DataFrame, host: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``measured`` is read twice, so pass a written table.
    """
    columns = [c for c in measured.columns if c.lower() not in ("base_failed", "kept")]
    verdicts = written(host_verdicts(host_failure_rates(measured, host)).toDF("_host", "_verdict"), "host-verdicts")
    joined = measured.join(verdicts, F.col(host).eqNullSafe(F.col("_host")), "left")
    passes = (F.when(F.col("_verdict") == "rejected", False)
              .when(F.col("_verdict") == "suspect", ~breaks_a_rule(SUSPECT_SHARE))
              .otherwise(~breaks_a_rule()))
    return joined.select(*columns, too_short_or_repetitive().alias("base_failed"), passes.alias("kept"))


def passing_documents(documents: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that no rule and no host verdict rejects, with their own columns."""
    nested = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
                              F.col(text).alias("text"), F.col(host).alias("host"))
    measured = written(measure_documents(nested, "text").drop("text"), "quality-counts")
    return judge_documents(measured, "host").filter("kept").select("document.*")


def quality_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the verdict for every document of the corpus."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", "text")
    measured = written(measure_documents(documents).drop("text"), "quality-counts")
    return judge_documents(measured).select("doc_id", *COUNTS, "base_failed", "kept")
