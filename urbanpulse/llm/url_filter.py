"""URL filter: listed rules first, then a classifier for unlisted addresses.

A rule names a host and the start of a path. It fits the host and all of its
subdomains, and the longest fitting rule decides. Addresses that no rule fits
are judged by logistic regression on hashed character n-grams of host and
path, trained on a small labelled URL table. ``labelled_urls`` makes a starter
table from topic words; any table of addresses and verdicts takes its place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.sources.tables import read_table


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]

NGRAM = 4
N_FEATURES = 1 << 14
#: An address is blocked from this probability on, so names unlike any labelled one stay.
MIN_BLOCK_PROBABILITY = 0.95

#: Words in the names of sites that a training corpus leaves out: gambling, pills,
#: adult content, link farms and advertising servers.
BLOCKED_TOPICS = """
    casino slots poker betting bets lottery jackpot pills pharmacy viagra adult porn xxx sex escort
    dating spam links seo replica payday loans ads adserver tracker track click popup warez crack
    keygen torrent""".split()

#: Words in the names of ordinary sites.
ALLOWED_TOPICS = """
    library archive museum science daily weather garden mountain cooking recipes travel trains
    university school maths physics chemistry birds plants council law health hospital music film
    books software kernel python tables maps photo chess football running bicycle house bank
    theatre stories lights information nation other thinking""".split()

#: Words that sites of either kind carry beside their topic.
COMPANIONS = ["best", "online", "my", "the", "world", "shop", "city", "news"]


def url_host(url: str | Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased."""
    host = _url_part(url, 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower)


def url_path(url: str | Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def _url_part(url: str | Column, group: int) -> Column:
    column = F.col(url) if isinstance(url, str) else url
    pattern = r"^(?s:.*?)://([^/?#]*+)([^?#]*+)"
    return F.coalesce(F.regexp_extract(column, pattern, group), F.lit(""))


def fitting_rule(rules: list[UrlRule], host: str = "host", path: str = "path") -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, null if none fits.

    The rules become one expression, which suits lists of up to some hundred rules.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col(host) == rule.host) | F.col(host).endswith("." + rule.host)) & (
            F.col(path).startswith(rule.path))
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"),
                         F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def url_ngrams(host: str = "host", path: str = "path") -> Column:
    """Character n-grams of host and path, marked by where they come from."""
    def grams(part: str, mark: str) -> Column:
        framed = F.concat(F.lit("^"), F.col(part), F.lit("$"))
        pieces = F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{NGRAM}}}))"), F.lit(1))
        return F.transform(pieces, lambda g: F.concat(F.lit(mark), g))
    return F.concat(grams(host, "h"), grams(path, "p"))


class UrlClassifier:
    """Logistic regression that gives the verdict for a host and path.

    Trained on rows of ``host``, ``path`` and ``verdict`` (allow or block). With
    rows of one verdict only, that verdict is given to all; without rows, allow.
    """

    def __init__(self, labelled: DataFrame):
        verdicts = {r[0] for r in labelled.select("verdict").distinct().collect()}
        self.constant = None if len(verdicts) == 2 else next(iter(verdicts), "allow")
        self.hashing = HashingTF(numFeatures=N_FEATURES, binary=True,
                                 inputCol="_grams", outputCol="_features")
        if self.constant is None:
            rows = labelled.select(url_ngrams().alias("_grams"),
                                   (F.col("verdict") == "block").cast("double").alias("label"))
            fit = LogisticRegression(featuresCol="_features", regParam=1e-3, maxIter=50,
                                     threshold=MIN_BLOCK_PROBABILITY)
            self.model = fit.fit(self.hashing.transform(rows))
            self.model.setPredictionCol("_block").setProbabilityCol("").setRawPredictionCol("")

    def judge(self, urls: DataFrame, needed: Column) -> DataFrame:
        """Add ``_judged``: the verdict of the classifier where ``needed`` holds."""
        if self.constant is not None:
            return urls.withColumn("_judged", F.lit(self.constant))
        grams = F.when(needed, url_ngrams()).otherwise(F.array().cast("array<string>"))
        scored = self.model.transform(self.hashing.transform(urls.withColumn("_grams", grams)))
        verdict = F.when(F.col("_block") == 1.0, "block").otherwise("allow")
        return scored.withColumn("_judged", verdict).drop("_grams", "_features", "_block")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The starter table: each topic before and after each companion, in host or path.

    Names in the host come under all endings and with paths that tell nothing. Names
    in the path come under hosts that both verdicts share.
    """
    def each(values: list[str]) -> Column:
        return F.explode(F.array(*[F.lit(v) for v in values]))

    topics = spark.range(1).select(each(BLOCKED_TOPICS).alias("topic"), F.lit("block").alias("verdict"))
    topics = topics.union(spark.range(1).select(each(ALLOWED_TOPICS), F.lit("allow")))
    names = topics.select("*", each(COMPANIONS).alias("companion")).select(
        "verdict", F.explode(F.array(F.concat_ws("-", "topic", "companion"),
                                     F.concat_ws("-", "companion", "topic"))).alias("name"))
    in_host = (names.select("*", each(["example.com", "example.net", "example.org"]).alias("ending"))
               .select("*", each(["/", "/en/1023", "/de/58.html", "/fr/77120/"]).alias("path"))
               .select(F.concat_ws(".", "name", "ending").alias("host"), "path", "verdict"))
    in_path = (names.select("*", each(["www.example.com", "blog.example.net", "pages.example.org"]).alias("host"))
               .select("*", each(["/{}/", "/en/{}/1023", "/{}.html"]).alias("form"))
               .select("host", F.replace("form", F.lit("{}"), F.col("name")).alias("path"), "verdict"))
    return in_host.union(in_path)


def filter_urls(urls: DataFrame, rules: list[UrlRule], labelled: DataFrame,
                url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    A null address or one without ``://`` has an empty host and path. ``labelled``
    has rows of ``host``, ``path`` and ``verdict``. Input columns with the names
    of the results are replaced.
    """
    names = ("host", "path", "rule", "verdict")
    columns = [c for c in urls.columns if c.lower() not in names]
    matched = (urls.select(*columns, url_host(url).alias("host"), url_path(url).alias("path"))
               .withColumn("_rule", fitting_rule(rules)))
    judged = UrlClassifier(labelled).judge(matched, needed=F.col("_rule").isNull())
    return judged.select(*columns, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", "_judged").alias("verdict"))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, RULES, labelled_urls(spark))
