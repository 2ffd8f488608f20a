"""Scan for credentials with a trigram inverted index.

Each rule is a regular expression. Its Boolean trigram query tells which
trigrams a text with a match must hold. The index lists, for every trigram that
some query names, the documents that hold it. Intersecting these postings gives
the candidates of each rule, and only candidates are searched with the
expression itself. Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.scratch import written
from urbanpulse.llm.spans import count_kind, find_spans, listed, no_spans
from urbanpulse.llm.trigrams import trigram_query
from urbanpulse.sources.tables import read_table


class SecretRule(NamedTuple):
    """A kind of secret; matches whose ``value`` is shorter than ``min_chars`` are dropped."""

    kind: str
    pattern: str
    min_chars: int = 0
    value: str = ""


ASSIGNED = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?+\x20*+[:=]\x20*+["']?+"""

RULES = [
    SecretRule("assign", ASSIGNED + r"[A-Za-z0-9+/_.=-]++", 6, "^" + ASSIGNED),
    SecretRule("access", r"AKIA[A-Z0-9]++", 20),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
]
#: The first rules are common ground; the others add to them.
BASE_RULES = 3


def trigram_postings(documents: DataFrame, trigrams: list[str], key: str, text: str) -> DataFrame:
    """The inverted index for the given trigrams: ``trigram`` and the ``key`` that holds it."""
    lower = documents.select(F.col(key).alias("key"), F.lower(text).alias("lower"))
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains("lower", t))
    return lower.select("key", F.explode(held).alias("trigram"))


def rule_candidates(documents: DataFrame, rules: list[SecretRule], key: str, text: str) -> DataFrame:
    """``key`` and the numbers of the ``rules`` whose trigram query its texts satisfy."""
    rows, clauses = [], {}
    for number, rule in enumerate(rules):
        query = trigram_query(rule.pattern)
        clauses[number] = len(query)
        rows += [(number, c, a, len(alternative), trigram) for c, clause in enumerate(query)
                 for a, alternative in enumerate(clause) for trigram in sorted(alternative)]
    names = ["rule", "clause", "alternative", "size", "trigram"]
    query = documents.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows])))
    postings = trigram_postings(documents, sorted({row[-1] for row in rows}), key, text)
    met = (postings.join(F.broadcast(query), "trigram")  # as large as the rules
           .groupBy("key", "rule", "clause", "alternative", "size")
           .agg(F.size(F.collect_set("trigram")).alias("n")).filter("n = size"))
    needed = F.get(F.array(*[F.lit(n) for n in clauses.values()]), F.col("rule"))
    full = (met.groupBy("key", "rule").agg(F.size(F.collect_set("clause")).alias("n"))
            .filter(F.col("n") == needed))
    return full.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def secret_spans(documents: DataFrame, rules: list[SecretRule], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The documents with ``secrets``: the spans of all rules in their text.

    Null texts have none. Documents with equal or null keys are searched alike.
    An existing column ``secrets`` is replaced.
    """
    columns = [c for c in documents.columns if c.lower() != "secrets"]
    candidates = written(rule_candidates(documents, rules, key, text), "secret-candidates")
    marked = documents.select(*columns).join(
        candidates.select(F.col("key").alias("_key"), F.col("rules").alias("_rules")),
        F.col(key).eqNullSafe(F.col("_key")), "left")
    found = [F.when(F.array_contains("_rules", k), _matches(F.col(text), rule, k)).otherwise(no_spans())
             if trigram_query(rule.pattern) else _matches(F.coalesce(F.col(text), F.lit("")), rule, k)
             for k, rule in enumerate(rules)]
    return marked.select(*columns, F.concat(*[F.coalesce(f, no_spans()) for f in found]).alias("secrets"))


def _matches(text: Column, rule: SecretRule, kind: int) -> Column:
    spans = find_spans(text, rule.pattern, kind)
    if not rule.min_chars:
        return F.when(text.rlike(rule.pattern), spans)
    return F.filter(spans, lambda s: F.length(
        F.regexp_replace(s["value"], rule.value, "") if rule.value else s["value"]) >= rule.min_chars)


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of secrets in every document of the corpus."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_spans(documents, RULES)
    kinds = [r.kind for r in RULES]
    base = F.filter("secrets", lambda s: s["kind"] < BASE_RULES)
    return found.select(
        "doc_id", *[count_kind(F.col("secrets"), k).alias(f"n_{kinds[k]}") for k in range(BASE_RULES)],
        F.sha2(listed(base, kinds), 256).alias("base_sha256"), listed(F.col("secrets"), kinds).alias("spans"))
