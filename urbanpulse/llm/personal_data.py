"""Personal data by fixed patterns and bootstrapped contexts.

E-mail addresses, IP addresses, card and phone numbers with a well-formed shape
are found by pattern. They also seed a search for identifiers in other shapes:
the words right before known identifiers become lexical patterns, and patterns
and instances score each other over a few rounds. A pattern is as good as the
share of its instances that are known, an instance as good as its best pattern.
What follows a pattern of high confidence is then personal data of its kind,
whatever it looks like.

Only texts with a digit or an ``@`` can hold any of this; the others are done
after one look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.scratch import written
from urbanpulse.llm.spans import SPANS, count_kind, find_spans, listed, no_spans, once
from urbanpulse.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

# A match may begin where the last one ended or where its run of letters begins;
# possessive quantifiers keep every search linear.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: A piece of text between white space that holds a digit or ``@``.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Characters of a text in which known and other spans are compared.
CELL_CHARS = 256

ROUNDS = 3
#: A pattern counts from this confidence and number of different known instances on.
MIN_CONFIDENCE = 0.8
MIN_KNOWN_INSTANCES = 5


def known_spans(text: Column) -> Column:
    """Spans of well-formed personal data of every kind."""
    def digits(value: Column) -> Column:
        return F.length(F.regexp_replace(value, "[^0-9]", ""))

    emails = F.when(F.contains(text, F.lit("@")), find_spans(text, EMAIL, 0))
    ips = F.filter(find_spans(text, IP, 1), lambda s: s["value"].rlike(IP_PARTS))
    cards = F.filter(find_spans(text, CARD, 2),
                     lambda s: F.call_function("luhn_check", F.regexp_replace(s["value"], "[^0-9]", "")))
    phones = F.when(F.contains(text, F.lit("+")), F.filter(
        find_spans(text, PHONE, 3), lambda s: digits(s["value"]).between(10, 15)))
    return F.concat(*[F.coalesce(s, no_spans()) for s in (emails, ips, cards, phones)])


def mentions(texts: DataFrame) -> DataFrame:
    """Every identifier-like piece of text with its contexts.

    ``texts`` has ``row``, ``text`` and ``known``. A mention that overlaps a known span
    carries its ``kind``. Its contexts are the last word before it and the last two.
    """
    parts = F.struct(find_spans(F.col("text"), IDENTIFIER, -1).alias("spans"),
                     F.split("text", IDENTIFIER, -1).alias("between"))
    with_contexts = once(parts, lambda p: F.transform(p["spans"], lambda s, k: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value"),
        contexts(_before(p, k)).alias("contexts"))))
    found = written(texts.select("row", F.inline(with_contexts)), "mention-contexts")
    # Spans meet in cells of the text, so that many mentions aren't all held against many known spans.
    known = _in_cells(texts.select("row", F.inline("known"))).select(
        "row", "cell", "kind", F.col("start").alias("known_start"), F.col("stop").alias("known_stop"))
    kinds = (_in_cells(found.select("row", "start", "stop")).join(known, ["row", "cell"])
             .filter("known_start < stop AND known_stop > start")
             .groupBy("row", "start").agg(F.min("kind").alias("kind")))
    return found.join(kinds, ["row", "start"], "left")


def contexts(before: Column) -> Column:
    """The last word and the last two words of a text, in lower case."""
    ends = [F.lower(F.regexp_extract(before, pattern, 1)) for pattern in (
        r"(?<!\S)(\S++)\s*+$", r"(?<!\S)(\S++\s++\S++)\s*+$")]
    return F.filter(F.array(*ends), lambda c: c != "")


def _before(parts: Column, k: Column) -> Column:
    """The text before a mention as far back as two mentions, which holds two words if there are any."""
    def value(n: int) -> Column:
        return F.coalesce(F.when(k >= n, F.get(parts["spans"], k - n)["value"]), F.lit(""))

    gap = F.coalesce(F.when(k >= 1, F.get(parts["between"], k - 1)), F.lit(""))
    return F.concat(value(2), gap, value(1), F.get(parts["between"], k))


def _in_cells(spans: DataFrame) -> DataFrame:
    cells = F.sequence(F.floor(F.col("start") / CELL_CHARS), F.floor((F.col("stop") - 1) / CELL_CHARS))
    return spans.select("*", F.explode(cells).alias("cell"))


def confident_patterns(found: DataFrame) -> DataFrame:
    """``context``, ``kind`` and ``confidence`` of the patterns worth trusting.

    The graph has an edge for each pair of a context and a value that follows it.
    Known values keep the score 1 for their kind; other values take the confidence
    of their best pattern, which lets patterns of the next round build on them.
    """
    edges = written(found.select(F.explode("contexts").alias("context"), "value", "kind")
                    .groupBy("context", "value").agg(F.max("kind").alias("kind")), "pattern-edges")
    sizes = edges.groupBy("context").agg(F.count(F.lit(1)).alias("n_instances"))
    seeds = edges.filter("kind IS NOT NULL").select("context", "value", "kind", F.lit(1.0).alias("score"))
    scored = seeds
    for _ in range(ROUNDS):
        patterns = (scored.groupBy("context", "kind")
                    .agg(F.sum("score").alias("total"), F.count_if(F.col("score") == 1.0).alias("n_known"))
                    .join(sizes, "context")
                    .select("context", "kind", "n_known", (F.col("total") / F.col("n_instances")).alias("confidence"))
                    .filter((F.col("n_known") >= MIN_KNOWN_INSTANCES) & (F.col("confidence") >= MIN_CONFIDENCE)))
        patterns = written(patterns, "patterns")
        guessed = (edges.filter("kind IS NULL").select("context", "value").join(patterns, "context")
                   .groupBy("value", "kind").agg(F.max("confidence").alias("score")))
        others = edges.filter("kind IS NULL").select("context", "value").join(guessed, "value")
        scored = seeds.unionByName(others)
    return patterns.select("context", "kind", "confidence")


def personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``known`` and ``discovered`` spans instead of their text.

    Null texts count as empty. Existing columns of these names are replaced.
    """
    columns = [c for c in documents.columns if c.lower() not in ("known", "discovered", text.lower())]
    nested = documents.select(F.struct(F.lit(0).alias("_"), *columns).alias("document"),
                              F.coalesce(F.col(text), F.lit("")).alias("text"))
    possible = F.col("text").rlike("[0-9@]")
    searched = written(nested.filter(possible).select(
        F.monotonically_increasing_id().alias("row"), "document", "text",
        known_spans(F.col("text")).alias("known")), "personal-data")
    found = written(mentions(searched), "mentions")
    patterns = confident_patterns(found)
    best = (found.filter("kind IS NULL").drop("kind")
            .select("row", "start", "stop", "value", F.explode("contexts").alias("context"))
            .join(patterns, "context").groupBy("row", "start", "stop", "value")
            .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind")))
    discovered = best.groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "stop", "value")).alias("discovered"))  # of one text
    done = searched.drop("text").join(discovered, "row", "left").select(
        "document", "known", F.coalesce("discovered", no_spans()).alias("discovered"))
    rest = nested.filter(~possible).select("document", no_spans().alias("known"), no_spans().alias("discovered"))
    return done.select("document", F.col("known").cast(SPANS), F.col("discovered").cast(SPANS)).unionByName(
        rest).select(*[F.col(f"document.`{c}`") for c in columns], "known", "discovered")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document of the corpus."""
    found = personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[count_kind(F.col("known"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(listed(F.col("known"), KINDS), 256).alias("base_sha256"),
        listed(F.concat("known", "discovered"), KINDS).alias("spans"))
