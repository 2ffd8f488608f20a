"""Positions of regular-expression matches as DataFrame expressions.

A span is a struct of ``start``, ``stop`` (exclusive, both in code points), the
``kind`` as its place in a list of kinds, and the matched ``value``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,stop:int,value:string>>"

#: So many matches are added up at a time.
BLOCK = 200


def no_spans() -> Column:
    return F.array().cast(SPANS)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; through a lambda the value is made once, however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches from left to right, none overlapping; no pattern may match nothing.

    Splitting at the matches gives the text between them, and the lengths of
    both add up to the positions. They are added up in blocks, since an array
    that grows by one span at a time is copied each time.
    """
    parts = F.struct(F.split(text, pattern, -1).alias("between"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
    steps = once(parts, lambda p: F.transform(p["matches"], lambda m, k: F.struct(
        F.length(F.get(p["between"], k)).alias("skip"), F.length(m).alias("size"), m.alias("value"))))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["skip"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"),
                        (start + step["size"]).alias("stop"), step["value"].alias("value"))
        return F.struct((start + step["size"]).alias("at"),
                        F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(done["at"].alias("at"), no_spans().alias("spans")), add)
        return once(own, lambda o: F.struct(
            o["at"].alias("at"), F.concat(done["blocks"], F.array(o["spans"])).alias("blocks")))

    def in_blocks(all_steps: Column) -> Column:
        last = F.greatest(F.size(all_steps) - 1, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last, F.lit(BLOCK)), lambda k: F.slice(all_steps, k + 1, BLOCK))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    return F.aggregate(once(steps, in_blocks), nothing, add_block, lambda done: F.flatten(done["blocks"]))


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
