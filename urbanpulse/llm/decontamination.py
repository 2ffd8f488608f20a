"""Benchmark decontamination by pigeonhole edit matching.

An item may occur in a document with a few edits. Cut into one piece more than
the edits allowed, at least one piece must occur unchanged. One automaton finds
all pieces of all items in a single pass over each text, and the surroundings
of each hit are verified with Myers' bit-parallel edit distance.

Short items are phrases that many texts nearly hold. They count only where they
stand unchanged between word boundaries.

Case and runs of white space don't count: both sides are lower-cased with single
spaces. Items come in blocks of bounded size, each block with its own pass over
the documents, so a benchmark of any size fits into a worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.scratch import written
from urbanpulse.sources.tables import read_table

#: Edits allowed per character of an item.
MAX_ERROR_RATE = 0.08
#: Shorter items must occur unchanged, as whole words.
MIN_EDITED_CHARS = 20
#: Characters of benchmark items that are searched in one pass.
BLOCK_CHARS = 20_000_000


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def error_budget(item: str) -> int:
    return int(len(item) * MAX_ERROR_RATE) if len(item) >= MIN_EDITED_CHARS else 0


def pieces(item: str) -> Iterator[tuple[int, str]]:
    """Offset and text of the error budget plus one pieces of an item."""
    n = error_budget(item) + 1
    cuts = [len(item) * k // n for k in range(n + 1)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


class PatternDistance:
    """Smallest edit distance between a pattern and any part of a text (Myers, 1999).

    The columns of the distance matrix are held as bits of two integers: where
    the distance grows downwards and where it shrinks.
    """

    def __init__(self, pattern: str):
        self.size = len(pattern)
        self.places: dict[str, int] = {}
        for k, letter in enumerate(pattern):
            self.places[letter] = self.places.get(letter, 0) | 1 << k

    def __call__(self, text: str) -> int:
        full = (1 << self.size) - 1
        last = 1 << self.size - 1
        grows, shrinks = full, 0
        distance = best = self.size
        for letter in text:
            equal = self.places.get(letter, 0)
            diagonal = (((equal & grows) + grows) ^ grows) | equal | shrinks
            right_up = shrinks | ~(diagonal | grows) & full
            right_down = grows & diagonal
            if right_up & last:
                distance += 1
            elif right_down & last:
                distance -= 1
                best = min(best, distance)
            right_up = right_up << 1 & full  # a match may start anywhere: the top row stays 0
            right_down = right_down << 1 & full
            grows = right_down | ~(diagonal | right_up) & full
            shrinks = right_up & diagonal
        return best


class ItemSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(key, text, PatternDistance(text)) for key, text in items]
        self.automaton = ahocorasick.Automaton()
        where: dict[str, dict[int, tuple[int, int]]] = {}
        for number, (_, text, _) in enumerate(self.items):
            for offset, piece in pieces(text):
                first, _ = where.setdefault(piece, {}).get(number, (offset, offset))
                where[piece][number] = first, offset
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), [(n, *ends) for n, ends in places.items()]))
        self.automaton.make_automaton()

    def windows(self, text: str) -> dict[int, list[list[int]]]:
        """Per item, the parts of the text around its pieces; overlapping parts are merged.

        A piece that an item holds several times opens one window for all its places.
        """
        found: dict[int, list[list[int]]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for number, first, last in places:
                item = self.items[number][1]
                budget = error_budget(item)
                start = end + 1 - size
                low, high = max(0, start - last - budget), start - first + len(item) + budget
                parts = found.setdefault(number, [])
                while parts and low <= parts[-1][1]:
                    before = parts.pop()
                    low, high = min(low, before[0]), max(high, before[1])
                parts.append([low, high])
        return found

    def leaks(self, text: str) -> list[dict]:
        """Every item within its error budget somewhere in the text, with its distance."""
        found = []
        for number, parts in sorted(self.windows(text).items()):
            key, item, distance = self.items[number]
            budget = error_budget(item)
            if len(item) < MIN_EDITED_CHARS:
                least = 0 if re.search(rf"(?<!\w){re.escape(item)}(?!\w)", text) else 1
            elif any(text.find(item, *part) >= 0 for part in parts):
                least = 0
            else:
                least = min(distance(text[low:high]) for low, high in parts)
            if least <= budget:
                found.append({"item_id": key, "distance": least})
        return found


def item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """Distinct normalized items in blocks that a worker can hold, one at a time."""
    rows = benchmark.select(item_id, text).distinct().orderBy(item_id, text)
    block, chars = [], 0
    for key, content in rows.toLocalIterator():
        item = normalized(content)
        if key is None or not item:
            continue
        if block and chars + len(item) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((key, item))
        chars += len(item)
    yield block


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents with ``leaks``: item ids and distances of what they hold.

    Null and empty texts hold nothing; items without an id are not searched. An
    item id with several texts is searched with each. An existing column
    ``leaks`` is replaced.
    """
    columns = [c for c in documents.columns if c.lower() != "leaks"]
    nothing = F.array().cast("array<struct<item_id: long, distance: int>>")
    searched = documents.select(*[F.col(f"`{c}`") for c in columns], nothing.alias("leaks"))
    for number, block in enumerate(item_blocks(benchmark, item_id, item_text)):
        if number:  # so that a worker holds one block at a time
            searched = written(searched, "searched-for-leaks")
        searched = searched.withColumn("leaks", F.concat("leaks", _leak_search(documents, block)(text)))
    return searched


def _leak_search(documents: DataFrame, block: list[tuple[int, str]]):
    shared = documents.sparkSession.sparkContext.broadcast(block)  # BLOCK_CHARS at most

    @F.pandas_udf("array<struct<item_id: long, distance: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = ItemSearch(shared.value) if shared.value else None
        for texts in batches:
            yield pd.Series([items.leaks(normalized(t)) if items else [] for t in texts], dtype=object)

    return search.asNondeterministic()  # else a filter on the leaks would search twice


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    columns = documents.columns
    marked = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"),
                              F.col("text"))
    clean = benchmark_leaks(marked, benchmark).filter(F.size("leaks") == 0)
    return clean.select("document.*")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the edit distance."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_leaks(documents, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
