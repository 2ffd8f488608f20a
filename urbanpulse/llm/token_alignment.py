"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Where a token of each ends at the same
byte, the text can be cut, and what lies between two cuts forms a group: the
smallest stretches that both tokenizers cover with whole tokens. Cuts are found by
divide and conquer: look for a common end next to the middle of an interval by
bisection, then go on in both halves; an interval without one is a group. All
intervals of a batch advance together. Words that were aligned before are remembered.

Two tokens are linked when they share a byte. How often each pair of token ids is
linked in the whole corpus forms a dictionary between the vocabularies
(:func:`count_links`), and tells how usual the links of a document are
(:func:`with_link_support`).

A text has no tokens, and all its counts are zero, when it is null or empty or
when the tokens of one side do not spell it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from urbanpulse.llm.bpe import SPACE_BEFORE_SPACE, byte_letters
from urbanpulse.llm.scratch import written
from urbanpulse.session import configure
from urbanpulse.sources.tables import read_table

#: Texts are aligned in portions of about so many characters.
PORTION_CHARS = 500_000
#: Aligned words that a Python worker remembers at most; then it keeps those still in use.
MAX_REMEMBERED = 100_000
#: New words that are encoded as one text, which takes less time than one by one.
JOINED_WORDS = 16
#: Pairs of ids whose counts go to every worker at most; rarer pairs are joined.
COMMON_PAIRS = 400_000
#: Different pairs that a task counts before it passes its counts on.
COUNTED_PAIRS = 1_000_000

#: Both tokenizers begin a new token at a lone space before a character that is not white space.
WORD_START = regex.compile(r"(?<! ) (?=\S)")

ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


class ByteTokens:
    """A byte-level BPE file of the tokenizers library, given a space before the text.

    Added tokens are ordinary text.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letters, added = byte_letters(), self.tokenizer.get_added_tokens_decoder()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.spelling = pa.array([token.encode() if k in added else bytes([letters[c] for c in token])
                                  for k, token in enumerate(tokens)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        spaced = [" " + text for text in texts]
        return [found.ids for found in self.tokenizer.encode_batch_fast(spaced, add_special_tokens=False)]


class PieceTokens:
    """A sentencepiece model, which puts a space before the text itself; no piece reaches into the next word."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.spelling = pa.array([bytes([int(piece[3:5], 16)]) if self.model.is_byte(k)
                                  else piece.replace("▁", " ").encode() for k, piece in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class LaidOut:
    """The tokens of many texts end to end: their ids, the byte at which each ends, and each text's last token."""

    def __init__(self, spelling: pa.Array, ids: np.ndarray, counts: np.ndarray):
        sizes = np.diff(np.frombuffer(spelling.buffers()[1], np.int32)[: len(spelling) + 1])
        self.spelling, self.ids, self.counts = spelling, ids, counts
        self.ends, self.last = np.cumsum(sizes[ids], dtype=np.int64), np.cumsum(counts) - 1

    @classmethod
    def of_texts(cls, side: ByteTokens | PieceTokens, texts: list[str]) -> LaidOut:
        lists = side.encode(texts)
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(side.spelling, np.fromiter(chain.from_iterable(lists), np.int64, counts.sum()), counts)

    def only(self, texts: np.ndarray) -> LaidOut:
        return LaidOut(self.spelling, self.ids[np.repeat(texts, self.counts)], self.counts[texts])

    def cut_after(self, stops: np.ndarray) -> LaidOut:
        """The same tokens as those of the shorter texts that end at these bytes."""
        return LaidOut(self.spelling, self.ids, np.diff(np.searchsorted(self.ends, stops), prepend=-1))

    def spelled(self) -> list[bytes]:
        """The text that each text's tokens make up."""
        data = self.spelling.take(pa.array(self.ids)).buffers()[2].to_pybytes()
        stops = np.r_[0, self.ends][self.last + 1].tolist()
        return [data[start:stop] for start, stop in zip([0, *stops], stops)]


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``ends_a`` whose value is also in ``ends_b``, within the intervals first..last.

    Both arrays ascend, and the greatest value of ``ends_b`` is no less than that of ``ends_a``.
    """
    found = []
    low, high = first, last
    middle = at = (low + high) // 2
    while True:
        open_ = low <= high
        low, high, middle, at = low[open_], high[open_], middle[open_], at[open_]
        if not len(low):
            return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        # The next end of b, then the next end of a from there: they meet or move on.
        end = ends_b[np.searchsorted(ends_b, ends_a[at])]
        meets = ends_a[at] == end
        found.append(at[meets])
        at = np.where(meets, at, np.searchsorted(ends_a, end))
        halved = meets | (at > high)
        right_low, right_high = at[meets] + 1, high[meets]
        left_low, left_high = low[halved], middle[halved] - 1
        low = np.concatenate([low[~halved], left_low, right_low])
        high = np.concatenate([high[~halved], left_high, right_high])
        new_middle = (np.concatenate([left_low, right_low]) + np.concatenate([left_high, right_high])) // 2
        middle = np.concatenate([middle[~halved], new_middle])
        at = np.concatenate([at[~halved], new_middle])


class Aligner:
    """Aligns the tokens of texts; lives as long as the Python worker that holds it."""

    def __init__(self, side_a: ByteTokens | PieceTokens, side_b: ByteTokens | PieceTokens):
        self.sides = (side_a, side_b)
        self.known: dict[str, tuple | None] = {}
        # Each id as text, with what follows it inside and at the end of a group.
        self.labels = [np.array([f"{k}{mark}" for k in range(len(side.spelling)) for mark in marks], object)
                       for side, marks in zip(self.sides, [",|", ",;"])]

    def align(self, texts: Iterable[str | None]) -> Iterator[list[tuple]]:
        """Portions of rows of ``ALIGNMENT``, one row for each text."""
        portion, chars = [], 0
        for text in texts:
            portion.append(text or "")
            chars += len(portion[-1])
            if chars >= PORTION_CHARS:
                yield self._align_portion(portion)
                portion, chars = [], 0
        if portion:
            yield self._align_portion(portion)

    def _align_portion(self, texts: list[str]) -> list[tuple]:
        """Align the new words of all texts at once, then put each text together."""
        split = [_words(text) for text in texts]
        used = set(chain.from_iterable(split))
        if len(self.known) > MAX_REMEMBERED:
            self.known = {word: self.known[word] for word in used & self.known.keys()}
        new = list(used.difference(self.known))
        if new:
            self._learn(new)
        return [self._put_together([self.known[word] for word in words]) for words in split]

    @staticmethod
    def _put_together(words: list[tuple | None]) -> tuple:
        if not words or None in words:
            return 0, 0, 0, 0, "", b""
        n_a, n_b, n_groups, n_links, groups, links = zip(*words)
        return sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(groups), b"".join(links)

    def _learn(self, words: list[str]) -> None:
        """Remember the row of each word with the space before it, None where a side doesn't spell it."""
        self.known.update(dict.fromkeys(words))
        parts = [words[at:at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)]
        # Words with spaces at an end would run into their neighbours.
        apart = [_words(" ".join(part)) == part for part in parts]
        single = list(chain.from_iterable(compress(parts, np.logical_not(apart))))
        single += self._learn_joined(list(compress(parts, apart)))
        self._learn_joined([[word] for word in single])

    def _learn_joined(self, parts: list[list[str]]) -> list[str]:
        """Learn the words of each part from one text; returns those of texts that a side doesn't spell."""
        if not parts:
            return []
        texts = [" ".join(part) for part in parts]
        a, b = (LaidOut.of_texts(side, texts) for side in self.sides)
        whole = np.array([b" " + text.encode() == x == y for text, x, y in zip(texts, a.spelled(), b.spelled())])
        if whole.any():
            words = list(chain.from_iterable(compress(parts, whole)))
            stops = np.cumsum([len(word.encode()) + 1 for word in words])
            a, b = (side.only(whole).cut_after(stops) for side in (a, b))
            self.known.update(zip(words, self._align_ids(a, b)))
        return list(chain.from_iterable(compress(parts, ~whole)))

    def _align_ids(self, a: LaidOut, b: LaidOut) -> Iterator[tuple]:
        """Rows for texts that both sides spell alike."""
        first_a = np.r_[0, a.last[:-1] + 1]
        cut_a = np.sort(np.r_[shared_ends(a.ends, b.ends, first_a, a.last - 1), a.last])
        cut_b = np.searchsorted(b.ends, a.ends[cut_a])
        # Every stretch between two neighbouring ends lies in one token of each side: a link.
        ends = np.sort(np.r_[a.ends, np.delete(b.ends, cut_b)], kind="stable")
        links = np.column_stack([a.ids[np.searchsorted(a.ends, ends)], b.ids[np.searchsorted(b.ends, ends)]])
        packed = links.astype("<u4").tobytes()
        labels = self._group_labels(a.ids, b.ids, cut_a, cut_b).tolist()
        label_stops = (a.last + b.last + 2).tolist()
        link_stops = (np.searchsorted(ends, a.ends[a.last]) + 1).tolist()
        n_groups = np.diff(np.r_[0, np.searchsorted(cut_a, a.last) + 1]).tolist()
        for n_a, n_b, n, start, stop, begin, end in zip(
                a.counts.tolist(), b.counts.tolist(), n_groups, [0, *label_stops], label_stops,
                [0, *link_stops], link_stops):
            yield n_a, n_b, n, end - begin, "".join(labels[start:stop])[:-1], packed[8 * begin:8 * end]

    def _group_labels(self, ids_a, ids_b, cut_a, cut_b) -> np.ndarray:
        """Labels of all ids, group by group, those of side a first."""
        labels = np.empty(len(ids_a) + len(ids_b), object)
        at_a, at_b = np.arange(len(ids_a)), np.arange(len(ids_b))
        group_a, group_b = np.searchsorted(cut_a, at_a), np.searchsorted(cut_b, at_b)
        last_a, last_b = cut_a[group_a] == at_a, cut_b[group_b] == at_b
        before = np.r_[0, cut_b + 1]  # ids of side b before each group
        labels[at_a + before[group_a]] = self.labels[0][2 * ids_a + last_a]
        labels[at_b + cut_a[group_b] + 1] = self.labels[1][2 * ids_b + last_b]
        return labels


def _words(text: str) -> list[str]:
    """The parts of a text between the places where both sides begin a token, without the space there."""
    if not text:
        return []
    if text[0] != " " and not SPACE_BEFORE_SPACE.search(text):
        return text.split(" ")
    first, *others = WORD_START.split(" " + text)
    return [first[1:], *others] if first else others


_aligners: dict[str, Aligner] = {}


def _aligner(key: str | None, contents: tuple[str, bytes] | None = None) -> Aligner | None:
    """The aligner that this Python worker keeps between tasks; None as key frees its memory."""
    if key not in _aligners:
        _aligners.clear()
        if key is None:
            return None
        _aligners[key] = Aligner(ByteTokens(contents[0]), PieceTokens(contents[1]))
    return _aligners[key]


def token_aligner(spark: SparkSession, byte_file: str, piece_file: str) -> Callable[[str | Column], Column]:
    """A column function from texts to a struct of these fields.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``. ``links`` holds the linked ids,
    side a and side b in turn, as little-endian unsigned 32-bit integers.
    """
    with open(byte_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        shared = spark.sparkContext.broadcast((first.read(), second.read()))
    key = uuid.uuid4().hex

    @F.pandas_udf(ALIGNMENT)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        aligner = _aligner(key, shared.value)
        names = [field.split()[0] for field in ALIGNMENT.split(", ")]
        for texts in batches:
            for rows in aligner.align(texts):
                yield pd.DataFrame(rows, columns=names)

    return align


def count_links(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all rows of ``links``, a table with that column.

    ``is_best`` marks the pairs with the highest count of their id of side b.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner(None)
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new, n = np.unique(_joined(batch.column(0)), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
            if len(keys) > COUNTED_PAIRS:
                yield _pair_table(keys, counts)
                keys, counts = keys[:0], counts[:0]
        yield _pair_table(keys, counts)

    pairs = (links.select("links").mapInArrow(per_task, "a_id long, b_id long, n long")
             .groupBy("a_id", "b_id").agg(F.sum("n").alias("n")))
    pairs = written(pairs, "token-links")
    best = pairs.groupBy("b_id").agg(F.max("n").alias("most"))
    return (pairs.join(best, "b_id")
            .select("a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("is_best")))


def _joined(links: pa.Array) -> np.ndarray:
    """The packed pairs of all rows, read where they lie."""
    if not len(links) or links.buffers()[2] is None:
        return np.zeros(0, np.uint64)
    stops = np.frombuffer(links.buffers()[1], np.int32)[links.offset:links.offset + len(links) + 1]
    return np.frombuffer(links.buffers()[2], np.uint8)[stops[0]:stops[-1]].view("<u8")


def _pair_table(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "a_id": (keys & 0xFFFFFFFF).astype(np.int64), "b_id": (keys >> np.uint64(32)).astype(np.int64), "n": counts})


def with_link_support(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Replace the column ``links`` by ``n_best`` and ``count_sum``.

    ``n_best`` counts the row's links that are the best of their id of side b, ``count_sum`` adds up
    the counts of all its links. ``counts`` comes from :func:`count_links` and is read several times.

    The most frequent pairs, at most ``common_pairs``, go to all workers. Links of rarer pairs are
    joined, and as these pairs are rare, none of them gathers many rows.
    """
    spark = aligned.sparkSession
    least = _least_common_count(counts, common_pairs)
    common = counts.filter(F.col("n") >= least).toPandas()
    keys = common["a_id"].to_numpy(np.uint64) | common["b_id"].to_numpy(np.uint64) << np.uint64(32)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast(
        (keys[order], common["n"].to_numpy(np.int64)[order], common["is_best"].to_numpy(bool)[order]))

    @F.pandas_udf("n_best long, count_sum long, rare array<long>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, n, best = shared.value
        for batch in batches:
            rows = []
            for links in batch:
                own = np.frombuffer(links, "<u8")
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                hit = known[at] == own if len(known) else np.zeros(len(own), bool)
                rows.append((int(best[at[hit]].sum()), int(n[at[hit]].sum()), own[~hit].view(np.int64)))
            yield pd.DataFrame(rows, columns=["n_best", "count_sum", "rare"])

    others = [c for c in aligned.columns if c != "links"]
    looked_up = written(aligned.select(
        F.struct(*others).alias("row"), look_up("links").alias("found"),
        F.monotonically_increasing_id().alias("number")), "link-support")
    rare = looked_up.select("number", F.explode("found.rare").alias("pair")).select(
        "number", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("a_id"),
        F.shiftrightunsigned("pair", 32).alias("b_id"))
    joined = (rare.join(counts.filter(F.col("n") < least), ["a_id", "b_id"])
              .groupBy("number").agg(F.count_if("is_best").alias("n_best"), F.sum("n").alias("count_sum")))
    total = {name: (F.col(f"found.{name}") + F.coalesce(joined[name], F.lit(0))).alias(name)
             for name in ("n_best", "count_sum")}
    return looked_up.join(joined, "number", "left").select("row.*", *total.values())


def _least_common_count(counts: DataFrame, common_pairs: int) -> int:
    """The least power of two that at most ``common_pairs`` pairs reach."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    number, least = 0, 2 ** (1 + max([size["power"] for size in sizes], default=0))
    for power, count in sorted(sizes, reverse=True):
        number += count
        if number > common_pairs:
            break
        least = 2 ** power
    return least


def align_corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Groups and links between the tokens of a byte-level and a sentencepiece vocabulary per document."""
    configure(spark)
    folder = os.environ["TOKENIZER_DIR"]
    align = token_aligner(spark, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = read_table(spark, root, "documents").select("doc_id", align("text").alias("found"))
    digest = F.when(F.col("found.n_a") > 0, F.sha2("found.groups", 256)).otherwise("")
    aligned = written(found.select("doc_id", "found.n_a", "found.n_b", "found.n_groups", "found.n_links",
                                   digest.alias("groups_sha256"), "found.links"), "aligned-tokens")
    counts = written(count_links(aligned), "token-dictionary")
    return with_link_support(aligned, counts, COMMON_PAIRS).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
