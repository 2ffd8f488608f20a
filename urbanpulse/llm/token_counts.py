"""Token counts of whole texts under an existing sentencepiece BPE model.

No piece of such a model reaches over the end of a word, so a text's count is
the sum over its words. Words that a Python worker has not met are laid end to
end in one array of symbols. In every step each word merges its best-ranked pair,
all words at once, until no word has a pair left; then the symbols that survive
are counted. Counted words are remembered.

A null text counts as an empty one and has no tokens.
"""

from __future__ import annotations

import heapq
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.sources.tables import read_table

SPACE = "▁"  # how the models write a space
NEVER = np.iinfo(np.int32).max  # the rank of a pair that does not merge

#: Texts are split into words in stretches of about so many characters.
STRETCH_CHARS = 500_000
#: Longer words (texts without spaces, long runs of spaces) are merged one by one.
LONG_WORD = 4_096
#: Characters of counted words that a Python worker remembers at most.
REMEMBERED_CHARS = 3_000_000

LONE_SPACE = re.compile("(?<! ) (?! )")
WORD_WITH_SPACES = re.compile(" ( *[^ ]*)")


class PieceVocabulary:
    """Pieces of a sentencepiece BPE model, as merges of pairs of symbols.

    Symbols are piece numbers. Pieces with equal scores share a rank.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, kinds = model.normalizer_spec, model.SentencePiece
        if not (model.trainer_spec.model_type == model.trainer_spec.BPE and model.trainer_spec.byte_fallback
                and rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces
                and not rules.remove_extra_whitespaces):
            raise ValueError(f"{path}: only BPE models with byte fallback that leave texts as they are")
        special = {kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE}
        if any(p.type not in special | {kinds.NORMAL} for p in model.pieces):
            raise ValueError(f"{path}: user-defined and unused pieces are not supported")
        numbers = {p.piece: k for k, p in enumerate(model.pieces) if p.type not in special}
        if any(SPACE in piece.lstrip(SPACE) for piece in numbers):
            raise ValueError(f"{path}: has pieces that reach over several words")
        self.unknown = len(model.pieces)
        scores = sorted({p.score for p in model.pieces}, reverse=True)
        rank_of = {score: rank for rank, score in enumerate(scores)}
        merges = sorted(
            (numbers[piece[:cut]] * (self.unknown + 1) + numbers[piece[cut:]],
             rank_of[model.pieces[number].score], number)
            for piece, number in numbers.items() for cut in range(1, len(piece))
            if piece[:cut] in numbers and piece[cut:] in numbers)
        self.keys, ranks, self.results = (np.array(column, np.int64) for column in zip(*merges))
        self.ranks = ranks.astype(np.int32)
        letters = {ord(piece): number for piece, number in numbers.items() if len(piece) == 1}
        letters[ord(" ")] = letters[ord(SPACE)]
        self.of_letter = np.full(max(letters) + 2, self.unknown, np.int32)
        self.of_letter[list(letters)] = list(letters.values())

    def symbols(self, letters: np.ndarray) -> np.ndarray:
        return self.of_letter[np.minimum(letters, len(self.of_letter) - 1)]

    def merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair and the piece it becomes."""
        keys = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), self.results[at]


def count_words(words: list[str], vocabulary: PieceVocabulary) -> np.ndarray:
    """The number of tokens of each word, each taken with a space before it."""
    letters = np.frombuffer("".join([" " + word for word in words]).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(word) + 1 for word in words])
    symbol, word = vocabulary.symbols(letters), np.repeat(np.arange(len(words)), sizes)
    # A letter that no piece holds becomes one token for each of its bytes.
    spelled = symbol == vocabulary.unknown
    n_bytes = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
    counts = np.bincount(word[spelled], n_bytes[spelled] - 1, len(words)).astype(np.int64)
    for k in np.flatnonzero(sizes > LONG_WORD):
        counts[k] += _merge_one_by_one(symbol[word == k], vocabulary)
    short = sizes[word] <= LONG_WORD
    symbol, word = symbol[short], word[short]

    rank, result = _pairs(symbol, word, vocabulary)
    while len(symbol):
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        length = np.diff(np.r_[first, len(word)])
        best = np.minimum.reduceat(rank, first)
        ended = best == NEVER
        counts[word[first[ended]]] += length[ended]
        at = np.flatnonzero((rank == np.repeat(best, length)) & (rank != NEVER))
        at = _in_turn(_not_overlapping(at), symbol, word, rank, result, vocabulary)
        symbol[at] = result[at]
        stays = np.repeat(~ended, length)
        stays[at + 1] = False
        changed = np.zeros(len(symbol), bool)
        changed[at] = True
        changed[np.maximum(at - 1, 0)] = True  # one symbol back, or two where that one was merged away
        changed[np.maximum(at - 2, 0)] = True
        symbol, word, rank, result, changed = (a[stays] for a in (symbol, word, rank, result, changed))
        again = np.flatnonzero(changed)
        after = np.minimum(again + 1, len(symbol) - 1)
        rank[again], result[again] = vocabulary.merge(symbol[again], symbol[after])
        rank[again[(word[again] != word[after]) | (again == after)]] = NEVER
    return counts


def _pairs(symbol: np.ndarray, word: np.ndarray, vocabulary: PieceVocabulary):
    """Rank and result of the pair that starts at each symbol."""
    rank, result = vocabulary.merge(symbol, np.r_[symbol[1:], vocabulary.unknown])
    rank[:-1][word[1:] != word[:-1]] = NEVER
    return rank, result


def _not_overlapping(at: np.ndarray) -> np.ndarray:
    """Of pairs that follow each other directly, every other one from the left."""
    number = np.arange(len(at))
    begins = np.r_[True, np.diff(at) > 1][: len(at)]
    return at[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]


def _in_turn(at: np.ndarray, symbol: np.ndarray, word: np.ndarray, rank: np.ndarray,
             result: np.ndarray, vocabulary: PieceVocabulary) -> np.ndarray:
    """The merges up to the first of each word that makes way for a pair of no worse rank.

    Such a pair comes before the word's remaining merges.
    """
    merged, end = result[at], len(symbol) - 1
    before, after = np.maximum(at - 1, 0), np.minimum(at + 2, end)
    left = np.where(word[before] == word[at], vocabulary.merge(symbol[before], merged)[0], NEVER)
    right = np.where(word[after] == word[at], vocabulary.merge(merged, symbol[after])[0], NEVER)
    left[at == 0], right[at + 2 > end] = NEVER, NEVER
    urgent = np.minimum(left, right) <= rank[at]
    if not urgent.any():
        return at
    passed = np.cumsum(urgent) - urgent  # urgent merges before this one
    first_of_word = np.searchsorted(word[at], word[at])
    return at[passed == passed[first_of_word]]


def _merge_one_by_one(symbol: np.ndarray, vocabulary: PieceVocabulary) -> int:
    """The number of symbols left of one long word, its best pairs taken from a heap."""
    ranks, results = (a.tolist() for a in vocabulary.merge(symbol[:-1], symbol[1:]))
    waiting = [(r, at, at + 1, piece) for at, (r, piece) in enumerate(zip(ranks, results)) if r != NEVER]
    heapq.heapify(waiting)
    known = dict(zip(vocabulary.keys.tolist(), zip(vocabulary.ranks.tolist(), vocabulary.results.tolist())))
    # A merge gives both places new symbols, so a waiting pair is valid while its parts are unchanged.
    symbols, n = symbol.tolist(), len(symbol)
    following, previous, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
    pair_now = {at: (at + 1, piece) for _, at, _, piece in waiting}
    while waiting:
        _, at, used, piece = heapq.heappop(waiting)
        if pair_now.get(at) != (used, piece):
            continue
        symbols[at], following[at] = piece, following[used]
        if following[used] < n:
            previous[following[used]] = at
        pair_now.pop(used, None)
        left -= 1
        for a, b in ((previous[at], at), (at, following[at])):
            if a < 0:
                continue
            pair_now.pop(a, None)
            found = known.get(symbols[a] * (vocabulary.unknown + 1) + symbols[b]) if b < n else None
            if found:
                pair_now[a] = (b, found[1])
                heapq.heappush(waiting, (found[0], a, b, found[1]))
    return left


class Counter:
    """Counts tokens of texts; lives as long as the Python worker that holds it."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, int] = {}
        self.remembered = 0

    def count(self, texts: list[str | None]) -> list[int]:
        counts = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        chars = 0
        for row, text in enumerate(texts):
            for stretch in _stretches(text or ""):
                waiting.append((row, _words(stretch)))
                chars += len(stretch)
                if chars >= STRETCH_CHARS:
                    self._add(waiting, counts)
                    waiting, chars = [], 0
        self._add(waiting, counts)
        return counts

    def _add(self, waiting: list[tuple[int, list[str]]], counts: list[int]) -> None:
        new = list(set().union(*[words for _, words in waiting]) - self.known.keys())
        if new:
            self.known.update(zip(new, count_words(new, self.vocabulary).tolist()))
            self.remembered += sum(map(len, new))
        for row, words in waiting:
            counts[row] += sum(map(self.known.__getitem__, words))
        if self.remembered > REMEMBERED_CHARS:
            self.known, self.remembered = {}, 0


def _stretches(text: str) -> Iterator[str]:
    """A text in parts that end before a lone space, which the next part leaves out."""
    text = text.replace(SPACE, " ")
    start = 0
    while len(text) - start > STRETCH_CHARS:
        cut = LONE_SPACE.search(text, start + STRETCH_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.end()
    if text:
        yield text[start:]


def _words(stretch: str) -> list[str]:
    """Words without the space before them; of several spaces, all but the first belong to the word."""
    if "  " in stretch or stretch.startswith(" "):
        return WORD_WITH_SPACES.findall(" " + stretch)
    return stretch.split(" ")


_counters: dict[str, Counter] = {}


def _counter(key: str, vocabulary: PieceVocabulary) -> Counter:
    """The counter that this Python worker keeps between tasks."""
    if key not in _counters:
        _counters.clear()
        _counters[key] = Counter(vocabulary)
    return _counters[key]


def token_counter(spark: SparkSession, vocabulary: PieceVocabulary):
    """A column function from texts to their number of tokens.

    The vocabulary, whose size is fixed, goes to the workers as a broadcast.
    """
    shared, key = spark.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(key, shared.value)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()), dtype="int64")

    return count


def over_limit(n_tokens: str | Column, limit: int = 4096) -> Column:
    """Whether a text is too long for a context of ``limit`` tokens."""
    return (F.col(n_tokens) if isinstance(n_tokens, str) else n_tokens) > limit


def count_corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    vocabulary = PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = read_table(spark, root, "documents")
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counter(spark, vocabulary)("text").alias("n_tokens"))
    return counted.withColumn("over_limit", over_limit("n_tokens"))
