"""Byte-pair encoding and decoding of whole texts with an existing vocabulary.

Texts are cut into words by the vocabulary's split pattern. All words that a
task has not met before are encoded together with a pair occurrence index: it
maps each adjacent pair of symbols to all its positions, and merge ranks are
applied in ascending order, each to all positions of its pair at once. A merge
only touches the entries of its neighbours. Encoded words are remembered, so
common words are encoded once per Python worker.

Token ids are stored packed, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.sources.tables import read_table

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SPACE_BEFORE_SPACE = regex.compile(r" (?:\s|\Z)")

#: Encoded words and pieces that a Python worker remembers at most; then it starts anew.
MAX_REMEMBERED = 1_000_000
#: New words are gathered from about so many characters, then encoded together.
PORTION_CHARS = 16_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    code points from 256 on, in ascending order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Merge ranks, token bytes and added tokens of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        ids = content["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.pieces = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, number in ids.items():
            self.pieces[number] = bytes(letters[c] for c in token)
        for token, number in self.added.items():
            self.pieces[number] = token.encode()
        #: Symbols that stand for the end of a word and for a merged-away symbol.
        self.word_end, self.used = len(self.pieces), len(self.pieces) + 1
        self.of_byte = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        #: Left, right and resulting symbol of each merge, in the order of their ranks.
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.no_merge = len(self.merges)
        keys = np.array([a * (self.used + 1) + b for a, b, _ in self.merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.sorted_keys = keys[order]
        self.sorted_ranks = order.astype(np.min_scalar_type(self.no_merge))

    def find_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, ``no_merge`` for pairs without one."""
        keys = left.astype(np.int64) * (self.used + 1) + right
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), self.no_merge - 1)
        none = self.sorted_ranks.dtype.type(self.no_merge)
        return np.where(self.sorted_keys[at] == keys, self.sorted_ranks[at], none)


class Encoder:
    """Encodes texts; lives as long as the Python worker that holds it.

    A space before a character that is not white space always begins a new word.
    So most texts can be looked up piece by piece between spaces.
    """

    def __init__(self, vocabulary: Vocabulary, added_tokens: bool = True):
        """Without ``added_tokens``, their strings in a text are ordinary text."""
        self.vocabulary = vocabulary
        self.added = {t: n.to_bytes(4, "little") for t, n in vocabulary.added.items()} if added_tokens else {}
        self.known: dict[str, bytes] = dict(self.added)  # by word
        self.pieces: dict[str, bytes] = {}  # by text between two spaces, with the first one
        self.marks = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        portion, chars = [], 0
        for text in texts:
            portion.append(text or "")
            chars += len(portion[-1])
            if chars >= PORTION_CHARS:
                yield from self._encode_portion(portion)
                portion, chars = [], 0
        yield from self._encode_portion(portion)

    def _encode_portion(self, texts: list[str]) -> Iterator[bytes]:
        self.learn(texts)
        yield from map(self.pack, texts)

    def pack(self, text: str) -> bytes:
        """The ids of a text whose words were learnt just before."""
        first, pieces = self._split(text)
        return b"".join(map(self.known.__getitem__, first)) + b"".join(map(self.pieces.__getitem__, pieces))

    def learn(self, texts: list[str]) -> None:
        """Encode all new words of the texts at once.

        The words of only one text are held at a time, so texts are split again when they are encoded.
        """
        first, new = self._new_words(texts)
        if (first or new) and len(self.known) + len(self.pieces) > MAX_REMEMBERED:
            self.known, self.pieces = dict(self.added), {}
            first, new = self._new_words(texts)
        words = {piece: SPLIT.findall(" " + piece) for piece in new}
        unknown = first.union(*words.values()) - self.known.keys()
        self.known |= encode_words(list(unknown), self.vocabulary)
        for piece, own in words.items():
            self.pieces[piece] = b"".join(map(self.known.__getitem__, own))

    def _new_words(self, texts: list[str]) -> tuple[set[str], set[str]]:
        """First words and pieces that are not remembered."""
        words, new = set(), set()
        for text in texts:
            first, pieces = self._split(text)
            words |= set(first).difference(self.known)
            new |= set(pieces).difference(self.pieces)
        return words, new

    def _split(self, text: str) -> tuple[list[str], list[str]]:
        """The first words of a text, and the pieces behind them."""
        if any(mark in text for mark in self.added):
            words = []
            for part in self.marks.split(text):
                words += [part] if part in self.added else SPLIT.findall(part)
            return words, []
        if SPACE_BEFORE_SPACE.search(text):
            return SPLIT.findall(text), []
        first, *pieces = text.split(" ")
        return SPLIT.findall(first), pieces


def encode_words(words: list[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """The packed token ids of each word, found with one pair occurrence index."""
    if not words:
        return {}
    raw = [word.encode() for word in words]
    ends = np.cumsum([len(r) + 1 for r in raw]) - 1
    symbols = vocabulary.of_byte[np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)]
    symbols[ends] = vocabulary.word_end
    following = np.arange(1, len(symbols) + 1, dtype=np.int32)
    previous = np.maximum(following - 2, 0)

    positions: dict[int, list[np.ndarray]] = {}  # by the rank of the pair that starts there
    active: list[int] = []

    def index_pairs(starts: np.ndarray) -> None:
        ranks = vocabulary.find_ranks(symbols[starts], symbols[following[starts]])
        mergeable = ranks < vocabulary.no_merge
        ranks, starts = ranks[mergeable], starts[mergeable]
        order = np.argsort(ranks, kind="stable")
        ranks, starts = ranks[order], starts[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin < end:
                rank = int(ranks[begin])
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(starts[begin:end])

    index_pairs(np.arange(len(symbols) - 1, dtype=np.int32))
    touched = np.zeros(len(symbols), bool)
    while active:
        rank = heapq.heappop(active)
        left, right, merged = vocabulary.merges[rank]
        at = np.concatenate(positions.pop(rank))
        at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
        if left == right:
            at = _every_other_in_runs(np.sort(at), following)
        if not len(at):
            continue
        used = following[at]
        symbols[at], symbols[used] = merged, vocabulary.used
        following[at] = following[used]
        previous[following[at]] = at
        touched[at] = True
        before = previous[at]
        index_pairs(np.concatenate([before[~touched[before]], at]))
        touched[at] = False

    left_over = symbols < vocabulary.word_end
    packed = symbols[left_over].astype("<u4").tobytes()
    stops = (4 * np.cumsum(left_over)[ends]).tolist()
    return {word: packed[a:b] for word, a, b in zip(words, [0, *stops], stops)}


def _every_other_in_runs(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """In a run of equal symbols the pairs overlap; they are taken from the left."""
    begins = np.ones(len(at), bool)
    begins[1:] = following[at[:-1]] != at[1:]
    number = np.arange(len(at))
    return at[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]


def decode(ids: bytes, pieces: pa.Array) -> str:
    """The text of packed token ids; bytes that are not valid UTF-8 become replacement characters."""
    if not ids:
        return ""
    taken = pieces.take(pa.Array.from_buffers(pa.uint32(), len(ids) // 4, [None, pa.py_buffer(ids)]))
    return taken.buffers()[2].to_pybytes().decode("utf-8", errors="replace")


_codecs: dict[str, tuple[Encoder, pa.Array]] = {}


def _codec(key: str, vocabulary: Vocabulary) -> tuple[Encoder, pa.Array]:
    """The encoder and the token bytes that this Python worker keeps between tasks."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Encoder(vocabulary), pa.array(vocabulary.pieces, pa.binary())
    return _codecs[key]


def token_codec(spark: SparkSession, vocabulary: Vocabulary):
    """A column function from texts to their packed ``token_ids`` and the text ``decoded`` from them.

    A null text gives no ids. The vocabulary, whose size is fixed, goes to the
    workers as a broadcast. One worker does both ways, so a task holds it once.
    """
    shared, key = spark.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    @F.pandas_udf("token_ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, pieces = _codec(key, shared.value)
        for batch in batches:
            texts = [text or "" for text in batch]
            encoder.learn(texts)
            for start in range(0, len(texts), 1000):
                packed = list(map(encoder.pack, texts[start:start + 1000]))
                yield pd.DataFrame({"token_ids": packed, "decoded": [decode(ids, pieces) for ids in packed]},
                                   dtype=object)

    return encode_and_decode


def n_tokens(ids: str | Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(documents: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed), ``n_tokens`` and ``decoded``, the text made from the ids."""
    codec = token_codec(documents.sparkSession, Vocabulary(vocabulary_file))
    both = documents.select(F.struct("*").alias("row"), codec(text).alias("found"))
    others = [c for c in documents.columns if c not in ("token_ids", "n_tokens", "decoded")]
    return both.select(*[F.col("row")[c].alias(c) for c in others], "found.token_ids",
                       n_tokens("found.token_ids").alias("n_tokens"), "found.decoded")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text for every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, tokenizer_file())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
