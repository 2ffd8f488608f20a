"""Aligned groups and links against a plain version that compares all tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from urbanpulse.llm import token_alignment
from urbanpulse.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
NOTHING = (0, 0, 0, 0, "", [])


@pytest.fixture(scope="module")
def plain():
    """A function from texts to rows like the operator's, with the links as a list."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = {letter: bytes([byte]) for letter, byte in byte_letters().items()}

    def places(ids, spelling):
        spans, start = [], 0
        for number in ids:
            spans.append((start, start + len(spelling(number)), number))
            start = spans[-1][1]
        return spans

    def of_b(number):
        piece = second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(number) else piece.replace("▁", " ").encode()

    def align(text):
        if not text:
            return NOTHING
        a = places(first.encode(" " + text, add_special_tokens=False).ids,
                   lambda k: b"".join(letters[c] for c in first.id_to_token(k)))
        b = places(second.encode(text), of_b)
        if b"".join(of_b(k) for _, _, k in b) != b" " + text.encode():
            return NOTHING
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(k) for s, _, k in side if start <= s < end) for side in (a, b)))
            start = end
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        return len(a), len(b), len(groups), len(links), ";".join(groups), links

    return align


@pytest.fixture(scope="module")
def aligner():
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        return token_alignment.Aligner(token_alignment.ByteTokens(first.read()),
                                       token_alignment.PieceTokens(second.read()))


def unpacked(row):
    numbers = memoryview(row[-1]).cast("I").tolist() if row[-1] else []
    return *row[:-1], list(zip(numbers[::2], numbers[1::2]))


def rows(aligner, texts):
    return [row for portion in aligner.align(texts) for row in portion]


def test_groups_and_links_match_plain_version(aligner, plain):
    draw = random.Random(2)
    letters = "  \n\taeiouthnsringe'.,ABC019éßñ漢🙂"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(800)]
    texts += [None, "", " ", "a▁b", "<s> <|endoftext|>", "漢🙂é" * 50, "the " * 300, "\x00", "  a", " a", "a \n b\u3000 c"]
    assert [unpacked(row) for row in rows(aligner, texts)] == [plain(text) for text in texts]


def test_portions_do_not_matter(aligner, monkeypatch):
    texts = ["one two", "", None, "three", "naïve 漢字"] * 3
    whole = rows(aligner, texts)
    monkeypatch.setattr(token_alignment, "PORTION_CHARS", 4)
    monkeypatch.setattr(token_alignment, "MAX_REMEMBERED", 2)
    assert rows(aligner, texts) == whole
    assert list(aligner.align([])) == []


@pytest.mark.parametrize("common_pairs", [0, 50, token_alignment.COMMON_PAIRS])
def test_link_support_of_the_corpus(spark, sf0001, plain, monkeypatch, common_pairs):
    """The same figures whether pairs are looked up or joined."""
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common_pairs)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").limit(40).select("doc_id", "text")
    aligned = [(d.doc_id, plain(d.text[:600])) for d in documents.collect()]
    counts = Counter(link for _, row in aligned for link in row[-1])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    want = [(doc_id, *row[:4], sum(counts[link] == most[link[1]] for link in row[-1]),
             sum(counts[link] for link in row[-1]),
             hashlib.sha256(row[4].encode()).hexdigest() if row[0] else "") for doc_id, row in aligned]
    shortened = documents.selectExpr("doc_id", "left(text, 600) AS text")
    monkeypatch.setattr(token_alignment, "read_table", lambda *_: shortened)
    got = token_alignment.align_corpus_tokens(spark, sf0001).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_odd_and_empty_tables(spark, odd, monkeypatch):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    got = token_alignment.align_corpus_tokens(spark, odd).collect()
    assert len(got) == documents.count()
    assert all(row.n_a == row.n_links == 0 and row.groups_sha256 == "" for row in got if row.n_b == 0)
    monkeypatch.setattr(token_alignment, "read_table", lambda *_: documents.limit(0))
    assert token_alignment.align_corpus_tokens(spark, odd).collect() == []


def test_long_rows_reach_workers_in_small_batches(spark):
    def size(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    links = spark.range(0, 3000, 1, 1).selectExpr("encode(repeat('12345678', 1000), 'utf-8') AS links")
    sizes = [row.bytes for row in links.mapInArrow(size, "bytes long").collect()]
    assert sum(sizes) > 24_000_000 and max(sizes) < 10_000_000
