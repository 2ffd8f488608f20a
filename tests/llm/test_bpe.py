"""Token ids against the tokenizers library, and the exact round trip."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from urbanpulse.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.tokenizer_file())


def library_ids(texts: list[str]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file())
    return [b"".join(i.to_bytes(4, "little") for i in e.ids)
            for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


TEXTS = ["", " ", "aaaaaaaaaaaaaaa", "Hello  world\n\n\tx  ", "don't they'll I'M", "naïve 😀 漢字 ١٢٣",
         "a<|endoftext|>b<|endoftext|>", "<|endoftext", "\x00\x1f\x85\u200b\u3000", "na\u0303o",
         "haha" * 300 + " the the", "x" * 20_000, "1234567890 12 3", "tion" * 2000]


def test_ids_match_library(vocabulary):
    assert list(bpe.Encoder(vocabulary).encode(TEXTS)) == library_ids(TEXTS)


def test_random_texts_match_library(vocabulary):
    draw = random.Random(3)
    letters = "  \n\taeiouthnsr'.,ABC019éßñ漢🙂\u00a0"
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(2000)]
    assert list(bpe.Encoder(vocabulary).encode(texts)) == library_ids(texts)


def test_every_letter_is_split_as_in_library(vocabulary):
    texts = [f"a{chr(c)}{chr(c)} {chr(c)}1" for c in [*range(1, 0x3000), *range(0xA000, 0xA900)]]
    assert list(bpe.Encoder(vocabulary).encode(texts)) == library_ids(texts)


def test_corpus_round_trip(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    rows = bpe.encode_documents(documents, bpe.tokenizer_file()).collect()
    assert all(r.decoded == r.text for r in rows)
    assert [bytes(r.token_ids) for r in rows] == library_ids([r.text for r in rows])
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in rows)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a b", None)],
                                 "doc_id long, text string, token_ids string")
    got = bpe.encode_documents(rows, bpe.tokenizer_file()).select("n_tokens", "decoded").collect()
    assert [tuple(r) for r in got] == [(0, ""), (0, ""), (2, "a b")]
    assert bpe.encode_documents(rows.limit(0), bpe.tokenizer_file()).count() == 0


def test_invalid_bytes_become_replacement_characters(vocabulary):
    lone = int(vocabulary.of_byte[0xFF]).to_bytes(4, "little")
    assert bpe.decode(lone, pa.array(vocabulary.pieces, pa.binary())) == "\ufffd"


def test_words_are_forgotten_and_learnt_again(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 5)
    monkeypatch.setattr(bpe, "PORTION_CHARS", 20)
    assert list(bpe.Encoder(vocabulary).encode(TEXTS * 2)) == library_ids(TEXTS * 2)
