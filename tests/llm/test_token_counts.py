"""Token counts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from urbanpulse.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.PieceVocabulary(MODEL)


@pytest.fixture(scope="module")
def library():
    model = SentencePieceProcessor(model_file=MODEL)
    return lambda texts: [len(ids) for ids in model.encode(texts)]


TEXTS = ["", " ", "  ", " a", "a ", "a  b", "▁", "a▁b ▁ c", "<s> <0x0A> </s> <unk>", "漢字 é ﬁ ①\x00", "\n\t",
         "ing" * 900, " " * 3000, "x" * 3000]


def test_counts_match_library(vocabulary, library):
    assert token_counts.Counter(vocabulary).count(TEXTS) == library(TEXTS)


@pytest.mark.parametrize("letters", ["  \n\taeiouthnsrg'.,ABC019éßñ漢🙂 ▁", "singtheraou", " in"])
def test_random_texts_match_library(vocabulary, library, letters):
    draw = random.Random(3)
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 200))) for _ in range(2000)]
    assert token_counts.Counter(vocabulary).count(texts) == library(texts)


def test_long_words_and_texts_match_library(vocabulary, library):
    draw = random.Random(4)
    texts = [" " * 50_000, "".join(draw.choices("singtheraou", k=50_000)),
             "".join(draw.choices("singtheraou   ", k=1_200_000))]
    assert token_counts.Counter(vocabulary).count(texts) == library(texts)


def test_words_are_forgotten_and_counted_again(vocabulary, library, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_CHARS", 10)
    monkeypatch.setattr(token_counts, "STRETCH_CHARS", 7)
    texts = ["one two  three four   five", "one  two three"] * 3
    assert token_counts.Counter(vocabulary).count(texts) == library(texts)


def test_corpus_and_odd_rows(spark, sf0001, odd, library):
    for root in (sf0001, odd):
        documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
        got = token_counts.count_corpus_tokens(spark, root).collect()
        texts = [d.text or "" for d in documents]
        want = [(d.doc_id, len(t.encode()), n, n > 4096) for d, t, n in zip(documents, texts, library(texts))]
        assert sorted(map(tuple, got)) == sorted(want)


def test_empty_table(spark, vocabulary):
    none = spark.createDataFrame([], "text string, n_tokens long")
    assert none.select(token_counts.token_counter(spark, vocabulary)("text")).collect() == []
