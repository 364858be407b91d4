"""Byte-pair encoding and decoding against the tokenizers library. Texts are made up."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tierforge.llm import byte_pairs
from tierforge.llm.word_tokens import WordTokens

ODD = ["<|endoftext|>", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "It's don't 'start ΣΑΣ İstanbul 12345", "a\x0bb\x85c \x1c d e",
       "ﬁ Å ǅ \U0001F600\U0001F600!!", "\0 \x01\x1f", "가각 각", "Å ̣̇ q̣̇", "x" * 3000 + "ab" * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_pairs.tokenizer_path())


def test_equals_the_library(spark, library, texts):
    every = [*texts, *ODD]
    table = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")
    tokenizer = byte_pairs.read_tokenizer(byte_pairs.tokenizer_path())
    found = byte_pairs.decode(byte_pairs.encode(table.repartition(3), tokenizer), tokenizer).collect()
    assert len(found) == len(every)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<i4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_result_columns(spark, library, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in byte_pairs.encoded_texts(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                  hashlib.sha256(decoded.encode()).hexdigest())
    empty = docs.limit(0)
    empty.write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert byte_pairs.encoded_texts(spark, str(tmp_path / "none")).collect() == []


def test_a_very_long_word_takes_seconds(library):
    pairs = byte_pairs.load(byte_pairs.read_tokenizer(byte_pairs.tokenizer_path()))
    word = "".join(random.Random(1).choices("abcdeth", k=300_000))
    started = time.monotonic()
    ids = pairs.encode_word(word)
    assert time.monotonic() - started < 20
    assert ids == library.encode(word, add_special_tokens=False).ids


def test_words_are_kept_within_bounds():
    seen = []

    def encode(word):
        seen.append(word)
        return range(len(word))

    words = WordTokens(encode, limit=500)
    for _ in range(2):
        ids, size = words.of(np.array([0, 1, 2, 0]), pa.array([b"one", b"", b"three"], pa.binary()))
        assert ids.tolist() == [0, 1, 2, 0, 1, 2, 3, 4, 0, 1, 2] and size.tolist() == [3, 0, 5, 3]
    assert seen == ["one", "", "three"]
    words.of(np.array([0]), pa.array([b"four"], pa.binary()))
    assert len(words.known) == 4
    words.of(np.array([0]), pa.array([b"one"], pa.binary()))
    assert len(words.known) == 1
