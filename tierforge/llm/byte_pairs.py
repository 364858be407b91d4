"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file.

A word starts as a doubly linked list of its symbols. A priority queue holds the
neighbours that can merge, by merge rank and then position; merging two of
them changes the pairs around, so entries that no longer match the list are
skipped when they come up. A word of any length takes time in proportion to
its length times its logarithm.

The vocabulary's own normalisation and splitting never reach across white space,
so each distinct word is encoded once per worker. Special tokens that
stand in a text count as such. Decoding joins the vocabulary's strings with a
space between tokens, as the tokenizer file, which names no decoder, says.

Tokens are kept as packed 32-bit little-endian numbers, the form that training
files hold. NULL counts as an empty text, which has no tokens and decodes
to an empty text. Rows keep their other columns; columns called like the new ones
are replaced.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm import batches as b
from tierforge.llm.word_tokens import WordTokens


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merges neighbouring symbols, the lowest rank first, then from the left.

    ``merges`` gives for a pair of symbols its rank and the symbol it becomes.
    """
    symbols, n = [*symbols], len(symbols)
    left, right = [*range(-1, n - 1)], [*range(1, n + 1)]
    queue = [(merges[pair][0], at, merges[pair][1], pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapq.heapify(queue)
    while queue:
        _, at, merged, pair = heapq.heappop(queue)
        then = right[at]
        if then == n or symbols[at] != pair[0] or symbols[then] != pair[1]:
            continue
        symbols[at], symbols[then] = merged, -1
        right[at] = after = right[then]
        before = left[at]
        if after < n:
            left[after] = at
            pair = merged, symbols[after]
            if pair in merges:
                rank, merged_again = merges[pair]
                heapq.heappush(queue, (rank, at, merged_again, pair))
        if before >= 0:
            pair = symbols[before], merged
            if pair in merges:
                rank, merged_again = merges[pair]
                heapq.heappush(queue, (rank, before, merged_again, pair))
    return [symbol for symbol in symbols if symbol >= 0]


class BytePairs:
    """A tokenizer file: its words' tokens and its tokens' strings."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        parts = json.loads(tokenizer)
        model, rules = parts["model"], Tokenizer.from_str(tokenizer)
        self.ids, self.word_end = model["vocab"], model["end_of_word_suffix"] or ""
        self.merges = {(self.ids[one], self.ids[two]): (rank, self.ids[one + two])
                       for rank, (one, two) in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.normalized, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.words = WordTokens(self.encode_word)
        strings = {token: text for text, token in (self.ids | self.special).items()}
        self.strings = pa.array([strings.get(k, "").encode() for k in range(max(strings) + 1)], pa.binary())

    def encode_word(self, word: str) -> list[int]:
        found = []
        for part in self.special_pattern.split(word) if self.special_pattern else [word]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                for letters, _ in self.split(self.normalized(part)):
                    symbols = [*letters[:-1], letters[-1] + self.word_end]
                    found += merge([self.ids[s] for s in symbols if s in self.ids], self.merges)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a row, and where those of each text begin (with the end as last entry)."""
        data, bounds = b.utf8(texts)
        found = b.words(data, bounds)
        ids, size = self.words.of(*b.encoded(b.word_strings(data, found)))
        return ids, np.concatenate([[0], np.cumsum(b.sums(size, found.per_text))]).astype(np.int64)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each row of tokens."""
        _, offsets, data = self.strings.take(pa.array(ids)).buffers()
        ends = np.frombuffer(offsets, np.int32)[:len(ids) + 1].astype(np.int64)
        # Each token but the first of its text gets a space before it.
        spaced = np.ones(len(ids), bool)
        spaced[bounds[:-1][bounds[1:] > bounds[:-1]]] = False
        text = np.insert(np.frombuffer(data, np.uint8)[:ends[-1]], ends[:-1][spaced], 32)
        at = ends + np.concatenate([[0], np.cumsum(spaced)])
        return b.strings(text, np.diff(at[bounds]))


@lru_cache(1)
def load(tokenizer: str) -> BytePairs:
    """The tokenizer of a worker process, kept for its next tasks."""
    return BytePairs(tokenizer)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _mapped(df: DataFrame, tokenizer: str, column: str, columns: dict[str, str], rows) -> DataFrame:
    """``df`` with the columns that ``rows(tokenizer, values of column)`` returns."""
    df = df.drop(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(tokenizer)
        for batch in b.steps(batches, column):
            yield pa.RecordBatch.from_arrays([*batch.columns, *rows(pairs, batch.column(column))], [*batch.schema.names, *columns])

    return df.mapInArrow(run, b.with_columns(df, columns))


def _packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return b.strings(ids.astype("<i4").view(np.uint8), 4 * np.diff(bounds))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``tokens``, the packed tokens of ``text``; ``tokenizer`` is the content of a tokenizer file."""
    return _mapped(docs, tokenizer, "text", {"tokens": "binary"}, lambda pairs, texts: [_packed(*pairs.encode(texts))])


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded``, the text of the packed ``tokens``."""
    def rows(pairs: BytePairs, tokens: pa.Array) -> list[pa.Array]:
        data, bounds = b.utf8(tokens)
        return [pairs.decode(data.view("<i4"), bounds // 4).cast(pa.string())]

    return _mapped(encoded, tokenizer, "tokens", {"decoded": "string"}, rows)


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every document and decodes it again; returns checksums of both."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    tokenizer = read_tokenizer(tokenizer_path())
    both = decode(encode(docs, tokenizer).select("doc_id", "tokens"), tokenizer)
    return both.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
