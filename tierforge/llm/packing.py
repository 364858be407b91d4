"""Batches of token sequences with little padding.

Sequences of a batch are padded to one length. The histogram of all lengths, at
most ``max_length`` numbers, is small enough for dynamic programming to find the
bucket boundaries with the least padding overall. Each bucket is then cut into
batches that fill the token budget.

Every sequence carries its token ids, so the batches are all that training reads.
A text longer than ``max_length`` becomes several sequences in a row, so no token
is lost. A text without tokens (empty or NULL) gets one row without a bucket.

A batch is made of neighbours in a random order. To number the rows of a bucket
without bringing them together, they are dealt into cells by a hash and numbered
per cell, after the rows of the cells before. The hash covers id and tokens, so
rows that share an id, NULL included, spread over all cells.

Tokens are those of a byte-level BPE tokenizer. Its tokens never reach
from a character into white space behind it, so each distinct word is encoded once
per worker process.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm import batches as b
from tierforge.llm.word_tokens import WordTokens
from tierforge.operators.ordering import materialize

MAX_LENGTH = 2048
TOKEN_BUDGET = 1 << 16
BUCKETS = 8
CELL_ROWS = 10_000  # sequences that are numbered together, at most 80 MB of tokens
# How the tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_OTHER_SPACE = "[\u0085   -     　]$"


def ranks_path() -> str:
    """The token ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(1)
def tokenizer(ranks: bytes) -> WordTokens:
    """The tokenizer of a worker process with the words it has met, kept for its next tasks."""
    import tiktoken

    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return WordTokens(tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={}).encode_ordinary)


def token_ids(texts: pa.Array, words: WordTokens) -> pa.ListArray:
    """The tokens of each text."""
    data, bounds = b.utf8(texts)
    space = b.IS_SPACE[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = space[1:] & ~space[:-1]
    starts[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    start = np.flatnonzero(starts)
    codes, distinct = b.encoded(b.strings(data, np.diff(start, append=len(data))))
    per_text = np.diff(np.searchsorted(start, bounds))
    ids, size = words.of(codes, distinct)
    ends = np.concatenate([[0], np.cumsum(b.sums(size, per_text))])
    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
    # Other white space at the end of a unit belongs to the same run as the space behind it.
    unsure = pc.match_substring_regex(distinct.cast(pa.string()), _OTHER_SPACE).to_numpy(zero_copy_only=False)
    again = np.flatnonzero(b.sums(unsure[codes], per_text)) if unsure.any() else np.zeros(0, np.int64)
    if not len(again):
        return tokens
    place = np.arange(len(texts))
    place[again] = len(texts) + np.arange(len(again))
    whole = pa.array([words.encode(texts[int(k)].as_py()) for k in again], tokens.type)
    return pa.concat_arrays([tokens, whole]).take(pa.array(place))


def token_sequences(docs: DataFrame, ranks: bytes, max_length: int = MAX_LENGTH) -> DataFrame:
    """The tokens of every row in parts of at most ``max_length``: ``doc_id``, ``part``, ``n_tokens`` and ``tokens``.
    ``ranks`` is the content of a file of token ranks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(ranks)
        for batch in b.steps(batches, "text"):
            tokens = token_ids(batch.column("text"), words)
            bounds = tokens.offsets.to_numpy()
            parts = np.maximum(-(-np.diff(bounds) // max_length), 1)
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            ends = np.append(np.repeat(bounds[:-1], parts) + part * max_length, bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(parts)), parts))), pa.array(part),
                 pa.array(np.diff(ends)).cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.values)],
                ["doc_id", "part", "n_tokens", "tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, part long, n_tokens long, tokens array<int>"))


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` padded lengths with the least padding for the histogram; ``lengths`` rise."""
    if not len(lengths):
        return []
    n = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(float)
    # padding[i, j]: lengths i to j, j included, share a bucket
    padding = lengths * (n[1:] - n[:-1, None]) - (tokens[1:] - tokens[:-1, None])
    padding[np.tril_indices(len(lengths), -1)] = np.inf
    least, before = padding[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.concatenate([[0.0], least[:-1]])[:, None] + padding
        before.append(total.argmin(axis=0))
        least = total.min(axis=0)
    ends, last = [], len(lengths) - 1
    for first in reversed(before):
        ends.append(last)
        last = first[last] - 1
        if last < 0:
            break
    else:
        ends.append(last)
    return lengths[sorted(ends)].tolist()


def deal(parts: DataFrame, budget: int = TOKEN_BUDGET, buckets: int = BUCKETS) -> DataFrame:
    """Deals sequences into batches.

    ``parts`` has ``doc_id``, ``part``, ``n_tokens`` and ``order``, a hash that gives
    their random order. Returns the first three, ``padded_length``,
    ``batch`` (numbered per padded length) and ``slot`` in the batch; other
    columns, such as the tokens, follow.
    """
    own = ["doc_id", "part", "n_tokens"]
    held = [name for name in parts.columns if name not in (*own, "order")]
    histogram = np.array(sorted(map(tuple, parts.groupBy("n_tokens").count().where("n_tokens > 0").collect())),
                         np.int64).reshape(-1, 2)
    ends = boundaries(histogram[:, 0], histogram[:, 1], buckets)
    padded = F.coalesce(*(F.when(F.col("n_tokens") <= end, F.lit(end)) for end in ends), F.lit(None).cast("int"))
    cells = int(histogram[:, 1].sum()) // CELL_ROWS + 1
    parts = parts.withColumns({"padded_length": F.when(F.col("n_tokens") > 0, padded), "cell": F.pmod("order", F.lit(cells))})
    sizes = parts.groupBy("padded_length", "cell").count()
    before = Window.partitionBy("padded_length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("padded_length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    in_cell = F.row_number().over(Window.partitionBy("padded_length", "cell").orderBy("order", "doc_id", "part"))
    place = F.col("before") + F.col("in_cell") - 1
    capacity = F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1))
    numbered = parts.where("n_tokens > 0").withColumn("in_cell", in_cell).join(sizes, ["padded_length", "cell"])
    packed = numbered.select(*own, "padded_length", F.floor(place / capacity).alias("batch"),
                             (place % capacity).cast("int").alias("slot"), *held)
    nothing = parts.where("n_tokens = 0").select(*own, "padded_length", F.lit(None).cast("long").alias("batch"),
                                                 F.lit(None).cast("int").alias("slot"), *held)
    return packed.unionByName(nothing)


def pack_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Encodes every text and deals its tokens into batches, see ``deal``. ``ranks`` is a file of token ranks."""
    parts = token_sequences(docs, read_ranks(ranks)).withColumn("order", F.xxhash64("doc_id", "part", "tokens"))
    return deal(materialize(parts))


def length_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training batches of all documents, with their tokens."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks_path())
