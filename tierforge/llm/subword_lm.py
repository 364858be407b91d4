"""Scores texts by the probability of all their segmentations into subword pieces.

The language model is a unigram model over the pieces of an existing
vocabulary. A text's probability is the sum over every way to cut it into
pieces, which the forward recursion adds up in log space. The vocabulary's
scores are the starting point; expectation-maximisation over the words of all
training texts then adapts them, as scores from elsewhere do not fit the corpus.

A word of the training texts is also a piece as a whole, with its frequency less
a discount. The discounts' sum is the probability of spelling a word with the
vocabulary's pieces, so rare and new words share what frequent ones give up.
For that reason each distinct word counts once when the pieces are fitted.

Pieces never cross white space, so a text's log-probability is the sum over its
words plus that of its end, and each distinct word is computed once:

1. Texts are cut into chunks of bounded size, each with a dictionary of its
   words; a text becomes the numbers of its words.
2. Chunk dictionaries are added up by word into counts over all training texts.
3. Every distinct word gets its lattice probability. A join by word takes it back to
   the chunk dictionaries, so a frequent word is many rows there and never one long
   list, and texts add up the values of their chunk's dictionary.

So no task holds more than a chunk and its dictionary, however large the
vocabulary of the corpus grows. Only the expected counts of the pieces, one
number for each entry of the vocabulary, pass through the driver.

``vocabulary_score`` is the same sum over the words of a text with the vocabulary's
own scores as weights, without whole words as pieces and without an end.
``base_score`` is the usual word model with add-one smoothing, for comparison.
NULL and empty texts consist of their end only. Words are lower-cased (A-Z).
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.config import scratch_path
from tierforge.llm import batches as b
from tierforge.llm import pieces as p

CHUNK_BYTES = 32 << 20
ITERATIONS = 2
_LN10 = np.log(10)


class Totals(NamedTuple):
    """Counts over the training texts; every text has one end among its tokens."""

    texts: int
    tokens: int
    distinct: int  # tokens, the end among them
    discount: float

    def whole(self, count: np.ndarray) -> np.ndarray:
        """Log-probability of words that are one piece, by their count."""
        with np.errstate(divide="ignore"):
            return np.log(np.maximum(count - self.discount, 0) / max(self.tokens, 1))

    def spelled(self) -> float:
        """Log-probability that a word is spelled with smaller pieces."""
        return float(np.log((self.discount * self.distinct + 1) / (self.tokens + 1)))


def _packed(numbers: np.ndarray) -> bytes:
    """Low bytes of all numbers first, high bytes last: those are mostly zero and compress away."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _chunked(docs: DataFrame) -> DataFrame:
    """Rows of two kinds: texts as word numbers, and the words of each chunk with their training count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in b.steps(batches, "text", CHUNK_BYTES):
            data, bounds = b.utf8(batch.column("text"))
            words = b.words(data, bounds)
            ids, distinct = b.encoded(b.word_strings(b.LOWER[data], words))
            training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            counts = np.bincount(ids[np.repeat(training, words.per_text)], minlength=len(distinct))
            chunk, ends = secrets.randbits(62), np.cumsum(words.per_text)
            texts = [_packed(ids[end - n:end]) for n, end in zip(words.per_text, ends)]
            n, m = batch.num_rows, len(distinct)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, chunk)), batch.column("doc_id"), batch.column("held_out"),
                 pa.array(texts, pa.binary()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())],
                names)
            for at in range(0, m, 1 << 16):
                k = min(1 << 16, m - at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(k, chunk)), pa.nulls(k, pa.int64()), pa.nulls(k, pa.bool_()), pa.nulls(k, pa.binary()),
                     distinct.slice(at, k).cast(pa.binary()), pa.array(np.arange(at, at + k, dtype=np.int32)),
                     pa.array(counts[at:at + k])], names)

    names = ["chunk", "doc_id", "held_out", "words", "word", "place", "count"]
    return docs.mapInArrow(run, "chunk long, doc_id long, held_out boolean, words binary,"
                                " word binary, place int, count long")


def _spaced(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word after a space, as the vocabulary has them: bytes, starts and sizes."""
    spaced = pa.array([b" " + word for word in words.to_pylist()], pa.large_binary())
    bounds = np.frombuffer(spaced.buffers()[1], np.int64)[:len(spaced) + 1]
    return np.frombuffer(spaced.buffers()[2], np.uint8), bounds[:-1], np.diff(bounds)


def fit(words: DataFrame, pieces: p.Pieces, iterations: int) -> tuple[p.Pieces, float]:
    """The pieces with log-probabilities fitted to the distinct words, and that of ending a word."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pieces.log_prob))
        for batch in batches:
            data, start, size = _spaced(batch.column("word"))
            for column in p.columns(data, start, size, pieces):
                total[:-1] += p.expected_counts(column, pieces.log_prob, np.ones(batch.num_rows))
            total[-1] += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    end = float(np.log(0.5))
    for _ in range(iterations):
        counts = np.ones(len(pieces.log_prob))  # one more than seen, so that no piece is impossible
        for row in words.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            counts[row["piece"]] += row["n"]
        *log_prob, end = np.log(counts / counts.sum())
        pieces = pieces._replace(log_prob=np.array([*log_prob, -np.inf]))
    return pieces, end


def _scored(words: DataFrame, own: p.Pieces, fitted: p.Pieces, end: float, totals: Totals) -> DataFrame:
    """Every word with its log-probability in the model, and with the vocabulary's own scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, start, size = _spaced(batch.column("word"))
            log_prob, unfitted = np.empty((2, batch.num_rows))
            for column in p.columns(data, start, size, fitted):
                log_prob[column.of] = p.forward(column, fitted.log_prob)[-1]
                unfitted[column.of] = p.forward(column, own.log_prob)[-1]
            log_prob = np.logaddexp(totals.whole(batch.column("count").to_numpy()), totals.spelled() + log_prob + end)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("count"), pa.array(log_prob), pa.array(unfitted)],
                                             ["word", "count", "log_prob", "unfitted"])

    return words.mapInArrow(run, "word binary, count long, log_prob double, unfitted double")


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str, iterations: int = ITERATIONS) -> DataFrame:
    """Scores every row of ``docs`` with a model learned from the rows where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and the log10 probabilities ``base_score``, ``score``
    and ``vocabulary_score``. ``vocabulary`` is a SentencePiece file.
    """
    spark = docs.sparkSession
    work = scratch_path(spark, "subword-lm")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    _chunked(docs).write.option("compression", "zstd").parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")
    (chunks.where("word IS NOT NULL").groupBy("word")
     .agg(F.sum("count").alias("count"))
     .write.option("compression", "zstd").parquet(f"{work}/words"))
    words, texts = spark.read.parquet(f"{work}/words"), chunks.where("words IS NOT NULL")

    n_texts = texts.where("NOT held_out").count()
    tokens, distinct, once, twice = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), *(F.count_if(F.expr(f"count {x}")) for x in ("> 0", "= 1", "= 2"))).first()
    totals = Totals(n_texts, tokens + n_texts, distinct + (n_texts > 0), (once + 1) / (once + 2 * twice + 2))
    own = p.load_pieces(vocabulary)
    fitted, end = fit(words.where("count > 0").select("word"), own, iterations)
    answers = (chunks.where("word IS NOT NULL").select("word", F.col("chunk").alias("of"), "place")
               .join(_scored(words, own, fitted, end, totals), "word").drop("word"))

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        by_place = np.argsort(answers["place"].to_numpy())
        count, score, unfitted = (answers[name].to_numpy()[by_place] for name in ("count", "log_prob", "unfitted"))
        numbers = [_unpacked(packed) for packed in texts["words"].to_pylist()]
        per_text = np.array([len(x) for x in numbers], np.int64)
        ids = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        n_tokens = per_text + 1
        base = b.sums(np.log10(count + 1.0)[ids], per_text) + np.log10(totals.texts + 1)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": n_tokens,
            "n_known": b.sums((count > 0)[ids], per_text) + (totals.texts > 0),
            "train_tokens": np.full(len(per_text), totals.tokens),
            "base_score": base - n_tokens * np.log10(totals.tokens + totals.distinct + 1),
            "score": (b.sums(score[ids], per_text) + np.log((totals.texts + 1) / (totals.tokens + 1))) / _LN10,
            "vocabulary_score": b.sums(unfitted[ids], per_text) / _LN10})

    return (texts.select("chunk", "doc_id", "held_out", "words").groupBy("chunk")
            .cogroup(answers.groupBy("of"))
            .applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
                                  " base_score double, score double, vocabulary_score double"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document; a seventh of them, told by a checksum of the id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out, p.vocabulary_path())
