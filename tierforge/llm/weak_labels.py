"""A quality classifier learned without labels.

Six heuristics each vote on a text: bad, good, or no opinion. None is reliable,
but they overlap, so expectation-maximisation can estimate from how they agree,
over all texts, how many bad texts each catches and how many good ones it blames.
Each looks for a defect of its own, so both shares are kept within bounds where
a vote for "bad" always speaks against a text; the classes cannot change places,
and a corpus without bad texts is left alone. The votes' posterior probabilities
then serve as labels for a linear scorer over hashed words and word shapes,
which also judges texts on which the heuristics are silent.

There are at most 3^6 different sets of votes, so counts of them are all that
the estimation needs. The scorer is fitted to about ``sample_texts`` texts,
never over twice as many, picked by a hash of id and text, so it does not matter
how many rows share an id or have none; every text is scored.

NULL and empty texts have no votes and no words: their score is the scorer's
intercept. Rows are judged each on their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.config import checkpoint_dir
from tierforge.llm import batches as b

BAD, GOOD, SILENT = 0, 1, 2
LABELLERS = ("marks", "capitals", "symbols", "separators", "repeats", "sentences")
SAMPLE_TEXTS = 5000
FEATURES = 1 << 16
THRESHOLD = 0.5


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_UPPER, _SYMBOL, _SEPARATOR, _STOP = (_class(c) for c in (bytes(range(65, 91)), b"#*$%&<>=~^", b"|", b".!?"))
_LETTER = _class(bytes(c for c in range(256) if chr(c).isalpha() and c < 128 or c >= 192))
_MARK = _class(bytes(c for c in range(33, 127) if not chr(c).isalnum()))
# Shapes of words: upper case, lower case and other letters, digits; punctuation stands for itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = ord("A"), ord("a"), ord("a"), ord("0")


def _ratio(flags: np.ndarray, bounds: np.ndarray, per: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(flags)
    return np.diff(np.searchsorted(at, bounds)) / np.maximum(per, 1)


def _vote(value: np.ndarray, good_below: float, bad_above: float) -> np.ndarray:
    return np.where(value > bad_above, BAD, np.where(value < good_below, GOOD, SILENT))


def repeats(words: b.Spans, ids: np.ndarray) -> np.ndarray:
    """Which words are the same as the word before them."""
    again, text = np.zeros(len(ids), bool), words.text_of_each()
    again[1:] = (ids[1:] == ids[:-1]) & (text[1:] == text[:-1])
    return again


def votes(data: np.ndarray, bounds: np.ndarray, words: b.Spans, ids: np.ndarray) -> np.ndarray:
    """One row of votes per text, in the order of ``LABELLERS``."""
    n = words.per_text
    letters = _ratio(_LETTER[data], bounds, np.ones(len(n)))
    stops = _ratio(_STOP[data], bounds, n)
    found = np.stack([
        _vote(_ratio(_MARK[data], bounds, n), 0.5, 1.0),
        _vote(_ratio(_UPPER[data], bounds, letters), 0.2, 0.5),
        _vote(_ratio(_SYMBOL[data], bounds, n), 0.05, 0.3),
        _vote(_ratio(_SEPARATOR[data], bounds, n), 0.02, 0.15),
        _vote(b.sums(repeats(words, ids), n) / np.maximum(n, 1), 0.1, 0.3),
        np.where((stops > 0.02) & (stops < 0.5), GOOD, np.where(n >= 50, BAD, SILENT)),
    ], axis=1)
    found[n < 5] = SILENT
    return found


@dataclass(frozen=True)
class LabelModel:
    """Share of good texts, and for each heuristic the shares of bad and of good texts that it calls bad."""

    good: float
    catches: np.ndarray
    blames: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that texts with these votes are good."""
        evidence = np.select([votes == BAD, votes == GOOD], [np.log(self.blames / self.catches),
                                                             np.log((1 - self.blames) / (1 - self.catches))], 0.0)
        return 1 / (1 + np.exp(-np.log(self.good / (1 - self.good)) - evidence.sum(axis=1)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over distinct sets of votes and how many texts have them."""
    k = votes.shape[1]
    model = LabelModel(0.8, np.full(k, 0.5), np.full(k, 0.05))
    for _ in range(rounds):
        good = model.posterior(votes)
        shares = []
        for weight in ((1 - good) * counts, good * counts):
            bad, spoken = weight @ (votes == BAD), weight @ (votes != SILENT)
            shares.append((bad + 0.1) / (spoken + 1))  # a tenth of a vote keeps estimates away from 0
        model = LabelModel(float((good @ counts + 8) / (counts.sum() + 10)),
                           np.clip(shares[0], 0.2, 0.95), np.clip(shares[1], 0.001, 0.1))
    return model


class Hashed:
    """Each text as the features of its words: the hashed word, its hashed shape, and whether it repeats the last word.

    A shape has upper-case, lower-case and digit characters told apart, each run as one.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = b.utf8(texts)
        self.words = b.words(self.data, self.bounds)
        solid = ~b.IS_SPACE[self.data]
        self.ids, distinct = b.encoded(b.word_strings(self.data, self.words))
        shape = _SHAPE[self.data]
        new = solid.copy()
        new[1:] &= shape[1:] != shape[:-1]
        new[self.words.start] = True
        at = np.flatnonzero(new)
        size = np.diff(np.searchsorted(at, self.words.start), append=0)
        size[-1:] = len(at) - np.searchsorted(at, self.words.start[-1:])
        shape_ids, shapes = b.encoded(b.strings(shape[at], size))
        self.features = tuple(
            np.array([zlib.crc32(value, seed) % FEATURES for value in values.to_pylist()], np.int64)[ids]
            for seed, values, ids in ((1, distinct, self.ids), (2, shapes, shape_ids)))
        self.features += repeats(self.words, self.ids).astype(np.int64),

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of a text's features plus the intercept, the last weight."""
        total = sum(weights[feature] for feature in self.features)
        return b.sums(total, self.words.per_text) / np.maximum(self.words.per_text, 1) + weights[-1]


def fit_scorer(texts: Hashed, good: np.ndarray, rounds: int = 200, rate: float = 20.0, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression of the probability of being good on the mean features of each text."""
    weights = np.zeros(FEATURES + 1)
    per_text = texts.words.per_text
    weights[-1] = np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    share = np.repeat(1 / np.maximum(per_text, 1), per_text) / max(len(good), 1)
    for _ in range(rounds):
        error = good - 1 / (1 + np.exp(-texts.score(weights)))
        pull = np.repeat(error, per_text) * share
        step = sum(np.bincount(feature, pull, FEATURES) for feature in texts.features)
        weights[:-1] += rate * (step - decay * weights[:-1])
        weights[-1] += error.mean() if len(good) else 0
    return weights


def classify(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` with ``quality`` (0 to 1) and ``good``, whether it reaches ``threshold``.

    Columns of these names are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("quality", "good")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in b.steps(batches, "text"):
            data, bounds = b.utf8(batch.column("text"))
            words = b.words(data, bounds)
            ids, _ = b.encoded(b.word_strings(data, words))
            sets, counts = np.unique(votes(data, bounds, words, ids), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sets.tolist(), pa.list_(pa.int32())), pa.array(counts)], ["votes", "n"])

    sets = docs.select("text").mapInArrow(vote, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    model = fit_label_model(np.array([row["votes"] for row in sets]).reshape(-1, len(LABELLERS)),
                            np.array([row["n"] for row in sets], np.int64))
    one_in = sum(row["n"] for row in sets) // sample_texts + 1
    sample = (docs.select("text").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(one_in)) == 0)
              .limit(2 * sample_texts).toArrow())  # the limit only matters if very many rows share id and text
    texts = Hashed(sample["text"].combine_chunks())
    weights = fit_scorer(texts, model.posterior(votes(texts.data, texts.bounds, texts.words, texts.ids)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in b.steps(batches, "text"):
            quality = 1 / (1 + np.exp(-Hashed(batch.column("text")).score(weights)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(quality), pa.array(quality >= threshold)],
                                             [*batch.schema.names, "quality", "good"])

    return docs.mapInArrow(judge, b.with_columns(docs, {"quality": "double", "good": "boolean"}))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The learned quality of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return classify(docs).select("doc_id", "quality", "good")
