"""SentencePiece encoding with the n best segmentations, and decoding.

A text's segmentation is the path through its piece lattice with the highest sum
of scores. Forward Viterbi finds it, and with it the best score of every
prefix. Those scores tell exactly how well a path that is known from some
position to the end can still become, so an A-star search from the end finds the
next best paths one after the other, without exploring any that is not among them.

Texts are first cut wherever no piece of the vocabulary reaches across, which
is mostly between words. Segmentations of the parts are independent, so each
distinct part is solved once per batch. The n best segmentations of a text can
differ from the best only in the n - 1 parts whose second-best path loses least;
the search runs on those alone.

Like the vocabulary's own encoder, a text gets a space before it, and bytes
that no piece covers are pieces themselves. So decoding gives back every text
exactly. Empty and NULL texts have no pieces; NULL decodes to an empty text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm import batches as b
from tierforge.llm import pieces as p

N_BEST = 3
DECODED_AT_ONCE = 500  # texts whose pieces are held as numpy arrays
ENCODED = {
    "score": "double", "pieces": "array<int>",
    "alternatives": "array<struct<score: double, changes: array<struct<start: int, end: int, pieces: array<int>>>>>",
}


def joins(pieces: p.Pieces) -> np.ndarray:
    """For each pair of bytes (first * 256 + second), whether a piece has them next to each other."""
    inside = np.zeros(1 << 16, bool)
    for piece in pieces.text:
        letters = np.frombuffer(piece, np.uint8).astype(np.int64)
        inside[letters[:-1] * 256 + letters[1:]] = True
    return inside


def best_paths(column: p.Column, log_prob: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Score of the best path of each string, what the second best loses, and the best's pieces: how many, and which."""
    widest, length, n = column.widest, column.length, len(column.of)
    every = np.arange(n)
    reach = np.full((widest + length + 1, n), -np.inf)
    reach[widest] = 0
    step, loss = np.zeros((length + 1, n), np.int32), np.full((length + 1, n), np.inf)
    for t in range(1, length + 1):
        total = reach[t:t + widest] + log_prob[column.piece[t]]
        step[t] = total.argmax(axis=0)
        reach[widest + t] = total[step[t], every]
        total[step[t], every] = -np.inf
        loss[t] = reach[widest + t] - total.max(axis=0)
    # The second-best path leaves the best one at one of its positions, seen from the end.
    at, least, found = np.full(n, length), np.full(n, np.inf), np.full((length, n), -1, np.int32)
    for k in range(length - 1, -1, -1):
        on = at > 0
        least = np.where(on, np.minimum(least, loss[at, every]), least)
        found[k] = np.where(on, column.piece[at, step[at, every], every], -1)
        at = np.where(on, at - (widest - step[at, every]), 0)
    taken = found.T >= 0
    return reach[-1], least, taken.sum(axis=1), found.T[taken]


def next_best(text: bytes, pieces: p.Pieces, numbers: dict[bytes, int], n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of a string, best first, by backward A-star search.

    The ``n`` best use at most ``n`` different ends from any position on, the best ones, so the
    search leaves each position ``n`` times at most.
    """
    widest = max(pieces.by_length)
    into = [[(start, numbers[text[start:t]]) for start in range(max(t - widest, 0), t) if text[start:t] in numbers]
            for t in range(len(text) + 1)]
    log_prob = pieces.log_prob.item
    prefix = [0.0] + [-np.inf] * len(text)
    for t in range(1, len(text) + 1):
        prefix[t] = max(prefix[start] + log_prob(piece) for start, piece in into[t])
    # Entries: minus the score of the best whole path with this end, its start, a serial number that
    # settles ties, score of the end, and its pieces.
    queue, found, left = [(-prefix[-1], len(text), 0, 0.0, ())], [], [0] * (len(text) + 1)
    serial = count(1)
    while queue and len(found) < n:
        total, at, _, score, end = heapq.heappop(queue)
        left[at] += 1
        if left[at] > n:
            continue
        if at == 0:
            path = []
            while end:
                piece, end = end
                path.append(piece)
            found.append((-total, path))
            continue
        for start, piece in into[at]:
            longer = score + log_prob(piece)
            heapq.heappush(queue, (-(prefix[start] + longer), start, next(serial), longer, (piece, end)))
    return found


def combined(choices: list[list[float]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best ways to take one entry from each list; lists hold scores, best first."""
    first = (0,) * len(choices)
    queue, seen, found = [(-sum(scores[0] for scores in choices), first)], {first}, []
    while queue and len(found) < n:
        total, taken = heapq.heappop(queue)
        found.append((-total, taken))
        for k, scores in enumerate(choices):
            following = (*taken[:k], taken[k] + 1, *taken[k + 1:])
            if following[k] < len(scores) and following not in seen:
                seen.add(following)
                heapq.heappush(queue, (total + scores[taken[k]] - scores[following[k]], following))
    return found


def encode_batch(texts: pa.Array, pieces: p.Pieces, across: np.ndarray, numbers: dict[bytes, int], n_best: int,
                 solved: dict[bytes, list[tuple[float, list[int]]]]) -> list[pa.Array]:
    """The columns ``ENCODED`` for texts that have their leading space. ``solved`` keeps searches for later batches."""
    data, bounds = b.utf8(texts)
    cut = np.ones(len(data), bool)
    cut[1:] = ~across[data[:-1].astype(np.int64) * 256 + data[1:]]
    cut[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    start = np.flatnonzero(cut)
    ids, distinct = b.encoded(b.strings(data, np.diff(start, append=len(data))))
    per_text = np.diff(np.searchsorted(start, bounds))

    _, offsets, letters = distinct.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(distinct) + 1]
    letters = np.frombuffer(letters, np.uint8) if len(distinct) else np.zeros(0, np.uint8)
    score, loss = np.zeros(len(distinct)), np.zeros(len(distinct))
    size, first, flat, held = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64), [], 0
    for column in p.columns(letters, offsets[:-1], np.diff(offsets), pieces):
        score[column.of], loss[column.of], size[column.of], found = best_paths(column, pieces.log_prob)
        first[column.of] = held + np.cumsum(size[column.of]) - size[column.of]
        flat.append(found)
        held += len(found)
    flat = np.concatenate([np.zeros(0, np.int32), *flat])
    n_pieces = size[ids]
    place = np.cumsum(n_pieces) - n_pieces  # of each part's pieces among all
    take = np.repeat(first[ids] - place, n_pieces) + np.arange(n_pieces.sum())
    totals, text_pieces = b.sums(score[ids], per_text), b.sums(n_pieces, per_text)

    alternatives, part = [], 0
    for k, n_parts in enumerate(per_text.tolist()):
        of = ids[part:part + n_parts]
        least = loss[of]
        near = np.argpartition(least, n_best - 2)[:n_best - 1] if n_parts >= n_best else np.arange(n_parts)
        near = np.sort(near[np.isfinite(least[near])]) if n_best > 1 else near[:0]
        choices = []
        for i in of[near].tolist():
            unit = distinct[i].as_py()
            if unit not in solved:
                solved[unit] = next_best(unit, pieces, numbers, n_best)
            choices.append(solved[unit])
        rest = totals[k] - sum(choice[0][0] for choice in choices)
        begin = place[part] if n_parts else 0
        alternatives.append([
            {"score": rest + value, "changes": [
                {"start": int(place[part + at] - begin), "end": int(place[part + at] - begin + n_pieces[part + at]),
                 "pieces": pieces.ids[choice[j][1]].tolist()}
                for at, choice, j in zip(near.tolist(), choices, taken) if j]}
            for value, taken in combined([[value for value, _ in choice] for choice in choices], n_best)[1:]])
        part += n_parts
    change = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pieces", pa.list_(pa.int32()))])
    ends = np.concatenate([[0], np.cumsum(text_pieces)]).astype(np.int32)
    return [pa.array(totals), pa.ListArray.from_arrays(pa.array(ends), pa.array(pieces.ids[flat[take]].astype(np.int32))),
            pa.array(alternatives, pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])))]


def encode(docs: DataFrame, vocabulary: str, n_best: int = N_BEST) -> DataFrame:
    """Every row of ``docs`` with its best segmentation and the next best.

    Adds ``score`` (natural logarithm), ``pieces`` (numbers of the vocabulary)
    and ``alternatives``: the following ``n_best - 1`` segmentations, best first,
    each with its score and the ranges of ``pieces`` that it replaces. Columns of
    these names are replaced. ``vocabulary`` is a SentencePiece file.
    """
    docs = docs.drop(*ENCODED)
    pieces = p.load_pieces(vocabulary)
    across, names = joins(pieces), docs.columns
    numbers = {piece: number for number, piece in enumerate(pieces.text)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solved: dict[bytes, list[tuple[float, list[int]]]] = {}
        for batch in b.steps(batches, "text"):
            if len(solved) > 100_000:
                solved.clear()
            found = encode_batch(batch.column("__spaced"), pieces, across, numbers, n_best, solved)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *found],
                                             [*names, *ENCODED])

    spaced = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text"))
    return docs.withColumn("__spaced", spaced).mapInArrow(run, b.with_columns(docs, ENCODED))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text that ``pieces`` spells."""
    pieces = p.load_pieces(vocabulary)
    number = np.zeros(pieces.ids.max() + 1, np.int64)
    number[pieces.ids] = np.arange(len(pieces.ids))
    spelled, lengths = pa.array(pieces.text, pa.large_binary()), np.array([len(piece) for piece in pieces.text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, DECODED_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, DECODED_AT_ONCE)):
            size = pc.fill_null(pc.list_value_length(batch.column("pieces")), 0).to_numpy()
            used = number[batch.column("pieces").flatten().to_numpy()]
            bounds = np.append(0, np.cumsum(lengths[used]))[np.append(0, np.cumsum(size))]
            letters = np.frombuffer(spelled.take(pa.array(used)).buffers()[2] or b"", np.uint8)[:bounds[-1]]
            spaces = bounds[:-1][size > 0]  # the one before each text
            texts = b.strings(np.delete(letters, spaces), np.diff(bounds) - (size > 0)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, b.with_columns(encoded, {"decoded": "string"}))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three best segmentations of every document, and whether the best decodes to its text (NULL as an empty one)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode(encode(docs, p.vocabulary_path()), p.vocabulary_path())
    return decoded.withColumn("restored", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("text", "decoded")
