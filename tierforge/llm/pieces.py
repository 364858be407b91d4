"""The piece lattice: every way to cut a string into pieces of a SentencePiece vocabulary.

Strings are bytes, with a space where the vocabulary has its mark for one. Each
byte is a piece too, so every string has a segmentation. Strings of equal length
are treated as one numpy column, position after position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SPACE_MARK = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LEADING_BITS = 18
_CELLS = 1 << 17  # positions of a column that are held at once


class Pieces(NamedTuple):
    """Pieces by number, with their log-probabilities (natural logarithm)."""

    text: list[bytes]
    log_prob: np.ndarray
    ids: np.ndarray  # the vocabulary's own numbers
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # for each length: sorted hashes of its pieces,
    # their numbers, and which leading bits of a hash occur at all


def vocabulary_path() -> str:
    """The SentencePiece file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(path: str) -> Pieces:
    """Reads a SentencePiece vocabulary with its scores.

    A unigram vocabulary holds log-probabilities. A BPE vocabulary holds merge
    ranks instead (0, -1, -2, ...); by Zipf's law the piece of rank r then has
    a probability in proportion to 1 / (r + 2). Pieces without a score of their
    own (single bytes, runs of spaces) count as the rarest.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    found: dict[bytes, tuple[float, int]] = {}
    for i in range(model.vocab_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            continue
        if model.is_byte(i):
            found.setdefault(bytes([int(model.id_to_piece(i)[1:-1], 16)]), (-np.inf, i))
        else:
            score = model.get_score(i)
            found[model.id_to_piece(i).replace(SPACE_MARK, " ").encode()] = (score if score > -1e6 else -np.inf, i)
    text = list(found)
    score, ids = (np.array(column) for column in zip(*found.values()))
    known = np.isfinite(score)
    if (score[known] == np.round(score[known])).all():
        score = -np.log(2 - score)
    score[~known] = score[known].min() - 1
    return with_scores(text, score - np.log(np.exp(score).sum()), ids)


def with_scores(text: list[bytes], log_prob: np.ndarray, ids: np.ndarray) -> Pieces:
    by_length = {}
    size = np.array([len(piece) for piece in text])
    for length in np.unique(size).tolist():
        numbers = np.flatnonzero(size == length)
        letters = np.frombuffer(b"".join(text[k] for k in numbers), np.uint8).reshape(-1, length)
        hashes = np.zeros(len(numbers), np.uint64)
        for column in letters.T:
            hashes = hashes * _BASE + column + np.uint64(1)
        order = np.argsort(hashes)
        leading = np.zeros(1 << _LEADING_BITS, bool)
        leading[hashes >> np.uint64(64 - _LEADING_BITS)] = True
        by_length[length] = hashes[order], numbers[order], leading
    return Pieces(text, np.append(log_prob, -np.inf), ids, by_length)  # the last is for number -1: no piece


class Column(NamedTuple):
    """Strings of one length: ``piece[t, k, n]`` is the piece of string n that ends at t and is ``widest - k`` long."""

    of: np.ndarray
    piece: np.ndarray
    widest: int
    length: int


def columns(data: np.ndarray, start: np.ndarray, size: np.ndarray, pieces: Pieces) -> Iterator[Column]:
    """The lattices of the strings ``data[start:start + size]``, grouped by length."""
    order = np.argsort(size, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(order) else []:
        length = int(size[group[0]])
        at_once = max(_CELLS // max(length, 1), 1)
        for k in range(0, len(group), at_once):
            of = group[k:k + at_once]
            letters = data[start[of] + np.arange(length)[:, None]].astype(np.uint64) + np.uint64(1)
            widest = min(max(pieces.by_length), length)
            piece = np.full((length + 1, widest, len(of)), -1, np.int32)
            hashes = np.zeros((length + 1, len(of)), np.uint64)
            for m in range(1, widest + 1):  # hashes of the m bytes from each position on
                hashes = hashes[:length - m + 1] * _BASE + letters[m - 1:]
                if m in pieces.by_length:
                    known, numbers, leading = pieces.by_length[m]
                    at, n = np.nonzero(leading[hashes >> np.uint64(64 - _LEADING_BITS)])
                    found = np.minimum(np.searchsorted(known, hashes[at, n]), len(known) - 1)
                    piece[at + m, widest - m, n] = np.where(known[found] == hashes[at, n], numbers[found], -1)
            yield Column(of, piece, widest, length)


def _log_sum(x: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exponentials over the first axis."""
    most = x.max(axis=0)
    safe = np.where(np.isneginf(most), 0, most)
    with np.errstate(divide="ignore"):
        return safe + np.log(np.exp(x - safe).sum(axis=0))


def forward(column: Column, log_prob: np.ndarray) -> np.ndarray:
    """``reach[widest + t, n]``: log-probability of all segmentations of the first t bytes of string n."""
    reach = np.full((column.widest + column.length + 1, len(column.of)), -np.inf)
    reach[column.widest] = 0
    for t in range(1, column.length + 1):
        reach[column.widest + t] = _log_sum(reach[t:t + column.widest] + log_prob[column.piece[t]])
    return reach


def expected_counts(column: Column, log_prob: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the strings, each seen ``times`` times."""
    widest, length = column.widest, column.length
    reach, rest = forward(column, log_prob), np.full((length + 1, len(column.of)), -np.inf)
    rest[length] = -reach[widest + length]
    weight = log_prob[column.piece]
    for t in range(length - 1, -1, -1):
        ends = np.arange(t + 1, min(t + widest, length) + 1)
        rest[t] = _log_sum(weight[ends, widest - (ends - t)] + rest[ends])
    before = np.lib.stride_tricks.sliding_window_view(reach, widest, axis=0)[:length + 1].transpose(0, 2, 1)
    share = np.exp(before + weight + rest[:, None]) * times[column.of]
    return np.bincount(column.piece.ravel() + 1, share.ravel(), len(log_prob))[1:]
