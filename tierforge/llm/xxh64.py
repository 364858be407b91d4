"""XXH64 of many byte slices at once.

Follows the public specification of the hash. Slices of equal length take the
same steps, so each length is hashed as one numpy column; a call per slice
would cost about a microsecond.
"""

from __future__ import annotations

import numpy as np

P1, P2, P3, P4, P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(lane: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return _turn(lane + chunk * P2, 31) * P1


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """The hash of ``data[start[k]:end[k]]`` for each k."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    four = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    hashes = np.empty(len(start), np.uint64)
    size = end - start
    order = np.argsort(size, kind="stable")
    cuts = np.flatnonzero(np.diff(size[order])) + 1
    with np.errstate(over="ignore"):
        for group in np.split(order, cuts) if len(order) else []:
            hashes[group] = _one_length(padded, eight, four, start[group], int(size[group[0]]), np.uint64(seed))
    return hashes


def _one_length(data, eight, four, at: np.ndarray, length: int, seed: np.uint64) -> np.ndarray:
    done = 0
    if length >= 32:
        lanes = [np.full(len(at), x, np.uint64) for x in (seed + P1 + P2, seed + P2, seed, seed - P1)]
        for done in range(0, length - 31, 32):
            lanes = [_round(lane, eight[at + (done + 8 * k)]) for k, lane in enumerate(lanes)]
        done += 32
        h = sum(_turn(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
        for lane in lanes:
            h = (h ^ _round(np.uint64(0), lane)) * P1 + P4
    else:
        h = np.full(len(at), seed + P5, np.uint64)
    h += np.uint64(length)
    for done in range(done, length - 7, 8):
        h = _turn(h ^ _round(np.uint64(0), eight[at + done]), 27) * P1 + P4
    done = length - length % 8
    if length - done >= 4:
        h = _turn(h ^ four[at + done].astype(np.uint64) * P1, 23) * P2 + P3
        done += 4
    for done in range(done, length):
        h = _turn(h ^ data[at + done].astype(np.uint64) * P5, 11) * P1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))
