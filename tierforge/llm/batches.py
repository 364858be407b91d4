"""Texts of an Arrow batch as flat numpy arrays.

The text operators split every text into words or lines. A Python loop over
words costs about a microsecond each; here a whole batch is split at once by
comparing bytes. A text is its UTF-8 bytes, and white space is the six ASCII
characters space, tab, line feed, vertical tab, form feed and carriage return,
so a word is what ``[^\\x20\\x09-\\x0D]+`` matches. A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Text bytes that one step holds as numpy arrays; a longer single text is one step.
STEP_BYTES = 4 << 20


class Spans(NamedTuple):
    """Pieces of a byte buffer, text after text."""

    start: np.ndarray
    end: np.ndarray
    per_text: np.ndarray

    def text_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values), and the position where each begins (with the end as last entry)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def steps(batches: Iterator[pa.RecordBatch], column: str,
          limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` text bytes, or one row."""
    for batch in batches:
        _, bounds = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            upto = int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1
            upto = min(max(upto, row + 1), batch.num_rows)
            yield batch.slice(row, upto - row)
            row = upto


def words(data: np.ndarray, bounds: np.ndarray) -> Spans:
    """The words of each text."""
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    start = np.flatnonzero(first)
    return Spans(start, np.flatnonzero(last) + 1, np.diff(np.searchsorted(start, bounds)))


def lines(data: np.ndarray, bounds: np.ndarray) -> Spans:
    """The lines of each text, split at line feeds; an empty text has one empty line."""
    feeds = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], feeds + 1]))
    end = np.sort(np.concatenate([feeds, bounds[1:]]))
    return Spans(start, end, np.diff(np.searchsorted(feeds, bounds)) + 1)


def strings(data: np.ndarray, size: np.ndarray) -> pa.Array:
    """``data`` cut into consecutive binary values of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(size)])
    wide = offsets[-1] >= 1 << 31
    return pa.Array.from_buffers(
        pa.large_binary() if wide else pa.binary(), len(size),
        [None, pa.py_buffer(offsets.astype(np.int64 if wide else np.int32)), pa.py_buffer(data)])


def word_strings(data: np.ndarray, found: Spans) -> pa.Array:
    return strings(data[~IS_SPACE[data]], found.end - found.start)


def line_strings(data: np.ndarray, found: Spans) -> pa.Array:
    return strings(data[data != 10], found.end - found.start)


def encoded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, equal for equal values, and the distinct values by number."""
    coded = values.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def sums(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text, which owns the next ``per_text`` of them."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    ends = np.cumsum(per_text)
    return total[ends] - total[ends - per_text]


def with_columns(df: DataFrame, columns: dict[str, str]) -> StructType:
    """The schema of ``df`` followed by new columns, given by name and type."""
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    return StructType([*df.schema, *added])
