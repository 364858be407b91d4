"""Line-first cleaning: drop bad lines, then judge the document by what is left.

Boilerplate usually sits on lines of its own, so rules are evaluated per line
first. A line is removed when

* punctuation: it has more than ``max_marks`` punctuation marks per word,
* navigation: its separators (``|``, ``>``, ``»``, ``·``, ``•``) number at least
  three and more than ``max_separators`` of its words,
* boilerplate: it is at most ``boilerplate_words`` long and contains a phrase
  such as "all rights reserved".

A document is then rejected when its lines lost more than ``max_loss`` of its
word characters, or when the whole text fails the base rule: fewer than
``min_words`` words, or more than ``max_repeated`` of the words inside 8-word
windows that occur twice or more.

A NULL text counts as empty and is rejected for having no words. Repeated rows
are judged each on their own. Columns of the input stay as they are, except
that the results replace columns of the same names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tierforge.llm import batches as b

BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|cookie policy|uses cookies|accept cookies|terms of (use|service)"
    r"|licensed under the|without warrant(y|ies)|subscribe to our|sign up for|click here|skip to content"
    r"|back to top|read more|share this|powered by|copyright \(c\)|©"
)
WINDOW = 8
RESULTS = {
    "cleaned": "string", "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "n_lines": "long", "n_removed_lines": "long", "removed_share": "double",
    "base_failed": "boolean", "kept": "boolean",
}


@dataclass(frozen=True)
class LineRules:
    max_marks: float = 1.0
    max_separators: float = 0.15
    boilerplate_words: int = 30
    max_loss: float = 0.5
    min_words: int = 20
    max_repeated: float = 0.3


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _table(b"#*$%&|<>")
_MARK = _table(bytes(c for c in range(33, 127) if not chr(c).isalnum()))
_CONTINUES_CHARACTER = np.array([c & 0xC0 == 0x80 for c in range(256)])


def _count(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of set flags between each start and end."""
    at = np.flatnonzero(flags)
    return np.searchsorted(at, end) - np.searchsorted(at, start)


def repeated_window_words(ids: np.ndarray, per_text: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``window`` words found twice or more in it.

    Windows are compared by a 64-bit sum of their word numbers; windows with
    equal sums are then compared word by word, so the result is exact.
    """
    text = np.repeat(np.arange(len(per_text)), per_text)
    at = np.flatnonzero(text[:-(window - 1)] == text[window - 1:]) if len(ids) >= window else np.zeros(0, np.int64)
    if not len(at):
        return np.zeros(len(per_text), np.int64)
    key = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    key = key[at]
    for k in range(window):
        key = key * np.uint64(0x94D049BB133111EB) + mixed[at + k]
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    one, two = at[order[same]], at[order[same + 1]]
    equal = text[one] == text[two]
    for k in range(window):
        equal &= ids[one + k] == ids[two + k]
    if not equal.all():  # different windows with one sum: number the windows exactly instead
        number = np.unique(np.stack([text[at], *(ids[at + k] for k in range(window))]), axis=1, return_inverse=True)[1]
        found = at[np.bincount(number.ravel())[number.ravel()] > 1]
    else:
        found = np.unique(np.concatenate([one, two]))
    change = np.zeros(len(ids) + 1, np.int64)
    change[found] += 1
    change[found + window] -= 1
    return b.sums(np.cumsum(change[:-1]) > 0, per_text)


def _cleaned(data: np.ndarray, bounds: np.ndarray, lines: b.Spans, keep: np.ndarray) -> pa.Array:
    """The texts with only the lines to keep, joined by line feeds."""
    text = lines.text_of_each()
    first = np.zeros(len(keep), bool)  # the first line that stays of each text
    left = np.flatnonzero(keep)
    first[left[np.flatnonzero(np.diff(text[left], prepend=-1))]] = True
    opens = np.diff(text, prepend=-1) > 0  # has no line feed before it
    begin = lines.start - ~opens
    stays = np.repeat(keep, lines.end - begin)
    stays[begin[first & ~opens]] = False
    size = np.where(keep, lines.end - begin - (first & ~opens), 0)
    return b.strings(data[stays], b.sums(size, lines.per_text)).cast(pa.string())


def judge(texts: pa.Array, rules: LineRules) -> dict[str, pa.Array | np.ndarray]:
    """The result columns for a batch of texts."""
    data, bounds = b.utf8(texts)
    words, lines = b.words(data, bounds), b.lines(data, bounds)
    ids, _ = b.encoded(b.word_strings(data, words))
    values = b.line_strings(data, lines)
    line_ids, distinct = b.encoded(values)

    line_chars = lines.end - lines.start - _count(b.IS_SPACE[data] | _CONTINUES_CHARACTER[data], lines.start, lines.end)
    line_words = np.searchsorted(words.start, lines.end) - np.searchsorted(words.start, lines.start)
    marks = _count(_MARK[data], lines.start, lines.end)
    separators = np.zeros(len(line_ids), np.int64)
    for sign in ("|", ">", "»", "·", "•"):
        separators += pc.count_substring(values, sign.encode()).to_numpy(zero_copy_only=False)
    phrase = pc.match_substring_regex(distinct.cast(pa.string()), BOILERPLATE).to_numpy(zero_copy_only=False)
    bad = (marks > rules.max_marks * line_words) & (line_words > 0)
    bad |= (separators >= 3) & (separators > rules.max_separators * line_words)
    if len(phrase):
        bad |= phrase[line_ids] & (line_words <= rules.boilerplate_words)

    n_words = words.per_text
    word_chars = b.sums(line_chars, lines.per_text)
    lost = b.sums(np.where(bad, line_chars, 0), lines.per_text) / np.maximum(word_chars, 1)
    repeated = repeated_window_words(ids, words.per_text)
    filled = line_words > 0
    pairs = (lines.text_of_each() * (len(distinct) + 1) + line_ids)[filled]
    new = np.unique(pairs) // (len(distinct) + 1)
    n_texts = len(n_words)
    failed = (n_words < rules.min_words) | (repeated > rules.max_repeated * n_words)
    return {
        "cleaned": _cleaned(data, bounds, lines, ~bad),
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count(_SYMBOL[data], bounds[:-1], bounds[1:]),
        "n_dup_lines": b.sums(filled, lines.per_text) - np.bincount(new, minlength=n_texts),
        "n_repeat_words": repeated,
        "n_lines": lines.per_text,
        "n_removed_lines": b.sums(bad, lines.per_text),
        "removed_share": lost,
        "base_failed": failed,
        "kept": ~failed & (lost <= rules.max_loss),
    }


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Every row of ``docs`` with the text cleaned by line and the verdict on the document.

    Adds ``cleaned`` (the text without its failing lines), the counts behind
    the verdict, ``base_failed`` and ``kept``.
    """
    docs = docs.drop(*RESULTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in b.steps(batches, "text"):
            found = judge(batch.column("text"), rules)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(found[name]) for name in RESULTS)],
                names=[*batch.schema.names, *RESULTS])

    return docs.mapInArrow(run, b.with_columns(docs, RESULTS))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).drop("text", "cleaned")
