"""Text rules as native column expressions (no Python UDFs)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which proper case starts a new word: space, hyphen,
# period, apostrophe and opening bracket.
WORD_BREAKS = " -.'("

_MAX_LEN = 1 << 30


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Code normal form: outer spaces removed, upper-cased."""
    return F.upper(F.trim(col(c)))


def key_norm(c: str | Column) -> Column:
    """Join-key normal form: upper-cased, trailing spaces ignored.

    Source-system keys compare case-insensitively and ignore trailing blanks;
    joining on this form keeps that meaning with a plain equi-join.
    """
    return F.upper(F.rtrim(col(c)))


def trim_spaces(c: str | Column) -> Column:
    """Removes leading and trailing U+0020 spaces; tabs and NULL stay."""
    return F.trim(col(c))


def starts_with_space(c: str | Column) -> Column:
    """True when the text begins with a space; NULL for NULL text."""
    return F.substring(col(c), 1, 1) == F.lit(" ")


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def tail_from(c: str | Column, start: int) -> Column:
    """Characters ``start`` (1-based) to the end; '' when shorter."""
    return F.substring(col(c), start, _MAX_LEN)


def strip_prefix(c: str | Column, prefix: str, width: int) -> Column:
    """Drops the first ``width`` raw characters when the code form starts with ``prefix``."""
    c = col(c)
    return F.when(norm(c).startswith(prefix), tail_from(c, width + 1)).otherwise(c)


def remove_chars(c: str | Column, chars: str) -> Column:
    """Removes every occurrence of each character in ``chars``."""
    return F.translate(col(c), chars, "")


def split_product_key(c: str | Column) -> tuple[Column, Column]:
    """Raw product key -> (category id, product number).

    Characters 1 to 5 are the category, with '-' turned into '_'; the product
    number is everything from character 7.
    """
    c = col(c)
    return F.translate(F.substring(c, 1, 5), "-", "_"), tail_from(c, 7)


def proper_case(c: str | Column) -> Column:
    """Proper case: trailing spaces dropped, lower-cased, then the first
    character and each character right after a word break upper-cased.

    Implemented as split-after-break, capitalise each piece, join, so it stays
    a JVM expression. NULL stays NULL; '' stays ''.
    """
    lowered = F.lower(F.rtrim(col(c)))
    pieces = F.split(lowered, f"(?<=[{re.escape(WORD_BREAKS)}])")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), tail_from(p, 2)))
    return F.array_join(capitalised, "")


def max_text_length(cols: list[str | Column]) -> Column:
    """Longest character length among the columns; NULLs never count."""
    lengths = [F.coalesce(F.length(col(c)), F.lit(0)) for c in cols]
    return F.greatest(*lengths) if len(lengths) > 1 else lengths[0]
