"""Small tables for the corpus operators. All texts in these tests are made up."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and a to in is that river stone green walks Ärger über señor 7 x@y.z 10.0.0.1 été".split()


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Texts with nulls, repeats, odd white space, very long words and lines."""
    rng = random.Random(5)
    made: list[str | None] = [None, "", " ", "\n\n", "one", "a  b", "é" * 5000, "same text here again", "same text here again"]
    made += ["".join(rng.choice(WORDS) + rng.choice([" ", " ", "  ", "\n", "\t", ". "]) for _ in range(rng.randint(1, 120)))
             for _ in range(60)]
    repeated = " ".join(rng.choice(WORDS) for _ in range(12))
    return [*made, (repeated + "\n") * 4, repeated + " " + repeated, made[20] + " end"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids from 0 and columns whose names results have too."""
    rows = [(i, text, "en", "s", 0, "mine", 1.0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long,"
                                       " spans string, score double").repartition(3)


@pytest.fixture(scope="session")
def none(docs):
    return docs.where("doc_id < 0")
