"""Prose of made-up words, and tables of it."""

from __future__ import annotations

import random

import pytest

VOCABULARY = [a + b for a in ("ba", "co", "du", "fe", "gi", "ho", "ka", "le", "mi", "nu")
              for b in ("r", "s", "ton", "lim", "vek", "x", "mar", "pol", "d", "nis", "ga", "tu")]


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(VOCABULARY, k=size))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source), with a column that clashes with results."""
    def make(rows):
        return spark.createDataFrame([(i, t, s, "own") for i, t, s in rows],
                                     "doc_id long, text string, source string, kept string")
    return make
