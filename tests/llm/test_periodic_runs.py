"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np

from tasador.llm.periodic_runs import periodic_runs, runs
from tasador.llm.suffix_tree import SuffixTree


def plain_runs(sequence: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least two periods."""
    found, n = [], len(sequence)
    for period in range(1, n // 2 + 1):
        place = 0
        while place + period < n:
            end = place
            while end + period < n and sequence[end] == sequence[end + period]:
                end += 1
            stretch = sequence[place:end + period]
            shorter = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if len(stretch) >= 2 * period and end > place and not shorter:
                found.append((place, len(stretch), period))
            place = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_the_plain_search():
    rng = random.Random(11)
    for _ in range(800):
        sequence = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.3:
            sequence = (sequence[:7] * 9)[:rng.randint(1, 50)] + sequence[:5]
        assert [tuple(run) for run in runs(np.array(sequence)).tolist()] == plain_runs(sequence)


def test_suffixes_are_sorted_and_compared():
    rng = np.random.default_rng(3)
    for _ in range(100):
        text = rng.integers(0, 3, rng.integers(2, 40))
        tree, listed = SuffixTree(text, 3), text.tolist()
        assert np.argsort(tree.rank[:-1]).tolist() == sorted(range(len(text)), key=lambda k: listed[k:])
        a, b = rng.permutation(len(text))[:2]
        shared = 0
        while max(a, b) + shared < len(text) and text[a + shared] == text[b + shared]:
            shared += 1
        assert tree.common(np.array([a]), np.array([b])).tolist() == [shared]


def test_texts_lose_their_repetitions(spark):
    rng, texts = random.Random(2), [None, "", " \n\t ", "la la la la la la", "la la la la la la la"]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 6)):
            words += [rng.choice("abcdefé") for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 4, 5, 7])
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += [texts[-1], " ".join(str(k) for k in range(30_000)), " ".join(str(k % 7000) for k in range(30_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "doc_id AS runs")
    got = {row.doc_id: row for row in periodic_runs(docs).collect()}
    for doc_id, text in enumerate(texts[:-2]):
        words = (text or "").replace(" ", "~").split()
        expected = [run for run in plain_runs(words) if run[1] >= max(6, 4 * run[2])]
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(run) for run in got[doc_id].runs] == expected
        assert got[doc_id].collapsed.replace(" ", "~") == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[doc_id].n_words == len(words)
    assert got[len(texts) - 2].runs == []
    assert [tuple(run) for run in got[len(texts) - 1].runs] == [(0, 30_000, 7000)]


def test_no_texts_have_no_runs(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
