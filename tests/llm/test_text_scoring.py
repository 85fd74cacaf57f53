"""The recurrent model: slopes, held-out texts and counts against direct sums."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from made_up_texts import make_docs, prose
from pyspark.sql import functions as F

from tasador.llm.recurrent_model import Layout, Learner, first_weights, log_chances
from tasador.llm.text_scoring import Training, scored

LAYOUT = Layout(words=6, starts=(0, 1, 3), groups=2, inputs=4, hidden=5, window=4)


def test_slopes_equal_differences():
    weights = {k: v.astype(np.float64) for k, v in first_weights(LAYOUT, np.arange(8, 0, -1)).items()}
    # The second text begins within the first one's window, from an empty state.
    units, lengths = np.array([7, 0, 2, 0, 1, 5, 6, 0]), np.array([2, 2, 4])
    caught = {}
    learner = Learner(weights, LAYOUT, 0.0)
    learner.step = lambda slopes, tokens: caught.update(slopes)
    learner.learn(units)
    for name, place in (("embed", (5, 1)), ("in", (1, 2, 2)), ("gates", (1, 1, 3)), ("state", (3, 2)), ("bias", (2, 0, 1)),
                        ("class", (2, 3)), ("word", (4, 4)), ("word_bias", (5,))):
        sums = []
        for change in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][place] += change
            sums.append(-log_chances(moved, LAYOUT, units, lengths).sum())
        assert abs((sums[0] - sums[1]) / 2e-2 - caught[name][place]) < 2e-3, name


def test_chances_add_up_and_the_state_crosses_windows():
    weights = first_weights(LAYOUT, np.ones(8))
    start = np.array([3, 1, 4, 1, 5])
    whole = np.concatenate([np.append(start, unit) for unit in range(8)])
    logs = log_chances(weights, LAYOUT, whole, np.full(8, 6)), log_chances(weights, LAYOUT, start, np.array([5]))
    total = np.exp(logs[0] - logs[1]).sum()
    assert abs(total - 1) < 1e-4


def test_scores_and_counts(make_docs):
    texts = ["a b " * 40, "c d " * 40] * 60
    rows = [(k, t, "a") for k, t in enumerate(texts)] + [(500, None, "a"), (501, "", "a"), (None, "A New wörd b", "a"),
                                                         (503, prose(1, 5000), "a")]
    out = {None, 503, *range(0, 120, 7)}
    held = F.col("doc_id").isNull() | F.col("doc_id").isin([k for k in out if k is not None])
    how = Training(units=3, classes=2, groups=3, listed=4, turns=2, rate=0.05)
    got = scored(make_docs(rows), held, how).collect()
    split = {k: (t or "").encode().lower().split() + [b"\n"] for k, t, _ in rows}
    seen = Counter(w for k, words in split.items() if k not in out for w in words)
    n, v = sum(seen.values()), len(seen)
    assert len(got) == len(rows)
    for r in got:
        words = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), n)
        assert abs(r.base_score - sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words)) < 1e-6 * len(words)
    fresh = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 120]
    assert sum(r.score for r in fresh) > 0.8 * sum(r.base_score for r in fresh)
    assert scored(make_docs(rows[:2]), F.lit(True), how).count() == 2
    assert scored(make_docs([]), F.lit(True), how).count() == 0
