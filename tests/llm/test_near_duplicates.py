"""Groups of near duplicates equal those of a comparison of all pairs."""

from __future__ import annotations

import random

from made_up_texts import make_docs, prose

from tasador.llm.components import connected_components
from tasador.llm.near_duplicates import Similarity, near_duplicates


def shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return frozenset(tuple(words[k:k + size]) for k in range(len(words) - size + 1)) if words else frozenset()


def all_pairs(rows, size):
    """The smallest doc_id that links lead to, for each row."""
    sets = [shingles(text, size) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for g, (doc_id, *_) in zip(group, rows):
        least[g] = min(least.get(g, doc_id), doc_id)
    return [least[g] for g in group], [len(s) for s in sets]


def variants(seed, texts, copies):
    rng = random.Random(seed)
    for base in texts:
        words = base.split()
        for _ in range(copies):
            changed = list(words)
            for _ in range(rng.randint(0, len(words) // 12)):
                changed[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            yield " ".join(changed)


def test_groups_equal_a_comparison_of_all_pairs(make_docs):
    texts = [prose(k, 60) for k in range(12)]
    rows = [(i * 3, t, "a") for i, t in enumerate([
        *variants(1, texts, 12), *texts, None, "", " \n", "one", "ONE", "one two", "É one", "é one",
        prose(99, 20_000), prose(99, 20_000) + " more"])]
    random.Random(2).shuffle(rows)
    for how in (Similarity(shingle_words=2), Similarity(shingle_words=2, block_shingles=300), Similarity()):
        expected, sizes = all_pairs(rows, how.shingle_words)
        got = {r.doc_id: r for r in near_duplicates(make_docs(rows), how).collect()}
        assert len(got) == len(rows)
        assert [got[i].component_id for i, *_ in rows] == expected
        assert [got[i].n_shingles for i, *_ in rows] == sizes
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_rows_without_id_repeated_rows_and_no_rows(make_docs):
    rows = [(5, prose(1, 30), "a"), (5, prose(1, 30), "a"), (None, prose(1, 30), "a"), (None, prose(2, 30), None)]
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(make_docs(rows)).collect()), key=str)
    assert got == [(0, 5, False), (0, None, True), (5, 5, True), (5, 5, True)]
    assert near_duplicates(make_docs([])).collect() == []


def test_near_copies_without_id_are_linked(make_docs):
    words = prose(3, 100).split()
    left, right = " ".join(["new", *words[1:]]), " ".join([*words[:90], *"a b c d e f g h i j".split()])
    middle = " ".join(words)
    found = near_duplicates(make_docs([(2**60 + 1, left, "a"), (None, middle, "a"), (2**60 + 3, right, "a")])).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {
        (2**60 + 1, 2**60 + 1, True), (None, 2**60 + 1, False), (2**60 + 3, 2**60 + 1, False)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100, 160)] + [(7, 3), (3, 7), (4, 4)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, 3: 3, 7: 3}
