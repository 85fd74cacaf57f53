"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from tasador.llm.spelling_variants import Variants, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(texts: list, how: Variants) -> set:
    found = Counter()
    for text in texts:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        found.update(re.findall("[a-zÀ-ÿ]+", lowered))
    counts = {w: n for w, n in found.items() if len(w) >= how.least_letters and n >= how.least_count}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= how.dominance * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def result(df) -> set:
    return {tuple(row) for row in df.collect()}


def test_variants_equal_the_comparison_of_all_words(spark):
    rng, words = random.Random(5), []
    for stem in ("ñandero", "Banana", "letters", "aaaaaa", "étourdi"):
        for _ in range(12):
            word = list(stem)
            for _ in range(rng.randint(0, 2)):
                place = rng.randrange(len(word))
                word[place:place + rng.randint(0, 1)] = rng.choice(["", "a", "é", "n"])
            words += ["".join(word)] * rng.choice([1, 2, 5, 10, 50, 51])
    rng.shuffle(words)
    texts = [" ".join(words[k::7]) for k in range(7)]
    texts += [None, "", "1 2 3", "banana-banana_BANANA×banana", texts[0], " ".join(["letters"] * 4000)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    how = Variants(least_letters=5, least_count=2, dominance=3)
    expected = plain_variants(texts, how)
    assert len({row[1] for row in expected}) > 3
    assert result(spelling_variants(docs, how)) == expected
    assert result(spelling_variants(docs, Variants(5, 2, 3, parts=3))) == expected


def test_forms_lead_to_the_last_one(spark):
    text = " ".join(["abcdef"] * 2 + ["abcdeg"] * 20 + ["abcdhg"] * 200 + ["abcihg"] * 2000)
    docs = spark.createDataFrame([(text,)], "text string")
    roots = {row.word: (row.form, row.root) for row in spelling_variants(docs, Variants(least_count=1)).collect()}
    assert roots["abcdef"] == ("abcdeg", "abcihg")
    assert roots["abcihg"] == (None, "abcihg")


def test_no_texts_have_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
