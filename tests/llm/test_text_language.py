"""Languages of held-out texts, and of odd ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tasador.llm.text_language import Sample, predicted_languages

SYLLABLES = {"a": ["ba", "lo", "mi", "tu"], "b": ["ño", "ück", "är", "sch"], "c": ["bal", "omi", "tub", "ilo"]}
SMALL = Sample(per_language=300)


def prose(lang: str, words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rows = [(k, prose("abc"[k % 3], 5 + k % 90, k), "abc"[k % 3]) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))
    # A wrong label on a held-out text must not be learned.
    misled = docs.withColumn("lang", F.when(F.col("doc_id") % 4 == 2, "x").otherwise(F.col("lang")))
    found = predicted_languages(misled, F.col("doc_id") % 4 == 2, SMALL).collect()
    assert len(found) == 240 and {row.lang_pred for row in found} == {"a", "b", "c"}
    held_out = [row for row in found if row.held_out]
    assert len(held_out) == 60
    assert sum(row.lang_pred == "abc"[row.doc_id % 3] for row in held_out) >= 57
    assert all(0 <= row.score <= 1 for row in found)


def test_odd_texts(spark):
    rows = [(1, prose("a", 500, 1), "a"), (2, prose("b", 500, 2), "b"), (3, None, "a"), (4, "", "b"), (5, "12 + 3!", "a"),
            (6, prose("b", 100_000, 3), None), (None, prose("a", 50, 4), None), (None, prose("a", 50, 4), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predicted_languages(docs, F.lit(False), SMALL).collect()
    assert sorted((row.doc_id or 0, row.lang_pred) for row in found) == [
        (0, "a"), (0, "a"), (1, "a"), (2, "b"), (3, "und"), (4, "und"), (5, "und"), (6, "b")]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert predicted_languages(docs, F.lit(True)).first().lang_pred == "und"
    assert predicted_languages(docs.where("false"), F.lit(True)).count() == 0
