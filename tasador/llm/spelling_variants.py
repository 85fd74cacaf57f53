"""Groups of spelling variants: rare words that are one typing error away from a common one.

Two words are near if one letter was inserted, deleted or replaced.  Seen as multisets
of letters, such words differ in at most two places: a replacement takes one letter and
adds another.  The alphabet is therefore dealt into parts.  Whatever two letters differ,
all other parts hold the same letters in both words, so every word gets one signature for
each choice of parts to leave out: two parts for words of equal length, one for words
whose lengths differ by one.  Near words always share a signature; words that do are
joined on it and then compared letter by letter.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.config import checkpointed

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of these letters are words, after A to Z have been lower-cased.
LETTERS = "[a-zÀ-ÿ]+"


@dataclass(frozen=True)
class Variants:
    """Which words count, and when a near word is the right form of another.

    The form must occur at least ``dominance`` times as often.  More ``parts`` make
    signatures rarer and more numerous; they never change the result.
    """

    least_letters: int = 6
    least_count: int = 5
    dominance: int = 5
    parts: int = 8


def word_counts(docs: DataFrame, how: Variants) -> DataFrame:
    """(word, n) of the words in ``text`` that are long and frequent enough."""
    plain = F.translate("text", UPPER, UPPER.lower())
    return (docs.select(F.explode(F.regexp_extract_all(plain, F.lit(LETTERS), F.lit(0))).alias("word"))
            .where(F.length("word") >= how.least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= how.least_count))


def alphabet_parts(counts: DataFrame, parts: int) -> list[str]:
    """The letters of all words dealt into parts of about equal use (at most 90 letters)."""
    letters = (counts.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''")
               .groupBy("letter").count().orderBy(F.desc("count"), "letter").collect())
    dealt = [""] * parts
    for place, row in enumerate(letters):
        turn, seat = divmod(place, parts)
        dealt[seat if turn % 2 == 0 else parts - 1 - seat] += row["letter"]
    return dealt


def signatures(parts: list[str], length_of_shorter: Column) -> tuple[list[Column], list[Column]]:
    """Hashes of the letters that remain without two parts, and without one part.

    ``letters`` holds a word's letters in order; the choice of parts and the length
    belong to the signature.
    """
    def signature(*left_out: int) -> Column:
        rest = F.translate("letters", "".join(parts[k] for k in left_out), "")
        return F.xxhash64(rest, F.lit(str(left_out)), F.length("letters") if len(left_out) == 2 else length_of_shorter)

    return ([signature(*pair) for pair in combinations(range(len(parts)), 2)],
            [signature(part) for part in range(len(parts))])


def near_words(counts: DataFrame, how: Variants) -> DataFrame:
    """Every pair (a, b) of near words in ``counts``, once."""
    parts = alphabet_parts(counts, how.parts)
    words = counts.select("word", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters"))
    equal, as_shorter = signatures(parts, F.length("letters"))
    _, as_longer = signatures(parts, F.length("letters") - 1)
    left = words.select(F.col("word").alias("a"), F.explode(F.array(*equal, *as_shorter)).alias("signature"))
    right = words.select(F.col("word").alias("b"), F.explode(F.array(*equal, *as_longer)).alias("signature"))
    # Words of equal length meet in both directions; one of them is enough.
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return (left.join(right, "signature").where(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "b").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from ``word`` to ``form`` end.

    Every round doubles the steps taken.  A form is several times as frequent as its
    word, so that paths are short and never lead back.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = checkpointed(roots.join(onward, "root", "left").select("word", "root", "further"))
        roots = stepped.select("word", F.coalesce("further", "root").alias("root"))
        if stepped.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, how: Variants = Variants()) -> DataFrame:
    """Per word of the column ``text``: word, form, root, n, n_near and form_n.

    ``n`` counts occurrences over all rows, repeated rows included, and ``n_near`` near
    words.  ``form`` is the most frequent near word (of equals, the first in code point
    order) if it is frequent enough, or else null, as is its count ``form_n``; ``root``
    is the last of the forms that lead on from a word, or the word itself.  Null and
    empty texts have no words; other columns are ignored; an empty table gives no rows.
    """
    counts = checkpointed(word_counts(docs, how))
    pairs = checkpointed(near_words(counts, how))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = F.min(F.struct((-F.col("n")).alias("fewer"), F.col("b").alias("word")))
    near = (both.join(counts.withColumnRenamed("word", "b"), "b")
            .groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best")))
    frequent = -F.col("best.fewer") >= F.col("n") * how.dominance
    judged = checkpointed(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.fewer")).alias("form_n")))
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
