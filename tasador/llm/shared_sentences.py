"""Links between documents that differ but share a sentence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sentence_links(docs: DataFrame, key: str, most: int, words: int = 8) -> DataFrame:
    """(``key``, link): for each document the sentence that it shares with most others.

    Sentences end at ``.``, ``!``, ``?`` or a line end; those under ``words`` words say
    little about a document.  Nor do those of more than ``most`` documents, such as
    licence lines, and their groups would be too large to stay together.  Documents
    without a shared sentence, and null or empty texts, have no row.  ``key`` must tell
    all rows apart.
    """
    sentences = F.transform(F.split("text", r"[.!?\n]+"), lambda s: F.trim(s))
    long = F.filter(sentences, lambda s: F.size(F.split(s, r"\s+")) >= words)
    found = docs.select(key, F.explode(F.array_distinct(F.transform(long, lambda s: F.xxhash64(s)))).alias("link"))
    shared = found.groupBy("link").agg(F.count("*").alias("members")).where(F.col("members").between(2, most))
    return found.join(shared, "link").groupBy(key).agg(F.max_by("link", F.struct("members", "link")).alias("link"))
