"""Benchmark passages in training texts, found by spaced-seed hashing.

A seed mask such as 1101 looks at some words of a run and ignores the others, so
a replaced word in an ignored place does not hide a match.  The hashes of all runs
of the benchmark items are joined with those of all runs of the documents.  Around
each hit, words are then compared place by place, and a share may differ.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.config import checkpointed


@dataclass(frozen=True)
class SeedSearch:
    """Masks, and how much of an item must be found around a hit.

    ``window`` words of the item (or all, if it has fewer) are compared, and
    ``percent`` of them must be equal.  ``block_bytes`` bounds the benchmark texts
    whose seeds are sent to all tasks at once; a larger benchmark takes more passes.
    Items too short for the masks must be found word by word; under ``least_words``
    they are everyday phrases that prove no leak.
    """

    masks: tuple[str, ...] = ("11011011011", "1110010111", "10110100111001")
    window: int = 20
    percent: int = 80
    block_bytes: int = 4_000_000
    least_words: int = 5


def hashed_words(text: str = "text") -> Column:
    """The hashes of a text's lower-case runs of letters and digits.

    Punctuation at either end of the text adds an empty word there.
    """
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def seeded(texts: DataFrame, how: SeedSearch, place: str) -> DataFrame:
    """``texts`` without their words, but with a row per mask and run: its place and seed.

    The last runs reach beyond the text for longer masks, whose missing words then
    do not count.
    """
    shortest = min(map(len, how.masks))
    runs = texts.withColumn(place, F.explode(F.expr(
        f"if(size(words) < {shortest}, array(), sequence(0, size(words) - {shortest}))")))
    seeds = [F.xxhash64(F.lit(number), *[F.get("words", F.col(place) + k) for k, one in enumerate(mask) if one == "1"])
             for number, mask in enumerate(how.masks)]
    return runs.select(*[c for c in runs.columns if c != "words"], F.explode(F.array(*seeds)).alias("seed"))


def leaks_of(documents: DataFrame, items: DataFrame, how: SeedSearch) -> DataFrame:
    """(text_hash, item_id, word_at, similarity) of the windows found in ``documents``."""
    texts = documents.select("text_hash", hashed_words().alias("words"))
    size = F.least("item_size", F.lit(how.window))
    seeds = (seeded(items.withColumn("item_size", F.size("words")).drop("item_id"), how, "item_at")
             # A window lies around the hit, but within the item.
             .withColumn("start", F.greatest(F.lit(0), F.least(F.col("item_at") - how.window // 4,
                                                               F.col("item_size") - size)))
             .select("seed", "item_no", "start", (F.col("start") - F.col("item_at")).alias("shift")).distinct())
    windows = (seeded(texts, how, "at").join(F.broadcast(seeds), "seed")
               .select("text_hash", "item_no", "start", (F.col("at") + F.col("shift")).alias("word_at")).distinct())
    windows = checkpointed(windows)
    searched = (documents.join(windows, "text_hash", "left_semi").groupBy("text_hash")
                .agg(F.first("text").alias("text")).select("text_hash", hashed_words().alias("words")))
    beside = (windows.join(F.broadcast(items.withColumnRenamed("words", "item")), "item_no")
              .select("text_hash", "item_id", "word_at", F.slice("item", F.col("start") + 1, how.window).alias("part"))
              .join(searched, "text_hash"))
    equal = F.size(F.filter(F.transform("part", lambda w, k: (F.col("word_at") + k >= 0)
                                        & (F.get("words", F.col("word_at") + k) == w)), lambda same: same))
    return (beside.withColumn("similarity", equal / F.size("part"))
            .where(F.col("similarity") * 100 >= how.percent)
            .select("text_hash", "item_id", "word_at", "similarity"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, how: SeedSearch = SeedSearch()) -> DataFrame:
    """One row per document and benchmark item found in it; clean documents have none.

    Columns: doc_id, text_hash (xxhash64 of the text), item_id, word_at (where the
    best match begins, counted in words) and similarity (share of equal words).
    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  Null and empty
    texts contain nothing.  Items with fewer words than the shortest mask count where
    all their words follow each other unchanged, those under ``least_words`` words never.
    Each repeated row has its own result rows.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // how.block_bytes) or 1
    items = checkpointed(benchmark.where("text IS NOT NULL").select("item_id", F.array_remove(hashed_words(), F.xxhash64(F.lit(""))).alias("words"))
                         .distinct().withColumn("item_no", F.xxhash64("item_id", "words")))
    documents = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    words, shortest = F.size("words"), min(map(len, how.masks))
    sizes = items.where((words >= how.least_words) & (words < shortest)).select(words.alias("size")).distinct().collect()
    searches = [(items.where(words >= shortest), how),
                *((items.where(words == r["size"]), replace(how, masks=("1" * r["size"],), percent=100)) for r in sizes)]
    found = reduce(DataFrame.unionByName, [
        leaks_of(documents, some.where(F.pmod("item_no", F.lit(blocks)) == block), search)
        for some, search in searches for block in range(blocks)])
    best = found.groupBy("text_hash", "item_id").agg(
        F.max_by("word_at", F.struct("similarity", -F.col("word_at"))).cast("long").alias("word_at"),
        F.max("similarity").alias("similarity"))
    return documents.drop("text").join(best, "text_hash").select("doc_id", *best.columns)
