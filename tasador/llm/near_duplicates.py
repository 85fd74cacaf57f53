"""Near-duplicate documents by MinHash, banding and verified links.

1. Texts with the same set of word shingles form a class, so that copies,
   however many, are compared only once.
2. Each class gets many minima of universal hash functions over its shingles.
   Bands of these minima put similar classes in the same bucket.  With 40 bands
   of 5 minima, two classes of similarity 0.8 miss each other in one case in
   eight million.
3. In each bucket the classes are compared with one hub, the class with most
   copies.  A pair is linked if its signatures agree well enough and the full
   shingle sets then confirm the similarity.
4. Linked classes form components.  Where a bucket still holds several of them,
   classes of different components are compared each with each.  Buckets full of
   variants of one text thus hardly produce pairs, and no candidate is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.config import checkpointed
from tasador.llm.components import connected_components
from tasador.llm.words import MULTIPLIER, SHIFT, WordHashes, shingles, words

SIGNED = "row_key long, named boolean, n_shingles long, set_key binary, bands array<long>, signature binary"
SHINGLE_BLOCK = 512


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how candidates are searched.

    ``percent`` is the least size of the common shingles in per cent of all
    shingles of both texts.  ``slack`` is how far the similarity estimated from
    signatures may lie below it before the pair is dropped without looking at
    the full sets; 0.14 is five standard deviations at 200 minima.
    ``block_shingles`` bounds the memory of one task that compares full sets.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    slack: float = 0.14
    block_shingles: int = 2_000_000
    seed: int = 1


def shingle_set(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of an ASCII lower-cased text, sorted."""
    return np.unique(shingles(hashes.of(words(text and text.lower())), size))


def minima(found: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set, in blocks of the set."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(found), SHINGLE_BLOCK):
        values = found[k:k + SHINGLE_BLOCK, None] * factors
        values += offsets
        np.minimum(least, values.min(axis=0), out=least)
    return least >> SHIFT


def texts_of(docs: DataFrame) -> DataFrame:
    """(row_key, named, text): rows are found again by their doc_id, or without one by their text's hash.

    No key is null, since pandas would round whole numbers beside nulls.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("binary")
    return docs.select(F.coalesce(doc_id, F.xxhash64(text)).alias("row_key"), doc_id.isNotNull().alias("named"), text.alias("text"))


def signed(docs: DataFrame, how: Similarity) -> DataFrame:
    """The size, key, band hashes and signature of each document's shingle set."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(how.seed)
        count = how.bands * how.rows
        factors = random.integers(0, 2**64, count, np.uint64) | np.uint64(1)
        offsets = random.integers(0, 2**64, count, np.uint64)
        starts = random.integers(0, 2**64, how.bands, np.uint64)
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for row_key, named, text in zip(batch["row_key"], batch["named"], batch["text"]):
                found = shingle_set(text, how.shingle_words, hashes)
                if not len(found):
                    rows.append((row_key, named, 0, None, None, None))
                    continue
                least = minima(found, factors, offsets)
                buckets = starts.copy()
                for part in least.reshape(how.bands, how.rows).T:
                    buckets = (buckets ^ part) * MULTIPLIER
                    buckets ^= buckets >> SHIFT
                rows.append((row_key, named, len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             buckets.view(np.int64), least.astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["row_key", "named", "n_shingles", "set_key", "bands", "signature"])

    return texts_of(docs).mapInPandas(sign, SIGNED)


def full_sets(docs: DataFrame, classes: DataFrame, how: Similarity) -> DataFrame:
    """(class_no, shingles): the whole shingle sets of ``classes``, from their texts."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text, how.shingle_words, hashes) for text in batch["text"]]
            yield pd.DataFrame({"set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "shingles": [s.view(np.int64) for s in sets]})

    texts = texts_of(docs).join(classes.select("row_key").distinct(), "row_key", "left_semi")
    sets = texts.mapInPandas(collect, "set_key binary, shingles array<long>")
    return (sets.join(classes.select("class_no", "set_key"), "set_key")
            .groupBy("class_no").agg(F.first("shingles").alias("shingles")))


@F.pandas_udf(T.DoubleType())
def estimated_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal minima; one byte of each is kept, so 1 in 256 agrees by chance."""
    if not len(a):
        return pd.Series([], dtype="float64")
    left = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
    right = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)
    return pd.Series(((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


def likely(pairs: DataFrame, classes: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (a, b) whose signatures agree well enough."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("class_no").alias(side),
                                          F.col("signature").alias(f"signature_{side}")), side)
    estimate = estimated_similarity("signature_a", "signature_b")
    return pairs.where(estimate >= how.percent / 100 - how.slack).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("class_no").alias(side),
                                       F.col("shingles").alias(f"shingles_{side}")), side)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    united = F.size("shingles_a") + F.size("shingles_b") - common
    return pairs.where(common * 100 >= united * how.percent).select("a", "b")


def still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members, with their components so far, of buckets that hold uncompared pairs.

    A bucket of two classes has no pair but the one with its hub.
    """
    labels = connected_components(links).withColumnRenamed("node", "class_no")
    labelled = (members.join(labels, "class_no", "left")
                .withColumn("component", F.coalesce("component", "class_no")))
    apart = (labelled.groupBy("bucket")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                  F.count("*").alias("size"), F.sum("n_shingles").alias("volume"))
             .where("low <> high AND size > 2").select("bucket", "volume"))
    return labelled.join(apart, "bucket")


def links_within(group: pd.DataFrame, how: Similarity) -> list[tuple[int, int]]:
    """Pairs from different components that may be similar, among the classes of one group.

    Shingles come in a short form, in which two may look alike: similar pairs are always
    found, and hardly any others.

    One side of each such pair lies outside the largest component, so only those
    classes are compared with the others.  A pair that shares several bands is
    left to the first of them.
    """
    number, component, part = (group[c].to_numpy() for c in ("class_no", "component", "part"))
    signatures = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), -1)
    bands, sets = np.stack(group["bands"]), group["shingles"].to_numpy()
    labels, sizes = np.unique(component, return_counts=True)
    across = group["first"].iat[0] != group["second"].iat[0]
    waiting, links = np.ones(len(group), bool), []
    for x in np.flatnonzero(component != labels[sizes.argmax()]):
        waiting[x] = False
        near = np.flatnonzero(waiting & (component != component[x]) & (part != part[x] if across else True))
        agreement = (signatures[near] == signatures[x]).mean(axis=1)
        near = near[agreement >= how.percent / 100 - how.slack]
        near = near[(bands[near] == bands[x]).argmax(axis=1) == group["band"].iat[0]]
        if not len(near):
            continue
        own, others = np.sort(sets[x]), np.concatenate(sets[near])
        lengths = np.array([len(sets[y]) for y in near])
        hits = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        common = np.add.reduceat(hits, np.cumsum(lengths) - lengths, dtype=np.int64)
        alike = common * 100 >= (len(own) + lengths - common) * how.percent
        links += [(number[x], number[y]) for y in near[alike]]
    return links


def short(hashes: str) -> Column:
    """31 bits of each of these hashes."""
    return F.transform(hashes, lambda x: F.pmod(x, F.lit(1 << 31)).cast("int")).alias(hashes)


def remaining_links(apart: DataFrame, classes: DataFrame, sets: DataFrame, how: Similarity) -> DataFrame:
    """Compare what hubs left apart, each with each, in groups of bounded size.

    A bucket with more shingles than ``block_shingles`` is dealt into parts, and
    every two parts meet in one group.  A class is sent to many groups, so it carries
    short hashes; only the few pairs found are compared in full.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links_within(group, how), columns=["a", "b"], dtype="int64")

    parts = F.ceil(F.col("volume") / how.block_shingles)
    grouped = (apart.withColumn("part", F.pmod(F.xxhash64("class_no"), parts))
               .withColumn("met", F.explode(F.sequence(F.lit(0), parts - 1)))
               .withColumn("first", F.least("part", "met")).withColumn("second", F.greatest("part", "met"))
               .join(classes.select("class_no", short("bands"), "signature"), "class_no")
               .join(sets.select("class_no", short("shingles")), "class_no")
               .drop("n_shingles", "volume", "met"))
    found = grouped.groupBy("bucket", "first", "second").applyInPandas(compare, "a long, b long")
    return confirmed(found.distinct(), sets, how)


def class_links(docs: DataFrame, classes: DataFrame, how: Similarity) -> DataFrame:
    """Verified links (a, b) that connect all similar classes found in common buckets."""
    members = classes.select("class_no", F.posexplode("bands").alias("band", "bucket"))
    # Most buckets hold one class; nothing but their keys is moved.
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = checkpointed(members.join(shared, "bucket", "left_semi"))
    # Any class can be the hub; one with many copies has most others around it.
    weight = F.col("copies") + F.xxhash64("class_no") / F.lit(2.0**64)
    hubs = (members.join(classes.select("class_no", "copies"), "class_no")
            .groupBy("bucket").agg(F.max_by("class_no", weight).alias("hub")))
    sets = checkpointed(full_sets(docs, classes.join(members, "class_no", "left_semi"), how))
    with_hub = members.join(hubs, "bucket").where("class_no <> hub").select(F.col("class_no").alias("a"), F.col("hub").alias("b"))
    links = checkpointed(confirmed(likely(with_hub.distinct(), classes, how), sets, how))
    apart = still_apart(members.join(classes.select("class_no", "n_shingles"), "class_no"), links)
    return links.unionByName(remaining_links(apart, classes, sets, how))


def near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    ``docs`` needs the columns doc_id (whole numbers) and text; others are
    ignored.  ``component_id`` is the smallest doc_id among the documents that
    links lead to, and ``kept`` marks that document.  A text that is null or has
    no word has no shingles and no links.  A row without a doc_id is compared
    like any other and not kept if a similar document has one.  Repeated rows
    are copies of each other and each get a result row.
    """
    features = checkpointed(signed(docs, how)).withColumn("doc_id", F.expr("if(named, row_key, NULL)"))
    classes = checkpointed(
        features.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.count("*").alias("copies"),
             F.first("n_shingles").cast("long").alias("n_shingles"),
             F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .withColumn("class_no", F.monotonically_increasing_id()))
    components = connected_components(class_links(docs, classes, how))
    of_class = (classes.select("class_no", "set_key", "doc_id")
                .join(components.withColumnRenamed("node", "class_no"), "class_no", "left")
                .withColumn("component", F.coalesce("component", "class_no")))
    first = of_class.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = (features.select("doc_id", "n_shingles", "set_key")
             .join(of_class.join(first, "component").select("set_key", "component_id"), "set_key", "left"))
    return found.select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
