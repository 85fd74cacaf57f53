"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, folder of the tables) and returns the documents that
go on; the last returns them with their shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.config import checkpointed, new_run_folder
from tasador.llm.balanced_shards import balanced_shards
from tasador.llm.benchmark_leaks import benchmark_leaks
from tasador.llm.compression_bands import with_quality
from tasador.llm.near_duplicates import near_duplicates
from tasador.llm.row_numbers import PARTS, numbered
from tasador.llm.shared_sentences import sentence_links
from tasador.llm.source_mixing import mixed

#: The column that carries the mixing order to the shards.
POSITION = "mix_position"
SHARDS = 8


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose word statistics and compression are those of prose."""
    unused = f"{max(docs.columns, key=len)}_quality"
    return with_quality(docs, unused).where(F.col(unused)["kept"]).drop(unused)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A document without an id stays only if no similar one has an id.  Different texts
    may share an id; rows with equal id and text are one document.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))
    report = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"))
    groups = report.select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = keyed.select("key", "doc.doc_id").join(groups, "key").groupBy("component_id").agg(first.alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("text_hash").distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_hash"], "left_anti")


def in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with their position in the order in which sources keep to their weights.

    They are not sorted by it, since the shards deal them out anew.
    """
    return mixed(docs, name=POSITION)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and slot: equal numbers in each, those that share sentences together.

    The slots of a shard follow the mixing order, so that each shard read by slot keeps to
    the sources' weights.  Only ids, positions and sentence hashes take part in the search for shards.
    """
    if POSITION not in docs.columns:
        docs = checkpointed(in_mixed_order(spark, docs, sf_dir))
    links = sentence_links(docs, POSITION, docs.count() // SHARDS)
    items = docs.select("doc_id", POSITION).join(links, POSITION, "left")
    placed = checkpointed(balanced_shards(items, SHARDS).select(POSITION, "shard"))
    end = (placed.agg(F.max(POSITION)).first()[0] or 0) + 1
    slots = numbered(placed, "shard", [POSITION], f"{POSITION} * {PARTS} div {end}", "slot")
    return docs.drop("shard", "slot").join(slots, POSITION).drop(POSITION)


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources", in_mixed_order),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written before the next begins."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
