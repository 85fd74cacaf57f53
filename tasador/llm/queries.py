"""The corpus operations applied to the tables of one folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.balanced_shards import balanced_shards
from tasador.llm.benchmark_leaks import benchmark_leaks
from tasador.llm.compression_bands import with_quality
from tasador.llm.near_duplicates import Similarity, near_duplicates
from tasador.llm.periodic_runs import periodic_runs
from tasador.llm.source_mixing import mixed
from tasador.llm.text_density import extracted
from tasador.llm.text_language import predicted_languages
from tasador.llm.text_scoring import scored
from tasador.llm.url_language_model import judged
from tasador.llm.url_rules import fitting_rule, host_and_path

#: Sites whose pages are always taken, and those that never are.
ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def shard_items(docs: DataFrame) -> DataFrame:
    """Size and checksum of each document, and a link between equal texts."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.md5(text).alias("link"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of all documents, with equal numbers of rows and equal texts together."""
    placed = balanced_shards(shard_items(table(spark, sf_dir, "documents")), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics and the compression verdict of all documents."""
    measured = with_quality(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return measured.select("doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio", "bad_chunks")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, sf_dir, "documents"), Similarity(shingle_words=2))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of all pages."""
    return extracted(table(spark, sf_dir, "pages").select("page_id", "url", "html"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-likelihoods of all documents; one in seven is held out of the training."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return scored(table(spark, sf_dir, "documents"), fold == 2)


def leaked_benchmarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with the items."""
    return benchmark_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's URL: by rule, or else by models learned from the ruled ones."""
    host, path = host_and_path()
    pages = (table(spark, sf_dir, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
             .withColumn("rule", fitting_rule(ALLOWED + BLOCKED)))
    ruled = F.col("rule").isin(ALLOWED)
    verdict = F.when(F.coalesce(ruled, F.col("accepted")), "allow").otherwise("block")
    return judged(pages, ruled).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "url_score")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reading order of all documents in which sources keep to their weights."""
    return mixed(table(spark, sf_dir, "documents").select("doc_id", "source"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number and longest of the periodic runs of each document, with digests of all runs and of the rest."""
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    found = periodic_runs(docs).withColumn("longest", F.expr(longest))
    return found.selectExpr(
        "doc_id", "bigint(size(runs)) AS n_runs", "-longest.start AS start", "longest.length", "-longest.period AS period",
        "1000 * longest.length div -longest.period AS exponent_milli",
        f"sha2({lines}, 256) AS runs_sha256", "sha2(collapsed, 256) AS collapsed_sha256")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents; one in four is held out of the training."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4
    return predicted_languages(table(spark, sf_dir, "documents"), fold == 2)
