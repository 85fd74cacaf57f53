"""The language of each text, by a network over bytes trained on labelled texts.

The network learns from a sample of windows of bounded size.  Every text is then cut into windows
of fixed length, all of which are judged; their log chances, weighted by the bytes in
them, add up to the text's verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.byte_network import PADDING, Shape, answers, log_chances, trained
from tasador.llm.text_batches import slices

UNDETERMINED = "und"
#: Windows that go through the network at once.
WINDOWS_AT_ONCE = 512


@dataclass(frozen=True)
class Sample:
    """About ``per_language`` windows are learned for each language, from as many texts as there are."""

    per_language: int = 2000
    seed: int = 7


def sampled(labelled: DataFrame, how: Sample, window: int) -> list:
    """(lang, part) of texts chosen by hash, each part from a place chosen by hash.

    Where a language has fewer texts than windows are wanted, each text gives several.
    """
    # One row for each label that the network can give; texts themselves aren't moved.
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return []
    texts = F.create_map(*[F.lit(value) for row in sizes for value in (row["lang"], row["count"])])[F.col("lang")]
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(how.seed)), F.lit(1 << 30)) / F.lit(1 << 30)
    each = F.ceil(F.lit(how.per_language) / texts).cast("int")
    room = F.greatest(F.octet_length("text") - F.lit(window), F.lit(0)) + 1
    place = F.pmod(F.xxhash64("doc_id", "text", "turn"), room).cast("int")
    return (labelled.where(chance * texts < how.per_language)
            .withColumn("turn", F.explode(F.sequence(F.lit(1), each)))
            .select("lang", F.col("text").cast("binary").substr(place + 1, F.lit(window)).alias("part"))
            .orderBy("lang", "part").collect())


def as_windows(parts: list[bytes], window: int) -> np.ndarray:
    """One row of bytes for each part, filled up at the end."""
    joined = b"".join(part.ljust(window, bytes([PADDING])) for part in parts)
    return np.frombuffer(joined, np.uint8).reshape(-1, window)


def with_short_ones(windows: np.ndarray, seed: int) -> np.ndarray:
    """A quarter of the windows cut short, as those of short texts are."""
    random = np.random.default_rng(seed)
    lengths = np.where(random.random(len(windows)) < 0.25, random.integers(4, windows.shape[1], len(windows)), windows.shape[1])
    return np.where(np.arange(windows.shape[1]) < lengths[:, None], windows, PADDING).astype(np.uint8)


def predicted_languages(docs: DataFrame, held_out: Column, how: Sample = Sample(), shape: Shape = Shape()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, held_out, lang_pred and score.

    Only rows with a ``lang`` where ``held_out`` is not true are learned from, and
    predictions see nothing but the text.  ``score`` is the mean chance that the text's
    windows give to the predicted language.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if there is nothing to learn from.  Repeated
    rows are judged alike; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    sample = sampled(docs.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL"), how, shape.window)
    languages = sorted({row["lang"] for row in sample})
    number = {lang: k for k, lang in enumerate(languages)}
    weights = trained(with_short_ones(as_windows([bytes(r["part"]) for r in sample], shape.window), how.seed),
                      np.array([number[r["lang"]] for r in sample], np.int64), len(languages), shape) if sample else None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            label, score = judged(texts, weights, shape) if weights else (np.zeros(len(texts), int), np.zeros(len(texts)))
            lettered = np.array(batch.column("lettered").to_pylist(), bool) & bool(languages)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "lang_pred": pa.array([languages[k] if known else UNDETERMINED for k, known in zip(label, lettered)], pa.string()),
                "score": np.where(lettered, score, 0.0)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return (docs.select("doc_id", "held_out", lettered, F.col("text").cast("binary").alias("text"))
            .mapInArrow(judge, f"doc_id {kind}, held_out boolean, lang_pred string, score double"))


def judged(texts: list[bytes], weights: dict[str, np.ndarray], shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest label of each text, and the mean chance its windows give it."""
    window = shape.window
    sizes = np.array([len(text) for text in texts])
    counts = np.maximum(1, -(-sizes // window))
    padded = b"".join(text.ljust(n * window, bytes([PADDING])) for text, n in zip(texts, counts.tolist()))
    windows = np.frombuffer(padded, np.uint8).reshape(-1, window)
    logs = np.concatenate([log_chances(weights, answers(weights, shape, windows[k:k + WINDOWS_AT_ONCE])[0])
                           for k in range(0, len(windows), WINDOWS_AT_ONCE)])
    begins, filled = np.cumsum(counts) - counts, np.full(len(windows), window)
    filled[begins + counts - 1] = np.maximum(1, sizes - (counts - 1) * window)
    label = np.add.reduceat(logs * filled[:, None], begins).argmax(axis=1)
    chance = np.exp(logs[np.arange(len(windows)), np.repeat(label, counts)]) * filled
    return label, np.minimum(1.0, np.add.reduceat(chance, begins) / np.add.reduceat(filled, begins))
