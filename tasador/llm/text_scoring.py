"""Log-likelihoods of whole texts by a recurrent model trained on the corpus itself.

All words of the training texts are counted.  The most frequent ones become the
model's units, and a longer list of them is sent to all tasks; both lists have a fixed
size.  Counts of all rarer words are looked up by a join.  The model then sees each
training text once: in every turn, each task trains on its part of the texts from the
same weights, and the results are averaged for the next turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.config import checkpointed
from tasador.llm.recurrent_model import Layout, Learner, Weights, equal_classes, first_weights, log_chances
from tasador.llm.text_batches import slices

#: The end of a text counts as a word; no real word is a line end.
END = b"\n"
#: Texts run side by side through the model; with fewer at once, one long text holds up all others.
SLICE_BYTES = 12_000_000


@dataclass(frozen=True)
class Training:
    """Sizes of the model and of its training; ``listed`` words have their counts in every task."""

    units: int = 2048
    classes: int = 24
    groups: int = 32
    listed: int = 131_072
    turns: int = 4
    rate: float = 0.015
    parts: int = 32


def split(texts: pa.Array) -> pa.Array:
    """The lower-case words of each of these binary texts, as lists; null without any."""
    # ASCII functions leave all other bytes as they are, valid UTF-8 or not.
    plain = pc.ascii_lower(pc.ascii_trim_whitespace(texts.cast(pa.large_binary()).view(pa.large_string())))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(pc.binary_length(plain), 0), None, plain))


@dataclass
class Tokens:
    """The words of some texts one after another, each text closed by ``END``.

    ``distinct`` has every different token once, ``END`` first; ``codes`` point into it.
    """

    distinct: list[bytes]
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        lists = split(texts)
        found = lists.flatten().dictionary_encode()
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        codes = np.zeros(lengths.sum(), np.int64)
        is_word = np.ones(len(codes), bool)
        is_word[np.cumsum(lengths) - 1] = False
        codes[is_word] = found.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        return cls([END, *found.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False)], codes, lengths)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of ``values``, which has one entry per token."""
        return np.bincount(np.repeat(np.arange(len(self.lengths)), self.lengths), values, len(self.lengths))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of all words and ends; each task adds up its own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            found = Tokens.of(batch.column("text"))
            yield pa.record_batch({"word": pa.array(found.distinct, pa.binary()),
                                   "n": np.bincount(found.codes, minlength=len(found.distinct))})

    return (texts.select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"))


class Ranks(dict):
    """Place of each listed word; for any other, -1 minus the group of its ending."""

    def __init__(self, listed: list[bytes], group_of: np.ndarray):
        super().__init__((word, rank) for rank, word in enumerate(listed))
        self.group_of = group_of.tolist()

    def __missing__(self, word: bytes) -> int:
        return -1 - self.group_of[word[-1]]

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


@dataclass
class Vocabulary:
    """What tasks know of the counts: ``listed`` words, and totals of the ending groups."""

    listed: list[bytes]
    counts: np.ndarray
    units: int
    group_of: np.ndarray
    group_size: np.ndarray
    group_words: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, how: Training) -> Vocabulary:
        # The end comes first, so that it always is a unit of the model.
        last = F.col("word") == F.lit(END)
        top = [*counts.where(last).collect(),
               *counts.where(~last).orderBy(F.desc("n"), "word").limit(how.listed - 1).collect()]
        listed, n = [bytes(r["word"]) for r in top], np.array([r["n"] for r in top], np.int64)
        units = min(how.units, len(listed))
        size, different = np.zeros(256, np.int64), np.zeros(256, np.int64)
        ending = F.hex(F.substring("word", -1, 1))
        for r in counts.groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
            size[int(r["e"], 16)], different[int(r["e"], 16)] = r["n"], r["v"]
        for word, count in zip(listed[:units], n):
            size[word[-1]] -= count
            different[word[-1]] -= 1
        group_of = np.full(256, how.groups - 1)
        group_of[np.argsort(-size, kind="stable")[:how.groups - 1]] = np.arange(how.groups - 1)
        return cls(listed, n, units, group_of, np.bincount(group_of, size, how.groups),
                   np.bincount(group_of, different, how.groups))

    def ranks(self) -> Ranks:
        return Ranks(self.listed, self.group_of)

    def unit_of(self) -> np.ndarray:
        """The model's unit for each rank, and after them those of the groups, last first.

        So that a negative rank from ``Ranks`` points at the right unit too.
        """
        rest = [self.units + self.group_of[w[-1]] for w in self.listed[self.units:]]
        groups = self.units + np.arange(len(self.group_size))[::-1]
        return np.concatenate([np.arange(self.units), np.array(rest, np.int64), groups]).astype(np.int32)

    def layout(self, how: Training) -> tuple[Layout, np.ndarray]:
        counts = np.concatenate([self.counts[:self.units], self.group_size])
        return Layout(self.units, equal_classes(self.counts[:self.units], how.classes), how.groups), counts


def trained(texts: DataFrame, vocabulary: Vocabulary, how: Training) -> tuple[Weights, Layout]:
    """Weights after one pass over ``texts`` (text, turn), averaged over all tasks in each turn."""
    layout, counts = vocabulary.layout(how)
    weights = first_weights(layout, counts)
    shapes = {name: value.shape for name, value in weights.items()}
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    for turn in range(how.turns):
        start, rate = weights, how.rate / (1 + turn)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranks, unit_of = shared.value.ranks(), shared.value.unit_of()
            learner, seen = Learner(start, layout, rate), 0
            for batch in slices(batches, most=SLICE_BYTES):
                if batch.num_rows:
                    found = Tokens.of(batch.column("text"))
                    learner.learn(unit_of[ranks.of(found.distinct)][found.codes])
                    seen += len(found.codes)
            if seen:
                flat = np.concatenate([learner.w[name].ravel() for name in shapes]).astype(np.float64) * seen
                yield pa.record_batch({"tokens": [seen], "weights": pa.array([flat.tobytes()], pa.binary())})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen, total = 0, 0.0
            for batch in batches:
                for tokens_, part in batch.itertuples(index=False):
                    seen, total = seen + tokens_, total + np.frombuffer(part)
            if seen:
                yield pd.DataFrame({"tokens": [seen], "weights": [total.tobytes()]})

        schema = "tokens long, weights binary"
        sums = (texts.where(F.col("turn") == turn).select("text").mapInArrow(learn, schema)
                .repartition(how.parts).mapInPandas(add, schema).collect())
        if sums:
            flat = sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["tokens"] for r in sums)
            edges = np.cumsum([math.prod(s) for s in shapes.values()])[:-1]
            weights = {name: part.reshape(shape).astype(np.float32)
                       for (name, shape), part in zip(shapes.items(), np.split(flat, edges))}
    return weights, layout


SCORED = ("doc_id {}, held_out boolean, n_tokens long, n_known long, base_part double, model_part double, "
          "rare array<long>")


def scored(docs: DataFrame, held_out: Column, how: Training = Training()) -> DataFrame:
    """The log10 probability of each whole text of ``docs`` (doc_id, text) by two models.

    The models learn from the rows where ``held_out`` is not true.  Columns: doc_id,
    held_out, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (by single words) and score (by the recurrent model).  A
    null or empty text has only its end.  Repeated rows are scored alike; if nothing
    is left to learn from, all words are unknown and both scores come from smoothing.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("NOT held_out").select(
        "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(how.turns)).alias("turn"))
    counts = checkpointed(word_counts(training))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    vocabulary = Vocabulary.of(counts, how) if totals["n"] else untaught(how)
    weights, layout = trained(training, vocabulary, how)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, w = shared.value
        ranks, unit_of = known.ranks(), known.unit_of()
        gains = np.log10(np.concatenate([known.counts, np.zeros(len(known.group_size))]) + 1)
        spread = np.log10(known.group_size + known.group_words + 1)
        for batch in slices(batches, most=SLICE_BYTES):
            found = Tokens.of(batch.column("text"))
            places = ranks.of(found.distinct)
            units = unit_of[places]
            other = units >= known.units
            # What the model leaves to fixed chances: a word's share of its group.
            fixed = np.where(other, gains[places] - spread[np.where(other, units - known.units, 0)], 0.0)
            seen = (places >= 0) & (known.counts[np.maximum(places, 0)] > 0)
            model = log_chances(w, layout, units[found.codes], found.lengths) / math.log(10)
            rare = places[found.codes] < 0
            hashes = np.zeros(len(places), np.uint64)
            for k in np.flatnonzero(places < 0):
                hashes[k] = xxhash.xxh64_intdigest(found.distinct[k], 42)
            ends = np.concatenate([[0], np.cumsum(found.per_text(rare))]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": found.lengths,
                "n_known": found.per_text(seen[found.codes]).astype(np.int64),
                "base_part": found.per_text(gains[places][found.codes]),
                "model_part": model + found.per_text(fixed[found.codes]),
                "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[found.codes[rare]].view(np.int64)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = checkpointed(docs.mapInArrow(score, SCORED.format(kind)).withColumn("row", F.monotonically_increasing_id()))
    # Counts of the words that the tasks' list leaves out.
    rare = (parts.select("row", F.explode("rare").alias("word"))
            .join(counts.select(F.xxhash64("word").alias("word"), "n"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_part"), F.count("*").alias("rare_known")))
    gain = F.coalesce("rare_part", F.lit(0.0))
    smoothing = math.log10(totals["n"] + totals["v"] + 1)
    return parts.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        (F.col("base_part") + gain - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("model_part") + gain).alias("score"))


def untaught(how: Training) -> Vocabulary:
    """The vocabulary without any training text: the end alone, never seen."""
    nothing = np.zeros(how.groups)
    return Vocabulary([END], np.zeros(1, np.int64), 1, np.zeros(256, np.int64), nothing, nothing)
