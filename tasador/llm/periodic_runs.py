"""Stretches of a text in which the same words come round again and again.

A run with period q is a stretch in which words q apart are identical and which no
neighbouring word extends.  Every run contains a Lyndon word of length q that is the
longest one at its place, in the order of the words or in the reverse order.  These
words are read off the sorted suffixes and extended in both directions, with suffix
trees of the text and of its reversal telling how far (Bannai et al., "The runs
theorem").  Trees are only built where words recur closely enough for a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.suffix_tree import SuffixTree
from tasador.llm.text_batches import slices, word_lists

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def next_above(values: np.ndarray) -> np.ndarray:
    """For each place the next one with a greater value, or the length if there is none."""
    found, open_ = [len(values)] * len(values), []
    listed = values.tolist()
    for place, value in enumerate(listed):
        while open_ and listed[open_[-1]] < value:
            found[open_.pop()] = place
        open_.append(place)
    return np.array(found, np.int64)


def runs(sequence: np.ndarray) -> np.ndarray:
    """All runs of at least two periods: rows of start, length and period, sorted by start and period."""
    symbols, codes = np.unique(sequence, return_inverse=True)
    tree = SuffixTree(codes, len(symbols))
    rank, places = tree.rank[:-1], np.arange(len(codes))
    start = np.concatenate([places, places])
    after = np.concatenate([next_above(-rank), next_above(rank)])
    inside = after < len(codes)
    start, after = start[inside], after[inside]
    ahead = tree.common(start, after)
    del tree
    behind, inner = np.zeros(len(start), np.int64), start > 0
    # The word before place k is number n - k of the reversal.
    reversal = SuffixTree(codes[::-1], len(symbols))
    behind[inner] = reversal.common(len(codes) - start[inner], len(codes) - after[inner])
    found = np.stack([start - behind, after + ahead - start + behind, after - start], axis=1)
    # Of two runs with one start, the longer one has the longer period.
    return np.unique(found[found[:, 1] >= 2 * found[:, 2]], axis=0)


def gaps(codes: np.ndarray) -> np.ndarray:
    """How far on each number occurs again; beyond the end if it doesn't."""
    order = np.argsort(codes, kind="stable")
    found = np.full(len(codes), len(codes) + 1)
    again = codes[order[1:]] == codes[order[:-1]]
    found[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return found


def recurring(codes: np.ndarray, longest: int) -> np.ndarray:
    """Marks the words that may belong to a run; no text has more than ``longest`` words.

    In a run of period q, every word but the last q occurs again within q words.  With
    four periods that makes a row of at least 3 q such words.  Rows are sought for
    every power of two that q may reach.
    """
    gap, reach = gaps(codes), 1
    edges = np.zeros(len(codes) + 1, np.int64)
    while (reach // 2 + 1) * LEAST_PERIODS <= longest:
        near = np.diff((gap <= reach).astype(np.int8), prepend=0, append=0)
        begins, ends = np.flatnonzero(near == 1), np.flatnonzero(near == -1)
        least = max((LEAST_PERIODS - 1) * (reach // 2 + 1), LEAST_WORDS - reach)
        long = ends - begins >= least
        np.add.at(edges, begins[long], 1)
        np.add.at(edges, np.minimum(ends[long] + reach, len(codes)), -1)
        reach *= 2
    return np.cumsum(edges[:-1]) > 0


def long_runs(codes: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """The runs of one text that are long enough, sought in each ``marked`` stretch."""
    edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
    found = [np.empty((0, 3), np.int64)]
    for begin, end in edges.reshape(-1, 2):
        if end - begin >= LEAST_WORDS:
            found.append(runs(codes[begin:end]) + [begin, 0, 0])
    rows = np.concatenate(found)
    return rows[rows[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * rows[:, 2])]


def with_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs, and what is left of each text without the repetitions."""
    lists = word_lists(texts)
    words = lists.flatten()
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # Equal words of different texts get different numbers.
    codes += np.repeat(np.arange(len(lengths)), lengths) * max(1, len(coded.dictionary))
    marked = recurring(codes, int(lengths.max(initial=0)))
    kept, found, counts = np.ones(len(codes), bool), [np.empty((0, 3), np.int64)], np.zeros(len(lengths), np.int64)
    for text in np.unique(np.searchsorted(ends, np.flatnonzero(marked), side="right")):
        begin, end = ends[text] - lengths[text], ends[text]
        rows = long_runs(codes[begin:end], marked[begin:end])
        for start, length, period in rows:
            kept[begin + start + period:begin + start + length] = False
        found.append(rows)
        counts[text] = len(rows)
    rows = np.concatenate(found)
    structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    left = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
    rest = pa.LargeListArray.from_arrays(pa.array(left), words.filter(pa.array(kept)))
    collapsed = pc.binary_join(rest, pa.scalar(" ", pa.large_string())).view(pa.large_binary()).cast(pa.binary())
    return pa.array(lengths), pa.ListArray.from_arrays(pa.array(offsets), structs), collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, runs and collapsed.

    Words are separated by ASCII white space and compared byte by byte.  ``runs`` lists
    start (a word's number from 0), length and period of all runs of at least six words
    and four periods, by start and period.  ``collapsed`` is the text with only the
    first period of every run, its words joined by single spaces.  A null or empty text
    has no words and no runs, and an empty rest.  Repeated rows each get a result; other
    columns are ignored.  A task holds one slice of texts, and the trees of one stretch.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, found, collapsed = with_runs(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": n_words,
                                   "runs": found, "collapsed": collapsed})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(find, f"doc_id {kind}, n_words long, "
                              "runs array<struct<start: long, length: long, period: long>>, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))
