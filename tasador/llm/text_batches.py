"""Texts in Arrow batches: slices of bounded size, and their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at once.  A longer text makes a slice of its own.
SLICE_BYTES = 4_000_000


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices with at most ``most`` bytes in ``column``.

    Spark limits the rows of a batch, whatever the length of their texts.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        reached, begin = np.cumsum(sizes.astype(np.int64)), 0
        while begin < batch.num_rows:
            before = reached[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(reached, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def word_lists(texts: pa.Array) -> pa.Array:
    """The words of each of these binary texts, split at ASCII white space; null without any."""
    # ASCII functions leave all other bytes as they are, valid UTF-8 or not.
    plain = pc.ascii_trim_whitespace(texts.cast(pa.large_binary()).view(pa.large_string()))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(pc.binary_length(plain), 0), None, plain))
