"""Quality rules for texts: compression ratios within bands that depend on length.

Prose of a given length compresses by a fairly constant factor.  Repeated lines,
templates and padding compress far better; random strings and encoded data hardly
at all.  The ratio of the whole text shows both, and ratios of fixed chunks find
long bad stretches that the rest of a text would hide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.words import words

SYMBOLS = b"#*$%&|<>"
#: Bytes that go on with a character in UTF-8; all others begin one, in damaged texts too.
CONTINUED = bytes(range(0x80, 0xC0))
WINDOW = 8


@dataclass(frozen=True)
class CompressionBands:
    """Limits for UTF-8 bytes per compressed byte.

    ``bands`` holds (bytes, lowest, highest): the limits for texts of up to so
    many bytes; the last holds for all longer ones.  Short texts compress little
    since nothing precedes them.  A text is also rejected if more than
    ``bad_chunks`` of its chunks of ``chunk_bytes`` leave the band of their own
    length.  A rest shorter than half a chunk is judged with the whole text only.
    """

    bands: tuple[tuple[float, float, float], ...] = (
        (128, 0.8, 2.0), (256, 0.95, 2.4), (512, 1.1, 2.8), (1024, 1.2, 3.2), (4096, 1.35, 3.8),
        (16384, 1.4, 4.5), (float("inf"), 1.4, 5.5))
    chunk_bytes: int = 4096
    bad_chunks: float = 0.25
    level: int = 3

    def within(self, size: int, ratio: float) -> bool:
        low, high = next((low, high) for most, low, high in self.bands if size <= most)
        return low <= ratio <= high


def compression(text: bytes, rules: CompressionBands, compress) -> tuple[float, float, bool]:
    """The whole text's ratio, the share of chunks out of band, and the verdict."""
    if not text:
        return 0.0, 0.0, False
    ratio = len(text) / len(compress(text))
    chunks = [text[k:k + rules.chunk_bytes] for k in range(0, len(text), rules.chunk_bytes)]
    chunks = [c for c in chunks if 2 * len(c) >= rules.chunk_bytes]
    bad = sum(not rules.within(len(c), len(c) / len(compress(c))) for c in chunks)
    share = bad / len(chunks) if chunks else 0.0
    return ratio, share, rules.within(len(text), ratio) and share <= rules.bad_chunks


def repeated_window_words(sequence: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur twice or more in the text.

    Equal runs get equal numbers, for runs of 1, 2, 4 and 8 words in turn, so that
    a long text needs a few arrays and not one tuple per window.
    """
    if len(sequence) <= size:
        return 0
    seen: dict[bytes, int] = {}
    runs = np.fromiter((seen.setdefault(w, len(seen)) for w in sequence), np.int64, len(sequence))
    length = 1
    while length < size:
        pairs = runs[:-length] * (int(runs.max()) + 1) + runs[length:]
        runs, length = np.unique(pairs, return_inverse=True)[1], 2 * length
    repeated = np.bincount(runs)[runs] > 1
    inside = np.zeros(len(sequence) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(inside)))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = Counter(line for line in text.split(b"\n") if line.split())
    return lines.total() - len(lines)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "ratio double, bad_chunks double, in_band boolean")


def measures(text: bytes | None, rules: CompressionBands, compress) -> tuple:
    """The values of ``MEASURES`` for one text."""
    text = text or b""
    found = words(text)
    return (len(found), len(b"".join(found).translate(None, CONTINUED)), len(text) - len(text.translate(None, SYMBOLS)),
            duplicate_lines(text), repeated_window_words(found), *compression(text, rules, compress))


def with_quality(docs: DataFrame, name: str = "quality", rules: CompressionBands = CompressionBands()) -> DataFrame:
    """``docs`` with a struct of the ``MEASURES`` of its column text, base_failed and kept.

    ``base_failed``: under 20 words, or over 30% of them in repeated windows of 8
    words.  ``kept``: not so, and both whole text and chunks lie within the bands.
    A null text counts as empty and is not kept.  Repeated rows are judged alike.
    """

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=rules.level).compress
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for batch in batches:
            yield pd.DataFrame([measures(text, rules, compress) for text in batch], columns=names)

    measured = docs.withColumn(name, F.pandas_udf(measure, MEASURES)(F.col("text").cast("binary")))
    value = F.col(name)
    failed = (value["n_words"] < 20) | (value["n_repeat_words"] * 100 > value["n_words"] * 30)
    return measured.withColumn(name, value.withField("base_failed", failed)
                               .withField("kept", ~failed & value["in_band"]))
