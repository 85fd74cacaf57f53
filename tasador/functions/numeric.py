"""The two integer conversions and the band arithmetic.

Cell prices and series prices are converted differently, and mixing them up
gives plausible but wrong numbers:

* a cell's mean is **rounded** to the nearest integer, halves away from zero
  (10000.5 -> 10001), giving a ``bigint``;
* a series point, the mean of rounded cell prices, is **truncated** toward
  zero (15001.5 -> 15001) to a 32-bit ``int``; with ANSI mode an overflow is an
  error rather than a wrapped value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rounded_mean(price: Column | str) -> Column:
    """Mean of the non-NULL prices, rounded half away from zero; NULL if none."""
    return round_half_away(F.avg(price))


def round_half_away(value: Column | str) -> Column:
    """A double rounded to the nearest ``bigint``, halves away from zero."""
    return F.round(value, 0).cast(T.LongType())


def rounded_ratio(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half away from zero; NULL when count is 0."""
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return F.when(count > 0, round_half_away(total.cast("double") / count))


def truncated_mean(price: Column | str) -> Column:
    """Mean of the non-NULL prices truncated toward zero to ``int``; NULL if none."""
    return truncate_to_int(F.avg(price))


def truncate_to_int(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return value.cast(T.IntegerType())


def band_columns(min_price: Column | str, max_price: Column | str) -> list[Column]:
    """Extent and padded bounds of a series, from its least and greatest price.

    ``margin`` is half the range; the bounds are the extremes moved out by the
    margin, with no clamping, so ``band_low`` may be negative.
    """
    lo = (F.col(min_price) if isinstance(min_price, str) else min_price).cast(T.LongType())
    hi = (F.col(max_price) if isinstance(max_price, str) else max_price).cast(T.LongType())
    price_range = hi - lo
    margin = price_range.cast(T.DoubleType()) * F.lit(0.5)
    return [
        lo.alias("min_price"),
        hi.alias("max_price"),
        price_range.alias("price_range"),
        margin.alias("margin"),
        (lo.cast(T.DoubleType()) - margin).alias("band_low"),
        (hi.cast(T.DoubleType()) + margin).alias("band_high"),
    ]
