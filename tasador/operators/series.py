"""Daily price series, their bands, smoothed lines and axis labels.

Every operator takes ``by``: the columns that tell series apart.  ``by=()``
is one series (the dashboard's chart); ``by=("make_id", "model")`` computes
every model's series in the same job, each window confined to its own series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions.labels import axis_label
from tasador.functions.numeric import band_columns, truncated_mean


def daily_mean(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean of the cells' prices per day, each cell counting once, truncated.

    Cells arrive already averaged (and rounded) over their points, so a cell
    with many ads weighs the same as a cell with one.  NULL days form a group;
    a day whose cells are all NULL has a NULL price.
    """
    return cells.groupBy(*by, "day").agg(truncated_mean("price").alias("price"))


def ordered_by_day(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Series rows ordered by their keys, day ascending with NULL first."""
    return series.orderBy(*[F.asc_nulls_first(c) for c in by], F.asc_nulls_first("day"))


def price_band(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Least and greatest price per series with bounds padded by half the range.

    An empty or all-NULL series gives NULL in every band column.
    """
    extent = series.groupBy(*by).agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    return extent.select(*by, *band_columns("lo", "hi"))


def _smoothed(price: Column, prev: Column, nxt: Column) -> Column:
    p = price.cast(T.DoubleType())
    return F.when(prev.isNull() | nxt.isNull(), p).otherwise(
        (prev.cast(T.DoubleType()) + F.lit(4.0) * p + nxt.cast(T.DoubleType())) / F.lit(6.0))


def smooth(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The chart's smoothed line: ``(previous + 4 * price + next) / 6``.

    Rows with a NULL day or price are dropped first; neighbours are the
    adjacent remaining rows whatever the gap in days, and the first and last
    rows (and a lone row) keep their price.
    """
    kept = series.where(F.col("day").isNotNull() & F.col("price").isNotNull())
    w = Window.partitionBy(*by).orderBy("day")
    return kept.select(*by, "day", "price",
                       _smoothed(F.col("price"), F.lag("price").over(w),
                                 F.lead("price").over(w)).alias("smoothed"))


def with_axis_label(series: DataFrame) -> DataFrame:
    return series.withColumn("label", axis_label("day"))


def chart_rows(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every series row with its smoothed value, axis label and band bounds.

    Computed with windows over each series instead of joins: rows with a NULL
    day or price sit in their own window partition, get NULL ``smoothed`` and
    are not anyone's neighbour; the band is the min and max over the series.
    """
    valid = F.col("day").isNotNull() & F.col("price").isNotNull()
    ordered = Window.partitionBy(*by, valid).orderBy("day")
    whole = Window.partitionBy(*by)
    lo = F.min("price").over(whole).cast(T.LongType())
    hi = F.max("price").over(whole).cast(T.LongType())
    margin = (hi - lo).cast(T.DoubleType()) * F.lit(0.5)
    smoothed = F.when(valid, _smoothed(F.col("price"), F.lag("price").over(ordered),
                                       F.lead("price").over(ordered)))
    return series.select(
        *by, "day", "price",
        smoothed.alias("smoothed"),
        axis_label("day").alias("label"),
        (lo.cast(T.DoubleType()) - margin).alias("band_low"),
        (hi.cast(T.DoubleType()) + margin).alias("band_high"),
    )
