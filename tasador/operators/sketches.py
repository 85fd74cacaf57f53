"""Approximate counts and quantiles with stated error bounds.

Sketches are merged map-side (HyperLogLog++ registers, Greenwald-Khanna
summaries), so a group holding a third of all rows costs one small state per
task rather than one huge task.  Where a bound requires small groups to be
exact, the small groups are recounted exactly: they are small by definition,
so the exact pass stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# HyperLogLog++ relative standard deviation.  One percent keeps a 5% bound
# at five standard deviations.
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are recounted exactly.  Any group with
# fewer than 20 distinct values estimates far below it.
EXACT_BELOW = 1000
# Greenwald-Khanna accuracy for percentiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_distinct_by(df: DataFrame, by: list[str], value: Column, name: str) -> DataFrame:
    """Estimated distinct ``value`` per group, exact for small groups.

    The estimate is within a few percent for large groups; groups estimated
    below ``EXACT_BELOW`` are counted exactly in a second pass restricted to
    them (NULL group keys included).
    """
    keyed = df.select(*by, value.alias("_value"))
    estimates = keyed.groupBy(*by).agg(
        F.approx_count_distinct("_value", DISTINCT_RSD).alias("_estimate"))
    small = estimates.where(F.col("_estimate") < EXACT_BELOW).select(*by)
    cond = [keyed[c].eqNullSafe(small[c]) for c in by]
    exact = (keyed.join(small, cond, "left_semi")
                  .groupBy(*by).agg(F.count_distinct("_value").alias("_exact")))
    cond = [estimates[c].eqNullSafe(exact[c]) for c in by]
    joined = estimates.join(exact, cond, "left")
    return joined.select(*[estimates[c] for c in by],
                         F.coalesce("_exact", "_estimate").cast(T.LongType()).alias(name))


def approx_quantiles_by(df: DataFrame, by: list[str], value: str,
                        quantiles=(0.1, 0.5, 0.9)) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group.

    Each returned quantile is a value of the group whose rank is within
    ``n / QUANTILE_ACCURACY`` of the requested one; groups under
    ``QUANTILE_ACCURACY`` values get the exact value.
    """
    q = F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_points"),
                              q.alias("_q"))
    names = [f"p{int(round(x * 100)):02d}" for x in quantiles]
    return agg.select(*by, "n_points",
                      *[F.col("_q")[i].cast(T.LongType()).alias(n) for i, n in enumerate(names)])


# Exact order statistics: narrow a value window with approximate quantiles
# until few enough values remain, then sort only those.
SELECT_ACCURACY = 10_000
SELECT_EXACT_LIMIT = 100_000


def exact_kth_smallest(df: DataFrame, column: str, k: int):
    """The ``k``-th smallest non-NULL value of ``column`` (1-based), exactly.

    Each pass asks Greenwald-Khanna for a bracket around rank ``k`` (merged
    map-side, no large shuffle), counts the values below and inside it, and
    keeps only the bracket; a pass shrinks the window by about
    ``SELECT_ACCURACY / 8``.  Ties are handled by counting, so one value held
    by a third of all rows ends the search at once.  Only the final window,
    at most ``SELECT_EXACT_LIMIT`` values, is sorted; one value comes back.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    window, below, spread = values, 0, 4.0 / SELECT_ACCURACY
    while True:
        n = window.count()
        if k - below < 1 or k - below > n:
            raise ValueError(f"rank {k} is outside the {below + n} non-NULL values")
        if n <= SELECT_EXACT_LIMIT:
            return window.orderBy("v").offset(k - below - 1).first()["v"]
        q = (k - below) / n
        lo_q, hi_q = max(0.0, q - spread), min(1.0, q + spread)
        a, b = window.agg(F.percentile_approx("v", [lo_q, hi_q], SELECT_ACCURACY)).first()[0]
        v = F.col("v")
        c = window.agg(F.count_if(v < F.lit(a)).alias("lt_a"), F.count_if(v <= F.lit(a)).alias("le_a"),
                       F.count_if(v < F.lit(b)).alias("lt_b"),
                       F.count_if(v <= F.lit(b)).alias("le_b")).first()
        rank = k - below
        if c["lt_a"] < rank <= c["le_a"]:
            return a
        if c["lt_b"] < rank <= c["le_b"]:
            return b
        if c["le_a"] < rank <= c["lt_b"]:
            # Strictly between the two ends: both ends' values drop out.
            window = window.where((v > F.lit(a)) & (v < F.lit(b)))
            below += c["le_a"]
        else:
            spread *= 2
