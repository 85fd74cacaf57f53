"""Gapless numbers for the rows of large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which each group is dealt; each part is numbered by one task.
PARTS = 1024


def numbered(df: DataFrame, group: str, order: list[str], part: str, name: str = "row_no") -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... within each value of ``group``.

    ``part`` is a SQL expression that deals a group's rows into parts; the parts
    follow each other in its order, and ``order`` decides within a part.  Only the
    sizes of the parts are added up over a whole group.
    """
    df = df.withColumn("_part", F.expr(part))
    sizes = df.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_size"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (df.withColumn("_row", within)
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, F.col("_row") + F.col("_offset"))
            .drop("_part", "_row", "_group", "_of", "_offset"))
