"""How many of the ads on sale the tracker saw on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tracker_coverage(merged: DataFrame) -> DataFrame:
    """Per make id and calendar day with ads on sale: how many there were, were seen, and had a price.

    An ad is on sale from its first to its last day.  Each ad only adds one at its start
    and takes one away after its end; running sums per make then fill the days between,
    also those on which the tracker saw nothing.  ``merged`` holds one row per ad.
    """
    history = F.col("price_history")

    def change(day, on_sale, seen, priced):
        return F.struct(day.alias("day"), F.lit(on_sale).alias("change"), F.lit(seen).alias("seen"), priced.alias("priced"))

    days = F.transform(history, lambda x: change(x["d"], 0, 1, x["p"].isNotNull().cast("int")))
    ends = F.array(change(F.get(history, F.lit(0))["d"], 1, 0, F.lit(0)),
                   change(F.date_add(F.try_element_at(history, F.lit(-1))["d"], 1), -1, 0, F.lit(0)))
    changes = (merged.where(F.size("price_history") > 0).select("make_id", F.inline(F.concat(days, ends)))
               .groupBy("make_id", "day").agg(*[F.sum(c).alias(c) for c in ("change", "seen", "priced")]))
    by_day = Window.partitionBy("make_id").orderBy("day")
    spans = changes.select("*", F.sum("change").over(by_day).alias("on_sale"),
                           F.date_sub(F.lead("day").over(by_day), 1).alias("until")).where("on_sale > 0")
    # Nothing changes after a span's first day, so nothing was seen on the others.
    first = F.col("each") == F.col("day")
    return (spans.withColumn("each", F.explode(F.sequence("day", "until")))
            .select("make_id", F.col("each").alias("day"), "on_sale",
                    *[F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("seen", "priced")]))
