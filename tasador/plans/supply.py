"""How long ads stay listed, how many are on sale each month, and what like cars cost over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.operators.histories import month_of, priced
from tasador.sources.tables import Tables

PAIR = ["make_id", "model"]


def listed_ads(t: Tables) -> DataFrame:
    """Per ad and each make and model on its rows: first and last day, and the months it was seen in.

    Histories are reduced to their days' extent and distinct months before the shuffle.
    The make must exist and the model have a name; models with one name are one.
    """
    makes = t.make.select("make_id", F.lit(True).alias("known")).distinct()
    models = t.model.where(F.col("name").isNotNull()).select("model_id", F.col("name").alias("model")).distinct()
    days = F.filter(F.transform("price_history", lambda x: x["d"]), lambda d: d.isNotNull())
    rows = t.ads.select("ad_id", "make_id", "model_id", F.array_min(days).alias("first"), F.array_max(days).alias("last"),
                        F.array_sort(F.array_distinct(F.transform(days, month_of))).alias("months"))
    pair = F.when(F.col("known") & F.col("model").isNotNull(), F.struct(*PAIR))
    ads = (rows.join(makes, "make_id", "left").join(models, "model_id", "left").groupBy("ad_id")
           .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                F.array_distinct(F.flatten(F.collect_set("months"))).alias("months"), F.collect_set(pair).alias("pairs")))
    return ads.where("first IS NOT NULL").select("first", "last", "months", F.inline("pairs"))


def days_on_market(t: Tables) -> DataFrame:
    """Per make and model, the spread of the days from an ad's first to its last price day.

    Ads are counted per length of stay first.  A model has at most as many lengths as
    the tracker has days, however many ads it has, and percentiles follow from the counts.
    """
    latest = t.ads.agg(F.max(F.array_max(F.transform("price_history", lambda x: x["d"])))).first()[0]
    stay = (F.datediff("last", "first") + 1).cast(T.IntegerType())
    lengths = (listed_ads(t).select(*PAIR, stay.alias("stay"), (F.col("last") == F.lit(latest)).alias("open"))
               .groupBy(*PAIR, "stay").agg(F.count("*").alias("n"), F.count_if("open").alias("still")))
    pair = Window.partitionBy(*PAIR)
    ranked = lengths.select("*", F.sum("n").over(pair.orderBy("stay")).alias("reached"), F.sum("n").over(pair).alias("all"))
    percentiles = [F.min(F.when(F.col("reached") * 100 >= F.col("all") * q, F.col("stay"))).alias(f"p{q}")
                   for q in (25, 50, 75, 90)]
    return ranked.groupBy(*PAIR).agg(
        F.sum("n").alias("ads"), F.sum("still").alias("still_listed"), F.min("stay").alias("min_days"), *percentiles,
        F.max("stay").alias("max_days"), (F.sum(F.col("stay") * F.col("n")) / F.sum("n")).alias("mean_days"))


def listing_turnover(t: Tables) -> DataFrame:
    """Per make, model and month: ads on sale, those that appeared and those last seen in it."""
    months = listed_ads(t).select(*PAIR, "first", "last", F.explode("months").alias("month"))
    return months.groupBy(*PAIR, "month").agg(
        F.count("*").alias("listed"), F.count_if(month_of(F.col("first")) == F.col("month")).alias("appeared"),
        F.count_if(month_of(F.col("last")) == F.col("month")).alias("last_seen"))


def price_index(merged: DataFrame, t: Tables) -> DataFrame:
    """Per make and month, 100 times the mean ratio of first prices to those of like cars.

    Cars are alike if make, model name, mileage bucket and age agree; a group seen in one
    month only compares nothing and is left out.  Means are geometric, so they come from
    sums of logarithms per group and month.  ``merged`` holds one row per ad.
    """
    makes = t.make.select("make_id").distinct()
    models = t.model.where(F.col("name").isNotNull()).select("model_id", F.col("name").alias("model")).distinct()
    first = F.get(priced(F.col("price_history")), F.lit(0))
    cars = (merged.where(F.col("year_manufactured").isNotNull())
            .select("make_id", "model_id", "km_class_id", "year_manufactured", first.alias("first"))
            .where("first.p > 0").join(makes, "make_id", "left_semi").join(models, "model_id"))
    alike = ["make_id", "model", "km_class_id", "age"]
    sums = (cars.withColumn("age", F.year("first.d") - F.col("year_manufactured"))
            .groupBy(*alike, month_of(F.col("first.d")).alias("month"))
            .agg(F.count("*").alias("n"), F.sum(F.log("first.p")).alias("logs")))
    group = Window.partitionBy(*alike)
    usual = F.sum("logs").over(group) / F.sum("n").over(group)
    compared = (sums.select("*", usual.alias("usual"), F.count("*").over(group).alias("months")).where("months > 1"))
    above = F.sum(F.col("logs") - F.col("n") * F.col("usual")) / F.sum("n")
    return compared.groupBy("make_id", "month").agg(F.sum("n").alias("ads"), (100 * F.exp(above)).alias("price_index"))


def depreciation(cube: DataFrame) -> DataFrame:
    """Per make, model and age, the mean price of the cube's cells, beside the youngest age and the year before."""
    known = cube.dropna(subset=["model", "day", "year", "price"])
    ages = (known.groupBy(*PAIR, (F.year("day") - F.col("year")).alias("age"))
            .agg(F.count("*").alias("cells"), F.avg("price").alias("price")))
    by_age = Window.partitionBy(*PAIR).orderBy("age")

    def share_of(other: Column) -> Column:
        return F.when(other != 0, F.col("price") / other)

    return ages.select("*", share_of(F.first("price").over(by_age)).alias("share_of_youngest"),
                       share_of(F.first("price").over(by_age.rangeBetween(-1, -1))).alias("share_of_year_before"))
