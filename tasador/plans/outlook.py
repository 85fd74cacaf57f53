"""How likely a newly listed ad is to cut its price within a month.

A logistic regression learns from ads whose first month is over.  The ads are dealt into
folds by id; each fold is scored by a model that learned from the other folds only, so
no ad's own outcome shapes its chance.  Spark ML adds up the slopes on all executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.operators.histories import bound, price_drops, priced
from tasador.plans.histories import ATTRIBUTE_IDS

HORIZON_DAYS = 30
FOLDS = 3
#: How many ads must speak for a difference before it counts about half; keeps the few ads
#: of a rare model from being learned by heart.
DOUBT = 1000
CATEGORIES = [c for c in ATTRIBUTE_IDS if c != "year_manufactured"]


def first_month(merged: DataFrame) -> DataFrame:
    """Per ad with a price: its attributes, first priced day and price, and whether it fell within the horizon.

    ``dropped`` is null while the horizon reaches beyond the table's latest day.
    """
    latest = merged.agg(F.max(F.try_element_at("price_history", F.lit(-1))["d"])).first()[0]
    first = F.get(priced(F.col("price_history")), F.lit(0))
    ads = merged.select("ad_id", *ATTRIBUTE_IDS, first.alias("first"), "price_history").where("first IS NOT NULL")
    until = F.date_add("first.d", HORIZON_DAYS)
    fell = bound(until, lambda end: F.exists(price_drops(F.col("price_history")), lambda x: x["d"] <= end))
    return ads.select("ad_id", *ATTRIBUTE_IDS, F.col("first.d").alias("day"), F.col("first.p").alias("price"),
                      F.when(until <= F.lit(latest), fell).alias("dropped"))


def features(ads: DataFrame) -> DataFrame:
    """``ads`` with the vector of what is known on an ad's first day; unknown values are values too."""
    age = F.year("day") - F.col("year_manufactured")
    prepared = ads.select(
        "*", *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(f"{c}_text") for c in CATEGORIES],
        F.log(F.greatest("price", F.lit(1))).alias("log_price"), (F.col("price") % 100 == 0).cast("double").alias("round_price"),
        F.coalesce(age, F.lit(0)).cast("double").alias("age"), age.isNull().cast("double").alias("no_age"),
        F.sin(F.dayofyear("day") * (2 * 3.141592653589793 / 365)).alias("season_sin"),
        F.cos(F.dayofyear("day") * (2 * 3.141592653589793 / 365)).alias("season_cos"))
    numbered, vectors = [f"{c}_number" for c in CATEGORIES], [f"{c}_vector" for c in CATEGORIES]
    numbers = ["log_price", "round_price", "age", "no_age", "season_sin", "season_cos"]
    steps = Pipeline(stages=[
        StringIndexer(inputCols=[f"{c}_text" for c in CATEGORIES], outputCols=numbered, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbered, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vectors, *numbers], outputCol="features")])
    return steps.fit(prepared).transform(prepared).select("ad_id", "day", "price", "dropped", "features")


def price_drop_outlook(merged: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Per ad with a price: ad_id, day, price, dropped and the learned ``probability`` of a drop.

    ``merged`` holds one row per ad.  If the other folds know only one outcome, there is
    nothing to tell ads apart by, and the fold gets the share that dropped, smoothed by
    one ad of each kind.
    """
    ads = first_month(merged).persist(StorageLevel.MEMORY_AND_DISK)
    columns = ["ad_id", "day", "price", "dropped", "probability"]
    if ads.isEmpty():
        return ads.withColumn("probability", F.lit(None).cast("double")).select(*columns)
    fold = F.pmod(F.xxhash64("ad_id"), F.lit(folds))
    known = features(ads).withColumn("fold", fold).persist(StorageLevel.MEMORY_AND_DISK)
    scored = []
    for number in range(folds):
        others = known.where((F.col("fold") != number) & F.col("dropped").isNotNull())
        n, fell = others.agg(F.count("*"), F.count_if("dropped")).first()
        own = known.where(F.col("fold") == number)
        if 0 < fell < n:
            learner = LogisticRegression(labelCol="label", regParam=DOUBT / 4 / n, standardization=False, maxIter=40)
            model = learner.fit(others.withColumn("label", F.col("dropped").cast("double")))
            own = model.transform(own).withColumn("probability", vector_to_array("probability")[1])
        else:
            own = own.withColumn("probability", F.lit((fell + 1) / (n + 2)))
        scored.append(own.select(*columns))
    return reduce(DataFrame.unionByName, scored)
