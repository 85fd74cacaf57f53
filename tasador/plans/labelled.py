"""The denormalized ad table, written once for the cube and other jobs.

Joining the six lookups is the same for every job that groups by labels, so
it can be done once and stored.  The joins are broadcast (no shuffle); the
rows then go through a ``rebalance`` on the make before the partitioned
write, so each make lands in a few well-sized files instead of one small
file per task, and AQE splits a hot make over several tasks.  Partitioning by
``make_id`` lets later jobs that filter on a make read only that make's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tasador.config import new_run_folder
from tasador.operators.lookups import LABELLED_AD_COLUMNS, with_all_labels
from tasador.sources.schemas import PRICE_HISTORY
from tasador.sources.tables import Tables

LABELLED_AD_SCHEMA = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("make_id", T.LongType()),
    T.StructField("make", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("km_class_id", T.LongType()),
    T.StructField("km_range", T.StringType()),
    T.StructField("hp_class_id", T.LongType()),
    T.StructField("hp_range", T.StringType()),
    T.StructField("transmission_type", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("price_history", PRICE_HISTORY),
    T.StructField("tracked_at", T.TimestampType()),
])


def write_labelled_ads(t: Tables, path: str | None = None) -> DataFrame:
    """Write ads joined to all lookups (lookup rows as stored) and read them back.

    ``path`` defaults to a new folder under the session's shared root.
    """
    spark = t.spark
    path = path or new_run_folder(spark, "labelled_ads")
    (with_all_labels(t.ads, t).hint("rebalance", "make_id")
        .write.partitionBy("make_id").parquet(path))
    return read_labelled_ads(spark, path)


def read_labelled_ads(spark, path: str) -> DataFrame:
    return spark.read.schema(LABELLED_AD_SCHEMA).parquet(path).select(*LABELLED_AD_COLUMNS)
