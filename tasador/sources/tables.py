"""Validated loaders for the ad table and the six lookup tables.

Every loader reads the stored file's footer to learn which columns exist,
fails with one error naming every missing column, reads only the declared
columns with an explicit schema, and widens integer ids to ``bigint``.  Extra
stored columns are ignored, so the real tables may carry more than we use.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.sources.schemas import (AD_COLUMNS, AD_OPTIONAL, AD_REQUIRED, DIMENSIONS,
                                     PRICE_HISTORY)

AD_TABLE = "ad_tracker_history"
LOOKUPS = tuple(DIMENSIONS)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class MissingColumnsError(ValueError):
    """A stored table lacks columns that the jobs require."""


def table_path(location: str, name: str) -> str:
    """Where table ``name`` is stored under ``location`` (a file or a folder)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    # Parquet keeps its schema in the footer; this reads no data.
    return spark.read.parquet(path).schema


def _check_columns(table: str, stored: T.StructType, required) -> None:
    names = set(stored.fieldNames())
    missing = [c for c in required if c not in names]
    if missing:
        raise MissingColumnsError(
            f"table {table} is missing required column(s): {', '.join(missing)}")


def _as_long(name: str, stored_type: T.DataType) -> Column:
    if not isinstance(stored_type, _INTEGRAL):
        raise MissingColumnsError(
            f"column {name} has type {stored_type.simpleString()}, expected an integer")
    return F.col(name).cast(T.LongType()).alias(name)


def _history_column(stored_type: T.DataType) -> Column:
    element = getattr(stored_type, "elementType", None)
    if not isinstance(element, T.StructType) or not {"d", "p"} <= set(element.fieldNames()):
        raise MissingColumnsError(
            "column price_history must be an array of struct<d: date, p: integer>")
    if stored_type == PRICE_HISTORY:
        return F.col("price_history")
    # Keep only d and p, widen p to bigint; element order is unchanged.
    history = F.transform(
        F.col("price_history"),
        lambda x: F.struct(x["d"].cast(T.DateType()).alias("d"),
                           x["p"].cast(T.LongType()).alias("p")))
    return F.when(F.col("price_history").isNull(), F.lit(None).cast(PRICE_HISTORY)) \
        .otherwise(history).cast(PRICE_HISTORY).alias("price_history")


def ad_columns(stored: T.StructType) -> list[Column]:
    """The declared ad columns from a stored schema: checked, widened, in order."""
    _check_columns(AD_TABLE, stored, AD_REQUIRED)
    present = set(stored.fieldNames())
    cols = []
    for c in AD_COLUMNS:
        if c == "price_history":
            cols.append(_history_column(stored[c].dataType))
        elif c == "tracked_at":
            cols.append(F.col(c).cast(T.TimestampType()).alias(c) if c in present
                        else F.lit(None).cast(T.TimestampType()).alias(c))
        elif c in present:
            cols.append(_as_long(c, stored[c].dataType))
        else:
            cols.append(F.lit(None).cast(AD_OPTIONAL[c]).alias(c))
    return cols


def ad_read_schema(stored: T.StructType) -> T.StructType:
    """The stored fields of the declared ad columns: what a scan needs to read."""
    return T.StructType([stored[c] for c in AD_COLUMNS if c in stored.fieldNames()])


def with_point_count(ads: DataFrame) -> DataFrame:
    return ads.withColumn(
        "n_points", F.when(F.col("price_history").isNotNull(), F.size("price_history")))


def load_ads(spark: SparkSession, location: str, with_points: bool = False) -> DataFrame:
    """The ad table under its declared schema, one row per stored row.

    ``with_points`` adds ``n_points``: the array's length, 0 for an empty
    array and NULL for a NULL one.
    """
    path = table_path(location, AD_TABLE)
    stored = _stored_schema(spark, path)
    cols = ad_columns(stored)
    raw = spark.read.schema(ad_read_schema(stored)).parquet(path)
    ads = raw.select(*cols)
    return with_point_count(ads) if with_points else ads


def load_dimension(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One lookup table under its declared schema: id, extra ids, name."""
    id_col, extra = DIMENSIONS[name]
    path = table_path(location, name)
    stored = _stored_schema(spark, path)
    wanted = [id_col, *extra, "name"]
    _check_columns(name, stored, wanted)
    raw = spark.read.schema(T.StructType([stored[c] for c in wanted])).parquet(path)
    cols = [_as_long(c, stored[c].dataType) for c in (id_col, *extra)]
    cols.append(F.col("name").cast(T.StringType()).alias("name"))
    return raw.select(*cols)


@dataclass
class Tables:
    """The ad table and the six lookups, as lazy DataFrames."""

    ads: DataFrame
    make: DataFrame
    model: DataFrame
    km_class: DataFrame
    hp_class: DataFrame
    transmission_type: DataFrame
    fuel_type: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.ads.sparkSession

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, location: str) -> Tables:
    """Load the seven tables stored as ``<location>/<name>.parquet``."""
    return Tables(ads=load_ads(spark, location),
                  **{n: load_dimension(spark, location, n) for n in LOOKUPS})


def scan_dimensions(tables: Tables) -> DataFrame:
    """All six lookups as one relation: dimension, id, name, make_id.

    ``make_id`` is the model row's make and NULL for the other tables.  Rows
    are kept as stored, repeats included.
    """
    parts = []
    for name in LOOKUPS:
        id_col, extra = DIMENSIONS[name]
        df = tables.dimension(name)
        parts.append(df.select(
            F.lit(name).alias("dimension"),
            F.col(id_col).alias("id"),
            F.col("name"),
            (F.col("make_id") if "make_id" in extra else F.lit(None).cast("bigint")).alias("make_id"),
        ))
    return reduce(DataFrame.unionByName, parts)
