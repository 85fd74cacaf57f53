"""Inner equi-joins from the ad table to its six lookups.

The joins run on ad rows, before the price histories are exploded, so each
label is looked up once per ad rather than once per price point.  Spark knows
the lookups' sizes from their files and broadcasts small ones by itself.

Two flavours exist.  The ``with_*`` joins keep lookup rows as stored: a row
stored twice doubles the ads it matches, as a plain SQL join does.  The cube
uses ``distinct=True``: repeated lookup rows would only repeat every point of
a cell, which leaves its mean unchanged, so dropping them first is the same
result with less work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.sources.tables import Tables


def _labels(t: Tables, name: str, id_col: str, label: str, distinct: bool) -> DataFrame:
    df = t.dimension(name).select(id_col, F.col("name").alias(label))
    return df.distinct() if distinct else df


def with_make_model(ads: DataFrame, t: Tables, distinct: bool = False) -> DataFrame:
    """Add ``make`` on ``make_id`` and ``model`` on ``model_id`` alone.

    The model's own ``make_id`` is ignored: an ad whose model belongs to
    another make keeps the ad's make.
    """
    return (ads.join(_labels(t, "make", "make_id", "make", distinct), "make_id", "inner")
               .join(_labels(t, "model", "model_id", "model", distinct), "model_id", "inner"))


def with_range_classes(ads: DataFrame, t: Tables, distinct: bool = False) -> DataFrame:
    """Add ``km_range`` and ``hp_range``; the class ids stay as sort keys."""
    return (ads.join(_labels(t, "km_class", "km_class_id", "km_range", distinct),
                     "km_class_id", "inner")
               .join(_labels(t, "hp_class", "hp_class_id", "hp_range", distinct),
                     "hp_class_id", "inner"))


def with_transmission_fuel(ads: DataFrame, t: Tables, distinct: bool = False) -> DataFrame:
    """Replace the transmission and fuel ids by their labels.

    The ids are dropped: two fuel ids with one label become one value, which
    is how the cube groups them.
    """
    return (ads.join(_labels(t, "transmission_type", "transmission_type_id",
                             "transmission_type", distinct), "transmission_type_id", "inner")
               .join(_labels(t, "fuel_type", "fuel_type_id", "fuel_type", distinct),
                     "fuel_type_id", "inner")
               .drop("transmission_type_id", "fuel_type_id"))


# Column order of an ad row joined to all six lookups.
LABELLED_AD_COLUMNS = ["ad_id", "make_id", "make", "model_id", "model", "year",
                       "km_class_id", "km_range", "hp_class_id", "hp_range",
                       "transmission_type", "fuel_type", "price_history", "tracked_at"]


def with_all_labels(ads: DataFrame, t: Tables, distinct: bool = False) -> DataFrame:
    """Ads joined to all six lookups, in ``LABELLED_AD_COLUMNS`` order."""
    joined = with_transmission_fuel(
        with_range_classes(with_make_model(ads, t, distinct), t, distinct), t, distinct)
    joined = joined.withColumnRenamed("year_manufactured", "year")
    return joined.select(*[c for c in LABELLED_AD_COLUMNS if c in joined.columns])
