"""Declared schemas of the stored tables and of the main derived relations."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_POINT = T.StructType([
    T.StructField("d", T.DateType()),
    T.StructField("p", T.LongType()),
])
PRICE_HISTORY = T.ArrayType(PRICE_POINT)

# Ad table columns that every job needs, with their declared types.
AD_REQUIRED = {
    "make_id": T.LongType(),
    "model_id": T.LongType(),
    "year_manufactured": T.LongType(),
    "km_class_id": T.LongType(),
    "hp_class_id": T.LongType(),
    "transmission_type_id": T.LongType(),
    "fuel_type_id": T.LongType(),
    "price_history": PRICE_HISTORY,
}
# Kept when stored, NULL otherwise.
AD_OPTIONAL = {
    "ad_id": T.LongType(),
    "tracked_at": T.TimestampType(),
}
AD_COLUMNS = ["ad_id", "make_id", "model_id", "year_manufactured", "km_class_id",
              "hp_class_id", "transmission_type_id", "fuel_type_id", "price_history",
              "tracked_at"]
AD_SCHEMA = T.StructType([
    T.StructField(c, AD_REQUIRED.get(c) or AD_OPTIONAL[c]) for c in AD_COLUMNS
])

# Lookup tables: their id column, and the extra columns beyond id and name.
DIMENSIONS = {
    "make": ("make_id", ()),
    "model": ("model_id", ("make_id",)),
    "km_class": ("km_class_id", ()),
    "hp_class": ("hp_class_id", ()),
    "transmission_type": ("transmission_type_id", ()),
    "fuel_type": ("fuel_type_id", ()),
}


def dimension_schema(name: str) -> T.StructType:
    id_col, extra = DIMENSIONS[name]
    fields = [T.StructField(id_col, T.LongType())]
    fields += [T.StructField(c, T.LongType()) for c in extra]
    fields.append(T.StructField("name", T.StringType()))
    return T.StructType(fields)


# The price cube: twelve grouping keys and the rounded mean price.
CUBE_KEYS = ["make_id", "make", "model_id", "model", "day", "year", "km_class_id",
             "km_range", "hp_class_id", "hp_range", "transmission_type", "fuel_type"]
CUBE_SCHEMA = T.StructType([
    T.StructField("make_id", T.LongType()),
    T.StructField("make", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("year", T.LongType()),
    T.StructField("km_class_id", T.LongType()),
    T.StructField("km_range", T.StringType()),
    T.StructField("hp_class_id", T.LongType()),
    T.StructField("hp_range", T.StringType()),
    T.StructField("transmission_type", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("price", T.LongType()),
])
CUBE_COLUMNS = [f.name for f in CUBE_SCHEMA.fields]

# Cell totals kept by the incremental cube: exact sums so that merged cells
# are re-averaged, never averaged from rounded values.
CELL_TOTALS_SCHEMA = T.StructType(
    [f for f in CUBE_SCHEMA.fields if f.name != "price"]
    + [T.StructField("price_sum", T.LongType()), T.StructField("price_points", T.LongType())]
)

SERIES_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("price", T.IntegerType()),
])
