"""Loaders: explicit schemas, missing-column errors, widening, point counts."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from pyspark.sql import types as T

from tasador.sources.tables import MissingColumnsError, load_ads, load_dimension, load_tables
from tasador.sources.tables import scan_dimensions


def test_missing_columns_are_all_named(spark, scratch):
    folder = scratch / f"missing-{uuid.uuid4().hex}"
    spark.createDataFrame([(1, 2)], "make_id bigint, model_id bigint").write.parquet(
        str(folder / "ad_tracker_history.parquet"))
    with pytest.raises(MissingColumnsError) as err:
        load_ads(spark, str(folder))
    for name in ("year_manufactured", "km_class_id", "hp_class_id", "transmission_type_id",
                 "fuel_type_id", "price_history"):
        assert name in str(err.value)
    spark.createDataFrame([(1,)], "id bigint").write.parquet(str(folder / "make.parquet"))
    with pytest.raises(MissingColumnsError, match="make_id.*name|name"):
        load_dimension(spark, str(folder), "make")


def test_narrow_integers_are_widened_and_extras_ignored(spark, scratch):
    folder = scratch / f"narrow-{uuid.uuid4().hex}"
    schema = ("make_id int, model_id int, year_manufactured short, km_class_id int, "
              "hp_class_id int, transmission_type_id int, fuel_type_id int, "
              "price_history array<struct<d: date, p: int>>, colour string")
    rows = [(1, 2, 2020, 1, 1, 1, 1, [(date(2024, 1, 1), 5), (None, None)], "red"),
            (1, 2, 2020, 1, 1, 1, 1, [], "blue"),
            (1, 2, 2020, 1, 1, 1, 1, None, "green")]
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "ad_tracker_history.parquet"))
    ads = load_ads(spark, str(folder), with_points=True)
    types = dict((f.name, f.dataType) for f in ads.schema.fields)
    assert types["make_id"] == T.LongType() and types["year_manufactured"] == T.LongType()
    assert types["price_history"].elementType["p"].dataType == T.LongType()
    assert "colour" not in ads.columns and "ad_id" in ads.columns
    assert [r.n_points for r in ads.orderBy("n_points").collect()] == [None, 0, 2]


def test_scan_dimensions_keeps_repeats(edge):
    rows = scan_dimensions(edge).collect()
    assert len(rows) == 7 + 5 + 3 + 2 + 2 + 3
    models = [r for r in rows if r.dimension == "model"]
    assert all(r.make_id is not None for r in models)
    assert all(r.make_id is None for r in rows if r.dimension != "model")


def test_load_tables_reads_the_sample_data(spark, small_location):
    t = load_tables(spark, small_location)
    assert t.ads.count() > 0 and t.make.count() > 0
