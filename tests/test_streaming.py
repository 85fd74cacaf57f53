"""Streaming jobs: many batches, a restart, and equality with the batch jobs."""

from __future__ import annotations

import uuid

from conftest import EDGE_DIMENSIONS, edge_ad_rows

from tasador.jobs.streams import streaming_price_cube
from tasador.operators.options import model_options_by_make
from tasador.plans.cube import price_cube
from tasador.plans.dashboard import series_by_model
from tasador.sources.schemas import AD_SCHEMA, dimension_schema
from tasador.sources.tables import load_tables
from tasador.streaming.cube_stream import run_cube_stream


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split_tables(spark, folder, n_files):
    """The edge tables with the ads split over ``n_files`` Parquet files."""
    ads_folder = folder / "ad_tracker_history.parquet"
    ads = edge_ad_rows() * 2  # every ad twice: repeats must count twice
    for i in range(n_files):
        part = ads[i::n_files]
        spark.createDataFrame(part, AD_SCHEMA).coalesce(1).write.mode("append").parquet(
            str(ads_folder))
    for name, rows_ in EDGE_DIMENSIONS.items():
        spark.createDataFrame(rows_, dimension_schema(name)).coalesce(1).write.parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


def test_restart_resumes_without_loss_or_double_counting(spark, scratch):
    folder = scratch / f"grow-{uuid.uuid4().hex}"
    ads_folder = folder / "ad_tracker_history.parquet"
    ads = edge_ad_rows()
    for name, rows_ in EDGE_DIMENSIONS.items():
        spark.createDataFrame(rows_, dimension_schema(name)).coalesce(1).write.parquet(
            str(folder / f"{name}.parquet"))
    spark.createDataFrame(ads[:5], AD_SCHEMA).coalesce(1).write.parquet(str(ads_folder))
    root = str(scratch / f"stream-{uuid.uuid4().hex}")
    run_cube_stream(spark, str(folder), root, outputs=("cells",))
    spark.createDataFrame(ads[5:], AD_SCHEMA).coalesce(1).write.mode("append").parquet(
        str(ads_folder))
    stores = run_cube_stream(spark, str(folder), root, outputs=("cells",))
    again = run_cube_stream(spark, str(folder), root, outputs=("cells",))
    assert rows(again.price_cube()) == rows(stores.price_cube())
    assert rows(stores.price_cube()) == rows(price_cube(load_tables(spark, str(folder))))


def test_the_next_run_goes_on_in_the_same_folder(spark, scratch):
    location = split_tables(spark, scratch / f"standing-{uuid.uuid4().hex}", 2)
    first = streaming_price_cube(spark, location)
    again = streaming_price_cube(spark, location)
    assert rows(again) == rows(first) == rows(price_cube(load_tables(spark, location)))
    assert again.inputFiles() == first.inputFiles()
