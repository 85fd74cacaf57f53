"""Runners for the streaming jobs: process the ad files available now, then
return the maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.config import standing_folder
from tasador.streaming.cube_stream import run_cube_stream


# Bumped when the stored layout changes, so old state is not reused.
STREAM_LAYOUT = "v3"


def _run(spark: SparkSession, location: str, outputs: tuple[str, ...]):
    """Go on where the last run over these tables stopped; only new files are read."""
    kind = f"cube_stream_{STREAM_LAYOUT}/{'_'.join(outputs)}"
    return run_cube_stream(spark, location, standing_folder(spark, kind, location), outputs)


def streaming_price_cube(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, ("cells",)).price_cube()


def streaming_daily_series_by_model(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, ("cells", "series")).series_by_model()


def streaming_model_options_by_make(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, ("cells", "model_options")).model_options_by_make()


def streaming_dropped_ads_report(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, ("dropped",)).dropped_report()
