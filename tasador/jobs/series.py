"""Runners for daily series, bands, smoothed lines and chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.operators.selection import Selection
from tasador.plans import dashboard
from tasador.plans.cube import price_cube
from tasador.plans.defaults import busiest_make_by_cells, make_label, opening_selection
from tasador.sources.tables import load_tables


def _selection(t, selection: Selection | None) -> Selection:
    return selection if selection is not None else opening_selection(t, depth=1)


def daily_price_series(spark: SparkSession, location: str,
                       selection: Selection | None = None) -> DataFrame:
    t = load_tables(spark, location)
    return dashboard.daily_price_series(t, _selection(t, selection))


def price_band(spark: SparkSession, location: str, selection: Selection | None = None) -> DataFrame:
    t = load_tables(spark, location)
    return dashboard.price_band_for(t, _selection(t, selection))


def smoothed_price_series(spark: SparkSession, location: str,
                          selection: Selection | None = None) -> DataFrame:
    t = load_tables(spark, location)
    return dashboard.smoothed_series(t, _selection(t, selection))


def labelled_price_series(spark: SparkSession, location: str,
                          selection: Selection | None = None) -> DataFrame:
    t = load_tables(spark, location)
    return dashboard.labelled_series(t, _selection(t, selection))


def make_dashboard_view(spark: SparkSession, location: str, make_name: str | None = None,
                        selection: Selection | None = None) -> DataFrame:
    t = load_tables(spark, location)
    if make_name is None:
        cube = price_cube(t)
        make_id = busiest_make_by_cells(cube)
        make_name = make_label(cube, make_id)
        if selection is None:
            selection = opening_selection(t, depth=1, make_id=make_id)
    if selection is None:
        selection = Selection()
    return dashboard.dashboard_view(t, make_name, selection)


def daily_price_series_by_model(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.series_by_model(price_cube(load_tables(spark, location), whole_models=True))


def price_band_by_model(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.band_by_model(price_cube(load_tables(spark, location), whole_models=True))


def smoothed_series_by_model(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.smoothed_by_model(price_cube(load_tables(spark, location), whole_models=True))


def chart_data_by_model(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.write_chart_data(price_cube(load_tables(spark, location), whole_models=True))


def all_selection_series(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.all_selection_series(price_cube(load_tables(spark, location)))


def make_daily_price(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.make_daily_price(price_cube(load_tables(spark, location), whole_models=True))


def overall_daily_price(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.overall_daily_price(price_cube(load_tables(spark, location), whole_models=True))
