"""Runners for the drop-down option lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.operators import options
from tasador.operators.selection import LEVELS, Selection
from tasador.plans.catalog import list_makes as catalog_makes
from tasador.plans.catalog import list_models as catalog_models
from tasador.plans.catalog import resolve_make_id as catalog_resolve
from tasador.plans.cube import cube_attributes, price_cube
from tasador.plans.defaults import (busiest_make_by_ads, busiest_make_by_cells, busiest_make_name,
                                    make_label, opening_selection)
from tasador.sources.tables import load_tables


def list_makes(spark: SparkSession, location: str) -> DataFrame:
    return catalog_makes(load_tables(spark, location))


def list_models(spark: SparkSession, location: str, make_id: int | None = None) -> DataFrame:
    t = load_tables(spark, location)
    return catalog_models(t, busiest_make_by_ads(t) if make_id is None else make_id)


def resolve_make_id(spark: SparkSession, location: str, name: str | None = None,
                    use_default: bool = True) -> DataFrame:
    t = load_tables(spark, location)
    if name is None and use_default:
        name = busiest_make_name(t)
    return catalog_resolve(t, name)


def _facet(spark: SparkSession, location: str, level: str,
           selection: Selection | None, columns: list[str]) -> DataFrame:
    t = load_tables(spark, location)
    if selection is None:
        selection = opening_selection(t, depth=LEVELS.index(level))
    return options.level_options(cube_attributes(t, selection.make_id), selection, level) \
        .select(*columns, "position")


def facet_model(spark: SparkSession, location: str, selection: Selection | None = None) -> DataFrame:
    return _facet(spark, location, "model", selection, ["model"])


def facet_km_range(spark: SparkSession, location: str,
                   selection: Selection | None = None) -> DataFrame:
    return _facet(spark, location, "km_range", selection, ["km_range", "km_class_id"])


def facet_year(spark: SparkSession, location: str, selection: Selection | None = None) -> DataFrame:
    return _facet(spark, location, "year", selection, ["year"])


def facet_hp_range(spark: SparkSession, location: str,
                   selection: Selection | None = None) -> DataFrame:
    return _facet(spark, location, "hp_range", selection, ["hp_range", "hp_class_id"])


def facet_transmission(spark: SparkSession, location: str,
                       selection: Selection | None = None) -> DataFrame:
    return _facet(spark, location, "transmission_type", selection, ["transmission_type"])


def facet_fuel(spark: SparkSession, location: str, selection: Selection | None = None) -> DataFrame:
    return _facet(spark, location, "fuel_type", selection, ["fuel_type"])


def cascade_options(spark: SparkSession, location: str,
                    selection: Selection | None = None) -> DataFrame:
    t = load_tables(spark, location)
    if selection is None:
        selection = opening_selection(t, depth=0)
    return options.cascade_options(cube_attributes(t, selection.make_id), selection)


def make_model_options(spark: SparkSession, location: str, make_name: str | None = None,
                       use_default: bool = True) -> DataFrame:
    t = load_tables(spark, location)
    if make_name is None and use_default:
        cube = price_cube(t)
        make_name = make_label(cube, busiest_make_by_cells(cube))
    return options.make_model_options(cube_attributes(t), make_name)


def independent_facets(spark: SparkSession, location: str, make_id: int | None = None) -> DataFrame:
    t = load_tables(spark, location)
    if make_id is None:
        make_id = busiest_make_by_cells(price_cube(t))
    return options.independent_facets(cube_attributes(t, make_id))


def independent_facets_by_make(spark: SparkSession, location: str) -> DataFrame:
    return options.independent_facets(cube_attributes(load_tables(spark, location)),
                                      by=("make_id",))


def model_options_by_make(spark: SparkSession, location: str) -> DataFrame:
    return options.model_options_by_make(cube_attributes(load_tables(spark, location)))


def drilldown_option_tree(spark: SparkSession, location: str) -> DataFrame:
    return options.option_tree(cube_attributes(load_tables(spark, location)))
