"""Runners for the scans, joins, the cube and its filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.operators.explode import price_points
from tasador.operators.lookups import (with_make_model, with_range_classes,
                                       with_transmission_fuel)
from tasador.operators.selection import (Selection, cascade_filter, filter_by_attributes,
                                         filter_by_ids)
from tasador.plans import cube as cube_plans
from tasador.plans.catalog import make_id_for_name
from tasador.plans.defaults import (busiest_make_by_ads, busiest_make_by_cells, busiest_make_name,
                                    busiest_model_id, busiest_pair_by_ads, most_frequent_year,
                                    opening_selection)
from tasador.plans.labelled import write_labelled_ads
from tasador.sources.tables import load_ads, load_tables, scan_dimensions as scan_lookups

AD_ID_COLUMNS = ["ad_id", "make_id", "model_id", "year_manufactured", "km_class_id",
                 "hp_class_id", "transmission_type_id", "fuel_type_id"]


def scan_ads(spark: SparkSession, location: str) -> DataFrame:
    """The ad table under its declared schema, with ``n_points`` per row."""
    ads = load_ads(spark, location, with_points=True)
    return ads.select(*AD_ID_COLUMNS, "price_history", "n_points", "tracked_at")


def scan_dimensions(spark: SparkSession, location: str) -> DataFrame:
    """The six lookups as one labelled relation."""
    return scan_lookups(load_tables(spark, location))


def explode_price_history(spark: SparkSession, location: str) -> DataFrame:
    """One row per price point of every ad row, with the ad's ids."""
    ads = load_ads(spark, location)
    return price_points(ads, keep=AD_ID_COLUMNS + ["tracked_at"])


def join_make_model(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    joined = with_make_model(t.ads, t)
    return joined.select(*t.ads.columns, "make", "model")


def join_range_classes(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    joined = with_range_classes(t.ads, t)
    return joined.select(*t.ads.columns, "km_range", "hp_range")


def join_transmission_fuel(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    joined = with_transmission_fuel(t.ads, t)
    keep = [c for c in t.ads.columns if c not in ("transmission_type_id", "fuel_type_id")]
    return joined.select(*keep, "transmission_type", "fuel_type")


def ads_with_all_labels(spark: SparkSession, location: str) -> DataFrame:
    """Writes the denormalized ads once and returns the written table."""
    return write_labelled_ads(load_tables(spark, location))


def enriched_price_points(spark: SparkSession, location: str) -> DataFrame:
    return cube_plans.enriched_price_points(load_tables(spark, location))


def price_cube(spark: SparkSession, location: str) -> DataFrame:
    return cube_plans.price_cube(load_tables(spark, location))


def price_cube_by_make(spark: SparkSession, location: str, make_id: int | None = None) -> DataFrame:
    t = load_tables(spark, location)
    if make_id is None:
        make_id = busiest_make_by_ads(t)
    return cube_plans.price_cube(t, make_id)


def price_cube_for_make_name(spark: SparkSession, location: str,
                             name: str | None = None, use_default: bool = True) -> DataFrame:
    t = load_tables(spark, location)
    if name is None and use_default:
        name = busiest_make_name(t)
    return cube_plans.price_cube(t, make_id_for_name(t, name))


def model_price_cells(spark: SparkSession, location: str, make_id: int | None = None,
                      model_id: int | None = None) -> DataFrame:
    t = load_tables(spark, location)
    if make_id is None or model_id is None:
        make_id, model_id = busiest_pair_by_ads(t)
    return cube_plans.model_price_cells(t, make_id, model_id)


def model_cells_all_makes(spark: SparkSession, location: str) -> DataFrame:
    return cube_plans.model_cells(load_tables(spark, location))


def filter_by_ids_job(spark: SparkSession, location: str, make_id: int | None = None,
                      model_id: int | None = None) -> DataFrame:
    t = load_tables(spark, location)
    cube = cube_plans.price_cube(t)
    if make_id is None:
        make_id = busiest_make_by_cells(cube)
        model_id = busiest_model_id(cube_plans.price_cube(t, make_id), make_id)
    return filter_by_ids(cube, make_id, model_id)


def filter_by_attributes_job(spark: SparkSession, location: str,
                             selection: Selection | None = None) -> DataFrame:
    t = load_tables(spark, location)
    cube = cube_plans.price_cube(t, whole_models=True)
    if selection is None:
        selection = Selection(year=most_frequent_year(cube))
    return filter_by_attributes(cube, selection)


def cascade_filter_job(spark: SparkSession, location: str,
                       selection: Selection | None = None) -> DataFrame:
    t = load_tables(spark, location)
    if selection is None:
        selection = opening_selection(t, depth=1)
    return cascade_filter(cube_plans.price_cube(t, selection.make_id), selection)
