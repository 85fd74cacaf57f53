"""Option lists: drill-down, side by side, per make and the full tree."""

from __future__ import annotations

from compare import difference, duckdb_with_tables
from conftest import EDGE_DIMENSIONS, day, write_tables

from tasador.jobs import options as jobs
from tasador.operators.options import (cascade_options, independent_facets, level_options,
                                       make_model_options, model_options_by_make, option_tree)
from tasador.operators.selection import Selection
from tasador.plans.cube import price_cube
from tasador.plans.reference_sql import reference_sql


def facets(df):
    out = {}
    for r in df.orderBy("facet", "position").collect():
        out.setdefault(r.facet, []).append(r.value)
    return out


def test_cascade_unlocks_the_set_prefix_and_the_next_level(edge):
    cube = price_cube(edge)
    got = facets(cascade_options(cube, Selection(make_id=1, model="City", km_range="0-50k")))
    assert got == {"model": ["City", "Tour"], "km_range": ["0-50k", "50k-100k", "100k+"],
                   "year": ["2020"]}
    # A year without a mileage bucket unlocks nothing more.
    got = facets(cascade_options(cube, Selection(make_id=1, model="City", year=2018)))
    assert set(got) == {"model", "km_range"}


def test_years_descend_with_null_first(edge):
    cube = price_cube(edge)
    years = level_options(cube, Selection(make_id=1, model="Tour", km_range="50k-100k"), "year")
    assert [(r.year, r.position) for r in years.collect()] == [(None, 1), (2017, 2)]


def test_model_options_come_from_the_cube(edge):
    cube = price_cube(edge)
    models = level_options(cube, Selection(make_id=1), "model")
    assert [r.model for r in models.collect()] == ["City", "Tour"]
    by_make = {(r.make_id, r.position): r.model for r in model_options_by_make(cube).collect()}
    assert by_make == {(1, 1): "City", (1, 2): "Tour", (2, 1): "City"}


def test_buckets_follow_their_class_id(edge):
    cube = price_cube(edge)
    km = level_options(cube, Selection(make_id=1, model="City"), "km_range")
    assert [r.km_range for r in km.collect()] == ["0-50k", "50k-100k", "100k+"]


def test_independent_facets_ascend_with_null_last(edge):
    cube = price_cube(edge).where("make_id = 1")
    got = facets(independent_facets(cube))
    assert got["year"] == ["2017", "2018", "2019", "2020", None]
    assert got["fuel_type"] == ["Diésel", "Gasolina"]
    assert got["km_range"] == ["0-50k", "50k-100k", "100k+"]
    assert independent_facets(cube.where("false")).count() == 0


def test_make_model_options(edge):
    cube = price_cube(edge)
    assert facets(make_model_options(cube, "Aster")) == {"make": ["Aster", "Boreal"],
                                                         "model": ["City", "Tour"]}
    assert set(facets(make_model_options(cube, "Nowhere"))) == {"make"}


def test_option_tree_holds_every_cascade(edge):
    cube = price_cube(edge)
    tree = option_tree(cube).collect()
    selections = [Selection(make_id=1), Selection(make_id=1, model="City"),
                  Selection(make_id=1, model="City", km_range="0-50k"),
                  Selection(make_id=1, model="City", km_range="0-50k", year=2020),
                  Selection(make_id=2, model="City", km_range="0-50k", year=2020,
                            hp_range="60-99", transmission_type="Manual")]
    path_cols = ["model", "km_range", "year", "hp_range", "transmission_type"]
    for sel in selections:
        expected = {(r.facet, r.value, r.position) for r in cascade_options(cube, sel).collect()}
        got = set()
        for r in tree:
            if r.make_id != sel.make_id:
                continue
            depth = path_cols.index(r.level) if r.level in path_cols else len(path_cols)
            path = [getattr(r, c) for c in path_cols]
            wanted = [getattr(sel, c) for c in path_cols]
            if path[:depth] == wanted[:depth] and all(v is None for v in path[depth:]) \
                    and depth <= len(sel.applied_levels()):
                got.add((r.level, r.value, r.position))
        assert got == expected


def test_buckets_with_one_name_are_one_option(spark, scratch):
    """Seven prices under two ids named alike outnumber four under a third id."""
    shared = {**EDGE_DIMENSIONS, "km_class": [(1, "low"), (2, "high"), (3, "low")],
              "hp_class": [(1, "strong"), (2, "weak"), (3, "strong")]}

    def ad(number, km, hp, year, days):
        return (number, 1, 10, year, km, hp, 1, 1, [(day(d), 100) for d in range(days)], None)

    ads = [ad(1, 1, 1, 2001, 3), ad(2, 3, 3, 2001, 3), ad(3, 2, 2, 2002, 4), ad(4, 1, 2, 2001, 4)]
    location = write_tables(spark, scratch / "one-name", ads, shared)
    tables = duckdb_with_tables(location)
    for name in ("facet_year", "facet_transmission", "facet_fuel", "independent_facets",
                 "independent_facets_by_make", "drilldown_option_tree", "cascade_options"):
        assert difference(getattr(jobs, name)(spark, location), tables, reference_sql(name))[:2] == (0, 0), name
    assert [r.year for r in jobs.facet_year(spark, location).collect()] == [2001]
    selection = Selection(make_id=1, model="City", km_range="low", year=2001)
    got = facets(jobs.cascade_options(spark, location, selection))
    assert got["km_range"] == ["low", "high"] and got["hp_range"] == ["strong", "weak"]
