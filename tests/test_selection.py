"""Drill-down filters: gated by order, or all attributes at once."""

from __future__ import annotations

from tasador.operators.selection import (Selection, cascade_filter, filter_by_attributes,
                                         filter_by_ids, is_set)
from tasador.plans.cube import price_cube


def test_unset_values(edge):
    assert not any(is_set(v) for v in (None, "", 0))
    assert is_set("City") and is_set(2020)


def test_a_year_without_mileage_does_not_filter_the_cascade(edge):
    cube = price_cube(edge)
    selection = Selection(make_id=1, model="City", year=2018)
    assert cascade_filter(cube, selection).count() == 6
    assert filter_by_attributes(cube, selection).count() == 2


def test_empty_text_and_zero_mean_unset(edge):
    cube = price_cube(edge)
    a = cascade_filter(cube, Selection(make_id=1, model="City", km_range="", year=2018))
    assert a.count() == 6
    b = filter_by_attributes(cube, Selection(year=0, model="Tour"))
    assert b.count() == 2


def test_null_cells_never_match(edge):
    cube = price_cube(edge)
    assert filter_by_attributes(cube, Selection(year=2017)).count() == 1


def test_filter_by_ids(edge):
    cube = price_cube(edge)
    assert filter_by_ids(cube, 1).count() == 8
    assert filter_by_ids(cube, 1, 13).count() == 1
