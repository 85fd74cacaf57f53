"""Daily series, bands, smoothing and chart rows on the edge-case tables."""

from __future__ import annotations

import pytest
from conftest import day

from tasador.operators.selection import Selection
from tasador.plans import dashboard
from tasador.plans.cube import price_cube

CITY = Selection(make_id=1, model="City")
TOUR = Selection(make_id=1, model="Tour")


def series(edge, selection):
    return [(r.day, r.price) for r in dashboard.daily_price_series(edge, selection).collect()]


def test_series_is_a_truncated_mean_of_rounded_cells(edge):
    # D1: cells 20002 and 10001 average 15001.5 -> 15001 (truncated, not rounded).
    assert series(edge, CITY) == [(day(1), 15001), (day(2), 13900), (day(3), None),
                                  (day(5), 9500)]


def test_model_ids_sharing_a_label_feed_one_series(edge):
    assert series(edge, TOUR) == [(day(1), 30500)]


def test_series_orders_null_day_first(edge):
    assert series(edge, Selection(make_id=2, model="City")) == [(None, 6000), (day(1), 7000)]


def test_band_pads_by_half_the_range(edge):
    band = dashboard.price_band_for(edge, CITY).collect()[0]
    assert tuple(band) == (9500, 15001, 5501, 2750.5, 6749.5, 17751.5)
    flat = dashboard.price_band_for(edge, TOUR).collect()[0]
    assert flat.band_low == flat.band_high == 30500.0


def test_band_of_an_empty_series_is_all_null(edge):
    band = dashboard.price_band_for(edge, Selection(make_id=1, model="Van")).collect()
    assert len(band) == 1 and all(v is None for v in band[0])


def test_smoothing_blends_neighbours_and_keeps_the_ends(edge):
    got = [(r.day, r.price, r.smoothed) for r in dashboard.smoothed_series(edge, CITY).collect()]
    assert [g[0] for g in got] == [day(1), day(2), day(5)]
    assert got[0][2] == 15001.0 and got[2][2] == 9500.0
    assert got[1][2] == pytest.approx(80101 / 6)


def test_labels_show_month_and_day(edge):
    labels = [r.label for r in dashboard.labelled_series(edge, CITY).collect()]
    assert labels == ["Jan 01", "Jan 02", "Jan 03", "Jan 05"]


def test_dashboard_view_joins_all_chart_parts(edge):
    view = dashboard.dashboard_view(edge, "Aster", Selection(model="City")).collect()
    assert [r.day for r in view] == [day(1), day(2), day(3), day(5)]
    assert view[2].smoothed is None and view[2].label == "Jan 03"
    assert {(r.band_low, r.band_high) for r in view} == {(6749.5, 17751.5)}


def test_dashboard_view_needs_a_model_and_a_unique_name(edge):
    assert dashboard.dashboard_view(edge, "Aster", Selection()).count() == 0
    with pytest.raises(Exception, match="exactly one"):
        dashboard.dashboard_view(edge, "abeto", Selection(model="City")).collect()


def test_by_model_forms_equal_the_single_series(edge):
    cube = price_cube(edge)
    by_model = dashboard.series_by_model(cube)
    for sel in (CITY, TOUR, Selection(make_id=2, model="City")):
        got = {(r.day, r.price) for r in by_model.where(
            f"make_id = {sel.make_id} and model = '{sel.model}'").collect()}
        assert got == set(series(edge, sel))
    bands = {(r.make_id, r.model): (r.band_low, r.band_high)
             for r in dashboard.band_by_model(cube).collect()}
    assert bands[(1, "City")] == (6749.5, 17751.5)
    chart = dashboard.chart_data_by_model(cube).where("make_id = 1 and model = 'City'")
    assert {r.day: r.smoothed for r in chart.collect()}[day(2)] == pytest.approx(80101 / 6)


def test_all_selection_series_equal_each_selection(edge):
    cube = price_cube(edge)
    everything = dashboard.all_selection_series(cube)
    city_2020 = Selection(make_id=1, model="City", km_range="0-50k", year=2020)
    got = {(r.day, r.price) for r in everything.where(
        "make_id = 1 and model = 'City' and km_range = '0-50k' and year = 2020 and depth = 3"
    ).collect()}
    assert got == set(series(edge, city_2020))
    assert everything.where("depth = 1 and model = 'City' and make_id = 1").count() == 4


def test_make_and_market_lines(edge):
    cube = price_cube(edge)
    market = [(r.day, r.price) for r in dashboard.overall_daily_price(cube).collect()]
    assert market[0] == (None, 6000)
    # D1 cells: 20002, 10001, 30000, 31001, 7000 -> 19600.8 -> 19600.
    assert dict(market)[day(1)] == 19600
