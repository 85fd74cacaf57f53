"""Random small tables against a brute-force computation in plain Python.

Generated ads use small id ranges so that NULL ids, unknown ids, shared
labels, repeated days, NULL days and prices, empty and NULL histories all
occur.  The rows are made up for the test.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import write_tables

from tasador.plans.cube import price_cube
from tasador.plans.dashboard import band_by_model, series_by_model
from tasador.sources.tables import load_tables

DIMENSIONS = {
    "make": [(1, "Aster"), (2, "Boreal"), (3, "Aster")],
    "model": [(10, 1, "City"), (11, 1, "Tour"), (12, 2, "City"), (13, 1, "City")],
    "km_class": [(1, "0-50k"), (2, "50k+")],
    "hp_class": [(1, "low"), (2, "high")],
    "transmission_type": [(1, "Manual"), (2, "Auto")],
    "fuel_type": [(1, "Gas"), (2, "Diésel"), (3, "Diésel")],
}

ids = {"make": [1, 2, 3, 9, None], "model": [10, 11, 12, 13, 99, None], "km": [1, 2, 7, None],
       "hp": [1, 2], "trans": [1, 2, None], "fuel": [1, 2, 3]}
point = st.tuples(st.one_of(st.none(), st.integers(0, 4).map(lambda d: date(2024, 1, 1)
                                                              + timedelta(days=d))),
                  st.one_of(st.none(), st.integers(1, 40).map(lambda p: p * 250)))
ad = st.tuples(st.sampled_from(ids["make"]), st.sampled_from(ids["model"]),
               st.sampled_from([2019, 2020, None]), st.sampled_from(ids["km"]),
               st.sampled_from(ids["hp"]), st.sampled_from(ids["trans"]),
               st.sampled_from(ids["fuel"]),
               st.one_of(st.none(), st.lists(point, max_size=5)))


def brute_force_cube(ads):
    labels = {name: {} for name in DIMENSIONS}
    for name, rows in DIMENSIONS.items():
        for row in rows:
            labels[name][row[0]] = row[-1]
    groups = defaultdict(list)
    for make, model, year, km, hp, trans, fuel, history in ads:
        if None in (make, model, km, hp, trans, fuel) or not history:
            continue
        if make not in labels["make"] or model not in labels["model"] or \
                km not in labels["km_class"] or hp not in labels["hp_class"] or \
                trans not in labels["transmission_type"] or fuel not in labels["fuel_type"]:
            continue
        for d, p in history:
            key = (make, labels["make"][make], model, labels["model"][model], d, year, km,
                   labels["km_class"][km], hp, labels["hp_class"][hp],
                   labels["transmission_type"][trans], labels["fuel_type"][fuel])
            groups[key].append(p)
    cube = {}
    for key, prices in groups.items():
        known = [p for p in prices if p is not None]
        if not known:
            cube[key] = None
        else:
            mean = sum(known) / len(known)
            cube[key] = int(math.floor(mean + 0.5))
    return cube


def brute_force_series(cube):
    days = defaultdict(list)
    for key, price in cube.items():
        if key[3] is not None:
            days[(key[0], key[3], key[4])].append(price)
    out = {}
    for key, prices in days.items():
        known = [p for p in prices if p is not None]
        out[key] = int(sum(known) / len(known)) if known else None
    return out


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(ad, min_size=1, max_size=25))
def test_cube_and_series_match_brute_force(spark, scratch, ads):
    rows = [(i + 1, *a, None) for i, a in enumerate(ads)]
    rows = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7],
             None if r[8] is None else list(r[8]), r[9]) for r in rows]
    location = write_tables(spark, scratch / f"prop-{uuid.uuid4().hex}", rows, DIMENSIONS)
    t = load_tables(spark, location)
    expected = brute_force_cube(ads)
    got = {tuple(r)[:-1]: r.price for r in price_cube(t).collect()}
    assert got == expected
    cube = price_cube(t)
    series = {(r.make_id, r.model, r.day): r.price for r in series_by_model(cube).collect()}
    assert series == brute_force_series(expected)
    for band in band_by_model(cube).collect():
        prices = [p for (m, mo, _), p in series.items()
                  if (m, mo) == (band.make_id, band.model) and p is not None]
        if prices:
            assert band.band_low <= min(prices) and max(prices) <= band.band_high
