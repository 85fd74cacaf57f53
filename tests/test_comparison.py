"""Price standing, price moves and tracker coverage against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import day
from plain_ads import merged, names
from tasador.plans.coverage import tracker_coverage


@pytest.fixture(params=["sf0.001", "odd"])
def location(request, data_dir):
    return f"{data_dir}/{request.param}"


def cars_of(location):
    """(ad_id, ad, model name, priced days) of the ads with a known make, a model name and a price."""
    makes, models = names(location, "make"), names(location, "model")
    for ad_id, ad in merged(location).items():
        known = [x for x in ad["price_history"] if x[1] is not None]
        if known and ad["make_id"] in makes and models.get(ad["model_id"]) is not None:
            yield ad_id, ad, models[ad["model_id"]], known


def standings(location):
    groups = defaultdict(list)
    for ad_id, ad, model, known in cars_of(location):
        if ad["km_class_id"] is not None and ad["year_manufactured"] is not None:
            groups[ad["make_id"], model, ad["km_class_id"], ad["year_manufactured"]].append((ad_id, known))
    for ads in groups.values():
        for ad_id, known in ads:
            now, price = known[-1]
            others = sorted([p for d, p in other if d <= now][-1] for other_id, other in ads
                            if other_id != ad_id and other[0][0] <= now <= other[-1][0])
            yield (ad_id, now, price, len(others), sum(p < price for p in others),
                   others[(len(others) + 1) // 2 - 1] if others else None)


def mean(values):
    values = list(values)
    return pytest.approx(sum(values) / len(values), abs=1e-6) if values else None


def test_a_day_without_any_sighting_is_listed(spark):
    ads = spark.createDataFrame([(1, None, [(day(1), 5), (day(4), None)]), (2, None, [(day(6), 5)]), (3, 7, []), (4, 7, None)],
                                "ad_id long, make_id long, price_history array<struct<d: date, p: long>>")
    got = sorted(tuple(r) for r in tracker_coverage(ads).drop("make_id").collect())
    assert got == [(day(1), 1, 1, 1), (day(2), 1, 0, 0), (day(3), 1, 0, 0), (day(4), 1, 1, 0), (day(6), 1, 1, 1)]
