"""Models and previews: held-out accuracy, brute-force trends, sampling."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from tasador.plans.cube import price_cube
from tasador.plans.dashboard import series_by_model
from tasador.plans.estimates import (CATEGORICAL, fit_price_model, forecast_by_model, score_cells,
                                     split_for_evaluation, training_cells)
from tasador.plans.sampling import sampled_series_by_model
from tasador.sources.tables import load_tables


def test_price_model_beats_the_median_on_held_out_cells(spark, data_dir):
    cube = price_cube(load_tables(spark, f"{data_dir}/sf0.01"))
    train, test = split_for_evaluation(cube.where("price >= 100"))
    model = fit_price_model(train)
    scored = score_cells(model, test)
    median = train.agg(F.percentile_approx("price", 0.5)).first()[0]
    errors = scored.agg(
        F.expr("percentile_approx(abs(estimated_price - price) / price, 0.5)").alias("model"),
        F.expr(f"percentile_approx(abs({median} - price) / price, 0.5)").alias("baseline"),
    ).first()
    assert errors.model < 0.8 * errors.baseline


def test_forecast_matches_least_squares(spark):
    start = date(2024, 3, 1)
    prices = [10000, 10100, 9900, 9800, 9850, 9700, 9600]
    rows = [(1, "City", start + timedelta(days=i), p) for i, p in enumerate(prices)]
    rows += [(1, "City", None, 5), (2, "Solo", start, 7000)]
    series = spark.createDataFrame(rows, "make_id bigint, model string, day date, price int")
    got = {(r.make_id, r.days_ahead): r.forecast for r in forecast_by_model(series).collect()}
    t = np.arange(len(prices)) - (len(prices) - 1)
    # polyfit squares its weights; a day counts half as much as one 28 days later.
    slope, intercept = np.polyfit(t, prices, 1, w=np.sqrt(2.0 ** (t / 28)))
    for h in (1, 7, 28):
        assert abs(got[(1, h)] - max(0.0, intercept + slope * h)) < 1e-6
    assert got[(2, 5)] == 7000.0


def test_full_sample_equals_the_series(edge):
    full = sampled_series_by_model(edge, 1.0)
    exact = series_by_model(price_cube(edge))
    assert {(r.make_id, r.model, r.day, r.price) for r in full.collect()} == \
        {tuple(r) for r in exact.collect()}
    half = sampled_series_by_model(edge, 0.5).collect()
    assert all(r.sample_fraction == 0.5 and r.cells >= 1 for r in half)


def test_price_model_is_fitted_on_one_row_per_attribute_combination(spark, small_location):
    cube = price_cube(load_tables(spark, small_location))
    used = training_cells(cube)
    features = [*[f"{c}_text" for c in CATEGORICAL], "age", "year_missing"]
    model = fit_price_model(cube)
    assert model.stages[-1].summary.numInstances == used.select(*features).distinct().count() < used.count()
