"""Sketches against brute force: distinct counts, quantiles, exact selection."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tasador.operators import sketches
from tasador.operators.sketches import approx_distinct_by, approx_quantiles_by, exact_kth_smallest


def test_distinct_estimates_within_bound_and_small_groups_exact(spark):
    # Groups of 5 to 60,000 distinct values, each repeated, plus a NULL key.
    sizes = {1: 5, 2: 19, 3: 950, 4: 5000, 5: 60000, None: 12}
    rows = [(k, v % n) for k, n in sizes.items() for v in range(n * 2)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r.k: r.n for r in approx_distinct_by(df, ["k"], F.col("v"), "n").collect()}
    assert set(got) == set(sizes)
    for k, n in sizes.items():
        if n < 1000:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_are_values_within_the_rank_bound(spark):
    rng = random.Random(3)
    groups = {"a": [rng.randint(1, 50) for _ in range(40)],
              "b": [rng.choice([1000, 1000, 1000, 5]) for _ in range(5000)],
              "c": [rng.randint(1, 10**6) for _ in range(20000)]}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, price bigint")
    got = {r.g: r for r in approx_quantiles_by(df, ["g"], "price").collect()}
    for g, vs in groups.items():
        ordered = sorted(vs)
        n = len(vs)
        assert got[g].n_points == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = getattr(got[g], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, f"{g} {name} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
            if n < 100:
                assert value == ordered[target - 1]
        assert got[g].p10 <= got[g].p50 <= got[g].p90


@pytest.mark.parametrize("limit", [50, 100_000])
def test_exact_kth_smallest_matches_sorting(spark, monkeypatch, limit):
    monkeypatch.setattr(sketches, "SELECT_EXACT_LIMIT", limit)
    rng = random.Random(5)
    values = [rng.randint(0, 10**9) for _ in range(3000)] + [42] * 1500 + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    ordered = sorted(v for v in values if v is not None)
    for k in (1, 700, 1500, 2000, len(ordered)):
        assert exact_kth_smallest(df, "x", k) == ordered[k - 1]
