"""Caller SQL with bound parameters."""

from __future__ import annotations

import pytest

from tasador.sources.sql import run_sql

QUERY = """
SELECT ad.make_id, count(*) AS points
FROM ad_tracker_history ad LATERAL VIEW inline(ad.price_history) ph AS d, p
WHERE ad.make_id = :make_id GROUP BY ad.make_id
"""


def test_parameters_are_bound_not_pasted(edge):
    assert [tuple(r) for r in run_sql(edge, QUERY, make_id=1).collect()] == [(1, 15)]
    assert run_sql(edge, QUERY, make_id=3).count() == 0


def test_only_integer_parameters_are_accepted(edge):
    with pytest.raises(TypeError):
        run_sql(edge, QUERY, make_id="1 OR 1=1")
    with pytest.raises(TypeError):
        run_sql(edge, QUERY, make_id=True)
