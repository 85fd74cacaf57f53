"""Plan shape: pushdown, broadcast joins, one cube shuffle, no Python UDF."""

from __future__ import annotations
from tasador.jobs.series import daily_price_series_by_model
from tasador.jobs.store import daily_price_series_from_store, materialized_cube
from tasador.operators.selection import Selection, cascade_filter
from tasador.plans import cube as cube_plans
from tasador.plans.cube import model_cells, price_cube, selected_cube
from tasador.plans.dashboard import all_selection_series, daily_price_series
from tasador.plans.store import cube_in_order, packed_cell_totals
from tasador.sources.tables import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_make_filter_reaches_the_scan(spark, small_location):
    t = load_tables(spark, small_location)
    text = plan(price_cube(t, 56))
    assert "EqualTo(make_id,56)" in text


def test_cube_joins_by_broadcast_and_explodes_after_joining(spark, small_location):
    t = load_tables(spark, small_location)
    text = price_cube(t)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    optimized = price_cube(t)._jdf.queryExecution().optimizedPlan().toString()
    generate_at = optimized.index("Generate")
    # The lookups feeding labels onto ads sit below the Generate in the tree
    # text (deeper lines come later); transmission and fuel keys come first.
    assert "transmission_type_key" in optimized[generate_at:]


def test_no_python_udfs_in_the_main_plans(spark, small_location):
    t = load_tables(spark, small_location)
    for df in (price_cube(t), daily_price_series(t, Selection(make_id=56, model="x"))):
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text \
            and "ArrowEvalPython" not in text


def test_the_cube_aggregates_around_a_single_ad_shuffle(spark, small_location):
    t = load_tables(spark, small_location)
    lines = plan(price_cube(t)).splitlines()
    cell_exchanges = [x for x in lines if "Exchange hashpartitioning" in x
                      and "fuel_type_key" in x and "day" in x]
    assert len(cell_exchanges) == 1
    assert sum("partial_sum(price" in x for x in lines) == 1


def test_histories_are_opened_only_after_the_shuffle(spark, small_location):
    # Lines further down run earlier.
    lines = plan(price_cube(load_tables(spark, small_location))).splitlines()
    opened = next(i for i, x in enumerate(lines) if "Generate inline" in x)
    shuffled = next(i for i, x in enumerate(lines) if "Exchange hashpartitioning" in x and "fuel_type_key" in x)
    assert opened < shuffled


def test_cells_are_shuffled_before_they_are_repeated_for_each_depth(edge):
    lines = plan(all_selection_series(price_cube(edge))).splitlines()
    repeated = next(i for i, x in enumerate(lines) if "Generate explode(sequence" in x)
    assert not any("Exchange" in x for x in lines[:repeated])


def test_a_selection_narrows_the_ads_before_the_explode(edge):
    attributes = ["model", "km_range", "year", "hp_range", "transmission_type", "fuel_type"]
    cube = price_cube(edge)
    for row in cube.select("make_id", *attributes).distinct().collect():
        selection = Selection(**row.asDict())
        for depth in (1, 6):
            part = Selection(row.make_id, **{name: row[name] for name in attributes[:depth]})
            assert sorted(map(repr, selected_cube(edge, part).collect())) == \
                sorted(map(repr, cascade_filter(cube, part).collect()))
    optimized = selected_cube(edge, selection)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in optimized[optimized.index("Generate"):]


def test_a_fresh_store_answers_without_the_ads(spark, small_location, scratch):
    root = str(scratch / "fresh-store")
    materialized_cube(spark, small_location, root=root)
    series = daily_price_series_from_store(spark, small_location, root=root)
    assert series.count() > 0
    assert not any("ad_tracker_history" in name for name in series.inputFiles())


def test_stored_cell_totals_are_summed_without_opening_the_histories(spark, small_location):
    assert "Generate inline" not in plan(packed_cell_totals(load_tables(spark, small_location)))


def test_the_cells_of_a_model_are_averaged_where_they_were_made(spark, small_location):
    text = plan(daily_price_series_by_model(spark, small_location))
    assert any("Exchange hashpartitioning(make_id" in x and "fuel_type_key" not in x and "year_of_day" in x
               for x in text.splitlines())


def test_stored_cells_are_opened_after_they_are_placed_and_sorted(edge):
    lines = plan(cube_in_order(edge, edge.ads)).splitlines()
    opened = next(i for i, x in enumerate(lines) if "Generate inline" in x)
    assert not any("Exchange hashpartitioning" in x or "Sort [" in x for x in lines[:opened])
    assert any("Sort [make_id" in x for x in lines[opened:])


def test_cells_of_series_and_of_all_models_are_summed_packed(edge):
    for cells in (price_cube(edge, whole_models=True), model_cells(edge)):
        assert "partial_sum(price" not in plan(cells)


def test_late_rows_are_placed_by_model_and_year_as_they_are_stored(edge):
    shuffles = [x for x in plan(packed_cell_totals(edge)).splitlines() if "Exchange hashpartitioning(" in x and "year_of_day" in x]
    assert len(shuffles) == 1 and "fuel_type_key" not in shuffles[0]


def test_a_larger_table_is_summed_in_more_tasks(edge, monkeypatch):
    monkeypatch.setattr(cube_plans, "POINTS_PER_TASK", 1)
    points = sum(len(r.price_history or []) for r in edge.ads.collect())
    assert points > 4
    assert f", {points}), REPARTITION_BY_NUM" in plan(price_cube(edge, whole_models=True))


def test_a_common_model_is_summed_in_several_tasks(edge):
    assert any("Exchange hashpartitioning(make_id" in x and " year#" in x and "year_of_day" in x
               for x in plan(price_cube(edge, whole_models=True)).splitlines())
