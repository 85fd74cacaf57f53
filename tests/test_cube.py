"""The price cube on the edge-case tables: every expected cell, exactly."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from conftest import day

from tasador.plans.cube import (enriched_price_points, model_cells, model_price_cells,
                                price_cube)
from tasador.sources.schemas import AD_SCHEMA, CUBE_COLUMNS, CUBE_KEYS, CUBE_SCHEMA

EXPECTED_CUBE = {
    (1, "Aster", 10, "City", day(1), 2018, 3, "100k+", 2, "100-149", "Automático", "Diésel", 20002),
    (1, "Aster", 10, "City", day(1), 2020, 1, "0-50k", 1, "60-99", "Manual", "Gasolina", 10001),
    (1, "Aster", 10, "City", day(2), 2018, 3, "100k+", 2, "100-149", "Automático", "Diésel", 18000),
    (1, "Aster", 10, "City", day(2), 2020, 1, "0-50k", 1, "60-99", "Manual", "Gasolina", 9800),
    (1, "Aster", 10, "City", day(3), 2019, 2, "50k-100k", 1, "60-99", "Manual", "Gasolina", None),
    (1, "Aster", 10, "City", day(5), 2020, 1, "0-50k", 1, "60-99", "Manual", "Gasolina", 9500),
    (1, "Aster", 11, "Tour", day(1), None, 2, "50k-100k", 2, "100-149", "Manual", "Gasolina", 30000),
    (1, "Aster", 13, "Tour", day(1), 2017, 2, "50k-100k", 2, "100-149", "Manual", "Gasolina", 31001),
    (2, "Boreal", 20, "City", None, 2020, 1, "0-50k", 1, "60-99", "Manual", "Gasolina", 6000),
    (2, "Boreal", 20, "City", day(1), 2020, 1, "0-50k", 1, "60-99", "Manual", "Gasolina", 7000),
}


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_cube_matches_every_expected_cell(edge):
    cube = price_cube(edge)
    assert cube.columns == CUBE_COLUMNS
    assert [f.dataType for f in cube.schema.fields] == [f.dataType for f in CUBE_SCHEMA.fields]
    assert cube.count() == len(EXPECTED_CUBE)
    assert rows(cube) == EXPECTED_CUBE


def test_cell_mean_rounds_half_away_from_zero(edge):
    # 10000 and 10001 average to 10000.5, which must become 10001.
    cell = price_cube(edge).where("make_id = 1 and model = 'City' and year = 2020 and day = '2024-01-01'")
    assert [r.price for r in cell.collect()] == [10001]


def test_fuel_ids_sharing_a_label_form_one_cell(edge):
    # Ad 3 (fuel 2) and ad 4 (fuel 3) share the label: one cell of 19000, 19000, 16000.
    cell = price_cube(edge).where("day = '2024-01-02' and year = 2018").collect()
    assert len(cell) == 1 and cell[0].price == 18000


def test_cube_of_one_make_is_a_slice_of_the_cube(edge):
    whole = rows(price_cube(edge))
    for make_id in (1, 2, 3, 99):
        assert rows(price_cube(edge, make_id)) == {r for r in whole if r[0] == make_id}


def test_cube_equals_grouped_enriched_points(edge):
    from tasador.plans.cube import cells
    points = enriched_price_points(edge).drop("ad_id")
    assert rows(cells(points, CUBE_KEYS).select(*CUBE_COLUMNS)) == EXPECTED_CUBE


def test_model_cells_skip_make_and_model_lookups(edge):
    # Model 99 is unknown to the model table, yet its cells exist.
    cells_99 = model_price_cells(edge, 1, 99).collect()
    assert [(r.day, r.price) for r in cells_99] == [(day(1), 5000)]
    pairs = {(r.make_id, r.model_id) for r in model_cells(edge).collect()}
    assert (1, 99) in pairs and (1, 10) in pairs and (2, 20) in pairs


def test_repeated_lookup_rows_change_nothing(spark, scratch, edge):
    from conftest import EDGE_DIMENSIONS, edge_ad_rows, write_tables
    from tasador.sources.tables import load_tables
    doubled = {name: rows_ + rows_ for name, rows_ in EDGE_DIMENSIONS.items()}
    location = write_tables(spark, scratch / "doubled", edge_ad_rows(), doubled)
    assert rows(price_cube(load_tables(spark, location))) == EXPECTED_CUBE


def test_repartitioned_input_changes_nothing(edge):
    spread = replace(edge, ads=edge.ads.repartition(7))
    assert rows(price_cube(spread)) == EXPECTED_CUBE


def test_points_of_several_years_and_missing_points_are_kept(spark, edge):
    history = [(date(2023, 12, 31), 100), None, (date(2024, 1, 1), 200), (None, 300), (date(2023, 12, 31), 101)]
    ads = spark.createDataFrame([(1, 1, 10, 2020, 1, 1, 1, 1, history, None)], AD_SCHEMA)
    cube = price_cube(replace(edge, ads=ads)).select("day", "price")
    assert rows(cube) == {(date(2023, 12, 31), 101), (date(2024, 1, 1), 200), (None, 300)}
