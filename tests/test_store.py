"""The stored cube: reuse while fresh, rebuild when stale, repair after a stop,
and the incremental cube that merges late rows."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from conftest import EDGE_DIMENSIONS, edge_ad_rows, write_tables

from tasador.plans.cube import price_cube
from tasador.plans.store import CubeStore, IncrementalCube
from tasador.sources.tables import load_tables

T0 = datetime(2025, 6, 1, 12, 0, 0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def new_root(scratch) -> str:
    return str(scratch / f"store-{uuid.uuid4().hex}")


def test_empty_store_materializes_the_whole_cube(spark, scratch, edge):
    store = CubeStore(spark, new_root(scratch))
    assert rows(store.materialize(edge, now=T0)) == rows(price_cube(edge))
    manifest = store.store.manifest()
    assert {m for m, e in manifest.items() if e.rows > 0} == {1, 2}
    assert all(e.built_at == T0 for e in manifest.values())


def test_fresh_makes_are_reused_and_stale_ones_rebuilt(spark, scratch, edge):
    store = CubeStore(spark, new_root(scratch))
    store.materialize(edge, now=T0)
    store.materialize(edge, now=T0 + timedelta(minutes=30))
    assert {e.built_at for e in store.store.manifest().values()} == {T0}
    later = T0 + timedelta(hours=2)
    store.materialize(edge, make_id=2, now=later)
    manifest = store.store.manifest()
    assert manifest[2].built_at == later and manifest[1].built_at == T0
    assert rows(store.read()) == rows(price_cube(edge))


def test_a_make_that_became_empty_leaves_no_rows(spark, scratch, edge):
    root = new_root(scratch)
    store = CubeStore(spark, root)
    store.materialize(edge, now=T0)
    without_make_2 = [r for r in edge_ad_rows() if r[1] != 2]
    location = write_tables(spark, scratch / f"no-make-2-{uuid.uuid4().hex}", without_make_2,
                            EDGE_DIMENSIONS)
    changed = load_tables(spark, location)
    result = store.materialize(changed, make_id=2, force=True, now=T0 + timedelta(minutes=5))
    assert result.where("make_id = 2").count() == 0
    assert rows(result) == rows(price_cube(changed))


def test_a_stopped_build_is_finished_without_doubles(spark, scratch, edge):
    from tasador.sources.store import START_SCHEMA, utc_now
    store = CubeStore(spark, new_root(scratch))
    cube = price_cube(edge)
    store.store.write(cube.where("make_id = 1"), [1], built_at=T0)
    # A build of both makes that started, wrote some rows and never committed.
    build_id = uuid.uuid4().hex
    spark.createDataFrame([(build_id, utc_now(), 1), (build_id, utc_now(), 2)], START_SCHEMA) \
        .write.json(f"{store.store.start_root}/stopped-{build_id}")
    cube.write.partitionBy("make_id").parquet(f"{store.store.data_root}/build_id={build_id}")
    assert rows(store.read()) == rows(cube.where("make_id = 1"))
    assert store.store.unfinished() == {1, 2}
    result = store.refresh(edge, now=T0 + timedelta(minutes=1))
    assert rows(result) == rows(cube)
    assert store.store.unfinished() == set()


def test_series_from_the_store_equals_the_series(spark, scratch, edge):
    from tasador.operators.selection import Selection
    from tasador.plans.dashboard import daily_price_series
    store = CubeStore(spark, new_root(scratch))
    selection = Selection(make_id=1, model="City")
    got = store.daily_price_series(edge, selection, now=T0)
    assert [tuple(r) for r in got.collect()] == \
        [tuple(r) for r in daily_price_series(edge, selection).collect()]
    assert set(store.store.manifest()) == {1}


def test_incremental_cube_merges_late_rows_exactly(spark, scratch, edge):
    cutoff = datetime(2024, 2, 1, 18, 0, 0)  # ads 1-6 before, 7-13 after
    inc = IncrementalCube(spark, new_root(scratch))
    inc.build(edge, cutoff)
    early = [r for r in edge_ad_rows() if r[9] <= cutoff]
    assert len(early) == 6
    touched = inc.upsert(edge)
    assert touched == [1, 2]
    assert rows(inc.cube()) == rows(price_cube(edge))
    before = inc.store.manifest()
    assert inc.upsert(edge) == []
    assert inc.store.manifest() == before


def test_the_days_of_a_combination_are_stored_in_one_row_per_part(merged_cube):
    stored = merged_cube.store.read()
    keys = [c for c in stored.columns if c != "cells"]
    assert stored.count() == stored.select(*keys).distinct().count() < merged_cube.cube().count()


def test_rows_without_tracking_time_merge_once(spark, scratch):
    base = edge_ad_rows()
    with_null = [r[:9] + (None,) if r[0] == 2 else r for r in base]
    location = write_tables(spark, scratch / f"null-tracked-{uuid.uuid4().hex}", with_null,
                            EDGE_DIMENSIONS)
    t = load_tables(spark, location)
    inc = IncrementalCube(spark, new_root(scratch))
    inc.build(t, datetime(2024, 2, 1, 18, 0, 0))
    inc.upsert(t)
    inc.upsert(t)
    assert rows(inc.cube()) == rows(price_cube(t))


def test_rows_without_tracking_time_are_merged_once_in_any_time_zone(spark, scratch):
    rows = edge_ad_rows()
    untimed = [(100, 1, 10, 2020, 1, 1, 1, 1, [(rows[0][8][0][0], 12345)], None)]
    first = write_tables(spark, scratch / f"late-{uuid.uuid4().hex}", rows + untimed, EDGE_DIMENSIONS)
    second = write_tables(spark, scratch / f"late-{uuid.uuid4().hex}", rows + untimed * 2 + [(101, *untimed[0][1:])],
                          EDGE_DIMENSIONS)
    cube = IncrementalCube(spark, str(scratch / f"late-{uuid.uuid4().hex}"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        cube.build(load_tables(spark, first), rows[3][9])
        for location in (first, second, second):
            spark.conf.set("spark.sql.session.timeZone", "America/New_York")
            cube.upsert(load_tables(spark, location))
            assert sorted(map(str, cube.cube().collect())) == sorted(
                map(str, price_cube(load_tables(spark, location)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.fixture
def two_years(spark, scratch):
    """The ads, and one more of a later year that only the first build holds."""
    rows = edge_ad_rows()
    later = (100, 1, 10, 2020, 1, 1, 1, 1, [(date(2025, 3, 1), 12345)], datetime(2023, 1, 1))
    return load_tables(spark, write_tables(spark, scratch / f"years-{uuid.uuid4().hex}", [*rows, later], EDGE_DIMENSIONS))


@pytest.fixture
def merged_cube(spark, scratch, two_years):
    """A cube in which a merge has rewritten some parts of a make."""
    cube = IncrementalCube(spark, new_root(scratch))
    cube.build(two_years, datetime(2024, 2, 1, 18, 0, 0))
    cube.upsert(two_years)
    return cube


def folders(store):
    return {p.name for root in (store.data_root, store.commit_root) for p in Path(root).iterdir()}


def test_compaction_leaves_one_build_and_commit_and_the_same_cube(spark, two_years, merged_cube):
    cube = merged_cube
    before, cells, state = cube.store.manifest(), rows(cube.cube()), cube.state()
    assert len({e.build_id for v, e in before.items() if v // 10_000 == 1 and e.rows}) > 1
    written = folders(cube.store)
    assert cube.compact() == [] and folders(cube.store) > written
    after = cube.store.manifest()
    for make in {v // 10_000 for v in after}:
        mine = [e for v, e in after.items() if v // 10_000 == make and e.rows]
        assert len({e.build_id for e in mine}) <= 1
    assert len({e.committed_at for e in after.values()}) == 1
    assert {v: (e.built_at, e.rows) for v, e in after.items()} == {v: (e.built_at, e.rows) for v, e in before.items()}
    assert rows(cube.cube()) == cells == rows(price_cube(two_years)) and cube.state() == state
    # Another run may not remove what this one wrote; it names the folders.
    other = IncrementalCube(spark, cube.store.root)
    named = other.compact(retention_seconds=0)
    assert named and {Path(p).name for p in named} < folders(cube.store)
    assert cube.compact(retention_seconds=0) == []
    assert folders(cube.store).isdisjoint(Path(p).name for p in named)
    assert cube.store.manifest() == after and rows(cube.cube()) == cells
    assert cube.upsert(two_years) == [] and cube.store.expired(0) == []


def test_a_stopped_compaction_changes_nothing_and_is_finished(two_years, merged_cube, monkeypatch):
    cube = merged_cube
    before = cube.store.manifest()

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("write_build", "publish"):
        with monkeypatch.context() as patched:
            patched.setattr(cube.store, step, stop)
            with pytest.raises(RuntimeError):
                cube.compact(0)
        assert cube.store.manifest() == before and rows(cube.cube()) == rows(price_cube(two_years))
    cube.compact(0)
    assert len({e.committed_at for e in cube.store.manifest().values()}) == 1
    assert rows(cube.cube()) == rows(price_cube(two_years))
