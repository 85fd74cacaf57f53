"""Runners for the stored cube: build, series from the store, late-row merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.config import new_run_folder, standing_folder
from tasador.operators.selection import Selection
from tasador.operators.sketches import exact_kth_smallest
from tasador.plans.defaults import opening_selection
from tasador.plans.store import FRESH_SECONDS, CubeStore, IncrementalCube
from tasador.sources.tables import load_tables

# Bumped when the stored layout changes, so old stores are not reused.
STORE_LAYOUT = "v1"


def cube_store_root(spark: SparkSession, location: str) -> str:
    """The store of the cube of the tables at ``location``, under the shared root.

    One store per table location, reused across runs while its makes are
    fresh.
    """
    return standing_folder(spark, f"cube_store_{STORE_LAYOUT}", location)


def materialized_cube(spark: SparkSession, location: str, make_id: int | None = None,
                      root: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    store = CubeStore(spark, root or cube_store_root(spark, location))
    return store.materialize(t, make_id)


def cube_refresh_after_stop(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Finish what a stopped run left in the stored cube, and return the table."""
    return CubeStore(spark, root or cube_store_root(spark, location)).refresh(load_tables(spark, location))


def daily_price_series_from_store(spark: SparkSession, location: str,
                                  selection: Selection | None = None,
                                  root: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    store = CubeStore(spark, root or cube_store_root(spark, location))
    if selection is None:
        selection = opening_selection(t, depth=1, cube=store.materialize(t))
    return store.daily_price_series(t, selection)


def lower_median_tracked_at(t) -> object:
    """The ceil(n/2)-th smallest non-NULL ``tracked_at``."""
    n = t.ads.where(F.col("tracked_at").isNotNull()).count()
    return exact_kth_smallest(t.ads, "tracked_at", (n + 1) // 2)


def upserted_cube(spark: SparkSession, location: str, cutoff=None) -> IncrementalCube:
    """A new incremental cube built up to ``cutoff``, with every later row merged in."""
    t = load_tables(spark, location)
    if cutoff is None:
        cutoff = lower_median_tracked_at(t)
    cube = IncrementalCube(spark, new_run_folder(spark, "incremental_cube"))
    cube.build(t, cutoff)
    cube.upsert(t)
    return cube


def cube_upsert_late_rows(spark: SparkSession, location: str, cutoff=None) -> DataFrame:
    """Build the incremental cube up to ``cutoff`` then merge every later row."""
    return upserted_cube(spark, location, cutoff).cube()


def cube_compaction(spark: SparkSession, location: str, cutoff=None,
                    retention_seconds: int = FRESH_SECONDS) -> DataFrame:
    """The merged cube after its builds and commits were folded into one per make."""
    cube = upserted_cube(spark, location, cutoff)
    cube.compact(retention_seconds)
    return cube.cube()
