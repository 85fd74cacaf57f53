"""The dashboard's opening selection: the busiest make, model and levels.

When a caller names no make or model, jobs open on the busiest ones, the way
the dashboard would open on its most useful page.  Each choice is a small
aggregate over the ads or the cube that returns one row; nothing else comes
back to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.operators.selection import LEVELS, Selection, level_predicate
from tasador.plans.cube import price_cube
from tasador.sources.tables import Tables

# Order in which each level lists its options; ties between equally frequent
# values go to the first value in this order.
# Each entry is (sort column, descending).
LISTING_ORDER: dict[str, tuple[str, bool]] = {
    "model": ("model", False),
    "km_range": ("km_class_id", False),
    "year": ("year", True),
    "hp_range": ("hp_class_id", False),
    "transmission_type": ("transmission_type", False),
    "fuel_type": ("fuel_type", False),
}


def listing_order(level: str) -> list[Column]:
    column, descending = LISTING_ORDER[level]
    return [F.desc(column) if descending else F.asc(column)]
# The id column that orders a bucket label.
LEVEL_SORT_ID = {"km_range": "km_class_id", "hp_range": "hp_class_id"}


def _most_frequent(df: DataFrame, keys: list[str], tie_order: list[Column]):
    row = (df.groupBy(*keys).count()
             .orderBy(F.desc("count"), *tie_order).first())
    return None if row is None else row[keys[0]]


def busiest_make_by_ads(t: Tables) -> int | None:
    """The make id on the most ad rows (ties: smallest id)."""
    ads = t.ads.select("make_id").where(F.col("make_id").isNotNull())
    return _most_frequent(ads, ["make_id"], [F.asc("make_id")])


def busiest_make_name(t: Tables) -> str | None:
    """The name of the make id on the most ad rows."""
    make_id = busiest_make_by_ads(t)
    row = t.make.where(F.col("make_id") == F.lit(make_id)).agg(F.min("name")).first()
    return None if row is None else row[0]


def busiest_pair_by_ads(t: Tables) -> tuple[int, int] | None:
    """The (make id, model id) pair on the most ad rows (ties: smallest ids)."""
    ads = t.ads.where(F.col("make_id").isNotNull() & F.col("model_id").isNotNull())
    row = (ads.groupBy("make_id", "model_id").count()
              .orderBy(F.desc("count"), "make_id", "model_id").first())
    return None if row is None else (row["make_id"], row["model_id"])


def busiest_make_by_cells(cube: DataFrame) -> int | None:
    """The make id with the most cube rows (ties: smallest id)."""
    return _most_frequent(cube.select("make_id"), ["make_id"], [F.asc("make_id")])


def make_label(cube: DataFrame, make_id: int) -> str | None:
    """The make label carried by a make id's cube rows (least, if several)."""
    row = cube.where(F.col("make_id") == F.lit(make_id)).agg(F.min("make")).first()
    return None if row is None else row[0]


def busiest_model_id(cube: DataFrame, make_id: int) -> int | None:
    """The model id with the most cube rows within a make (ties: smallest)."""
    rows = cube.where(F.col("make_id") == F.lit(make_id)).select("model_id")
    return _most_frequent(rows, ["model_id"], [F.asc("model_id")])


def most_frequent_year(cube: DataFrame) -> int | None:
    """The non-NULL year on the most cube rows (ties: the later year)."""
    rows = cube.select("year").where(F.col("year").isNotNull())
    return _most_frequent(rows, ["year"], [F.desc("year")])


def busiest_level_value(cube: DataFrame, selection: Selection, level: str):
    """The non-NULL value of ``level`` on the most cube rows matching the
    selection's applied levels (ties: first in the level's listing order).

    Rows of buckets that share a name count together."""
    rows = cube.where((F.col("make_id") == F.lit(selection.make_id))
                      & level_predicate(selection.applied_levels())
                      & F.col(level).isNotNull())
    if level in LEVEL_SORT_ID:
        row = (rows.groupBy(level).agg(F.count("*").alias("rows"), F.min(LEVEL_SORT_ID[level]).alias("first_id"))
               .orderBy(F.desc("rows"), "first_id").first())
        return None if row is None else row[level]
    return _most_frequent(rows, [level], listing_order(level))


def opening_selection(t: Tables, depth: int = 1, make_id: int | None = None,
                      cube: DataFrame | None = None) -> Selection:
    """Make (busiest by cube rows unless given) and the busiest value of the
    first ``depth`` levels, each chosen below the ones before it.

    With a stored ``cube`` the ads are not read."""
    if make_id is None:
        make_id = busiest_make_by_cells(price_cube(t) if cube is None else cube)
    selection = Selection(make_id=make_id)
    if depth <= 0 or make_id is None:
        return selection
    # A stored cube is read again for each level; one made from the ads is kept meanwhile,
    # with only the columns that the choices need.
    needed = [c for level in LEVELS[:depth] for c in (level, LEVEL_SORT_ID.get(level)) if c]
    make_cube = (price_cube(t, make_id).select("make_id", *needed)
                 .persist(StorageLevel.MEMORY_AND_DISK) if cube is None
                 else cube.where(F.col("make_id") == F.lit(make_id)))
    try:
        for level in LEVELS[:depth]:
            value = busiest_level_value(make_cube, selection, level)
            if value is None:
                break
            selection = selection.with_levels(**{level: value})
    finally:
        if cube is None:
            make_cube.unpersist()
    return selection
