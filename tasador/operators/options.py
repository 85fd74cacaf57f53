"""Drop-down option lists over the price cube.

Every list is a distinct over cube rows followed by a ``row_number`` in the
level's own order, applied after the distinct so each window holds one short
list.  Levels order their options as the dashboard shows them:

* model, transmission and fuel labels ascend in binary (code point) order;
* mileage and horsepower buckets follow their class id, not their text;
* years descend in the drill-down and ascend in the side-by-side lists.

Lists for several levels (or makes) are built in one pass: each cube row
emits one tagged struct per list it belongs to (``inline`` of an array with
NULLs compacted away), and one distinct and one window finish all of them.

The functions take the cube or, cheaper, ``plans.cube.cube_attributes``: the
cube's distinct attribute combinations, which give the same lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions.labels import option_text
from tasador.operators.selection import LEVELS, Selection, level_predicate

BUCKET_IDS = {"km_range": "km_class_id", "hp_range": "hp_class_id"}

# Side-by-side facets, in the order they are listed.
INDEPENDENT_FACETS = ("hp_range", "transmission_type", "km_range", "year", "fuel_type")


def _sort_number(level: str, year_descending: bool) -> Column:
    if level in BUCKET_IDS:
        return F.col(BUCKET_IDS[level])
    if level == "year":
        return -F.col("year") if year_descending else F.col("year")
    return F.lit(None).cast(T.LongType())


def option_struct(level: str, year_descending: bool = True) -> Column:
    """A cube row's option for ``level``: facet name, text value and sort number."""
    return F.struct(F.lit(level).alias("facet"),
                    option_text(level).alias("value"),
                    _sort_number(level, year_descending).alias("sort_number"))


def _ordered(nulls_first: bool) -> list[Column]:
    if nulls_first:
        return [F.asc_nulls_first("sort_number"), F.asc_nulls_first("value")]
    return [F.asc_nulls_last("sort_number"), F.asc_nulls_last("value")]


def number_options(options: DataFrame, within: list[str], nulls_first: bool = True) -> DataFrame:
    """Distinct options numbered from 1 within ``within``, in listing order.

    Buckets that share a name are one option, listed where the first of them stands.
    """
    distinct = options.groupBy(*[c for c in options.columns if c != "sort_number"]).agg(
        F.min("sort_number").alias("sort_number"))
    w = Window.partitionBy(*within).orderBy(*_ordered(nulls_first))
    return distinct.withColumn("position", F.row_number().over(w).cast(T.IntegerType()))


def _prefix_before(selection: Selection, level: str) -> list[tuple[str, object]]:
    index = LEVELS.index(level)
    return [(n, v) for n, v in selection.applied_levels() if LEVELS.index(n) < index]


def level_options(cube: DataFrame, selection: Selection, level: str) -> DataFrame:
    """Options of one level for the selection's make, below its earlier levels.

    Returns the level's column (and the bucket's class id, for buckets) with
    ``position``.  Only levels before ``level`` filter, never ``level`` itself.
    """
    rows = cube.where((F.col("make_id") == F.lit(selection.make_id))
                      & level_predicate(_prefix_before(selection, level)))
    cols = [level] + ([BUCKET_IDS[level]] if level in BUCKET_IDS else [])
    distinct = rows.select(*cols).distinct()
    if level in BUCKET_IDS:
        order = [F.asc_nulls_first(BUCKET_IDS[level])]
    elif level == "year":
        order = [F.desc_nulls_first("year")]
    else:
        order = [F.asc_nulls_first(level)]
    numbered = distinct.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
    return numbered.orderBy("position")


def cascade_options(cube: DataFrame, selection: Selection) -> DataFrame:
    """Every option list a selection unlocks, in one pass over its make's rows.

    Unlocked: the leading run of set levels plus the next one (model always).
    Each list is filtered by the selection's levels before it.
    """
    depth = len(selection.applied_levels())
    unlocked = LEVELS[:min(depth + 1, len(LEVELS))]
    tagged = []
    for i, level in enumerate(unlocked):
        condition = level_predicate([(n, getattr(selection, n)) for n in LEVELS[:i]])
        tagged.append(F.when(condition, option_struct(level)))
    rows = cube.where(F.col("make_id") == F.lit(selection.make_id))
    options = rows.select(F.inline(F.array_compact(F.array(*tagged))))
    return (number_options(options, ["facet"])
            .select("facet", "value", "position")
            .orderBy(F.array_position(F.array(*[F.lit(x) for x in LEVELS]), F.col("facet")),
                     "position"))


# Columns that hold a drill-down path in the option tree (all levels but fuel).
PATH_LEVELS = LEVELS[:-1]
LEVEL_TYPES = {"model": T.StringType(), "km_range": T.StringType(), "year": T.LongType(),
               "hp_range": T.StringType(), "transmission_type": T.StringType()}


def option_tree(cube: DataFrame) -> DataFrame:
    """Every option list any drill-down path reaches, for every make, in one pass.

    For level ``L`` a path is a combination of non-NULL values for the levels
    before ``L`` found together on a cube row; the path columns after it are
    NULL.  Options are numbered within (make, path, level).

    Options ignore days and prices, so the cube is first reduced to its
    distinct attribute combinations (one partial-aggregated distinct, far
    fewer rows than cells), and only those are expanded six-fold.
    """
    combos = cube.select("make_id", *LEVELS, *BUCKET_IDS.values()).distinct()
    tagged = []
    for i, level in enumerate(LEVELS):
        before = LEVELS[:i]
        complete = F.lit(True)
        for b in before:
            complete = complete & F.col(b).isNotNull()
        path = [(F.col(p) if p in before else F.lit(None).cast(LEVEL_TYPES[p])).alias(p)
                for p in PATH_LEVELS]
        option = option_struct(level)
        tagged.append(F.when(complete, F.struct(
            *path, option["facet"].alias("level"), option["value"].alias("value"),
            option["sort_number"].alias("sort_number"))))
    options = combos.select("make_id", F.inline(F.array_compact(F.array(*tagged))))
    numbered = number_options(options, ["make_id", *PATH_LEVELS, "level"])
    return numbered.select("make_id", *PATH_LEVELS, "level", "value", "position")


def independent_facets(cube: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Five option lists from the same rows, none filtering another.

    Buckets follow their class id, years ascend, labels ascend in binary
    order; NULL values come last.  Empty input gives no rows.
    """
    tagged = [option_struct(level, year_descending=False) for level in INDEPENDENT_FACETS]
    combos = cube.select(*by, *INDEPENDENT_FACETS, *BUCKET_IDS.values()).distinct()
    options = combos.select(*by, F.inline(F.array(*tagged)))
    numbered = number_options(options, [*by, "facet"], nulls_first=False)
    return numbered.select(*by, "facet", "value", "position")


def model_options_by_make(cube: DataFrame) -> DataFrame:
    """Each make's model drop-down: distinct labels by name, NULL first."""
    models = cube.select("make_id", "model").distinct()
    w = Window.partitionBy("make_id").orderBy(F.asc_nulls_first("model"))
    return models.withColumn("position", F.row_number().over(w).cast(T.IntegerType()))


def make_model_options(cube: DataFrame, make_name: str | None) -> DataFrame:
    """Makes present in the cube and, for a make name found there, the models
    of the least make id carrying that name.  NULL labels list last."""
    makes = cube.select(F.lit("make").alias("facet"), F.col("make").alias("value"))
    if make_name is not None:
        chosen = (cube.where(F.col("make") == F.lit(make_name))
                      .agg(F.min("make_id").alias("make_id")))
        models = (cube.join(F.broadcast(chosen), "make_id", "left_semi")
                      .select(F.lit("model").alias("facet"), F.col("model").alias("value")))
        makes = makes.unionByName(models)
    options = makes.withColumn("sort_number", F.lit(None).cast(T.LongType()))
    return number_options(options, ["facet"], nulls_first=False) \
        .select("facet", "value", "position")
