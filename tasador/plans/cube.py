"""The price cube and the labelled rows it is built from.

The cube is the mean asking price per day and full attribute combination:
make, model, year, mileage bucket, horsepower bucket, transmission, fuel.
Points come from every ad whose six ids all exist in their lookups; NULL and
empty histories give none; repeated rows and days count each time.

Plan (``price_cube``)::

    ads --join transmission/fuel: id -> label key
        --split price_history by calendar year
        --shuffle the pieces, still as arrays, on ids and calendar year
        --inline (one row per point), sum/count on the numeric keys
        --joins attach the six labels to the aggregated cells
        --price = round(sum / count), halves away from zero

The hot aggregate hashes longs and dates only; labels are joined onto cells,
which are far fewer than points.  Transmission and fuel group by label, so
their ids are first mapped to one key per label (the least id carrying it).
Few points share a cell, so summing before the shuffle would hardly shrink it.
Histories travel packed instead: a point takes a few bytes, as its ad's ids are
sent once a year of prices, and no cell has points in two partitions.
Attaching labels after aggregating gives the same cells as joining first: a
lookup row stored twice repeats every point of a cell, leaving its mean as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.numeric import rounded_mean, rounded_ratio
from tasador.operators.explode import price_points
from tasador.operators.histories import bound, once_a_day
from tasador.operators.lookups import with_all_labels
from tasador.operators.selection import Selection, cascade_filter
from tasador.sources.schemas import CUBE_KEYS
from tasador.sources.tables import Tables

# Grouping keys of the cells of one model, without the make and model lookups.
MODEL_CELL_KEYS = ["day", "year", "km_class_id", "km_range", "hp_class_id", "hp_range",
                   "transmission_type", "fuel_type"]


def _ads(t: Tables, make_id: int | None = None) -> DataFrame:
    ads = t.ads
    if make_id is not None:
        ads = ads.where(F.col("make_id") == F.lit(make_id))
    return ads


def labelled_ads(t: Tables, make_id: int | None = None, distinct_lookups: bool = False) -> DataFrame:
    """Ads joined to all six lookups, labels included, arrays as stored."""
    return with_all_labels(_ads(t, make_id), t, distinct=distinct_lookups)


ATTRIBUTE_COLUMNS = [k for k in CUBE_KEYS if k != "day"]


def cube_attributes(t: Tables, make_id: int | None = None) -> DataFrame:
    """The cube's distinct attribute combinations, without days or prices.

    A combination is a cube row's key minus the day.  It occurs in the cube
    exactly when some ad carrying it has at least one price point, so it is
    read off the labelled ads directly: no explode and no cell aggregate.
    Option lists only need these columns.
    """
    ads = _ads(t, make_id).where(F.size("price_history") > 0)
    labelled = with_all_labels(ads, t, distinct=True)
    return labelled.select(*ATTRIBUTE_COLUMNS).distinct()


def enriched_price_points(t: Tables, make_id: int | None = None,
                          distinct_lookups: bool = False) -> DataFrame:
    """One labelled row per price point of every ad that joins all lookups."""
    labelled = labelled_ads(t, make_id, distinct_lookups).drop("tracked_at")
    points = price_points(labelled)
    return points.select("ad_id", *CUBE_KEYS, "price")


def cells(points: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of non-NULL ``price`` per distinct ``keys``, rounded half away from zero."""
    return points.groupBy(*keys).agg(rounded_mean("price").alias("price"))


def label_keys(t: Tables, name: str, id_col: str, label: str) -> DataFrame:
    """Lookup ``name`` as (id, key): one key per distinct label, the least id
    carrying it, so ids sharing a label group together."""
    pairs = t.dimension(name).select(id_col, F.col("name").alias(label)).distinct()
    key = F.min(id_col).over(Window.partitionBy(label))
    return pairs.select(id_col, key.alias(f"{label}_key"))


def label_names(t: Tables, name: str, id_col: str, label: str) -> DataFrame:
    """(key, label) pairs matching ``label_keys``."""
    pairs = t.dimension(name).select(id_col, F.col("name").alias(label)).distinct()
    return pairs.groupBy(label).agg(F.min(id_col).alias(f"{label}_key"))


# What a packed row stands for: one combination of attributes in one calendar year.
PACKED_KEYS = ["make_id", "model_id", "year", "km_class_id", "hp_class_id",
               "transmission_type_key", "fuel_type_key", "year_of_day"]
# Those that place a model's cars of one age in one task, a calendar year at a time.
# All cars of a common model have more prices than one task can sum in memory.
MODEL_YEAR = ["make_id", "model_id", "year", "year_of_day"]
# The same for tables stored by make: a task then writes the files of few makes.
MAKE_YEAR = ["make_id", "year", "year_of_day"]
# Its cells, as arrays of the same length.
PACKED_CELLS = ["days", "price_sums", "price_points"]
# So many prices are summed in memory at a time.
POINTS_PER_TASK = 1_000_000


def packed_years(ads: DataFrame, keep: list[str]) -> DataFrame:
    """One row per ad and calendar year of its points: ``keep``, ``year_of_day`` (NULL
    for points without a day), and the year's ``days`` and ``prices`` as arrays."""
    # Missing days come first, so most histories are seen to lie in one year without a look at each day.
    days = F.sort_array("price_history.d")
    first, last = F.year(F.get(days, F.lit(0))), F.year(F.try_element_at(days, F.lit(-1)))
    years = F.when(first == last, F.array(first)).otherwise(
        F.array_distinct(F.transform("price_history", lambda x: F.year(x["d"]))))
    pieces = (ads.select(*keep, "price_history", years.alias("years"))
                 .select(*keep, "price_history", (F.size("years") == 1).alias("whole"), F.explode("years").alias("year_of_day")))
    points = F.when(F.col("whole"), F.col("price_history")).otherwise(
        F.filter("price_history", lambda x: F.year(x["d"]).eqNullSafe(F.col("year_of_day"))))
    return (pieces.select(*keep, "year_of_day", points.alias("points"))
                  .select(*keep, "year_of_day", F.col("points.d").alias("days"), F.col("points.p").alias("prices")))


def _one_per_day(elements: Column) -> Column:
    """Packed cells in day order, those of the same day added up."""
    def added(a: Column, first: Column, end: Column) -> Column:
        same = F.slice(a, first + 1, end - first)
        points = F.aggregate(same, F.lit(0).cast("bigint"), lambda n, x: n + x["price_points"])
        total = F.aggregate(same, F.lit(0).cast("bigint"), lambda n, x: n + F.coalesce(x["price_sums"], F.lit(0)))
        return F.when(end - first == 1, a[first]).otherwise(F.struct(
            a[first]["days"].alias("days"), F.when(points > 0, total).alias("price_sums"),
            points.alias("price_points")))

    def merged(a: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(a) - 1),
                          lambda i: (i == 0) | ~a[i]["days"].eqNullSafe(F.get(a, i - 1)["days"]))
        return bound(firsts, lambda f: F.transform(
            f, lambda first, k: added(a, first, F.coalesce(F.get(f, k + 1), F.size(a)))))

    return bound(F.sort_array(elements), lambda a: F.when(once_a_day(a, "days"), a).otherwise(merged(a)))


def summed_by_day(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One packed row per ``keys``, with one cell per day."""
    # All arrays of a group are collected in the same order.
    together = rows.groupBy(*keys).agg(*[F.flatten(F.collect_list(c)).alias(c) for c in PACKED_CELLS])
    merged = together.select(*keys, _one_per_day(F.arrays_zip(*PACKED_CELLS)).alias("cells"))
    return merged.select(*keys, *[F.col("cells")[c].alias(c) for c in PACKED_CELLS])


def unpacked(rows: DataFrame) -> DataFrame:
    """One row per cell from packed rows: ``day``, ``price_sum`` and ``price_points``."""
    return rows.select(*[c for c in rows.columns if c not in PACKED_CELLS],
                       F.inline(F.arrays_zip(*PACKED_CELLS)).alias("day", "price_sum", "price_points"))


def tasks_for(rows: DataFrame, days: str = "price_history.d") -> int:
    """How many tasks sum the prices of ``rows`` within memory: more than usual for a large table."""
    points = rows.agg(F.sum(F.size(days))).first()[0] or 0
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), points // POINTS_PER_TASK)


def _pieces(ads: DataFrame, t: Tables, places: list[str], partitions: int) -> DataFrame:
    """The ads' years of prices, shuffled by ``places``, which are some of the packed keys."""
    keyed = (ads
             .join(label_keys(t, "transmission_type", "transmission_type_id", "transmission_type"),
                   "transmission_type_id", "inner")
             .join(label_keys(t, "fuel_type", "fuel_type_id", "fuel_type"), "fuel_type_id", "inner")
             .withColumnRenamed("year_manufactured", "year"))
    # The number is given, since Spark would otherwise merge partitions by their packed size,
    # and opened histories take many times as much memory.
    return packed_years(keyed, PACKED_KEYS[:-1]).repartition(partitions, *places)


def cell_totals(ads: DataFrame, t: Tables) -> DataFrame:
    """Sum and count of non-NULL prices per cell, keyed by ids and label keys."""
    partitions = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    points = _pieces(ads, t, PACKED_KEYS, partitions).select(
        *PACKED_KEYS, F.inline(F.arrays_zip("days", "prices")).alias("day", "price"))
    # A day lies in one calendar year, so the year changes no group; with it, Spark sees
    # that every cell is already in one partition.
    return points.groupBy(*PACKED_KEYS, "day").agg(
        F.sum("price").alias("price_sum"), F.count("price").alias("price_points")).drop("year_of_day")


def packed_totals(ads: DataFrame, t: Tables, places: list[str] = PACKED_KEYS) -> DataFrame:
    """``cell_totals`` as packed rows, whose prices never become rows of their own.

    Both numbers are exact, so cells can be merged later (new rows, other batches) and
    re-averaged without rounding twice.  Rows that agree in ``places`` come from one task,
    which holds them packed, however many cells they have.
    """
    counted = F.transform("prices", lambda p: F.when(p.isNull(), 0).otherwise(1).cast("bigint"))
    return summed_by_day(_pieces(ads, t, places, tasks_for(ads)).select(
        *PACKED_KEYS, "days", F.col("prices").alias("price_sums"), counted.alias("price_points")), PACKED_KEYS)


def attach_labels(totals: DataFrame, t: Tables) -> DataFrame:
    """Join the six labels onto cell totals, packed or not; unknown ids drop the cell."""
    make = t.dimension("make").select("make_id", F.col("name").alias("make")).distinct()
    model = t.dimension("model").select("model_id", F.col("name").alias("model")).distinct()
    km = t.dimension("km_class").select("km_class_id", F.col("name").alias("km_range")).distinct()
    hp = t.dimension("hp_class").select("hp_class_id", F.col("name").alias("hp_range")).distinct()
    trans = label_names(t, "transmission_type", "transmission_type_id", "transmission_type")
    fuel = label_names(t, "fuel_type", "fuel_type_id", "fuel_type")
    return (totals
            .join(make, "make_id", "inner")
            .join(model, "model_id", "inner")
            .join(km, "km_class_id", "inner")
            .join(hp, "hp_class_id", "inner")
            .join(trans, "transmission_type_key", "inner")
            .join(fuel, "fuel_type_key", "inner"))


def labelled_cell_totals(t: Tables, ads: DataFrame | None = None, whole_models: bool = False) -> DataFrame:
    """Cube keys with exact ``price_sum`` and ``price_points`` per cell.

    With ``whole_models`` all cells of a model's cars of one age come from one task, a
    calendar year at a time, so that means over them shrink before they are shuffled.
    They are opened only once they are summed and labelled.
    """
    ads = t.ads if ads is None else ads
    totals = (unpacked(attach_labels(packed_totals(ads, t, MODEL_YEAR), t)) if whole_models
              else attach_labels(cell_totals(ads, t), t))
    return totals.select(*CUBE_KEYS, "price_sum", "price_points")


def cube_from_totals(totals: DataFrame) -> DataFrame:
    """Cube rows from cell totals: the exact mean, rounded half away from zero."""
    return totals.select(*CUBE_KEYS, rounded_ratio("price_sum", "price_points").alias("price"))


def price_cube(t: Tables, make_id: int | None = None, whole_models: bool = False) -> DataFrame:
    """Mean price per day and combination of the twelve cube columns.

    With ``make_id`` only that make's ads are read and its cube returned.  Jobs that
    average the cube by model or day set ``whole_models`` (see ``labelled_cell_totals``).
    """
    return cube_from_totals(labelled_cell_totals(t, _ads(t, make_id), whole_models))


#: The lookup and the ad column behind each label that a selection can name.
LABEL_SOURCES = {"model": ("model", "model_id"), "km_range": ("km_class", "km_class_id"),
                 "hp_range": ("hp_class", "hp_class_id"),
                 "transmission_type": ("transmission_type", "transmission_type_id"),
                 "fuel_type": ("fuel_type", "fuel_type_id")}


def ads_with(t: Tables, make_id: int | None, levels: list[tuple[str, object]]) -> DataFrame:
    """The ads whose ids carry the labels (and year) in ``levels``, histories unopened.

    All ids that share a label stay, so every cell with that label stays whole.
    """
    ads = _ads(t, make_id)
    for level, value in levels:
        if level == "year":
            ads = ads.where(F.col("year_manufactured") == F.lit(value))
        else:
            name, key = LABEL_SOURCES[level]
            ads = ads.join(t.dimension(name).where(F.col("name") == F.lit(value)).select(key), key, "left_semi")
    return ads


def selected_cube(t: Tables, selection: Selection) -> DataFrame:
    """The cube rows that a drill-down selection leaves, made from its own ads only."""
    ads = ads_with(t, selection.make_id, selection.applied_levels())
    return cascade_filter(cube_from_totals(labelled_cell_totals(t, ads)), selection)


def model_price_cells(t: Tables, make_id: int, model_id: int) -> DataFrame:
    """Cells of one make id and model id, on eight keys, in day order.

    The make and model lookups are not joined, so a model id missing from the
    model table still has cells; the four other lookups must match.
    """
    ads = t.ads.where((F.col("make_id") == F.lit(make_id)) & (F.col("model_id") == F.lit(model_id)))
    return _model_cells(ads, t, MODEL_CELL_KEYS).orderBy(F.asc_nulls_first("day"))


def model_cells(t: Tables) -> DataFrame:
    """Cells of every (make id, model id) pair on the ads, in one job.

    Ids need not exist in the make and model lookups; NULL ids are skipped.
    """
    ads = t.ads.where(F.col("make_id").isNotNull() & F.col("model_id").isNotNull())
    return _model_cells(ads, t, ["make_id", "model_id", *MODEL_CELL_KEYS])


def _model_cells(ads: DataFrame, t: Tables, keys: list[str]) -> DataFrame:
    totals = packed_totals(ads, t)
    km = t.dimension("km_class").select("km_class_id", F.col("name").alias("km_range")).distinct()
    hp = t.dimension("hp_class").select("hp_class_id", F.col("name").alias("hp_range")).distinct()
    trans = label_names(t, "transmission_type", "transmission_type_id", "transmission_type")
    fuel = label_names(t, "fuel_type", "fuel_type_id", "fuel_type")
    labelled = (totals
                .join(km, "km_class_id", "inner")
                .join(hp, "hp_class_id", "inner")
                .join(trans, "transmission_type_key", "inner")
                .join(fuel, "fuel_type_key", "inner"))
    return unpacked(labelled).select(*keys, rounded_ratio("price_sum", "price_points").alias("price"))
