"""What the dashboard shows: daily series, bands, smoothed lines, chart rows.

Single-selection plans filter one make's cube (the make filter reaches the
ad scan) and aggregate at most a few hundred days.  The ``*_by_model`` plans
and ``all_selection_series`` compute every series in one job: one aggregate
keyed by (series, day), then windows partitioned by series, whose partitions
hold at most one row per day however hot a model is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.config import new_run_folder
from tasador.functions.numeric import truncated_mean
from tasador.operators.selection import LEVELS, Selection, cascade_filter
from tasador.operators.series import (chart_rows, daily_mean, ordered_by_day, price_band,
                                      smooth, with_axis_label)
from tasador.plans.catalog import make_id_for_name
from tasador.plans.cube import price_cube, selected_cube
from tasador.sources.tables import Tables

BY_MODEL = ("make_id", "model")


def series_for(cube: DataFrame, selection: Selection) -> DataFrame:
    """Daily series of a selection over a cube (all makes or just its own)."""
    return ordered_by_day(daily_mean(cascade_filter(cube, selection)))


def daily_price_series(t: Tables, selection: Selection) -> DataFrame:
    """The chart line: mean of the selected cells per day, truncated, by day."""
    return ordered_by_day(daily_mean(selected_cube(t, selection)))


def price_band_for(t: Tables, selection: Selection) -> DataFrame:
    return price_band(daily_mean(selected_cube(t, selection)))


def smoothed_series(t: Tables, selection: Selection) -> DataFrame:
    series = daily_mean(selected_cube(t, selection))
    return smooth(series).orderBy("day")


def labelled_series(t: Tables, selection: Selection) -> DataFrame:
    return with_axis_label(daily_price_series(t, selection))


def dashboard_view(t: Tables, make_name: str | None, selection: Selection) -> DataFrame:
    """Chart rows for a make name and drill-down choices.

    The name must match exactly one make id.  Until a model is chosen there
    is no series, so the result is empty.
    """
    make_id = make_id_for_name(t, make_name)
    selection = selection.with_levels(make_id=make_id)
    cube = selected_cube(t, selection)
    if not selection.applied_levels():
        cube = cube.where(F.lit(False))
    series = daily_mean(cube)
    return chart_rows(series).orderBy(F.asc_nulls_first("day"))


def series_by_model(cube: DataFrame) -> DataFrame:
    """Daily series of every (make id, model label) pair in one job."""
    return daily_mean(cube.where(F.col("model").isNotNull()), by=BY_MODEL)


def band_by_model(cube: DataFrame) -> DataFrame:
    return price_band(series_by_model(cube), by=BY_MODEL)


def smoothed_by_model(cube: DataFrame) -> DataFrame:
    return smooth(series_by_model(cube), by=BY_MODEL)


def chart_data_by_model(cube: DataFrame) -> DataFrame:
    """Price, smoothed line, axis label and band for every model's series."""
    return chart_rows(series_by_model(cube), by=BY_MODEL)


CHART_SCHEMA = T.StructType([
    T.StructField("make_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("price", T.IntegerType()),
    T.StructField("smoothed", T.DoubleType()), T.StructField("label", T.StringType()),
    T.StructField("band_low", T.DoubleType()), T.StructField("band_high", T.DoubleType()),
])


def write_chart_data(cube: DataFrame, path: str | None = None) -> DataFrame:
    """Write the chart rows of every model as a table, partitioned by make
    (rebalanced first so each make gets a few well-sized files), and read it
    back."""
    spark = cube.sparkSession
    path = path or new_run_folder(spark, "chart_data")
    (chart_data_by_model(cube).hint("rebalance", "make_id")
        .write.partitionBy("make_id").parquet(path))
    return spark.read.schema(CHART_SCHEMA).parquet(path).select(*CHART_SCHEMA.fieldNames())


def all_selection_series(cube: DataFrame) -> DataFrame:
    """The series of every reachable selection, at every depth, in one pass.

    A cell counts for one selection per depth, down to its first NULL level, as a NULL
    is not a selection.  All of them share the cell's make, model and day.  Cells are
    therefore shuffled once by these, before they are repeated for each depth.
    """
    reach = F.lit(len(LEVELS))
    for depth, level in reversed([*enumerate(LEVELS)]):
        reach = F.when(F.col(level).isNull(), F.lit(depth)).otherwise(reach)
    # More partitions than usual, since every cell becomes several rows in memory.
    partitions = int(cube.sparkSession.conf.get("spark.sql.shuffle.partitions")) * len(LEVELS)
    cells = (cube.where(F.col(LEVELS[0]).isNotNull()).select("make_id", *LEVELS, "day", "price")
             .repartition(partitions, "make_id", LEVELS[0], "day"))
    chosen = cells.select("*", F.explode(F.sequence(F.lit(1), reach)).alias("depth")).select(
        "make_id", LEVELS[0], *[F.when(F.col("depth") > i, F.col(level)).alias(level)
                                for i, level in enumerate(LEVELS) if i], "depth", "day", "price")
    return chosen.groupBy("make_id", *LEVELS, "depth", "day").agg(truncated_mean("price").alias("price"))


def make_daily_price(cube: DataFrame) -> DataFrame:
    """Per make and day, the mean over all its cells, each cell once."""
    return daily_mean(cube, by=("make_id",))


def overall_daily_price(cube: DataFrame) -> DataFrame:
    """Market-wide line: per day, the mean over every cell, by day."""
    return ordered_by_day(daily_mean(cube))
