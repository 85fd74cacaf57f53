"""Keep the cube, the model series, the model lists and the drop report current
while ad rows arrive as a stream.

The ad table is read with Structured Streaming's file source; the lookups
are static.  Each micro-batch goes through ``foreachBatch``:

1. its points are summed per cell (``packed_cell_totals``) and merged into
   the exact cell totals of ``IncrementalCube`` -- only the (make, period)
   parts the batch touches are rewritten, and a cell's price is always the
   rounded mean of all its points so far, never a mean of earlier rounded
   values;
2. the daily series and the model drop-down of the touched makes are
   recomputed from those cells and published;
3. the batch's dropped rows are appended to a quarantine table, from which
   the running report is counted.

Exactly once: Spark's checkpoint records which files each batch read, and
every store commit records the batch id it contains.  A batch replayed after
a restart finds its id already committed in a store and skips that store, so
nothing is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.operators.options import model_options_by_make
from tasador.plans.cube import cube_from_totals
from tasador.plans.dashboard import series_by_model
from tasador.plans.quality import dropped_ads, fault_counts
from tasador.plans.store import IncrementalCube, packed_cell_totals
from tasador.sources.schemas import AD_SCHEMA
from tasador.sources.store import PartitionedStore
from tasador.sources.tables import (AD_TABLE, LOOKUPS, Tables, _stored_schema, ad_columns,
                                    ad_read_schema, load_dimension, table_path)

SERIES_SCHEMA = T.StructType([
    T.StructField("make_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("price", T.IntegerType()),
])
MODEL_OPTIONS_SCHEMA = T.StructType([
    T.StructField("make_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("position", T.IntegerType()),
])
QUARANTINE_SCHEMA = T.StructType(
    list(AD_SCHEMA.fields)
    + [T.StructField("faults", T.ArrayType(T.StructType([
        T.StructField("dimension", T.StringType()), T.StructField("reason", T.StringType())]))),
       T.StructField("batch_id", T.LongType())])

OUTPUTS = ("cells", "series", "model_options", "dropped")


def stream_ads(spark: SparkSession, location: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The ad table as a stream of new files, under its declared schema.

    ``location``'s table may be one Parquet file or a folder of them; new
    files added to the folder arrive as later batches.
    """
    path = table_path(location, AD_TABLE)
    stored = _stored_schema(spark, path)
    reader = spark.readStream.schema(ad_read_schema(stored))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    name = path.rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        # The table is a single file: watch its folder for that name only.
        reader = reader.option("pathGlobFilter", name)
        source = path.rsplit("/", 1)[0]
    else:
        source = path
    return reader.parquet(source).select(*ad_columns(stored))


@dataclass
class CubeStreamStores:
    """The tables a cube stream maintains, under one root folder."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.cells = IncrementalCube(self.spark, f"{self.root}/cells")
        self.series = PartitionedStore(self.spark, f"{self.root}/series", SERIES_SCHEMA,
                                       "make_id", ("model", "day"))
        self.model_options = PartitionedStore(self.spark, f"{self.root}/model_options",
                                              MODEL_OPTIONS_SCHEMA, "make_id", ("model",))
        self.quarantine = PartitionedStore(self.spark, f"{self.root}/quarantine",
                                           QUARANTINE_SCHEMA, "batch_id")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    # Results -----------------------------------------------------------------
    def price_cube(self) -> DataFrame:
        return self.cells.cube()

    def series_by_model(self) -> DataFrame:
        return self.series.read()

    def model_options_by_make(self) -> DataFrame:
        return self.model_options.read()

    def dropped_rows(self) -> DataFrame:
        return self.quarantine.read()

    def dropped_report(self) -> DataFrame:
        return fault_counts(self.quarantine.read())


def _done(store: PartitionedStore, batch_id: int) -> bool:
    return store.state().get("last_batch", -1) >= batch_id


def process_batch(stores: CubeStreamStores, lookups: Tables, outputs: tuple[str, ...],
                  batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch to every maintained table, each at most once.

    The batch itself isn't kept between the steps: its files can be read again, and
    opened histories would take many times their room on disk.
    """
    t = Tables(ads=batch, **{n: lookups.dimension(n) for n in LOOKUPS})
    meta = {"last_batch": batch_id}
    touched = None
    if {"cells", "series", "model_options"} & set(outputs):
        delta = packed_cell_totals(t)
        if _done(stores.cells.store, batch_id):
            touched = sorted(r["make_id"] for r in delta.select("make_id").distinct().collect())
        else:
            touched = stores.cells.merge(delta, meta)
    if touched:
        if "series" in outputs and not _done(stores.series, batch_id):
            cube = cube_from_totals(stores.cells.make_totals(touched))
            stores.series.write(series_by_model(cube), touched, meta=meta)
        if "model_options" in outputs and not _done(stores.model_options, batch_id):
            stores.model_options.write(model_options_by_make(stores.cells.make_parts(touched)), touched, meta=meta)
    if "dropped" in outputs and batch_id not in stores.quarantine.manifest():
        rows = dropped_ads(t).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        stores.quarantine.write(rows, [batch_id], meta=meta)


def run_cube_stream(spark: SparkSession, location: str, root: str,
                    outputs: tuple[str, ...] = OUTPUTS,
                    max_files_per_trigger: int | None = None,
                    lookup_location: str | None = None) -> CubeStreamStores:
    """Process every ad file available now, then stop; rerunning resumes.

    Returns the stores, whose readers give the current results.
    """
    lookup_location = lookup_location or location
    lookups = Tables(ads=spark.createDataFrame([], AD_SCHEMA),
                     **{n: load_dimension(spark, lookup_location, n) for n in LOOKUPS})
    stores = CubeStreamStores(spark, root)
    query = (stream_ads(spark, location, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, batch_id: process_batch(stores, lookups, outputs,
                                                              df, batch_id))
             .option("checkpointLocation", stores.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return stores
