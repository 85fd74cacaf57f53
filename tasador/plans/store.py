"""The stored price cube: build per make, reuse while fresh, merge late rows.

``CubeStore`` keeps the cube as a table partitioned by ``make_id`` and records
each make's build time.  A make younger than the freshness limit (one hour by
default) is served as stored; a stale, missing or unfinished make is rebuilt
from the current tables in one job with the other makes that need it, and
published atomically (see ``tasador.sources.store``).

``IncrementalCube`` keeps exact cell totals (sum and count of prices) rather
than rounded means, so rows tracked after its last run can be merged in:
only the (make, period) parts those rows touch are rewritten, every touched
cell gets the exact mean of all its points, untouched cells keep their
stored values.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.operators.selection import Selection, cascade_filter
from tasador.operators.series import daily_mean, ordered_by_day
from tasador.plans.cube import (ATTRIBUTE_COLUMNS, MAKE_YEAR, attach_labels, cube_from_totals,
                                packed_totals, summed_by_day, tasks_for, unpacked)
from tasador.sources.schemas import CELL_TOTALS_SCHEMA, CUBE_SCHEMA
from tasador.sources.store import PartitionedStore, utc_now
from tasador.sources.tables import Tables

FRESH_SECONDS = 3600
# Within a make, stored rows are sorted by model and day so a reader that
# filters on them skips row groups.
STORE_SORT = ("model", "day")


def make_ids(t: Tables) -> list[int]:
    """Every make id of the make lookup (a small, bounded list)."""
    return [r["make_id"] for r in
            t.make.select("make_id").where(F.col("make_id").isNotNull()).distinct().collect()]


def cube_in_order(t: Tables, ads: DataFrame) -> DataFrame:
    """The cube of some ads, few makes to a task and in the order in which it is stored.

    The years of a combination are sorted before their days are opened, as cells take
    many times the room.
    """
    packed = attach_labels(packed_totals(ads, t, MAKE_YEAR), t)
    return cube_from_totals(unpacked(packed.sortWithinPartitions("make_id", "model", "year_of_day")))


class CubeStore:
    """The price cube stored by make with per-make build times."""

    def __init__(self, spark: SparkSession, root: str, fresh_seconds: int = FRESH_SECONDS):
        self.store = PartitionedStore(spark, root, CUBE_SCHEMA, "make_id", STORE_SORT)
        self.fresh_seconds = fresh_seconds

    def is_fresh(self, entry, now: datetime) -> bool:
        return entry is not None and now - entry.built_at < timedelta(seconds=self.fresh_seconds)

    def stale_makes(self, requested: list[int], now: datetime) -> list[int]:
        """Requested makes that are missing, unfinished or older than the limit."""
        manifest = self.store.manifest()
        unfinished = self.store.unfinished()
        return sorted(m for m in requested
                      if m in unfinished or not self.is_fresh(manifest.get(m), now))

    def materialize(self, t: Tables, make_id: int | None = None, force: bool = False,
                    now: datetime | None = None) -> DataFrame:
        """Rebuild ``make_id`` (default: every make) unless fresh; return the table.

        Stale makes are rebuilt together in one job; fresh ones are kept.
        """
        now = now or utc_now()
        known = set(self.store.manifest())
        requested = [make_id] if make_id is not None else sorted(set(make_ids(t)) | known)
        rebuild = requested if force else self.stale_makes(requested, now)
        if rebuild:
            ads = t.ads if make_id is None and len(rebuild) == len(requested) \
                else t.ads.where(F.col("make_id").isin(rebuild))
            self.store.write(cube_in_order(t, ads), rebuild, built_at=now, in_order=True)
        return self.read()

    def refresh(self, t: Tables, now: datetime | None = None) -> DataFrame:
        """Finish whatever a stopped run left: rebuild unfinished and stale makes."""
        return self.materialize(t, now=now)

    def read(self, make_ids_: list[int] | None = None) -> DataFrame:
        return self.store.read(make_ids_)

    def make_cube(self, t: Tables, make_id: int, now: datetime | None = None) -> DataFrame:
        """The stored cube of one make, rebuilt first if missing or stale."""
        now = now or utc_now()
        if self.stale_makes([make_id], now):
            self.materialize(t, make_id, force=True, now=now)
        return self.read([make_id])

    def daily_price_series(self, t: Tables, selection: Selection,
                           now: datetime | None = None) -> DataFrame:
        """The dashboard series read from the stored make, not from the ads."""
        cube = self.make_cube(t, selection.make_id, now)
        return ordered_by_day(daily_mean(cascade_filter(cube, selection)))


# The incremental cube is stored in (make, period) parts so that new rows
# rewrite only the periods they touch: part = make_id * PART_SPAN + period
# index (0 for a NULL day; calendar years counted from 1900, clipped into the
# span, which keeps every part inside its make's range).
PART_SPAN = 10_000
#
# A stored row holds all cells that one combination of attributes has in a year, so
# that ids and labels are shuffled and written once a year instead of once a day.
CELL_PART_SCHEMA = T.StructType(
    [f for f in CELL_TOTALS_SCHEMA.fields if f.name not in ("day", "price_sum", "price_points")]
    + [T.StructField("days", T.ArrayType(T.DateType())), T.StructField("price_sums", T.ArrayType(T.LongType())),
       T.StructField("price_points", T.ArrayType(T.LongType())), T.StructField("cell_part", T.LongType())])


def cell_part(make_id: str = "make_id", year_of_day: str = "year_of_day") -> Column:
    period = F.col(year_of_day) - F.lit(1900) + F.lit(1)
    index = F.coalesce(F.least(F.greatest(period, F.lit(1)), F.lit(PART_SPAN - 1)), F.lit(0))
    return F.col(make_id) * F.lit(PART_SPAN) + index.cast(T.LongType())


def part_make(part: int) -> int:
    return part // PART_SPAN


def packed_cell_totals(t: Tables, ads: DataFrame | None = None) -> DataFrame:
    """The exact cell totals of some ads (default: all), packed and placed as they are stored."""
    totals = attach_labels(packed_totals(t.ads if ads is None else ads, t, MAKE_YEAR), t)
    return totals.withColumn("cell_part", cell_part()).select(*CELL_PART_SCHEMA.fieldNames())


class IncrementalCube:
    """Exact cell totals kept current by merging newly tracked rows.

    Cells are stored in (make, period) parts: merging a batch rewrites only
    the parts its cells fall in, however large the rest of the make is.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.untimed_root = f"{root.rstrip('/')}/untimed"
        self.store = PartitionedStore(spark, root, CELL_PART_SCHEMA, "cell_part", ("model",))

    def state(self) -> dict:
        return self.store.state()

    def build(self, t: Tables, cutoff: datetime) -> None:
        """Start the store from the ad rows tracked at or before ``cutoff``."""
        # Kept as an instant, since sessions may run in different time zones.
        through = self.spark.range(1).select(F.unix_micros(F.lit(cutoff).cast("timestamp"))).first()[0]
        ads = t.ads.where(F.col("tracked_at") <= F.lit(cutoff))
        build_id, rows = self.store.write_build(packed_cell_totals(t, ads), placed=True)
        self.store.commit([(p, build_id, n) for p, n in rows.items()], utc_now(),
                          {"merged_through_micros": through, "untimed": []})

    def merge(self, delta: DataFrame, meta: dict) -> list[int]:
        """Add ``delta``, packed cell totals, into the stored cells of the parts it touches.

        The delta is computed once, into a build of its own.  Parts without stored rows
        take it as it is; in the others, old and new totals of a cell are summed.  All
        are published with ``meta`` in one commit.  Returns the touched makes.
        """
        new_build, new_rows = self.store.write_build(delta, placed=True)
        if not new_rows:
            return []
        stored = self.store.manifest()
        shared = sorted(p for p in new_rows if p in stored and stored[p].rows)
        entries = {p: (p, new_build, n) for p, n in new_rows.items()}
        if shared:
            both = self.store.read(shared).unionByName(self.store.read_build(new_build, shared))
            merged = summed_by_day(both.repartition(tasks_for(both, "days"), "make_id", "year", "cell_part"),
                                   [*ATTRIBUTE_COLUMNS, "cell_part"])
            build_id, rows = self.store.write_build(merged.select(*CELL_PART_SCHEMA.fieldNames()), placed=True)
            entries |= {p: (p, build_id, n) for p, n in rows.items()}
        self.store.commit(list(entries.values()), utc_now(), meta)
        if len(shared) == len(new_rows):
            self.store.remove_build(new_build)
        return sorted({part_make(p) for p in new_rows})

    def make_parts(self, makes: list[int]) -> DataFrame:
        """The stored rows of some makes, one per attribute combination and part."""
        wanted = set(makes)
        return self.store.read([p for p in self.store.manifest() if part_make(p) in wanted])

    def make_totals(self, makes: list[int]) -> DataFrame:
        """Stored cell totals of some makes: every part in their ranges."""
        return unpacked(self.make_parts(makes)).drop("cell_part")

    def untimed_surplus(self, ads: DataFrame, merged: list[str]) -> DataFrame:
        """Rows without a tracking time that no earlier merge has taken.

        Such rows cannot be placed after a watermark.  Each merge therefore leaves
        the hash and number of those it took; only rows beyond that number are new.
        """
        rows = ads.where(F.col("tracked_at").isNull()).withColumn("row_hash", F.xxhash64(*ads.columns))
        rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("row_hash").orderBy("row_hash")))
        if not merged:
            return rows
        taken = (self.spark.read.parquet(*[f"{self.untimed_root}/{name}" for name in merged])
                 .groupBy("row_hash").agg(F.sum("taken").alias("taken")))
        return rows.join(taken, "row_hash", "left").where("copy > coalesce(taken, 0)").drop("taken")

    def upsert(self, t: Tables) -> list[int]:
        """Merge every ad row not yet merged: those tracked after the watermark, and
        new ones without a tracking time.  A rerun with no new rows changes nothing."""
        state = self.state()
        if "merged_through_micros" not in state:
            raise ValueError("the incremental cube has not been built yet")
        through, merged = state["merged_through_micros"], state["untimed"]
        late = t.ads.where(F.col("tracked_at") > F.timestamp_micros(F.lit(through)))
        latest = late.agg(F.max(F.unix_micros("tracked_at"))).first()[0]
        name = f"run-{uuid.uuid4().hex}"
        surplus = self.untimed_surplus(t.ads, merged).persist(StorageLevel.MEMORY_AND_DISK)
        surplus.groupBy("row_hash").agg(F.count("*").alias("taken")).write.parquet(f"{self.untimed_root}/{name}")
        meta = {"merged_through_micros": max(through, latest or through), "untimed": [*merged, name]}
        ads = late.unionByName(surplus.select(*t.ads.columns))
        try:
            return self.merge(packed_cell_totals(t, ads), meta)
        finally:
            surplus.unpersist()

    def compact(self, retention_seconds: int = FRESH_SECONDS, now: datetime | None = None) -> list[str]:
        """Gather each make's parts in one build, and remove what this run wrote and no reader
        can still need.  Returns the expired folders of earlier runs, for an operator to remove."""
        self.store.compact(part_make)
        return self.store.remove_expired(retention_seconds, now)

    def totals(self) -> DataFrame:
        return unpacked(self.store.read()).drop("cell_part")

    def cube(self) -> DataFrame:
        """The stored cells as cube rows: exact mean, rounded half away from zero."""
        return cube_from_totals(self.totals())
