"""A Parquet table replaced one partition value at a time, with atomic commits.

Plain Parquet folders cannot replace one make's files atomically, and this
library never deletes files it did not create in the same run.  So every
build writes into a fresh folder::

    <root>/data/build_id=<uuid>/<partition>=<value>/part-*.parquet

and then commits a single small JSON file under ``<root>/commits/`` listing,
for every partition value it rebuilt, the build that now holds it and its
row count (0 for a value that became empty).  Readers consult the latest
commit per value and read only those folders, so

* a reader never sees a half-written build: its commit is written last, as a
  single file, and folders without a commit are ignored;
* rebuilding one value leaves the others' files and commits untouched;
* a run that stopped midway left no commit for the values it did not finish,
  which therefore count as unfinished and are rebuilt by the next run.

Commits also carry free-form metadata (a watermark, a streaming batch id) so
that a state change and the data it describes commit together.

``compact`` gathers values whose rows lie in several builds into one build and all
current entries into one commit.  Superseded folders stay readable for a retention
time.  After that, a run removes those that it wrote itself and names the others for
an operator to remove.  One writer at a time works on a store.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("partition_value", T.LongType()),
    T.StructField("build_id", T.StringType()),
    T.StructField("built_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("meta", T.StringType()),
])

START_SCHEMA = T.StructType([
    T.StructField("build_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("partition_value", T.LongType()),
])

# How many files a task may write at the same time.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Builds are written once and read often, and superseded ones stay for a while.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Entry:
    """The committed build of one partition value."""

    partition_value: int
    build_id: str | None
    built_at: datetime
    rows: int
    committed_at: datetime | None = None


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class PartitionedStore:
    """A table under ``root`` partitioned by one ``bigint`` column."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition: str = "make_id", sort_within: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition = partition
        self.sort_within = sort_within
        self.written: set[str] = set()

    # -- layout ---------------------------------------------------------------
    @property
    def data_root(self) -> str:
        return f"{self.root}/data"

    @property
    def commit_root(self) -> str:
        return f"{self.root}/commits"

    @property
    def start_root(self) -> str:
        return f"{self.root}/starts"

    def _read_json(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return (self.spark.read.schema(schema).option("recursiveFileLookup", "true")
                    .json(path))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    # -- commits --------------------------------------------------------------
    def commits(self) -> DataFrame:
        return self._read_json(self.commit_root, COMMIT_SCHEMA)

    def manifest(self) -> dict[int, Entry]:
        """Latest committed entry per partition value (one row per value)."""
        order = F.struct("committed_at", "commit_id")
        latest = (self.commits().where(F.col("partition_value").isNotNull())
                  .groupBy("partition_value")
                  .agg(F.max_by(F.struct("build_id", "built_at", "rows", "committed_at"),
                                order).alias("e")))
        return {r["partition_value"]: Entry(r["partition_value"], r["e"]["build_id"],
                                            r["e"]["built_at"], r["e"]["rows"],
                                            r["e"]["committed_at"])
                for r in latest.collect()}

    def state(self) -> dict:
        """Metadata of the latest commit, or an empty dict."""
        row = (self.commits().orderBy(F.desc("committed_at"), F.desc("commit_id"))
               .select("meta").first())
        return json.loads(row["meta"]) if row and row["meta"] else {}

    def _append_json(self, folder: str, rows: list, schema: T.StructType) -> None:
        name = f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
        (self.spark.createDataFrame(rows, schema).coalesce(1)
             .write.json(f"{folder}/{name}"))
        self.written.add(f"{folder}/{name}")

    def commit(self, entries: list[tuple[int, str | None, int]], built_at: datetime,
               meta: dict | None = None) -> None:
        """Atomically publish ``(value, build_id, rows)`` entries and metadata."""
        self.publish([Entry(int(v), b, built_at, int(n)) for v, b, n in entries], built_at, meta)

    def publish(self, entries: list[Entry], built_at: datetime, meta: dict | None) -> None:
        """Commit ``entries`` with their own build times; ``built_at`` is for a commit without any."""
        commit_id = uuid.uuid4().hex
        now = utc_now()
        meta_text = json.dumps(meta or {}, default=str)
        rows = [(commit_id, now, e.partition_value, e.build_id, e.built_at, e.rows, meta_text) for e in entries]
        if not rows:
            rows = [(commit_id, now, None, None, built_at, 0, meta_text)]
        self._append_json(self.commit_root, rows, COMMIT_SCHEMA)

    def unfinished(self) -> set[int]:
        """Values whose latest started build never committed, and that no
        commit has published since (by wall-clock commit time)."""
        starts = self._read_json(self.start_root, START_SCHEMA)
        commits = self.commits().select("build_id", "partition_value").distinct()
        open_starts = starts.join(commits, ["build_id", "partition_value"], "left_anti")
        latest_start = open_starts.groupBy("partition_value").agg(
            F.max("started_at").alias("started_at"))
        manifest = self.manifest()
        out = set()
        for r in latest_start.collect():
            entry = manifest.get(r["partition_value"])
            if entry is None or entry.committed_at < r["started_at"]:
                out.add(r["partition_value"])
        return out

    # -- data -----------------------------------------------------------------
    def write(self, df: DataFrame, values: list[int], built_at: datetime | None = None,
              meta: dict | None = None, in_order: bool = False) -> None:
        """Write ``df`` (rows of ``values`` only) as a new build and commit it.

        Every value in ``values`` is published, with 0 rows when ``df`` holds
        none of it, so a value that became empty stops being read.  Rows are
        rebalanced on the partition column before the write: AQE splits a hot
        value's partition into several and merges small ones, so files stay
        well sized without a sampling pass over the input.  Within a task rows
        are sorted by ``sort_within`` so readers can skip row groups.  Rows
        that come ``in_order`` are written as they are (see ``write_build``).
        """
        built_at = built_at or utc_now()
        build_id = uuid.uuid4().hex
        values = sorted({int(v) for v in values})
        if values:
            self._append_json(self.start_root,
                              [(build_id, utc_now(), v) for v in values], START_SCHEMA)
        _, counts = self.write_build(df, build_id, in_order=in_order)
        stray = set(counts) - set(values)
        if stray:
            raise ValueError(f"rows for values outside the build: {sorted(stray)[:10]}")
        self.commit([(v, build_id, counts.get(v, 0)) for v in values], built_at, meta)

    def write_build(self, df: DataFrame, build_id: str | None = None, placed: bool = False,
                    in_order: bool = False) -> tuple[str, dict[int, int]]:
        """Write the files of a build; its id and the number of rows of each value in it.

        Readers don't see it before it is committed.  Rows that are ``placed`` already,
        few values to a task, are not shuffled again, and those ``in_order`` not sorted either.
        """
        build_id = build_id or uuid.uuid4().hex
        path = f"{self.data_root}/build_id={build_id}"
        if in_order:
            self._write_in_order(df, path)
        else:
            ordered = ((df if placed else df.hint("rebalance", self.partition))
                       .sortWithinPartitions(self.partition, *self.sort_within))
            ordered.write.partitionBy(self.partition).parquet(path, compression=COMPRESSION)
        self.written.add(path)
        try:
            written = self.spark.read.parquet(path)
            return build_id, {r[self.partition]: r["count"]
                              for r in written.groupBy(self.partition).count().collect()}
        except AnalysisException:
            return build_id, {}

    def _write_in_order(self, rows: DataFrame, path: str) -> None:
        """Write rows as they come.  Spark would sort them by partition value once more,
        unless a task may keep the files of several values open."""
        before = self.spark.conf.get(OPEN_FILES, None)
        self.spark.conf.set(OPEN_FILES, "100")
        try:
            rows.write.partitionBy(self.partition).parquet(path, compression=COMPRESSION)
        finally:
            if before is None:
                self.spark.conf.unset(OPEN_FILES)
            else:
                self.spark.conf.set(OPEN_FILES, before)

    def remove_build(self, build_id: str) -> None:
        """Remove a build that this object wrote and no commit names."""
        self._remove(f"{self.data_root}/build_id={build_id}")

    def _remove(self, folder: str) -> None:
        if folder not in self.written:
            raise ValueError(f"{folder} was not written in this run")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def read(self, values: list[int] | None = None) -> DataFrame:
        """The committed rows, optionally of some partition values only."""
        manifest = self.manifest()
        wanted = manifest.keys() if values is None else [v for v in values if v in manifest]
        return self._read_folders([(manifest[v].build_id, v) for v in sorted(wanted) if manifest[v].rows > 0])

    def read_build(self, build_id: str, values: list[int]) -> DataFrame:
        """The rows of some values in a build, committed or not."""
        return self._read_folders([(build_id, v) for v in values])

    def _read_folders(self, folders: list[tuple[str, int]]) -> DataFrame:
        paths = [f"{self.data_root}/build_id={b}/{self.partition}={v}" for b, v in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        read_schema = T.StructType(list(self.schema.fields)
                                   + [T.StructField("build_id", T.StringType())])
        return (self.spark.read.schema(read_schema).option("basePath", self.data_root)
                .parquet(*paths).select(*self.schema.fieldNames()))

    # -- compaction -----------------------------------------------------------
    def compact(self, owner: Callable[[int], int] = int) -> None:
        """Leave one current build per ``owner`` of values, and one commit with all entries.

        Rows, build times and metadata stay.  The new build counts only once its commit
        is written, so a run that stops before changes nothing.  Values with an
        unfinished build are left to the run that finishes them.
        """
        unfinished = self.unfinished()
        entries = {v: e for v, e in self.manifest().items() if v not in unfinished}
        builds = defaultdict(set)
        for value, entry in entries.items():
            if entry.rows:
                builds[owner(value)].add(entry.build_id)
        moved = [v for v, e in entries.items() if e.rows and len(builds[owner(v)]) > 1]
        if not moved and len({e.committed_at for e in entries.values()}) < 2:
            return
        build_id = uuid.uuid4().hex
        # Stored files are in order, so they are copied without another shuffle or sort.
        counts = self.write_build(self.read(moved), build_id, True, True)[1] if moved else {}
        if any(counts.get(v) != entries[v].rows for v in moved):
            raise ValueError("the new build does not hold the rows of those that it replaces")
        folded = [replace(e, build_id=build_id if v in counts else e.build_id if e.rows else None)
                  for v, e in sorted(entries.items())]
        self.publish(folded, utc_now(), self.state())

    def expired(self, retention_seconds: int, now: datetime | None = None) -> list[str]:
        """Folders of builds and commits that were superseded at least so long ago."""
        limit = (now or utc_now()) - timedelta(seconds=retention_seconds)
        later = Window.partitionBy("partition_value").orderBy("committed_at", "commit_id")
        records = (self.commits().withColumn("commit", F.element_at(F.split(F.input_file_name(), "/"), -2))
                   .withColumn("needed", F.coalesce(F.lead("committed_at").over(later) > F.lit(limit), F.lit(True))))
        unneeded = lambda name: [r[name] for r in records.where(F.col(name).isNotNull()).groupBy(name)
                                 .agg(F.max("needed").alias("needed")).where("NOT needed").orderBy(name).collect()]
        # Builds come first: a commit record is what names them, should the removal stop midway.
        return ([f"{self.data_root}/build_id={b}" for b in unneeded("build_id")]
                + [f"{self.commit_root}/{c}" for c in unneeded("commit")])

    def remove_expired(self, retention_seconds: int, now: datetime | None = None) -> list[str]:
        """Remove the expired folders that this object wrote; return the others."""
        others = []
        for folder in self.expired(retention_seconds, now):
            if folder in self.written:
                self._remove(folder)
            else:
                others.append(folder)
        return others
