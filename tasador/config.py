"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around.  AQE re-plans joins and coalesces
# shuffle partitions at run time; skew-join splitting handles a hot make.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tasador",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The standing folder, shared by all machines, where jobs keep their tables.

    It is the folder that ``spark.checkpoint.dir`` names, so every session of a
    cluster finds the same tables.  A session on one machine may leave the
    setting out; it then uses the SQL warehouse folder.  On a cluster a missing
    setting is an error: a local folder would differ from machine to machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not runs_on_one_machine(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tasador"
    return root.rstrip("/")


def runs_on_one_machine(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared root for one run's output tables."""
    return f"{shared_root(spark)}/tasador/{kind}/run-{uuid.uuid4().hex}"


def standing_folder(spark: SparkSession, kind: str, location: str) -> str:
    """The folder of one kind of table about the data at ``location``; later runs find it again."""
    key = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/tasador/{kind}/{key}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and go on from the files.

    Later steps then survive the loss of executors without recomputing what
    came before, and a loop's plan stays short.  Spark removes the files once
    the result is no longer referenced, where it is set to do so.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not runs_on_one_machine(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        spark.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-"))
    return df.checkpoint()
