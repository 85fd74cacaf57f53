"""Tables that outlive a session sit in one standing folder; run folders are new each time."""

from __future__ import annotations

from tasador.config import checkpointed, new_run_folder, shared_root


def test_the_shared_root_does_not_change_between_sessions(spark):
    root = shared_root(spark)
    assert shared_root(spark.newSession()) == root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert root == (configured or spark.conf.get("spark.sql.warehouse.dir") + "/_tasador").rstrip("/")
    # Spark names a new random folder in each session for its own checkpoints.
    assert (spark.sparkContext.getCheckpointDir() or "none") not in root


def test_run_folders_are_new(spark):
    first, second = new_run_folder(spark, "trial"), new_run_folder(spark, "trial")
    assert first.startswith(shared_root(spark) + "/tasador/trial/run-") and first != second


def test_checkpointed_rows_are_the_same_rows(spark):
    df = spark.range(5).selectExpr("id", "id * 2 AS twice")
    assert sorted(checkpointed(df).collect()) == sorted(df.collect())
