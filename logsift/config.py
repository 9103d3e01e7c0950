"""Where jobs keep what they write.

Jobs that write tables or files (exports, the raw and curated tables, stream
checkpoints) put them under one root folder on a file system every executor
can reach.  The root is the session setting ``logsift.work.dir`` or, when that
is unset, ``<spark.checkpoint.dir>/logsift``.  Each run takes a fresh
sub-folder, so runs never overwrite each other's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "logsift.work.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A single-machine session
    (``local[...]`` master) without it gets a fresh folder on that machine,
    which all its executor threads share.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        import tempfile

        value = tempfile.mkdtemp(prefix="logsift-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``spark.checkpoint.dir`` active for ``DataFrame.checkpoint``."""
    path = checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def saved(frame: DataFrame) -> DataFrame:
    """These rows, written to the checkpoint folder and read from there.

    Unlike after a plain ``checkpoint``, the shuffled data behind them leaves
    the disks at once, so a job of many steps holds that of one step at a time.
    """
    spark = frame.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return frame.select("*").checkpoint()  # a new query, as the setting is read when one is made
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def work_root(spark: SparkSession) -> str:
    value = spark.conf.get(WORK_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/logsift"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"
