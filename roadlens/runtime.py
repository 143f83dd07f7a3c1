"""Session-level helpers: where jobs may write, and size-checked broadcasts.

Jobs that must materialise output (sinks, stream checkpoints, lineage cuts) write under the
shared folder the cluster names in ``spark.checkpoint.dir``. The setting is read from the session;
only a local session without it (a test or a laptop run) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table (rows) that joins may broadcast after counting it.
DEFAULT_BROADCAST_ROWS = 200_000
# Spark's setting that removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local folder only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for job output")
    root = tempfile.mkdtemp(prefix="roadlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared root, for one run of ``job``."""
    return f"{shared_root(spark)}/roadlens/{job}/run-{uuid.uuid4().hex}"


def saved(df: DataFrame, step: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files every executor can read, so a lost executor costs only its
    own tasks, and a table used several times is computed once. With
    ``free_shuffles`` the shuffle files behind it go as soon as it is written, not when the driver
    next collects garbage.
    """
    path = f"{new_run_dir(df.sparkSession, step)}/rows"
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    if free_shuffles:
        conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles:
            conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unmarked.

    The lookup is persisted and counted first, so the size is known rather than assumed; a larger
    lookup falls back to a shuffle join (with AQE's skew handling) instead of overloading executors.
    """
    df = df.persist()
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.unpersist()
