"""Session construction and shared storage locations.

Iterative jobs (community seeding, refinement, streaming state) cut their lineage by writing
reliable checkpoints, so they need a folder every executor can reach. That folder is taken
from the running session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
Only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app: str = "tgraph", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return (or create) a session with adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, creating a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative jobs need a shared folder reachable by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tgraph-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint root for job outputs and state."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and return a scan of it.

    Iterative jobs call this once per round. Unlike ``Dataset.checkpoint``, whose result keeps
    the size and constraint estimates of the plan it came from (so estimates compound from
    round to round until planning alone takes minutes), a file scan starts every round from
    the true file size and a one-node lineage. The files sit in the shared checkpoint folder,
    so a lost executor costs a re-read, never a recomputation of earlier rounds.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)  # a known schema saves a job that would read it
    out.scratch_folder = path
    return out


def discard(*frames: DataFrame) -> None:
    """Delete the folders that ``materialize`` wrote for these DataFrames, which can't be read any
    more. DataFrames of any other origin are left alone."""
    for df in frames:
        path = df.__dict__.pop("scratch_folder", None)
        if path:
            sc = df.sparkSession.sparkContext
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
