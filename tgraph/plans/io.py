"""Table access and result writing shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tgraph.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The caller's output folder, or a fresh one below the session's checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)
