"""Access to the Parquet tables, and the schema rule that all text operators share."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tgraph.session import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only ``doc_id``, ``text`` (null as empty) and the named columns, so that further columns
    of the input never reach Python and cannot clash with an operator's own."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *more)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a long of its own for each row, also among equal rows: the number of the
    row's file, in the order of their names, above its place there. So it stays the same however often
    and in whatever parts the rows are read. Rows that don't come straight from files are written to
    some first."""
    place = [F.col("_metadata.file_path").alias("_row_file"), F.col("_metadata.row_index").alias("_row_place")]
    try:
        rows = docs.select("*", *place)
    except AnalysisException:
        rows = materialize(docs, "rows").select("*", *place)
    files = rows.select("_row_file").distinct().select("_row_file", F.row_number().over(Window.orderBy("_row_file")).alias("_file_number"))
    key = F.shiftleft(F.col("_file_number").cast("long"), 40) + F.col("_row_place")
    return rows.join(F.broadcast(files), "_row_file").select(*docs.columns, key.alias("row_key"))


def small_side(ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Rows of an id and at most a flag, marked for broadcast if there are no more than ``most`` of
    them (some 30 MB). A join with more is left to Spark, with the same result."""
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task. Python workers live on for later tasks,
    beside which what they hold back would count."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)
