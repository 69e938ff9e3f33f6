"""Temporal edge sources: rows ``src, dst, t_start, t_end`` with a closed validity interval.

The stored table is dirty (null ends, self loops, both orientations, repeats, reversed or
out-of-range intervals). Each reader here states exactly which rows it keeps; all of them are
plain filters and aggregates that Catalyst pushes into the Parquet scan where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tgraph.functions import intervals as iv

TEMPORAL_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("t_start", T.LongType()),
        T.StructField("t_end", T.LongType()),
    ]
)

#: So many rows can be grouped or sorted in one task within some 100 MB.
ROWS_PER_TASK = 250_000


def read_interval_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet temporal edge table."""
    return spark.read.parquet(path).select("src", "dst", "t_start", "t_end")


def read_temporal_edge_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of tab-separated edge files, one sub-folder ``file_name=<name>`` per file.

    Columns ``file_name, line, kind, src, dst, t_start, t_end``. ``kind`` is ``comment`` for lines that
    start with ``#``, ``edge`` for lines whose first four fields are integers (more fields are ignored),
    else ``malformed``; only edges have numbers."""
    lines = spark.read.schema("value string, file_name string").text(folder)
    fields = F.split("value", "\t", -1)
    number = lambda i: F.when(F.get(fields, F.lit(i)).rlike(r"\A[+-]?[0-9]+\z"), F.get(fields, F.lit(i)).try_cast("bigint"))
    names = TEMPORAL_SCHEMA.names
    read = lines.select("file_name", F.col("value").alias("line"), *(number(i).alias(n) for i, n in enumerate(names)))
    whole = F.lit(True)
    for n in names:
        whole = whole & F.col(n).isNotNull()
    kind = F.when(F.startswith("line", F.lit("#")), "comment").when(whole, "edge").otherwise("malformed")
    return read.withColumn("kind", kind)


def _pair(df: DataFrame) -> DataFrame:
    return df.withColumn("a", F.least("src", "dst")).withColumn("b", F.greatest("src", "dst"))


def by_pair(rows: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``rows`` with all rows of a pair in one task, and at most about ``ROWS_PER_TASK`` rows in each. What is then grouped
    or ordered within pairs needs no further shuffle, and its memory does not grow with the table."""
    tasks = max(rows.count() // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, a, b)


def undirected_rows(df: DataFrame) -> DataFrame:
    """Rows of the temporal graph (dst present, no self loop) as unordered pairs (a < b),
    intervals as stored (possibly null or reversed), multiplicity kept."""
    kept = df.where(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
    return _pair(kept).select("a", "b", "t_start", "t_end")


def valid_interval_rows(df: DataFrame) -> DataFrame:
    """Undirected rows whose interval holds at least one time unit, multiplicity kept."""
    return undirected_rows(df.where(iv.is_valid("t_start", "t_end")))


def load_interval_edges(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated load: (usable rows unchanged, quarantine with the first failing reason).

    Usable: dst, t_start, t_end present, src != dst, t_start <= t_end. Out-of-range values
    are kept. Reasons, in order of precedence: null_field, self_loop, reversed_interval.
    """
    reason = (
        F.when(
            F.col("src").isNull() | F.col("dst").isNull() | F.col("t_start").isNull() | F.col("t_end").isNull(),
            F.lit("null_field"),
        )
        .when(F.col("src") == F.col("dst"), F.lit("self_loop"))
        .when(F.col("t_start") > F.col("t_end"), F.lit("reversed_interval"))
    )
    tagged = df.select("src", "dst", "t_start", "t_end", reason.alias("reason"))
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return usable, quarantine


def canonical_interval_edges(df: DataFrame) -> DataFrame:
    """One row per distinct (a, b, t_start, t_end): loops and null ends dropped, orientations
    and repeats collapsed, parallel intervals of one pair kept apart, values unclamped."""
    rows = undirected_rows(df.where(F.col("t_start").isNotNull() & F.col("t_end").isNotNull()))
    return rows.distinct()


def hull_interval_edges(df: DataFrame) -> DataFrame:
    """One row per unordered pair; interval = hull of its rows; n_rows = rows merged."""
    rows = undirected_rows(df.where(F.col("t_start").isNotNull() & F.col("t_end").isNotNull()))
    return rows.groupBy("a", "b").agg(
        F.min("t_start").alias("t_start"), F.max("t_end").alias("t_end"), F.count(F.lit(1)).alias("n_rows")
    )


def merge_intervals(rows: DataFrame, keys=("a", "b"), s: str = "t_start", e: str = "t_end") -> DataFrame:
    """Replace the valid intervals of each key by the maximal runs of time units they cover.

    Two intervals merge when they overlap or touch (integer time). The covered time set of each
    key is unchanged, and afterwards the intervals of one key are disjoint, so later joins on
    interval overlap emit at most one combination per shared run instead of one per row
    combination. Exact repeats are collapsed first by a partial aggregate, so a key with many
    copies does not load one task.
    """
    from pyspark.sql import Window

    keys = list(keys)
    distinct = rows.select(*keys, s, e).where(iv.is_valid(s, e)).distinct()
    w = Window.partitionBy(*keys).orderBy(s, e)
    prev_end = F.max(e).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = distinct.withColumn("_new", F.when(prev_end.isNull() | (F.col(s) > prev_end + 1), 1).otherwise(0))
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "_island").agg(F.min(s).alias(s), F.max(e).alias(e)).drop("_island")
