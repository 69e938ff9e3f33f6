"""Static edge sources for community detection, and vertex titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATIC_SCHEMA = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])
TITLE_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType())])


def read_static_edge_text(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``src dst`` text; what is no number, as in header or comment lines, becomes null."""
    return spark.read.option("sep", "\t").schema(STATIC_SCHEMA).csv(path)


def read_vertex_title_text(spark: SparkSession, path: str) -> DataFrame:
    """``id;title`` text. Titles in double quotes may hold ``;``, doubled quotes and line breaks, and keep
    their outer blanks; an empty title is null."""
    return spark.read.options(sep=";", quote='"', escape='"', multiLine=True).schema(TITLE_SCHEMA).csv(path)


def canonical_static_edges(df: DataFrame) -> DataFrame:
    """Simple undirected graph: null ends and self loops dropped, one row per pair a < b."""
    kept = df.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return kept.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def graph_vertices(edges: DataFrame, a: str = "a", b: str = "b", name: str = "vertex") -> DataFrame:
    """Distinct endpoints of an edge list."""
    return edges.select(F.col(a).alias(name)).union(edges.select(F.col(b).alias(name))).distinct()


def sample_first_edges(edges: DataFrame, n: int = 10000) -> DataFrame:
    """The n pairs smallest in (a, b) order: a deterministic top-n, not a random sample."""
    return edges.orderBy("a", "b").limit(int(n))


def title_lookup(titles: DataFrame) -> DataFrame:
    """One title per id: the smallest non-null title in binary order, null if none."""
    return titles.groupBy("id").agg(F.min("title").alias("title"))
