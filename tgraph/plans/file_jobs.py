"""Whole jobs that start from text files: triangle counts of temporal edge files, and community
detection from an edge list and a list of titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tgraph.operators import community as C
from tgraph.operators import static_graph as SG
from tgraph.operators import temporal as T
from tgraph.plans.io import output_dir, write_table
from tgraph.sources import static as S
from tgraph.sources import temporal as ST


def edge_file_triangle_report(spark: SparkSession, folder: str, out_dir: str | None = None,
                              lo: int = T.REFERENCE_WINDOW[0], hi: int = T.REFERENCE_WINDOW[1]) -> DataFrame:
    """Per edge file of ``folder`` (see :func:`tgraph.sources.temporal.read_temporal_edge_text`): its
    comments, malformed lines and edges, and the triangles of its edges that are jointly valid in
    [lo, hi]. The edges and, with their file name, the malformed lines are written as tables."""
    out = output_dir(spark, out_dir, "edge-files")
    write_table(ST.read_temporal_edge_text(spark, folder), f"{out}/lines", partition_by=["kind"])
    lines = spark.read.schema("file_name string, line string, src long, dst long, t_start long, t_end long, kind string").parquet(f"{out}/lines")
    count = lambda kind: F.count_if(F.col("kind") == kind)
    files = lines.groupBy("file_name").agg(
        count("comment").alias("comments"), count("malformed").alias("malformed"), count("edge").alias("edges"))
    met = lines.where((F.col("kind") == "edge") & (F.col("src") != F.col("dst")) & (F.col("t_start") <= F.col("t_end"))
                      & (F.col("t_start") <= hi) & (F.col("t_end") >= lo))
    rows = met.select("file_name", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                      F.greatest("t_start", F.lit(lo)).alias("t_start"), F.least("t_end", F.lit(hi)).alias("t_end"))
    found = T.joint_triangles_of(rows, group=("file_name",)).groupBy("file_name").agg(F.count(F.lit(1)).alias("triangles"))
    return files.join(found, "file_name", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)))


def community_job_from_files(spark: SparkSession, edge_path: str, title_path: str, out_dir: str | None = None,
                             max_retries: int = 5, threshold: float = 0.01) -> DataFrame:
    """Detect the communities of a tab-separated edge list and label them from ``id;title`` text.

    Writes the tables ``edges``, ``triangles`` (per vertex), ``communities`` (label per vertex), ``sizes``
    (of communities with more than one member) and ``rounds`` (WCC and seconds of each refinement round)
    and returns, per vertex, its community, the community's size, its triangles and its title."""
    out = output_dir(spark, out_dir, "community-run")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{out}/{name}"))

    edges = written(S.canonical_static_edges(S.read_static_edge_text(spark, edge_path)), "edges")
    triangles = written(SG.triangles_per_vertex(edges), "triangles")
    g = SG.prepare_graph(edges)
    res = C.refine(g, C.initial_partition(g), max_retries=max_retries, threshold=threshold)
    labels = written(C.with_singletons(g.vertices, res.labels), "communities")
    sizes = labels.groupBy("c_id").agg(F.count(F.lit(1)).alias("community_size"))
    written(sizes.where("community_size > 1"), "sizes")
    log = [(r["round"], r["wcc"], r["accepted"], r["seconds"]) for r in res.rounds]
    written(spark.createDataFrame([(0, res.initial_wcc, True, 0.0), *log], "round int, wcc double, accepted boolean, seconds double"), "rounds")
    titles = S.title_lookup(S.read_vertex_title_text(spark, title_path)).withColumnRenamed("id", "vertex")
    return labels.join(sizes, "c_id").join(triangles, "vertex").join(titles, "vertex", "left").select(
        "vertex", "c_id", "community_size", "triangles", "title")
