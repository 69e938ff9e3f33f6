"""Growth of a streamed graph by day, kept from what each batch changes.

Beside the merged graph, every batch writes what it added to each vertex on each day: triangles, pruned degree
and degree. A pair counts on the day its first row arrived, and a triangle on the day of its last pair.
The report sums those changes, so its cost follows the feed and not the number of batches, and it is the same
however the feed is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tgraph.functions import wcc as wf
from tgraph.streaming import incremental as inc

SIDES = (("a", "b"), ("a", "c"), ("b", "c"))
COUNTS = ("t", "vt", "degree")


def log_batch(spark: SparkSession, root: str, batch: int, rows: DataFrame) -> None:
    """Write the days of a batch and its changes per vertex and day. ``rows`` are the feed rows of the batch, which
    :func:`incremental.apply_batch` has merged; a batch that is applied again overwrites its own part."""
    day = F.to_date("arrived_at").alias("day")
    rows.select(day).distinct().write.mode("overwrite").parquet(f"{root}/days/batch={batch}")

    arrived = rows.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.min(day).alias("day"))
    edges = inc.batch_part(spark, root, "edges", batch).join(arrived, ["a", "b"])
    triangles = inc.batch_part(spark, root, "triangles", batch)
    for i, (x, y) in enumerate(SIDES):
        triangles = triangles.join(edges.select(F.col("a").alias(x), F.col("b").alias(y), F.col("day").alias(f"day_{i}")), [x, y], "left")
    triangles = triangles.select("a", "b", "c", F.greatest("day_0", "day_1", "day_2").alias("day"))
    sides = triangles.select("day", F.explode(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in SIDES))).alias("side"))
    closed = sides.groupBy("side.a", "side.b").agg(F.min("day").alias("day"))
    pruned = inc.batch_part(spark, root, "pruned", batch).join(closed, ["a", "b"])

    def ends(df: DataFrame, columns: tuple[str, ...], counted: str) -> DataFrame:
        return df.select(F.explode(F.array(*columns)).alias("vertex"), "day", *(F.lit(int(c == counted)).alias(c) for c in COUNTS))

    changes = ends(triangles, ("a", "b", "c"), "t").union(ends(pruned, ("a", "b"), "vt")).union(ends(edges, ("a", "b"), "degree"))
    changes.groupBy("vertex", "day").agg(*(F.sum(c).alias(c) for c in COUNTS)).write.mode("overwrite").parquet(f"{root}/changes/batch={batch}")


def growth_by_day(spark: SparkSession, root: str, last: int) -> DataFrame:
    """``day, new_edges, new_vertices, new_triangles, triangles, global_cc`` of each day with a row up to batch ``last``."""
    upto = lambda name: spark.read.parquet(f"{root}/{name}").where(F.col("batch") <= last)
    before = F.lit(None).cast("date").alias("day")  # the graph that the feed came upon
    start = inc.batch_part(spark, root, "counts", -1).select("vertex", before, *COUNTS)
    steps = start.unionByName(upto("changes").drop("batch")).groupBy("vertex", "day").agg(*(F.sum(c).alias(c) for c in COUNTS))

    in_order = Window.partitionBy("vertex").orderBy(F.col("day").asc_nulls_first())
    now = wf.clustering(F.sum("t").over(in_order), F.sum("vt").over(in_order))
    steps = steps.withColumns({"cc": now, "new": F.row_number().over(in_order) == 1})
    steps = steps.withColumn("gain", F.col("cc") - F.coalesce(F.lag("cc").over(in_order), F.lit(0.0)))
    days = upto("days").select("day").union(spark.range(1).select(before)).distinct()
    gains = steps.groupBy("day").agg(
        F.expr("sum(degree) div 2").alias("new_edges"), F.count_if("new").alias("new_vertices"),
        F.expr("sum(t) div 3").alias("new_triangles"), F.sum("gain").alias("gain")).withColumnRenamed("day", "on")
    daily = days.join(gains, F.col("day").eqNullSafe(F.col("on")), "left").drop("on").fillna(0)

    so_far = Window.orderBy(F.col("day").asc_nulls_first())  # one row per day
    total = lambda c: F.sum(c).over(so_far)
    return daily.select("day", "new_edges", "new_vertices", "new_triangles", total("new_triangles").alias("triangles"),
                        wf.ieee_div(total("gain"), total("new_vertices")).alias("global_cc")).where("day is not null")
