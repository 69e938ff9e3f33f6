"""The temporal graph as a series of snapshots, and how its communities change from one to the next.

A snapshot holds the pairs that are valid at some time of its step. All snapshots are laid side by side as
one graph without links between them, so every step is pruned, seeded and scored in the same few joins,
and a large step is spread over the cluster like any graph. A node of that graph stands for a vertex at a
step: its number is ``vertex * steps + step``, which keeps the order of vertices within a step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tgraph.operators import community as C
from tgraph.operators import static_graph as SG
from tgraph.operators import triangles as tri
from tgraph.operators.components import components


@dataclass(frozen=True)
class TimeSteps:
    """``count`` steps of ``width`` time units each, the first one beginning at ``first``."""

    first: int = 1
    width: int = 10_000
    count: int = 10

    def node(self, vertex: str, step: Column) -> Column:
        return F.col(vertex) * self.count + step

    def step(self, node: str) -> Column:
        return F.pmod(F.col(node), F.lit(self.count))

    def vertex(self, node: str) -> Column:
        return F.expr(f"({node} - pmod({node}, {self.count})) div {self.count}")

    def start(self, step: Column) -> Column:
        return (self.first + step * self.width).cast("long")


def snapshot_edges(rows: DataFrame, steps: TimeSteps) -> DataFrame:
    """``a, b``: the simple undirected graph of every step, side by side. ``rows`` has ``src, dst, t_start,
    t_end``; loops, reversed intervals and rows with a null count nowhere."""
    place = lambda c: F.floor((F.col(c) - steps.first) / steps.width)
    valid = rows.where("src <> dst and t_start <= t_end").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
        F.greatest(place("t_start"), F.lit(0)).alias("low"), F.least(place("t_end"), F.lit(steps.count - 1)).alias("high"))
    at = valid.where("low <= high").select("a", "b", F.explode(F.sequence("low", "high")).alias("step"))
    return at.select(steps.node("a", F.col("step")).alias("a"), steps.node("b", F.col("step")).alias("b")).distinct()


def component_wcc(rows: DataFrame, steps: TimeSteps = TimeSteps()) -> DataFrame:
    """``step_start, component, vertices, edges, communities, wcc`` of each connected component at each step.

    ``component`` is its smallest vertex and ``wcc`` its share of the snapshot's global WCC under the seeded
    labels. Each seeded community lies in one component and is named after its centre, so centres are counted.
    """
    g = SG.prepare_graph(snapshot_edges(rows, steps))
    scored = C.local_wcc(g, C.initial_partition(g)).select("vertex", "c_id", "wcc")
    per_vertex = (tri.degrees(g.edges).join(components(g.edges).withColumnRenamed("node", "vertex"), "vertex")
                  .join(scored, "vertex", "left"))
    found = per_vertex.groupBy("root").agg(
        F.min("vertex").alias("first"), F.count("*").alias("vertices"), F.expr("sum(degree) div 2").alias("edges"),
        F.count_if(F.col("vertex") == F.col("c_id")).alias("communities"), F.coalesce(F.sum("wcc"), F.lit(0.0)).alias("wcc"))
    found = found.withColumn("step", steps.step("first"))
    sizes = found.groupBy("step").agg(F.sum("vertices").alias("all"))  # one row per step
    return found.join(F.broadcast(sizes), "step").select(
        steps.start(F.col("step")).alias("step_start"), steps.vertex("first").alias("component"),
        "vertices", "edges", "communities", (F.col("wcc") / F.col("all")).alias("wcc"))


def community_flow(rows: DataFrame, steps: TimeSteps = TimeSteps()) -> DataFrame:
    """``step_start, c_id, next_c_id, members``: how many vertices of each community of a step are in which one at
    the next step. Vertices that have a label at only one of the two steps count under a null."""
    g = SG.prepare_graph(snapshot_edges(rows, steps))
    labels = C.initial_partition(g)
    now = labels.where(steps.step("vertex") < steps.count - 1).select("vertex", F.col("c_id").alias("now"))
    later = labels.where(steps.step("vertex") > 0).select((F.col("vertex") - 1).alias("vertex"), F.col("c_id").alias("later"))
    both = now.join(later, "vertex", "full").groupBy(steps.step("vertex").alias("step"), "now", "later").agg(F.count("*").alias("members"))
    return both.select(steps.start(F.col("step")).alias("step_start"), steps.vertex("now").alias("c_id"),
                       steps.vertex("later").alias("next_c_id"), "members")
