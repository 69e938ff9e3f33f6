"""Jobs that turn raw edge-list text (``edge_lines``) into a temporal edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tgraph.plans.io import output_dir, table, write_table
from tgraph.sources import edge_lines as EL


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "edge_lines").select("line_id", "file_name", "line")


def normalize_edge_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed edges with clamped, ordered intervals (or ``assigned`` for lines without one);
    rejected lines go to a quarantine with line_id and reason. Both are written as tables."""
    kept, quarantine = EL.normalize_edge_lines(_lines(spark, data_dir))
    out = output_dir(spark, out_dir, "edge-lines")
    write_table(kept, f"{out}/edges")
    write_table(quarantine.select("line_id", "reason"), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


def assign_missing_intervals(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return EL.assign_missing_intervals(_lines(spark, data_dir), seed)


def edge_lines_to_interval_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 seed: int = 42) -> DataFrame:
    """Whole normalisation: writes the temporal edge table (src, dst, t_start, t_end), the
    quarantine (line_id, file_name, line, reason) and per-kind line counts (skipped, rejected,
    written); returns the edges with their line_id."""
    edges, quarantine, counts = EL.edge_lines_to_intervals(_lines(spark, data_dir), seed)
    out = output_dir(spark, out_dir, "edge-table")
    write_table(edges, f"{out}/edges_by_line")
    written = spark.read.parquet(f"{out}/edges_by_line")
    write_table(written.select("src", "dst", "t_start", "t_end"), f"{out}/interval_edges")
    write_table(quarantine, f"{out}/quarantine")
    counts.coalesce(1).write.mode("overwrite").json(f"{out}/counts")
    return written


_TOKENS_SQL = """
WITH s AS (SELECT line_id, file_name, trim(line, ' ' || chr(9) || chr(13)) AS st FROM edge_lines),
t AS (SELECT line_id, file_name, st,
             CASE WHEN st = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split_regex(st, '[ ' || chr(9) || chr(13) || ']+') END AS tok FROM s),
u AS (SELECT line_id, file_name, st, len(tok) AS n, tok[1] AS t1, tok[2] AS t2,
             CASE WHEN len(tok) >= 2 THEN tok[len(tok) - 1] END AS tp,
             CASE WHEN len(tok) >= 2 THEN tok[len(tok)] END AS tl FROM t),
k AS (SELECT *,
        coalesce(regexp_full_match(t1, '[+-]?[0-9]+') AND TRY_CAST(t1 AS BIGINT) IS NOT NULL, false)
        AND coalesce(regexp_full_match(t2, '[+-]?[0-9]+') AND TRY_CAST(t2 AS BIGINT) IS NOT NULL, false) AS ends_ok,
        coalesce(regexp_full_match(tp, '[+-]?[0-9]+') AND TRY_CAST(tp AS BIGINT) IS NOT NULL, false)
        AND coalesce(regexp_full_match(tl, '[+-]?[0-9]+') AND TRY_CAST(tl AS BIGINT) IS NOT NULL, false) AS tail_ok
      FROM u),
c AS (SELECT *, CASE WHEN starts_with(st, '#') OR n < 2 THEN 'skipped'
                     WHEN NOT ends_ok THEN 'rejected'
                     WHEN n = 2 OR NOT tail_ok THEN 'assigned'
                     WHEN n = 3 THEN 'rejected' ELSE 'given' END AS kind FROM k)
"""

NORMALIZE_EDGE_LINES_SQL = _TOKENS_SQL + """
SELECT line_id, file_name, CAST(t1 AS BIGINT) AS src, CAST(t2 AS BIGINT) AS dst,
       CASE WHEN kind = 'given' THEN least(least(greatest(CAST(tp AS BIGINT), 1), 100000),
                                           least(greatest(CAST(tl AS BIGINT), 1), 100000)) END AS t_start,
       CASE WHEN kind = 'given' THEN greatest(least(greatest(CAST(tp AS BIGINT), 1), 100000),
                                              least(greatest(CAST(tl AS BIGINT), 1), 100000)) END AS t_end,
       kind = 'assigned' AS assigned
FROM c WHERE kind IN ('assigned', 'given')
"""
