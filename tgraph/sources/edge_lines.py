"""Raw edge-list text to typed temporal edges.

Each input row is one text line (``line_id, file_name, line``). A line is trimmed of blanks,
tabs and carriage returns and split on runs of them. Lines starting with ``#`` and lines of
fewer than two tokens are skipped. The first two tokens are the endpoints and must be
integers (optional sign, ASCII digits, within BIGINT). The interval is the last two tokens,
clamped into the time domain and put in order; any tokens in between are ignored. A line of
exactly two tokens, or whose last two tokens are not both integers, has no usable interval
and is marked ``assigned``: it later receives a reproducible pseudo-random interval. A line of
exactly three tokens with integer last two is ambiguous (is the third token a start or a
weight?) and is rejected.

Everything is one projection over the lines: regular-expression split and typed casts run in
the JVM, so the job scales with the number of lines and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tgraph.functions import intervals as iv
from tgraph.functions.hashing import uniform_int

BLANKS = " \t\r"
SPLIT_PATTERN = "[ \\t\\r]+"
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

KIND_SKIPPED = "skipped"
KIND_REJECTED = "rejected"
KIND_ASSIGNED = "assigned"
KIND_GIVEN = "given"

REASON_BAD_VERTEX = "non_integer_vertex"
REASON_THREE_TOKENS = "three_tokens"


def _is_int(tok: Column) -> Column:
    return tok.isNotNull() & tok.rlike(INTEGER_PATTERN) & tok.try_cast("bigint").isNotNull()


def parse_edge_lines(lines: DataFrame, time_min: int = iv.TIME_MIN, time_max: int = iv.TIME_MAX) -> DataFrame:
    """Classify and parse every line.

    Output columns: line_id, file_name, line, kind (skipped / rejected / assigned / given),
    reason (for rejected lines), src, dst, t_start, t_end (given lines only).
    """
    stripped = F.btrim(F.col("line"), F.lit(BLANKS))
    tokens = F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, SPLIT_PATTERN)
    )
    staged = lines.select(
        "line_id", "file_name", "line", stripped.alias("_stripped"), tokens.alias("_tok")
    ).select(
        "line_id",
        "file_name",
        "line",
        "_stripped",
        F.size("_tok").alias("_n"),
        F.try_element_at("_tok", F.lit(1)).alias("_t1"),
        F.try_element_at("_tok", F.lit(2)).alias("_t2"),
        F.when(F.size("_tok") >= 2, F.try_element_at("_tok", F.lit(-2))).alias("_tp"),
        F.when(F.size("_tok") >= 2, F.try_element_at("_tok", F.lit(-1))).alias("_tl"),
    )
    n = F.col("_n")
    ends_ok = _is_int(F.col("_t1")) & _is_int(F.col("_t2"))
    tail_ok = _is_int(F.col("_tp")) & _is_int(F.col("_tl"))
    kind = (
        F.when(F.col("_stripped").startswith("#") | (n < 2), F.lit(KIND_SKIPPED))
        .when(~ends_ok, F.lit(KIND_REJECTED))
        .when((n == 2) | ~tail_ok, F.lit(KIND_ASSIGNED))
        .when(n == 3, F.lit(KIND_REJECTED))
        .otherwise(F.lit(KIND_GIVEN))
    )
    reason = (
        F.when(F.col("kind") != KIND_REJECTED, F.lit(None).cast("string"))
        .when(~ends_ok, F.lit(REASON_BAD_VERTEX))
        .otherwise(F.lit(REASON_THREE_TOKENS))
    )
    given = F.col("kind") == KIND_GIVEN
    p = iv.clamp(F.col("_tp").try_cast("bigint"), time_min, time_max)
    q = iv.clamp(F.col("_tl").try_cast("bigint"), time_min, time_max)
    keeps_ends = F.col("kind").isin(KIND_ASSIGNED, KIND_GIVEN)
    return staged.withColumn("kind", kind).select(
        "line_id",
        "file_name",
        "line",
        "kind",
        reason.alias("reason"),
        F.when(keeps_ends, F.col("_t1").try_cast("bigint")).alias("src"),
        F.when(keeps_ends, F.col("_t2").try_cast("bigint")).alias("dst"),
        F.when(given, F.least(p, q)).alias("t_start"),
        F.when(given, F.greatest(p, q)).alias("t_end"),
    )


def normalize_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept lines with typed edges and the ``assigned`` flag, quarantine of rejected lines)."""
    parsed = parse_edge_lines(lines)
    kept = parsed.where(F.col("kind").isin(KIND_ASSIGNED, KIND_GIVEN)).select(
        "line_id",
        "file_name",
        "src",
        "dst",
        "t_start",
        "t_end",
        (F.col("kind") == KIND_ASSIGNED).alias("assigned"),
    )
    quarantine = parsed.where(F.col("kind") == KIND_REJECTED).select("line_id", "file_name", "line", "reason")
    return kept, quarantine


def random_interval(seed: int, *content: Column, time_min: int = iv.TIME_MIN, time_max: int = iv.TIME_MAX):
    """Two independent uniform draws in the time domain, sorted: (t_start, t_end)."""
    d1 = uniform_int(time_min, time_max, seed, 1, *content)
    d2 = uniform_int(time_min, time_max, seed, 2, *content)
    return F.least(d1, d2), F.greatest(d1, d2)


def assign_missing_intervals(lines: DataFrame, seed: int = 42) -> DataFrame:
    """Lines without a usable interval, each with a pseudo-random interval drawn from a hash
    of the line text and the seed: identical on any partitioning and every rerun."""
    parsed = parse_edge_lines(lines).where(F.col("kind") == KIND_ASSIGNED)
    s, e = random_interval(seed, F.col("line"))
    return parsed.select("line_id", "src", "dst", s.alias("t_start"), e.alias("t_end"))


def edge_lines_to_intervals(lines: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Whole normalisation: (temporal edges with line_id, quarantine, per-kind line counts).

    Given intervals are clamped and ordered; missing ones are assigned as in
    :func:`assign_missing_intervals`, so always 1 <= t_start <= t_end <= 100000.
    """
    parsed = parse_edge_lines(lines)
    s, e = random_interval(seed, F.col("line"))
    assigned = F.col("kind") == KIND_ASSIGNED
    edges = parsed.where(F.col("kind").isin(KIND_ASSIGNED, KIND_GIVEN)).select(
        "line_id",
        "src",
        "dst",
        F.when(assigned, s).otherwise(F.col("t_start")).alias("t_start"),
        F.when(assigned, e).otherwise(F.col("t_end")).alias("t_end"),
    )
    quarantine = parsed.where(F.col("kind") == KIND_REJECTED).select("line_id", "file_name", "line", "reason")
    counts = parsed.groupBy(
        F.when(F.col("kind").isin(KIND_ASSIGNED, KIND_GIVEN), F.lit("written")).otherwise(F.col("kind")).alias("kind")
    ).agg(F.count(F.lit(1)).alias("lines"))
    return edges, quarantine, counts
