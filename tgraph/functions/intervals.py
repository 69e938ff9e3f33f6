"""Closed integer intervals as pairs of BIGINT columns.

An interval [s, e] holds every integer t with s <= t <= e; it is empty when s > e or when an
end is null. All helpers return native column expressions, so they stay inside whole-stage
code generation and can be pushed into Parquet scans where they only touch stored columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_MIN = 1
TIME_MAX = 100000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid(s, e) -> Column:
    """Both ends present and s <= e (the interval holds at least one time unit)."""
    s, e = col(s), col(e)
    return s.isNotNull() & e.isNotNull() & (s <= e)


def meets(s, e, lo, hi) -> Column:
    """A valid interval [s, e] shares at least one time unit with [lo, hi].

    Written on the edge columns themselves so that Catalyst pushes it into the Parquet scan.
    """
    s, e = col(s), col(e)
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return is_valid(s, e) & (lo <= hi) & (s <= hi) & (e >= lo)


def start_of(*starts) -> Column:
    """Start of the intersection of several intervals."""
    cols = [col(c) for c in starts]
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def end_of(*ends) -> Column:
    """End of the intersection of several intervals."""
    cols = [col(c) for c in ends]
    return cols[0] if len(cols) == 1 else F.least(*cols)


def intersects(starts, ends) -> Column:
    """Several intervals share a time unit: greatest start <= least end."""
    return start_of(*starts) <= end_of(*ends)


def length(s, e) -> Column:
    """Number of time units of [s, e]: e - s + 1."""
    return col(e) - col(s) + F.lit(1)


def clip_start(s, lo) -> Column:
    return F.greatest(col(s), lo if isinstance(lo, Column) else F.lit(lo))


def clip_end(e, hi) -> Column:
    return F.least(col(e), hi if isinstance(hi, Column) else F.lit(hi))


def window_length(lo, hi) -> Column:
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return hi - lo + F.lit(1)


def coverage_pct(s, e, lo, hi) -> Column:
    """Share of the window [lo, hi], in percent, covered by the clip of [s, e]."""
    return F.lit(100.0) * length(clip_start(s, lo), clip_end(e, hi)) / window_length(lo, hi)


def passes_threshold(s, e, lo, hi, threshold_pct) -> Column:
    """Clip of [s, e] to the window is non-empty and covers at least ``threshold_pct`` percent.

    A null threshold keeps every non-empty clip.
    """
    cs, ce = clip_start(s, lo), clip_end(e, hi)
    nonempty = col(s).isNotNull() & col(e).isNotNull() & (cs <= ce)
    if threshold_pct is None:
        return nonempty
    p = threshold_pct if isinstance(threshold_pct, Column) else F.lit(float(threshold_pct))
    return nonempty & (p.isNull() | (coverage_pct(s, e, lo, hi) >= p))


def clamp(x, lo: int = TIME_MIN, hi: int = TIME_MAX) -> Column:
    """Clamp a time value into [lo, hi]."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), col(x)))
