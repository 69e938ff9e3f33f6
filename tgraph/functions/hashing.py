"""Order-free pseudo-random values.

A sequential random generator gives different numbers when the partitioning changes or a task
is retried. These helpers derive each draw from a hash of the row's own content and a seed,
so the same input and seed give the same value on any cluster layout and on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_int(lo: int, hi: int, seed: int, stream: int, *content: Column) -> Column:
    """A draw uniform over the integers [lo, hi] determined by ``content``, ``seed`` and
    ``stream`` (use a different stream number for each independent draw of one row)."""
    span = hi - lo + 1
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), *content)
    return F.lit(lo) + F.pmod(h, F.lit(span))
