"""Weighted community clustering (WCC) formulas as column expressions.

All arithmetic is DOUBLE. Divisions follow IEEE rules (x/0 is a signed infinity, 0/0 is NaN)
instead of Spark's ANSI error or SQL NULL, because the movement rules compare gains that may
be infinite or NaN, and a NaN gain must never win a comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tgraph.functions.intervals import col



def _d(x) -> Column:
    return col(x).cast("double")


def ieee_div(n, d) -> Column:
    """n / d with IEEE-754 semantics for a zero divisor: 0/0 and NaN/0 give NaN, any other
    n/0 a signed infinity. The quotient is only evaluated when d != 0, so ANSI mode never
    raises. For d = +0.0 or -0.0, pow(d, -1) is +inf or -inf, and n times it is exactly the
    IEEE quotient (0 * inf and NaN * inf are NaN)."""
    n, d = _d(n), _d(d)
    return F.when(d != 0, n / d).otherwise(n * F.pow(d, F.lit(-1.0)))


def clustering(t, vt) -> Column:
    """Clustering value 2t / (vt (vt - 1)); 0 when vt < 2."""
    t, vt = _d(t), _d(vt)
    return F.when(vt < 2, F.lit(0.0)).otherwise(ieee_div(F.lit(2.0) * t, vt * (vt - F.lit(1.0))))


def density(r, a) -> Column:
    """Edge density of a community with r vertices and a internal edges: 2a / r^2."""
    r, a = _d(r), _d(a)
    return ieee_div(F.lit(2.0) * a, F.pow(r, F.lit(2.0)))


def insertion_gain_values(r, a, b, d_in, d_out, w, v):
    """The insertion gain on numpy arrays (or scalars) of doubles; see :func:`with_insertion_gain`.
    Plain IEEE arithmetic: x/0 is a signed infinity and 0/0 is NaN, exactly as on the JVM."""
    with np.errstate(all="ignore"):
        R, I, O, W = r, d_in, d_out, w
        D = (2.0 * a) / np.power(R, 2.0)
        Q = (b - I) / R
        BD = (R - 1.0) * (R - 2.0) * np.power(D, 3.0)
        t1 = ((R - 1.0) * D + 1.0 + Q) * (I - 1.0) * D / (
            (R + Q) * (BD + (I - 1.0) * D + Q * (Q - 1.0) * D * W + Q * (Q - 1.0) * W + O * W))
        t2 = -(BD * ((R - 1.0) * D + Q) / (
            (BD + Q * (Q - 1.0) * W + Q * (R - 1.0) * D * W) * (R + Q) * (R - 1.0 + Q)))
        t3 = I * (I - 1.0) * D * (I + O) / ((I * (I - 1.0) * D + O * (O - 1.0) * W + O * I * W) * (R + O))
        return (I * t1 + (R - I) * t2 + t3) / v


@F.pandas_udf(T.DoubleType())
def _insertion_gain_udf(r: pd.Series, a: pd.Series, b: pd.Series, d_in: pd.Series, d_out: pd.Series,
                        w: pd.Series, v: pd.Series) -> pd.Series:
    out = insertion_gain_values(*(x.to_numpy(dtype="float64", na_value=np.nan) for x in (r, a, b, d_in, d_out, w, v)))
    return pd.Series(out)


def with_insertion_gain(df: DataFrame, r, a, b, d_in, d_out, w, v, out: str = "gain") -> DataFrame:
    """Add column ``out``: estimated change of global WCC when a vertex with d_in edges into a
    community (r, a, b) and d_out edges elsewhere joins it; w is the global clustering value
    and v the vertex count.

    The formula has about sixty operations with eight divisions, each of which may meet a zero
    divisor. As one Arrow-batched vectorised function it stays a few numpy passes per batch,
    where the same formula as nested column expressions made plans and generated code large
    enough to dominate every refinement round.
    """
    gain = _insertion_gain_udf(*(_d(x) for x in (r, a, b, d_in, d_out, w, v)))
    # a NaN comes back from pandas as NULL
    return df.withColumn(out, F.coalesce(gain, F.lit(float("nan"))))


def with_removal_gain(df: DataFrame, r, a, b, d_in, d_out, w, v, out: str = "wcc_r") -> DataFrame:
    """Add column ``out``: estimated change of global WCC when a vertex leaves its community
    (r, a, b) to stand alone; 0 for a singleton, else minus the insertion gain into the
    community without it (r - 1, a - d_in, b + d_in - d_out)."""
    left = [_d(r) - 1, _d(a) - _d(d_in), _d(b) + _d(d_in) - _d(d_out)]
    df = with_insertion_gain(df, *left, d_in, d_out, w, v, out=out)
    return df.withColumn(out, F.when(_d(r) == 1, F.lit(0.0)).otherwise(-F.col(out)))


def local_wcc(t, vt, t_in, vt_in, r) -> Column:
    """WCC of a vertex in its community: t_in vt / (t (r - 1 + vt - vt_in)); 0 when t = 0."""
    t, vt, t_in, vt_in, r = (_d(x) for x in (t, vt, t_in, vt_in, r))
    return F.when(t == 0, F.lit(0.0)).otherwise(ieee_div(t_in * vt, t * (r - 1 + vt - vt_in)))
