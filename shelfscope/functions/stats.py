"""Aggregate expressions shared by the summary jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_stats(name: str) -> list[Column]:
    """mean_x, variance_x (sample) and numNulls_x of one feature column."""
    c = F.col(name)
    return [
        F.avg(c).alias(f"mean_{name}"),
        F.var_samp(c).alias(f"variance_{name}"),
        F.count_if(c.isNull()).alias(f"numNulls_{name}"),
    ]


def within_relative(a: Column, b: Column, rel_tol: float = 0.01) -> Column:
    """True when both are non-null and |a - b| <= rel_tol * max(|a|, |b|)."""
    ok = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(a.isNotNull() & b.isNotNull() & ok, F.lit(False))
