"""Repeatable sampling and splitting.

``random_split_label`` draws one uniform number per row from a seeded
generator and labels the row once, so every row lands in exactly one part
(unlike two separate filtered scans).  ``hash_split_label`` uses a hash of a
key instead, which also survives re-partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.hashing import unit_hash


def sample_rows(df: DataFrame, fraction: float, seed: int, key: Column | None = None,
                hash_col: str | None = None) -> DataFrame:
    """A sample without replacement.

    With ``key``, a row is kept when the hash of its key lies below
    ``fraction``: the same rows for any partitioning or re-run (``hash_col``
    keeps the hash as a column).  Without a key, Spark's seeded Bernoulli
    sample, which is repeatable only for the same input partitioning.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    u = unit_hash(key, seed)
    if hash_col:
        return df.withColumn(hash_col, u).where(F.col(hash_col) < F.lit(fraction))
    return df.where(u < F.lit(fraction))


def random_split_label(df: DataFrame, holdout: float = 0.25, seed: int = 42,
                       names: tuple[str, str] = ("train", "validation"), col: str = "split") -> DataFrame:
    return df.withColumn(
        col, F.when(F.rand(seed) < F.lit(holdout), F.lit(names[1])).otherwise(F.lit(names[0]))
    )


def hash_split_label(df: DataFrame, key: Column, holdout: float = 0.25, seed: int = 42,
                     names: tuple[str, str] = ("train", "validation"), col: str = "split") -> DataFrame:
    return df.withColumn(
        col, F.when(unit_hash(key, seed) < F.lit(holdout), F.lit(names[1])).otherwise(F.lit(names[0]))
    )
