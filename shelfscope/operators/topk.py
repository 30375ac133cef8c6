"""Top k rows per group, without sending a whole group to one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts every row
of a group in one task.  Here each group is first spread over ``spread``
sub-groups by a hash of the row; each sub-group keeps its own top k, and
only those (at most ``spread * k`` rows per group) meet in the final
ranking.  The result is exact: every row of the final top k is in the top
k of its sub-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by ``order`` itself)."""
    g = list(group_cols)
    sub = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    first = (
        df.withColumn("__sub", sub)
        .withColumn("__r", F.row_number().over(Window.partitionBy(*g, "__sub").orderBy(*order)))
        .where(F.col("__r") <= k)
        .drop("__sub", "__r")
    )
    return (
        first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*g).orderBy(*order)))
        .where(F.col(rank_col) <= k)
    )
