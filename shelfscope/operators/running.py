"""Totals of everything earlier, per key, where one key may hold a large part of all rows.

A window over a key would send all of its rows to one task.  Here values are first added up per key and time, and the
time line of each key is cut into spans.  Each span has its own running total, and only the totals of whole spans
meet in one task: as many rows for each key as the time line has spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(df: DataFrame, key: str, time: str, value: str, span: int) -> DataFrame:
    """(key, time, number, total): how many non-NULL values a key has at smaller times, and their sum; one row per key and time.

    ``time`` is a whole number and ``span`` the length of a span in the same unit.  Rows without a time are left out.
    """
    at = df.where(F.col(time).isNotNull()).groupBy(key, time).agg(F.count(value).alias("n"), F.coalesce(F.sum(value), F.lit(0)).alias("s"))
    at = at.withColumn("span", F.floor(F.col(time) / span))
    spans = at.groupBy(key, "span").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    earlier = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "span").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str, rows: Window) -> F.Column:
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    offsets = spans.select(key, "span", before("n", earlier).alias("n0"), before("s", earlier).alias("s0"))
    running = at.select(key, time, "span", before("n", within).alias("n1"), before("s", within).alias("s1"))
    return running.join(offsets, [key, "span"]).select(
        key, time, (F.col("n0") + F.col("n1")).alias("number"), (F.col("s0") + F.col("s1")).alias("total"))
