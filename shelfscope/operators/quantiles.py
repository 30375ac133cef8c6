"""Exact and approximate quantiles that stay distributed.

``exact_quantiles`` returns the value at zero-based position ``h = (n - 1) * p``
of the sorted values, interpolating linearly between neighbours, for any
number of probabilities and optional group keys.  ``F.percentile`` gives the
same answer but gathers every distinct value of a group in one aggregation
buffer; here no task ranks more than one bucket of values:

1. count each distinct value (a partial aggregation, so repeated values and
   hot groups shrink before the shuffle);
2. cut each group's distinct values into ``buckets`` ranges at approximate
   quantiles (a bounded-size sketch per group);
3. total the counts per bucket and turn them into cumulative offsets (at most
   ``buckets`` rows per group);
4. for every requested position find its bucket, and rank values only inside
   the few buckets that hold a requested position (a window per bucket and
   position, at most about one bucket of distinct values per task).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.missing import valid_number


def keyed_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
               extra: Column | None = None) -> DataFrame:
    """Join on null-safe key equality (a NULL key matches a NULL key).

    The right side's keys are renamed first, so both sides may come from one
    lineage without ambiguity; ``extra`` may refer to right-side columns by
    name.  With no keys the right side must be a single row, attached to
    every left row as a scalar subquery.
    """
    if not keys:
        # A single-row right side is attached as a scalar subquery.
        one = right.select(F.struct(*right.columns)).scalar()
        joined = left.select("*", *[one[c].alias(c) for c in right.columns])
        return joined.where(extra) if extra is not None else joined
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    if extra is not None:
        cond = cond & extra
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    buckets: int = 128,
    accuracy: int = 10000,
    interpolate: bool = True,
) -> DataFrame:
    """Rows ``(*group_cols, p, value, n)``: interpolated quantiles of non-null, non-NaN values.

    Without ``interpolate``, the value is the smallest observed one that at least a share ``p`` of all values don't exceed.

    More ``buckets`` mean fewer distinct values to rank in one task.
    Groups without any value produce no rows; callers that need a NULL row for
    them left-join the result to their group list.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    clean = df.select(*g, v.alias("v")).where(valid_number(F.col("v")))
    counts = clean.groupBy(*g, "v").agg(F.count(F.lit(1)).alias("c"))

    cut_points = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*g).agg(
        F.percentile_approx("v", cut_points, accuracy).alias("bounds"),
        F.sum("c").alias("n"),
    )
    bucketed = keyed_join(counts, bounds, g).withColumn(
        "bucket",
        F.aggregate("bounds", F.lit(0), lambda acc, b: acc + F.when(b < F.col("v"), 1).otherwise(0)),
    ).drop("bounds", "n")

    per_bucket = bucketed.groupBy(*g, "bucket").agg(F.sum("c").alias("bc"))
    running = Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("end", F.sum("bc").over(running)).withColumn(
        "start", F.col("end") - F.col("bc")
    )
    index = per_bucket.groupBy(*g).agg(
        F.array_sort(F.collect_list(F.struct("bucket", "start", "end"))).alias("ranges"),
        F.max("end").alias("n"),
    )

    # Requested positions: lower and upper neighbour of h = (n - 1) * p.
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        index.select(*g, "n", "ranges", F.explode(prob_array).alias("p"))
        .withColumn("h", (F.col("n") - 1).cast("double") * F.col("p") if interpolate
                    else F.greatest(F.ceil(F.col("n") * F.col("p")) - 1, F.lit(0)).cast("double"))
        .withColumn("lo", F.floor("h"))
        .withColumn("frac", F.col("h") - F.col("lo"))
        .withColumn("hi", F.when(F.col("frac") > 0, F.col("lo") + 1).otherwise(F.col("lo")))
        .select(*g, "n", "ranges", "p", "frac", F.explode(F.array(
            F.struct(F.lit("lo").alias("side"), F.col("lo").alias("pos")),
            F.struct(F.lit("hi").alias("side"), F.col("hi").alias("pos")),
        )).alias("t"))
        .select(*g, "n", "ranges", "p", "frac", "t.side", "t.pos")
    )
    located = targets.withColumn(
        "hit", F.get(F.filter("ranges", lambda r: (r["start"] <= F.col("pos")) & (F.col("pos") < r["end"])), 0)
    ).select(*g, "n", "p", "frac", "side", "pos", F.col("hit.bucket").alias("bucket"),
             F.col("hit.start").alias("start"))

    # Pair each value of a bucket holding a wanted position with that position,
    # rank the bucket's values, and keep the value covering the position.
    keys = g + ["bucket"]
    paired = keyed_join(bucketed, located, keys, "inner")
    in_bucket = Window.partitionBy(*keys, "p", "side").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    offset = F.col("pos") - F.col("start")
    picked = (
        paired.withColumn("upto", F.sum("c").over(in_bucket))
        .where((offset >= F.col("upto") - F.col("c")) & (offset < F.col("upto")))
        .select(*g, "p", "n", "frac", "side", "v")
    )
    pivot = picked.groupBy(*g, "p", "n", "frac").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("x_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("x_hi"),
    )
    value = F.when(F.col("frac") == 0, F.col("x_lo")).otherwise(
        F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo"))
    )
    return pivot.select(*g, "p", value.alias("value"), F.col("n").cast("bigint").alias("n"))


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 100000,
) -> DataFrame:
    """Rows ``(*group_cols, p, value, n)`` where value is an observed value whose rank
    is within ``n / accuracy`` of ``n * p``; one bounded sketch per group."""
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    clean = df.select(*g, v.alias("v")).where(valid_number(F.col("v")))
    agg = clean.groupBy(*g).agg(
        F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        *g,
        F.posexplode("values").alias("i", "value"),
        "n",
    ).select(*g, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "value", "n")
