"""Joins of a skewed fact table against a dimension with a unique key.

Reviews name one product far more often than others, and related-product
lists point at a few popular products over and over.  A plain shuffle join
sends every row of such a key to one task.  ``lookup_join`` salts the hot
keys instead:

1. *Hot keys* are those holding more than ``1 / max_hot_keys`` of all fact
   rows, so there are at most ``max_hot_keys`` of them.  They are found with
   one partially aggregated count and brought to the driver as a list whose
   length is bounded by ``max_hot_keys``, whatever the data volume.  The
   count may run over a sample of the fact's keys (``key_sample``, e.g. the
   keys of a 1% sample of the source rows): which keys get salted changes
   only how the work is spread, never the result.
2. Fact rows of a hot key (and rows with a NULL key, which never match but
   would otherwise all land in one task) get a salt in ``[0, salts)`` taken
   from a hash of the row, so the salt is the same if a task is re-run.
   Other rows get salt 0.
3. Dimension rows of hot keys are repeated once per salt (at most
   ``max_hot_keys * salts`` extra rows); other rows keep salt 0.
4. One shuffle join on (key, salt): each hot key is spread over ``salts``
   tasks, and every fact row still meets its one dimension row.

AQE's skew-join handling remains on top of this for keys below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"


def hot_keys(fact: DataFrame, key: str, max_hot_keys: int = 1000) -> DataFrame:
    """Keys holding more than 1/max_hot_keys of all non-null fact rows (at most max_hot_keys rows)."""
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    return counts.where(F.col("__n") * F.lit(max_hot_keys) > total).select(key)


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    max_hot_keys: int = 1000,
    salts: int = 64,
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` for ``how`` in ('left', 'inner') with hot keys salted.

    ``dim`` must hold each key at most once.  ``key_sample`` (a DataFrame with
    the key column) replaces the fact for finding hot keys when the fact is
    costly to compute twice.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner' joins")
    counted = fact if key_sample is None else key_sample
    hot = [r[0] for r in hot_keys(counted, key, max_hot_keys).collect()]
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    spread = is_hot | F.col(key).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn(
        SALT, F.when(spread, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    )
    replicas = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn(SALT, F.explode(replicas))
    return salted_fact.join(salted_dim, [key, SALT], how).drop(SALT)
