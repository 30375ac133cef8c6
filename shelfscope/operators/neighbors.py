"""Exact k nearest neighbours by cosine similarity, without materialising all pairs.

Vectors are dealt into ``B`` blocks by a hash of their id.  Every unordered
pair of blocks becomes one group of at most two blocks of rows, so each
vector is sent to ``B`` groups.  Inside a group a pandas function multiplies
the two blocks as matrices once, and keeps each vector's k best candidates
from the other block in both directions, so a group emits at most ``k`` rows
per vector.  A final top-k per vector over its ``B * k`` survivors gives the
exact answer.

Group size is bounded by ``2 * block_rows`` whatever the table size; the
number of groups grows as ``B * (B + 1) / 2``, which spreads the quadratic
work across the cluster instead of into one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OUT = "vec_id long, neighbor_id long, similarity double"


def usable_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(id, vec as array<double>, dim): non-empty, no NULL or NaN element, non-zero norm."""
    vec = F.transform(F.col(vec_col), lambda x: x.cast("double"))
    bad = F.exists(F.col(vec_col), lambda x: x.isNull() | F.isnan(x))
    norm2 = F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x)
    return df.where(F.col(vec_col).isNotNull() & (F.size(vec_col) > 0) & ~bad & (norm2 > 0)).select(
        F.col(id_col).alias("id"), vec.alias("vec"), F.size(vec_col).alias("dim")
    )


def _pair_top_k(k: int):
    """The per-group function.  Everything it calls is defined inside it, so it is shipped to the
    Python workers by value and needs only numpy and pandas there, not this package."""

    def best(qid, cid, sims):
        # Each query's k most similar candidates: similarity descending, then candidate id ascending.
        sims = np.where(qid[:, None] == cid[None, :], -np.inf, sims)
        keep = min(k, len(cid))
        # Only candidates at least as similar as a query's k-th best are sorted.
        least = np.partition(sims, len(cid) - keep, axis=1)[:, len(cid) - keep]
        query, candidate = np.nonzero((sims >= least[:, None]) & np.isfinite(sims))
        similarity = sims[query, candidate]
        order = np.lexsort((cid[candidate], -similarity, query))
        query, candidate, similarity = query[order], candidate[order], similarity[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < keep
        return pd.DataFrame({
            "vec_id": qid[query[top]].astype("int64"),
            "neighbor_id": cid[candidate[top]].astype("int64"),
            "similarity": similarity[top].astype("float64"),
        })

    def top_k(pdf):
        lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
        left = pdf[pdf["block"] == lo]
        right = pdf[pdf["block"] == hi]
        if left.empty or right.empty:
            return pd.DataFrame({"vec_id": [], "neighbor_id": [], "similarity": []})
        lm = np.vstack(left["vec"].to_numpy())
        rm = np.vstack(right["vec"].to_numpy())
        lid = left["id"].to_numpy()
        rid = right["id"].to_numpy()
        # One matrix product serves both directions of the block pair.
        sims = (lm @ rm.T) / np.outer(np.linalg.norm(lm, axis=1), np.linalg.norm(rm, axis=1))
        parts = [best(lid, rid, sims)]
        if lo != hi:
            parts.append(best(rid, lid, sims.T))
        return pd.concat(parts, ignore_index=True)

    return top_k


def cosine_top_k(df: DataFrame, id_col: str, vec_col: str, k: int = 10, block_rows: int = 4096) -> DataFrame:
    """(vec_id, rank, neighbor_id, similarity): the k most similar other vectors of the same length.

    Ties are broken by neighbour id ascending.  Vectors that are empty, hold
    a NULL or NaN, or have zero norm are neither queries nor candidates.
    """
    vectors = usable_vectors(df, id_col, vec_col)
    n = vectors.count()
    blocks = max(1, math.ceil(n / block_rows))
    keyed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    pairs = keyed.select("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"),
                         "dim", "id", "vec").select(
        F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
        "block", "dim", "id", "vec")
    partial = pairs.groupBy("lo", "hi", "dim").applyInPandas(_pair_top_k(k), _OUT)
    order = Window.partitionBy("vec_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("vec_id", "rank", "neighbor_id", "similarity")
    )
