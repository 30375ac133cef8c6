"""Nearest vectors by inner product, with learned binary codes and multi-index hashing.

* Codes: vectors get one more component that makes them all equally long, so that the largest inner
  product is the smallest angle.  Rotations are learned on a bounded sample (iterative quantisation: turn
  the data towards its own signs), and each bit is the sign of a rotated component.
* Search: the bits are split into one-byte substrings, each with an index from byte value to rows.  Two codes
  within the radius agree in at least one substring up to its share of the radius (pigeonhole), so looking up
  the values around each of a query's bytes retrieves every code within the radius.  Complete distances
  sort out the rest, and the original vectors rank what remains, in double precision.
* The radius is set on the sample so that it holds RADIUS_RECALL of the true neighbours there.  In the whole table the
  nearest vectors are nearer than in a sample of it, so recall only rises.  Queries that stand apart can find fewer than
  ``k`` rows within it; they search again with wider radii, up to all bits.

Queries and candidates meet in blocks of bounded size; each pair of blocks is one task-sized group that
returns the best ``k`` rows per query.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table, written
from shelfscope.operators.topk import top_k_per_group

BITS = 256
SAMPLE_ROWS = 4096
SAMPLE_QUERIES = 256
RADIUS_RECALL = 0.98
BLOCK_ROWS = 16_384
FLIPS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotations(sample: np.ndarray, steps: int = 20) -> np.ndarray:
    """A (dimensions, BITS) matrix whose signs are the code; sample rows are equally long."""
    draw, size = np.random.default_rng(7), sample.shape[1]
    turns = []
    for _ in range(-(-BITS // size)):
        turn = np.linalg.qr(draw.normal(size=(size, size)))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ turn >= 0, 1.0, -1.0), full_matrices=False)
            turn = left @ right
        turns.append(turn)
    return np.hstack(turns)[:, :BITS]


def codes(vectors: np.ndarray, turn: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ turn >= 0, axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(-1, dtype=np.int64)


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.hstack([vectors, rest[:, None]])


def choose_radius(sample: np.ndarray, turn: np.ndarray, longest: float, k: int) -> int:
    """The Hamming distance that holds RADIUS_RECALL of the sample's true neighbours."""
    asked = sample[:SAMPLE_QUERIES]
    product = asked @ sample.T
    np.fill_diagonal(product, -np.inf)
    nearest = np.argsort(-product, axis=1)[:, : min(k, len(sample) - 1)]
    of_query = codes(np.hstack([asked, np.zeros((len(asked), 1))]), turn)
    found = distances(of_query[:, None], codes(lengthened(sample, longest), turn)[nearest])
    return int(np.ceil(np.quantile(found, RADIUS_RECALL))) if found.size else BITS


def within_radius(asked: np.ndarray, stored: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, row) of codes at most ``radius`` bits apart."""
    parts = asked.shape[1]
    # Shares s of the radius with sum(s + 1) > radius: some substring stays within its share.
    shares = [(radius + 1) // parts + (j < (radius + 1) % parts) - 1 for j in range(parts)]
    hits = np.zeros((len(asked), -(-len(stored) // 8)), np.uint8)
    for j, share in enumerate(shares):
        if share >= 0:
            around = np.packbits((FLIPS <= share)[:, stored[:, j]], axis=1)  # by byte value, the rows in its ball
            hits |= around[asked[:, j]]
    query, row = np.nonzero(np.unpackbits(hits, axis=1, count=len(stored)))
    near = np.concatenate([distances(asked[query[i : i + 500_000]], stored[row[i : i + 500_000]]) <= radius
                           for i in range(0, len(query), 500_000)] or [np.zeros(0, bool)])
    return query[near], row[near]


def search_block(asked: pd.DataFrame, stored: pd.DataFrame, turn: np.ndarray, longest: float, radius: int, k: int) -> pd.DataFrame:
    """The best ``k`` stored rows of each query in one pair of blocks."""
    out = []
    if len(asked) and len(stored):
        vectors, ids = np.stack(stored["vector"]).astype(float), stored["id"].to_numpy()
        table = codes(lengthened(vectors, longest), turn)
        for at in range(0, len(asked), 128):
            part = asked.iloc[at : at + 128]
            queries, query_ids = np.stack(part["vector"]).astype(float), part["id"].to_numpy()
            query, row = within_radius(codes(np.hstack([queries, np.zeros((len(part), 1))]), turn), table, radius)
            other = query_ids[query] != ids[row]
            query, row = query[other], row[other]
            score = np.concatenate([(queries[query[i : i + 50_000]] * vectors[row[i : i + 50_000]]).sum(1)
                                    for i in range(0, len(query), 50_000)] or [np.zeros(0)])
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            first = np.searchsorted(query, query)
            best = np.arange(len(query)) - first < k
            out.append(pd.DataFrame({"query_id": query_ids[query[best]], "vec_id": ids[row[best]], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})


def search(asked: DataFrame, stored: DataFrame, rows: int, turn: np.ndarray, longest: float, radius: int, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the best ``k`` of the ``rows`` stored vectors within the radius of each query."""
    blocks = -(-rows // BLOCK_ROWS)
    query_blocks = -(-asked.count() // BLOCK_ROWS) or 1
    left, right = (
        df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
        for df, own, n, other, m in ((asked, "q", query_blocks, "b", blocks), (stored, "b", blocks, "q", query_blocks))
    )

    def best(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return search_block(a, b, turn, longest, radius, k)

    found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInPandas(best, "query_id long, vec_id long, score double")
    ranked = top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k, spread=1)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest vectors found, ties to the smaller id.

    A vector isn't its own neighbour.  Rows with a NULL id, and vectors that are NULL, zero, or hold NULL
    or non-finite components take no part; nor do vectors of another length than most.  Every query gets ``k`` rows
    unless the table itself is smaller.
    """
    def real(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable = [
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & F.forall("vector", real) & F.exists("vector", lambda x: x != 0))
        for df in (queries, vectors)
    ]
    sizes = usable[1].groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("squared"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    spark = vectors.sparkSession
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked, stored = (df.where(F.size("vector") == common["size"]) for df in usable)
    longest = float(np.sqrt(common["squared"]))
    sample = np.array([r[0] for r in stored.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()])
    turn = learn_rotations(lengthened(sample, longest))
    # A table that fits the sample is searched whole: its radius is every bit.
    radius = BITS if common["n"] <= k + 1 else choose_radius(sample, turn, longest, k)
    parts = []
    while True:
        found = written(search(asked, stored, common["n"], turn, longest, radius, k), "nearest")
        done = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        short = asked.join(done, "id", "left_anti")
        if radius == BITS or short.isEmpty():
            return reduce(DataFrame.union, [*parts, found])
        parts.append(found.join(done.withColumnRenamed("id", "query_id"), "query_id", "left_semi"))
        asked, radius = written(short, "queries"), min(BITS, 2 * radius + BITS // 8)


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
