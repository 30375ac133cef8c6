"""Mixes documents so that domains reach target shares of the words.

A classifier learned from labelled documents gives each document its probabilities of belonging to the domains.  Each
document then gets a nonnegative rate, how often it should appear, so that the expected words of every
domain match the targets.  For poor and toxic text the targets are upper bounds: where a corpus has less, it stays
as rare as it is and isn't repeated.  Rates start at one and are fitted by projected gradient steps on the squared
error; each step is one pass over the documents in which only sums per domain leave the tasks.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import SPACE, read_table, written

DOMAINS = ("good", "poor", "toxic")
# Shares of the expected words.  The rest left to toxic text allows for doubtful documents.
TARGETS = {"good": 0.937, "poor": 0.05, "toxic": 0.013}
UNWANTED = ("poor", "toxic")
# The classifier learns from at most so many labelled documents, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
FEATURES = 1 << 14
# Steps without progress after which the targets count as out of reach.
PATIENCE = 4
# Rates this close to a whole number are rounded to it.  That moves no domain's share by more than a tenth of this.
NEARLY_WHOLE = 0.02


def terms(text: Column) -> Column:
    """Lower-cased words without the signs at their ends, and those signs as terms of their own."""
    marked = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"([^\p{L}\p{N} \t-\r]+)", " $1 ")
    return F.array_remove(F.split(marked, SPACE), "")


def domain(quality: Column, toxic: Column) -> Column:
    """Index in DOMAINS."""
    return F.when(toxic == 1, 2).when(quality == 1, 0).when(quality == 0, 1)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PipelineModel:
    """A sparse logistic regression on which terms occur; labels without a class are left out."""
    known = labels.select(F.col(id_col).alias("__id"), domain(F.col("quality"), F.col("toxic")).alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("__id"), "__id").limit(TRAINING_ROWS)
    given = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    # The sample's size is bounded, so it can go to every task.
    rows = written(given.join(F.broadcast(sample), "__id").select("label", terms(F.col("__text")).alias("terms")), "labelled")
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=0.0002, maxIter=50, standardization=False),
    ]).fit(rows)


def sums(members: DataFrame, moves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Expected words per domain at the current rates, and the step matrix of the documents with a rate above zero."""
    size = len(DOMAINS)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, matrix = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            words, share = columns(batch)
            rate = rates(share, moves)
            total += (words * rate) @ share
            active = share[rate > 0]
            matrix += (active * words[rate > 0, None]).T @ active
        yield pa.RecordBatch.from_pydict({"at": np.arange(size * (size + 1)), "value": np.r_[total, matrix.ravel()]})

    rows = members.select("words", "share").mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    values = np.zeros(size * (size + 1))
    for row in rows.collect():  # one row for each sum
        values[row["at"]] = row["value"]
    return values[:size], values[size:].reshape(size, size)


def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    share = batch.column("share").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(DOMAINS))
    return batch.column("words").to_numpy(zero_copy_only=False).astype(float), share


def rates(share: np.ndarray, moves: list[np.ndarray]) -> np.ndarray:
    """Replays the projected steps for some documents; all start at one."""
    rate = np.ones(len(share))
    for move in moves:
        rate = np.maximum(0, rate - share @ move)
    return rate


def step(matrix: np.ndarray, error: np.ndarray, bounded: np.ndarray) -> np.ndarray:
    """The move that removes the error, without bounded domains that have none or would have to rise."""
    free = ~bounded | (error > 0)
    while True:
        move = np.zeros(len(error))
        move[free] = np.linalg.solve(matrix[np.ix_(free, free)], error[free])
        rising = bounded & (move < 0)
        if not rising.any():
            return move
        free &= ~rising


def fit_moves(members: DataFrame, targets: Mapping[str, float]) -> list[np.ndarray]:
    """The steps, a number per domain each, that lead from rates of one to the targets.

    The words to reach in all are such that the domain with the largest target keeps what it has.  Steps never raise
    the rates of UNWANTED domains.  Where no rates reach the targets, a warning names the gap that is left.
    """
    wanted, bounded = np.array([targets[d] for d in DOMAINS]), np.isin(DOMAINS, UNWANTED)
    wanted, moves = wanted / wanted.sum(), []
    now, matrix = sums(members, moves)
    goal = wanted * now[wanted.argmax()] / wanted.max()
    goal = np.where(bounded, np.minimum(goal, now), goal)
    least, tried = np.inf, 0
    while goal.sum():
        error = np.where(bounded, np.maximum(now - goal, 0), now - goal)
        gap = np.abs(error).max() / goal.sum()
        tried = 0 if gap < 0.99 * least else tried + 1
        least = min(gap, least)
        if gap <= 1e-3:
            break
        if tried == PATIENCE:
            warnings.warn(f"the mixture stays {gap:.1%} of all words away from its targets", stacklevel=2)
            break
        # Scaling the gradient by the step matrix makes rare domains move as fast as common ones.
        moves.append(step(matrix + 1e-6 * np.trace(matrix) * np.eye(len(goal)), error, bounded))
        now, matrix = sums(members, moves)
    return moves


def mixture(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Per row: id, ``key`` (a hash of id and text), words, the share of each domain, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down by a hash of the row, so that totals hold on average and repeated
    runs agree.  NULL and empty texts have no words and weigh nothing.  Without usable labels all rates are one.
    """
    given = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    if labels.where(domain(F.col("quality"), F.col("toxic")).isNotNull()).isEmpty() or docs.isEmpty():
        shares = given.select("id", "key", terms(F.col("text")).alias("terms")).withColumn("share", F.array(*[F.lit(1 / len(DOMAINS))] * len(DOMAINS)))
        members, moves = shares.select("id", "key", F.size("terms").cast("long").alias("words"), "share"), []
    else:
        model = train(docs, labels, id_col, text_col)
        scored = model.transform(given.select("id", "key", terms(F.col("text")).alias("terms")))
        missing = F.array_repeat(F.lit(0.0), F.lit(len(DOMAINS)) - F.size("share"))
        members = scored.select("id", "key", F.size("terms").cast("long").alias("words"), vector_to_array("probability").alias("share"))
        members = written(members.withColumn("share", F.concat("share", missing)), "mixture")
        moves = fit_moves(members, targets)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("rate", pa.array(rates(columns(batch)[1], moves)))

    kind = members.schema["id"].dataType.simpleString()
    rated = members.mapInArrow(fitted, f"id {kind}, key long, words long, share array<double>, rate double")
    chance = F.pmod(F.xxhash64("key", F.lit("mixture")), F.lit(1_000_000)) / 1_000_000
    rounded = F.when(F.abs(F.col("rate") - F.round("rate")) <= NEARLY_WHOLE, F.round("rate")).otherwise(F.floor(F.col("rate") + chance))
    parts = [F.col("share")[k].alias(f"p_{name}") for k, name in enumerate(DOMAINS)]
    return rated.select(F.col("id").alias(id_col), "key", "words", *parts, "rate", rounded.cast("long").alias("copies"))


def source_mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities, rate and copies of every document."""
    docs, labels = read_table(spark, data_dir, "documents", "doc_id", "text"), read_table(spark, data_dir, "labels")
    return mixture(docs, labels).drop("key")
