"""Finds sets of words that have most of their words in common, where all words may be common ones.

How many words two sets must share follows from their sizes.  Put the rarest words first: the first ``k`` shared ones then stand near the
beginning of both sets.  So each set gets a key for every choice of ``k`` words from there, and sets meet by equal keys.  Small sets have few
choices even if ``k`` is all that they must share, so they hardly meet unless they are similar; larger ones meet by fewer words.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most choices of words for which ``k`` is raised.
CHOICES = 200
# Sets whose keys are made at once.
TOGETHER = 1000
MIX = 0x9E3779B97F4A7C15


def shared_at_least(a: int, b: int, percent: int) -> int:
    """Words that sets of ``a`` and ``b`` words share if these are at least ``percent`` of all their words."""
    return -(-percent * (a + b) // (100 + percent))


def size_classes(longest: int) -> list[int]:
    """The smallest size of each class: small sizes have their own, larger ones share it with those up to a tenth above."""
    lows = [1]
    while lows[-1] <= longest:
        lows.append(max(lows[-1] + 1, lows[-1] * 11 // 10))
    return lows


def choices(size: int, percent: int) -> list[tuple[np.ndarray, int, bool, bool]]:
    """(positions, pair of size classes, smaller, larger) for each class of sizes that a similar set may have."""
    most = size * 100 // percent
    lows = size_classes(most)
    own, found = bisect_right(lows, size) - 1, []
    for other in range(bisect_right(lows, -(-size * percent // 100)) - 1, bisect_right(lows, most)):
        a, b = sorted((own, other))
        least = shared_at_least(lows[a], lows[b], percent)
        spare = max(high - shared_at_least(high, low, percent) for high, low in ((lows[a + 1] - 1, lows[b]), (lows[b + 1] - 1, lows[a])))
        k = 1
        while k < least and comb(spare + k + 1, k + 1) <= CHOICES:
            k += 1
        first = size - shared_at_least(size, lows[other], percent) + k
        found.append((np.array(list(combinations(range(first), k))), a << 20 | b, own == a, own == b))
    return found


def meeting_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): the ids, a < b, of all different sets that may share ``percent`` of their words, from (id long, words), rarest words first."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in (batch.slice(at, TOGETHER) for batch in batches for at in range(0, len(batch), TOGETHER)):
            ids, lists = batch.column("id").to_numpy(), batch.column("words")
            sizes, words = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy().view(np.uint64)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                rows = words[starts[at][:, None] + np.arange(size)]
                if size not in known:
                    known[size] = choices(size, percent)
                for positions, classes, smaller, larger in known[size]:
                    keys = np.full((len(at), len(positions)), classes * MIX % 2**64, np.uint64)
                    for column in positions.T:
                        keys += rows[:, column]
                    n = keys.size
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(ids[at], len(positions))), pa.array(keys.ravel().view(np.int64)),
                        pa.array(np.full(n, smaller)), pa.array(np.full(n, larger))], ["id", "key", "smaller", "larger"])

    hashed = sets.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("words")).where(F.size("words") > 0)
    keys = hashed.mapInArrow(keyed, "id long, key long, smaller boolean, larger boolean")
    left = keys.where("smaller").select("key", F.col("id").alias("l"), F.col("larger").alias("alike"))
    right = keys.where("larger").select("key", F.col("id").alias("r"))
    # There are many more keys than the size of the sets suggests, too many for a broadcast.
    met = left.join(right.hint("merge"), "key").where("l < r or (not alike and l > r)")
    return met.select(F.least("l", "r").alias("a"), F.greatest("l", "r").alias("b")).distinct()
