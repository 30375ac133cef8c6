"""Separates what a rating says about the item from what it says about who gave it.

Every rating is the overall mean plus the rater's leaning plus the item's quality plus noise.  The two are those with the least squared
error, where ``pull`` times their own squares draws rare raters and items towards the mean.  With one side fixed, each value of the
other is a plain average, so both are computed in turns until a bound on the remaining error is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import lookup_join
from shelfscope.sources.sinks import stored_table

PULL = 5.0
# Largest error of any item's quality, in the unit of the ratings.
TOLERANCE = 5e-4
# Turns between two written tables.
TURNS = 3


def item_quality(ratings: DataFrame, rater: str, item: str, rating: str, pull: float = PULL, tolerance: float = TOLERANCE) -> DataFrame:
    """(item, ratings, mean_rating, adjusted_rating) from ratings that are neither NULL nor NaN; repeats count each time."""
    mean = ratings.agg(F.avg(rating)).first()[0]
    pairs = ratings.groupBy(F.col(rater).alias("rater"), F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(rating) - F.lit(mean)).alias("s"))
    pairs = stored_table(pairs, "rating-pairs")

    def averaged(given: DataFrame, by: str, to: str) -> DataFrame:
        """The values of ``to`` that fit those ``given`` for ``by`` best."""
        left = F.sum(F.col("s") - F.col("n") * F.col("value")) / (F.sum("n") + pull)
        # A popular item or busy rater is in many pairs.
        return lookup_join(pairs, given, by, "inner").groupBy(to).agg(left.alias("value"))

    counts = stored_table(pairs.groupBy("item").agg(F.sum("n").alias("ratings"), F.sum("s").alias("s")), "item-counts")
    # A change of all qualities comes back at most so much smaller after a turn: a rater passes on a part of it, and an item takes the mean of its raters' parts.
    passed = pairs.groupBy("rater").agg((F.sum("n") / (F.sum("n") + pull)).alias("part"))
    taken = lookup_join(pairs, passed, "rater", "inner").groupBy("item").agg((F.sum(F.col("n") * F.col("part")) / (F.sum("n") + pull)).alias("part"))
    kept = taken.agg(F.max("part")).first()[0] or 0
    now = counts.select("item", (F.col("s") / (F.col("ratings") + pull)).alias("value"))
    while True:
        for _ in range(TURNS - 1):
            now = averaged(averaged(now, "item", "rater"), "rater", "item")
        now = stored_table(now, "quality")
        new = stored_table(averaged(averaged(now, "item", "rater"), "rater", "item"), "quality")
        change = new.join(now.withColumnRenamed("value", "old"), "item").agg(F.max(F.abs(F.col("value") - F.col("old")))).first()[0]
        now = new
        if change is None or change * kept <= tolerance * (1 - kept):
            return counts.join(now, "item").select("item", "ratings", (F.col("s") / F.col("ratings") + mean).alias("mean_rating"), (F.col("value") + mean).alias("adjusted_rating"))
