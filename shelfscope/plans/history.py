"""Jobs about the course of reviews over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.literals import decoded
from shelfscope.functions.missing import nan_to_null, valid_number
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.running import totals_before
from shelfscope.plans import catalog
from shelfscope.sources.sinks import stored_table
from shelfscope.sources.tables import load_table

DAY = 86_400
# A product's running totals are added up by month.
MONTH = 30 * DAY


def rating_before_review(reviews: DataFrame) -> DataFrame:
    """Every review with the number and mean of its product's earlier ratings, to see how they sway later ones.

    Only ratings of an earlier second count, by whomever; repeats count each time.
    """
    rows = reviews.select("reviewerID", "asin", "unixReviewTime", "overall")
    before = totals_before(rows.withColumn("rating", nan_to_null(F.col("overall"))), "asin", "unixReviewTime", "rating", MONTH)
    return rows.join(before, ["asin", "unixReviewTime"], "left").select(
        *rows.columns, F.coalesce("number", F.lit(0)).alias("earlier_ratings"),
        F.try_divide("total", "number").alias("earlier_mean_rating"))


# ---------------------------------------------------------------- examples

# 2013-01-01 UTC
TEST_FROM = 1_356_998_400


def rating_examples(reviews: DataFrame, products: DataFrame, test_from: int = TEST_FROM) -> DataFrame:
    """Examples for a model that predicts ratings, with nothing in them that wasn't known when the review was written.

    Counts and means are those of the product's and the reviewer's earlier ratings; the rest describes the product.  Reviews
    from ``test_from`` on are for testing.
    """
    rows = reviews.where(valid_number(F.col("overall"))).select("reviewerID", "asin", "unixReviewTime", "overall")
    examples = rows
    for key, name in (("asin", "product"), ("reviewerID", "reviewer")):
        before = totals_before(rows, key, "unixReviewTime", "overall", MONTH)
        before = before.select(key, "unixReviewTime", F.col("number").alias(f"{name}_count"), F.try_divide("total", "number").alias(f"{name}_mean"))
        examples = examples.join(before, [key, "unixReviewTime"], "left")
    flat = catalog.flatten_catalog(products).select("asin", "category", "bestSalesRank")
    viewed = products.select("asin", F.array_size(F.try_element_at(decoded(products, "related"), F.lit("also_viewed"))).cast("long").alias("countAlsoViewed"))
    features = catalog.impute_catalog(products).select("asin", F.col("meanImputedPrice").alias("price")).join(flat, "asin").join(viewed, "asin")
    known = lookup_join(examples, features, "asin", "left", key_sample=rows)
    return known.select(
        *rows.columns, F.coalesce("product_count", F.lit(0)).alias("product_count"), "product_mean",
        F.coalesce("reviewer_count", F.lit(0)).alias("reviewer_count"), "reviewer_mean", "price", "category", "bestSalesRank", "countAlsoViewed",
        F.when(F.col("unixReviewTime") >= test_from, "test").otherwise("train").alias("example_set"))


# ---------------------------------------------------------------- periods

# Errors: 0.8% of distinct counts and 0.3% of ranks, one standard deviation each.
DISTINCT_BITS = 14
RANK_SIZE = 1000
PERIOD_DAYS = 30


def daily_summaries(reviews: DataFrame) -> DataFrame:
    """One row per UTC day that can be combined with others: number of reviews, and sketches of who, what and how long."""
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / DAY).cast("int"))
    length = F.length("reviewText").cast("long")
    return reviews.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.hll_sketch_agg("reviewerID", DISTINCT_BITS).alias("reviewers"),
        F.hll_sketch_agg("asin", DISTINCT_BITS).alias("products"), F.count("reviewText").alias("texts"),
        F.kll_sketch_agg_bigint(length, RANK_SIZE).alias("lengths"))


def period_summaries(daily: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """For each day in ``daily``, the ``days`` days up to it: reviews, distinct reviewers and products, and the median text length.

    Only the daily rows are read.  They are dealt out in blocks of ``days``, each with a copy of the block before.
    """
    number = F.unix_date("day")
    block = F.floor(number / days)
    dealt = daily.select("*", number.alias("n"), block.alias("own"), F.explode(F.array(block, block + 1)).alias("block"))
    period = Window.partitionBy("block").orderBy("n").rangeBetween(1 - days, 0)
    merged = dealt.select(
        "day", "own", "block", F.sum("reviews").over(period).alias("reviews"), F.sum("texts").over(period).alias("texts"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c).over(period)).alias(c) for c in ("reviewers", "products")],
        F.kll_merge_agg_bigint("lengths").over(period).alias("lengths"))
    median = F.when(F.col("texts") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5)))
    return merged.where("own = block").select(F.col("day").alias("period_end"), "reviews", "reviewers", "products", median.alias("median_length"))


# ---------------------------------------------------------------- bursts

BURST_REVIEWERS = 3
# Neighbours in a burst are no further apart than a day and this part of the product's usual pause.
USUAL_PAUSE_PART = 10


def review_bursts(reviews: DataFrame, min_reviewers: int = BURST_REVIEWERS) -> DataFrame:
    """Waves of reviews that come much faster than usual for a product, with their mean rating and that of its other reviews.

    A run ends at a pause of more than a day, or of more than a tenth of the usual one.  Times are joined to runs by product and month,
    so no task orders all times of a popular product.  Reviews without a time are left out.
    """
    rows = reviews.where(F.col("unixReviewTime").isNotNull()).select("asin", F.col("unixReviewTime").alias("t"), "reviewerID", nan_to_null(F.col("overall")).alias("rating"))
    product = rows.groupBy("asin").agg((F.max("t") - F.min("t")).alias("time"), (F.count(F.lit(1)) - 1).alias("pauses"), F.sum("rating").alias("all_sum"), F.count("rating").alias("all_rated"))
    times = rows.select("asin", "t").distinct().withColumn("span", F.floor(F.col("t") / MONTH))
    last = times.groupBy("asin", "span").agg(F.max("t").alias("last"))
    last = last.select("asin", "span", F.lag("last").over(Window.partitionBy("asin").orderBy("span")).alias("last"))
    before = F.coalesce(F.lag("t").over(Window.partitionBy("asin", "span").orderBy("t")), "last")
    gaps = times.join(last, ["asin", "span"]).select("asin", "t", (F.col("t") - before).alias("gap"))
    near = (F.col("gap") <= DAY) & (F.col("gap").cast("decimal(19,0)") * USUAL_PAUSE_PART * F.col("pauses") <= F.col("time"))
    starts = lookup_join(gaps, product.select("asin", "time", "pauses"), "asin", "inner").select("asin", "t", F.when(F.coalesce(near, F.lit(False)), 0).otherwise(1).alias("start"))
    runs = totals_before(starts, "asin", "t", "start", MONTH).join(starts, ["asin", "t"]).select("asin", "t", (F.col("total") + F.col("start")).alias("run"))
    bursts = rows.join(runs, ["asin", "t"]).groupBy("asin", "run").agg(
        F.min("t").alias("first_time"), F.max("t").alias("last_time"), F.count(F.lit(1)).alias("reviews"), F.count_distinct("reviewerID").alias("reviewers"),
        F.sum("rating").alias("sum"), F.count("rating").alias("rated")).where(F.col("reviewers") >= min_reviewers)
    return bursts.join(product, "asin").select(
        "asin", "first_time", "last_time", "reviews", "reviewers", F.try_divide("sum", "rated").alias("mean_rating"),
        F.try_divide(F.col("all_sum") - F.coalesce("sum", F.lit(0)), F.col("all_rated") - F.col("rated")).alias("other_mean_rating"))


# ---------------------------------------------------------------- jobs


def rating_before_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_before_review(load_table(spark, data_dir, "user_reviews"))


def rating_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the training and the test examples as two tables and returns both."""
    examples = stored_table(rating_examples(load_table(spark, data_dir, "user_reviews"), load_table(spark, data_dir, "product_meta")), "rating_examples")
    parts = [stored_table(examples.where(F.col("example_set") == name), f"{name}_examples") for name in ("train", "test")]
    return parts[0].union(parts[1])


def review_period_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the daily summaries, then answers the 30 days up to each day from them."""
    return period_summaries(stored_table(daily_summaries(load_table(spark, data_dir, "user_reviews")), "daily_summaries"))


def review_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_bursts(load_table(spark, data_dir, "user_reviews"))
