"""Documents about products: one page with all that a shop shows, and ratings that are fair to products with harsh reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.literals import decoded, root_category
from shelfscope.functions.missing import nan_to_null, valid_number
from shelfscope.functions.reviews import helpful_votes
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.leanings import item_quality
from shelfscope.operators.topk import top_k_per_group
from shelfscope.plans.reviewers import REVIEW_COLUMNS
from shelfscope.session import fresh_path
from shelfscope.sources.sinks import stored_table
from shelfscope.sources.tables import load_table

TOP_REVIEWS = 3
SHOWN = ("reviewerID", "unixReviewTime", "overall", "helpful_votes", "summary", "reviewText")


def most_helpful(reviews: DataFrame, k: int = TOP_REVIEWS) -> DataFrame:
    """(asin, top_reviews): the ``k`` distinct reviews of each product with the most helpful votes, later ones first among equals."""
    votes = F.coalesce(helpful_votes(F.col("helpful")), F.lit(0)).alias("helpful_votes")
    order = [F.desc("helpful_votes"), F.desc("unixReviewTime"), *[F.asc_nulls_first(c) for c in ("reviewerID", "overall", "summary", "reviewText")]]
    best = top_k_per_group(reviews.select("asin", votes, *[c for c in SHOWN if c != "helpful_votes"]), ["asin"], order, k)
    ranked = F.array_sort(F.collect_list(F.struct("rank", F.struct(*SHOWN).alias("review"))))
    return best.groupBy("asin").agg(ranked["review"].alias("top_reviews"))


def bought_with(products: DataFrame) -> DataFrame:
    """(asin, also_bought): title and price of the catalog products in each also-bought list, in its order."""
    ids = F.array_distinct(F.try_element_at(decoded(products, "related"), F.lit("also_bought")))
    listed = products.select(F.col("asin").alias("page"), F.posexplode(ids).alias("at", "asin"))
    shown = products.select("asin", "title", nan_to_null(F.col("price")).alias("price"))
    found = lookup_join(listed, shown, "asin", "inner")
    ordered = F.array_sort(F.collect_list(F.struct("at", F.struct("asin", "title", "price").alias("product"))))
    return found.groupBy(F.col("page").alias("asin")).agg(ordered["product"].alias("also_bought"))


def product_pages(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per catalog product: details, rating, most helpful reviews and products also bought.  Repeated reviews count once."""
    distinct = reviews.select(*REVIEW_COLUMNS).distinct()
    rated = distinct.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"), F.avg(nan_to_null(F.col("overall"))).alias("mean_rating"))
    details = products.select("asin", "title", nan_to_null(F.col("price")).alias("price"), root_category(decoded(products, "categories")).alias("category"))
    pages = details.join(rated, "asin", "left").join(most_helpful(distinct), "asin", "left").join(bought_with(products), "asin", "left")
    return pages.select(
        "asin", "title", "price", "category", F.coalesce("reviews", F.lit(0)).alias("reviews"), "mean_rating",
        *[F.coalesce(c, F.array().cast(pages.schema[c].dataType)).alias(c) for c in ("top_reviews", "also_bought")])


def adjusted_product_ratings(ratings: DataFrame) -> DataFrame:
    """Per rated product: ratings, their mean, and the mean after taking out how harsh or generous its reviewers are."""
    usable = ratings.select("reviewerID", "asin", F.col("overall").cast("double").alias("overall")).where(valid_number(F.col("overall")))
    return item_quality(usable, "reviewerID", "asin", "overall").withColumnRenamed("item", "asin")


def product_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one JSON document per product and returns the pages."""
    reviews = load_table(spark, data_dir, "user_reviews")
    pages = stored_table(product_pages(load_table(spark, data_dir, "product_meta"), reviews), "product_pages")
    pages.write.option("ignoreNullFields", False).json(fresh_path(spark, "product_page_documents"))
    return pages


def adjusted_product_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted_product_ratings(load_table(spark, data_dir, "review_ratings"))
