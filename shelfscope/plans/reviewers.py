"""Reviewer jobs over the raw review dump (``user_reviews``).

The profile is one ``groupBy('reviewerID')`` with five aggregates: the year
and the vote pair are parsed by native column expressions in the same
whole-stage-codegen span as the scan, and partial aggregation combines each
reviewer's rows before the shuffle, so a reviewer with a huge share of rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from shelfscope.functions.reviews import helpful_votes, review_year, total_votes
from shelfscope.operators.quantiles import exact_quantiles, keyed_join
from shelfscope.session import fresh_path
from shelfscope.sources.csv import infer_csv_schema, read_csv_typed
from shelfscope.sources.schemas import USER_REVIEWS
from shelfscope.sources.sinks import write_single_text
from shelfscope.sources.tables import load_table

PROFILE_MEASURES = (
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
)
QUARTILES = (0.25, 0.5, 0.75)
REVIEW_COLUMNS = [f.name for f in USER_REVIEWS.fields]


def review_parsed(reviews: DataFrame) -> DataFrame:
    """Per review row: year and the helpful/total vote pair parsed from text, malformed ones NULL."""
    return reviews.select(
        "reviewerID",
        "asin",
        "overall",
        "unixReviewTime",
        review_year(F.col("reviewTime")).alias("year"),
        helpful_votes(F.col("helpful")).alias("helpful_votes"),
        total_votes(F.col("helpful")).alias("total_votes"),
    )


def reviewer_profile(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rows rated, mean rating, first year, helpful votes and total votes."""
    parsed = review_parsed(reviews)
    return parsed.groupBy("reviewerID").agg(
        F.count("asin").alias("number_products_rated"),
        F.avg("overall").alias("avg_ratings"),
        F.min("year").alias("reviewing_since"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )


def profile_long(profile: DataFrame) -> DataFrame:
    """(measure, value) rows: each reviewer's five measures as doubles."""
    return profile.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in PROFILE_MEASURES
                ]
            )
        )
    )


def _summary(profile: DataFrame, quartiles: DataFrame) -> DataFrame:
    long = profile_long(profile)
    base = long.groupBy("measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    pivot = quartiles.groupBy("measure").agg(
        *[F.max(F.when(F.col("p") == F.lit(q), F.col("value"))).alias(name)
          for q, name in zip(QUARTILES, ("p25", "p50", "p75"))]
    )
    return base.join(pivot, "measure", "left").select(
        "measure", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def reviewer_summary(profile: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each profile measure."""
    return _summary(profile, exact_quantiles(profile_long(profile), "value", QUARTILES, ["measure"]))


def reviewer_summary_approx(profile: DataFrame) -> DataFrame:
    """As reviewer_summary, with observed values as quartiles instead of interpolated ones."""
    return _summary(profile, exact_quantiles(profile_long(profile), "value", QUARTILES, ["measure"], interpolate=False))


def summary_report(summary: DataFrame) -> DataFrame:
    """One row, ``report``: {measure: {count, mean, std, min, 25%, 50%, 75%, max}}, rounded half to even."""
    stats = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
             ("p25", "25%"), ("p50", "50%"), ("p75", "75%"), ("max", "max")]
    value = F.struct(*[F.bround(F.col(src), 2).alias(key) for src, key in stats])
    doc = F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("measure"), value))))
    return summary.agg(F.to_json(doc, {"ignoreNullFields": "false"}).alias("report"))


def reviewer_yearly_activity(reviews: DataFrame) -> DataFrame:
    parsed = review_parsed(reviews).where(F.col("year").isNotNull())
    return parsed.groupBy("reviewerID", "year").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("mean_rating")
    )


def top_reviewers(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The k reviewers with the most rows (ties by id), ranked from 1."""
    counts = reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("mean_rating")
    )
    order = [F.desc("reviews"), F.asc("reviewerID")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "reviewerID", "reviews", "mean_rating"
    )


def yearly_review_summary(reviews: DataFrame) -> DataFrame:
    parsed = review_parsed(reviews)
    return parsed.groupBy("year").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("reviewerID").alias("reviewers"),
        F.count_distinct("asin").alias("products"),
        F.avg("overall").alias("mean_rating"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    parsed = review_parsed(reviews)
    return parsed.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
        F.try_divide(F.sum("helpful_votes").cast("double"), F.sum("total_votes")).alias("helpful_share"),
    )


def review_dedup(reviews: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equal to NULL), with ``copies``, its number of occurrences."""
    return reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """(reviewer, product) pairs with two or more rows; distinct reviews counted apart from exact repeats.

    A digest stands for the review text, so the shuffle doesn't carry whole texts.
    """
    return (
        review_dedup(reviews.withColumn("reviewText", F.sha2("reviewText", 256)))
        .groupBy("reviewerID", "asin")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_reviews"),
            F.min("unixReviewTime").alias("first_time"),
            F.max("unixReviewTime").alias("last_time"),
        )
        .where(F.col("rows") >= 2)
    )


def reviewer_rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per reviewer and star rating (NULL included): review rows; shows one-note reviewers."""
    return reviews.groupBy("reviewerID", "overall").agg(F.count(F.lit(1)).alias("reviews"))


def review_words(text: F.Column) -> F.Column:
    """Number of whitespace-separated words in the whole text; NULL for a NULL text."""
    return F.regexp_count(text, F.lit(r"\S+"))


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating: rows, texts, and the mean, exact median and maximum word count of whole texts."""
    words = reviews.select("overall", F.when(F.col("reviewText").isNotNull(),
                                             review_words(F.col("reviewText"))).alias("words"))
    base = words.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("words").alias("texts"),
        F.avg("words").alias("mean_words"),
        F.max("words").cast("bigint").alias("max_words"),
    )
    medians = exact_quantiles(words, "words", [0.5], ["overall"]).select(
        "overall", F.col("value").alias("median_words"))
    joined = keyed_join(base, medians, ["overall"], "left")
    return joined.select("overall", "reviews", "texts", "mean_words", "median_words", "max_words")


# ---------------------------------------------------------------- jobs


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "user_reviews")


def review_parsed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_parsed(_reviews(spark, data_dir))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def run_reviewer_profile_csv(spark: SparkSession, reviews_csv: str, output_path: str,
                             infer_types: bool = False) -> DataFrame:
    """Read a review CSV with a header (declared schema, or inferred types) and write the profile table."""
    if infer_types:
        reviews = read_csv_typed(spark, reviews_csv, infer_csv_schema(spark, reviews_csv))
    else:
        reviews = read_csv_typed(spark, reviews_csv, USER_REVIEWS)
    return write_table(reviewer_profile(reviews), output_path)


def reviewer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile and write it as a table below the shared scratch folder."""
    return write_table(reviewer_profile(_reviews(spark, data_dir)), fresh_path(spark, "reviewer_profile"))


def _written_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile, written once as a table; summaries read it instead of recomputing it per pass."""
    return write_table(reviewer_profile(_reviews(spark, data_dir)), fresh_path(spark, "reviewer_profile"))


def reviewer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact summary; also writes the rounded JSON report next to the other outputs."""
    summary = reviewer_summary(_written_profile(spark, data_dir))
    table = write_table(summary, fresh_path(spark, "reviewer_summary"))
    write_single_text(summary_report(table), fresh_path(spark, "reviewer_summary_report"))
    return table


def reviewer_summary_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_summary_approx(_written_profile(spark, data_dir))


def report_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewer summary rendered as one JSON document, written as a single text file."""
    report = summary_report(reviewer_summary(_written_profile(spark, data_dir)))
    path = fresh_path(spark, "report_json")
    write_single_text(report, path)
    return spark.read.text(path).withColumnRenamed("value", "report")


def reviewer_yearly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_yearly_activity(_reviews(spark, data_dir))


def top_reviewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_reviewers(_reviews(spark, data_dir))


def yearly_review_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_review_summary(_reviews(spark, data_dir))


def helpfulness_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return helpfulness_by_rating(_reviews(spark, data_dir))


def review_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and write the clean table; returns the table as written."""
    return write_table(review_dedup(_reviews(spark, data_dir)), fresh_path(spark, "review_dedup"))


def repeat_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_reviews(_reviews(spark, data_dir))


def reviewer_rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_rating_histogram(_reviews(spark, data_dir))


def review_length_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_length_by_rating(_reviews(spark, data_dir))


def late_review_share(arrivals: DataFrame) -> DataFrame:
    """Per UTC day of arrival: rows, those a day or more behind a review that arrived earlier, and their share.

    The newest review seen before a second is the larger of two maxima: over all earlier days, a table with a
    row per day, and over earlier seconds of the same day.
    """
    day = F.floor(F.col("unixArrivalTime") / 86400).cast("int").alias("day")
    seconds = arrivals.groupBy("unixArrivalTime").agg(F.max("unixReviewTime").alias("newest")).select("*", day)

    def before(window: WindowSpec) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    days = seconds.groupBy("day").agg(F.max("newest").alias("newest")).select("day", before(Window.orderBy("day")).alias("past"))
    seen = seconds.withColumn("today", before(Window.partitionBy("day").orderBy("unixArrivalTime"))).join(days, "day").select(
        "unixArrivalTime", "day", F.greatest("past", "today").alias("seen"))
    late = F.count_if(F.col("unixReviewTime") <= F.col("seen") - 86400)
    return arrivals.join(seen, "unixArrivalTime").groupBy("day").agg(F.count(F.lit(1)).alias("reviews"), late.alias("late_reviews")).select(
        F.date_from_unix_date("day").alias("arrival_date"), "reviews", "late_reviews", (F.col("late_reviews") / F.col("reviews")).alias("late_share"))


def late_review_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_review_share(load_table(spark, data_dir, "review_arrivals"))
