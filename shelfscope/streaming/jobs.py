"""Incremental jobs over tables that arrive as files.

Each job is a streaming ``groupBy`` aggregation without a watermark: the
per-key aggregates live in the state store of the query's checkpoint, so a
late row (even years late) still updates its key and nothing is dropped for
lateness.  The query runs in update mode; every micro-batch's changed keys
are appended to ``<sink>/batch_id=<n>``.  The current result is the latest
row per key over all batches, so a batch that is re-run after a failure
(with the same input files and the same restored state, hence the same
rows) changes nothing, and the file source's log in the checkpoint makes a
restarted query read only files it has not committed: no row is lost or
counted twice.

On a cluster, give the state store the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``) so state larger than
memory spills to local disk and is checkpointed incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.reviews import helpful_votes, review_year, total_votes
from shelfscope.session import fresh_path
from shelfscope.sources.schemas import REVIEW_RATINGS, USER_REVIEWS
from shelfscope.sources.tables import table_path


# Files that one micro-batch takes at most.
FILES_PER_BATCH = 100


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` (optionally only those matching ``file_glob``) in arrival order."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def run_update_stream(aggregated: DataFrame, checkpoint_dir: str, sink_dir: str) -> None:
    """Run the aggregation until every available file is processed; write changed keys per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{sink_dir}/batch_id={batch_id}")

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(spark: SparkSession, sink_dir: str, keys: Sequence[str], values: Sequence[str],
                   schema: T.StructType | None = None) -> DataFrame:
    """The newest written row of each key across all batch folders (empty before the first batch)."""
    try:
        table = spark.read.parquet(sink_dir)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema).select(*keys, *values)
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return table.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_updates(spark: SparkSession, sink_dir: str, keys: Sequence[str], values: Sequence[str],
                    target_dir: str) -> DataFrame:
    """Write the current latest row per key as one table in a new folder and return it.

    The sink grows by one folder per batch; readers can switch to the compacted
    table, and the old batch folders can be retired by whoever owns them.
    """
    latest_per_key(spark, sink_dir, keys, values).write.parquet(target_dir)
    return spark.read.parquet(target_dir)


# ---------------------------------------------------------------- aggregations


def product_ratings_updates(ratings: DataFrame) -> DataFrame:
    overall = F.col("overall").cast("double")
    return ratings.groupBy("asin").agg(F.count(overall).alias("countRating"), F.avg(overall).alias("meanRating"))


def reviewer_profile_updates(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("reviewerID").agg(
        F.count("asin").alias("number_products_rated"),
        F.avg("overall").alias("avg_ratings"),
        F.min(review_year(F.col("reviewTime"))).alias("reviewing_since"),
        F.sum(helpful_votes(F.col("helpful"))).alias("helpful_votes"),
        F.sum(total_votes(F.col("helpful"))).alias("total_votes"),
    )


def review_day(unix_seconds: F.Column) -> F.Column:
    """UTC calendar date of a time in seconds since 1970, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(unix_seconds / F.lit(86400)).cast("int"))


def daily_review_updates(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(review_day(F.col("unixReviewTime")).alias("review_date")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("mean_rating"))


# ---------------------------------------------------------------- runners


def run_product_ratings_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                               file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    updates = product_ratings_updates(read_stream(spark, source_dir, REVIEW_RATINGS, file_glob, max_files_per_trigger))
    run_update_stream(updates, checkpoint_dir, sink_dir)
    return latest_per_key(spark, sink_dir, ["asin"], ["countRating", "meanRating"], updates.schema)


def run_reviewer_profile_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                                file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    updates = reviewer_profile_updates(read_stream(spark, source_dir, USER_REVIEWS, file_glob, max_files_per_trigger))
    run_update_stream(updates, checkpoint_dir, sink_dir)
    return latest_per_key(spark, sink_dir, ["reviewerID"], [
        "number_products_rated", "avg_ratings", "reviewing_since", "helpful_votes", "total_votes"],
        updates.schema)


def run_review_daily_counts_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                                   file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    updates = daily_review_updates(read_stream(spark, source_dir, USER_REVIEWS, file_glob, max_files_per_trigger))
    run_update_stream(updates, checkpoint_dir, sink_dir)
    return latest_per_key(spark, sink_dir, ["review_date"], ["reviews", "mean_rating"], updates.schema)


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = fresh_path(spark, f"streams/{name}")
    return f"{run}/checkpoint", f"{run}/sink"


def product_ratings_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ratings table of ``data_dir``, a file or a folder, through the incremental per-product ratings."""
    checkpoint, sink = _paths(spark, "product_ratings")
    return run_product_ratings_stream(spark, f"{table_path(data_dir, 'review_ratings')}*", checkpoint, sink)


def reviewer_profile_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, sink = _paths(spark, "reviewer_profile")
    return run_reviewer_profile_stream(spark, f"{table_path(data_dir, 'user_reviews')}*", checkpoint, sink)


def review_daily_counts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, sink = _paths(spark, "review_daily_counts")
    return run_review_daily_counts_stream(spark, f"{table_path(data_dir, 'user_reviews')}*", checkpoint, sink)
