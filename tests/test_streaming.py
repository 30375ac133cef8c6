"""Streams: the result equals the batch job, and a restart neither loses nor double counts rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shelfscope.plans import reviewers
from shelfscope.sources.tables import load_table
from shelfscope.streaming import jobs
from tests.compare import assert_same_rows


def _split_into_files(df, folder: str, parts: int) -> list[str]:
    paths = []
    with_part = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        path = f"{folder}/part{p}"
        with_part.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_product_ratings_stream_survives_restart(spark, data_root):
    ratings = load_table(spark, f"{data_root}/odd", "review_ratings")
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    source = tempfile.mkdtemp(prefix="stream-source-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    parts = _split_into_files(ratings.select("reviewerID", "asin", F.col("overall").cast("float")), staging, 3)

    def arrive(i):
        files = [r for r in spark.read.parquet(parts[i]).inputFiles()]
        spark.read.parquet(*files).write.mode("append").parquet(source)

    arrive(0)
    arrive(1)
    jobs.run_product_ratings_stream(spark, source, f"{run}/ckpt", f"{run}/sink")
    arrive(2)
    resumed = jobs.run_product_ratings_stream(spark, source, f"{run}/ckpt", f"{run}/sink")
    again = jobs.run_product_ratings_stream(spark, source, f"{run}/ckpt", f"{run}/sink")
    batch = ratings.groupBy("asin").agg(
        F.count("overall").alias("countRating"), F.avg(F.col("overall").cast("double")).alias("meanRating"))
    assert_same_rows(resumed.collect(), batch.collect())
    assert_same_rows(again.collect(), batch.collect())


def test_reviewer_profile_stream_equals_batch(spark, data_root):
    data_dir = f"{data_root}/odd"
    streamed = jobs.reviewer_profile_stream_job(spark, data_dir)
    batch = reviewers.reviewer_profile(load_table(spark, data_dir, "user_reviews"))
    assert streamed.columns == batch.columns
    assert_same_rows(streamed.collect(), batch.collect())


def test_daily_counts_use_utc_days(spark):
    rows = [(0, 5.0), (86399, 3.0), (86400, 4.0), (-1, 1.0)]
    df = spark.createDataFrame(rows, "unixReviewTime long, overall double")
    got = {str(r["review_date"]): (r["reviews"], r["mean_rating"]) for r in jobs.daily_review_updates(df).collect()}
    assert got == {"1970-01-01": (2, 4.0), "1970-01-02": (1, 4.0), "1969-12-31": (1, 1.0)}


def test_late_rows_update_their_own_day(spark):
    from shelfscope.sources.schemas import USER_REVIEWS

    source = tempfile.mkdtemp(prefix="late-source-")
    run = tempfile.mkdtemp(prefix="late-run-")
    day = 86400

    def rows(items):
        return spark.createDataFrame(
            [("U", "P", None, "[0, 0]", None, rating, None, t, "01 1, 2000") for t, rating in items], USER_REVIEWS)

    rows([(10 * day, 5.0), (11 * day, 3.0)]).coalesce(1).write.mode("append").parquet(source)
    first = jobs.run_review_daily_counts_stream(spark, source, f"{run}/ckpt", f"{run}/sink")
    assert {str(r["review_date"]): r["reviews"] for r in first.collect()} == {"1970-01-11": 1, "1970-01-12": 1}
    # A later file brings a row for an earlier day, two years after it.
    rows([(10 * day + 5, 1.0), (800 * day, 4.0)]).coalesce(1).write.mode("append").parquet(source)
    second = {str(r["review_date"]): (r["reviews"], r["mean_rating"])
              for r in jobs.run_review_daily_counts_stream(spark, source, f"{run}/ckpt", f"{run}/sink").collect()}
    assert second == {"1970-01-11": (2, 3.0), "1970-01-12": (1, 3.0), "1972-03-11": (1, 4.0)}


def test_stream_over_an_empty_folder_gives_an_empty_result(spark):
    source = tempfile.mkdtemp(prefix="empty-source-")
    run = tempfile.mkdtemp(prefix="empty-run-")
    got = jobs.run_product_ratings_stream(spark, source, f"{run}/ckpt", f"{run}/sink")
    assert got.columns == ["asin", "countRating", "meanRating"]
    assert got.count() == 0


def test_compacted_sink_equals_the_latest_rows(spark, data_root):
    run = tempfile.mkdtemp(prefix="compact-run-")
    source = tempfile.mkdtemp(prefix="compact-source-")
    ratings = load_table(spark, f"{data_root}/sf0.001", "review_ratings")
    half = F.pmod(F.xxhash64("reviewerID", "asin"), F.lit(2)) == 0
    ratings.where(half).write.mode("append").parquet(source)
    jobs.run_product_ratings_stream(spark, source, f"{run}/ckpt", f"{run}/sink")
    ratings.where(~half).write.mode("append").parquet(source)
    latest = jobs.run_product_ratings_stream(spark, source, f"{run}/ckpt", f"{run}/sink")
    compacted = jobs.compact_updates(spark, f"{run}/sink", ["asin"], ["countRating", "meanRating"], f"{run}/compacted")
    assert_same_rows(compacted.collect(), latest.collect())


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    rows = spark.createDataFrame([("U1", "P1", 5.0), ("U2", "P1", 3.0), ("U1", "P2", 4.0)], "reviewerID string, asin string, overall float")
    rows.repartition(2).write.parquet(f"{tmp_path}/review_ratings.parquet")
    got = {r.asin: (r.countRating, r.meanRating) for r in jobs.product_ratings_stream_job(spark, str(tmp_path)).collect()}
    assert got == {"P1": (2, 4.0), "P2": (1, 4.0)}
