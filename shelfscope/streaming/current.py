"""A table of current ratings, one row per reviewer and product, kept up to date while reviews arrive late and out of order.

Each micro-batch is reduced to its newest review per reviewer and product and appended to the table as a folder of changes; the current
rating is the newest over all changes.  Newest is the largest review time, then the largest arrival number, so neither
the order of the batches nor a second run of one matters, and no state has to be kept between them.  ``merge_changes``
folds the changes into a table with one row each from time to time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import fresh_path
from shelfscope.sources.schemas import REVIEW_ARRIVALS
from shelfscope.sources.tables import table_path
from shelfscope.streaming.jobs import FILES_PER_BATCH, read_stream

KEYS = ("reviewerID", "asin")
VALUES = ("overall", "unixReviewTime", "arrivalID")


def newest_ratings(arrivals: DataFrame) -> DataFrame:
    """The newest row of each reviewer and product."""
    newest = F.max_by(F.struct(*VALUES), F.struct("unixReviewTime", "arrivalID"))
    return arrivals.groupBy(*KEYS).agg(newest.alias("newest")).select(*KEYS, "newest.*")


def update_ratings(spark: SparkSession, source: str, checkpoint_dir: str, table_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Applies all arrivals that the checkpoint doesn't list yet.  A run that stops anywhere is taken up by the next one."""
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        newest_ratings(batch).write.mode("append").parquet(f"{table_dir}/changes={batch_id}")

    arrivals = read_stream(spark, source, REVIEW_ARRIVALS, max_files_per_trigger=max_files_per_trigger)
    query = arrivals.writeStream.foreachBatch(write_changes).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def current_ratings(spark: SparkSession, *table_dirs: str) -> DataFrame:
    """The current ratings in a folder of changes, or in several, such as a merged table and the changes since."""
    found = spark.createDataFrame([], REVIEW_ARRIVALS).select(*KEYS, *VALUES)
    for folder in table_dirs:
        try:
            found = found.union(spark.read.parquet(folder).select(*KEYS, *VALUES))
        except AnalysisException as error:
            # A stream that hasn't received anything has no table yet.
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
    return newest_ratings(found)


def merge_changes(spark: SparkSession, table_dirs: list[str], target_dir: str) -> DataFrame:
    """Writes the current ratings as a new table; later changes go to a new folder, and both are read together."""
    current_ratings(spark, *table_dirs).write.parquet(target_dir)
    return spark.read.parquet(target_dir)


def current_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the arrival log into a new table of current ratings."""
    run = fresh_path(spark, "streams/current_ratings")
    update_ratings(spark, f"{table_path(data_dir, 'review_arrivals')}*", f"{run}/checkpoint", f"{run}/ratings")
    return current_ratings(spark, f"{run}/ratings")
