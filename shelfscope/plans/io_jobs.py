"""File round trips: CSV with a declared schema, CSV with inferred-but-pinned types, JSON results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans.audit import CATALOG_TEXT_COLUMNS
from shelfscope.plans.catalog import product_ratings_summary_job
from shelfscope.session import fresh_path
from shelfscope.sources.csv import read_csv_typed, read_csv_with_overrides, write_csv
from shelfscope.sources.schemas import PRODUCT_META, USER_REVIEWS
from shelfscope.sources.sinks import read_summary_json, write_summary_json
from shelfscope.sources.tables import load_table


def reviews_csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review dump as quoted CSV and read it back with the declared schema."""
    path = fresh_path(spark, "reviews_csv")
    write_csv(load_table(spark, data_dir, "user_reviews"), path)
    return read_csv_typed(spark, path, USER_REVIEWS, multi_line=True)


def catalog_csv_overrides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as CSV, then read it inferring types with ids and categories pinned to text."""
    path = fresh_path(spark, "catalog_csv")
    write_csv(load_table(spark, data_dir, "product_meta"), path)
    back = read_csv_with_overrides(spark, path, CATALOG_TEXT_COLUMNS)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCT_META.fields])


def summary_json_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating summary as one JSON file, replacing an earlier result, and read it back.

    The folder is made for this run; the first write leaves an empty result
    there and the second replaces it, as a re-run of the task would.
    """
    summary = product_ratings_summary_job(spark, data_dir)
    path = fresh_path(spark, "summary_json")
    write_summary_json(summary.limit(0), path)
    write_summary_json(summary, path, mode="overwrite")
    return read_summary_json(spark, path, summary.schema)
